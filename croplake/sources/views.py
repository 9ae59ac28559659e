"""SQL access: register the tables and the cleaned tables as temporary views
and run SQL text with bound parameters (values are never pasted into the text)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from croplake import schemas
from croplake.plans.cleaning import CLEANERS, cleaned_table
from croplake.sources.tables import read_table

CLEANED_VIEWS = {"sensor_raw": "dwd_sensor", "weather_raw": "dwd_weather", "scout_raw": "dwd_scout",
                 "yield_plot_raw": "dwd_yield"}


def register_views(spark: SparkSession, root: str, cleaned: bool = True) -> list[str]:
    """Register every table under ``root`` (and the cleaned raw tables) as views."""
    names = []
    for name in schemas.TABLES:
        read_table(spark, root, name).createOrReplaceTempView(name)
        names.append(name)
    if cleaned:
        for raw in CLEANERS:
            cleaned_table(spark, root, raw).createOrReplaceTempView(CLEANED_VIEWS[raw])
            names.append(CLEANED_VIEWS[raw])
    return names


def query(spark: SparkSession, sql: str, **params) -> DataFrame:
    """Run SQL text over the registered views with named parameters (``:name``)."""
    return spark.sql(sql, args=params)
