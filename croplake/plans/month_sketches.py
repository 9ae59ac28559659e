"""Figures of any period from stored monthly sketches, without reading its farm-days again.

Each month has one small row: a HyperLogLog sketch of its farms and a KLL sketch of its risk
scores. Rows of several months are merged. A month that was computed again replaces
only its own row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from croplake.plans.farm_daily import dws_farm_daily
from croplake.session import new_run_dir
from croplake.sinks.files import write_parquet

#: HyperLogLog registers (2 ** 14: a standard error of 0.8 %), and size of a KLL sketch (rank error about 0.2 %).
FARM_BITS, SCORE_SIZE = 14, 2000


def month_sketches(farm_days: DataFrame) -> DataFrame:
    """(dt, farm_days, farms, scores) per month of a farm-day table."""
    return farm_days.groupBy("dt").agg(
        F.count(F.lit(1)).alias("farm_days"), F.hll_sketch_agg(F.col("farm_id").cast("string"), FARM_BITS).alias("farms"),
        F.kll_sketch_agg_double(F.col("risk_score").cast("double"), SCORE_SIZE).alias("scores"))


def store_month_sketches(farm_days: DataFrame, path: str) -> None:
    """Write the sketches of all months in ``farm_days``; other stored months stay."""
    write_parquet(month_sketches(farm_days), path, "dt")


def merged_figures(sketches: DataFrame, *period: str) -> DataFrame:
    """Farm-days, estimated farms, and the risk scores at 80 % and 96 %, per value of the ``period`` columns."""
    merged = sketches.groupBy(*period).agg(
        F.sum("farm_days").alias("farm_days"), F.hll_sketch_estimate(F.hll_union_agg("farms")).alias("farms"),
        F.kll_merge_agg_double("scores").alias("_scores"))
    at = {name: F.when(F.kll_sketch_get_n_double("_scores") > 0, F.kll_sketch_get_quantile_double("_scores", F.lit(rank)))
          for name, rank in (("p80", 0.80), ("p96", 0.96))}
    return merged.select(*period, "farm_days", "farms", *[c.alias(name) for name, c in at.items()])


def yearly_risk_figures(spark: SparkSession, root: str) -> DataFrame:
    """Size and risk thresholds of each year, merged from the sketches of its months."""
    path = new_run_dir(spark, "month-sketches")
    store_month_sketches(dws_farm_daily(spark, root), path)
    stored = spark.read.schema("farm_days long, farms binary, scores binary, dt string").parquet(path)
    return merged_figures(stored.withColumn("year", F.substring("dt", 1, 4).cast("int")), "year")
