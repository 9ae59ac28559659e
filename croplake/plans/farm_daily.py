"""Daily summaries and the farm-day risk table.

Grain after the daily aggregates is (farm, day) or (town, day): bounded by the
calendar per key, so the per-farm trailing window below never holds more than
one row per day of a farm even when one farm produces a third of the readings
(the reading-level work happened in partially aggregated group-bys).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from croplake.functions.columns import EXACT, exact_mean, exact_sum
from croplake.functions.scores import (
    hist_score, humid_score, lake_level, moist_score, rain_score, risk_score,
    susceptibility, temp_score, top_factor,
)
from croplake.plans.cleaning import (
    CLEANERS, REASON, dwd_scout_from_tagged, dwd_weather_from_tagged, tag_scout, tag_sensor,
    tag_weather,
)
from croplake.sources.tables import Tables

SENSOR_DAY_KEY = ["farm_id", "farm_code", "town_code", "town", "crop", "stat_date"]
WEATHER_DAY_KEY = ["town_code", "town", "stat_date"]

DWS_COLUMNS = [
    "farm_id", "farm_code", "town_code", "town", "crop", "stat_date",
    "avg_soil_moisture", "std_soil_moisture", "avg_soil_temp", "avg_soil_ph", "avg_nitrogen",
    "avg_potassium", "reading_cnt", "outlier_cnt",
    "avg_temp", "max_temp", "avg_humidity", "rainfall_mm", "avg_wind", "high_humid_hours",
    "avg_incidence", "max_incidence", "affected_mu", "scout_cnt",
    "susceptibility", "hist_incidence_14d",
    "humid_score", "rain_score", "moist_score", "hist_score", "temp_score",
    "risk_score", "risk_level", "top_factor", "dt",
]


def sensor_daily_from_tagged(tagged: DataFrame) -> DataFrame:
    """Per farm-day soil summary over kept readings; outlier readings (valid
    time and farm) are counted but never create a day of their own."""
    kept = F.col(REASON).isNull()
    rows = tagged.filter(kept | (F.col(REASON) == "out_of_range"))

    def k(c: str):
        return F.when(kept, F.col(c))

    return (rows.groupBy(*SENSOR_DAY_KEY)
            .agg(
                exact_mean(k("soil_moisture"), 4).alias("avg_soil_moisture"),
                F.round(F.stddev_pop(k("soil_moisture")), 4).alias("std_soil_moisture"),
                exact_mean(k("soil_temp"), 2).alias("avg_soil_temp"),
                exact_mean(k("soil_ph"), 2).alias("avg_soil_ph"),
                exact_mean(k("nitrogen"), 1).alias("avg_nitrogen"),
                exact_mean(k("potassium"), 1).alias("avg_potassium"),
                F.count_if(kept).alias("reading_cnt"),
                F.count_if(~kept).alias("outlier_cnt"),
            )
            .filter(F.col("reading_cnt") > 0))


def weather_daily_from_dwd(dwd_weather: DataFrame) -> DataFrame:
    return (dwd_weather.groupBy(*WEATHER_DAY_KEY)
            .agg(
                exact_mean("temperature", 2).alias("avg_temp"),
                F.round(F.max("temperature"), 2).alias("max_temp"),
                exact_mean("humidity", 2).alias("avg_humidity"),
                exact_sum("rainfall_mm", 2).alias("rainfall_mm"),
                exact_mean("wind_speed", 2).alias("avg_wind"),
                F.count_if(F.col("humidity") >= 85).alias("high_humid_hours"),
            ))


def scout_daily_from_dwd(dwd_scout: DataFrame) -> DataFrame:
    return (dwd_scout.groupBy("farm_id", "stat_date")
            .agg(
                exact_mean("incidence_rate", 2).alias("avg_incidence"),
                F.round(F.max("incidence_rate"), 2).alias("max_incidence"),
                exact_sum("affected_mu", 2).alias("affected_mu"),
                F.count(F.lit(1)).alias("scout_cnt"),
            ))


def trailing_mean(df: DataFrame, partition: str, day: str, value: str,
                  days_back: int = 14, scale: int = 3) -> DataFrame:
    """Mean of ``value`` over rows of the same partition whose day lies in
    [day - days_back, day - 1] (calendar days; current day excluded); 0 when none."""
    w = (Window.partitionBy(partition)
         .orderBy(F.unix_date(F.col(day)))
         .rangeBetween(-days_back, -1))
    return df.withColumn(
        "hist_incidence_14d",
        F.coalesce(F.round(F.avg(F.col(value).cast(EXACT)).over(w), scale).cast("double"),
                   F.lit(0.0)))


def with_history(sensor_day: DataFrame, scout_day: DataFrame) -> DataFrame:
    """sensor_daily rows with the day's incidence (0 when unscouted) and the
    trailing 14-day mean of it."""
    sc = scout_day.filter(F.col("farm_id").isNotNull())
    base = (sensor_day.join(sc, ["farm_id", "stat_date"], "left")
            .withColumns({
                "avg_incidence": F.coalesce("avg_incidence", F.lit(0.0)),
                "max_incidence": F.coalesce("max_incidence", F.lit(0.0)),
                "affected_mu": F.coalesce("affected_mu", F.lit(0.0)),
                "scout_cnt": F.coalesce("scout_cnt", F.lit(0).cast("bigint")),
            }))
    return trailing_mean(base, "farm_id", "stat_date", "avg_incidence")


def farm_daily(sensor_day: DataFrame, weather_day: DataFrame, scout_day: DataFrame) -> DataFrame:
    """The farm-day table: joins, trailing history, five scores, score, level, factor."""
    base = with_history(sensor_day, scout_day)
    df = base.join(weather_day, WEATHER_DAY_KEY, "left")
    df = df.withColumns({
        "susceptibility": susceptibility("crop"),
        "humid_score": humid_score("avg_humidity"),
        "rain_score": rain_score("rainfall_mm"),
        "moist_score": moist_score("avg_soil_moisture"),
        "hist_score": hist_score("hist_incidence_14d"),
        "temp_score": temp_score("avg_temp"),
    })
    df = df.withColumn("risk_score", risk_score())
    df = df.withColumns({
        "risk_level": lake_level("risk_score"),
        "top_factor": top_factor(),
        "dt": F.date_format("stat_date", "yyyy-MM"),
    })
    return df.select(*DWS_COLUMNS)


# ------------------------------------------------------ query functions

def _daily_inputs(spark: SparkSession, root: str):
    t = Tables(spark, root)
    sensor_day = sensor_daily_from_tagged(tag_sensor(t.raw("sensor_raw")))
    weather_day = weather_daily_from_dwd(dwd_weather_from_tagged(tag_weather(t.raw("weather_raw"))))
    scout_day = scout_daily_from_dwd(dwd_scout_from_tagged(tag_scout(t.raw("scout_raw"))))
    return sensor_day, weather_day, scout_day


def sensor_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily soil summary per farm."""
    return sensor_daily_from_tagged(tag_sensor(Tables(spark, root).raw("sensor_raw")))


def weather_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily weather per town."""
    c = CLEANERS["weather_raw"]
    return weather_daily_from_dwd(c.finish(c.tag(Tables(spark, root).raw("weather_raw"))))


def scout_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily scouting summary per farm."""
    c = CLEANERS["scout_raw"]
    return scout_daily_from_dwd(c.finish(c.tag(Tables(spark, root).raw("scout_raw"))))


def hist_incidence_14d(spark: SparkSession, root: str) -> DataFrame:
    """Trailing two-week mean daily incidence per farm-day (day itself excluded)."""
    t = Tables(spark, root)
    sensor_day = sensor_daily_from_tagged(tag_sensor(t.raw("sensor_raw")))
    scout_day = scout_daily_from_dwd(dwd_scout_from_tagged(tag_scout(t.raw("scout_raw"))))
    return with_history(sensor_day, scout_day).select(
        "farm_id", "farm_code", "town_code", "town", "crop", "stat_date",
        "avg_incidence", "hist_incidence_14d")


def dws_farm_daily(spark: SparkSession, root: str) -> DataFrame:
    """The farm-day feature and risk table."""
    return farm_daily(*_daily_inputs(spark, root))
