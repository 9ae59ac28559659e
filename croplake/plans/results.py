"""Result tables over the farm-day table: rankings, trend, dispatch, calibration.

"Latest day" is taken from the data inside the plan (a scalar subquery), never
collected to the driver and pasted into SQL text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from croplake import params
from croplake.functions.columns import EXACT, exact_mean, exact_sum
from croplake.functions.scores import lake_level
from croplake.plans.cleaning import cleaned_table
from croplake.plans.farm_daily import dws_farm_daily
from croplake.session import materialize


def latest_day_rows(dws: DataFrame) -> DataFrame:
    """Rows of the greatest stat_date; the date is a scalar subquery evaluated
    inside the plan. The matching month predicate on ``dt`` lets a table
    written by month read only the latest month's partition."""
    latest = dws.agg(F.max("stat_date")).scalar()
    return dws.filter((F.col("dt") == F.date_format(latest, "yyyy-MM")) & (F.col("stat_date") == latest))


def town_risk_ranking(dws: DataFrame) -> DataFrame:
    day = latest_day_rows(dws)
    return (day.groupBy("town")
            .agg(exact_mean("risk_score", 2).alias("avg_risk"),
                 F.count_if(F.col("risk_level") == params.HIGH).alias("high_risk_farms"),
                 F.count_distinct("farm_id").alias("farm_count"),
                 exact_sum("affected_mu", 1).alias("affected_mu"))
            .orderBy(F.desc("avg_risk"), F.asc("town")))


def crop_risk_distribution(dws: DataFrame) -> DataFrame:
    day = latest_day_rows(dws)
    return (day.groupBy("crop", "risk_level")
            .agg(F.count(F.lit(1)).alias("farm_count"),
                 exact_mean("risk_score", 2).alias("avg_risk"))
            .orderBy("crop", "risk_level"))


def risk_trend_30d(dws: DataFrame, days: int = 30) -> DataFrame:
    latest = dws.agg(F.max("stat_date")).scalar()
    recent = dws.filter((F.col("dt") >= F.date_format(F.date_sub(latest, days), "yyyy-MM"))
                        & (F.col("stat_date") > F.date_sub(latest, days))
                        & (F.col("stat_date") <= latest))
    return (recent.groupBy("stat_date")
            .agg(exact_mean("risk_score", 2).alias("risk_score"),
                 F.count_if(F.col("risk_level") == params.HIGH).alias("high_risk_farms"))
            .orderBy("stat_date")
            .select(F.date_format("stat_date", "yyyy-MM-dd").alias("stat_date"),
                    "risk_score", "high_risk_farms"))


def yield_summary(dwd_yield: DataFrame) -> DataFrame:
    return (dwd_yield.groupBy("crop", "year")
            .agg(exact_mean("actual_yield_kg_per_mu", 2).alias("avg_yield_kg_per_mu"),
                 exact_mean(F.col("loss_rate") * 100, 2).alias("avg_loss_pct"),
                 F.count(F.lit(1)).alias("plot_cnt"))
            .orderBy("crop", "year"))


def inspection_priority(dws: DataFrame, top_n: int = 30) -> DataFrame:
    """The riskiest farms of the latest day (a top-k report: TakeOrderedAndProject)."""
    day = latest_day_rows(dws)
    return (day.orderBy(F.desc("risk_score"), "farm_code", "town", "crop")
            .limit(top_n)
            .select("farm_code", "town", "crop", "risk_score", "risk_level", "top_factor",
                    F.round("avg_soil_moisture", 3).alias("avg_soil_moisture"),
                    F.round("avg_humidity", 1).alias("avg_humidity"),
                    "affected_mu",
                    lake_level("risk_score").alias("priority")))


def material_dispatch(dws: DataFrame) -> DataFrame:
    day = latest_day_rows(dws)
    a = F.col("_area")
    return (day.groupBy("town")
            .agg(exact_mean("risk_score", 2).alias("avg_risk"),
                 F.sum(F.col("affected_mu").cast(EXACT)).alias("_area"))
            .select("town", "avg_risk",
                    F.round(a, 1).cast("double").alias("affected_mu"),
                    F.ceil(a / params.MU_PER_SORTIE).cast("bigint").alias("drone_sorties"),
                    F.ceil(a / params.MU_PER_AGRONOMIST).cast("bigint").alias("agronomist_needed"),
                    F.round(a * F.lit(params.PESTICIDE_KG_PER_MU).cast(EXACT), 1).cast("double")
                    .alias("pesticide_kg"))
            .orderBy(F.desc("avg_risk"), F.asc("town")))


def calibration(dws: DataFrame) -> DataFrame:
    """Exact P96/P80 of risk_score and the June-September share above them.

    ``percentile`` keeps a value -> count map; scores are rounded to two
    decimals in [0, 100], so the map holds at most 10,001 entries whatever the
    row count. The thresholds enter the share counts as scalar subqueries, so
    the whole result is one aggregate row.
    """
    p96 = dws.agg(F.percentile("risk_score", F.lit(0.96))).scalar()
    p80 = dws.agg(F.percentile("risk_score", F.lit(0.80))).scalar()
    flood = F.month("stat_date").between(6, 9)
    score = F.col("risk_score")
    agg = dws.agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile("risk_score", F.lit(0.96)).alias("p96"),
        F.percentile("risk_score", F.lit(0.80)).alias("p80"),
        F.count_if(flood).alias("flood_rows"),
        F.count_if(flood & (score >= p96)).alias("_hi"),
        F.count_if(flood & (score >= p80) & (score < p96)).alias("_mid"),
    )
    fr = F.col("flood_rows")

    def pct(c: str):
        return F.when(fr > 0, F.round(F.lit(100.0) * F.col(c) / fr, 2)).otherwise(F.lit(0.0))

    return agg.select("rows", "p96", "p80", "flood_rows",
                      pct("_hi").alias("flood_high_pct"), pct("_mid").alias("flood_mid_pct"))


def approx_percentiles(dws: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate P96/P80 with a mergeable quantile sketch (rank error 1/accuracy)."""
    return dws.agg(
        F.percentile_approx("risk_score", [0.96, 0.80], accuracy).alias("_p"),
        F.count(F.lit(1)).alias("rows"),
    ).select(F.col("_p")[0].alias("p96"), F.col("_p")[1].alias("p80"), "rows")


# ------------------------------------------------------ query functions

def ads_town_risk_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Towns ranked by mean farm risk on the latest day."""
    return town_risk_ranking(materialize(dws_farm_daily(spark, root)))


def ads_crop_risk_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Farms per crop and risk level on the latest day."""
    return crop_risk_distribution(materialize(dws_farm_daily(spark, root)))


def ads_risk_trend_30d(spark: SparkSession, root: str) -> DataFrame:
    """County risk trend over the last 30 days."""
    return risk_trend_30d(materialize(dws_farm_daily(spark, root)))


def ads_yield_summary(spark: SparkSession, root: str) -> DataFrame:
    """Yield and loss per crop and year."""
    return yield_summary(cleaned_table(spark, root, "yield_plot_raw"))


def ads_inspection_priority(spark: SparkSession, root: str) -> DataFrame:
    """The 30 riskiest farms of the latest day."""
    return inspection_priority(materialize(dws_farm_daily(spark, root)))


def ads_material_dispatch(spark: SparkSession, root: str) -> DataFrame:
    """Drone sorties, staff and pesticide per town on the latest day."""
    return material_dispatch(materialize(dws_farm_daily(spark, root)))


def threshold_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Score percentiles as level thresholds and the flood-season shares."""
    return calibration(materialize(dws_farm_daily(spark, root)))


def approx_score_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based thresholds for very large histories."""
    return approx_percentiles(dws_farm_daily(spark, root))
