"""Checks on published risk: late data, what scouts found afterwards, and changed cleaning rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from croplake.functions.columns import EXACT, month_key, strict_time
from croplake.operators.dedup import non_survivors, repeated_keys
from croplake.plans import farm_daily as D
from croplake.plans.cleaning import CLEANERS, REASON, survivors
from croplake.plans.dashboard import union_all
from croplake.session import materialize
from croplake.sources.tables import Tables, raw_columns, raw_row_json

TIME_COLUMNS = {"sensor_raw": "collect_time", "weather_raw": "obs_time", "scout_raw": "scout_time"}
SCORE_TOLERANCE = 0.02
OUTCOME_DAYS = 14


def _farm_days(raw: dict[str, DataFrame], repeated: dict[str, DataFrame]) -> DataFrame:
    clean = {name: CLEANERS[name].check(survivors(df, name, repeated[name])) for name, df in raw.items()}
    return D.farm_daily(
        D.sensor_daily_from_tagged(clean["sensor_raw"]),
        D.weather_daily_from_dwd(CLEANERS["weather_raw"].finish(clean["weather_raw"])),
        D.scout_daily_from_dwd(CLEANERS["scout_raw"].finish(clean["scout_raw"])))


def late_data_impact(spark: SparkSession, root: str) -> DataFrame:
    """Farm-days whose risk differs between the rows that landed in their own month and all rows.

    Both versions of the farm-day table meet in one aggregate per farm-day, which
    also matches keys with NULLs.
    """
    t = Tables(spark, root)
    after = {name: t.raw(name) for name in TIME_COLUMNS}
    before = {name: df.filter(month_key(strict_time(TIME_COLUMNS[name])) == F.col("dt")) for name, df in after.items()}
    # Ids that don't repeat in all rows don't repeat in a part of them, so both versions share one count of the ids.
    repeated = {name: materialize(repeated_keys(df, "record_id"), f"repeated-{name}") for name, df in after.items()}
    both = union_all([_farm_days(raw, repeated).select(*D.SENSOR_DAY_KEY, "risk_score", "risk_level", F.lit(late).alias("_late"))
                      for raw, late in ((before, False), (after, True))])
    sides = []
    for late, name in ((False, "before"), (True, "after")):
        here = F.col("_late") == late
        sides += [F.max(F.when(here, F.col("risk_score"))).alias(f"score_{name}"),
                  F.max(F.when(here, F.col("risk_level"))).alias(f"level_{name}"), F.count_if(here).alias(f"_{name}")]
    moved = F.round(F.abs(F.col("score_after") - F.col("score_before")), 2) > SCORE_TOLERANCE
    change = (F.when(F.col("_before") == 0, F.lit("added")).when(F.col("_after") == 0, F.lit("removed"))
              .when(~F.col("level_before").eqNullSafe(F.col("level_after")) | moved, F.lit("changed")))
    return (both.groupBy(*D.SENSOR_DAY_KEY).agg(*sides).withColumn("change", change).filter(F.col("change").isNotNull())
            .select(*D.SENSOR_DAY_KEY, "change", "score_before", "score_after", "level_before", "level_after"))


def risk_score_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Per risk level: farm-days, those scouted in the two weeks after, and the mean incidence found then.

    Each scouted day is counted towards the farm-days it can confirm, so nothing is
    compared beyond equal farm and day.
    """
    found = D.scout_daily(spark, root).filter(F.col("farm_id").isNotNull()).select(
        "farm_id", F.col("avg_incidence").cast(EXACT).alias("_found"),
        F.explode(F.sequence(F.date_sub("stat_date", OUTCOME_DAYS), F.date_sub("stat_date", 1))).alias("stat_date"))
    outcome = found.groupBy("farm_id", "stat_date").agg(F.avg("_found").alias("_outcome"))
    days = D.dws_farm_daily(spark, root).select("farm_id", "stat_date", "risk_level")
    return days.join(outcome, ["farm_id", "stat_date"], "left").groupBy("risk_level").agg(
        F.count(F.lit(1)).alias("farm_days"), F.count("_outcome").alias("checked_days"),
        F.round(F.avg("_outcome"), 3).cast("double").alias("next_incidence"))


def replay_repeats(raw: DataFrame, table: str) -> DataFrame:
    """Removed repeats that differ from the row kept of their record_id and pass the table's rules; equal rows once."""
    columns = raw_columns(table)
    kept = materialize(survivors(raw, table).filter(F.col("_copies") > 1), f"repeated-{table}")
    differing = non_survivors(raw, kept, "record_id", columns).select(*columns).distinct()
    return CLEANERS[table].check(differing.withColumn("raw_row", raw_row_json(table))).filter(F.col(REASON).isNull()).select(
        F.lit(table).alias("table_name"), "record_id", F.lit("duplicate").alias("reason"), "raw_row")


def quarantine_replay(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined rows that would be kept if only rows equal in every column were repeats."""
    t = Tables(spark, root)
    return union_all([replay_repeats(t.raw(name), name) for name in CLEANERS])
