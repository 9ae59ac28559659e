"""Raw landing tables -> cleaned tables, quality counts and quarantine.

Each raw table goes through one shuffle: the survivor aggregate on
``record_id`` (see ``operators.dedup``). Everything after it is narrow
(parsing, bounds, reason tagging), so the cleaned table, its quality counts
and its quarantine are projections of one tagged frame. A survivor whose
``_reason`` is NULL is kept; otherwise ``_reason`` is the first failing rule.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from croplake import params
from croplake.functions.columns import in_range, month_key, null_outside, strict_time
from croplake.operators.dedup import COPIES, first_per_key, non_survivors, rows_near
from croplake.session import materialize
from croplake.sources.tables import ROW_ID_COLUMNS, Tables, raw_columns

REASON = "_reason"

SENSOR_OUT = [
    "record_id", "device_id", "farm_id", "farm_code", "town_code", "town", "crop",
    "collect_time", "soil_moisture", "soil_temp", "soil_ph", "light_lux", "nitrogen",
    "phosphorus", "potassium", "battery_pct", "stat_date", "dt", "is_outlier",
]
WEATHER_OUT = [
    "record_id", "station_id", "town_code", "town", "obs_time", "temperature", "humidity",
    "rainfall_mm", "wind_speed", "sunshine_index", "pressure_hpa", "stat_date", "dt",
]
SCOUT_OUT = [
    "record_id", "farm_id", "farm_code", "town_code", "town", "crop", "scout_time",
    "disease_name", "incidence_rate", "severity", "sample_points", "affected_mu",
    "scout_source", "reporter", "stat_date", "dt",
]
YIELD_OUT = raw_columns("yield_plot_raw")


def _reason(*rules: tuple[Column, str]) -> Column:
    expr = None
    for cond, label in rules:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def survivors(raw: DataFrame, table: str, repeated: DataFrame | None = None) -> DataFrame:
    """One row per record_id: the first by all raw columns, then row identity. ``repeated``: see ``first_per_key``."""
    ids = [c for c in ROW_ID_COLUMNS if c in raw.columns]
    return first_per_key(raw, "record_id", raw_columns(table), ids, repeated=repeated)


# ---------------------------------------------------------------- sensor

def tag_sensor(raw: DataFrame) -> DataFrame:
    """One row per sensor record_id, checked."""
    return check_sensor(survivors(raw, "sensor_raw"))


def check_sensor(s: DataFrame) -> DataFrame:
    """Parsed and bounded values of sensor rows, and the first rule that drops a row."""
    lo, hi = params.SENSOR_BOUNDS["soil_moisture"]
    t = strict_time("collect_time")
    s = s.withColumns({
        "_raw_moisture": F.col("soil_moisture"),
        "collect_time": t,
    })
    s = s.withColumns({
        "is_outlier": (~in_range("_raw_moisture", lo, hi)).cast("int"),
        **{c: null_outside(c, *b) for c, b in params.SENSOR_BOUNDS.items()},
        "stat_date": F.to_date("collect_time"),
        "dt": month_key("collect_time"),
        REASON: _reason(
            (F.col("collect_time").isNull(), "bad_time"),
            (F.col("farm_id").isNull(), "missing_key"),
            (F.col("_raw_moisture").isNull(), "missing_measure"),
            (~in_range("_raw_moisture", lo, hi), "out_of_range"),
        ),
    })
    return s


def dwd_sensor_from_tagged(tagged: DataFrame) -> DataFrame:
    return tagged.filter(F.col(REASON).isNull()).select(*SENSOR_OUT)


# --------------------------------------------------------------- weather

def tag_weather(raw: DataFrame) -> DataFrame:
    """One row per weather record_id, checked."""
    return check_weather(survivors(raw, "weather_raw"))


def check_weather(s: DataFrame) -> DataFrame:
    """Parsed and bounded values of weather rows, and the first rule that drops a row."""
    rlo, rhi = params.RAINFALL_BOUNDS
    s = s.withColumn("obs_time", strict_time("obs_time"))
    return s.withColumns({
        **{c: null_outside(c, *b) for c, b in params.WEATHER_BOUNDS.items()},
        "rainfall_mm": F.coalesce(null_outside("rainfall_mm", rlo, rhi), F.lit(0.0)),
        "stat_date": F.to_date("obs_time"),
        "dt": month_key("obs_time"),
        REASON: _reason(
            (F.col("obs_time").isNull(), "bad_time"),
            (F.col("town_code").isNull(), "missing_key"),
        ),
    })


def dwd_weather_from_tagged(tagged: DataFrame) -> DataFrame:
    """Kept weather rows with temperature/humidity gaps filled by the town mean.

    The town means are a grouped aggregate joined back (AQE broadcasts it at
    run time when small); a window partitioned by town would send each town's
    whole history through one task.
    """
    kept = tagged.filter(F.col(REASON).isNull())
    means = kept.groupBy("town_code").agg(
        F.avg("temperature").alias("_town_temp"), F.avg("humidity").alias("_town_hum"))
    return (kept.join(means, "town_code", "left")
            .withColumns({
                "temperature": F.coalesce("temperature", "_town_temp"),
                "humidity": F.coalesce("humidity", "_town_hum"),
                "wind_speed": F.coalesce("wind_speed", F.lit(0.0)),
            })
            .select(*WEATHER_OUT))


# ----------------------------------------------------------------- scout

def tag_scout(raw: DataFrame) -> DataFrame:
    """One row per scout record_id, checked."""
    return check_scout(survivors(raw, "scout_raw"))


def check_scout(s: DataFrame) -> DataFrame:
    """Parsed and bounded values of scout rows, and the first rule that drops a row."""
    lo, hi = params.INCIDENCE_BOUNDS
    s = s.withColumn("scout_time", strict_time("scout_time"))
    return s.withColumns({
        "affected_mu": F.when(F.col("affected_mu") >= 0, F.col("affected_mu")).otherwise(F.lit(0.0)),
        "stat_date": F.to_date("scout_time"),
        "dt": month_key("scout_time"),
        REASON: _reason(
            (F.col("scout_time").isNull(), "bad_time"),
            (F.col("incidence_rate").isNull(), "missing_measure"),
            (~in_range("incidence_rate", lo, hi), "out_of_range"),
        ),
    })


def dwd_scout_from_tagged(tagged: DataFrame) -> DataFrame:
    return tagged.filter(F.col(REASON).isNull()).select(*SCOUT_OUT)


# ----------------------------------------------------------------- yield

def tag_yield(raw: DataFrame) -> DataFrame:
    """One row per yield record_id, checked."""
    return check_yield(survivors(raw, "yield_plot_raw"))


def check_yield(s: DataFrame) -> DataFrame:
    """Parsed and bounded values of yield rows, and the first rule that drops a row."""
    ylo, yhi = params.YIELD_OPEN_BOUNDS
    llo, lhi = params.LOSS_BOUNDS
    y, loss = F.col("actual_yield_kg_per_mu"), F.col("loss_rate")
    return s.withColumn(REASON, _reason(
        (y.isNull() | loss.isNull(), "missing_measure"),
        (~((y > ylo) & (y < yhi) & loss.between(llo, lhi)), "out_of_range"),
    ))


def dwd_yield_from_tagged(tagged: DataFrame) -> DataFrame:
    return tagged.filter(F.col(REASON).isNull()).select(*YIELD_OUT)


# ------------------------------------------------------------ registry

@dataclass(frozen=True)
class Cleaner:
    table: str
    check: callable
    tag: callable
    finish: callable


CLEANERS = {
    "sensor_raw": Cleaner("sensor_raw", check_sensor, tag_sensor, dwd_sensor_from_tagged),
    "weather_raw": Cleaner("weather_raw", check_weather, tag_weather, dwd_weather_from_tagged),
    "scout_raw": Cleaner("scout_raw", check_scout, tag_scout, dwd_scout_from_tagged),
    "yield_plot_raw": Cleaner("yield_plot_raw", check_yield, tag_yield, dwd_yield_from_tagged),
}


def quality_row(tagged: DataFrame, table: str) -> DataFrame:
    """raw / duplicates_removed / invalid_removed / kept for one tagged table.

    raw = sum of copies over keys, duplicates = raw - keys, kept = untagged
    survivors: one aggregate over the (already shuffled) survivor frame.
    """
    agg = tagged.agg(
        F.sum(COPIES).cast("bigint").alias("raw"),
        F.count(F.lit(1)).alias("_keys"),
        F.count_if(F.col(REASON).isNull()).alias("kept"),
    )
    raw = F.coalesce(F.col("raw"), F.lit(0).cast("bigint"))
    return agg.select(
        F.lit(table).alias("table_name"),
        raw.alias("raw"),
        (raw - F.col("_keys")).alias("duplicates_removed"),
        (F.col("_keys") - F.col("kept")).alias("invalid_removed"),
        F.col("kept"),
        F.when(raw > 0, F.round(F.lit(100.0) * F.col("kept") / raw, 2))
         .otherwise(F.lit(0.0)).alias("kept_pct"),
    )


def quarantine_of(raw: DataFrame, tagged: DataFrame, table: str) -> DataFrame:
    """Removed raw rows with their reason: losing copies plus dropped survivors.

    Both parts need only the survivors of repeated ids or with a failing rule
    (a small share of the table); that subset is written once and read by both,
    so the survivor pipeline is not run twice.
    """
    cols = raw_columns(table)
    ids = [c for c in ROW_ID_COLUMNS if c in raw.columns]
    flagged = materialize(
        tagged.filter((F.col(COPIES) > 1) | F.col(REASON).isNotNull())
        .select("record_id", *ids, COPIES, REASON), f"quarantine-{table}")
    raw = rows_near(raw, "record_id", flagged)
    dups = non_survivors(raw, flagged, "record_id", ids).select(
        F.lit(table).alias("table_name"), "record_id", F.lit("duplicate").alias("reason"),
        F.to_json(F.struct(*cols)).alias("raw_row"))
    # Survivors were rewritten (parsed, bounded); rebuild their raw text from
    # the raw frame so the quarantine holds the row as it arrived.
    dropped_ids = flagged.filter(F.col(REASON).isNotNull()).select(
        F.col("record_id").alias("_k"), *[F.col(c).alias(f"_s{c}") for c in ids], REASON)
    cond = F.col("record_id").eqNullSafe(F.col("_k"))
    for c in ids:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_s{c}"))
    dropped = raw.join(dropped_ids, cond, "inner").select(
        F.lit(table).alias("table_name"), "record_id", F.col(REASON).alias("reason"),
        F.to_json(F.struct(*cols)).alias("raw_row"))
    return dups.unionByName(dropped)


# ------------------------------------------------------ query functions

def cleaned_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The cleaned version of a raw table (``table`` is the raw table name)."""
    c = CLEANERS[table]
    return c.finish(c.tag(Tables(spark, root).raw(table)))


def dwd_sensor_clean(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned soil-sensor readings (one row per kept record)."""
    return cleaned_table(spark, root, "sensor_raw")


def dwd_weather_clean(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned hourly town weather with gaps filled from the town mean."""
    return cleaned_table(spark, root, "weather_raw")


def dwd_scout_clean(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned pest and disease scouting visits."""
    return cleaned_table(spark, root, "scout_raw")


def dwd_yield_clean(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned harvest test-plot records."""
    return cleaned_table(spark, root, "yield_plot_raw")


def data_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows read, repeats removed, invalid removed and kept per raw table."""
    t = Tables(spark, root)
    parts = [quality_row(CLEANERS[name].tag(t.raw(name)), name) for name in CLEANERS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quarantine_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every removed raw row with the first failing rule as reason."""
    t = Tables(spark, root)
    out = None
    for name, c in CLEANERS.items():
        raw = t.raw(name)
        q = quarantine_of(raw, c.tag(raw), name)
        out = q if out is None else out.unionByName(q)
    return out
