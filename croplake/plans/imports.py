"""Farm-list uploads, online sensor import and dataset export.

Upload lines are validated with column expressions (no per-line Python);
"last accepted line per name wins" is a max-by aggregate on the line order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from croplake import params
from croplake.functions.columns import plain_decimal, strict_time
from croplake.operators.latest import last_n_per_key
from croplake.operators.numbering import numbered
from croplake.sources.tables import Tables

# Fields an updated farm gets reset to (its polygon, soil, irrigation, score, level).
RESET_ON_UPDATE = {"polygon_json": "[]", "soil_type": params.IMPORT_DEFAULT_SOIL,
                   "irrigation_level": params.IMPORT_DEFAULT_IRRIGATION,
                   "current_risk_score": 0.0, "risk_level": params.LOW}
TEXT_FIELDS = ("name", "town", "crop", "area_mu", "lat", "lng", "owner")
# White space removed at both ends of uploaded text: ASCII and Unicode spaces,
# including the ideographic space common in Chinese input.
_EDGE_SPACE = r"^[\s\u00a0\u3000]+|[\s\u00a0\u3000]+$"


def trim_all(c: Column | str) -> Column:
    return F.regexp_replace(F.col(c) if isinstance(c, str) else c, _EDGE_SPACE, "")


def validated_lines(lines: DataFrame, farms: DataFrame) -> DataFrame:
    """Upload lines with trimmed text, parsed numbers and the first failing rule."""
    crops = farms.select(F.col("crop").alias("_crop")).distinct().withColumn("_known", F.lit(True))
    t = lines.withColumns({c: trim_all(c) for c in TEXT_FIELDS})
    t = t.withColumns({f"{c}_num": plain_decimal(c) for c in ("area_mu", "lat", "lng")})
    t = t.join(crops, F.col("crop") == F.col("_crop"), "left")
    reason = (F.when(F.col("_known").isNull(), F.lit("unknown_crop"))
              .when(F.col("area_mu_num").isNull(), F.lit("bad_area_mu"))
              .when(F.col("lat_num").isNull(), F.lit("bad_lat"))
              .when(F.col("lng_num").isNull(), F.lit("bad_lng")))
    return t.withColumn("reason", reason).drop("_crop", "_known")


def upsert_rows(lines: DataFrame, farms: DataFrame) -> DataFrame:
    ok = validated_lines(lines, farms).filter(F.col("reason").isNull())
    order = F.struct("uploaded_at", "file_name", "line_no")
    vals = ["town", "crop", "area_mu_num", "lat_num", "lng_num", "owner", "file_name", "line_no"]
    last = ok.groupBy("name").agg(F.max_by(F.struct(*vals), order).alias("_v"))
    existing = farms.groupBy(F.col("name").alias("_name")).agg(F.min("farm_id").alias("_fid"))
    j = last.join(existing, F.col("name") == F.col("_name"), "left")
    next_id = farms.agg(F.max("farm_id")).scalar()
    # New ids follow the current maximum in name order.
    new = numbered(j.where("_fid IS NULL"), ["name"], "farm_id", F.coalesce(next_id, F.lit(0)))
    j = j.where("_fid IS NOT NULL").withColumn("farm_id", F.col("_fid")).unionByName(new)
    owner = F.when(F.coalesce(F.col("_v.owner"), F.lit("")) == "", F.lit(params.IMPORT_DEFAULT_OWNER)) \
        .otherwise(F.col("_v.owner"))
    return j.select(
        "name", F.when(F.col("_fid").isNotNull(), F.lit("updated")).otherwise(F.lit("inserted")).alias("outcome"),
        F.col("farm_id").cast("bigint").alias("farm_id"),
        F.col("_v.town").alias("town"), F.col("_v.crop").alias("crop"),
        F.col("_v.area_mu_num").alias("area_mu"), F.col("_v.lat_num").alias("lat"),
        F.col("_v.lng_num").alias("lng"), owner.alias("owner"),
        F.col("_v.file_name").alias("source_file"), F.col("_v.line_no").alias("source_line"))


def farm_import_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Per uploaded farm name: updated or inserted, with the winning line's values."""
    t = Tables(spark, root)
    return upsert_rows(t.farm_import, t.farms)


def merged_farm_table(farms: DataFrame, upserts: DataFrame) -> DataFrame:
    """The farm table after an upload: matched farms take the line's values
    and reset fields; new names are appended."""
    u = upserts.select("farm_id", "outcome", *[F.col(c).alias(f"_u_{c}") for c in
                                                ("name", "town", "crop", "area_mu", "lat", "lng", "owner")])
    j = farms.join(u.filter(F.col("outcome") == "updated"), "farm_id", "left")
    hit = F.col("outcome").isNotNull()
    line_cols = ("name", "town", "crop", "area_mu", "lat", "lng", "owner")

    def merged(c: str) -> Column:
        if c in line_cols:
            return F.when(hit, F.col(f"_u_{c}")).otherwise(F.col(c)).alias(c)
        if c in RESET_ON_UPDATE:
            return F.when(hit, F.lit(RESET_ON_UPDATE[c])).otherwise(F.col(c)).alias(c)
        return F.col(c)

    updated = j.select(*[merged(c) for c in farms.columns])
    inserted = upserts.filter(F.col("outcome") == "inserted").select(
        "farm_id", F.lit(None).cast("string").alias("farm_code"), "name",
        F.lit(None).cast("string").alias("town_code"), "town", "crop", "area_mu", "lat", "lng",
        F.lit("[]").alias("polygon_json"), F.lit(params.IMPORT_DEFAULT_SOIL).alias("soil_type"),
        F.lit(params.IMPORT_DEFAULT_IRRIGATION).alias("irrigation_level"), "owner",
        F.lit(0.0).alias("current_risk_score"), F.lit(params.LOW).alias("risk_level"),
        F.current_timestamp().alias("created_at"))
    return updated.unionByName(inserted)


def farm_import_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Rejected upload lines with the first failing rule."""
    t = Tables(spark, root)
    v = validated_lines(t.farm_import, t.farms)
    return v.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "reason")


def import_report(spark: SparkSession, root: str) -> DataFrame:
    """inserted / updated / rejected counts of an upload batch and its first 20 reasons."""
    t = Tables(spark, root)
    v = validated_lines(t.farm_import, t.farms)
    up = upsert_rows(t.farm_import, t.farms)
    first = v.filter(F.col("reason").isNotNull()).orderBy("uploaded_at", "file_name", "line_no").limit(20)
    return up.agg(F.count_if(F.col("outcome") == "inserted").alias("inserted"),
                  F.count_if(F.col("outcome") == "updated").alias("updated")).select(
        "*", v.agg(F.count_if(F.col("reason").isNotNull())).scalar().alias("rejected"),
        first.agg(F.collect_list(F.format_string("%s:%d %s", "file_name", "line_no", "reason"))).scalar()
        .alias("first_reasons"))


def import_preview(spark: SparkSession, root: str) -> DataFrame:
    """The first five data lines of each uploaded file as text."""
    lines = Tables(spark, root).farm_import
    first = last_n_per_key(lines, "file_name", [F.asc("line_no")], 5)
    return first.select("file_name", "line_no",
                        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in TEXT_FIELDS])


def safe_name(file_name: Column | str) -> Column:
    """Stored name of an upload: last path part, unsafe characters as '_',
    at most 120 characters, 'upload.csv' when nothing is left."""
    f = F.col(file_name) if isinstance(file_name, str) else file_name
    base = F.element_at(F.split(f, "/", -1), -1)
    cleaned = F.regexp_replace(base, r"[^\p{L}\p{N}_.\-\x{4E00}-\x{9FFF}]", "_")
    cut = F.substring(cleaned, 1, 120)
    return F.when(F.coalesce(cut, F.lit("")) == "", F.lit("upload.csv")).otherwise(cut)


def upload_file_names(spark: SparkSession, root: str) -> DataFrame:
    """Safe stored name, CSV acceptance and line count per uploaded file."""
    lines = Tables(spark, root).farm_import
    per_file = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"))
    s = safe_name("file_name")
    return per_file.select("file_name", s.alias("safe_name"),
                           F.lower(s).endswith(".csv").alias("is_csv"), "lines")


# ------------------------------------------------------- sensor import

def sensor_import(raw: DataFrame, farms: DataFrame) -> DataFrame:
    """Every raw reading with the import outcome: accepted values or a reason."""
    known = farms.select("farm_id").withColumn("_known", F.lit(True))
    j = raw.join(known, "farm_id", "left")
    ts = strict_time("collect_time")
    reason = (F.when(F.col("farm_id").isNull() | F.col("_known").isNull(), F.lit("unknown_farm"))
              .when(ts.isNull(), F.lit("bad_time"))
              .when(F.col("soil_moisture").isNull(), F.lit("missing_soil_moisture")))
    d = params.SENSOR_IMPORT_DEFAULTS
    return j.select(
        "record_id", "farm_id", ts.alias("recorded_at"),
        (F.col("soil_moisture") * 100).alias("soil_moisture"),
        F.coalesce("soil_temp", F.lit(d["soil_temperature"])).alias("soil_temperature"),
        F.coalesce("soil_ph", F.lit(d["ph"])).alias("ph"),
        F.coalesce("light_lux", F.lit(d["light_intensity"])).alias("light_intensity"),
        F.coalesce("nitrogen", F.lit(d["nitrogen"])).alias("nitrogen"),
        F.coalesce("phosphorus", F.lit(d["phosphorus"])).alias("phosphorus"),
        F.coalesce("potassium", F.lit(d["potassium"])).alias("potassium"),
        F.lit(False).alias("anomaly_flag"), reason.alias("reason"))


def sensor_records_append(spark: SparkSession, root: str) -> DataFrame:
    """Accepted raw readings as online sensor rows (percent moisture, defaults)."""
    t = Tables(spark, root)
    return sensor_import(t.sensor_raw, t.farms).filter(F.col("reason").isNull()).drop("reason")


def sensor_import_report(spark: SparkSession, root: str) -> DataFrame:
    """Inserted and rejected counts of the sensor import, by reason."""
    t = Tables(spark, root)
    s = sensor_import(t.sensor_raw, t.farms)
    return s.groupBy(F.coalesce("reason", F.lit("inserted")).alias("outcome")) \
        .agg(F.count(F.lit(1)).alias("rows"))


# -------------------------------------------------------------- export

def farm_export(farms: DataFrame) -> DataFrame:
    return farms.select(F.col("farm_id").alias("id"), "name", "town",
                        F.coalesce("crop", F.lit("")).alias("crop"), "area_mu", "lat", "lng",
                        "risk_level", F.col("current_risk_score").alias("risk_score"))


def farm_export_csv(spark: SparkSession, root: str) -> DataFrame:
    """The farm dataset with the download's columns."""
    return farm_export(Tables(spark, root).farms)
