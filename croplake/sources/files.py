"""Readers for file-based inputs: Markdown documents, VOC XML annotations,
class and split lists, uploaded CSV files, and tables behind a SQL database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Required columns of each uploadable dataset ("custom" accepts any columns).
UPLOAD_REQUIRED = {
    "farms": ["name", "town", "crop", "area_mu", "lat", "lng"],
    "weather_records": ["town", "record_date", "temperature", "humidity", "rainfall"],
    "sensor_records": ["farm_id", "recorded_at", "soil_moisture", "soil_temperature", "ph"],
    "pest_disease_reports": ["farm_id", "crop_id", "report_date", "disease_name"],
    "yield_records": ["farm_id", "crop_id", "year", "yield_kg_per_mu"],
}

_BOX = T.StructType([T.StructField(c, T.DoubleType()) for c in ("xmin", "ymin", "xmax", "ymax")])
VOC_SCHEMA = T.StructType([
    T.StructField("filename", T.StringType()),
    T.StructField("size", T.StructType([T.StructField("width", T.DoubleType()),
                                        T.StructField("height", T.DoubleType())])),
    T.StructField("object", T.ArrayType(T.StructType([T.StructField("name", T.StringType()),
                                                      T.StructField("bndbox", _BOX)]))),
])


def read_markdown_docs(spark: SparkSession, folder: str) -> DataFrame:
    """One row per ``*.md`` file: source path, title (first '#' line, else the
    file name without extension) and whole content."""
    from croplake.plans.knowledge import doc_title
    df = spark.read.text(f"{folder.rstrip('/')}/*.md", wholetext=True)
    src = F.col("_metadata.file_path")
    return df.select(src.alias("source"),
                     doc_title(F.col("value"), F.lit(None).cast("string"), src).alias("title"),
                     F.col("value").alias("content"))


def read_voc_annotations(spark: SparkSession, folder: str, split: str | None = None) -> DataFrame:
    """VOC XML files (one ``<annotation>`` each) as (split, image_id, width,
    height, objects) rows; sizes below 1 are read as 1."""
    df = (spark.read.format("xml").option("rowTag", "annotation").schema(VOC_SCHEMA)
          .load(f"{folder.rstrip('/')}/*.xml"))
    objects = F.transform(F.coalesce(F.col("object"), F.array()), lambda o: F.struct(
        F.trim(o["name"]).alias("name"), o["bndbox"]["xmin"].alias("xmin"), o["bndbox"]["ymin"].alias("ymin"),
        o["bndbox"]["xmax"].alias("xmax"), o["bndbox"]["ymax"].alias("ymax")))
    return df.select(F.lit(split).cast("string").alias("split"),
                     F.regexp_replace(F.col("filename"), r"\.[^.]*$", "").alias("image_id"),
                     F.greatest(F.coalesce(F.col("size.width"), F.lit(1.0)), F.lit(1.0)).cast("int").alias("width"),
                     F.greatest(F.coalesce(F.col("size.height"), F.lit(1.0)), F.lit(1.0)).cast("int").alias("height"),
                     objects.alias("objects"))


def read_class_list(spark: SparkSession, path: str, expected: int | None = None) -> DataFrame:
    """Lines 'N name' of a 1-based class list as (class_id 0-based, name),
    ordered by N; other lines are skipped. The list is small (one row per class).
    With ``expected``, a list of any other length is refused with a ValueError."""
    lines = spark.read.text(path)
    pattern = r"^\s*(\d+)\s+(.+?)\s*$"
    parsed = lines.select(F.regexp_extract("value", pattern, 1).alias("n"),
                          F.regexp_replace(F.regexp_extract("value", pattern, 2), r"\s+", " ").alias("name"))
    parsed = parsed.filter(F.col("n") != "").withColumn("n", F.col("n").cast("int"))
    if expected is not None and (found := parsed.count()) != expected:
        raise ValueError(f"{path} lists {found} classes instead of {expected}")
    return parsed.select((F.row_number().over(Window.orderBy("n")) - 1).cast("int").alias("class_id"), "name")


def read_split_list(spark: SparkSession, path: str) -> DataFrame:
    """Image ids of a split file: the first token of every non-blank line."""
    lines = spark.read.text(path).select(F.trim("value").alias("v")).filter(F.col("v") != "")
    return lines.select(F.split("v", r"\s+")[0].alias("image_id"))


def check_upload(spark: SparkSession, path: str, dataset: str = "custom") -> DataFrame:
    """Header check of an uploaded CSV: column names (trimmed), required
    columns missing for the dataset, and whether any data line exists."""
    df = spark.read.option("header", "true").csv(path)
    columns = [c.strip() for c in df.columns]
    missing = [c for c in UPLOAD_REQUIRED.get(dataset, []) if c not in columns]
    has_rows = df.limit(1).count() > 0
    return spark.createDataFrame([(dataset, columns, missing, has_rows)],
                                 "dataset string, columns array<string>, missing array<string>, has_rows boolean")


def read_sql(spark: SparkSession, url: str, query: str, **options: str) -> DataFrame:
    """Rows of a SQL query run by a database (joins and projections stay in the
    query, so the database does them). ``options`` are JDBC options such as
    user, password, driver, fetchsize or partitionColumn/lowerBound/upperBound/
    numPartitions for parallel reads."""
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()
