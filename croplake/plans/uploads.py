"""Uploaded weather, pest reports and yields, and the download files of the online datasets.

Every uploaded line gets an outcome: its values with defaults filled in, or the
first field that cannot be used. Lines are checked by column expressions only.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from croplake.functions.columns import plain_decimal
from croplake.plans.imports import sensor_records_append, trim_all
from croplake.session import new_run_dir
from croplake.sinks.files import write_csv_parts
from croplake.sources.tables import Tables

REASONS_SHOWN = 20


class Field(NamedTuple):
    """A field of an upload line: its parsed value, whether text for it was given, and its default.

    Without a default the field is required. Plain texts are never invalid.
    """

    name: str
    value: Column
    given: Column
    default: Column | None = None


def _text(name: str) -> Column:
    """The trimmed text, NULL when blank."""
    return F.nullif(trim_all(name), F.lit(""))


def _calendar_date(text: Column) -> Column:
    """yyyy-M-d or yyyy/M/d as a date, NULL unless it is a real one."""
    return F.when(text.rlike(r"^\d{4}(-\d{1,2}-|/\d{1,2}/)\d{1,2}$"),
                  F.try_to_timestamp(F.replace(text, F.lit("/"), F.lit("-")), F.lit("yyyy-M-d")).cast("date"))


def text(name: str, default: str | None = None) -> Field:
    return Field(name, _text(name), _text(name).isNotNull(), None if default is None else F.lit(default))


def number(name: str, default: float | Column | None = None) -> Field:
    default = F.lit(default) if isinstance(default, (int, float)) else default
    return Field(name, plain_decimal(_text(name)), _text(name).isNotNull(), default)


def day(name: str) -> Field:
    return Field(name, _calendar_date(_text(name)), _text(name).isNotNull())


def known_farm() -> Field:
    return Field("farm_id", F.when(F.col("_known"), F.col("farm_id")), F.col("farm_id").isNotNull())


def checked_lines(lines: DataFrame, checks: list[Field], columns: list[str], texts: list[Field] = ()) -> DataFrame:
    """file_name, line_no, outcome, rejected_field, and ``columns``, NULL on rejected lines.

    ``checks`` are tried in order; ``texts`` cannot fail.
    """
    failed = [F.when((f.given & f.value.isNull()) | (~f.given if f.default is None else F.lit(False)), F.lit(f.name))
              for f in checks]
    fields = {f.name: f.value if f.default is None else F.coalesce(f.value, f.default) for f in [*checks, *texts]}
    rejected = F.col("_rejected")
    return lines.withColumn("_rejected", F.coalesce(*failed)).select(
        "file_name", "line_no", F.when(rejected.isNull(), F.lit("inserted")).otherwise(F.lit("rejected")).alias("outcome"),
        rejected.alias("rejected_field"), *[F.when(rejected.isNull(), fields[c]).alias(c) for c in columns])


def _lines(t: Tables, dataset: str, with_farms: bool = True) -> DataFrame:
    lines = t.import_lines.filter(F.col("dataset") == dataset)
    if not with_farms:
        return lines
    return lines.join(t.farms.select("farm_id").distinct().withColumn("_known", F.lit(True)), "farm_id", "left")


WEATHER = ["town", "record_date", "temperature", "humidity", "rainfall", "wind_speed", "sunshine_hours", "weather_type"]
PEST = ["farm_id", "crop", "report_date", "disease_name", "severity", "affected_area_mu", "confidence", "source", "status"]
YIELD = ["farm_id", "crop", "year", "season", "yield_kg_per_mu", "predicted_yield_kg_per_mu", "loss_rate"]


def weather_records_import(spark: SparkSession, root: str) -> DataFrame:
    """Uploaded town weather, line by line: the record to add, or the field that is wrong."""
    checks = [day("record_date"), number("temperature"), number("humidity"), number("rainfall"),
              number("wind_speed", 0.0), number("sunshine_hours", 0.0)]
    return checked_lines(_lines(Tables(spark, root), "weather", with_farms=False), checks, WEATHER,
                         [text("town", ""), text("weather_type", "多云")])


def pest_reports_import(spark: SparkSession, root: str) -> DataFrame:
    """Uploaded pest and disease reports, line by line: the report to add, or the field that is wrong."""
    checks = [known_farm(), text("crop"), day("report_date"), number("affected_area_mu", 0.0), number("confidence", 0.8)]
    return checked_lines(_lines(Tables(spark, root), "pest"), checks, PEST, [
        text("disease_name", ""), text("severity", "轻"), text("source", "导入数据"), text("status", "待复核")])


def yield_records_import(spark: SparkSession, root: str) -> DataFrame:
    """Uploaded yield records, line by line: the record to add, or the field that is wrong."""
    harvested = number("yield_kg_per_mu")
    year = Field("year", plain_decimal(_text("year")).try_cast("int"), _text("year").isNotNull())
    checks = [known_farm(), harvested, text("crop"), year,
              number("predicted_yield_kg_per_mu", harvested.value), number("loss_rate", 0.0)]
    return checked_lines(_lines(Tables(spark, root), "yield"), checks, YIELD, [text("season", "夏")])


def upload_report(lines: DataFrame) -> DataFrame:
    """One row: inserted and rejected lines, and the first reasons in file order."""
    bad = F.col("outcome") == "rejected"
    first = lines.filter(bad).orderBy("file_name", "line_no").limit(REASONS_SHOWN).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("file_name", "line_no", "rejected_field"))),
                    lambda x: F.format_string("%s:%d %s", x["file_name"], x["line_no"], x["rejected_field"])))
    return lines.agg(F.count_if(~bad).alias("inserted"), F.count_if(bad).alias("rejected")).select("*", first.scalar().alias("first_reasons"))


# ------------------------------------------------------------ downloads

def download_datasets(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The four downloads with their columns."""
    def inserted(lines: DataFrame, columns: list[str]) -> DataFrame:
        return lines.filter(F.col("outcome") == "inserted").select(*columns)

    return {
        "weather_records": Tables(spark, root).town_weather.select(*WEATHER),
        "sensor_records": sensor_records_append(spark, root).drop("record_id"),
        "pest_disease_reports": inserted(pest_reports_import(spark, root), PEST),
        "yield_records": inserted(yield_records_import(spark, root), YIELD),
    }


def dataset_export_run(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Writes each dataset as a folder of headed CSV files below ``out``; returns header and rows written of each.

    All of them grow with the records kept, so many tasks write them. ``out`` defaults to a new folder
    below the shared one.
    """
    out = out or new_run_dir(spark, "downloads")
    written = []
    for name, rows in download_datasets(spark, root).items():
        seen = Observation(name)
        write_csv_parts(rows.observe(seen, F.count(F.lit(1)).alias("rows")), f"{out}/{name}", bom=True, escape='"')
        written.append((name, ",".join(rows.columns), seen.get["rows"]))
    return spark.createDataFrame(written, "dataset string, header string, row_count bigint")
