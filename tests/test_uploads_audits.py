"""Uploads, downloads, new alerts, and the checks on published risk."""

from __future__ import annotations

import datetime as dt
import glob

import pandas as pd
import pytest
from pyspark.sql import functions as F

from croplake import schemas
from croplake.operators.numbering import numbered
from croplake.plans import audits, farm_daily, uploads
from croplake.plans.cleaning import CLEANERS, REASON, cleaned_table
from croplake.sources.tables import Tables, raw_columns


def _upload(spark, root: str, dataset: str, lines: list[dict], farms: list[int] = ()) -> None:
    """Writes made-up upload lines and farms as the tables that the imports read."""
    rows = [{"file_name": "a.csv", "line_no": i + 2, "dataset": dataset, **x} for i, x in enumerate(lines)]
    names = schemas.IMPORT_LINES.fieldNames()
    spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schemas.IMPORT_LINES).write.parquet(f"{root}/import_lines.parquet")
    n = len(schemas.FARMS) - 1
    spark.createDataFrame([(f, *[None] * n) for f in farms], schemas.FARMS).write.parquet(f"{root}/farms.parquet")


def test_weather_lines(spark, scratch):
    good = {"record_date": " 2025/5/7 ", "temperature": "21.5", "humidity": "60", "rainfall": "0"}
    _upload(spark, scratch, "weather", [
        good, {**good, "record_date": "2025-06-31"}, {**good, "humidity": " "}, {**good, "wind_speed": "12,5"},
        {**good, "town": "　东镇 ", "weather_type": "雨", "sunshine_hours": "-1.5"}, {**good, "record_date": "2025/5-7", "rainfall": "x"}])
    got = [tuple(r)[1:] for r in uploads.weather_records_import(spark, scratch).orderBy("line_no").collect()]
    day, empty = dt.date(2025, 5, 7), (None,) * 8
    assert got == [
        (2, "inserted", None, "", day, 21.5, 60.0, 0.0, 0.0, 0.0, "多云"), (3, "rejected", "record_date", *empty),
        (4, "rejected", "humidity", *empty), (5, "rejected", "wind_speed", *empty),
        (6, "inserted", None, "东镇", day, 21.5, 60.0, 0.0, 0.0, -1.5, "雨"), (7, "rejected", "record_date", *empty)]


def test_downloads_read_back(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    report = {r["dataset"]: r for r in uploads.dataset_export_run(spark, root, scratch).collect()}
    for name, rows in uploads.download_datasets(spark, root).items():
        # An empty cell is NULL; a quoted one is an empty text, which a null marker that never occurs keeps apart.
        back = spark.read.csv(f"{scratch}/{name}", header=True, schema=rows.schema, multiLine=True, escape='"', nullValue="no value")
        assert report[name]["row_count"] == rows.count() == back.count()
        assert rows.exceptAll(back).count() == 0


def test_downloads_are_written_by_many_tasks(spark, scratch, monkeypatch):
    rows = spark.range(1000).repartitionByRange(4, "id")
    monkeypatch.setattr(uploads, "download_datasets", lambda *_: {"sensor_records": rows})
    assert uploads.dataset_export_run(spark, "", scratch).first()["row_count"] == 1000
    files = glob.glob(f"{scratch}/sensor_records/*.csv")
    assert len(files) == 4 and len({open(f, encoding="utf-8").readline() for f in files}) == 1


def test_numbers_follow_the_order(spark):
    rows = spark.range(1000).select((F.col("id") * 7 % 1000).alias("x")).repartition(7)
    got = numbered(rows, ["x"], "n", 5).toPandas().sort_values("x")
    assert list(got["n"]) == list(range(6, 1006))
    assert numbered(rows.limit(0), ["x"], "n").count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_replayed_rows_complete_the_changed_rules(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    found = audits.quarantine_replay(spark, root).groupBy("table_name").count().collect()
    found = {r["table_name"]: r["count"] for r in found}
    for name, cleaner in CLEANERS.items():
        distinct = Tables(spark, root).raw(name).select(*raw_columns(name)).distinct()
        kept = cleaner.check(distinct).filter(F.col(REASON).isNull()).count()
        assert kept == cleaned_table(spark, root, name).count() + found.get(name, 0)


def test_backtest_against_plain_loops(spark, sf):
    days = farm_daily.dws_farm_daily(spark, sf).select("farm_id", "stat_date", "risk_level").toPandas()
    visits: dict[int, list] = {}
    for farm, day, found in farm_daily.scout_daily(spark, sf).select("farm_id", "stat_date", "avg_incidence").collect():
        visits.setdefault(farm, []).append((day, found))
    days["outcome"] = [
        pd.Series([x for day, x in visits.get(farm, []) if 1 <= (day - at).days <= 14], dtype=float).mean()
        for farm, at in zip(days["farm_id"], days["stat_date"])]
    for r in audits.risk_score_backtest(spark, sf).collect():
        same = days[days["risk_level"] == r["risk_level"]]
        assert (len(same), same["outcome"].count()) == (r["farm_days"], r["checked_days"])
        assert r["next_incidence"] == pytest.approx(same["outcome"].mean(), abs=6e-4)


def test_late_rows_change_what_two_full_runs_differ_in(spark, sf, scratch):
    for name, column in audits.TIME_COLUMNS.items():
        raw = spark.read.parquet(f"{sf}/{name}.parquet")
        raw.filter(F.substring(column, 1, 7) == F.col("dt")).write.parquet(f"{scratch}/{name}.parquet")
    key = farm_daily.SENSOR_DAY_KEY
    runs = [farm_daily.dws_farm_daily(spark, root).select(*key, "risk_score", "risk_level").toPandas() for root in (scratch, sf)]
    both = runs[0].merge(runs[1], on=key, how="outer", suffixes=("_b", "_a"), indicator=True)
    differs = (both["_merge"] != "both") | (both["risk_level_b"] != both["risk_level_a"]) | (
        (both["risk_score_b"] - both["risk_score_a"]).abs().round(2) > 0.02)
    got = audits.late_data_impact(spark, sf).toPandas()
    assert len(got) == differs.sum() > 0
    assert got["score_after"].sum() == pytest.approx(both["risk_score_a"][differs].sum())
