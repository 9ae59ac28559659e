"""Cleaning and scoring rules on hand-made rows with values worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from croplake import schemas
from croplake.plans import cleaning, farm_daily

F1 = (1, "F1", "T1", "桑岗镇", "水稻")
F2 = (2, "F2", "T2", "榆桥镇", "大豆")


def _sensor(rid, farm, time, m, t=20.0, ph=7.0, n=100.0, k=200.0, dt="2025-06", device="D1"):
    farm_id, code, town_code, town, crop = farm
    return (rid, device, farm_id, code, town_code, town, crop, time, m, t, ph, 1000.0, n, 30.0, k, 80.0, dt)


SENSOR = [
    _sensor("S1", F1, "2025-06-01 08:00:00", 0.30),
    _sensor("S1", F1, "2025-06-01 08:00:00", 0.30),                     # exact copy
    _sensor("S2", F1, "2025-06-01 09:00:00", 0.40),
    _sensor("S2", F1, "2025-06-01 09:00:00", 0.36),                     # corrected resend wins (smaller)
    _sensor("S3", F1, "2025-06-01 10:00:00", 9999.0),                   # device fault: outlier
    _sensor("S4", F1, "2025-06-01 11:00:00", None),                     # missing measure
    _sensor("S5", F1, "bad", 0.30),                                     # unparsable time
    _sensor("S6", F1, "2025-02-30 10:00:00", 0.30),                     # no such day
    _sensor("S7", (None, "F1", "T1", "桑岗镇", "水稻"), "2025-06-01 12:00:00", 0.30),  # missing key
    _sensor("S8", F1, "2025-06-10 08:00:00", 0.02, t=-25.0, ph=10.5, n=400.0, k=600.0),  # end points
    _sensor("S9", F1, "2025-06-10 09:00:00", 0.98, t=60.0, ph=3.0, n=0.0, k=0.0),
    _sensor("S10", F1, "2025-06-16 08:00:00", 0.67, t=22.0, ph=6.5, n=120.0, k=150.0, dt="2025-07"),  # late
    _sensor("S11", F2, "2025-06-16 08:00:00", 0.32, device="D2"),       # all factor scores tie at 0
]

SCOUT = [
    ("C1", 1, "F1", "T1", "桑岗镇", "水稻", "2025-06-01 09:00:00", "稻瘟病", 10.0, "中", 5, 5.0, "人工", "R1", "2025-06"),
    ("C2", 1, "F1", "T1", "桑岗镇", "水稻", "2025-06-10 09:00:00", "稻瘟病", 20.0, "重", 5, -999.0, "人工", "R1", "2025-06"),
    ("C3", 1, "F1", "T1", "桑岗镇", "水稻", "2025-06-10 10:00:00", "稻瘟病", 150.0, "重", 5, 1.0, "人工", "R1", "2025-06"),
    ("C4", 1, "F1", "T1", "桑岗镇", "水稻", "2025-06-16 09:00:00", "稻瘟病", None, "轻", 5, 1.0, "人工", "R1", "2025-06"),
]

WEATHER = [
    ("W1", "ST1", "T1", "桑岗镇", "2025-06-16 00:00:00", 25.0, 95.0, 10.0, 2.0, 0.5, 1010.0, "2025-06"),
    ("W2", "ST1", "T1", "桑岗镇", "2025-06-16 01:00:00", 27.0, None, 999.0, None, 0.5, 1010.0, "2025-06"),
    ("W3", "ST1", "T1", "桑岗镇", "2025-06-10 00:00:00", 9999.0, 75.0, 2.0, 1.0, 0.5, 1010.0, "2025-06"),
]

YIELD = [
    ("Y1", 1, "F1", "T1", "桑岗镇", "水稻", 2024, "春播", 1, 0.5, "2024-06-10", 500.0, 0.05, 14.0, "all"),
    ("Y1", 1, "F1", "T1", "桑岗镇", "水稻", 2024, "春播", 1, 0.5, "2024-06-10", 500.0, 0.05, 14.0, "all"),
    ("Y2", 1, "F1", "T1", "桑岗镇", "水稻", 2024, "春播", 2, 0.5, "2024-06-10", 0.0, 0.05, 14.0, "all"),
    ("Y3", 1, "F1", "T1", "桑岗镇", "水稻", 2024, "春播", 3, 0.5, "bad", 9999.0, 0.05, 14.0, "all"),
    ("Y4", 1, "F1", "T1", "桑岗镇", "水稻", 2024, "春播", 4, 0.5, "2024-06-10", 510.0, 1.5, 14.0, "all"),
    ("Y5", 1, "F1", "T1", "桑岗镇", "水稻", 2024, "春播", 5, 0.5, "2024-06-10", None, 0.05, 14.0, "all"),
]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("hand"))
    for name, rows in (("sensor_raw", SENSOR), ("scout_raw", SCOUT), ("weather_raw", WEATHER),
                       ("yield_plot_raw", YIELD)):
        spark.createDataFrame(rows, schemas.TABLES[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_sensor_cleaning(spark, root):
    kept = {r["record_id"]: r for r in cleaning.dwd_sensor_clean(spark, root).collect()}
    assert sorted(kept) == ["S1", "S10", "S11", "S2", "S8", "S9"]
    assert kept["S2"]["soil_moisture"] == 0.36
    assert kept["S8"]["soil_ph"] is None and kept["S8"]["soil_temp"] == -25.0
    assert kept["S9"]["soil_ph"] == 3.0 and kept["S9"]["potassium"] == 0.0
    assert kept["S10"]["dt"] == "2025-06"
    assert all(r["is_outlier"] == 0 for r in kept.values())
    q = {(r["record_id"], r["reason"]) for r in cleaning.quarantine_rows(spark, root)
         .filter("table_name = 'sensor_raw'").collect()}
    assert q == {("S1", "duplicate"), ("S2", "duplicate"), ("S3", "out_of_range"), ("S4", "missing_measure"),
                 ("S5", "bad_time"), ("S6", "bad_time"), ("S7", "missing_key")}


def test_quality_counts(spark, root):
    q = {r["table_name"]: r for r in cleaning.data_quality_report(spark, root).collect()}
    s = q["sensor_raw"]
    assert (s["raw"], s["duplicates_removed"], s["invalid_removed"], s["kept"]) == (13, 2, 5, 6)
    assert s["kept_pct"] == 46.15
    y = q["yield_plot_raw"]
    assert (y["raw"], y["duplicates_removed"], y["invalid_removed"], y["kept"]) == (6, 1, 3, 2)
    kept = sorted(r["record_id"] for r in cleaning.dwd_yield_clean(spark, root).collect())
    assert kept == ["Y1", "Y3"]


def test_sensor_daily(spark, root):
    d = {(r["farm_id"], str(r["stat_date"])): r for r in farm_daily.sensor_daily(spark, root).collect()}
    a = d[(1, "2025-06-01")]
    assert (a["avg_soil_moisture"], a["std_soil_moisture"], a["reading_cnt"], a["outlier_cnt"]) == (0.33, 0.03, 2, 1)
    b = d[(1, "2025-06-10")]
    assert (b["avg_soil_moisture"], b["std_soil_moisture"], b["avg_soil_temp"], b["avg_soil_ph"]) == (0.5, 0.48, 17.5, 3.0)
    assert (b["avg_nitrogen"], b["avg_potassium"]) == (200.0, 300.0)


def test_weather_gap_fill(spark, root):
    w = {r["record_id"]: r for r in cleaning.dwd_weather_clean(spark, root).collect()}
    assert (w["W2"]["humidity"], w["W2"]["rainfall_mm"], w["W2"]["wind_speed"]) == (85.0, 0.0, 0.0)
    assert w["W3"]["temperature"] == 26.0
    day = {str(r["stat_date"]): r for r in farm_daily.weather_daily(spark, root).collect()}
    assert (day["2025-06-16"]["avg_humidity"], day["2025-06-16"]["high_humid_hours"]) == (90.0, 2)


def test_farm_day_scores(spark, root):
    d = {(r["farm_id"], str(r["stat_date"])): r for r in farm_daily.dws_farm_daily(spark, root).collect()}
    r = d[(1, "2025-06-01")]       # no weather: those factors score 0
    assert (r["humid_score"], r["rain_score"], r["temp_score"], r["moist_score"]) == (0.0, 0.0, 0.0, 0.46)
    assert (r["hist_incidence_14d"], r["risk_score"], r["risk_level"], r["top_factor"]) == (0.0, 0.53, "低", "土壤墒情")
    r = d[(1, "2025-06-10")]       # history window sees 06-01 only
    assert (r["hist_incidence_14d"], r["humid_score"], r["rain_score"], r["moist_score"], r["hist_score"],
            r["temp_score"]) == (10.0, 14.57, 1.2, 8.23, 11.0, 5.71)
    assert (r["risk_score"], r["risk_level"], r["top_factor"]) == (46.82, "中", "空气湿度")
    assert (r["avg_incidence"], r["affected_mu"], r["scout_cnt"]) == (20.0, 0.0, 1)
    r = d[(1, "2025-06-16")]       # 06-10 is within [06-02, 06-15]; 06-01 is not
    assert (r["hist_incidence_14d"], r["moist_score"], r["risk_score"], r["risk_level"]) == (20.0, 16.0, 90.68, "高")
    r = d[(2, "2025-06-16")]       # every score 0: the tie goes to the first factor
    assert (r["risk_score"], r["top_factor"], r["susceptibility"]) == (0.0, "空气湿度", 1.0)


def test_month_spans(spark):
    from croplake.functions.columns import month_spans
    df = spark.createDataFrame([("2024-12-15",)], "d string").select(F.to_date("d").alias("d"))
    spans = df.select(month_spans("d", 3).alias("s")).first()["s"]
    assert [(str(x["first_day"]), str(x["last_day"])) for x in spans] == [
        ("2024-12-01", "2024-12-31"), ("2025-01-01", "2025-01-31"), ("2025-02-01", "2025-02-28")]
