"""The lake chain against its DuckDB check SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from croplake.plans import cleaning, farm_daily, lake_sql, results
from tests.compare import assert_same, duck

CASES = [
    (cleaning.dwd_sensor_clean, lake_sql.DWD_SENSOR_CLEAN_SQL, False),
    (cleaning.dwd_weather_clean, lake_sql.DWD_WEATHER_CLEAN_SQL, False),
    (cleaning.dwd_scout_clean, lake_sql.DWD_SCOUT_CLEAN_SQL, False),
    (cleaning.dwd_yield_clean, lake_sql.DWD_YIELD_CLEAN_SQL, False),
    (cleaning.data_quality_report, lake_sql.DATA_QUALITY_REPORT_SQL, False),
    (farm_daily.sensor_daily, lake_sql.SENSOR_DAILY_SQL, False),
    (farm_daily.weather_daily, lake_sql.WEATHER_DAILY_SQL, False),
    (farm_daily.scout_daily, lake_sql.SCOUT_DAILY_SQL, False),
    (farm_daily.hist_incidence_14d, lake_sql.HIST_INCIDENCE_14D_SQL, False),
    (farm_daily.dws_farm_daily, lake_sql.DWS_FARM_DAILY_SQL, False),
    (results.ads_town_risk_ranking, lake_sql.ADS_TOWN_RISK_RANKING_SQL, True),
    (results.ads_crop_risk_distribution, lake_sql.ADS_CROP_RISK_DISTRIBUTION_SQL, True),
    (results.ads_risk_trend_30d, lake_sql.ADS_RISK_TREND_30D_SQL, True),
    (results.ads_yield_summary, lake_sql.ADS_YIELD_SUMMARY_SQL, True),
    (results.ads_inspection_priority, lake_sql.ADS_INSPECTION_PRIORITY_SQL, True),
    (results.ads_material_dispatch, lake_sql.ADS_MATERIAL_DISPATCH_SQL, True),
    (results.threshold_calibration, lake_sql.THRESHOLD_CALIBRATION_SQL, False),
]


# A population standard deviation is computed in floating point by both
# engines with different algorithms; a value on a rounding tie may land one
# unit apart in the fourth decimal.
STD_TOL = {"std_soil_moisture": 1.01e-4}


@pytest.mark.parametrize("fn,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_sql(spark, sf, fn, sql, ordered):
    assert_same(fn(spark, sf), duck(sf, sql), tol=1e-6, ordered=ordered, col_tol=STD_TOL)


@pytest.mark.parametrize("fn,sql,ordered", CASES[:10], ids=[c[0].__name__ for c in CASES[:10]])
def test_matches_duckdb_sql_on_odd_rows(spark, data_dir, fn, sql, ordered):
    odd = f"{data_dir}/odd"
    assert_same(fn(spark, odd), duck(odd, sql), tol=1e-6, ordered=ordered, col_tol=STD_TOL)
