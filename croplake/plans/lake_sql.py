"""Check SQL (DuckDB dialect) for the lake chain, over views named as the
raw tables. Tests run it against the same Parquet files and compare results
with the Spark jobs. Each constant is one complete query named after what it
computes; shared CTEs are composed from the pieces below.
"""

from __future__ import annotations

from croplake import schemas


def _order_all(table: str) -> str:
    return ", ".join(f"{f.name} ASC NULLS FIRST" for f in schemas.TABLES[table].fields)


def _strict_time(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')"
            f" THEN try_strptime({col}, '%Y-%m-%d %H:%M:%S') END")


SENSOR_CTE = f"""
sensor_surv AS (
  SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY {_order_all('sensor_raw')}) AS rn
  FROM sensor_raw
),
sensor_tag AS (
  SELECT record_id, device_id, farm_id, farm_code, town_code, town, crop,
         {_strict_time('collect_time')} AS collect_ts,
         soil_moisture AS raw_moisture,
         CASE WHEN soil_moisture BETWEEN 0.02 AND 0.98 THEN soil_moisture END AS soil_moisture,
         CASE WHEN soil_temp BETWEEN -25 AND 60 THEN soil_temp END AS soil_temp,
         CASE WHEN soil_ph BETWEEN 3 AND 10 THEN soil_ph END AS soil_ph,
         light_lux,
         CASE WHEN nitrogen BETWEEN 0 AND 400 THEN nitrogen END AS nitrogen,
         CASE WHEN phosphorus BETWEEN 0 AND 300 THEN phosphorus END AS phosphorus,
         CASE WHEN potassium BETWEEN 0 AND 600 THEN potassium END AS potassium,
         battery_pct
  FROM sensor_surv WHERE rn = 1
),
dwd_sensor AS (
  SELECT record_id, device_id, farm_id, farm_code, town_code, town, crop,
         collect_ts AS collect_time, soil_moisture, soil_temp, soil_ph, light_lux, nitrogen,
         phosphorus, potassium, battery_pct, CAST(collect_ts AS DATE) AS stat_date,
         strftime(collect_ts, '%Y-%m') AS dt, 0 AS is_outlier
  FROM sensor_tag
  WHERE collect_ts IS NOT NULL AND farm_id IS NOT NULL AND soil_moisture IS NOT NULL
),
sensor_day AS (
  SELECT farm_id, farm_code, town_code, town, crop, CAST(collect_ts AS DATE) AS stat_date,
         round(avg(soil_moisture::DECIMAL(18,6))::DECIMAL(28,10), 4) AS avg_soil_moisture,
         round(stddev_pop(soil_moisture), 4) AS std_soil_moisture,
         round((avg(soil_temp::DECIMAL(18,6)) FILTER (WHERE soil_moisture IS NOT NULL))::DECIMAL(28,10), 2) AS avg_soil_temp,
         round((avg(soil_ph::DECIMAL(18,6)) FILTER (WHERE soil_moisture IS NOT NULL))::DECIMAL(28,10), 2) AS avg_soil_ph,
         round((avg(nitrogen::DECIMAL(18,6)) FILTER (WHERE soil_moisture IS NOT NULL))::DECIMAL(28,10), 1) AS avg_nitrogen,
         round((avg(potassium::DECIMAL(18,6)) FILTER (WHERE soil_moisture IS NOT NULL))::DECIMAL(28,10), 1) AS avg_potassium,
         count(soil_moisture) AS reading_cnt,
         count(*) FILTER (WHERE raw_moisture NOT BETWEEN 0.02 AND 0.98) AS outlier_cnt
  FROM sensor_tag
  WHERE collect_ts IS NOT NULL AND farm_id IS NOT NULL AND raw_moisture IS NOT NULL
  GROUP BY ALL
  HAVING count(soil_moisture) > 0
)"""

WEATHER_CTE = f"""
weather_surv AS (
  SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY {_order_all('weather_raw')}) AS rn
  FROM weather_raw
),
weather_kept AS (
  SELECT record_id, station_id, town_code, town, {_strict_time('obs_time')} AS obs_ts,
         CASE WHEN temperature BETWEEN -35 AND 50 THEN temperature END AS temperature,
         CASE WHEN humidity BETWEEN 0 AND 100 THEN humidity END AS humidity,
         CASE WHEN rainfall_mm BETWEEN 0 AND 400 THEN rainfall_mm ELSE 0.0 END AS rainfall_mm,
         wind_speed, sunshine_index, pressure_hpa
  FROM weather_surv WHERE rn = 1
),
dwd_weather AS (
  SELECT record_id, station_id, town_code, town, obs_ts AS obs_time,
         coalesce(temperature, avg(temperature) OVER (PARTITION BY town_code)) AS temperature,
         coalesce(humidity, avg(humidity) OVER (PARTITION BY town_code)) AS humidity,
         rainfall_mm, coalesce(wind_speed, 0.0) AS wind_speed, sunshine_index, pressure_hpa,
         CAST(obs_ts AS DATE) AS stat_date, strftime(obs_ts, '%Y-%m') AS dt
  FROM weather_kept
  WHERE obs_ts IS NOT NULL AND town_code IS NOT NULL
),
weather_day AS (
  SELECT town_code, town, stat_date,
         round(avg(temperature::DECIMAL(18,6))::DECIMAL(28,10), 2) AS avg_temp, round(max(temperature), 2) AS max_temp,
         round(avg(humidity::DECIMAL(18,6))::DECIMAL(28,10), 2) AS avg_humidity, round(sum(rainfall_mm::DECIMAL(18,6)), 2) AS rainfall_mm,
         round(avg(wind_speed::DECIMAL(18,6))::DECIMAL(28,10), 2) AS avg_wind, count(*) FILTER (WHERE humidity >= 85) AS high_humid_hours
  FROM dwd_weather GROUP BY ALL
)"""

SCOUT_CTE = f"""
scout_surv AS (
  SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY {_order_all('scout_raw')}) AS rn
  FROM scout_raw
),
dwd_scout AS (
  SELECT record_id, farm_id, farm_code, town_code, town, crop, scout_ts AS scout_time,
         disease_name, incidence_rate, severity, sample_points,
         CASE WHEN affected_mu >= 0 THEN affected_mu ELSE 0.0 END AS affected_mu,
         scout_source, reporter, CAST(scout_ts AS DATE) AS stat_date, strftime(scout_ts, '%Y-%m') AS dt
  FROM (SELECT *, {_strict_time('scout_time')} AS scout_ts FROM scout_surv WHERE rn = 1)
  WHERE scout_ts IS NOT NULL AND incidence_rate BETWEEN 0 AND 100
),
scout_day AS (
  SELECT farm_id, stat_date, round(avg(incidence_rate::DECIMAL(18,6))::DECIMAL(28,10), 2) AS avg_incidence,
         round(max(incidence_rate), 2) AS max_incidence, round(sum(affected_mu::DECIMAL(18,6)), 2) AS affected_mu,
         count(*) AS scout_cnt
  FROM dwd_scout GROUP BY ALL
)"""

YIELD_CTE = f"""
yield_surv AS (
  SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY {_order_all('yield_plot_raw')}) AS rn
  FROM yield_plot_raw
),
dwd_yield AS (
  SELECT * EXCLUDE (rn) FROM yield_surv
  WHERE rn = 1 AND actual_yield_kg_per_mu > 0 AND actual_yield_kg_per_mu < 20000
    AND loss_rate BETWEEN 0 AND 1
)"""

DWS_CTE = f"""{SENSOR_CTE},{WEATHER_CTE},{SCOUT_CTE},
hist AS (
  SELECT s.*, coalesce(c.avg_incidence, 0.0) AS avg_incidence0,
         coalesce(c.max_incidence, 0.0) AS max_incidence0, coalesce(c.affected_mu, 0.0) AS affected_mu0,
         coalesce(c.scout_cnt, 0) AS scout_cnt0
  FROM sensor_day s LEFT JOIN scout_day c ON s.farm_id = c.farm_id AND s.stat_date = c.stat_date
),
hist14 AS (
  SELECT *, coalesce(round((avg(avg_incidence0::DECIMAL(18,6)) OVER (PARTITION BY farm_id ORDER BY stat_date
           RANGE BETWEEN INTERVAL 14 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING))::DECIMAL(28,10), 3)::DOUBLE, 0.0)
           AS hist_incidence_14d
  FROM hist
),
scored AS (
  SELECT h.farm_id, h.farm_code, h.town_code, h.town, h.crop, h.stat_date,
         avg_soil_moisture, std_soil_moisture, avg_soil_temp, avg_soil_ph, avg_nitrogen,
         avg_potassium, reading_cnt, outlier_cnt, w.avg_temp, w.max_temp, w.avg_humidity,
         w.rainfall_mm, w.avg_wind, w.high_humid_hours, avg_incidence0 AS avg_incidence,
         max_incidence0 AS max_incidence, affected_mu0 AS affected_mu, scout_cnt0 AS scout_cnt,
         CASE h.crop WHEN '水稻' THEN 1.15 WHEN '小麦' THEN 0.95 WHEN '玉米' THEN 0.90
                     WHEN '番茄' THEN 1.20 WHEN '黄瓜' THEN 1.10 ELSE 1.0 END AS susceptibility,
         hist_incidence_14d,
         CASE WHEN w.avg_humidity IS NULL THEN 0.0
              ELSE round(greatest(least((w.avg_humidity - 60) / 35 * 34, 34), 0)::DECIMAL(38,10), 2)::DOUBLE END AS humid_score,
         CASE WHEN w.rainfall_mm IS NULL THEN 0.0 ELSE round(least(w.rainfall_mm / 30 * 18, 18)::DECIMAL(38,10), 2)::DOUBLE END AS rain_score,
         CASE WHEN avg_soil_moisture IS NULL THEN 0.0
              ELSE round(greatest(least((avg_soil_moisture - 0.32) / 0.35 * 16, 16), 0)::DECIMAL(38,10), 2)::DOUBLE END AS moist_score,
         round(least(hist_incidence_14d / 20 * 22, 22)::DECIMAL(38,10), 2)::DOUBLE AS hist_score,
         CASE WHEN w.avg_temp IS NULL THEN 0.0
              ELSE round(greatest(least((w.avg_temp - 18) / 14 * 10, 10), 0)::DECIMAL(38,10), 2)::DOUBLE END AS temp_score
  FROM hist14 h LEFT JOIN weather_day w
    ON h.town_code = w.town_code AND h.town = w.town AND h.stat_date = w.stat_date
),
dws AS (
  SELECT *, CASE WHEN risk_score >= 52 THEN '高' WHEN risk_score >= 36 THEN '中' ELSE '低' END AS risk_level,
         CASE WHEN humid_score >= rain_score AND humid_score >= moist_score AND humid_score >= hist_score
                   AND humid_score >= temp_score THEN '空气湿度'
              WHEN rain_score >= moist_score AND rain_score >= hist_score AND rain_score >= temp_score THEN '降雨量'
              WHEN moist_score >= hist_score AND moist_score >= temp_score THEN '土壤墒情'
              WHEN hist_score >= temp_score THEN '历史病害'
              ELSE '积温条件' END AS top_factor,
         strftime(stat_date, '%Y-%m') AS dt
  FROM (SELECT *, round(least(100, (humid_score::DECIMAL(10,2) + rain_score::DECIMAL(10,2)
                                   + moist_score::DECIMAL(10,2) + hist_score::DECIMAL(10,2)
                                   + temp_score::DECIMAL(10,2)) * susceptibility::DECIMAL(6,4)), 2)::DOUBLE
                   AS risk_score FROM scored)
),
latest AS (SELECT * FROM dws WHERE stat_date = (SELECT max(stat_date) FROM dws))"""

DWD_SENSOR_CLEAN_SQL = f"WITH {SENSOR_CTE} SELECT * FROM dwd_sensor"
DWD_WEATHER_CLEAN_SQL = f"WITH {WEATHER_CTE} SELECT * FROM dwd_weather"
DWD_SCOUT_CLEAN_SQL = f"WITH {SCOUT_CTE} SELECT * FROM dwd_scout"
DWD_YIELD_CLEAN_SQL = f"WITH {YIELD_CTE} SELECT * FROM dwd_yield"
SENSOR_DAILY_SQL = f"WITH {SENSOR_CTE} SELECT * FROM sensor_day"
WEATHER_DAILY_SQL = f"WITH {WEATHER_CTE} SELECT * FROM weather_day"
SCOUT_DAILY_SQL = f"WITH {SCOUT_CTE} SELECT * FROM scout_day"
HIST_INCIDENCE_14D_SQL = (
    f"WITH {DWS_CTE} SELECT farm_id, farm_code, town_code, town, crop, stat_date,"
    " avg_incidence0 AS avg_incidence, hist_incidence_14d FROM hist14")
DWS_FARM_DAILY_SQL = f"""WITH {DWS_CTE}
SELECT farm_id, farm_code, town_code, town, crop, stat_date, avg_soil_moisture, std_soil_moisture,
       avg_soil_temp, avg_soil_ph, avg_nitrogen, avg_potassium, reading_cnt, outlier_cnt, avg_temp,
       max_temp, avg_humidity, rainfall_mm, avg_wind, high_humid_hours, avg_incidence, max_incidence,
       affected_mu, scout_cnt, susceptibility, hist_incidence_14d, humid_score, rain_score,
       moist_score, hist_score, temp_score, risk_score, risk_level, top_factor, dt
FROM dws"""

DATA_QUALITY_REPORT_SQL = f"""WITH {SENSOR_CTE},{WEATHER_CTE},{SCOUT_CTE},{YIELD_CTE},
counts AS (
  SELECT 'sensor_raw' AS table_name, (SELECT count(*) FROM sensor_raw) AS raw,
         (SELECT count(DISTINCT record_id) FROM sensor_raw) AS keys, (SELECT count(*) FROM dwd_sensor) AS kept
  UNION ALL SELECT 'weather_raw', (SELECT count(*) FROM weather_raw),
         (SELECT count(DISTINCT record_id) FROM weather_raw), (SELECT count(*) FROM dwd_weather)
  UNION ALL SELECT 'scout_raw', (SELECT count(*) FROM scout_raw),
         (SELECT count(DISTINCT record_id) FROM scout_raw), (SELECT count(*) FROM dwd_scout)
  UNION ALL SELECT 'yield_plot_raw', (SELECT count(*) FROM yield_plot_raw),
         (SELECT count(DISTINCT record_id) FROM yield_plot_raw), (SELECT count(*) FROM dwd_yield)
)
SELECT table_name, raw, raw - keys AS duplicates_removed, keys - kept AS invalid_removed, kept,
       CASE WHEN raw > 0 THEN round(100.0 * kept / raw, 2) ELSE 0.0 END AS kept_pct
FROM counts"""

ADS_TOWN_RISK_RANKING_SQL = f"""WITH {DWS_CTE}
SELECT town, round(avg(risk_score::DECIMAL(18,6))::DECIMAL(28,10), 2) AS avg_risk, count(*) FILTER (WHERE risk_level = '高') AS high_risk_farms,
       count(DISTINCT farm_id) AS farm_count, round(sum(affected_mu::DECIMAL(18,6)), 1) AS affected_mu
FROM latest GROUP BY town ORDER BY avg_risk DESC, town"""

ADS_CROP_RISK_DISTRIBUTION_SQL = f"""WITH {DWS_CTE}
SELECT crop, risk_level, count(*) AS farm_count, round(avg(risk_score::DECIMAL(18,6))::DECIMAL(28,10), 2) AS avg_risk
FROM latest GROUP BY crop, risk_level ORDER BY crop, risk_level"""

ADS_RISK_TREND_30D_SQL = f"""WITH {DWS_CTE}
SELECT strftime(stat_date, '%Y-%m-%d') AS stat_date, round(avg(risk_score::DECIMAL(18,6))::DECIMAL(28,10), 2) AS risk_score,
       count(*) FILTER (WHERE risk_level = '高') AS high_risk_farms
FROM dws
WHERE stat_date > (SELECT max(stat_date) FROM dws) - INTERVAL 30 DAY
  AND stat_date <= (SELECT max(stat_date) FROM dws)
GROUP BY dws.stat_date ORDER BY 1"""

ADS_YIELD_SUMMARY_SQL = f"""WITH {YIELD_CTE}
SELECT crop, year, round(avg(actual_yield_kg_per_mu::DECIMAL(18,6))::DECIMAL(28,10), 2) AS avg_yield_kg_per_mu,
       round(avg((loss_rate * 100)::DECIMAL(18,6))::DECIMAL(28,10), 2) AS avg_loss_pct, count(*) AS plot_cnt
FROM dwd_yield GROUP BY crop, year ORDER BY crop, year"""

ADS_INSPECTION_PRIORITY_SQL = f"""WITH {DWS_CTE}
SELECT farm_code, town, crop, risk_score, risk_level, top_factor,
       round(avg_soil_moisture, 3) AS avg_soil_moisture, round(avg_humidity, 1) AS avg_humidity,
       affected_mu, CASE WHEN risk_score >= 52 THEN '高' WHEN risk_score >= 36 THEN '中' ELSE '低' END AS priority
FROM latest ORDER BY risk_score DESC, farm_code, town, crop LIMIT 30"""

ADS_MATERIAL_DISPATCH_SQL = f"""WITH {DWS_CTE}
SELECT town, round(avg(risk_score::DECIMAL(18,6))::DECIMAL(28,10), 2) AS avg_risk, round(sum(affected_mu::DECIMAL(18,6)), 1) AS affected_mu,
       CAST(ceil(sum(affected_mu::DECIMAL(18,6)) / 300) AS BIGINT) AS drone_sorties,
       CAST(ceil(sum(affected_mu::DECIMAL(18,6)) / 500) AS BIGINT) AS agronomist_needed,
       round(sum(affected_mu::DECIMAL(18,6)) * 0.12, 1) AS pesticide_kg
FROM latest GROUP BY town ORDER BY avg_risk DESC, town"""

THRESHOLD_CALIBRATION_SQL = f"""WITH {DWS_CTE},
q AS (SELECT count(*) AS rows, quantile_cont(risk_score, 0.96) AS p96, quantile_cont(risk_score, 0.80) AS p80 FROM dws),
f AS (
  SELECT count(*) AS flood_rows,
         count(*) FILTER (WHERE risk_score >= (SELECT p96 FROM q)) AS hi,
         count(*) FILTER (WHERE risk_score >= (SELECT p80 FROM q) AND risk_score < (SELECT p96 FROM q)) AS mid
  FROM dws WHERE month(stat_date) BETWEEN 6 AND 9
)
SELECT rows, p96, p80, flood_rows,
       CASE WHEN flood_rows > 0 THEN round(100.0 * hi / flood_rows, 2) ELSE 0.0 END AS flood_high_pct,
       CASE WHEN flood_rows > 0 THEN round(100.0 * mid / flood_rows, 2) ELSE 0.0 END AS flood_mid_pct
FROM q, f"""
