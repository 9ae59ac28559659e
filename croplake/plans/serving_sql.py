"""Check SQL (DuckDB dialect) for queries over the online tables and the
cleaned tables; views are named as the tables. Tests compare the Spark jobs
with these. Means that are rounded are taken over DECIMAL values, as the jobs
do, so ties round the same way in both engines.
"""

from __future__ import annotations

from croplake.plans.lake_sql import SCOUT_CTE, SENSOR_CTE, WEATHER_CTE, YIELD_CTE


def _rmean(col: str, k: int) -> str:
    return f"round(avg({col}::DECIMAL(18,6))::DECIMAL(28,10), {k})::DOUBLE"


LATEST_WEATHER = """latest_weather AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY town ORDER BY record_date DESC, id DESC) AS rn
                 FROM town_weather) WHERE rn = 1
)"""
LATEST_PREDICTION = """latest_prediction AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY farm_id ORDER BY prediction_date DESC, id DESC) AS rn
                 FROM risk_predictions) WHERE rn = 1
)"""

TOWN_RISK_SUMMARY_SQL = f"""
SELECT town, {_rmean('current_risk_score', 2)} AS risk_score, count(*) AS farm_count
FROM farms GROUP BY town ORDER BY risk_score DESC, town"""

RISK_TREND_45D_SQL = f"""
SELECT prediction_date, {_rmean('risk_score', 2)} AS risk FROM risk_predictions
WHERE prediction_date >= (SELECT max(prediction_date) FROM risk_predictions) - INTERVAL 45 DAY
GROUP BY prediction_date ORDER BY prediction_date"""

RISK_TREND_ALL_DATES_SQL = f"""
SELECT prediction_date, {_rmean('risk_score', 2)} AS risk_score FROM risk_predictions
GROUP BY prediction_date ORDER BY prediction_date"""

TOWN_RANKING_AREA_SQL = """
SELECT town, avg_risk, high_risk_farms, area_mu,
       CAST(row_number() OVER (ORDER BY avg_risk DESC, town) AS INTEGER) AS rank
FROM (SELECT town, avg(current_risk_score) AS avg_risk, count(*) FILTER (WHERE risk_level = '高') AS high_risk_farms,
             coalesce(sum(area_mu), 0.0) AS area_mu FROM farms GROUP BY town)
ORDER BY rank"""

PAIR_COUNTS_SQL = """
SELECT 'crop_level' AS pair_kind, crop AS first_value, risk_level AS second_value, count(*) AS row_count
FROM farms GROUP BY crop, risk_level
UNION ALL
SELECT 'priority_status', priority, status, count(*) FROM inspection_tasks GROUP BY priority, status"""

LAST_7_DATES_SQL = """
SELECT * FROM (SELECT prediction_date, avg(risk_score) AS risk_score FROM risk_predictions
               GROUP BY prediction_date ORDER BY prediction_date DESC LIMIT 7)
ORDER BY prediction_date"""

YEARLY_YIELD_SQL = f"""WITH {YIELD_CTE}
SELECT year, {_rmean('actual_yield_kg_per_mu', 1)} AS avg_yield, {_rmean('loss_rate', 4)} AS avg_loss_rate,
       count(*) AS plot_cnt
FROM dwd_yield GROUP BY year ORDER BY year"""

DASHBOARD_KPI_SQL = f"""WITH {SCOUT_CTE},{YIELD_CTE}
SELECT (SELECT round(coalesce(sum(area_mu::DECIMAL(18,6)), 0), 1)::DOUBLE FROM farms) AS total_area_mu,
       (SELECT count(*) FROM farms) AS farm_count,
       (SELECT count(*) FILTER (WHERE risk_level = '高') FROM farms) AS high_risk_farms,
       (SELECT max(stat_date) FROM dwd_scout) AS report_data_date,
       (SELECT count(*) FROM dwd_scout WHERE stat_date = (SELECT max(stat_date) FROM dwd_scout)) AS today_new_reports,
       (SELECT coalesce({_rmean('loss_rate * 100', 2)}, 0.0) FROM dwd_yield) AS predicted_loss_rate,
       91.8 AS ai_accuracy,
       (SELECT CASE WHEN count(*) > 0 THEN round(100.0 * count(*) FILTER (WHERE status = '已完成') / count(*), 2)
                    ELSE 0.0 END FROM alerts) AS alert_process_rate"""

CROP_STRUCTURE_SQL = """
SELECT crop, round(sum(area_mu::DECIMAL(18,6)), 1)::DOUBLE AS area_mu FROM farms GROUP BY crop"""

LEVEL_COUNTS_SQL = """
SELECT 'farm_level' AS kind, risk_level AS value, count(*) AS row_count FROM farms GROUP BY risk_level
UNION ALL SELECT 'alert_level', risk_level, count(*) FROM alerts GROUP BY risk_level
UNION ALL SELECT 'alert_status', status, count(*) FROM alerts GROUP BY status
UNION ALL SELECT 'task_status', status, count(*) FROM inspection_tasks GROUP BY status
UNION ALL SELECT 'task_priority', priority, count(*) FROM inspection_tasks GROUP BY priority"""

WEATHER_SNAPSHOT_SQL = f"""WITH {LATEST_WEATHER}
SELECT count(*) AS farm_count,
       CASE WHEN count(*) > 0 THEN sum(coalesce(w.temperature, 0)) / count(*) ELSE 0.0 END AS avg_temperature,
       CASE WHEN count(*) > 0 THEN sum(coalesce(w.humidity, 0)) / count(*) ELSE 0.0 END AS avg_humidity,
       CASE WHEN count(*) > 0 THEN sum(coalesce(w.rainfall, 0)) / count(*) ELSE 0.0 END AS avg_rainfall
FROM farms f LEFT JOIN latest_weather w ON f.town = w.town"""

HISTORY_COUNT_SQL = f"""WITH {SCOUT_CTE}
SELECT f.farm_id, count(s.record_id) AS report_count
FROM farms f LEFT JOIN dwd_scout s ON f.farm_id = s.farm_id GROUP BY f.farm_id"""

FARM_LATEST_STATUS_SQL = f"""WITH {LATEST_WEATHER}, {LATEST_PREDICTION},
counts AS (SELECT farm_id, count(*) AS n FROM risk_predictions GROUP BY farm_id)
SELECT f.farm_id, f.name, f.town, f.crop, f.area_mu, w.record_date AS weather_date, w.humidity, w.rainfall,
       p.prediction_date, p.risk_score, p.risk_level, coalesce(c.n, 0) AS prediction_count
FROM farms f LEFT JOIN latest_weather w ON f.town = w.town
LEFT JOIN latest_prediction p ON f.farm_id = p.farm_id LEFT JOIN counts c ON f.farm_id = c.farm_id"""

FARM_RISK_HISTORY_14_SQL = """
SELECT farm_id, CAST(count(*) OVER (PARTITION BY farm_id) - rn + 1 AS INTEGER) AS seq, prediction_date,
       risk_score, risk_level
FROM (SELECT *, row_number() OVER (PARTITION BY farm_id ORDER BY prediction_date DESC, id DESC) AS rn
      FROM risk_predictions) WHERE rn <= 14"""

FARM_FILTER_LIST_SQL = """
SELECT farm_id, name, town, crop, area_mu, current_risk_score, risk_level FROM farms
ORDER BY current_risk_score DESC, farm_id"""

DISTINCT_TOWNS_SQL = """
SELECT town, CAST(row_number() OVER (ORDER BY town) AS INTEGER) AS pos
FROM (SELECT DISTINCT town FROM farms WHERE town IS NOT NULL) ORDER BY pos"""

TOWN_REPORT_FACTS_SQL = f"""WITH {SCOUT_CTE},{YIELD_CTE},
scoped AS (SELECT 'county' AS scope, * FROM farms UNION ALL SELECT town AS scope, * FROM farms),
scopes AS (SELECT DISTINCT scope FROM scoped UNION SELECT 'county'),
base AS (SELECT scope, count(*) AS farm_count, coalesce(sum(area_mu), 0.0) AS total_area_mu,
                count(*) FILTER (WHERE risk_level = '高') AS high_risk_farms FROM scoped GROUP BY scope),
risk AS (SELECT s.scope, avg(p.risk_score) AS avg_risk FROM scoped s JOIN risk_predictions p USING (farm_id)
         GROUP BY s.scope),
yld AS (SELECT s.scope, avg(y.actual_yield_kg_per_mu) AS avg_yield FROM scoped s JOIN dwd_yield y USING (farm_id)
        GROUP BY s.scope),
rep AS (SELECT s.scope, count(*) AS report_count FROM scoped s JOIN dwd_scout c USING (farm_id) GROUP BY s.scope),
names AS (SELECT scope, string_agg(name, '、' ORDER BY farm_id) AS high_risk_names
          FROM (SELECT scope, name, farm_id, row_number() OVER (PARTITION BY scope ORDER BY farm_id) AS rn
                FROM scoped WHERE risk_level = '高') WHERE rn <= 8 GROUP BY scope)
SELECT s.scope, coalesce(farm_count, 0) AS farm_count, coalesce(total_area_mu, 0.0) AS total_area_mu,
       coalesce(high_risk_farms, 0) AS high_risk_farms, coalesce(avg_risk, 0.0) AS avg_risk,
       coalesce(avg_yield, 0.0) AS avg_yield, coalesce(report_count, 0) AS report_count,
       coalesce(nullif(high_risk_names, ''), '暂无高风险地块') AS high_risk_names
FROM scopes s LEFT JOIN base USING (scope) LEFT JOIN risk USING (scope) LEFT JOIN yld USING (scope)
LEFT JOIN rep USING (scope) LEFT JOIN names USING (scope)"""

DATASET_SUMMARY_COUNTS_SQL = """
SELECT 'farms' AS dataset, count(*) AS row_count FROM farms
UNION ALL SELECT 'weather_records', count(*) FROM town_weather
UNION ALL SELECT 'sensor_records', count(*) FROM sensor_raw
UNION ALL SELECT 'pest_disease_reports', count(*) FROM scout_raw
UNION ALL SELECT 'yield_records', count(*) FROM yield_plot_raw"""

READINESS_GATES_SQL = """
WITH c AS (
  SELECT 'farms' AS check_name, (SELECT count(*) FROM farms) AS value, 80 AS threshold
  UNION ALL SELECT 'weather_days', (SELECT count(*) FROM town_weather), 1080
  UNION ALL SELECT 'sensor_records', (SELECT count(*) FROM sensor_raw), 5000
  UNION ALL SELECT 'business_records', (SELECT count(*) FROM scout_raw) + (SELECT count(*) FROM yield_plot_raw)
                   + (SELECT count(*) FROM alerts) + (SELECT count(*) FROM inspection_tasks), 1000)
SELECT check_name, value, CAST(threshold AS BIGINT) AS threshold, value >= threshold AS ok FROM c
UNION ALL SELECT 'all', 0, 0, bool_and(value >= threshold) FROM c"""

ORPHAN_ROWS_CHECK_SQL = """
WITH children AS (
  SELECT 'sensor_raw' AS table_name, farm_id FROM sensor_raw
  UNION ALL SELECT 'scout_raw', farm_id FROM scout_raw
  UNION ALL SELECT 'yield_plot_raw', farm_id FROM yield_plot_raw
  UNION ALL SELECT 'risk_predictions', farm_id FROM risk_predictions
  UNION ALL SELECT 'alerts', farm_id FROM alerts
  UNION ALL SELECT 'inspection_tasks', farm_id FROM inspection_tasks)
SELECT table_name, farm_id, count(*) AS rows FROM children
WHERE farm_id IS NULL OR farm_id NOT IN (SELECT farm_id FROM farms)
GROUP BY table_name, farm_id"""

SENSOR_ANOMALY_RULE_SQL = f"""WITH {SENSOR_CTE}
SELECT record_id, farm_id, collect_time, soil_moisture * 100 AS moisture_pct, soil_ph, -0.12 AS anomaly_score,
       '墒情过高或酸碱度异常，需核查传感器与田间排水' AS reason
FROM dwd_sensor WHERE coalesce(soil_moisture * 100 > 72 OR soil_ph < 5.5 OR soil_ph > 8.2, false)"""

SCOUT_SEVERITY_AUDIT_SQL = f"""WITH {SCOUT_CTE}
SELECT record_id, farm_id, stat_date, incidence_rate, severity, expected_severity FROM (
  SELECT *, CASE WHEN incidence_rate < 5 THEN '轻' WHEN incidence_rate < 15 THEN '中'
                 WHEN incidence_rate < 32 THEN '重' ELSE '严重' END AS expected_severity FROM dwd_scout)
WHERE severity IS NULL OR trim(severity) <> expected_severity"""

WEATHER_DAY_GAPS_SQL = f"""WITH {WEATHER_CTE},
span AS (SELECT town_code, min(stat_date) AS d0, max(stat_date) AS d1 FROM dwd_weather GROUP BY town_code),
days AS (SELECT town_code, CAST(unnest(generate_series(d0, d1, INTERVAL 1 DAY)) AS DATE) AS stat_date FROM span),
hours AS (SELECT town_code, stat_date, count(DISTINCT hour(obs_time)) AS obs_hours FROM dwd_weather GROUP BY ALL)
SELECT d.town_code, d.stat_date, coalesce(h.obs_hours, 0) AS obs_hours, 24 - coalesce(h.obs_hours, 0) AS missing_hours
FROM days d LEFT JOIN hours h USING (town_code, stat_date)"""

SENSOR_DAY_GAPS_SQL = f"""WITH {SENSOR_CTE},
seen AS (SELECT DISTINCT device_id, stat_date FROM dwd_sensor WHERE device_id IS NOT NULL),
span AS (SELECT device_id, min(stat_date) AS d0, max(stat_date) AS d1 FROM seen GROUP BY device_id),
days AS (SELECT device_id, CAST(unnest(generate_series(d0 + 1, d1 - 1, INTERVAL 1 DAY)) AS DATE) AS stat_date
         FROM span WHERE d1 - d0 >= 2)
SELECT device_id, stat_date FROM days EXCEPT SELECT device_id, stat_date FROM seen"""

FARM_RISK_SNAPSHOT_MERGE_SQL = f"""WITH {LATEST_PREDICTION}
SELECT farm_id, old_score, new_score, old_level, new_level FROM (
  SELECT f.farm_id, f.current_risk_score AS old_score, least(greatest(p.risk_score, 0), 100) AS new_score,
         f.risk_level AS old_level,
         CASE WHEN least(greatest(p.risk_score, 0), 100) >= 78 THEN '高'
              WHEN least(greatest(p.risk_score, 0), 100) >= 55 THEN '中' ELSE '低' END AS new_level
  FROM farms f JOIN latest_prediction p USING (farm_id))
WHERE old_score IS DISTINCT FROM new_score OR old_level IS DISTINCT FROM new_level"""

DAILY_DISPATCH_SQL = f"""WITH {LATEST_WEATHER},
q AS (
  SELECT f.*, coalesce(w.humidity >= 82 OR w.rainfall >= 12, false) AS weather_risk FROM farms f
  LEFT JOIN latest_weather w ON f.town = w.town
  WHERE coalesce(f.risk_level = '高' OR f.current_risk_score >= 62, false)),
p AS (SELECT *, CASE WHEN current_risk_score >= 78 OR weather_risk THEN '高' ELSE '中' END AS priority FROM q),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY CASE WHEN priority = '高' THEN 0 ELSE 1 END,
                                         current_risk_score DESC, farm_id) AS INTEGER) AS queue_pos FROM p),
open_tasks AS (SELECT DISTINCT farm_id FROM inspection_tasks
               WHERE status IN ('待处理', '处理中') AND starts_with(title, '智能调度'))
SELECT queue_pos, r.farm_id, name AS farm_name, town, crop, round(current_risk_score, 2) AS risk_score, risk_level,
       priority, weather_risk,
       CASE WHEN o.farm_id IS NOT NULL THEN 'existing' ELSE 'new' END AS task_action,
       CASE WHEN o.farm_id IS NOT NULL THEN NULL
            ELSE CAST((SELECT max(record_date) FROM town_weather) + INTERVAL 1 DAY AS DATE) END AS due_date
FROM r LEFT JOIN open_tasks o ON r.farm_id = o.farm_id WHERE queue_pos <= 12 ORDER BY queue_pos"""

ALERTS_TO_TASKS_SQL = """
SELECT id AS alert_id, farm_id, '复核处置：' || title AS title, CASE WHEN risk_level = '高' THEN '高' ELSE '中' END
       AS priority, owner AS assignee,
       CAST(CAST((SELECT max(created_at) FROM alerts) AS DATE) + INTERVAL 1 DAY AS DATE) AS due_date,
       '待处理' AS status,
       '触发原因：' || coalesce(trigger_reason, 'None') || chr(10) || '处置建议：' || coalesce(suggestion, 'None')
       AS description
FROM alerts WHERE status = '待处理'"""

TASK_LIST_SORTED_SQL = """
SELECT id, farm_id, title, priority, status, due_date,
       CAST(row_number() OVER (ORDER BY due_date, CASE priority WHEN '高' THEN 3 WHEN '中' THEN 2 WHEN '低' THEN 1
                                                    ELSE 0 END DESC, id) AS INTEGER) AS pos
FROM inspection_tasks WHERE farm_id IN (SELECT farm_id FROM farms)
ORDER BY pos LIMIT 300"""

ALERT_KEYWORD_SEARCH_SQL = """
SELECT a.id, a.farm_id, a.title, a.risk_level, a.status, a.created_at FROM alerts a"""

IMPORT_PREVIEW_SQL = """
SELECT file_name, line_no, coalesce(name, '') AS name, coalesce(town, '') AS town, coalesce(crop, '') AS crop,
       coalesce(area_mu, '') AS area_mu, coalesce(lat, '') AS lat, coalesce(lng, '') AS lng,
       coalesce(owner, '') AS owner
FROM (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS rn FROM farm_import) WHERE rn <= 5"""

FARM_EXPORT_CSV_SQL = """
SELECT farm_id AS id, name, town, coalesce(crop, '') AS crop, area_mu, lat, lng, risk_level,
       current_risk_score AS risk_score FROM farms"""

SENSOR_RECORDS_APPEND_SQL = """
SELECT record_id, farm_id, try_strptime(collect_time, '%Y-%m-%d %H:%M:%S') AS recorded_at,
       soil_moisture * 100 AS soil_moisture, coalesce(soil_temp, 25.0) AS soil_temperature,
       coalesce(soil_ph, 6.8) AS ph, coalesce(light_lux, 1000.0) AS light_intensity,
       coalesce(nitrogen, 80.0) AS nitrogen, coalesce(phosphorus, 40.0) AS phosphorus,
       coalesce(potassium, 90.0) AS potassium, false AS anomaly_flag
FROM sensor_raw
WHERE farm_id IN (SELECT farm_id FROM farms) AND soil_moisture IS NOT NULL
  AND regexp_full_match(collect_time, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
  AND try_strptime(collect_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL"""

YIELD_FORECAST_HORIZON_SQL = f"""WITH {LATEST_WEATHER},
base AS (
  SELECT f.farm_id, f.current_risk_score AS r, coalesce(w.rainfall, 10.0) AS rain, coalesce(w.temperature, 27.0) AS temp,
         CASE f.crop WHEN '水稻' THEN 620.0 WHEN '小麦' THEN 470.0 WHEN '玉米' THEN 540.0 WHEN '番茄' THEN 3800.0
                     WHEN '黄瓜' THEN 4200.0 ELSE 600.0 END AS b
  FROM farms f LEFT JOIN latest_weather w ON f.town = w.town),
steps AS (SELECT *, unnest(range(0, 7)) AS k FROM base),
v AS (SELECT farm_id, k, b, least(100, r + 1.8 * k) AS risk_k,
             greatest(0, rain + 5 * sin(k / 2)) AS rain_k, temp FROM steps)
SELECT farm_id, CAST(k + 1 AS INTEGER) AS day,
       round(greatest(b * (1 - 0.0032 * risk_k) + 0.7 * rain_k - 8 * greatest(0, temp - 31), 0.48 * b)
             ::DECIMAL(38,10), 2)::DOUBLE AS predicted_yield,
       round(risk_k::DECIMAL(38,10), 2)::DOUBLE AS risk_score
FROM v"""

RISK_TRAINING_FRAME_SQL = """
WITH same_day AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY town, record_date ORDER BY id DESC) AS rn
                 FROM town_weather) WHERE rn = 1)
SELECT p.id AS prediction_id,
       CASE WHEN w.id IS NULL THEN 27.0 ELSE w.temperature END AS temperature,
       CASE WHEN w.id IS NULL THEN 74.0 ELSE w.humidity END AS humidity,
       CASE WHEN w.id IS NULL THEN 8.0 ELSE w.rainfall END AS rainfall,
       45 + 1.2 * CASE WHEN w.id IS NULL THEN 8.0 ELSE w.rainfall END AS soil_moisture,
       CAST(floor(f.current_risk_score / 14) AS BIGINT) AS history_disease_count,
       f.area_mu, f.crop AS crop_type, f.town, p.risk_score
FROM risk_predictions p JOIN farms f USING (farm_id)
LEFT JOIN same_day w ON w.town = f.town AND w.record_date = p.prediction_date"""

YIELD_TRAINING_FRAME_SQL = f"""WITH {YIELD_CTE}, {LATEST_WEATHER}
SELECT y.record_id, y.year, f.current_risk_score AS risk_score,
       CASE WHEN w.id IS NULL THEN 8.0 ELSE w.rainfall END AS rainfall,
       CASE WHEN w.id IS NULL THEN 27.0 ELSE w.temperature END AS temperature,
       CASE WHEN w.id IS NULL THEN 74.0 ELSE w.humidity END AS humidity,
       f.area_mu, f.crop AS crop_type, f.town, y.actual_yield_kg_per_mu AS yield_kg_per_mu
FROM dwd_yield y JOIN farms f USING (farm_id) LEFT JOIN latest_weather w ON w.town = f.town"""

# Upload lines: text trimmed of ASCII and Unicode edge spaces, plain decimals only.
_TRIM = "regexp_replace({c}, '^[\\s\\x{{00A0}}\\x{{3000}}]+|[\\s\\x{{00A0}}\\x{{3000}}]+$', '', 'g')"
_PLAIN = "regexp_full_match({c}, '[+-]?[0-9]+(\\.[0-9]+)?')"
IMPORT_LINES = f"""lines AS (
  SELECT file_name, uploaded_at, line_no, {_TRIM.format(c='name')} AS name, {_TRIM.format(c='town')} AS town,
         {_TRIM.format(c='crop')} AS crop, {_TRIM.format(c='area_mu')} AS area_mu, {_TRIM.format(c='lat')} AS lat,
         {_TRIM.format(c='lng')} AS lng, {_TRIM.format(c='owner')} AS owner
  FROM farm_import),
checked AS (
  SELECT *, CASE WHEN crop NOT IN (SELECT crop FROM farms WHERE crop IS NOT NULL) OR crop IS NULL THEN 'unknown_crop'
                 WHEN NOT coalesce({_PLAIN.format(c='area_mu')}, false) THEN 'bad_area_mu'
                 WHEN NOT coalesce({_PLAIN.format(c='lat')}, false) THEN 'bad_lat'
                 WHEN NOT coalesce({_PLAIN.format(c='lng')}, false) THEN 'bad_lng' END AS reason
  FROM lines)"""

FARM_IMPORT_REJECTS_SQL = f"""WITH {IMPORT_LINES}
SELECT file_name, line_no, reason FROM checked WHERE reason IS NOT NULL"""

FARM_IMPORT_UPSERT_SQL = f"""WITH {IMPORT_LINES},
last AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY name ORDER BY uploaded_at DESC, file_name DESC,
                                                line_no DESC) AS rn
                 FROM checked WHERE reason IS NULL) WHERE rn = 1),
existing AS (SELECT name, min(farm_id) AS fid FROM farms GROUP BY name),
j AS (SELECT l.*, e.fid FROM last l LEFT JOIN existing e ON l.name = e.name)
SELECT name, CASE WHEN fid IS NOT NULL THEN 'updated' ELSE 'inserted' END AS outcome,
       CASE WHEN fid IS NOT NULL THEN fid
            ELSE coalesce((SELECT max(farm_id) FROM farms), 0)
                 + row_number() OVER (PARTITION BY fid IS NULL ORDER BY name) END AS farm_id,
       town, crop, CAST(area_mu AS DOUBLE) AS area_mu, CAST(lat AS DOUBLE) AS lat, CAST(lng AS DOUBLE) AS lng,
       CASE WHEN coalesce(owner, '') = '' THEN '导入数据' ELSE owner END AS owner,
       file_name AS source_file, line_no AS source_line
FROM j"""

UPLOAD_FILE_NAMES_SQL = """
WITH f AS (SELECT file_name, count(*) AS lines FROM farm_import GROUP BY file_name),
s AS (SELECT file_name, lines,
             left(regexp_replace(string_split(file_name, '/')[-1], '[^\\p{L}\\p{N}_.\\-\\x{4E00}-\\x{9FFF}]', '_', 'g'),
                  120) AS cut FROM f)
SELECT file_name, CASE WHEN coalesce(cut, '') = '' THEN 'upload.csv' ELSE cut END AS safe_name,
       lower(CASE WHEN coalesce(cut, '') = '' THEN 'upload.csv' ELSE cut END) LIKE '%.csv' AS is_csv, lines
FROM s"""

HEURISTIC_CTE = f"""{SCOUT_CTE}, {LATEST_WEATHER},
reports AS (SELECT f.farm_id, count(s.record_id) AS k FROM farms f LEFT JOIN dwd_scout s ON f.farm_id = s.farm_id
            GROUP BY f.farm_id),
inputs AS (
  SELECT f.farm_id, coalesce(w.temperature, 27.0) AS t, coalesce(w.humidity, 74.0) AS h,
         coalesce(w.rainfall, 8.0) AS r, CAST(r2.k AS DOUBLE) AS k,
         CASE f.crop WHEN '番茄' THEN 11.0 WHEN '小麦' THEN 8.0 WHEN '水稻' THEN 12.0 WHEN '玉米' THEN 7.0
                     WHEN '黄瓜' THEN 10.0 ELSE 6.0 END AS c
  FROM farms f LEFT JOIN latest_weather w ON f.town = w.town JOIN reports r2 ON f.farm_id = r2.farm_id),
rule AS (
  SELECT farm_id, round(least(greatest(18 + 0.28 * h + 0.72 * r + 2.2 * greatest(0, t - 30) + 0.18 * (45 + 1.2 * r)
                                       + 4.5 * k + c, 0), 100)::DECIMAL(38,10), 2)::DOUBLE AS risk_score,
         round(least(30, 0.28 * h)::DECIMAL(38,10), 2)::DOUBLE AS f1, round(least(26, 0.72 * r)::DECIMAL(38,10), 2)::DOUBLE AS f2,
         round((4.5 * k)::DECIMAL(38,10), 2)::DOUBLE AS f3, c AS f4,
         round((0.18 * (45 + 1.2 * r))::DECIMAL(38,10), 2)::DOUBLE AS f5
  FROM inputs)"""

HEURISTIC_RISK_SCORE_SQL = f"""WITH {HEURISTIC_CTE}
SELECT farm_id, risk_score,
       CASE WHEN risk_score >= 78 THEN '高' WHEN risk_score >= 55 THEN '中' ELSE '低' END AS risk_level,
       list_transform(list_sort([{{'n': -f1, 'o': 0, 'factor': '空气湿度偏高', 'contribution': f1}},
                                 {{'n': -f2, 'o': 1, 'factor': '降雨量诱发病害传播', 'contribution': f2}},
                                 {{'n': -f3, 'o': 2, 'factor': '历史病虫害记录较多', 'contribution': f3}},
                                 {{'n': -f4, 'o': 3, 'factor': '作物易感性', 'contribution': f4}},
                                 {{'n': -f5, 'o': 4, 'factor': '土壤墒情偏高', 'contribution': f5}}]),
                      lambda x: {{'factor': x.factor, 'contribution': x.contribution}}) AS factors,
       'heuristic' AS model_version
FROM rule"""

MODEL_AGREEMENT_QUEUE_SQL = f"""WITH {HEURISTIC_CTE}, {LATEST_PREDICTION}
SELECT farm_id, rule_score, model_score, round(abs(rule_score - model_score), 2) AS abs_diff,
       CAST(rank AS INTEGER) AS rank
FROM (SELECT r.farm_id, r.risk_score AS rule_score, p.risk_score AS model_score,
             row_number() OVER (ORDER BY abs(r.risk_score - p.risk_score) DESC, r.farm_id) AS rank
      FROM rule r JOIN latest_prediction p ON r.farm_id = p.farm_id)
WHERE rank <= 20 ORDER BY rank"""

KNOWLEDGE_DOCS_LOAD_SQL = """
SELECT id, source,
       coalesce(regexp_replace(regexp_replace(
                    list_filter(string_split_regex(content, '\\r\\n|\\r|\\n'), lambda x: starts_with(x, '#'))[1],
                    '^#+', ''), '^\\s+|\\s+$', '', 'g'),
                CASE WHEN length(title) > 0 THEN title END,
                regexp_replace(string_split(source, '/')[-1], '^(.+)\\.[^.]*$', '\\1')) AS title,
       CAST(length(content) AS BIGINT) AS chars,
       CASE WHEN min(id) OVER (PARTITION BY content) < id THEN min(id) OVER (PARTITION BY content) END
           AS content_hash_dup_of
FROM knowledge_docs"""
