"""Declared schemas of the raw landing tables and the online tables.

Tables are always read with these schemas: no inference pass, no type drift
between files, and CSV landings read back with exactly the types written.
"""

from __future__ import annotations

from pyspark.sql import types as T

_TYPES = {
    "string": T.StringType(), "bigint": T.LongType(), "int": T.IntegerType(),
    "double": T.DoubleType(), "date": T.DateType(), "timestamp": T.TimestampType(),
    "boolean": T.BooleanType(),
}


def ddl(spec: str) -> T.StructType:
    """'name type, name type, ...' -> StructType (no session needed)."""
    fields = []
    for part in spec.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


SENSOR_RAW = ddl(
    "record_id string, device_id string, farm_id bigint, farm_code string, town_code string,"
    " town string, crop string, collect_time string, soil_moisture double, soil_temp double,"
    " soil_ph double, light_lux double, nitrogen double, phosphorus double, potassium double,"
    " battery_pct double, dt string"
)

WEATHER_RAW = ddl(
    "record_id string, station_id string, town_code string, town string, obs_time string,"
    " temperature double, humidity double, rainfall_mm double, wind_speed double,"
    " sunshine_index double, pressure_hpa double, dt string"
)

SCOUT_RAW = ddl(
    "record_id string, farm_id bigint, farm_code string, town_code string, town string,"
    " crop string, scout_time string, disease_name string, incidence_rate double,"
    " severity string, sample_points int, affected_mu double, scout_source string,"
    " reporter string, dt string"
)

YIELD_PLOT_RAW = ddl(
    "record_id string, farm_id bigint, farm_code string, town_code string, town string,"
    " crop string, year int, season string, plot_no int, plot_area_mu double,"
    " harvest_date string, actual_yield_kg_per_mu double, loss_rate double,"
    " moisture_pct double, dt string"
)

FARMS = ddl(
    "farm_id bigint, farm_code string, name string, town_code string, town string, crop string,"
    " area_mu double, lat double, lng double, polygon_json string, soil_type string,"
    " irrigation_level string, owner string, current_risk_score double, risk_level string,"
    " created_at timestamp"
)

TOWN_WEATHER = ddl(
    "id bigint, farm_id bigint, town string, record_date date, temperature double,"
    " humidity double, rainfall double, wind_speed double, sunshine_hours double,"
    " weather_type string"
)

RISK_PREDICTIONS = ddl(
    "id bigint, farm_id bigint, prediction_date date, risk_score double, risk_level string,"
    " top_factors string, model_version string"
)

ALERTS = ddl(
    "id bigint, farm_id bigint, title string, risk_level string, trigger_reason string,"
    " status string, owner string, suggestion string, created_at timestamp, updated_at timestamp"
)

INSPECTION_TASKS = ddl(
    "id bigint, farm_id bigint, alert_id bigint, title string, priority string,"
    " assignee string, due_date date, status string, description string, record string,"
    " created_at timestamp, updated_at timestamp"
)

FARM_IMPORT = ddl(
    "file_name string, uploaded_at timestamp, line_no int, name string, town string,"
    " crop string, area_mu string, lat string, lng string, owner string"
)

IMPORT_LINES = ddl(
    "file_name string, uploaded_at timestamp, line_no int, dataset string, town string,"
    " record_date string, temperature string, humidity string, rainfall string, wind_speed string,"
    " sunshine_hours string, weather_type string, farm_id bigint, crop string, report_date string,"
    " disease_name string, severity string, affected_area_mu string, confidence string,"
    " source string, status string, year string, season string, yield_kg_per_mu string,"
    " predicted_yield_kg_per_mu string, loss_rate string, line string"
)

KNOWLEDGE_DOCS = ddl(
    "id bigint, source string, title string, content string, indexed_at timestamp"
)

QUESTIONS = ddl("question_id bigint, asked_at timestamp, text string")

PATCH_REQUESTS = ddl(
    "request_id bigint, requested_at timestamp, action string, target string, alert_id bigint, task_id bigint,"
    " farm_id bigint, title string, risk_level string, trigger_reason string, owner string, suggestion string,"
    " priority string, assignee string, due_date date, description string, status string, record string"
)

def _items(spec: str) -> T.ArrayType:
    return T.ArrayType(ddl(spec))


IMAGES = ddl("image_id string, split string, width int, height int").add(
    "objects", _items("name string, xmin double, ymin double, xmax double, ymax double")).add(
    "boxes", _items("class_id int, confidence double, xmin double, ymin double, xmax double, ymax double")).add(
    "true_label", T.StringType()).add("predicted_label", T.StringType())

CITATION_CHUNKS = ddl("answer_id bigint, question_id bigint, answer string").add(
    "chunks", _items("document_name string, similarity double"))

TABLES: dict[str, T.StructType] = {
    "sensor_raw": SENSOR_RAW,
    "weather_raw": WEATHER_RAW,
    "scout_raw": SCOUT_RAW,
    "yield_plot_raw": YIELD_PLOT_RAW,
    "farms": FARMS,
    "town_weather": TOWN_WEATHER,
    "risk_predictions": RISK_PREDICTIONS,
    "alerts": ALERTS,
    "inspection_tasks": INSPECTION_TASKS,
    "farm_import": FARM_IMPORT,
    "import_lines": IMPORT_LINES,
    "knowledge_docs": KNOWLEDGE_DOCS,
    "questions": QUESTIONS,
    "patch_requests": PATCH_REQUESTS,
    "images": IMAGES,
    "citation_chunks": CITATION_CHUNKS,
}

RAW_TABLES = ("sensor_raw", "weather_raw", "scout_raw", "yield_plot_raw")
