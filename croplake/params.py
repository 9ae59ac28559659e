"""Domain constants: cleaning bounds, crop weights, level scales and fixed texts.

Values here are part of the business rules (they decide results), so they are
kept together and named; job code refers to them instead of repeating numbers.
"""

from __future__ import annotations

# Risk level labels: high, middle, low.
HIGH, MID, LOW = "高", "中", "低"

# Sensor cleaning: inclusive valid ranges; a value outside becomes NULL.
SENSOR_BOUNDS = {
    "soil_moisture": (0.02, 0.98),
    "soil_temp": (-25.0, 60.0),
    "soil_ph": (3.0, 10.0),
    "nitrogen": (0.0, 400.0),
    "phosphorus": (0.0, 300.0),
    "potassium": (0.0, 600.0),
}

# Weather cleaning: inclusive valid ranges (temperature/humidity -> NULL, rain -> 0).
WEATHER_BOUNDS = {
    "temperature": (-35.0, 50.0),
    "humidity": (0.0, 100.0),
}
RAINFALL_BOUNDS = (0.0, 400.0)

# Scouting: valid incidence (% of plants), inclusive.
INCIDENCE_BOUNDS = (0.0, 100.0)

# Harvest plots: yield must lie strictly inside (0, 20000); loss rate inside [0, 1].
YIELD_OPEN_BOUNDS = (0.0, 20000.0)
LOSS_BOUNDS = (0.0, 1.0)

# Text layout of raw time columns.
RAW_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
RAW_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"

# Crop susceptibility weights of the farm-day risk score; other crops weigh 1.0.
CROP_SUSCEPTIBILITY = {"水稻": 1.15, "小麦": 0.95, "玉米": 0.90, "番茄": 1.20, "黄瓜": 1.10}
DEFAULT_SUSCEPTIBILITY = 1.0

# Factor labels of the farm-day score in tie-break order:
# air humidity, rainfall, soil moisture, disease history, accumulated temperature.
FACTOR_LABELS = ("空气湿度", "降雨量", "土壤墒情", "历史病害", "积温条件")

# Level scales (high threshold, mid threshold). The lake score, the online model
# score and the dispatch gate each use their own scale.
LAKE_LEVEL_SCALE = (52.0, 36.0)
ONLINE_LEVEL_SCALE = (78.0, 55.0)
DISPATCH_GATE_SCORE = 62.0
DISPATCH_HIGH_PRIORITY_SCORE = 78.0
DISPATCH_HUMIDITY = 82.0
DISPATCH_RAINFALL = 12.0

# Severity implied by incidence: < 5 light, < 15 medium, < 32 heavy, else severe.
SEVERITY_STEPS = ((5.0, "轻"), (15.0, "中"), (32.0, "重"))
SEVERITY_TOP = "严重"

# Material dispatch per affected mu.
MU_PER_SORTIE = 300.0
MU_PER_AGRONOMIST = 500.0
PESTICIDE_KG_PER_MU = 0.12

# Rule-based (no model) risk: crop term and defaults of missing weather.
HEURISTIC_CROP_TERM = {"番茄": 11.0, "小麦": 8.0, "水稻": 12.0, "玉米": 7.0, "黄瓜": 10.0}
HEURISTIC_CROP_DEFAULT = 6.0
HEURISTIC_WEATHER_DEFAULT = {"temperature": 27.0, "humidity": 74.0, "rainfall": 8.0}
# Factor labels of the rule-based score in tie-break order: humidity high,
# rain spreading disease, many past reports, crop susceptibility, soil too wet.
HEURISTIC_FACTOR_LABELS = (
    "空气湿度偏高",
    "降雨量诱发病害传播",
    "历史病虫害记录较多",
    "作物易感性",
    "土壤墒情偏高",
)

# Yield outlook: base yield per mu by crop, default, and missing-weather defaults.
YIELD_BASE = {"水稻": 620.0, "小麦": 470.0, "玉米": 540.0, "番茄": 3800.0, "黄瓜": 4200.0}
YIELD_BASE_DEFAULT = 600.0
FORECAST_WEATHER_DEFAULT = {"rainfall": 10.0, "temperature": 27.0}

# Online sensor import: defaults replacing NULL measures.
SENSOR_IMPORT_DEFAULTS = {
    "soil_temperature": 25.0,
    "ph": 6.8,
    "light_intensity": 1000.0,
    "nitrogen": 80.0,
    "phosphorus": 40.0,
    "potassium": 90.0,
}

# Rule-based anomaly on online units (percent moisture).
ANOMALY_MOISTURE_PCT = 72.0
ANOMALY_PH_LOW, ANOMALY_PH_HIGH = 5.5, 8.2
ANOMALY_RULE_SCORE = -0.12
ANOMALY_RULE_REASON = "墒情过高或酸碱度异常，需核查传感器与田间排水"

# Workflow texts and statuses.
STATUS_PENDING = "待处理"
STATUS_IN_PROGRESS = "处理中"
STATUS_DONE = "已完成"
DISPATCH_TITLE_PREFIX = "智能调度"
DISPATCH_TITLE = "智能调度：{name}风险复核"
DISPATCH_ASSIGNEE = "县域农技调度组"
ALERT_TASK_TITLE_PREFIX = "复核处置："
ALERT_TASK_REASON = "触发原因："
ALERT_TASK_ADVICE = "处置建议："
MATERIAL_SUFFIX = "病害防治药剂"
MATERIAL_BOX_UNIT = "箱"
DRAINAGE_ORDER = "排水与通风巡检工单"
DRAINAGE_UNIT = "批"
NO_HIGH_RISK_FARMS = "暂无高风险地块"
IMPORT_DEFAULT_OWNER = "导入数据"
IMPORT_DEFAULT_SOIL = "壤土"
IMPORT_DEFAULT_IRRIGATION = "中"

# Dashboard accuracy shown when no model metric is stored (percent).
DEFAULT_MODEL_ACCURACY_PCT = 91.8

# Priority order used when sorting task lists (higher first).
PRIORITY_RANK = {HIGH: 3, MID: 2, LOW: 1}
