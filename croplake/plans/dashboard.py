"""Queries over the online tables: dashboard figures, lists and checks.

Every query runs over whole tables as one Spark job; lookups the service made
row by row (latest weather per farm, latest prediction per farm, existing
tasks) are grouped aggregates joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from croplake import params
from croplake.functions.columns import exact_mean, exact_sum, severity_from_incidence
from croplake.operators.latest import last_n_per_key, latest_per_key
from croplake.plans.cleaning import cleaned_table
from croplake.sources.tables import Tables



def latest_town_weather(town_weather: DataFrame) -> DataFrame:
    """Per exact town text: the row with the greatest record_date, ties to the greatest id."""
    return latest_per_key(town_weather, "town", ["record_date", "id"],
                          ["temperature", "humidity", "rainfall"])


def latest_prediction(predictions: DataFrame) -> DataFrame:
    """Per farm_id: the prediction with the greatest prediction_date, ties to the greatest id."""
    return latest_per_key(predictions, "farm_id", ["prediction_date", "id"],
                          ["risk_score", "risk_level"])


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# ------------------------------------------------------------ rankings

def town_risk_summary(spark: SparkSession, root: str) -> DataFrame:
    """Towns ranked by mean current online risk score."""
    farms = Tables(spark, root).farms
    return (farms.groupBy("town")
            .agg(exact_mean("current_risk_score", 2).alias("risk_score"),
                 F.count(F.lit(1)).alias("farm_count"))
            .orderBy(F.desc("risk_score"), "town"))


def town_ranking(farms: DataFrame) -> DataFrame:
    agg = (farms.groupBy("town")
           .agg(F.avg("current_risk_score").alias("avg_risk"),
                F.count_if(F.col("risk_level") == params.HIGH).alias("high_risk_farms"),
                F.coalesce(F.sum("area_mu"), F.lit(0.0)).alias("area_mu")))
    # One row per town: the ranking window sorts the aggregated rows only.
    w = Window.orderBy(F.desc("avg_risk"), F.asc("town"))
    return agg.withColumn("rank", F.row_number().over(w).cast("int")).orderBy("rank")


def town_ranking_area(spark: SparkSession, root: str) -> DataFrame:
    """Batch town ranking: mean risk, high-risk farms, total area, rank."""
    return town_ranking(Tables(spark, root).farms)


def pair_counts_of(farms: DataFrame, tasks: DataFrame) -> DataFrame:
    a = farms.groupBy(F.col("crop").alias("first_value"), F.col("risk_level").alias("second_value")) \
        .agg(F.count(F.lit(1)).alias("row_count")).withColumn("pair_kind", F.lit("crop_level"))
    b = tasks.groupBy(F.col("priority").alias("first_value"), F.col("status").alias("second_value")) \
        .agg(F.count(F.lit(1)).alias("row_count")).withColumn("pair_kind", F.lit("priority_status"))
    return union_all([a, b]).select("pair_kind", "first_value", "second_value", "row_count")


def pair_counts(spark: SparkSession, root: str) -> DataFrame:
    """Farms per (crop, level) and tasks per (priority, status)."""
    t = Tables(spark, root)
    return pair_counts_of(t.farms, t.inspection_tasks)


def last_dates(predictions: DataFrame, n: int = 7) -> DataFrame:
    per_day = predictions.groupBy("prediction_date").agg(F.avg("risk_score").alias("risk_score"))
    return per_day.orderBy(F.desc("prediction_date")).limit(n).orderBy("prediction_date")


def last_7_dates(spark: SparkSession, root: str) -> DataFrame:
    """Mean predicted risk of the seven most recent prediction dates."""
    return last_dates(Tables(spark, root).risk_predictions)


def yearly(dwd_yield: DataFrame) -> DataFrame:
    return (dwd_yield.groupBy("year")
            .agg(exact_mean("actual_yield_kg_per_mu", 1).alias("avg_yield"),
                 exact_mean("loss_rate", 4).alias("avg_loss_rate"),
                 F.count(F.lit(1)).alias("plot_cnt"))
            .orderBy("year"))


def yearly_yield(spark: SparkSession, root: str) -> DataFrame:
    """Mean yield per mu and mean loss rate per year."""
    return yearly(cleaned_table(spark, root, "yield_plot_raw"))


def risk_trend(predictions: DataFrame, days_back: int | None) -> DataFrame:
    rows = predictions
    if days_back is not None:
        newest = predictions.agg(F.max("prediction_date")).scalar()
        rows = predictions.filter(F.col("prediction_date") >= F.date_sub(newest, days_back))
    return (rows.groupBy("prediction_date")
            .agg(exact_mean("risk_score", 2).alias("risk"))
            .orderBy("prediction_date"))


def risk_trend_45d(spark: SparkSession, root: str) -> DataFrame:
    """Mean predicted risk per day over the 45 days before the newest date."""
    return risk_trend(Tables(spark, root).risk_predictions, 45)


def risk_trend_all_dates(spark: SparkSession, root: str) -> DataFrame:
    """Mean predicted risk for every prediction date."""
    return risk_trend(Tables(spark, root).risk_predictions, None) \
        .withColumnRenamed("risk", "risk_score")


# ------------------------------------------------------------ dashboard

def dashboard_kpi(spark: SparkSession, root: str) -> DataFrame:
    """One-row county dashboard figures."""
    t = Tables(spark, root)
    farms = t.farms.agg(
        F.round(F.coalesce(F.sum(F.col("area_mu").cast("decimal(18,6)")), F.lit(0)), 1)
        .cast("double").alias("total_area_mu"),
        F.count(F.lit(1)).alias("farm_count"),
        F.count_if(F.col("risk_level") == params.HIGH).alias("high_risk_farms"))
    # Newest scouting day and its visits from one per-day aggregate.
    per_day = cleaned_table(spark, root, "scout_raw").groupBy("stat_date").agg(F.count(F.lit(1)).alias("n"))
    newest = per_day.agg(F.struct(F.max("stat_date").alias("d"), F.max_by("n", "stat_date").alias("n"))).scalar()
    loss = cleaned_table(spark, root, "yield_plot_raw").agg(
        F.coalesce(exact_mean(F.col("loss_rate") * 100, 2), F.lit(0.0))).scalar()
    alerts = t.alerts.agg(F.struct(F.count(F.lit(1)).alias("total"),
                                   F.count_if(F.col("status") == params.STATUS_DONE).alias("done"))).scalar()
    total, done = alerts["total"], alerts["done"]
    rate = F.when(total > 0, F.round(F.lit(100.0) * done / total, 2)).otherwise(F.lit(0.0))
    # One global aggregate row; the other figures enter as scalar subqueries.
    return farms.select("total_area_mu", "farm_count", "high_risk_farms",
                        newest["d"].alias("report_data_date"),
                        F.coalesce(newest["n"], F.lit(0).cast("bigint")).alias("today_new_reports"),
                        loss.alias("predicted_loss_rate"),
                        F.lit(params.DEFAULT_MODEL_ACCURACY_PCT).alias("ai_accuracy"),
                        rate.alias("alert_process_rate"))


def crop_structure(spark: SparkSession, root: str) -> DataFrame:
    """Planted area per crop."""
    return (Tables(spark, root).farms.groupBy("crop")
            .agg(exact_sum("area_mu", 1).alias("area_mu")))


def level_counts(spark: SparkSession, root: str) -> DataFrame:
    """Counts per farm level, alert level/status, task status/priority."""
    t = Tables(spark, root)

    def count_by(df: DataFrame, col: str, kind: str) -> DataFrame:
        return (df.groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("row_count"))
                .select(F.lit(kind).alias("kind"), "value", "row_count"))

    alerts, tasks = t.alerts, t.inspection_tasks
    return union_all([count_by(t.farms, "risk_level", "farm_level"),
                      count_by(alerts, "risk_level", "alert_level"),
                      count_by(alerts, "status", "alert_status"),
                      count_by(tasks, "status", "task_status"),
                      count_by(tasks, "priority", "task_priority")])


def weather_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Mean of each farm's latest town weather, a missing record or value counting 0."""
    t = Tables(spark, root)
    w = latest_town_weather(t.town_weather)
    j = t.farms.select("farm_id", "town").join(w, "town", "left")
    n = F.count(F.lit(1))

    def mean0(c: str):
        return F.when(n > 0, F.sum(F.coalesce(F.col(c), F.lit(0.0))) / n).otherwise(F.lit(0.0))

    return j.agg(n.alias("farm_count"), mean0("temperature").alias("avg_temperature"),
                 mean0("humidity").alias("avg_humidity"), mean0("rainfall").alias("avg_rainfall"))


def report_counts(farms: DataFrame, dwd_scout: DataFrame) -> DataFrame:
    counts = dwd_scout.groupBy("farm_id").agg(F.count(F.lit(1)).alias("report_count"))
    return (farms.select("farm_id").join(counts, "farm_id", "left")
            .select("farm_id", F.coalesce("report_count", F.lit(0).cast("bigint")).alias("report_count")))


def history_count(spark: SparkSession, root: str) -> DataFrame:
    """Scouting reports per farm, zero for unscouted farms."""
    return report_counts(Tables(spark, root).farms, cleaned_table(spark, root, "scout_raw"))


# ---------------------------------------------------------- farm lists

def farm_latest_status(spark: SparkSession, root: str) -> DataFrame:
    """Every farm with its newest town weather and newest prediction."""
    t = Tables(spark, root)
    preds = t.risk_predictions
    w = latest_town_weather(t.town_weather).select(
        "town", F.col("record_date").alias("weather_date"), "humidity", "rainfall")
    p = (preds.groupBy("farm_id")
         .agg(F.max(F.struct("prediction_date", "id", "risk_score", "risk_level")).alias("_p"),
              F.count(F.lit(1)).alias("prediction_count")))
    return (t.farms.join(w, "town", "left").join(p, "farm_id", "left")
            .select("farm_id", "name", "town", "crop", "area_mu", "weather_date", "humidity",
                    "rainfall", F.col("_p.prediction_date").alias("prediction_date"),
                    F.col("_p.risk_score").alias("risk_score"),
                    F.col("_p.risk_level").alias("risk_level"),
                    F.coalesce("prediction_count", F.lit(0).cast("bigint")).alias("prediction_count")))


def farm_risk_history_14(spark: SparkSession, root: str) -> DataFrame:
    """The last fourteen predictions of every farm, numbered oldest first."""
    preds = Tables(spark, root).risk_predictions
    kept = last_n_per_key(preds, "farm_id", [F.desc("prediction_date"), F.desc("id")], 14)
    n = F.count(F.lit(1)).over(Window.partitionBy("farm_id"))
    return kept.select("farm_id", (n - F.col("_rn") + 1).cast("int").alias("seq"),
                       "prediction_date", "risk_score", "risk_level")


def chosen_farms(farms: DataFrame, town: str | None = None, crop: str | None = None,
                 risk_level: str | None = None) -> DataFrame:
    """The farms with the given town, crop and risk level; what isn't given doesn't matter."""
    cond = F.lit(True)
    for col, value in (("town", town), ("crop", crop), ("risk_level", risk_level)):
        if value is not None:
            cond = cond & (F.col(col) == value)
    return farms.filter(cond)


def farm_map_extent(spark: SparkSession, root: str, town: str | None = None, crop: str | None = None,
                    risk_level: str | None = None) -> DataFrame:
    """One row: how many farms are shown on the map, and the smallest box around their marker points."""
    ends = [f(c).alias(f"{name}_{c}") for c in ("lat", "lng") for name, f in (("min", F.min), ("max", F.max))]
    box = chosen_farms(Tables(spark, root).farms, town, crop, risk_level).agg(F.count(F.lit(1)).alias("farm_count"), *ends)
    return box.withColumns({f"center_{c}": (F.col(f"min_{c}") + F.col(f"max_{c}")) / 2 for c in ("lat", "lng")})


def farm_filter(farms: DataFrame, town: str | None = None, crop: str | None = None,
                risk_level: str | None = None) -> DataFrame:
    return (chosen_farms(farms, town, crop, risk_level)
            .orderBy(F.desc("current_risk_score"), "farm_id")
            .select("farm_id", "name", "town", "crop", "area_mu", "current_risk_score", "risk_level"))


def farm_filter_list(spark: SparkSession, root: str, town: str | None = None,
                     crop: str | None = None, risk_level: str | None = None) -> DataFrame:
    """Farms filtered by any of town, crop, level; highest risk first."""
    return farm_filter(Tables(spark, root).farms, town, crop, risk_level)


def distinct_towns(spark: SparkSession, root: str) -> DataFrame:
    """Sorted distinct town names (code-point order) with positions."""
    towns = Tables(spark, root).farms.select("town").where(F.col("town").isNotNull()).distinct()
    return towns.withColumn("pos", F.row_number().over(Window.orderBy("town")).cast("int")) \
        .orderBy("pos")


def whole_json(column: str, schema: str) -> Column:
    """The parsed text, or NULL if anything but white space follows the value
    (the parser alone stops after it, so the text is read as a field)."""
    wrapped = F.from_json(F.concat(F.lit('{"v":'), F.col(column), F.lit(',"end":1}')), f"v {schema}, end int")
    return F.when(wrapped["end"] == 1, wrapped["v"])


def farm_polygon_bbox(spark: SparkSession, root: str) -> DataFrame:
    """Bounding box and centre of each farm's boundary polygon."""
    farms = Tables(spark, root).farms
    pts = whole_json("polygon_json", "array<array<double>>")
    df = farms.select("farm_id", F.when(F.trim("polygon_json").startswith("["), pts).alias("p"))
    df = df.filter(F.size("p") > 0)
    lat = F.transform("p", lambda x: x[0])
    lng = F.transform("p", lambda x: x[1])
    df = df.select("farm_id", F.array_min(lat).alias("min_lat"), F.array_max(lat).alias("max_lat"),
                   F.array_min(lng).alias("min_lng"), F.array_max(lng).alias("max_lng"),
                   F.size("p").alias("points"))
    return df.select("farm_id", "min_lat", "max_lat", "min_lng", "max_lng",
                     ((F.col("min_lat") + F.col("max_lat")) / 2).alias("center_lat"),
                     ((F.col("min_lng") + F.col("max_lng")) / 2).alias("center_lng"),
                     F.col("points").cast("int"))


def prediction_factors_flat(spark: SparkSession, root: str) -> DataFrame:
    """One row per element of each prediction's JSON factor list."""
    preds = Tables(spark, root).risk_predictions
    parsed = whole_json("top_factors", "array<struct<factor:string,contribution:double>>")
    arr = F.when(F.trim("top_factors").startswith("["), parsed)
    return (preds.select(F.col("id").alias("prediction_id"), "farm_id",
                         F.posexplode(arr).alias("pos0", "f"))
            .select("prediction_id", "farm_id", (F.col("pos0") + 1).cast("int").alias("pos"),
                    F.col("f.factor").alias("factor"), F.col("f.contribution").alias("contribution")))


# ------------------------------------------------------------- reports

def report_facts(farms: DataFrame, predictions: DataFrame, dwd_yield: DataFrame,
                 dwd_scout: DataFrame, top_names: int = 8) -> DataFrame:
    """County and per-town facts in one pass: each farm belongs to two scopes."""
    scoped = farms.select("farm_id", "name", "area_mu", "risk_level",
                          F.explode(F.array(F.lit("county"), F.col("town"))).alias("scope"))
    base = scoped.groupBy("scope").agg(
        F.count(F.lit(1)).alias("farm_count"),
        F.coalesce(F.sum("area_mu"), F.lit(0.0)).alias("total_area_mu"),
        F.count_if(F.col("risk_level") == params.HIGH).alias("high_risk_farms"))
    fs = scoped.select("farm_id", "scope")

    def scoped_mean(facts: DataFrame, col: str, name: str) -> DataFrame:
        return facts.select("farm_id", col).join(fs, "farm_id").groupBy("scope") \
            .agg(F.avg(col).alias(name))

    risk = scoped_mean(predictions, "risk_score", "avg_risk")
    yld = scoped_mean(dwd_yield, "actual_yield_kg_per_mu", "avg_yield")
    reports = dwd_scout.select("farm_id").join(fs, "farm_id").groupBy("scope") \
        .agg(F.count(F.lit(1)).alias("report_count"))
    high = scoped.filter(F.col("risk_level") == params.HIGH)
    first = last_n_per_key(high, "scope", [F.asc("farm_id")], top_names)
    names = first.groupBy("scope").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("farm_id", "name"))),
                                 lambda s: s["name"]), "、").alias("high_risk_names"))
    scopes = farms.select(F.col("town").alias("scope")).union(
        farms.sparkSession.range(1).select(F.lit("county").alias("scope"))).distinct()
    out = scopes
    for part in (base, risk, yld, reports, names):
        out = out.join(part, "scope", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "scope", F.coalesce("farm_count", zero).alias("farm_count"),
        F.coalesce("total_area_mu", F.lit(0.0)).alias("total_area_mu"),
        F.coalesce("high_risk_farms", zero).alias("high_risk_farms"),
        F.coalesce("avg_risk", F.lit(0.0)).alias("avg_risk"),
        F.coalesce("avg_yield", F.lit(0.0)).alias("avg_yield"),
        F.coalesce("report_count", zero).alias("report_count"),
        F.coalesce(F.when(F.col("high_risk_names") != "", F.col("high_risk_names")),
                   F.lit(params.NO_HIGH_RISK_FARMS)).alias("high_risk_names"))


def town_report_facts(spark: SparkSession, root: str) -> DataFrame:
    """Daily report facts for the county and each town."""
    t = Tables(spark, root)
    return report_facts(t.farms, t.risk_predictions, cleaned_table(spark, root, "yield_plot_raw"),
                        cleaned_table(spark, root, "scout_raw"))


# -------------------------------------------------------------- checks

def dataset_summary_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the exportable datasets."""
    t = Tables(spark, root)
    parts = [("farms", t.farms), ("weather_records", t.town_weather),
             ("sensor_records", t.sensor_raw), ("pest_disease_reports", t.scout_raw),
             ("yield_records", t.yield_plot_raw)]
    return union_all([df.agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("dataset"), "row_count") for name, df in parts])


def readiness_gates(spark: SparkSession, root: str) -> DataFrame:
    """Table minimum checks and an all-pass flag."""
    t = Tables(spark, root)

    def n(df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("value"))

    business = union_all([t.scout_raw.select(F.lit(1).alias("x")), t.yield_plot_raw.select(F.lit(1).alias("x")),
                          t.alerts.select(F.lit(1).alias("x")), t.inspection_tasks.select(F.lit(1).alias("x"))])
    checks = [("farms", n(t.farms), 80), ("weather_days", n(t.town_weather), 1080),
              ("sensor_records", n(t.sensor_raw), 5000), ("business_records", n(business), 1000)]
    rows = union_all([df.select(F.lit(name).alias("check_name"), "value",
                                F.lit(th).cast("bigint").alias("threshold"))
                      for name, df, th in checks])
    rows = rows.withColumn("ok", F.col("value") >= F.col("threshold"))
    every = rows.agg(F.lit("all").alias("check_name"), F.lit(0).cast("bigint").alias("value"),
                     F.lit(0).cast("bigint").alias("threshold"), F.bool_and("ok").alias("ok"))
    return rows.unionByName(every)


def orphan_rows_check(spark: SparkSession, root: str) -> DataFrame:
    """Rows of child tables whose farm_id matches no farm (NULL included)."""
    t = Tables(spark, root)
    children = [("sensor_raw", t.sensor_raw), ("scout_raw", t.scout_raw),
                ("yield_plot_raw", t.yield_plot_raw), ("risk_predictions", t.risk_predictions),
                ("alerts", t.alerts), ("inspection_tasks", t.inspection_tasks)]
    keys = t.farms.select("farm_id")
    parts = []
    for name, df in children:
        # Pre-aggregate per farm_id before the anti join: one row per key.
        per_key = df.groupBy("farm_id").agg(F.count(F.lit(1)).alias("rows"))
        parts.append(per_key.join(keys, "farm_id", "left_anti")
                     .select(F.lit(name).alias("table_name"), "farm_id", "rows"))
    return union_all(parts)


def sensor_anomaly_rule_of(dwd_sensor: DataFrame) -> DataFrame:
    pct = F.col("soil_moisture") * 100
    ph = F.col("soil_ph")
    cond = ((pct > params.ANOMALY_MOISTURE_PCT) | (ph < params.ANOMALY_PH_LOW)
            | (ph > params.ANOMALY_PH_HIGH))
    return (dwd_sensor.filter(F.coalesce(cond, F.lit(False)))
            .select("record_id", "farm_id", "collect_time", pct.alias("moisture_pct"), "soil_ph",
                    F.lit(params.ANOMALY_RULE_SCORE).alias("anomaly_score"),
                    F.lit(params.ANOMALY_RULE_REASON).alias("reason")))


def sensor_anomaly_rule(spark: SparkSession, root: str) -> DataFrame:
    """Waterlogged soil or abnormal pH readings with a fixed score and reason."""
    return sensor_anomaly_rule_of(cleaned_table(spark, root, "sensor_raw"))


def scout_severity_audit(spark: SparkSession, root: str) -> DataFrame:
    """Scouting records whose severity disagrees with the measured incidence."""
    s = cleaned_table(spark, root, "scout_raw")
    expected = severity_from_incidence("incidence_rate")
    trimmed = F.regexp_replace("severity", r"(?U)^\s+|\s+$", "")
    return (s.withColumn("expected_severity", expected)
            .filter(F.col("severity").isNull() | (trimmed != F.col("expected_severity")))
            .select("record_id", "farm_id", "stat_date", "incidence_rate", "severity",
                    "expected_severity"))


def weather_day_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Hours observed and missing per town and calendar day."""
    w = cleaned_table(spark, root, "weather_raw")
    hours = w.groupBy("town_code", "stat_date").agg(
        F.count_distinct(F.hour("obs_time")).alias("obs_hours"))
    span = w.groupBy("town_code").agg(F.min("stat_date").alias("d0"), F.max("stat_date").alias("d1"))
    days = span.select("town_code", F.explode(F.sequence("d0", "d1")).alias("stat_date"))
    return (days.join(hours, ["town_code", "stat_date"], "left")
            .select("town_code", "stat_date",
                    F.coalesce("obs_hours", F.lit(0).cast("bigint")).alias("obs_hours"))
            .withColumn("missing_hours", (F.lit(24) - F.col("obs_hours")).cast("bigint")))


def sensor_day_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Days without a kept reading strictly between a device's first and last day."""
    s = cleaned_table(spark, root, "sensor_raw")
    seen = s.select("device_id", "stat_date").where(F.col("device_id").isNotNull()).distinct()
    span = seen.groupBy("device_id").agg(F.min("stat_date").alias("d0"), F.max("stat_date").alias("d1"))
    inner = span.filter(F.datediff("d1", "d0") >= 2).select(
        "device_id", F.explode(F.sequence(F.date_add("d0", 1), F.date_sub("d1", 1))).alias("stat_date"))
    return inner.join(seen, ["device_id", "stat_date"], "left_anti")


def farm_snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    """Every disagreement between a farm's snapshot and its latest prediction."""
    from croplake.operators.diff import table_diff
    t = Tables(spark, root)
    left = t.farms.select("farm_id", F.col("current_risk_score").alias("risk_score"), "risk_level")
    right = latest_prediction(t.risk_predictions).select("farm_id", "risk_score", "risk_level")
    return table_diff(left, right, "farm_id", numeric=["risk_score"], text=["risk_level"], tol=0.02)


def farm_risk_snapshot_merge(spark: SparkSession, root: str) -> DataFrame:
    """Farms whose score or level changes when their latest prediction is merged."""
    from croplake.functions.scores import online_level
    t = Tables(spark, root)
    latest = latest_prediction(t.risk_predictions)
    new_score = F.least(F.greatest(F.col("p_score"), F.lit(0.0)), F.lit(100.0))
    j = (t.farms.join(latest.select("farm_id", F.col("risk_score").alias("p_score")), "farm_id")
         .withColumn("new_score", new_score)
         .withColumn("new_level", online_level("new_score")))
    changed = (~F.col("current_risk_score").eqNullSafe(F.col("new_score"))
               | ~F.col("risk_level").eqNullSafe(F.col("new_level")))
    return j.filter(changed).select("farm_id", F.col("current_risk_score").alias("old_score"),
                                    "new_score", F.col("risk_level").alias("old_level"), "new_level")


def approx_active_devices(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct devices and farms per town and month (HyperLogLog++,
    mergeable partial sketches, relative standard error ``rsd``)."""
    s = cleaned_table(spark, root, "sensor_raw")
    return (s.groupBy("town_code", "dt")
            .agg(F.approx_count_distinct("device_id", rsd).alias("devices"),
                 F.approx_count_distinct("farm_id", rsd).alias("farms")))
