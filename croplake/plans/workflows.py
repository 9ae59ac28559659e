"""Workflow jobs over the online tables: dispatch, alerts to tasks, lists, patches.

Table changes are expressed as table-in / table-out jobs: a job returns the
rows it would add or change, and a separate writer appends or rewrites them,
so a dry run and a real run share one plan.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from croplake import params
from croplake.functions.scores import online_level
from croplake.operators.latest import latest_per_key
from croplake.plans.dashboard import latest_town_weather
from croplake.sources.tables import Tables


def _date(run_date: str | _dt.date | None, fallback: Column) -> Column:
    return F.to_date(F.lit(str(run_date))) if run_date is not None else fallback


def priority_rank(priority: Column | str) -> Column:
    """高 > 中 > 低 > NULL as an explicit number (text order would put 低 before 中)."""
    p = F.col(priority) if isinstance(priority, str) else priority
    expr = None
    for label, rank in params.PRIORITY_RANK.items():
        expr = F.when(p == label, F.lit(rank)) if expr is None else expr.when(p == label, F.lit(rank))
    return expr.otherwise(F.lit(0))


# ------------------------------------------------------------- dispatch

def dispatch_queue(farms: DataFrame, town_weather: DataFrame, tasks: DataFrame,
                   max_tasks: int = 12, run_date: str | _dt.date | None = None) -> DataFrame:
    """Gate, weather flag, priority, ordered queue (top max_tasks) and task action.

    ``run_date`` defaults to the newest town weather date in the data.
    """
    max_tasks = max(1, min(50, int(max_tasks)))
    w = latest_town_weather(town_weather).select("town", "humidity", "rainfall")
    gate = (F.col("risk_level") == params.HIGH) | (F.col("current_risk_score") >= params.DISPATCH_GATE_SCORE)
    weather_risk = F.coalesce((F.col("humidity") >= params.DISPATCH_HUMIDITY)
                              | (F.col("rainfall") >= params.DISPATCH_RAINFALL), F.lit(False))
    cand = (farms.filter(F.coalesce(gate, F.lit(False)))
            .join(w, "town", "left")
            .withColumn("weather_risk", weather_risk)
            .withColumn("priority", F.when(
                (F.col("current_risk_score") >= params.DISPATCH_HIGH_PRIORITY_SCORE) | F.col("weather_risk"),
                F.lit(params.HIGH)).otherwise(F.lit(params.MID))))
    order = [F.when(F.col("priority") == params.HIGH, 0).otherwise(1), F.desc("current_risk_score"),
             F.asc("farm_id")]
    # A bounded top-k (at most 50 rows): TakeOrderedAndProject, then positions.
    queue = cand.orderBy(*order).limit(max_tasks)
    queue = queue.withColumn("queue_pos", F.row_number().over(Window.orderBy(*order)).cast("int"))
    open_dispatch = (tasks.filter(F.col("status").isin(params.STATUS_PENDING, params.STATUS_IN_PROGRESS)
                                  & F.col("title").startswith(params.DISPATCH_TITLE_PREFIX))
                     .select("farm_id").distinct().withColumn("_open", F.lit(True)))
    day = _date(run_date, town_weather.agg(F.max("record_date")).scalar())
    return (queue.join(open_dispatch, "farm_id", "left")
            .select("queue_pos", "farm_id", F.col("name").alias("farm_name"), "town", "crop",
                    F.round("current_risk_score", 2).alias("risk_score"), "risk_level", "priority",
                    "weather_risk",
                    F.when(F.col("_open"), F.lit("existing")).otherwise(F.lit("new")).alias("task_action"),
                    F.when(F.col("_open"), F.lit(None).cast("date")).otherwise(F.date_add(day, 1))
                    .alias("due_date"),
                    "humidity")
            .orderBy("queue_pos"))


def daily_dispatch(spark: SparkSession, root: str, max_tasks: int = 12,
                   run_date: str | None = None) -> DataFrame:
    """The dispatch queue with the task action per farm. ``apply.run_dispatch`` also writes the tasks."""
    t = Tables(spark, root)
    q = dispatch_queue(t.farms, t.town_weather, t.inspection_tasks, max_tasks, run_date)
    return q.drop("humidity")


def dispatch_new_tasks(queue: DataFrame, run_ts: str) -> DataFrame:
    """Inspection task rows for the queue's 'new' farms (ids assigned on write)."""
    return (queue.filter(F.col("task_action") == "new")
            .select(F.col("farm_id"), F.lit(None).cast("bigint").alias("alert_id"),
                    F.concat(F.lit(params.DISPATCH_TITLE.split("{")[0]), F.col("farm_name"),
                             F.lit(params.DISPATCH_TITLE.split("}")[1])).alias("title"),
                    "priority", F.lit(params.DISPATCH_ASSIGNEE).alias("assignee"), "due_date",
                    F.lit(params.STATUS_PENDING).alias("status"),
                    F.lit(None).cast("string").alias("description"),
                    F.lit(None).cast("string").alias("record"),
                    F.to_timestamp(F.lit(run_ts)).alias("created_at"),
                    F.to_timestamp(F.lit(run_ts)).alias("updated_at")))


def plan_materials(queue: DataFrame) -> DataFrame:
    """Pesticide boxes per crop among high-priority queue rows, plus a drainage order."""
    high = queue.filter(F.col("priority") == params.HIGH)
    crops = (high.groupBy("crop").agg(F.count(F.lit(1)).alias("farm_count"))
             .select(F.concat(F.col("crop"), F.lit(params.MATERIAL_SUFFIX)).alias("material"),
                     F.greatest(F.lit(1), F.ceil(F.col("farm_count") * 0.8)).cast("bigint").alias("quantity"),
                     F.lit(params.MATERIAL_BOX_UNIT).alias("unit"), "farm_count",
                     F.lit(0).alias("_grp")))
    humid = (queue.agg(F.count_if(F.col("humidity") >= params.DISPATCH_HUMIDITY).alias("farm_count"))
             .filter(F.col("farm_count") > 0)
             .select(F.lit(params.DRAINAGE_ORDER).alias("material"), F.lit(1).cast("bigint").alias("quantity"),
                     F.lit(params.DRAINAGE_UNIT).alias("unit"), "farm_count", F.lit(1).alias("_grp")))
    return (crops.unionByName(humid)
            .orderBy("_grp", F.desc("farm_count"), "material")
            .drop("_grp"))


def material_plan(spark: SparkSession, root: str, max_tasks: int = 12,
                  run_date: str | None = None) -> DataFrame:
    """Material plan for the dispatch queue."""
    t = Tables(spark, root)
    return plan_materials(dispatch_queue(t.farms, t.town_weather, t.inspection_tasks, max_tasks, run_date))


# ------------------------------------------------------- alerts, tasks

def alert_tasks(alerts: DataFrame, run_date: str | _dt.date | None = None) -> DataFrame:
    """One new task per pending alert. ``run_date`` defaults to the newest alert day."""
    day = _date(run_date, F.to_date(alerts.agg(F.max("created_at")).scalar()))
    pending = alerts.filter(F.col("status") == params.STATUS_PENDING)
    return pending.select(
        F.col("id").alias("alert_id"), "farm_id",
        F.concat(F.lit(params.ALERT_TASK_TITLE_PREFIX), F.col("title")).alias("title"),
        F.when(F.col("risk_level") == params.HIGH, F.lit(params.HIGH)).otherwise(F.lit(params.MID))
        .alias("priority"),
        F.col("owner").alias("assignee"),
        F.date_add(day, 1).alias("due_date"),
        F.lit(params.STATUS_PENDING).alias("status"),
        F.concat(F.lit(params.ALERT_TASK_REASON), F.coalesce("trigger_reason", F.lit("None")), F.lit("\n"),
                 F.lit(params.ALERT_TASK_ADVICE), F.coalesce("suggestion", F.lit("None"))).alias("description"))


def alerts_to_tasks(spark: SparkSession, root: str, run_date: str | None = None) -> DataFrame:
    """Inspection tasks made from every pending alert."""
    return alert_tasks(Tables(spark, root).alerts, run_date)


def alerts_marked_in_progress(alerts: DataFrame, run_ts: str) -> DataFrame:
    """The alert table after conversion: pending alerts become in progress."""
    pending = F.col("status") == params.STATUS_PENDING
    return alerts.withColumns({
        "status": F.when(pending, F.lit(params.STATUS_IN_PROGRESS)).otherwise(F.col("status")),
        "updated_at": F.when(pending, F.to_timestamp(F.lit(run_ts))).otherwise(F.col("updated_at")),
    })


def new_alerts(farms: DataFrame, predictions: DataFrame, alerts: DataFrame) -> DataFrame:
    """An alert for every known farm whose newest prediction is of high or mid risk and that has no alert since then."""
    newest = latest_per_key(predictions, "farm_id", ["prediction_date", "id"], ["risk_score"]).withColumn(
        "risk_level", online_level("risk_score"))
    alerted = alerts.groupBy("farm_id").agg(F.max("created_at").alias("_alerted"))
    due = (newest.filter(F.col("risk_level") != params.LOW).join(alerted, "farm_id", "left")
           .filter(F.col("_alerted").isNull() | (F.col("_alerted") < F.col("prediction_date"))))
    return due.join(farms.select("farm_id", "name", "town", "crop"), "farm_id").select(
        "farm_id", "prediction_date", "risk_score", "risk_level",
        F.concat("crop", F.lit("病虫害"), "risk_level", F.lit("风险预警")).alias("title"),
        F.format_string("%s的地块“%s”最新预测风险为%.1f分", "town", "name", "risk_score").alias("trigger_reason"),
        F.lit("农技站").alias("owner"), F.lit(params.STATUS_PENDING).alias("status"))


def alerts_from_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Alerts to raise from the newest predictions."""
    t = Tables(spark, root)
    return new_alerts(t.farms, t.risk_predictions, t.alerts)


def sorted_tasks(tasks: DataFrame, farms: DataFrame, status: str | None = None,
                 priority: str | None = None, limit: int = 300) -> DataFrame:
    t = tasks.join(farms.select("farm_id"), "farm_id", "left_semi")
    if status is not None:
        t = t.filter(F.col("status") == status)
    if priority is not None:
        t = t.filter(F.col("priority") == priority)
    order = [F.asc("due_date"), F.desc(priority_rank("priority")), F.asc("id")]
    top = t.orderBy(*order).limit(limit)
    return (top.withColumn("pos", F.row_number().over(Window.orderBy(*order)).cast("int"))
            .select("id", "farm_id", "title", "priority", "status", "due_date", "pos")
            .orderBy("pos"))


def task_list_sorted(spark: SparkSession, root: str, status: str | None = None,
                     priority: str | None = None) -> DataFrame:
    """Task list for known farms, soonest due first, higher priority first."""
    t = Tables(spark, root)
    return sorted_tasks(t.inspection_tasks, t.farms, status, priority)


def search_alerts(alerts: DataFrame, farms: DataFrame, q: str | None = None,
                  status: str | None = None, level: str | None = None) -> DataFrame:
    a = alerts.join(farms.select("farm_id", F.col("name").alias("_farm"), F.col("town").alias("_town")),
                    "farm_id", "left")
    cond = F.lit(True)
    if q:
        text = F.lower(F.concat_ws(" ", "title", "trigger_reason", "_farm", "_town"))
        cond = cond & (F.instr(text, q.lower()) > 0)
    if status is not None:
        cond = cond & (F.col("status") == status)
    if level is not None:
        cond = cond & (F.col("risk_level") == level)
    return a.filter(cond).select("id", "farm_id", "title", "risk_level", "status", "created_at")


def alert_keyword_search(spark: SparkSession, root: str, q: str | None = None,
                         status: str | None = None, level: str | None = None) -> DataFrame:
    """Alerts matching a keyword in title, reason, farm name or town."""
    t = Tables(spark, root)
    return search_alerts(t.alerts, t.farms, q, status, level)
