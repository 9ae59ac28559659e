"""Stored requests to change or create alerts and inspection tasks, worked off in one run.

Requests are judged first. Patches that name a known record set the fields they
give, in the order in which they were made; creations for a known farm become new records;
all others are refused with a reason. A run that was stopped can be repeated: a
record carries the request that it was created for, so none is created twice.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from croplake import params, schemas
from croplake.plans.apply import _now, append_with_ids, appended_rows, current_table, replace_table
from croplake.session import materialize, new_run_dir
from croplake.sinks.files import write_parquet
from croplake.sources.tables import Tables


class Target(NamedTuple):
    """A table that requests change. defaults: values of a new record where the request gives none."""

    table: str
    record: str
    patched: tuple[str, ...]
    required: tuple[str, ...]
    defaults: dict[str, str]


TARGETS = {
    "alert": Target("alerts", "alert_id", ("status", "owner", "suggestion"), ("farm_id", "title", "risk_level", "trigger_reason"),
                    {"owner": "农技站", "suggestion": ""}),
    "task": Target("inspection_tasks", "task_id", ("title", "priority", "assignee", "due_date", "status", "record"),
                   ("farm_id", "title", "due_date"), {"priority": params.MID, "assignee": "农技员A", "description": ""}),
}
VALUES = ("farm_id", "title", "risk_level", "trigger_reason", "owner", "suggestion", "priority", "assignee", "due_date",
          "description", "status", "record")


def _request_key() -> Column:
    return F.concat(F.lit("request:"), F.col("request_id").cast("string"))


def judged_requests(requests: DataFrame, records: dict[str, DataFrame], farms: DataFrame) -> DataFrame:
    """``requests`` with record_id (of the record to patch) and reason (why refused, else NULL).

    records: for each target the records that exist.
    """
    known = reduce(DataFrame.unionAll, [r.select(F.lit(name).alias("_target"), F.col("id").alias("_id")).distinct() for name, r in records.items()])
    record = reduce(lambda out, name: out.when(F.col("target") == name, F.col(TARGETS[name].record)), TARGETS, F)
    lacks = [F.when((F.col("target") == name) & F.col(c).isNull(), F.lit(f"missing_{c}")) for name, t in TARGETS.items() for c in t.required]
    found = (requests.withColumn("record_id", F.when(F.col("action") == "patch", record))
             .join(known, (F.col("target") == F.col("_target")) & (F.col("record_id") == F.col("_id")), "left")
             .join(farms.select(F.col("farm_id").alias("_farm")).distinct(), F.col("farm_id") == F.col("_farm"), "left"))
    reason = (F.when(~F.coalesce(F.col("target").isin(*TARGETS), F.lit(False)), "unknown_target")
              .when(F.col("action") == "patch", F.when(F.col("_id").isNull(), "unknown_record"))
              .when(F.col("action") == "create", F.coalesce(*lacks, F.when(F.col("_farm").isNull(), F.lit("unknown_farm"))))
              .otherwise("unknown_action"))
    return found.withColumn("reason", reason).drop("_target", "_id", "_farm")


def patched_records(records: DataFrame, patches: DataFrame, fields: tuple[str, ...], run_ts: str) -> DataFrame:
    """``records`` after all patches, and request_id: the last one that names the record (NULL: none).

    Each field takes the value of the last request that gives one.
    """
    order = F.struct("requested_at", "request_id")
    last = patches.groupBy(F.col("record_id").alias("id")).agg(F.max_by("request_id", order).alias("request_id"), *[
        F.max_by(c, F.when(F.col(c).isNotNull(), order)).alias(f"_{c}") for c in fields])
    changed = {c: F.coalesce(f"_{c}", c) for c in fields} | {
        "updated_at": F.when(F.col("request_id").isNotNull(), F.to_timestamp(F.lit(run_ts))).otherwise(F.col("updated_at"))}
    return records.join(last, "id", "left").select(*[changed.get(c, F.col(c)).alias(c) for c in records.columns], "request_id")


def _outcome(rows: DataFrame, outcome: str, target: str) -> DataFrame:
    kinds = {f.name: f.dataType for t in TARGETS.values() for f in schemas.TABLES[t.table].fields}
    return rows.select("request_id", F.lit(outcome).alias("outcome"), F.lit(target).alias("target"), F.col("id").alias("record_id"), *[
        (F.col(c) if c in rows.columns else F.lit(None)).cast(kinds[c]).alias(c) for c in VALUES])


def run_change_requests(spark: SparkSession, root: str, out: str, run_ts: str | None = None) -> DataFrame:
    """Work off the stored requests; one row per refused request, created record and patched record.

    Below ``out`` go new versions of the patched tables, the new records, and the refused requests with
    their reasons. Values are those after the run.
    """
    run_ts = run_ts or _now()
    t = Tables(spark, root)
    keys = t.patch_requests.select(_request_key().alias("appended_for"))
    records = {}
    for name, target in TARGETS.items():
        # What a stopped run created is no record that patches of the same run may reach.
        own = appended_rows(spark, out, target.table).join(keys, "appended_for", "left_semi").select("id")
        records[name] = current_table(spark, root, out, target.table).join(own, "id", "left_anti")
    judged = materialize(judged_requests(t.patch_requests, records, t.farms), "judged-requests")
    refused = judged.where("reason IS NOT NULL")
    write_parquet(refused, f"{out}/change_requests_refused")

    results = [refused.select("request_id", F.lit("refused").alias("outcome"), "target")]
    now = F.to_timestamp(F.lit(run_ts))
    for name, target in TARGETS.items():
        mine = judged.where(F.col("reason").isNull() & (F.col("target") == name))
        patched = materialize(patched_records(records[name], mine.where("action = 'patch'"), target.patched, run_ts), f"patched-{target.table}")
        results.append(_outcome(patched.where("request_id IS NOT NULL"), "patched", name))

        new = mine.where("action = 'create'").withColumns(
            {c: F.coalesce(c, F.lit(value)) for c, value in target.defaults.items()} | {
                "status": F.lit(params.STATUS_PENDING), "record": F.lit(""), "created_at": now, "updated_at": now, "appended_for": _request_key()}
            | ({"alert_id": F.lit(None).cast("bigint")} if name == "task" else {}))
        append_with_ids(spark, current_table(spark, root, out, target.table), new, out, target.table, ["requested_at", "request_id"])
        created = appended_rows(spark, out, target.table).join(
            new.select("request_id", "appended_for"), "appended_for")
        results.append(_outcome(created, "created", name))
        replace_table(patched.drop("request_id"), out, target.table)
    return materialize(reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), results), "change-outcomes").select(
        "request_id", "outcome", "target", "record_id", *VALUES)


def change_requests_run(spark: SparkSession, root: str) -> DataFrame:
    """All stored change requests worked off into a new shared folder, and what became of each."""
    return run_change_requests(spark, root, new_run_dir(spark, "change-requests"))


def records_patched(spark: SparkSession, root: str) -> DataFrame:
    """Alerts and tasks that stored requests changed, with the fields that they have after all changes."""
    return change_requests_run(spark, root).where("outcome = 'patched'").drop("outcome")


def records_created(spark: SparkSession, root: str) -> DataFrame:
    """What became of each stored request for a new alert or task: the record created, or why it was refused."""
    out = new_run_dir(spark, "change-requests")
    found = run_change_requests(spark, root, out)
    refused = spark.read.parquet(f"{out}/change_requests_refused").where("action = 'create'").select("request_id", "reason")
    return found.where("outcome <> 'patched'").join(refused, "request_id", "left").where("outcome = 'created' OR reason IS NOT NULL")
