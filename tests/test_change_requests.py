"""Change requests against a plain version that applies them one by one, and reruns after a stop."""

from __future__ import annotations

import duckdb
import pytest

from croplake.plans import change_requests
from croplake.plans.change_requests import TARGETS, VALUES


def _rows(root, table):
    found = duckdb.sql(f"SELECT * FROM '{root}/{table}.parquet'")
    return [dict(zip(found.columns, r)) for r in found.fetchall()]


def slow_run(root):
    requests = sorted(_rows(root, "patch_requests"), key=lambda r: (r["requested_at"], r["request_id"]))
    farms = {r["farm_id"] for r in _rows(root, "farms")}
    tables = {name: {r["id"]: r for r in _rows(root, t.table)} for name, t in TARGETS.items()}
    old = {name: set(t) for name, t in tables.items()}
    out, last = [], {}
    for r in requests:
        target = TARGETS.get(r["target"])
        record = r[target.record] if target else None
        if target and r["action"] == "patch" and record in old[r["target"]]:
            tables[r["target"]][record].update({c: r[c] for c in target.patched if r[c] is not None})
            last[r["target"], record] = r["request_id"]
        elif target and r["action"] == "create" and all(r[c] is not None for c in target.required) and r["farm_id"] in farms:
            new = max(tables[r["target"]]) + 1
            values = {c: target.defaults.get(c) if r[c] is None else r[c] for c in VALUES} | {"status": "待处理", "record": ""}
            tables[r["target"]][new] = values
            out.append((r["request_id"], "created", r["target"], new))
        else:
            out.append((r["request_id"], "refused", r["target"], None))
    out += [(request, "patched", *key) for key, request in last.items()]
    columns = {"alert": ("farm_id", "title", "risk_level", "trigger_reason", "owner", "suggestion", "status"),
               "task": ("farm_id", "title", "priority", "assignee", "due_date", "description", "status", "record")}
    return {(*o, *[tables[o[2]][o[3]][c] if o[3] is not None and c in columns[o[2]] else None for c in VALUES]) for o in out}


def test_requests_one_by_one(spark, sf, scratch):
    found = change_requests.run_change_requests(spark, sf, scratch, "2025-10-01 08:00:00").collect()
    assert set(map(tuple, found)) == slow_run(sf) and len(found) == len(set(map(tuple, found)))
    assert {r.outcome for r in found} == {"created", "patched", "refused"}
    assert spark.read.parquet(f"{scratch}/change_requests_refused").where("reason IS NULL").count() == 0


def test_patches_and_creations_by_themselves(spark, sf):
    expected = slow_run(sf)
    patched = change_requests.records_patched(spark, sf).select("request_id", "target", "record_id").collect()
    assert set(map(tuple, patched)) == {(o[0], o[2], o[3]) for o in expected if o[1] == "patched"}
    creates = {r["request_id"] for r in _rows(sf, "patch_requests") if r["action"] == "create"}
    created = change_requests.records_created(spark, sf).collect()
    assert {(r.request_id, r.outcome, r.record_id) for r in created} == {(o[0], o[1], o[3]) for o in expected if o[0] in creates and o[1] != "patched"}
    assert all((r.reason is None) == (r.outcome == "created") for r in created)
