"""Survivors per key against a plain choice, and what is shuffled for them."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from croplake.operators import dedup


@pytest.mark.parametrize("bits", [1 << 26, 64])
def test_survivors_without_joining_by_key(spark, monkeypatch, bits):
    """However many keys repeat, rows are not shuffled to be joined by key; a full set of bits changes no row."""
    monkeypatch.setattr(dedup, "SET_BITS", bits)
    rows = [(None if i % 50 == 0 else f"k{i % 700}", i * 7 % 11) for i in range(1000)]
    groups = defaultdict(list)
    for key, value in rows:
        groups[key].append(value)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = dedup.first_per_key(spark.createDataFrame(rows, "k string, v long").repartition(3), "k", ["k", "v"])
        assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
        assert sorted(map(tuple, found.collect()), key=str) == sorted(((k, min(v), len(v)) for k, v in groups.items()), key=str)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_rows_of_keys(spark):
    """Keys with a row that meets a condition bring all their rows, keys without one none."""
    rows = [("a", 1), ("a", 5), ("b", 1), ("c", 5), ("d", 2), ("d", 2), (None, 5), (None, 0)]
    df = spark.createDataFrame(rows, "k string, v long")
    found = dedup.rows_of_keys(df, "k", F.col("v") == 5, dedup.repeated_keys(df, "k"))
    assert sorted(map(tuple, found.collect()), key=str) == sorted([("a", 1), ("a", 5), ("c", 5), (None, 5), (None, 0)], key=str)


def test_rows_near(spark):
    """All rows of the wanted keys come, also without a key, and hardly any others."""
    df = spark.createDataFrame([(str(i % 1000), i) for i in range(2000)] + [(None, -1)], "k string, v long")
    found = [r.v for r in dedup.rows_near(df, "k", spark.createDataFrame([("7",), (None,)], "k string")).collect()]
    assert {7, 1007, -1} <= set(found) and len(found) < 10


def test_counted_ids_stay_in_all_shuffle_partitions(spark):
    """Merged parts would need more memory for their counts than a task has, however few bytes their hashes take."""
    df = spark.createDataFrame([(str(i % 700),) for i in range(1000)], "k string")
    found = dedup.repeated_keys(df, "k")
    assert found.count() > 0
    counted = found._jdf.queryExecution().executedPlan().toString().split("keys=[_hash")[-1]
    assert "hashpartitioning(_hash" in counted and "REPARTITION_BY_NUM" in counted
