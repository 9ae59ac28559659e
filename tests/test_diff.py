"""Table comparison on made-up rows."""

from __future__ import annotations

from croplake.operators.diff import changed_groups, diff_all_fields, group_sums, missing_keys, rows_of_changed_groups, table_diff


def test_table_diff_issues(spark):
    left = spark.createDataFrame([(1, 10.0, "a"), (2, 20.0, "b"), (3, None, None), (4, 1.0, "x")],
                                 "k long, v double, s string")
    right = spark.createDataFrame([(1, 10.01, "a"), (2, 20.5, None), (3, None, None), (5, 1.0, "x")],
                                  "k long, v double, s string")
    got = {(r["k"], r["issue"], r["field"]) for r in table_diff(left, right, "k", ["v"], ["s"]).collect()}
    assert got == {(2, "mismatch", "v"), (2, "mismatch", "s"), (4, "missing_right", None),
                   (5, "missing_left", None)}


def test_diff_all_fields_and_subset(spark):
    left = spark.createDataFrame([(1, 1.0, "a"), (2, 2.0, "b")], "k long, v double, only_left string")
    right = spark.createDataFrame([(1, 1, "z"), (2, 3, "z"), (3, 3, "z")], "k long, v int, only_right string")
    got = {(r["k"], r["issue"], r["field"]) for r in diff_all_fields(left, right, "k").collect()}
    assert got == {(2, "mismatch", "v"), (3, "missing_left", None), (None, "row_count", None),
                   (1, "missing_field", "only_left"), (2, "missing_field", "only_left"),
                   (1, "missing_field", "only_right"), (2, "missing_field", "only_right")}
    assert [r[0] for r in missing_keys(right, left, "k").collect()] == [3]
    assert missing_keys(left, right, "k").count() == 0


def test_equal_groups_are_not_matched(spark):
    """Of 20,000 rows with three changes only the rows that share a group with a change are compared."""
    left = spark.range(20_000).selectExpr("id AS k", "id * 0.5D AS v", "if(id % 5 = 0, NULL, string(id)) AS s")
    right = left.where("k <> 7").selectExpr("k", "if(k = 500, v + 1, v) AS v", "if(k = 15000, 'new', s) AS s").repartition(3)
    groups = changed_groups(*(group_sums(t, "k", ["v", "s"]) for t in (left, right)))
    assert groups.count() == 3
    found = table_diff(left, right, "k", ["v"], ["s"])
    assert {(r.k, r.issue, r.field) for r in found.collect()} == {
        (7, "missing_right", None), (500, "mismatch", "v"), (15000, "mismatch", "s"), (None, "row_count", None)}
    assert table_diff(left, left, "k", ["v"], ["s"]).count() == 0


def test_repeated_and_null_keys(spark):
    left = spark.createDataFrame([(1, 1.0), (1, 1.0), (None, 2.0)], "k long, v double")
    right = spark.createDataFrame([(1, 1.0), (None, 2.0)], "k long, v double")
    assert {(r.k, r.issue) for r in table_diff(left, right, "k", ["v"]).collect()} == {(None, "row_count")}


def test_equal_groups_are_left_out(spark):
    """Only rows in groups that differ are left to compare; repeats and the place of a NULL count."""
    same = [(str(i), None) for i in range(500)]
    left = spark.createDataFrame([*same, ("a", None), ("b", "b"), ("b", "b")], "x string, y string")
    right = spark.createDataFrame([*same, (None, "a"), ("b", "b")], "x string, y string")
    a, b = rows_of_changed_groups(left, right)
    assert a.count() + b.count() < 20
    assert [tuple(r) for r in a.exceptAll(b).orderBy("x").collect()] == [("a", None), ("b", "b")]
    assert [tuple(r) for r in b.exceptAll(a).collect()] == [(None, "a")]
