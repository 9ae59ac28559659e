"""Tables stored by a key are grouped and joined as wholes, without a shuffle."""

from __future__ import annotations

from pyspark.sql import functions as F

from croplake.session import store_by_key


def _shuffles(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_added_rows_meet_earlier_ones(spark):
    rows = spark.range(1000).selectExpr("id % 100 AS key", "id AS n")
    table = store_by_key(rows, "key", 4, "sums")
    for _ in range(2):
        assert store_by_key(rows, "key", 4, table=table) == table
    sums = spark.table(table).groupBy("key").agg(F.count("*").alias("n"))
    assert sorted(map(tuple, sums.collect())) == [(i, 30) for i in range(100)]
    assert _shuffles(sums) == 0
    other = store_by_key(spark.range(50).selectExpr("id AS key", "'x' AS x"), "key", 4, "names")
    joined = spark.table(table).hint("merge").join(spark.table(other), "key")
    assert joined.count() == 1500 and _shuffles(joined) == 0
    for name in (table, other):
        spark.sql(f"DROP TABLE {name}")
