"""Consecutive numbers for the rows of a table of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from croplake.session import materialize

# monotonically_increasing_id has the task in the bits above these, the row below.
_ROW_BITS = 33


def numbered(rows: DataFrame, order: Sequence[Column | str], column: str, start: int | Column = 0) -> DataFrame:
    """``rows`` with ``column`` = start + 1, start + 2, ... in the given order.

    Rows are sorted and stored by many tasks, then each gets its place within its
    task plus the rows of the tasks before; only one count per task is sorted in
    one place.
    """
    stored = materialize(rows.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()), "numbered")
    task = F.shiftright("_at", _ROW_BITS)
    before = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = stored.groupBy(task.alias("_task")).agg(F.count(F.lit(1)).alias("_n")).select(
        "_task", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    place = F.col("_at").bitwiseAND(F.lit((1 << _ROW_BITS) - 1)) + F.col("_before") + 1
    start = F.lit(start) if isinstance(start, int) else start
    return (stored.withColumn("_task", task).join(tasks, "_task")
            .withColumn(column, (start + place).cast("bigint")).drop("_at", "_task", "_before"))
