"""Writers for lake tables and result files (all written by the executors)."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

#: Partitions that a task keeps open while it writes Parquet.
OPEN_PARTITIONS = 32


@contextmanager
def open_partitions(df: DataFrame, n: int) -> Iterator[None]:
    """Let each task write up to ``n`` partitions of ``df`` side by side.

    Otherwise Spark sorts all rows of a task by their partition first, and spills them if they
    don't fit in memory. It still does so with the rest of a task that has more partitions.
    """
    conf, key = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(key, None)
    conf.set(key, str(n))
    try:
        yield
    finally:
        if before is None:
            conf.unset(key)
        else:
            conf.set(key, before)


def write_parquet(df: DataFrame, path: str, partition_by: str | list[str] | None = None,
                  whole: bool = False) -> None:
    """Overwrite a Parquet table. With ``partition_by`` only the partitions
    present in ``df`` are replaced (dynamic partition overwrite, set on the
    writer so it does not depend on the session's setting); ``whole`` replaces
    the table with all its partitions."""
    w = df.write.mode("overwrite").option("compression", "snappy")
    if partition_by:
        w = w.option("partitionOverwriteMode", "static" if whole else "dynamic")
        w = w.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
    with open_partitions(df, OPEN_PARTITIONS):
        w.parquet(path)


def write_json_lines(df: DataFrame, path: str) -> None:
    """Newline-delimited JSON, one record per row (no driver collect)."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def write_csv_single(df: DataFrame, path: str, bom: bool = False, **options: str) -> None:
    """One headed UTF-8 CSV file for a small result table.

    ``coalesce(1)`` is used only for result tables whose size is bounded (a
    few thousand rows at most); with ``bom`` the file starts with a byte-order
    mark (carried in the first header name) for spreadsheet tools.
    """
    write_csv_parts(df.coalesce(1), path, bom, **options)


def write_csv_parts(df: DataFrame, path: str, bom: bool = False, **options: str) -> None:
    """A folder of UTF-8 CSV files, each with a header, written by as many tasks as ``df`` has."""
    out = df
    if bom:
        first = df.columns[0]
        out = df.withColumnRenamed(first, "﻿" + first)
    out.write.mode("overwrite").option("header", "true").option("encoding", "UTF-8")\
        .options(ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, **options).csv(path)
