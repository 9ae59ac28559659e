"""Partitioned tables are written without sorting the rows of each task."""

from __future__ import annotations

from pyspark.sql import DataFrameWriter
from croplake.sinks.files import write_parquet

SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def check_open_partitions(spark, monkeypatch, kind, write):
    seen, plain, before = [], getattr(DataFrameWriter, kind), spark.conf.get(SETTING)

    def watched(self, *args, **options):
        seen.append(int(spark.conf.get(SETTING)))
        return plain(self, *args, **options)

    monkeypatch.setattr(DataFrameWriter, kind, watched)
    write()
    assert len(seen) == 1 and seen[0] > 12 and spark.conf.get(SETTING) == before


def test_months_are_written_side_by_side(spark, scratch, monkeypatch):
    """More months than a task keeps open are written in full as well."""
    rows = [(i, f"{2000 + i % 40}-01") for i in range(400)]
    df = spark.createDataFrame(rows, "v long, dt string").coalesce(1)
    check_open_partitions(spark, monkeypatch, "parquet", lambda: write_parquet(df, f"{scratch}/months", "dt"))
    assert sorted((r.v, r.dt) for r in spark.read.schema("v long, dt string").parquet(f"{scratch}/months").collect()) == rows
