"""Readers for the landing and online tables.

A table lives at ``{root}/{name}.parquet`` (a file or a folder of part files)
and is always read with its declared schema. Raw tables can carry a row
identity (file path, row position) taken from the Parquet scan metadata: it is
deterministic across task retries, which makes "keep one of several identical
copies" reproducible when an executor is lost and a stage is recomputed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from croplake import schemas

ROW_FILE = "_row_file"
ROW_INDEX = "_row_index"
ROW_ID_COLUMNS = (ROW_FILE, ROW_INDEX)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a raw landing table plus its row identity columns."""
    df = read_table(spark, root, name)
    return df.select(
        *df.columns,
        F.col("_metadata.file_path").alias(ROW_FILE),
        F.col("_metadata.row_index").alias(ROW_INDEX),
    )


def raw_columns(name: str) -> list[str]:
    return [f.name for f in schemas.TABLES[name].fields]


def raw_row_json(name: str) -> Column:
    """The raw row as JSON text (for quarantine and audit)."""
    return F.to_json(F.struct(*[F.col(c) for c in raw_columns(name)]))


class Tables:
    """Lazy accessor for the tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.root, name)
