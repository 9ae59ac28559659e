"""Prepares a text corpus for training: filter, deduplicate, decontaminate, hide personal data, pack.

STAGES lists the steps in order. Each takes the documents that the step before left,
as a stored table, and the folder of the input tables; each but the last returns documents
with all their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from croplake.llm import decontaminate, packing, pii, quality, simhash
from croplake.session import materialize
from croplake.sources.tables import table_path


def _keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.good_documents(docs, spark.read.parquet(table_path(sf_dir, "labels")))


def _keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.first_of_each_group(docs)


def _keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    return decontaminate.clean_documents(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def _hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return pii.without_personal_data(docs, n_chars="n_chars")


def _pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of text in training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", _keep_good),
    ("near duplicates", _keep_first_copies),
    ("benchmark passages", _keep_uncontaminated),
    ("personal data", _hide_personal_data),
    ("packing", _pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; each result is written before the next stage reads it."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
