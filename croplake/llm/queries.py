"""Jobs over the stored tables: each applies one operator to its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from croplake.llm import (
    byte_codec, collocations, decontaminate, filter_audit, language_model, packing, passages, pii, quality, simhash, tokens, warc,
)
from croplake.sources.tables import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts and the quality verdict of every document."""
    return quality.rate_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rejected_by")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie inside a benchmark passage, and the items concerned."""
    found = decontaminate.contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def corpus_context_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens and documents of the corpus under every context limit."""
    return tokens.context_limits(_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every piece of every document in training sequences."""
    return packing.pack_documents(_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's record, after all pages were written to web archives and read back."""
    return warc.archive_round_trip(spark, _table(spark, data_dir, "pages")).select(
        F.col("page_id").cast("long"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long").alias("refers_to"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of personal data in every document."""
    found = pii.personal_data(_table(spark, data_dir, "documents"))
    counts = [F.size(F.filter("base", pii.is_kind(i))).cast("long").alias(f"n_{kind}") for i, kind in enumerate(pii.KINDS)]
    return found.select("doc_id", *counts, F.sha2(pii.span_list("base"), 256).alias("base_sha256"), pii.span_list("spans").alias("spans"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a model of the corpus."""
    return language_model.score_documents(_table(spark, data_dir, "documents"))


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of documents that earlier documents have as well."""
    return passages.repeated_passages(_table(spark, data_dir, "documents"))


def language_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.collocations(_table(spark, data_dir, "documents"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document, and the bytes they decode to, as digests."""
    ids = byte_codec.encode(_table(spark, data_dir, "documents").select("doc_id", "text")).select("doc_id", "ids")
    return byte_codec.decode(ids).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each text filter removes, in every order of the filters, per language."""
    return filter_audit.audit(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))
