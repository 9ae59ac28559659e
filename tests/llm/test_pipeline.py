"""The stages in a row: what each decides takes effect in the next."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from croplake.llm import pii, quality, simhash


def test_stages(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    sizes = [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        before = docs
        docs = corpus_pipeline.materialize(stage(spark, docs, folder), name.replace(" ", "-"))
        sizes.append(docs.count())
        if name != "packing":
            assert docs.dtypes == before.dtypes
    assert sizes[0] > sizes[1] > sizes[2] > sizes[3] == sizes[4] and sizes[5] >= sizes[4]
    assert {r.doc_id for r in docs.select("doc_id").collect()} == {r.doc_id for r in before.select("doc_id").collect()}


@pytest.mark.parametrize("step", [
    lambda docs, labels: quality.good_documents(docs, labels), lambda docs, _: simhash.first_of_each_group(docs),
    lambda docs, _: pii.without_personal_data(docs, n_chars="n_chars")])
def test_odd_rows_of_a_filter(spark, step):
    """Null texts, repeated rows, columns with clashing names and empty tables."""
    good = " ".join(f"word{i} and" for i in range(60)).replace("word", "soil")
    rows = [(1, None, "en", 0, "x"), (2, "", "en", 0, "x"), (3, good, None, 9, "x"), (3, good, None, 9, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_chars long, digest string")
    labels = spark.createDataFrame([(3, 1)], "doc_id long, quality int")
    docs = corpus_pipeline.materialize(docs)
    found = step(docs, labels)
    assert found.dtypes == docs.dtypes and {r.text for r in found.collect()} <= {None, "", good}
    assert good in {r.text for r in found.collect()} and step(docs.limit(0), labels).count() == 0
