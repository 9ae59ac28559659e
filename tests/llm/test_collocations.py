"""Phrase counts and ranks against a plain count of everything."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from croplake.llm import collocations


def made_rows(n=300):
    rng = random.Random(11)
    words = ["the", "The", "crop", "rain", "fell", "soft", "é", "soil", "on", "a", "a", "wet", "x\x0bx", "dry"]
    marks = [" ", " ", " ", " ", "  ", "\t", " \t ", ".", ", ", "\n", "! "]
    rows = [(i, "".join(w + m for w, m in zip(rng.choices(words, k=40), rng.choices(marks, k=40))), rng.choice(["en", "de", None, ""])) for i in range(n)]
    return rows + [(n, None, "en"), (n + 1, "", "en"), (n + 2, "green manure crop " * 15 + "only once here", "fr"), (n + 3, ".;" * 50, "it")]


def slow_counts(rows):
    counts = {}
    for _, text, lang in rows:
        found = counts.setdefault("und" if lang is None else lang, Counter())
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            found.update(" ".join(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    return counts


def slow_ranks(rows, top):
    out = []
    for lang, f in slow_counts(rows).items():
        n = sum(c for p, c in f.items() if " " not in p)
        candidates = {p: c for p, c in f.items() if " " in p and c >= 10}
        ranked = []
        for phrase, a in candidates.items():
            if any(f" {phrase} " in f" {q} " and q != phrase and 100 * c >= 50 * a for q, c in candidates.items()):
                continue
            w = phrase.split(" ")
            cuts = [(f[" ".join(w[:k])], f[" ".join(w[k:])]) for k in range(1, len(w))]
            score, _, left, right = min((1000000 * a * a // (x * y), k, x, y) for k, (x, y) in enumerate(cuts))
            ranked.append((-score, -a, phrase.encode(), phrase, a, left, right, n, score))
        out += [(lang, i, *r[3:]) for i, r in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("shards, filter_bits", [(4, 1 << 25), (3, 1 << 6), (1, 1 << 12)])
def test_ranks(spark, shards, filter_bits):
    """The same in any number of shards, and with a filter so small that it lets everything through."""
    rows = made_rows()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, lang string, words int").repartition(3)
    found = collocations.collocations(docs, top=20, shards=shards, filter_bits=filter_bits).collect()
    assert sorted(map(tuple, found)) == slow_ranks(rows, 20)


def test_phrases_just_above_the_threshold(spark):
    """Rare phrases become active while the documents are scanned, and are still counted in all of them."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(60)]
    groups = [" ".join(rng.choices(words, k=3)) for _ in range(400)]
    rows = [(i, ". ".join(rng.choices(groups, k=12)), "en") for i in range(450)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3)
    assert sorted(map(tuple, collocations.collocations(docs).collect())) == slow_ranks(rows, 2000)


def test_texts_cut_into_runs(monkeypatch):
    """Long texts are counted in runs of a few bytes with the same counts."""
    monkeypatch.setattr(collocations, "CHUNK_BYTES", 40)
    rows = made_rows(60)
    batch = pa.RecordBatch.from_pydict({"lang": ["und" if r[2] is None else r[2] for r in rows], "text": [r[1] for r in rows]})
    everything = collocations.PhraseFilter(np.full(4, -1, np.int64).view(np.uint64))
    found: dict[str, Counter] = {}
    for run, langs in collocations._read_runs(batch, 3):
        for part in collocations._text_counts(run, everything, everything, langs):
            for row in part.to_pylist():
                found.setdefault(row["lang"], Counter())[row["phrase"]] += row["n"]
    assert all(counts.pop(None) == sum(n for p, n in counts.items() if " " not in p) for counts in found.values())
    assert found == {lang: counts for lang, counts in slow_counts(rows).items() if counts}


def test_runs_end_at_breaks():
    text = b"one two, three" + b"x" * 50 + b". four"
    data = np.frombuffer(text + b"five six", np.uint8)
    offsets = np.array([0, 0, len(text), len(text) + 8])
    for size in (1, 5, 9, 30, 100):
        runs = list(collocations._runs(data, offsets, size))
        assert runs[0][0] == 0 and runs[-1][1] == len(data) and all(a[1] == b[0] for a, b in zip(runs, runs[1:]))
        assert all(to in offsets or data[to - 1] in b".,;:!?\n" for _, to in runs)


def test_large_products_and_empty_table(spark):
    big = spark.createDataFrame([(3_000_000_000_123, 4_000_000_000_007, 5_000_000_000_001)], "a long, l long, r long")
    a, left, right = big.first()
    assert big.selectExpr(f"{collocations.SCORE} AS s").first().s == 1000000 * a * a // (left * right)
    assert collocations.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
