"""Word counts against plain Python, and better predictions on held-out texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from croplake.llm import language_model as lm


def made_documents():
    """Made-up texts in two vocabularies, so that earlier words tell what may follow."""
    rng = random.Random(3)
    rows = []
    for i in range(500):
        words = [f"{'AB'[i % 2]}é{int(rng.paretovariate(0.7))}" for _ in range(rng.randrange(1, 120))]
        rows.append((i, " ".join(words)))
    return rows + [(900, None), (901, ""), (None, "aé1 new"), (5, rows[5][1])]


@pytest.mark.parametrize("menu", [40, 16_384])
def test_counts_and_held_out_gain(spark, scratch, monkeypatch, menu):
    monkeypatch.setattr(lm, "MENU", menu)
    rows = made_documents()
    spark.createDataFrame([(*r, 1.0) for r in rows], "doc_id long, text string, score double").write.parquet(f"{scratch}/docs")
    docs = spark.read.parquet(f"{scratch}/docs")
    tokens = [[*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None] for _, t in rows]
    out = [d is not None and lm.checksum(d) == 2 for d, _ in rows]
    counts = Counter(w for t, h in zip(tokens, out) if not h for w in t)
    total = sum(counts.values())
    expected = sorted((str(d), h, len(t), sum(w in counts for w in t), total,
                       round(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in t), 6)) for (d, _), h, t in zip(rows, out, tokens))
    found = lm.score_documents(docs).collect()
    assert sorted((str(r.doc_id), r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in found) == expected
    assert sum(r.score for r in found if r.held_out) > 0.95 * sum(r.base_score for r in found if r.held_out)
    assert all(r.score < 0 for r in found)
    assert lm.score_documents(docs.limit(0)).count() == 0


def test_predictions_sum_to_one_and_single_customers_have_one_table():
    rng = np.random.default_rng(1)
    customers, parent = np.array([1, 0, 7, 100_000, 2]), np.array([0.1, 0.2, 0.3, 0.3, 0.1])
    tables = lm.seat(customers, 9, parent, rng)
    assert tables[0] == 1 and tables[1] == 0 and 1 <= tables[2] <= 7 and (tables <= customers).all()
    assert abs(lm.predictions(customers, tables, parent).sum() - 1) < 1e-9


@pytest.mark.parametrize("menu", [3, 1 << 18])
def test_every_word_is_a_context_and_a_dish(spark, scratch, monkeypatch, menu):
    """Made-up texts without a repeated pair of words: each pair has one table, so scores can be worked out by hand."""
    monkeypatch.setattr(lm, "MENU", menu)
    rng = random.Random(9)
    rows, pairs, i = [], set(), 0
    while len(rows) < 60:
        i += 1
        words = [f"w{rng.randrange(40)}" for _ in range(6)] + [f"last{i}"]
        new = list(zip([f"first{i}", *words], words))
        if lm.checksum(i) == 2 or len(set(new)) == len(new) and pairs.isdisjoint(new):
            rows.append((i, " ".join([f"first{i}", *words])))
            pairs.update(new if lm.checksum(i) != 2 else [])
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/docs")
    tokens = {i: [None, *text.split(), None] for i, text in rows}
    cells = Counter(p for i, t in tokens.items() if lm.checksum(i) != 2 for p in zip(t, t[1:]))
    assert set(cells.values()) == {1}
    begun, ended = Counter(u for u, _ in cells), Counter(w for _, w in cells)
    ones, twos = (sum(n == k for n in ended.values()) for k in (1, 2))
    discount = min(max(ones / (ones + 2 * twos), 0.1), 0.95)

    def chance(u, w):
        parent = (ended[w] - discount if w in ended else lm.STRENGTH + discount * len(ended)) / (lm.STRENGTH + len(cells))
        n = cells[u, w]
        return (n - lm.DISCOUNT * n + (lm.STRENGTH + lm.DISCOUNT * begun[u]) * parent) / (lm.STRENGTH + begun[u])
    found = {r.doc_id: r.score for r in lm.score_documents(spark.read.parquet(f"{scratch}/docs")).collect()}
    assert found == pytest.approx({i: sum(math.log10(chance(*p)) for p in zip(t, t[1:])) for i, t in tokens.items()}, abs=1e-4)
