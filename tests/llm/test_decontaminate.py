"""Benchmark passages against a search of every window in every text."""

from __future__ import annotations

import random
import re

from croplake.llm import decontaminate


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def slow_hits(text, items):
    doc, hit, found = words(text), set(), set()
    for item, item_text in items:
        w = words(item_text)
        for i in range(max(1, len(w) - 9) if w else 0):
            window = w[i:i + 10]
            for at in range(len(doc) - len(window) + 1):
                if doc[at:at + len(window)] == window:
                    hit |= set(range(at, at + len(window)))
                    found.add(item)
    return len(doc), len(hit), sorted(str(x) for x in found if x is not None)


def made_tables():
    """Made-up passages, copied whole, in part, with changes and back to back."""
    rng = random.Random(8)
    vocabulary = ["a", "B", "cé", "x1", "И", "dd", "e"]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([10, 11, 25, 40])))) for i in range(30)]
    items += [(40, "Rare-pair here"), (41, ""), (42, None), (40, "rare pair"), (43, items[0][1]), (None, "nameless thing")]
    docs = []
    for i in range(120):
        text = rng.choices(vocabulary, k=rng.randrange(60))
        for _ in range(rng.randrange(3)):
            part = words(rng.choice(items[:30])[1])
            start = rng.randrange(3)
            text[len(text) // 2:len(text) // 2] = part[start:start + rng.randrange(7, 30)]
        docs.append((i, rng.choice([" ", ". ", "--"]).join(text)))
    docs += [(500, None), (501, ""), (502, "the rare, PAIR"), (502, "the rare, PAIR"), (None, items[3][1]), (503, "nameless thing"), (504, items[5][1] * 50)]
    return docs, items


def test_hits_match_a_full_search(spark):
    docs, items = made_tables()
    table = spark.createDataFrame([(d, t, "x", 1) for d, t in docs], "doc_id long, text string, digest string, len int")
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = [(r.doc_id, (r.n_words, r.n_hit, r.items)) for r in decontaminate.contamination(table, bench).collect()]
    assert sorted(found, key=str) == sorted(((d, slow_hits(t, items)) for d, t in docs), key=str)
    kept = decontaminate.clean_documents(table, bench)
    assert kept.columns == table.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == sorted((d for d, t in docs if not slow_hits(t, items)[1]), key=str)


def test_empty_tables(spark):
    docs, items = made_tables()
    table, bench = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    assert not decontaminate.contamination(table, bench.limit(0)).where("contaminated").count()
    assert decontaminate.contamination(table.limit(0), bench).count() == 0
