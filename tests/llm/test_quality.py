"""Quality counts against plain Python, cutoffs against the promised limit."""

from __future__ import annotations

import random
import re
from collections import Counter

from croplake.llm import quality


def slow_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    hit = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(hit))


def test_counts_match_plain_python(spark):
    rng = random.Random(2)
    pieces = ["a", "bé", "ñ#", "\n", "\n\n", " ", "\t", "x y z", "|", "long-word", "　", "\x1f", "\x0b"]
    texts = [None, "", " ", "\n", "a\n", "\na", "a a a a", "a b\na b\n a b", "é" * 5000 + "\n"] + [
        " ".join(rng.choices(pieces, k=rng.randrange(200))) if rng.random() < 0.5 else "".join(rng.choices(pieces, k=60)) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = {r.doc_id: tuple(r)[1:6] for r in quality.with_counts(docs, "text").collect()}
    assert found == {i: slow_counts(t) for i, t in enumerate(texts)}


def made_documents(n):
    """Made-up documents: every sixth is full of symbols, and labelled as bad."""
    rng = random.Random(4)
    rows, labels = [], []
    for i in range(n):
        bad = i % 6 == 0
        words = [f"w{rng.randrange(10 ** 6)}" + ("###" if bad and rng.random() < 0.8 else "") for _ in range(60)]
        rows.append((i, " ".join(words), "n/a", rng.choice(["en", "de"]), True))
        labels.append((i, 0 if bad else 1))
    return rows, labels


def test_cutoffs_reject_bad_documents_and_few_good_ones(spark):
    rows, labels = made_documents(6000)
    docs = spark.createDataFrame(rows + [(None, None, None, None, None), (-1, "short", "", None, None)],
                                 "doc_id long, text string, n_words string, lang string, kept boolean")
    labels = spark.createDataFrame(labels + [(None, 1), (0, 1)], "doc_id long, quality int")
    found = {r.doc_id: r for r in quality.rate_documents(docs, labels).collect()}
    good = [found[i] for i in range(6000) if i % 6]
    assert sum(not r.kept for r in good) < quality.FALSE_REJECTION * len(good)
    assert not any(found[i].kept for i in range(0, 6000, 6))
    assert found[None].base_failed and found[-1].base_failed
    kept = quality.good_documents(docs, labels)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in found.items() if r.kept}


def test_small_strata_learn_rules_too(spark):
    """300 made-up documents in each language suffice to reject the bad ones."""
    rows, labels = made_documents(720)
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words string, lang string, kept boolean")
    found = {r.doc_id: r.kept for r in quality.rate_documents(docs, spark.createDataFrame(labels, "doc_id long, quality int")).collect()}
    assert not any(found[i] for i in range(0, 720, 6))
    assert sum(not found[i] for i in range(720) if i % 6) < quality.FALSE_REJECTION * 600


def test_without_labels_only_the_base_rule_rejects(spark):
    rows, _ = made_documents(30)
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words string, lang string, kept boolean")
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.rate_documents(docs, none).where("kept").count() == 30
    assert quality.rate_documents(docs.limit(0), none).count() == 0


def test_binomial_test_is_exact():
    assert quality.surely_below(0, 300, 0.01, 0.99 ** 300 + 1e-9) and not quality.surely_below(0, 300, 0.01, 0.99 ** 300 - 1e-9)
    assert quality.surely_below(1, 10, 0.5, 11 / 1024 + 1e-12) and not quality.surely_below(1, 10, 0.5, 11 / 1024 - 1e-9)
    assert not quality.surely_below(0, 0, 0.5, 0.05)
