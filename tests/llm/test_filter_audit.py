"""Filter figures against every order applied document by document."""

from __future__ import annotations

import random
import re
from itertools import permutations

from croplake.llm import filter_audit


def made_rows():
    rng = random.Random(5)
    texts = [None, "", "word " * 250, " ".join(f"w{i}" for i in range(230)), " ".join(f"w{i}" for i in range(230)) + " #",
             "ABC " + " ".join(f"v{i}" for i in range(220)), "LOUD " * 300, "é" * 50 + " $", " ".join(f"L{i}\t\nx{i}" for i in range(150)),
             "same same | " * 200, " ".join(f"w{i}" for i in range(200)), " ".join(f"w{i}" for i in range(199)), "\xa0".join(map(str, range(300)))]
    return [(i, rng.choice(texts), rng.choice(["en", "de", "", None]), "other") for i in rng.sample(range(1000), 160)]


def slow_audit(rows, labels):
    fails, first = {}, {}
    for i, text, _, _ in sorted(rows):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        bad = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
               "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text)), "E": text in first}
        first.setdefault(text, i)
        fails[i] = {f for f, x in bad.items() if x}
    out, total = {}, {}
    for part in {r[2] or "" for r in rows}:
        ids = [r[0] for r in rows if (r[2] or "") == part]
        for order in permutations("ABCDE"):
            left = set(ids)
            for step, f in enumerate(order, 1):
                gone = {i for i in left if f in fails[i]}
                left -= gone
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(f in fails[i] for i in ids) - len(gone), sum(fails[i] == {f} for i in ids),
                    sum(labels.get(i, (0, 0))[0] == 1 for i in gone), sum(labels.get(i, (0, 0))[1] == 1 for i in gone)]
                total[part, f] = total.get((part, f), 0) + len(gone)
    return {k: (*v, total[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def test_every_order(spark):
    rows = made_rows()
    rng = random.Random(6)
    labels = {r[0]: (rng.choice([0, 1, None]), rng.choice([0, 1])) for r in rows if rng.random() < 0.7}
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality string").repartition(3)
    known = spark.createDataFrame([(i, *x) for i, x in labels.items()], "doc_id long, quality int, toxic int")
    found = filter_audit.audit(docs, known).collect()
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in found} == slow_audit(rows, labels)
    assert len(found) == 3 * 600


def test_odd_tables(spark):
    labels = spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int")
    docs = spark.createDataFrame([(None, "a", "x"), (None, "a", "x"), (1, "a", "x"), (1, "a", "x"), (2, "a", "x")], "doc_id long, text string, lang string")
    assert filter_audit.audit(docs.limit(0), labels).count() == 0
    assert {r.failed for r in filter_audit.failures(docs).where("doc_id IS NULL OR doc_id = 1").collect()} == {1}
    assert filter_audit.failures(docs).where("doc_id = 2").first().failed == 17
    assert filter_audit.audit(docs, labels.limit(0)).where("kept = 0 AND step = 5").count() == 120
    clean = spark.createDataFrame([(1, " ".join(map(str, range(300))), "x")], "doc_id long, text string, lang string")
    rows = filter_audit.audit(clean, labels).collect()
    assert len(rows) == 600 and all(tuple(r)[3:] == (1, 0, 0, 0, 0, 0, 0) for r in rows)


def test_shares_of_a_worked_example():
    """Two players earn 1 and 2 alone and 5 together: the surplus of 2 is halved."""
    worth = [0, 1, 2, 5]
    assert [sum(w * v for w, v in zip(weights, worth)) for weights in filter_audit.shapley_weights(2)] == [2, 3]
