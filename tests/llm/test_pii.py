"""Personal data against Python's regular expressions. All names, numbers and addresses are made up."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from croplake.llm import pii

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def slow_spans(text):
    out = []
    for k, kind in enumerate(PLAIN):
        for m in re.finditer(PLAIN[kind], text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else 0,
                    "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]:
                out.append((m.start(), k, m.end()))
    return sorted(out)


def made_texts():
    rng = random.Random(7)
    pieces = ["a", "b.c", "@", ".", "-", " ", "é", "🙂", "+1", "(212) ", "555-0100", "1.2.3.4", "256.1.1.1", "00010.0.0.1", "4111 1111 1111 1111",
              "4111-1111-1111-1112", "x_y%z@mail.example.com", "_q@w.e", "+44 20 7946 0958", "0", "17", "\n", "+", "  "]
    return [None, "", "+", "1" * 3000, "a@b." * 2000, "+1" + " " * 5000, "1 " * 3000] + ["".join(rng.choices(pieces, k=rng.randrange(1, 25))) for _ in range(1500)]


def test_base_spans_match_python(spark):
    texts = made_texts()
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, base int").repartition(4)
    found = {r.doc_id: [tuple(s) for s in r.base] for r in pii.personal_data(docs).collect()}
    for i, text in enumerate(texts):
        assert found[i] == slow_spans(text), repr(text)[:300]


def test_contexts_lead_to_unseen_identifiers(spark):
    seeds = [(i, f"write to user{i}@mail.example.com or, member {i}4{i}x5678{i} the 12345{i}6 end") for i in range(12)]
    rows = seeds + [(20, "so write to jane-99887766 now"), (21, "the 7654321 things"), (22, None), (20, "so write to jane-99887766 now")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = pii.personal_data(docs).select("doc_id", pii.span_list("spans").alias("s")).collect()
    assert [r.s for r in found if r.doc_id == 20] == ["id:12:25"] * 2
    assert all(r.s == "" for r in found if r.doc_id in (21, 22)) and all(r.s.startswith("email:9:3") for r in found if r.doc_id < 12)
    hidden = pii.without_personal_data(docs.withColumn("n_chars", F.length("text").cast("long")), n_chars="n_chars").collect()
    assert sorted(r.text for r in hidden if r.doc_id == 20) == ["so write to <ID> now"] * 2
    assert all(r.n_chars == len(r.text) for r in hidden if r.text) and {r.doc_id: r.text for r in hidden}[3].startswith("write to <EMAIL> or, ")
    assert len(hidden) == len(rows)
    assert pii.personal_data(docs.limit(0)).count() == 0


def found_spans(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.s for r in pii.personal_data(docs).select("doc_id", pii.span_list("spans").alias("s")).orderBy("doc_id").collect()]


def test_local_numbers_after_a_known_context(spark):
    texts = [f"office {'abcdefgh'[i]} phone: +49 30 12345{i}{i}0 today" for i in range(8)] + ["desk phone: 555-01420, ask", "lab phone: 030 1234567 or mail"]
    assert found_spans(spark, texts)[8:] == ["id:12:21", "id:11:22"]


def test_common_words_and_amounts_are_no_identifiers(spark):
    mails = [f"ask the user{i}@mail.example.com first" for i in range(12)]
    assert found_spans(spark, mails + ["the 10,000 tonnes", "take the 7654321 things", "on the 2024-10-05 bus"])[12:] == ["", "", ""]
    # "for" stands before plain words more often than before addresses.
    mails = [f"{'abcdefghijkl'[i]} for user{i}@mail.example.com {'abcdefghijkl'[i]}" for i in range(12)]
    assert found_spans(spark, mails + ["for jane@localhost now", "for us and for them"])[12] == ""
    assert found_spans(spark, mails + ["for jane@localhost now"])[12] == "id:4:18"


def test_contexts_are_counted_like_a_plain_loop(spark):
    rng = random.Random(3)
    texts = [None, "", " "] + [" ".join(rng.choices(["A", "b", "c.", "d", "é"], k=rng.randrange(1, 12))) for _ in range(200)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    wanted = spark.createDataFrame([("b", None, None), ("a", "b", None), ("b", None, "d"), ("c.", "é", "a"), ("x", None, None)], "w1 string, w2 string, after string")
    # w2 is the word next to the place if there are two.
    last, second = F.coalesce("w2", "w1"), F.when(F.col("w2").isNotNull(), F.col("w1"))
    hashed = [F.when(c.isNotNull(), F.xxhash64(c)) for c in (second, last, F.col("after"))]
    keys = wanted.withColumn("context", F.element_at(F.filter(pii.contexts(*hashed), lambda c: c.isNotNull()), -1))
    found = {tuple(r)[:3]: r.total for r in keys.join(pii.count_contexts(docs, "text", keys.select("context")), "context").select("w1", "w2", "after", "total").collect()}
    words = [(t or "").lower().split() for t in texts]
    for w1, w2, after in [tuple(r) for r in wanted.collect()]:
        before = [w for w in (w1, w2) if w]
        n = sum(w[i:i + len(before)] == before and (after is None or w[i + len(before) + 1:i + len(before) + 2] == [after]) for w in words for i in range(len(w)))
        assert found.get((w1, w2, after), 0) == n


def test_many_numbers_in_one_text(spark):
    """A text with a hundred thousand numbers takes seconds."""
    text = " ".join(map(str, range(100_000))) + " ann@mail.example.com"
    found = pii.personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert [tuple(s) for s in found.base] == [(len(text) - 20, 0, len(text))]
