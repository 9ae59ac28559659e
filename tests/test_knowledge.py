"""Knowledge-base jobs against a brute-force Python version over the same rows."""

from __future__ import annotations

import math
import re
from collections import Counter

import duckdb
import pytest

from croplake.operators.best_matches import best_matches, candidate_pairs
from croplake.plans import knowledge


def _docs(root):
    return duckdb.sql(f"SELECT id, source, title, content FROM '{root}/knowledge_docs.parquet'").fetchall()


def _questions(root):
    return duckdb.sql(f"SELECT question_id, text FROM '{root}/questions.parquet'").fetchall()


def _terms(text):
    norm = re.sub(r"\s+", " ", (text or "").lower())
    toks = re.findall(r"[^\W]+", norm)
    return toks + [f"{a} {b}" for a, b in zip(toks, toks[1:])]


def _index(docs):
    n = len(docs)
    tfs = {d[0]: Counter(_terms(d[3])) for d in docs}
    df = Counter(t for tf in tfs.values() for t in tf)
    idf = {t: math.log((1 + n) / (1 + c)) + 1 for t, c in df.items()}
    out = {}
    for i, tf in tfs.items():
        raw = {t: c * idf[t] for t, c in tf.items()}
        norm = math.sqrt(sum(v * v for v in raw.values()))
        out[i] = {t: v / norm for t, v in raw.items()}
    return out, idf


def _title(content, stored, source):
    for line in re.split(r"\r\n|\r|\n", content):
        if line.startswith("#"):
            return line.lstrip("#").strip()
    if stored:
        return stored
    name = source.rsplit("/", 1)[-1]
    return name.rsplit(".", 1)[0] if "." in name[1:] else name


def test_tfidf_index_matches_brute_force(spark, sf):
    expected, _ = _index(_docs(sf))
    got = {}
    for r in knowledge.knowledge_tfidf_index(spark, sf).collect():
        got.setdefault(r["id"], {})[r["term"]] = r["weight"]
    assert got.keys() == expected.keys()
    for i in expected:
        assert got[i].keys() == expected[i].keys()
        for t, w in expected[i].items():
            assert abs(got[i][t] - w) < 1e-9
        assert abs(sum(w * w for w in got[i].values()) - 1) < 1e-9


def test_docs_load_matches_brute_force(spark, sf):
    docs = _docs(sf)
    first = {}
    for i, _, _, content in sorted(docs):
        first.setdefault(content, i)
    got = {r["id"]: r for r in knowledge.knowledge_docs_load(spark, sf).collect()}
    for i, source, title, content in docs:
        r = got[i]
        assert r["title"] == _title(content, title, source)
        assert r["chars"] == len(content)
        assert r["content_hash_dup_of"] == (first[content] if first[content] < i else None)


def test_search_matches_brute_force(spark, sf):
    docs = _docs(sf)
    index, idf = _index(docs)
    source = {d[0]: d[1] for d in docs}
    got = {}
    for r in knowledge.knowledge_search_topk(spark, sf).collect():
        got.setdefault(r["question_id"], []).append(r)
    for qid, text in _questions(sf):
        tf = Counter(t for t in _terms(text) if t in idf)
        raw = {t: c * idf[t] for t, c in tf.items()}
        norm = math.sqrt(sum(v * v for v in raw.values())) or 1.0
        q = {t: v / norm for t, v in raw.items()}
        scores = [(sum(w * index[i].get(t, 0.0) for t, w in q.items()), i) for i in index]
        best = sorted(scores, key=lambda s: (-s[0], source[s[1]]))[:3]
        rows = sorted(got[qid], key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == [1, 2, 3]
        for (score, i), r in zip(best, rows):
            assert r["source"] == source[i]
            assert r["score"] == pytest.approx(round(score, 4), abs=1e-9)


def test_excerpt_rule_on_made_up_rows(spark):
    # Made-up document and questions for the test.
    rows = [(1, "# 标题\n\n" + "甲" * 60 + "稻瘟病发生规律" + "乙" * 200, "稻瘟病 怎么办"),
            (2, "## 无关\n内容 only", None)]
    df = spark.createDataFrame(rows, "id long, content string, q string")
    df = df.withColumn("clean", knowledge.excerpt_text(df["content"]))
    out = dict(df.select("id", knowledge.excerpt(df["clean"], df["q"]).alias("e")).collect())
    cleaned = re.sub(r"\s+", " ", rows[0][1].replace("#", ""))
    p = cleaned.find("稻瘟病")
    assert out[1] == cleaned[max(0, p - 30): max(0, p - 30) + 150].strip()
    assert out[2] == re.sub(r"\s+", " ", rows[1][1].replace("#", ""))[:150].strip()


def _characters(text):
    words = re.findall(r"[^\W]+", (text or "").lower())
    return [w[i:i + n] for w in words for n in (2, 3) for i in range(len(w) - n + 1)]


def test_character_search_matches_brute_force(spark, sf, monkeypatch):
    monkeypatch.setitem(globals(), "_terms", _characters)
    docs = _docs(sf)
    index, idf = _index(docs)
    source, got = {d[0]: d[1] for d in docs}, {}
    for r in knowledge.knowledge_search_characters(spark, sf).collect():
        got.setdefault(r["question_id"], []).append((r["rank"], r["source"], r["score"]))
    for qid, text in _questions(sf):
        raw = {t: c * idf[t] for t, c in Counter(_characters(text)).items() if t in idf}
        norm = math.sqrt(sum(v * v for v in raw.values())) or 1.0
        scores = [(-round(sum(w / norm * index[i].get(t, 0.0) for t, w in raw.items()), 4), source[i]) for i in index]
        assert sorted(got[qid]) == [(k, s, pytest.approx(-v, abs=1.1e-4)) for k, (v, s) in enumerate(sorted(scores)[:3], 1)]


def test_short_question_finds_its_words(spark):
    # Made-up documents and question for the test.
    docs = spark.createDataFrame([(1, "a.md", None, "玉米田要及时排水"), (2, "b.md", None, "番茄晚疫病防治要点如下"), (3, "c.md", None, "水稻育秧")],
                                 "id long, source string, title string, content string")
    questions = spark.createDataFrame([(1, "晚疫病怎么防治？")], "question_id long, text string")
    assert knowledge.search_characters(docs, questions).where("rank = 1").first().source == "b.md"


def test_common_terms_bring_no_candidates(spark):
    """Every document has the common term; only those with a rare one are scored, and the best stay the same."""
    index = spark.range(5000).selectExpr("id AS doc", "'common' AS term", "0.1 + (id % 7) * 0.01 AS weight").unionAll(
        spark.range(40).selectExpr("id * 100 AS doc", "'rare' AS term", "0.5 + id * 0.01 AS weight"))
    queries = spark.range(50).selectExpr("id AS query", "explode(array('common', 'rare')) AS term").selectExpr(
        "query", "term", "if(term = 'rare', 0.9, 0.3) AS qw")
    assert candidate_pairs(index, queries, 3).count() == 50 * 40
    full = queries.join(index, "term").groupBy("query", "doc").agg({"*": "count"}).count()
    assert full == 50 * 5000
    best = best_matches(index, queries, 3).where("query = 7").orderBy("score", ascending=False).limit(3).collect()
    expected = sorted(range(0, 4000, 100), key=lambda d: -(0.9 * (0.5 + d / 100 * 0.01) + 0.3 * (0.1 + d % 7 * 0.01)))[:3]
    assert [r.doc for r in best] == expected
