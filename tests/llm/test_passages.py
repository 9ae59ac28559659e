"""Repeated passages: planted ones are found whole, and nothing else."""

from __future__ import annotations

import random

import numpy as np

from croplake.llm import passages


def test_planted_passages(spark, scratch):
    """Made-up texts; every third has one of five passages, some with changed words."""
    rng = random.Random(11)
    fresh = lambda n: [f"w{rng.randrange(10 ** 9)}" for _ in range(n)]
    planted, rows, expected = [fresh(n) for n in (51, 70, 120, 300, 40)], [], {}
    first = {}
    for i in range(90):
        words, k = fresh(rng.randrange(0, 200)), rng.randrange(5)
        if i % 3 == 0:
            part = list(planted[k])
            changed = i % 2 and k in (2, 3)
            if changed and k in first:
                part[len(part) // 2] = "CHANGED"
            at = rng.randrange(len(words) + 1)
            words[at:at] = part
            if k in first and k != 4:
                expected[i] = (at, at + len(part), *first[k])
            first.setdefault(k, (i, at))
        rows.append((i, " ".join(words)))
    rows += [(200, None), (201, ""), (202, "a b c"), (None, rows[1][1] + " " + " ".join(planted[1])), (203, "the same " * 400), (204, "the same " * 400)]
    spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, begin int").coalesce(1).write.parquet(f"{scratch}/docs")
    docs = spark.read.parquet(f"{scratch}/docs")
    found = passages.repeated_passages(docs).collect()
    planted_rows = {r.doc_id: (r.begin, r.end, r.other_doc_id, r.other_begin) for r in found if r.doc_id is not None and r.doc_id < 200}
    assert set(planted_rows) == set(expected)
    for i, (begin, end, other, other_begin) in planted_rows.items():  # an end may be a word too long by chance
        assert other == expected[i][2] and 0 <= expected[i][0] - begin <= 1 and 0 <= end - expected[i][1] <= 1
        assert 0 <= expected[i][3] - other_begin <= 1
    assert all(r.similarity >= 0.95 for r in found if r.doc_id in expected)
    assert {r.doc_id for r in found if r.doc_id not in expected} == {None, 204}
    assert passages.repeated_passages(docs.limit(0)).count() == 0


def test_every_shared_passage_of_two_texts_is_found(spark, scratch):
    """Made-up texts that share two or three passages, with other words between them."""
    rng = random.Random(5)
    fresh = lambda n: [f"w{rng.randrange(10 ** 9)}" for _ in range(n)]
    layouts, rows, expected = [(60, 60, 60), (500, 300, 60), (60, 80, 400, 150, 55), (50, 30, 50)], [], set()
    for k, sizes in enumerate(layouts):
        one, two = fresh(20), fresh(35)
        for i, n in enumerate(sizes):
            if i % 2 == 0:
                part = fresh(n)
                expected.add((2 * k + 1, len(two), len(two) + n, 2 * k, len(one), len(one) + n))
            one, two = one + (fresh(n) if i % 2 else part), two + (fresh(n) if i % 2 else part)
        rows += [(2 * k, " ".join(one + fresh(9))), (2 * k + 1, " ".join(two + fresh(9)))]
    spark.createDataFrame(rows, "doc_id long, text string").coalesce(1).write.parquet(f"{scratch}/docs")
    found = passages.repeated_passages(spark.read.parquet(f"{scratch}/docs")).collect()
    assert {(r.doc_id, r.begin, r.end, r.other_doc_id, r.other_begin, r.other_end) for r in found} == expected
    assert len(found) == len(expected)


def test_passages_whose_parts_earlier_texts_have(spark, scratch):
    """Made-up texts: two share a passage, of which two earlier ones have less than MIN_WORDS words each."""
    rng = random.Random(7)
    fresh = lambda n: [f"w{rng.randrange(10 ** 9)}" for _ in range(n)]
    rows, expected = [], set()
    for k, (size, begin, end) in enumerate([(60, 30, 30), (80, 40, 40), (60, 20, 40), (80, 35, 45), (90, 45, 45)] * 8):
        part = fresh(size)
        texts = [fresh(15) + part[:end] + fresh(9), fresh(9) + part[begin:] + fresh(20), fresh(120) + part + fresh(8), fresh(30) + part + fresh(140)]
        rows += [(4 * k + i, " ".join(words)) for i, words in enumerate(texts)]
        expected.add((4 * k + 3, 30, 30 + size, 4 * k + 2, 120, 120 + size))
    spark.createDataFrame(rows, "doc_id long, text string").coalesce(1).write.parquet(f"{scratch}/docs")
    found = passages.repeated_passages(spark.read.parquet(f"{scratch}/docs")).collect()
    assert {(r.doc_id, r.begin, r.end, r.other_doc_id, r.other_begin, r.other_end) for r in found} == expected


def test_small_corpora_match_a_search_of_all_pairs(spark, scratch):
    """Made-up texts pieced together from stretches of a few long ones."""
    rng = random.Random(10)
    sources = [[f"w{rng.randrange(10 ** 9)}" for _ in range(300)] for _ in range(4)]
    texts = []
    for _ in range(150):
        words = []
        for source in rng.sample(sources, rng.randrange(1, 5)):
            at = rng.randrange(250)
            words += source[at:at + rng.randrange(15, 90)] + [f"w{rng.randrange(10 ** 9)}" for _ in range(rng.randrange(60))]
        texts.append(words)
    spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(texts)], "doc_id long, text string").coalesce(1).write.parquet(f"{scratch}/docs")
    known: set[tuple[str, ...]] = set()
    covered = {(r.doc_id, i) for r in passages.repeated_passages(spark.read.parquet(f"{scratch}/docs")).collect() for i in range(r.begin, r.end)}
    missed = total = 0
    for k, words in enumerate(texts):
        windows = [tuple(words[i:i + passages.MIN_WORDS]) for i in range(len(words) - passages.MIN_WORDS + 1)]
        for i, window in enumerate(windows):
            total += window in known
            missed += window in known and any((k, i + j) not in covered for j in range(passages.GRAM, passages.MIN_WORDS - passages.GRAM))
        known.update(windows)
    assert total > 2000 and missed < 0.03 * total  # short ones of which the first text has nearly MIN_WORDS words


def test_changed_passages_are_found(spark, scratch):
    """Made-up texts: copies of passages with words replaced, left out or added."""
    rng = random.Random(6)
    fresh = lambda n: [f"w{rng.randrange(10 ** 9)}" for _ in range(n)]
    rows, sizes = [], {}
    for k in range(240):
        size, share = (60, 100, 400)[k % 3], (0.05, 0.1, 0.15)[k // 3 % 3]
        part = fresh(size)
        copy = [[w] for w in part]
        for i in rng.sample(range(1, size - 1), round(share * size)):
            copy[i] = fresh(1) if k % 2 else rng.choice([[], [part[i], *fresh(1)], fresh(1)])
        rows += [(2 * k, " ".join(fresh(30) + part + fresh(30))), (2 * k + 1, " ".join(fresh(50) + sum(copy, []) + fresh(9)))]
        sizes[2 * k + 1] = size
    spark.createDataFrame(rows, "doc_id long, text string").coalesce(1).write.parquet(f"{scratch}/docs")
    found = passages.repeated_passages(spark.read.parquet(f"{scratch}/docs")).collect()
    assert all(r.other_doc_id == r.doc_id - 1 and r.similarity >= passages.SIMILARITY for r in found)
    whole = {r.doc_id for r in found if r.end - r.begin >= 0.9 * sizes[r.doc_id]}
    assert len(whole) >= 0.98 * len(sizes)


def test_agreeing_words_are_a_longest_common_subsequence():
    rng = random.Random(8)
    for _ in range(300):
        a, b = ([rng.randrange(5) for _ in range(rng.randrange(25))] for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        runs = passages.agreeing(a, b)
        assert sum(n for _, _, n in runs) == best[-1][-1]
        assert all(a[x:x + n] == b[y:y + n] for x, y, n in runs)
        assert all(x + n <= u and y + n <= v for (x, y, n), (u, v, _) in zip(runs, runs[1:]))


def test_best_chains_match_a_full_search():
    rng = random.Random(2)
    for _ in range(200):
        matches = sorted({(rng.randrange(60), rng.randrange(60)) for _ in range(rng.randrange(1, 25))})
        best = []
        for i, (x, y) in enumerate(matches):
            gains = [best[j] - passages.GAP_COST * (x - a + y - b) for j, (a, b) in enumerate(matches[:i]) if a < x and b < y]
            best.append(passages.GRAM + max([0.0, *gains]))
        found = passages.chains(matches)

        def score(chain):
            steps = zip(chain, chain[1:])
            return passages.GRAM * len(chain) - passages.GAP_COST * sum(
                matches[b][0] - matches[a][0] + matches[b][1] - matches[a][1] for a, b in steps)
        assert abs(max(map(score, found)) - max(best)) < 1e-9


def test_seeds_are_the_smallest_of_every_span():
    rng = np.random.default_rng(3)
    hashes, text = rng.integers(0, 1000, 300).astype(np.uint64), np.sort(rng.integers(0, 9, 300))
    chosen = passages.seeds(hashes, text, np.arange(300))
    for i in range(301 - passages.SPAN):
        if text[i] == text[i + passages.SPAN - 1]:
            window = slice(i, i + passages.SPAN)
            assert (chosen[window] & (hashes[window] == hashes[window].min())).any()
