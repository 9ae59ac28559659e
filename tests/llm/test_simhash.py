"""SimHash groups against all-pairs comparison."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from croplake.llm import simhash


def slow_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(rows):
    prints = [slow_fingerprint(t) for _, t in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 4:
                root[find(i)] = find(j)
    best = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            best[find(i)] = min(best.get(find(i), doc_id), doc_id)
    return sorted(((d, f"{f:016x}", best.get(find(i))) for i, (d, f) in enumerate(zip((r[0] for r in rows), prints))), key=str)


def made_rows():
    """Made-up texts: copies, near copies, odd white space, nulls and repeated ids."""
    rng = random.Random(3)
    vocabulary = [f"w{i}É" if i % 7 else f"W{i}" for i in range(400)]
    rows = []
    for i in range(60):
        words = rng.choices(vocabulary, k=rng.choice([1, 3, 4, 30, 300]))
        rows.append((i * 3, " ".join(words)))
        for k in range(rng.choice([0, 0, 1, 4])):
            other = list(words)
            other[rng.randrange(len(other))] = rng.choice(vocabulary)
            rows.append((1000 + i * 10 + k, "\n ".join(other) if k % 2 else "  ".join(other)))
    return rows + [(5, None), (6, ""), (7, " \t\x0b\r\n"), (None, rows[0][1]), (9, rows[0][1]), (9, rows[0][1]), (2, "other text")]


def test_groups_match_all_pairs(spark):
    rows = made_rows()
    docs = spark.createDataFrame([(d, t, "x", "y") for d, t in rows], "doc_id long, text string, fingerprint string, _fp string")
    found = sorted((tuple(r) for r in simhash.near_duplicates(docs).collect()), key=str)
    assert found == slow_groups(rows)


def test_dense_buckets_link_the_same_groups(spark, monkeypatch):
    rng = random.Random(5)
    centre = rng.getrandbits(63)
    near = {centre ^ sum(1 << b for b in rng.sample(range(63), rng.randrange(7))) for _ in range(60)}
    fps = spark.createDataFrame([(x,) for x in near | {rng.getrandbits(62) for _ in range(20)}], "_fp long")
    for radius in (3, 4):
        expected = {tuple(r) for r in simhash.connected_components(simhash.fingerprint_links(fps, radius), "a", "b").collect()}
        with monkeypatch.context() as patch:
            patch.setattr(simhash, "PAIRWISE_MEMBERS", 2)
            dense = simhash.fingerprint_links(fps, radius)
            assert all((r.a ^ r.b).bit_count() <= 2 * radius for r in dense.collect())
            assert {tuple(r) for r in simhash.connected_components(dense, "a", "b").collect()} == expected


def test_any_positions_within_the_radius_are_missed_by_one_mask():
    rng = random.Random(1)
    for radius in (1, 2, 4):
        masks = simhash.covering_masks(radius)
        for _ in range(3000):
            flips = sum(1 << b for b in rng.sample(range(64), radius))
            assert any(m & flips == 0 for m in masks)


def test_linked_groups_follow_chains():
    node, root = simhash.linked_groups(np.array([0b1111_0000, 0, 0b11, 0b1111, 1 << 40 | 0xFFFF0], dtype=np.int64), 2)
    assert dict(zip(node.tolist(), root.tolist()))[0b1111] == 0


def test_one_row_stays_per_group_and_an_empty_table_stays_empty(spark, scratch):
    docs = spark.createDataFrame(made_rows(), "doc_id long, text string")
    docs.write.parquet(f"{scratch}/docs")
    docs = spark.read.parquet(f"{scratch}/docs")
    kept = simhash.first_of_each_group(docs).collect()
    assert len(kept) == len({r[2] for r in slow_groups(made_rows())})
    assert simhash.near_duplicates(docs.where("doc_id < -1")).count() == 0
    assert simhash.first_of_each_group(docs.where("doc_id < -1")).columns == ["doc_id", "text"]
