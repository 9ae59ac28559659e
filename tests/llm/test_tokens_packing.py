"""Token ids against the tokenizer's own, limits and packing against plain Python."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from croplake.llm import packing, tokens


def plain_ids(text):
    return plain_ids.tokenizer.encode(text or "", add_special_tokens=False).ids


plain_ids.tokenizer = Tokenizer.from_file(tokens.tokenizer_path())


def made_texts(n):
    """Made-up texts with odd spacing, long words and other scripts."""
    rng = random.Random(6)
    pieces = ["the", "Él", "don't", "12,5", "x" * 70, "水稻", "#", "a\nb", "\t", "", "\n", "end.", "'s", "🙂", "　"]
    return [None, "", " ", " a", "a ", "a  b", "a\n b", "a \n"] + [" ".join(rng.choices(pieces, k=rng.randrange(40))) for _ in range(n)]


def test_ids_match_the_tokenizer():
    encoder = tokens.Encoder(tokens.tokenizer_path())
    for text in made_texts(500):
        assert np.frombuffer(encoder.ids(text or ""), "<u4").tolist() == plain_ids(text), repr(text)


def test_context_limits(spark):
    texts = made_texts(200)
    lengths = [len(plain_ids(t)) for t in texts]
    found = {r.context_tokens: r for r in tokens.context_limits(spark.createDataFrame([(t, 1) for t in texts], "text string, n_docs int")).collect()}
    assert set(found) == set(lengths)
    for limit, r in found.items():
        assert r.n_docs == lengths.count(limit) and r.n_longer == sum(x > limit for x in lengths)
        assert r.tokens_within == sum(x for x in lengths if x <= limit)
        assert r.truncated_tokens == sum(min(x, limit) for x in lengths)
        assert abs(r.share_within - sum(x <= limit for x in lengths) / len(lengths)) < 1e-12
    assert tokens.context_limits(spark.createDataFrame([], "text string")).count() == 0


def test_every_piece_has_its_place(spark):
    texts = made_texts(150) + ["word " * 90] * 5
    docs = spark.createDataFrame([(i // 2 if i else None, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, piece int").repartition(3)
    capacity = 64
    rows = packing.pack_documents(docs, capacity=capacity, with_ids=True).collect()
    assert sum(r.length for r in rows) == sum(len(plain_ids(t)) + 1 for t in texts)
    assert all(zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32 and len(r.ids) == r.length for r in rows)
    assert all(r.length == capacity for r in rows if r.piece)
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity
    assert packing.pack_documents(docs.limit(0)).count() == 0


def best_fit_decreasing(counts, capacity):
    """Free room of each sequence when pieces are placed one by one."""
    rooms = []
    for size in sorted((s for s, n in counts.items() for _ in range(n)), reverse=True):
        fits = [r for r in rooms if r >= size]
        if fits:
            rooms.remove(min(fits))
        rooms.append((min(fits) if fits else capacity) - size)
    return rooms


def test_plans_place_each_piece_once_and_waste_little():
    rng = random.Random(9)
    for capacity in (6, 50, 300):
        for _ in range(60):
            counts = {s: rng.randrange(40) for s in rng.sample(range(1, capacity + 1), rng.randrange(1, capacity))}
            filled, ranks = defaultdict(list), defaultdict(list)
            for size, first, n, sequence, offset in packing.plan_packing(counts, capacity):
                for i in range(n):
                    ranks[size].append(first + i)
                    filled[sequence + i].append((offset, size))
            assert {s: sorted(r) for s, r in ranks.items()} == {s: list(range(n)) for s, n in counts.items() if n}
            for parts in filled.values():
                parts.sort()
                assert all(a + s == b for (a, s), (b, _) in zip([(0, 0), *parts], parts)) and sum(parts[-1]) <= capacity
            assert len(filled) <= 1.02 * len(best_fit_decreasing(counts, capacity)) + 1
