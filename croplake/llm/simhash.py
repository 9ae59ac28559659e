"""Near-duplicate documents by SimHash fingerprints and covering locality-sensitive hashing.

Fingerprints within the radius r are linked. For r there are 2^(r+1) - 1 bit
masks, built from a code in which any r bit positions are missed together by
one mask at least (Pagh's covering construction). So two fingerprints within the
radius agree completely under some mask, and comparing only those that agree
under a mask finds every link.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from croplake.llm.components import connected_components
from croplake.session import materialize

SHINGLE_WORDS = 4
RADIUS = 4
SEED = 42
#: Members up to which a bucket is compared pair by pair in one task (4 x 10^8
#: comparisons, 250 kB). In larger ones a shuffled step links neighbours instead.
PAIRWISE_MEMBERS = 30_000


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash over the XXH64 of all word shingles; 0 for a text without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle_words + 1)
    ends = ends[-n:]
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, n, 1 << 16):
        cut = map(slice, starts[at:min(n, at + (1 << 16))].tolist(), ends[at:at + (1 << 16)].tolist())
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(joined.__getitem__, cut), repeat(SEED)), np.uint64)
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The columns of ``docs`` but ``text``, and ``_fp``: the fingerprint as a signed long."""
    keep = [c for c in docs.columns if c != text]
    schema = docs.select(*keep, F.lit(0).cast("long").alias("_fp")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(text).cast(pa.large_binary())
            values = np.fromiter((fingerprint(x.as_py(), shingle_words) for x in texts), np.uint64, len(texts))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in keep), pa.array(values.view(np.int64))], [*keep, "_fp"])

    return docs.select(*keep, text).mapInArrow(run, schema)


def covering_masks(radius: int) -> list[int]:
    """Bit masks of which one at least avoids any ``radius`` of the 64 positions.

    Position i has a non-zero label of radius + 1 bits. Mask v holds the positions
    whose label has an odd number of bits in common with v. The labels of
    ``radius`` positions never span the whole space, so some v meets them all evenly.
    """
    span = (1 << (radius + 1)) - 1
    masks = [sum(1 << i for i in range(64) if ((1 + i % span) & v).bit_count() % 2) for v in range(1, span + 1)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def linked_groups(values: np.ndarray, radius: int) -> np.ndarray:
    """For each value the smallest one it reaches over steps of up to ``radius`` differing bits."""
    values = np.sort(values)
    root = values.copy()
    left = np.arange(len(values))
    while len(left):
        front, left, least = left[:1], left[1:], values[left[0]]
        while len(front) and len(left):
            near = np.zeros(len(left), dtype=bool)
            for x in values[front]:
                near |= np.bitwise_count(values[left] ^ x) <= radius
                if near.all():
                    break
            front, left = left[near], left[~near]
            root[front] = least
    return np.stack([values, root])


def _bucket_links(radius: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for members in batch.column("members"):
                node, root = linked_groups(np.asarray(members.values, dtype=np.int64), radius)
                far = node != root
                yield pa.RecordBatch.from_arrays([pa.array(node[far]), pa.array(root[far])], ["a", "b"])
    return run


def fingerprint_links(fps: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (a, b) whose components are those of all pairs within ``radius`` bits.

    ``fps`` has distinct fingerprints in ``_fp``. Pairs that agree under a mask
    share a bucket. Buckets of two are compared as they are counted. Larger ones
    give one link per member to its group's smallest member, so copies of a kind
    never become all pairs. In buckets too large for one task, values that reach
    the same point by flipping half the radius each are linked through that point,
    which spreads by point and is exact as well.
    """
    masks = covering_masks(radius)
    keyed = fps.select("_fp", F.posexplode(F.array(*[F.col("_fp").bitwiseAND(F.lit(m)) for m in masks])).alias("_t", "_k"))
    buckets = materialize(keyed.groupBy("_t", "_k").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_fp").alias("a"), F.max("_fp").alias("b")).where("_n > 1"), "buckets")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius
    twos = buckets.where(F.col("_n") == 2).where(near).select("a", "b")
    members = keyed.join(buckets.where("_n > 2").select("_t", "_k", "_n"), ["_t", "_k"])
    small = members.where(F.col("_n") <= PAIRWISE_MEMBERS).groupBy("_t", "_k").agg(F.collect_list("_fp").alias("members"))
    links = twos.union(small.select("members").mapInArrow(_bucket_links(radius), "a long, b long"))
    if buckets.where(F.col("_n") > PAIRWISE_MEMBERS).isEmpty():
        return links.distinct()
    return links.union(_dense_links(members.where(F.col("_n") > PAIRWISE_MEMBERS), masks, radius)).distinct()


def _dense_links(members: DataFrame, masks: list[int], radius: int) -> DataFrame:
    """Links through shared points: of two values within the radius, one reaches some point by
    flipping up to half the radius (rounded down) and the other by up to half (rounded up).
    Only bits outside the mask can differ."""
    def flips(mask: int) -> list[tuple[int, bool]]:
        free = [1 << i for i in range(64) if not mask >> i & 1]
        near = {0}
        for _ in range(radius // 2):
            near |= {x ^ b for x in near for b in free}
        far = near | {x ^ b for x in near for b in free} if radius % 2 else near
        return [(x - (1 << 64) if x >> 63 else x, x in near) for x in sorted(far)]

    table = members.sparkSession.createDataFrame(
        [(i, flips(m)) for i, m in enumerate(masks)], "_t int, _flips array<struct<bits: long, near: boolean>>")
    points = members.join(F.broadcast(table), "_t").select("_t", "_fp", F.explode("_flips").alias("_x")).select(
        "_t", "_fp", F.col("_fp").bitwiseXOR(F.col("_x.bits")).alias("_p"), "_x.near")
    least = points.groupBy("_t", "_p").agg(
        F.min(F.when(F.col("near"), F.col("_fp"))).alias("b"), F.count(F.lit(1)).alias("_n")).where("_n > 1 AND b IS NOT NULL")
    return points.join(least, ["_t", "_p"]).where("_fp <> b").select(F.col("_fp").alias("a"), "b").distinct()


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """One row per row of ``docs``: doc_id, fingerprint (16 hex digits), component_id.

    component_id is the smallest doc_id reachable over links of at most ``radius``
    differing bits, the row's own included. Texts that are null or have no words
    have fingerprint zero and link like any other. Rows without a doc_id keep a
    null id and take part in links; a component in which no row has an id has a null
    component_id. Repeated rows give repeated results. Other columns are ignored.
    """
    marked = materialize(with_fingerprints(
        docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), "text", shingle_words), "fingerprints")
    groups = fingerprint_groups(marked, radius)
    return marked.join(groups, "_fp").select(
        "doc_id", F.lpad(F.lower(F.hex("_fp")), 16, "0").alias("fingerprint"), F.col("_first").alias("component_id"))


def fingerprint_groups(marked: DataFrame, radius: int, order: str = "doc_id") -> DataFrame:
    """(_fp, _first): for each fingerprint the smallest ``order`` value in its component."""
    fps = materialize(marked.groupBy("_fp").agg(F.min(order).alias("_own")), "fingerprint-set")
    roots = connected_components(fingerprint_links(fps, radius), "a", "b")
    fps = fps.join(roots, F.col("_fp") == F.col("node"), "left").select("_fp", "_own", F.coalesce("root", "_fp").alias("_root"))
    first = fps.groupBy("_root").agg(F.min("_own").alias("_first"))
    return fps.join(first, "_root").select("_fp", "_first")


def first_of_each_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                        shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``docs`` with one row kept per group of near duplicates: the smallest doc_id, nulls last.

    Of rows with equal ids the first in the stored order stays. ``docs`` must be a
    stored table, whose rows are read in the same order each time.
    """
    rows = docs.select(F.struct("*").alias("_row"), F.monotonically_increasing_id().alias("_at"))
    rank = F.struct(F.col(f"_row.{doc_id}").isNull().alias("n"), F.col(f"_row.{doc_id}").alias("i"), F.col("_at").alias("at"))
    marked = materialize(with_fingerprints(
        rows.select(rank.alias("_rank"), F.col(f"_row.{text}").alias("text")), "text", shingle_words), "fingerprints")
    groups = fingerprint_groups(marked, radius, "_rank")
    others = marked.join(groups, "_fp").where("_rank <> _first").select(F.col("_rank.at").alias("_at"))
    return rows.join(materialize(others, "near-copies"), "_at", "left_anti").select("_row.*")
