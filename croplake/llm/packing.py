"""Packing documents into training sequences of a fixed number of tokens.

Sizes are whole numbers up to the capacity, so the packing is planned on the
number of pieces of each size: a table as long as the capacity, whatever the
corpus. Pieces above a third of the capacity can share a sequence with one other
such piece at most; they are matched greedily, the largest first, each with the
largest that still fits. Smaller pieces, again the largest first, go where they leave
the least room. The plan says which ranks of each size go where; a piece then finds its
place from its size and its rank among pieces of that size.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from croplake.llm import tokens
from croplake.session import materialize

CAPACITY = 2048
END = np.zeros(1, dtype="<u4").tobytes()


def token_pieces(docs: DataFrame, doc_id: str, text: str, capacity: int, path: str, with_ids: bool = False) -> DataFrame:
    """Pieces of at most ``capacity`` ids, the end id included; a document's first piece takes the odd rest.

    _task and _rank number the pieces of one length made by one task. ``with_ids``
    adds the ids themselves.
    """
    schema = docs.select(F.col(doc_id).alias("doc_id")).schema.simpleString()[7:-1] + (
        ",piece:int,start:long,length:long,ids_crc32:long,_task:int,_rank:long") + ",ids:array<int>" * with_ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task = tokens.encoder(path).ids, TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, dtype=np.int64)
        for batch in batches:
            rows, cut = [], []
            for i, x in enumerate(batch.column("text")):
                ids = encode(x.as_py() or "") + END
                n = len(ids) // 4
                at, to = 0, (n - 1) % capacity + 1
                piece = 0
                while at < n:
                    part = ids[4 * at:4 * to]
                    rows.append((i, piece, at, to - at, zlib.crc32(part), task, seen[to - at]))
                    seen[to - at] += 1
                    if with_ids:
                        cut.append(np.frombuffer(part, dtype="<i4"))
                    at, to, piece = to, to + capacity, piece + 1
            table = np.array(rows, dtype=np.int64).reshape(-1, 7).T
            columns = [batch.column("doc_id").take(pa.array(table[0])), pa.array(table[1].astype(np.int32)),
                       *map(pa.array, table[2:5]), pa.array(table[5].astype(np.int32)), pa.array(table[6])]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "_task", "_rank"]
            if with_ids:
                columns, names = [*columns, pa.array(cut, pa.list_(pa.int32()))], [*names, "ids"]
            yield pa.RecordBatch.from_arrays(columns, names)

    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(run, schema)


def plan_packing(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Runs (size, first rank, number, first sequence, offset) that place all pieces.

    ``counts`` has the number of pieces of each size. The piece of rank first + i in a
    run goes into sequence first sequence + i.
    """
    left = {s: n for s, n in counts.items() if n}
    rank = dict.fromkeys(left, 0)
    runs: list[tuple[int, int, int, int, int]] = []
    rooms: dict[int, list[tuple[int, int]]] = {}  # sequences by free room: (first, number)
    free: list[int] = []  # the rooms that occur, in order
    opened = 0

    def place(size: int, n: int, first: int, offset: int) -> None:
        runs.append((size, rank[size], n, first, offset))
        rank[size] += n
        left[size] -= n

    def room(size: int, first: int, n: int) -> None:
        if size and n:
            if size not in rooms:
                insort(free, size)
            rooms.setdefault(size, []).append((first, n))

    large = sorted(s for s in left if 3 * s > capacity)
    while large:
        size = large[-1]
        at = bisect_left(large, capacity - size + 1) - 1
        partner = large[at] if at >= 0 else 0
        n = left[size] if not partner else left[size] // 2 if partner == size else min(left[size], left[partner])
        if not n:  # one piece is left that would pair with its like
            at -= 1
            partner, n = (large[at] if at >= 0 else 0), 1
        place(size, n, opened, 0)
        if partner:
            place(partner, n, opened, size)
        room(capacity - size - partner, opened, n)
        opened += n
        large = [s for s in large if left[s]] if not left[size] or partner and not left[partner] else large

    for size in sorted((s for s in left if 3 * s <= capacity), reverse=True):
        while left[size]:
            at = bisect_left(free, size)
            if at == len(free):
                each = capacity // size
                whole = left[size] // each
                for n, times in ((whole, each), (1, left[size] - whole * each)):
                    if n and times:
                        for i in range(times):
                            place(size, n, opened, i * size)
                        room(capacity - times * size, opened, n)
                        opened += n
                continue
            gap = free[at]
            first, n = rooms[gap].pop()
            used = min(n, left[size])
            place(size, used, first, capacity - gap)
            if used < n:
                rooms[gap].append((first + used, n - used))
            if not rooms[gap]:
                del rooms[gap], free[at]
            room(gap - size, first, used)
    return runs


def _places(runs: list[tuple[int, int, int, int, int]], keep: list[str]):
    """Adds sequence_id and offset by looking up size and rank in the plan."""
    table = np.array(sorted(runs), dtype=np.int64).reshape(-1, 5).T
    width = np.int64(1 << 48)
    keys = table[0] * width + table[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "_rank"))
            at = np.searchsorted(keys, length * width + rank, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in keep), pa.array(table[3][at] + rank - table[1][at]), pa.array(table[4][at])],
                [*keep, "sequence_id", "offset"])
    return run


def pack_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", capacity: int = CAPACITY,
                   path: str | None = None, with_ids: bool = False) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset (and ids on request).

    Every row of ``docs`` is packed, repeated rows and rows without an id as well. A
    null or empty text is one piece with the end id alone. Pieces of a sequence
    lie gapless from offset 0. An empty table gives no rows. Other columns are ignored.
    """
    pieces = materialize(token_pieces(docs, doc_id, text, capacity, path or tokens.tokenizer_path(), with_ids), "pieces")
    tasks = materialize(pieces.groupBy("length", "_task").agg(F.count(F.lit(1)).alias("_n")), "piece-counts")
    counts = {r.length: r.n for r in tasks.groupBy("length").agg(F.sum("_n").alias("n")).collect()}  # at most ``capacity`` rows
    before = Window.partitionBy("length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = tasks.select("length", "_task", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    ranked = pieces.join(offsets, ["length", "_task"]).withColumn("_rank", F.col("_rank") + F.col("_before"))
    keep = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids]
    schema = ranked.select(*keep, F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema
    return ranked.select(*keep, "_rank").mapInArrow(_places(plan_packing(counts, capacity), keep), schema)
