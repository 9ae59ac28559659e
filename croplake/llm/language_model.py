"""Perplexity of documents under a hierarchical Pitman-Yor model trained on the corpus.

Every word is a restaurant, whose customers are the words that follow it, and all of them
share one parent. A restaurant's tables are customers of the parent, where every known word
has one table and the unseated share is the chance of an unseen word. The seating is sampled by
Gibbs sweeps; the numbers of tables are averaged over several samples.

How many tables a pair of words has depends on two totals only: the tables of the first word's
restaurant, and those that serve the second word anywhere. Every task knows these of the MENU
most frequent words. Those of all other words stay in tables and are joined with a shuffle, so neither words
nor pairs are limited in number. Pairs are dealt into parts and sent there as packed arrays.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from croplake.llm import words as W
from croplake.session import materialize

#: Words whose totals every task knows.
MENU = 1 << 18
SWEEPS, BURN_IN = 6, 2
DISCOUNT, STRENGTH = 0.7, 5.0
END = np.uint64(0)
FOLDS, HELD_OUT_FOLD = 7, 2
#: Tokens in a part of the pairs, and bytes and number of texts whose pairs are sent together.
PART_TOKENS = 1 << 21
BLOCK_BYTES, BLOCK_TEXTS = 1 << 22, 1 << 15


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, by its id; one without an id is not."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % FOLDS == HELD_OUT_FOLD, F.lit(False))


def _tokens(column: pa.Array, size: int = W.CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(index of the first text, hash of each token, text of each token); an end follows each text."""
    for texts in W.text_chunks(column, size):
        found, n = W.split_words(texts, lower=True), len(texts.offsets) - 1
        ends = np.searchsorted(found.text, np.arange(n), side="right")
        yield texts.first, np.insert(found.hash, ends, END), np.insert(found.text, ends, np.arange(n))


def _merge(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    words, at = np.unique(np.concatenate([w for w, _ in parts]), return_inverse=True)
    return words, np.bincount(at, np.concatenate([n for _, n in parts]), len(words)).astype(np.int64)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word counts of the task's texts, combined before the shuffle."""
    parts: list[tuple[np.ndarray, np.ndarray]] = []
    waiting = 0
    for batch in batches:
        for _, tokens, _ in _tokens(batch.column("text")):
            parts.append(np.unique(tokens, return_counts=True))
            waiting += len(parts[-1][0])
            if waiting > 4_000_000:
                parts = [_merge(parts)]
                waiting = 0
                if len(parts[0][0]) > 2_000_000:
                    yield pa.RecordBatch.from_arrays([pa.array(parts[0][0].view(np.int64)), pa.array(parts[0][1])], ["word", "n"])
                    parts = []
    if parts:
        words, counts = _merge(parts)
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "n"])


class Menu(NamedTuple):
    """The frequent words in order of their hashes, and into how many parts pairs are dealt."""

    words: np.ndarray
    parts: int

    def find(self, tokens: np.ndarray) -> np.ndarray:
        """The place of each token among the frequent words; -1 for others."""
        if not len(self.words):
            return np.full(tokens.shape, -1)
        at = np.minimum(np.searchsorted(self.words, tokens), len(self.words) - 1)
        return np.where(self.words[at] == tokens, at, -1)

    def deal(self, tokens: np.ndarray) -> tuple[tuple[np.ndarray, ...], tuple[np.ndarray, ...]]:
        """The pairs of each token with the one before: (place, part, key) of those of two frequent words, (place, part) of others.

        The others go by their rare word, the second if both are. An end comes before each text.
        """
        ids = self.find(np.append(END, tokens))
        both = (ids[:-1] >= 0) & (ids[1:] >= 0)
        at, rest = np.flatnonzero(both), np.flatnonzero(~both)
        key = ids[at] * len(self.words) + ids[at + 1]
        owner = np.where(ids[rest + 1] < 0, tokens[rest], np.append(END, tokens)[rest])
        return (at, key % self.parts, key // self.parts), (rest, owner.view(np.int64) % self.parts)

    def pair(self, keys: np.ndarray, part: int) -> tuple[np.ndarray, np.ndarray]:
        """The places of both words."""
        return np.divmod(keys.astype(np.int64) * self.parts + part, len(self.words))


class State(NamedTuple):
    """For each frequent word the tables in its restaurant and those that serve it; the latter of all words in all; the parent's discount."""

    tables: np.ndarray
    served: np.ndarray
    total: float
    discount: float


def _packed(keys: np.ndarray) -> bytes:
    """Sorted keys of 32 bits as differences, byte by byte, which compresses well."""
    return np.diff(keys, prepend=0).astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(data, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel(), dtype=np.int64)


def _split(part: np.ndarray, parts: int) -> list[slice]:
    """Where each part lies in a sorted array of parts."""
    ends = np.searchsorted(part, np.arange(parts + 1))
    return [slice(a, b) for a, b in zip(ends, ends[1:])]


def _joined(column: pa.ChunkedArray, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _send_pairs(shared: Broadcast):
    """Pairs of training texts by part: keys and numbers of frequent ones, both hashes of others."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        menu = shared.value
        for batch in batches:
            for _, tokens, _ in _tokens(batch.column("text"), 4 * BLOCK_BYTES):
                (_, part, key), (rest, rest_part) = menu.deal(tokens)
                keys, n = np.unique(part << 32 | key, return_counts=True)
                order = np.argsort(rest_part, kind="stable")
                pairs = np.stack([np.append(END, tokens)[rest[order]], tokens[rest[order]]], axis=1)
                rows = [(_packed(keys[a] & 0xFFFFFFFF), n[a].astype("<u4").tobytes(), pairs[b].tobytes())
                        for a, b in zip(_split(keys >> 32, menu.parts), _split(rest_part[order], menu.parts))]
                yield pa.RecordBatch.from_arrays([pa.array(range(menu.parts), pa.int32()), *(pa.array(c, pa.binary()) for c in zip(*rows))],
                                                 ["part", "keys", "n", "pairs"])
    return run


def _pair_hash(context: np.ndarray, dish: np.ndarray) -> np.ndarray:
    return W.mix(context ^ W.mix(dish + np.uint64(1)))


def _count_pairs(shared: Broadcast):
    """Pairs found twice or more: context, dish, n, and whether a word is rare.

    Without a dish or a context: how many pairs found once the word begins or ends. With a part: a rare word whose tables that part needs to know.
    """
    def rows(context: np.ndarray | None, dish: np.ndarray | None, n: np.ndarray | None, rare: bool | None = None, part: int | None = None) -> pa.Table:
        size = len(dish if context is None else context)
        columns = [pa.nulls(size, pa.int64()) if x is None else pa.array(np.ascontiguousarray(x).view(np.int64)) for x in (context, dish, n)]
        return pa.table([*columns, pa.repeat(pa.scalar(rare, pa.bool_()), size), pa.repeat(pa.scalar(part, pa.int32()), size)], ["context", "dish", "n", "rare", "part"])

    def run(table: pa.Table) -> pa.Table:
        menu, part = shared.value, table.column("part")[0].as_py()
        keys, at = np.unique(np.concatenate([_unpacked(x) for x in table.column("keys").to_pylist()]), return_inverse=True)
        n = np.bincount(at, _joined(table.column("n"), "<u4"), len(keys)).astype(np.int64)
        frequent = menu.pair(keys, part)
        pairs = _joined(table.column("pairs"), np.uint64).reshape(-1, 2)
        _, first, n_rare = np.unique(_pair_hash(*pairs.T), return_index=True, return_counts=True)
        rare = pairs[first]
        out = [rows(*(menu.words[x[n > 1]] for x in frequent), n[n > 1], False), rows(*rare[n_rare > 1].T, n_rare[n_rare > 1], True),
               rows(np.unique(rare[(menu.find(rare) < 0).all(axis=1), 0]), None, None, None, part)]
        for side in (0, 1):
            once = np.bincount(frequent[side][n == 1], minlength=len(menu.words))
            words, more = np.unique(rare[n_rare == 1, side], return_counts=True)
            found = [np.concatenate([menu.words[once > 0], words]), None]
            out.append(rows(*(found if side == 0 else found[::-1]), np.concatenate([once[once > 0], more])))
        return pa.concat_tables(out)
    return run


def seat(customers: np.ndarray, tables: int | np.ndarray, parent: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Samples how many tables serve each dish, given the restaurant's tables in all and the parent's prediction.

    Customers of a dish take seats in turn; a newcomer opens a table with the restaurant's
    new-table weight times the dish's chance at the parent. From ten customers on,
    newcomers come in groups of a tenth of those seated, which share one chance.
    """
    opened = (customers > 0).astype(np.int64)
    seated = opened.copy()
    weight = (STRENGTH + DISCOUNT * tables) * parent
    active = np.flatnonzero(customers > 1)
    while len(active):
        group = np.minimum(np.maximum(seated[active] // 10, 1), customers[active] - seated[active])
        chance = weight[active] / (weight[active] + seated[active] - DISCOUNT * opened[active])
        opened[active] += rng.binomial(group, chance)
        seated[active] += group
        active = active[seated[active] < customers[active]]
    return opened


def predictions(customers: np.ndarray, tables: np.ndarray, parent: np.ndarray) -> np.ndarray:
    """The chance of each dish for the next customer."""
    total = STRENGTH + customers.sum()
    return (customers - DISCOUNT * tables + (STRENGTH + DISCOUNT * tables.sum()) * parent) / total


def _chance(served: np.ndarray, state: State) -> np.ndarray:
    """The parent's prediction of known words."""
    return (served - state.discount) / (STRENGTH + state.total)


def _sweep(shared: Broadcast, state: State | None, number: int):
    """Seats the customers of each pair and adds up the tables by word, and of all words in a row without one; one table for each pair without a ``state``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        menu = shared.value
        for batch in batches:
            context, dish, n, tables, served = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            ids = [menu.find(x.view(np.uint64)) for x in (context, dish)]
            opened = np.ones(len(n), np.int64)
            if state:
                tables, served = (np.where(i < 0, x, totals[i]) for i, x, totals in zip(ids, (tables, served), (state.tables, state.served)))
                seed = np.bitwise_xor.reduce(_pair_hash(context.view(np.uint64), dish.view(np.uint64)), initial=np.uint64(0))
                opened = seat(n, tables, _chance(served, state), np.random.default_rng([number, int(seed)]))
            words, at = np.unique(np.concatenate([context, dish]), return_inverse=True)
            sums = [np.bincount(x, opened, len(words)).astype(np.int64) for x in (at[:len(n)], at[len(n):])]
            rare = menu.find(words.view(np.uint64)) < 0
            yield pa.RecordBatch.from_arrays([pa.array(np.append(words, 0), mask=np.arange(len(words) + 1) == len(words)), pa.array(np.append(rare, False)), *(
                pa.array(np.append(x, x.sum())) for x in sums)], ["word", "rare", "tables", "served"])
    return run


def train_seating(docs: DataFrame, shared: Broadcast, discount: float) -> tuple[DataFrame, State, DataFrame]:
    """Mean numbers of tables over the samples after burn-in.

    Of all words (word, tables, served), of the frequent ones, and which parts need those of another part's words (word, part).
    """
    spark, menu = docs.sparkSession, shared.value
    pairs = materialize(docs.select("text").mapInArrow(_send_pairs(shared), "part int, keys binary, n binary, pairs binary").groupBy("part").applyInArrow(
        _count_pairs(shared), "context long, dish long, n long, rare boolean, part int"), "word-pairs")
    once = materialize(pairs.where("rare IS NULL AND part IS NULL").groupBy(F.coalesce("context", "dish").alias("word")).agg(
        *(F.coalesce(F.sum(F.when(F.col(side).isNotNull(), F.col("n"))), F.lit(0)).alias(name) for side, name in (("context", "tables"), ("dish", "served")))), "single-pairs")

    def totals(found: pa.Table, total: int) -> np.ndarray:
        """tables and served of the frequent words, and served of all."""
        out = np.zeros((2, len(menu.words) + 1))
        at = menu.find(found["word"].to_numpy().view(np.uint64))
        out[0, at], out[1, at] = found["tables"].to_numpy(), found["served"].to_numpy()
        out[1, -1] = total
        return out

    def known(sums: DataFrame, of: str, column: str, name: str) -> DataFrame:
        return sums.select(F.col("word").alias(of), F.col(column).alias(name))

    rare = materialize(pairs.where("rare").select("context", "dish", "n").join(known(once, "context", "tables", "_tables"), "context", "left").join(
        known(once, "dish", "served", "_served"), "dish", "left"), "rare-pairs")
    frequent = F.broadcast(spark.createDataFrame(pa.table({"word": menu.words.view(np.int64)})))
    single = totals(once.join(frequent, "word").toArrow(), once.agg(F.sum("served")).first()[0] or 0)
    state, samples, means = None, [], []
    for number in range(SWEEPS + 1):
        rows = rare
        if state:
            rows = rare.join(known(sums, "context", "tables", "tables"), "context", "left").join(known(sums, "dish", "served", "served"), "dish", "left")
        rows = rows.select("context", "dish", "n", *(
            (F.coalesce(f"_{x}", F.lit(0)) + (F.coalesce(x, F.lit(0)) if state else 0)).cast("double").alias(x) for x in ("tables", "served")))
        nothing = F.lit(None).cast("double")
        rows = pairs.where("NOT rare").select("context", "dish", "n", nothing.alias("tables"), nothing.alias("served")).unionAll(rows)
        sums = materialize(rows.mapInArrow(_sweep(shared, state, number), "word long, rare boolean, tables long, served long").groupBy("word", "rare").agg(
            F.sum("tables").alias("tables"), F.sum("served").alias("served")), "tables")
        found = sums.where("NOT rare").toArrow()
        whole = pc.is_null(found["word"])
        found = single + totals(found.filter(pc.invert(whole)), pc.sum(found["served"].filter(whole)).as_py() or 0)
        sums = sums.where("rare")
        state = State(found[0, :-1], found[1, :-1], found[1, -1], discount)
        if number > BURN_IN:
            samples.append(sums)
            means.append(found)
    mean = sum(means) / len(means)
    every = once
    for sums in samples:
        every = every.unionAll(sums.select("word", *(F.col(x) / len(samples) for x in ("tables", "served"))))
    return every, State(mean[0, :-1], mean[1, :-1], mean[1, -1], discount), pairs.where("part IS NOT NULL").select(F.col("context").alias("word"), "part")


def _score(shared: Broadcast, scores: Broadcast):
    """Sums over each text's frequent words, and its other words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        menu, (base, chance) = shared.value, scores.value
        for batch in batches:
            for first, tokens, text in _tokens(batch.column("text")):
                n = int(text[-1]) + 1
                ids = menu.find(tokens)
                rare = ids < 0
                ends = np.concatenate([[0], np.cumsum(np.bincount(text[rare], minlength=n))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    *(batch.column(c).slice(first, n) for c in ("doc_id", "held_out", "_at")), pa.array(np.bincount(text, minlength=n)),
                    pa.array(np.bincount(text[~rare], minlength=n)), *(pa.array(np.bincount(text[~rare], x[ids[~rare]], n)) for x in (base, chance)),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(tokens[rare].view(np.int64)))],
                    ["doc_id", "held_out", "_at", "n_tokens", "_known", "_base", "_score", "_rare"])
    return run


def _send_tokens(shared: Broadcast):
    """The pairs of every text by part. texts: twice a text's place in its block, and one more if it is trained on."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        menu = shared.value
        for batch in (b.slice(low, BLOCK_TEXTS) for b in batches for low in range(0, len(b), BLOCK_TEXTS)):
            trained = ~batch.column("held_out").to_numpy(zero_copy_only=False).astype(bool)
            for first, tokens, text in _tokens(batch.column("text"), BLOCK_BYTES):
                label = (2 * text + trained[first + text]).astype("<u2")
                (at, part, key), (rest, rest_part) = menu.deal(tokens)
                key = part << 32 | key
                order, rest_order = np.argsort(key), np.argsort(rest_part, kind="stable")
                key, at, rest = key[order], at[order], rest[rest_order]
                pairs = np.stack([np.append(END, tokens)[rest], tokens[rest]], axis=1)
                rows = [(_packed(key[a] & 0xFFFFFFFF), label[at[a]].tobytes(), pairs[b].tobytes(), label[rest[b]].tobytes())
                        for a, b in zip(_split(part[order], menu.parts), _split(rest_part[rest_order], menu.parts))]
                block = batch.column("_at")[first].as_py()
                yield pa.RecordBatch.from_arrays([pa.array(range(menu.parts), pa.int32()), pa.repeat(block, menu.parts), *(pa.array(c, pa.binary()) for c in zip(*rows))],
                                                 ["part", "block", "keys", "texts", "pairs", "pair_texts"])
    return run


def _gains(shared: Broadcast, seating: Broadcast):
    """By how much (log10) the pairs of a part make each text likelier than its single words do."""
    def gains(at: np.ndarray, n: np.ndarray, tables: np.ndarray, served: np.ndarray, state: State) -> np.ndarray:
        chance = (STRENGTH + DISCOUNT * tables) * _chance(served, state)
        rng = np.random.default_rng(SWEEPS)
        opened = sum(seat(n, tables, _chance(served, state), rng) for _ in range(SWEEPS - BURN_IN)) / (SWEEPS - BURN_IN)
        return np.log10(1 + (n - DISCOUNT * opened) / chance)[at]

    def run(table: pa.Table, others: pa.Table) -> pa.Table:
        menu, state, blocks = shared.value, seating.value, table.column("block").to_pylist()
        found: list[tuple[int, bytes, bytes]] = []
        if blocks:
            texts, pair_texts = (_joined(table.column(c), "<u2") for c in ("texts", "pair_texts"))
            keys, at = np.unique(np.concatenate([_unpacked(x) for x in table.column("keys").to_pylist()]), return_inverse=True)
            context, dish = menu.pair(keys, table.column("part")[0].as_py())
            n = np.bincount(at, texts & 1, len(keys)).astype(np.int64)
            # Pairs that no training text has gain nothing.
            frequent = gains(at, n, state.tables[context], np.maximum(state.served[dish], 1), state)
            pairs = _joined(table.column("pairs"), np.uint64).reshape(-1, 2)
            _, first, at = np.unique(_pair_hash(*pairs.T), return_index=True, return_inverse=True)
            words = others["word"].to_numpy().view(np.uint64)
            order = np.argsort(words)
            rare = Menu(words[order], 1)
            totals = []
            for side, name, known in ((0, "tables", state.tables), (1, "served", state.served)):
                ids, own = menu.find(pairs[first, side]), rare.find(pairs[first, side])
                # A rare word that isn't sent has one table.
                totals.append(np.where(ids >= 0, np.append(known, 1)[ids], np.append(others[name].to_numpy()[order], 1)[own]))
            others_gain = gains(at, np.bincount(at, pair_texts & 1, len(first)).astype(np.int64), *totals, state)
            a = b = 0
            for block, size, pair_size in zip(blocks, *(pc.binary_length(table.column(c)).to_pylist() for c in ("texts", "pair_texts"))):
                a, b, size, pair_size = a + size // 2, b + pair_size // 2, size // 2, pair_size // 2
                sums = np.bincount(np.append(texts[a - size:a], pair_texts[b - pair_size:b]) >> 1, np.append(frequent[a - size:a], others_gain[b - pair_size:b]))
                own = np.flatnonzero(sums)
                found.append((block, own.astype("<u2").tobytes(), sums[own].astype("<f4").tobytes()))
        return pa.table([pa.array(c, t) for c, t in zip(zip(*found) if found else ([], [], []), (pa.int64(), pa.binary(), pa.binary()))], ["block", "texts", "gains"])
    return run


def _add_up(table: pa.Table) -> pa.Table:
    """The gains of a block's texts from all parts."""
    sums = np.bincount(_joined(table.column("texts"), "<u2"), _joined(table.column("gains"), "<f4"))
    return pa.table({"_at": table.column("block")[0].as_py() + np.arange(len(sums)), "_score": sums.astype(np.float64)})


def score_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score.

    Tokens are the words with A-Z in lower case, and one end. score is the log10
    probability of the text under the model; base_score that under word counts with one
    added. In both, all unseen words are one outcome. Perplexity is 10 ** (-score / n_tokens).
    A null text is only an end. Repeated rows are trained on and scored each. Without
    documents to train on, every word is unseen. ``docs`` must be a stored table,
    whose rows come in the same order each time. Other columns are ignored.
    """
    spark = docs.sparkSession
    context = spark.sparkContext
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"), held_out(F.col(doc_id)).alias("held_out"))
    train = rows.where("NOT held_out")
    counts = materialize(train.select("text").mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    n_all, v_all, ones, twos = (int(x or 0) for x in counts.agg(
        F.sum("n"), F.count(F.lit(1)), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first())
    top = counts.orderBy(F.desc("n"), "word").limit(MENU).toArrow()
    words, n_top = top["word"].to_numpy().view(np.uint64), top["n"].to_numpy()
    order = np.argsort(words)
    shared = context.broadcast(Menu(words[order], n_all // PART_TOKENS + 17 | 1))
    discount = min(max(ones / max(ones + 2 * twos, 1), 0.1), 0.95)
    tables, state, needed = train_seating(train, shared, discount)

    # A text's words are also its contexts: each is followed by a word or the end, and the end of the text before stands for its beginning.
    base_total, total = math.log10(n_all + v_all + 1), math.log10(STRENGTH + state.total)
    new = math.log10(STRENGTH + discount * v_all) - total
    n_top = n_top[order]
    single = np.log10(_chance(state.served, state) * (STRENGTH + DISCOUNT * state.tables) / (STRENGTH + n_top))
    scores = context.broadcast((np.log10(n_top + 1) - base_total, single))
    parts = materialize(rows.withColumn("_at", F.monotonically_increasing_id()).mapInArrow(
        _score(shared, scores),
        rows.select("doc_id").schema.simpleString()[7:-1] + ",held_out:boolean,_at:long,n_tokens:long,_known:long,_base:double,_score:double,_rare:array<long>"), "scores")

    zero = F.lit(0).cast("double")
    known = materialize(counts.select("word", "n", zero.alias("tables"), zero.alias("served")).unionAll(
        tables.select("word", F.lit(0).cast("long"), "tables", "served")).groupBy("word").agg(*(F.sum(x).alias(x) for x in ("n", "tables", "served"))).join(
        F.broadcast(spark.createDataFrame(top.select(["word"]))), "word", "left_anti"), "rare-words")
    seen = F.col("n").isNotNull()
    sums = parts.select("_at", F.explode("_rare").alias("word")).join(known, "word", "left").select(
        "_at", seen.cast("long").alias("_known"), (F.log10(F.coalesce("n", F.lit(0)) + 1) - base_total).alias("_base"),
        F.when(seen, F.log10((F.col("served") - discount) * (STRENGTH + DISCOUNT * F.col("tables")) / (STRENGTH + F.col("n"))) - total).otherwise(new).alias("_score"))

    several = known.where("tables > 1 OR served > 1").select("word", "tables", "served")
    sent = several.withColumn("part", F.pmod("word", F.lit(shared.value.parts)).cast("int")).unionAll(
        several.join(needed, "word").where(F.pmod("word", F.lit(shared.value.parts)) != F.col("part")))
    pairs = rows.select("text", "held_out", F.monotonically_increasing_id().alias("_at")).mapInArrow(
        _send_tokens(shared), "part int, block long, keys binary, texts binary, pairs binary, pair_texts binary")
    gains = pairs.groupBy("part").cogroup(sent.groupBy("part")).applyInArrow(
        _gains(shared, context.broadcast(state)), "block long, texts binary, gains binary").groupBy("block").applyInArrow(_add_up, "_at long, _score double")
    rest = sums.unionAll(gains.select("_at", F.lit(0).cast("long"), zero, "_score")).groupBy("_at").agg(
        *(F.sum(x).alias(f"_more{x}") for x in ("_known", "_base", "_score")))
    more = {x: F.col(x) + F.coalesce(f"_more{x}", F.lit(0)) for x in ("_known", "_base", "_score")}
    return parts.drop("_rare").join(rest, "_at", "left").select(
        "doc_id", "held_out", "n_tokens", more["_known"].alias("n_known"), F.lit(n_all).cast("long").alias("train_tokens"),
        more["_base"].alias("base_score"), more["_score"].alias("score"))


def checksum(doc_id: int) -> int:
    """The fold of a document id, as ``held_out`` computes it."""
    return zlib.crc32(str(doc_id).encode()) % FOLDS
