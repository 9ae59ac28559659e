"""Phrases whose words occur together far more often than apart, found by dynamic itemset counting.

The documents are dealt into shards that are scanned one after the other, over and over. All
words are counted from the start. A phrase joins the count as soon as both phrases one
word shorter (without its last, and without its first word) have reached the threshold in the
shards seen so far, so phrases of different lengths are counted in the same scan. It leaves
after one full cycle, when every shard has counted it once. A phrase that reaches the threshold is
always counted in full, since its parts occur at least as often.

Phrases are counted by keys of 48 bits, in a table that is stored by key, so that adding up the shards
takes no shuffle. Which phrases have reached the threshold is sent to the tasks as a Bloom filter of
fixed size. A shard keeps the filter of its last scan: what that let through has been counted
there. The last cycle reads the texts of the phrases found and counts them by text, along with the longest
phrases that became active late. Those are missing from some shards' counts, so all shards count them by text. So
phrases that the filter lets through by mistake, or that share a key, change no result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from croplake.llm import words as W
from croplake.session import materialize, store_by_key

MIN_COUNT = 10
MAX_WORDS = 3
TOP = 2000
#: A phrase goes if a longer one has this share of its occurrences, in per cent.
COVERED_PERCENT = 50
SCALE = 1_000_000

SHARDS = 3
#: Bits of a filter: 8 MB, however many phrases it holds. A fuller one lets more rare phrases be counted.
FILTER_BITS = 1 << 26
CHUNK_BYTES = 1 << 22
COUNTED_AT_ONCE = 1 << 22
KEY_BITS = 48

_BREAK = np.isin(np.arange(256), [*b".,;:!?", *range(0x0A, 0x0E)])
_GAP = np.isin(np.arange(256), [0x20, 0x09])


class PhraseFilter:
    """Phrases that have reached the threshold, by key; may hold a few others."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits
        self._empty = not bits.any()

    def has(self, keys: np.ndarray) -> np.ndarray:
        found = np.zeros(len(keys), dtype=bool)
        if not self._empty:
            first, second = _places(_short(keys), len(self.bits) * 64)
            likely = np.flatnonzero(self._set(first))
            found[likely] = self._set(second[likely])
        return found

    def _set(self, place: np.ndarray) -> np.ndarray:
        return (self.bits[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def _short(keys: np.ndarray) -> np.ndarray:
    """The KEY_BITS by which phrases are counted in the table, of their 64."""
    return keys >> np.uint64(64 - KEY_BITS)


def _places(keys: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The two bits of a key in a filter of ``size`` bits, a power of two."""
    return keys & np.uint64(size - 1), keys >> np.uint64(KEY_BITS - size.bit_length() + 1)


def _runs(data: np.ndarray, offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Byte ranges of about ``size`` that end where a text or a piece of a text ends."""
    at = 0
    while at < len(data):
        to = min(at + size, len(data))
        if to < len(data):
            breaks = np.flatnonzero(_BREAK[data[at:to]])
            text = offsets[np.searchsorted(offsets, to, side="right") - 1]
            to = max(int(text), at + int(breaks[-1]) + 1 if len(breaks) else at)
            if to == at:
                # A piece longer than that stays whole.
                ahead = int(offsets[np.searchsorted(offsets, at, side="right")])
                breaks = np.flatnonzero(_BREAK[data[at:ahead]])
                to = at + int(breaks[0]) + 1 if len(breaks) else ahead
        yield at, to
        at = to


class Run(NamedTuple):
    """Words of some texts. grams: for phrases of 1, 2, ... words, (number of the first word, key) of each."""

    start: np.ndarray
    end: np.ndarray
    lang: np.ndarray
    letters: np.ndarray
    grams: list[tuple[np.ndarray, np.ndarray]]


def _read_run(data: np.ndarray, offsets: np.ndarray, text_lang: np.ndarray, lang_keys: np.ndarray, max_words: int) -> Run:
    """``offsets`` are where texts begin, ``text_lang`` their languages. letters: the bytes of all words."""
    data = W._LOWER[data]
    inside = ~(_BREAK | _GAP)[data]
    texts = np.zeros(len(data) + 1, dtype=bool)
    texts[offsets[(offsets >= 0) & (offsets <= len(data))]] = True
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | texts[1:-1]
    ends[:-1] &= ~inside[1:] | texts[1:-1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    pieces = texts[:-1]
    pieces[1:] |= _BREAK[data[:-1]]
    words = W.Words(start, end, np.cumsum(pieces)[start], W.range_hashes(data, start, end))
    lang = text_lang[np.searchsorted(offsets, start, side="right") - 1]
    grams = [(at, W.mix(key ^ lang_keys[lang[at]])) for at, key in (W.gram_hashes(words, n) for n in range(1, max_words + 1))]
    return Run(start, end, lang, data[inside], grams)


def _active(run: Run, known: Iterable[np.ndarray]) -> list[np.ndarray]:
    """For two words and more, which phrases have both parts known; ``known`` tells it of the phrases of each length."""
    out = []
    for (parts_at, _), (at, _), has in zip(run.grams, run.grams[1:], known):
        # The parts start at the phrase's first and second word.
        first = np.searchsorted(parts_at, at)
        out.append(has[first] & has[first + 1])
    return out


def _key_counts(runs: Iterator[Run], now: PhraseFilter, before: PhraseFilter, first_scan: bool) -> Iterator[pa.RecordBatch]:
    """(key, n) of the phrases that are active now and were not in the shard's last scan."""
    waiting: list[np.ndarray] = []

    def counted() -> pa.RecordBatch:
        keys, n = np.unique(_short(np.concatenate(waiting)), return_counts=True)
        waiting.clear()
        return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n.astype(np.int64))], ["key", "n"])

    for run in runs:
        fresh = [x & ~y for x, y in zip(*(_active(run, (known.has(key) for _, key in run.grams)) for known in (now, before)))]
        waiting += [run.grams[0][1][:None if first_scan else 0], *[key[x] for (_, key), x in zip(run.grams[1:], fresh)]]
        if sum(map(len, waiting)) > COUNTED_AT_ONCE:
            yield counted()
    if waiting:
        yield counted()


def _text_counts(run: Run, known: PhraseFilter, before: PhraseFilter, langs: pa.Array) -> Iterator[pa.RecordBatch]:
    """(lang, phrase, n) of the known phrases and of those not active by ``before``; without a phrase, the number of all words."""
    names = ["lang", "phrase", "n"]
    lang, n = np.unique(run.lang, return_counts=True)
    yield pa.RecordBatch.from_arrays([langs.take(pa.array(lang)), pa.nulls(len(n), pa.string()), pa.array(n)], names)
    # The words with one space after each: there, phrases are plain byte ranges.
    length = run.end - run.start
    end = np.cumsum(length + 1) - 1
    start = end - length
    spaced = np.full(len(run.letters) + len(length), 32, dtype=np.uint8)
    spaced[np.arange(len(run.letters)) + np.repeat(np.arange(len(length)), length)] = run.letters
    every = np.full(len(run.start), True)
    reached = [known.has(key) for _, key in run.grams]
    counts = zip(run.grams, reached, [every, *_active(run, reached)], [every, *_active(run, (before.has(key) for _, key in run.grams))])
    for words, ((at, key), often, now, counted) in enumerate(counts, 1):
        has = now & (often | ~counted)
        _, first, n = np.unique(key[has], return_index=True, return_counts=True)
        at = at[has][first]
        low, size = start[at], end[at + words - 1] - start[at]
        out = np.concatenate([[0], np.cumsum(size)])
        letters = spaced[np.arange(out[-1]) + np.repeat(low - out[:-1], size)]
        phrases = pa.Array.from_buffers(pa.string(), len(at), [None, pa.py_buffer(out.astype(np.int32)), pa.py_buffer(letters)])
        yield pa.RecordBatch.from_arrays([langs.take(pa.array(run.lang[at])), phrases, pa.array(n)], names)


def _read_runs(batch: pa.RecordBatch, max_words: int) -> Iterator[tuple[Run, pa.Array]]:
    """The texts of a batch (lang, text) in runs of bounded size, and its languages."""
    codes = batch.column("lang").dictionary_encode()
    lang = codes.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    for names in W.text_chunks(codes.dictionary, 1 << 62):
        lang_keys = W.range_hashes(names.data, names.offsets[:-1], names.offsets[1:])
    for texts in W.text_chunks(batch.column("text"), CHUNK_BYTES):
        for low, high in _runs(texts.data, texts.offsets, CHUNK_BYTES):
            yield _read_run(texts.data[low:high], texts.offsets - low, lang[texts.first:], lang_keys, max_words), codes.dictionary


def _newly_reached(counts: DataFrame, first_step: int, few: bool, min_count: int, size: int) -> np.ndarray:
    """Filter bits of the keys that reach the threshold in ``first_step`` or later; ``counts`` has key, n and step.

    few: only a small part of all keys was counted since, so the others are left out before they are added up.
    """
    if few:
        counts = counts.join(counts.where(F.col("step") >= first_step).select("key").hint("shuffle_hash"), "key", "left_semi")
    keys = counts.groupBy("key").agg(F.sum("n").alias("n"), F.sum(F.when(F.col("step") >= first_step, F.col("n")).otherwise(0)).alias("new")).where(
        (F.col("n") >= min_count) & (F.col("n") - F.col("new") < min_count))
    places = F.array(F.col("key").bitwiseAND(F.lit(size - 1)), F.shiftright("key", KEY_BITS - size.bit_length() + 1))
    cells = keys.select(F.explode(places).alias("place")).groupBy(F.shiftright("place", 6).alias("cell")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(place & 63 AS int))")).alias("bits")).toArrow()
    bits = np.zeros(size // 64, dtype=np.uint64)
    bits[cells["cell"].to_numpy()] = cells["bits"].to_numpy().view(np.uint64)
    return bits


def _shard(docs: DataFrame, shard: int, shards: int) -> DataFrame:
    return docs.where(F.pmod(F.xxhash64("text"), F.lit(shards)) == shard)


def frequent_phrases(docs: DataFrame, min_count: int, max_words: int, shards: int, filter_bits: int) -> tuple[Broadcast, Broadcast]:
    """The filter of phrases found ``min_count`` times or more in a language, and the earliest of the shards' last scans.

    ``docs`` has lang and text. Phrases of ``max_words`` that the second does not make active are missing from the counts of a
    shard at least, so the first may lack them: they are still to be counted in every shard.
    """
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def counter(now: Broadcast, before: Broadcast, first_scan: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            runs = (part for batch in batches for part, _ in _read_runs(batch, max_words))
            return _key_counts(runs, now.value, before.value, first_scan)
        return run

    now = spark.sparkContext.broadcast(PhraseFilter(np.zeros(filter_bits // 64, dtype=np.uint64)))
    last, table = [now] * shards, None
    # Words are complete after one cycle, phrases of n words after n cycles at most.
    for step in range(max(1, max_words - 1) * shards):
        shard = step % shards
        if step < shards or last[shard] is not now:
            rows = _shard(docs, shard, shards).mapInArrow(counter(now, last[shard], step < shards), "key long, n long")
            table = store_by_key(rows.withColumn("step", F.lit(step)), "key", buckets, "phrase-keys", table)
            last[shard] = now
            bits = _newly_reached(spark.table(table), step, step > shards, min_count, filter_bits)
            if bits.any():
                now = spark.sparkContext.broadcast(PhraseFilter(now.value.bits | bits))
    spark.sql(f"DROP TABLE {table}")
    return now, last[0]  # filters only grow, and the first shard was scanned first


def count_phrases(docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS,
                  shards: int = SHARDS, filter_bits: int = FILTER_BITS) -> DataFrame:
    """(lang, phrase, n, words) of all phrases found ``min_count`` times or more in a language.

    ``docs`` has lang and text. Rows without a phrase have the number of all words in a language.
    """
    known, before = frequent_phrases(docs, min_count, max_words, shards, filter_bits)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, langs in _read_runs(batch, max_words):
                yield from _text_counts(part, known.value, before.value, langs)

    found = docs.select("lang", "text").mapInArrow(read, "lang string, phrase string, n long")
    return found.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(
        F.col("phrase").isNull() | (F.col("n") >= min_count)).withColumn("words", F.size(F.split("phrase", " ")))


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", min_count: int = MIN_COUNT,
                 max_words: int = MAX_WORDS, top: int = TOP, shards: int = SHARDS, filter_bits: int = FILTER_BITS) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    A-Z are lower-cased; phrases don't cross ``.,;:!?`` or a line's end. a: occurrences of the phrase, overlapping
    ones included; n: words in the language. A phrase is cut into two parts where that gives the
    lowest score, a * a / (l * r) in millionths, rounded down; l and r are the occurrences of its parts. A phrase inside
    a longer one that has half its occurrences or more is left out. Ties go to the more
    frequent phrase, then by the bytes of the phrase. Null texts count as empty, a null language as
    ``und``; repeated rows count each time. An empty table gives no rows.
    """
    counts = materialize(count_phrases(docs.select(
        F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).alias("text")), min_count, max_words, shards, filter_bits), "phrases")
    total = counts.where("phrase IS NULL").select("lang", "n")
    often = counts.where("phrase IS NOT NULL")
    candidates = often.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"), F.split("phrase", " ").alias("w"))

    inner = F.expr("flatten(transform(sequence(2, words - 1), k -> transform(sequence(1, words - k + 1), i -> array_join(slice(w, i, k), ' '))))")
    covered = candidates.where("words > 2").select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    free = candidates.join(covered, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < COVERED_PERCENT * F.col("a")))

    cuts = free.select("lang", "phrase", "words", "a", "w", F.explode(F.expr("sequence(1, words - 1)")).alias("k")).select(
        "lang", "phrase", "a", "k", F.expr("array_join(slice(w, 1, k), ' ')").alias("left"), F.expr("array_join(slice(w, k + 1, words), ' ')").alias("right"))
    scored = (cuts.join(often.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
              .join(often.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
              .withColumn("score", F.expr(SCORE)))
    best = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = best.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(total, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


#: a * a / (l * r) in millionths, rounded down. Products pass 64 bits, so they are decimals of up to 38 digits.
SCORE = f"({SCALE} * cast(a AS decimal(20, 0)) * cast(a AS decimal(20, 0))) div (cast(l AS decimal(20, 0)) * cast(r AS decimal(20, 0)))"
