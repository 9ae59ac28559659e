"""Benchmark passages in documents, found by winnowing.

Words are runs of letters and digits (every character beyond ASCII counts as
one), with A-Z lower-cased. A benchmark item is cut into windows of ten words;
an item of fewer words is one window. Of every five neighbouring six-word hashes
the smallest is a fingerprint, in items and documents alike, so any ten words in
common share a fingerprint at the same place. Matches are then extended: the
windows around them are compared word for word. Windows shorter than ten words
have no such guarantee and are looked up by all runs of their length; only lengths
that occur in the benchmark are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from croplake.session import materialize

WINDOW = 10
GRAM = 6
SPAN = WINDOW - GRAM + 1


def _runs(is_word: Callable[[str], bool]) -> str:
    """A pattern for runs of characters that aren't one of the other ASCII characters."""
    return "[^" + "".join(f"\\x{i:02X}" for i in range(128) if not is_word(chr(i))) + "]++"


WORD = _runs(str.isalnum)
UPPER_WORD = _runs(lambda c: c.isdigit() or c.isupper())
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def text_words(text: str) -> Column:
    return F.regexp_extract_all(F.translate(text, _UPPER, _UPPER.lower()), F.lit(WORD), F.lit(0))


def _search_words(text: str) -> Column:
    """The same words in upper case. Words that are equal stay so, and this is faster to make;
    what is found by them is compared again."""
    return F.regexp_extract_all(F.upper(text), F.lit(UPPER_WORD), F.lit(0))


def _hashes(words: Column, length: int) -> Column:
    """A hash of every run of ``length`` words."""
    n = F.size(words) - length + 1
    return F.when(n > 0, F.transform(F.sequence(F.lit(1), F.greatest(n, F.lit(1))), lambda i: F.xxhash64(
        F.slice(words, i, F.lit(length))))).otherwise(F.array().cast("array<bigint>"))


def fingerprints(words: Column) -> Column:
    """For every window of WINDOW words the smallest hash inside it."""
    return let(_hashes(words, GRAM), lambda g: F.when(F.size(g) >= SPAN, F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(g) - SPAN + 1, F.lit(1))), lambda i: F.array_min(F.slice(g, i, F.lit(SPAN))))
    ).otherwise(F.array().cast("array<bigint>")))


def _window_hashes(words: Column, length: int) -> Column:
    return fingerprints(words) if length == WINDOW else _hashes(words, length)


def _window_places(words: Column, length: int) -> Column:
    return F.transform(_window_hashes(words, length), lambda h, i: F.struct(
        F.lit(length).alias("len"), h.alias("h"), (i + 1).alias("start")))


def benchmark_windows(benchmark: DataFrame, item_id: str, text: str) -> DataFrame:
    """(len, window, items): each distinct window with the sorted ids of its items."""
    words = benchmark.select(F.col(item_id).cast("string").alias("item"), text_words(text).alias("w")).where(F.size("w") > 0)
    starts = F.explode(F.sequence(F.lit(1), F.greatest(F.size("w") - WINDOW + 1, F.lit(1))))
    return words.select("item", "w", starts.alias("i")).select(
        "item", F.slice("w", F.col("i"), F.lit(WINDOW)).alias("window")).groupBy("window").agg(
        F.array_sort(F.collect_set("item")).alias("items")).withColumn("len", F.size("window"))


def _covered(spans: Column) -> Column:
    """Words under sorted (start, end) spans that may overlap."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end"))
    return F.aggregate(spans, start, lambda a, s: F.struct(
        (a["n"] + F.greatest(s["end"] - F.greatest(s["start"], a["end"]), F.lit(0))).alias("n"),
        F.greatest(a["end"], s["end"]).alias("end")), lambda a: a["n"])


def passage_hits(docs: DataFrame, benchmark: DataFrame, text: str = "text",
                 item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """(digest, n_hit, items) of each distinct text with a benchmark window; digest is its MD5."""
    windows = materialize(benchmark_windows(benchmark, item_id, item_text), "benchmark-windows")
    lengths = sorted(r.len for r in windows.select("len").distinct().collect()) or [WINDOW]

    upper = F.transform("window", lambda w: F.upper(w))
    marks = materialize(windows.select(F.coalesce(*[
        F.when(F.col("len") == n, _window_hashes(upper, n)[0]) for n in lengths]).alias("h")).distinct(), "benchmark-marks")

    texts = docs.select(F.md5(text).alias("digest"), F.col(text).alias("text")).where("text IS NOT NULL")
    found = let(_search_words("text"), lambda w: F.array_distinct(F.flatten(F.array(*[_window_hashes(w, n) for n in lengths]))))
    digests = materialize(texts.select("digest", F.explode(found).alias("h")).join(
        marks, "h", "left_semi").select("digest").distinct(), "benchmark-candidates")

    hit = materialize(texts.join(digests, "digest", "left_semi").groupBy("digest").agg(F.first("text").alias("text")), "candidate-texts")
    places = let(_search_words("text"), lambda w: F.flatten(F.array(*[_window_places(w, n) for n in lengths])))
    seeds = hit.select("digest", F.explode(places).alias("x")).select("digest", "x.*").join(marks, "h", "left_semi")
    starts = seeds.groupBy("digest").agg(
        F.collect_set(F.struct("start", "len")).alias("starts"))
    checked = hit.join(starts, "digest").select("digest", F.explode(let(text_words("text"), lambda w: F.transform(
        "starts", lambda s: F.struct(s["start"].alias("start"), F.slice(w, s["start"], s["len"]).alias("window"))))).alias("x"))
    return checked.select("digest", "x.*").join(windows, "window").groupBy("digest").agg(
        F.array_sort(F.collect_set(F.struct("start", (F.col("start") + F.col("len")).alias("end")))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    ).select("digest", _covered(F.col("spans")).alias("n_hit"), "items")


def contamination(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words, n_hit, items (sorted ids), contaminated.

    n_hit counts the document's words inside any benchmark window. Null and empty
    texts have no words, on either side. Repeated rows give repeated results. An
    item without an id still marks words but is not listed. An empty benchmark marks
    nothing. Other columns are ignored.
    """
    hits = materialize(passage_hits(docs, benchmark, text, item_id, item_text), "benchmark-hits")
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("n_words"),
                       F.md5(text).alias("digest"))
    return rows.join(hits, "digest", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"), F.col("n_hit").isNotNull().alias("contaminated"))


def clean_documents(docs: DataFrame, benchmark: DataFrame, text: str = "text",
                    item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The rows of ``docs`` without any benchmark window, with all their columns."""
    hits = materialize(passage_hits(docs, benchmark, text, item_id, item_text).select("digest"), "benchmark-hits")
    rows = docs.select(F.struct("*").alias("_row"), F.md5(text).alias("digest"))
    return rows.join(hits, "digest", "left_anti").select("_row.*")
