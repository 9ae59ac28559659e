"""Quality rules whose cutoffs are chosen under a proven limit on false rejections.

Texts are counted (words, symbols, repeated lines and word windows). A document
fails the base rule if it is short or mostly repetition. Beyond that, each rule
has a score and rejects documents above a cutoff. Cutoffs are learned per stratum
(such as a language) from labelled documents: all rules are tightened together, step by
step, in an order set by other documents than those that test it. A step is accepted while
an exact binomial test shows that all rules together reject less than the allowed share of
good documents; the first failure ends the walk, so no further correction is needed along
it. Over strata the error level is divided (Bonferroni). A stratum with few labels (under
about 200 good ones with four strata) keeps its documents.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from croplake.llm import words as W
from croplake.session import materialize

MIN_WORDS = 50
SYMBOLS = b"#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_exclaim")

#: Each rule's score, from the counts; higher is worse.
SCORES = {
    "symbols_per_word": "n_symbols / n_words",
    "repeated_words": "n_repeat_words / n_words",
    "repeated_lines": "n_dup_lines / n_words",
    "upper_case": "n_upper / word_chars",
    "exclamations_per_word": "n_exclaim / n_words",
    "word_length": "word_chars / n_words / 100",
}
#: Cutoffs tried for every score, in ascending order.
CUTOFFS = tuple(round(0.002 * 1.25 ** i, 5) for i in range(29))

FALSE_REJECTION = 0.03
ERROR_LEVEL = 0.05


def _repeats(key: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two flags per item: equal to another item of its text, and equal to an earlier one."""
    key = W.mix(key ^ W.mix(text.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    twice, later = np.zeros((2, len(key)), dtype=bool)
    later[order[1:]] = same
    twice[order[1:]] = same
    twice[order[:-1]] |= same
    return twice, later


def count_texts(texts: W.Texts) -> np.ndarray:
    """COUNTS of each text, one row per count."""
    data, offsets, n = texts.data, texts.offsets, len(texts.offsets) - 1

    def per_text(flags: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return sums[offsets[1:]] - sums[offsets[:-1]]

    words = W.split_words(texts)
    inside = ~W._SPACE[data]
    at, grams = W.gram_hashes(words, 3)
    twice, _ = _repeats(grams, words.text[at])
    repeated = np.zeros(len(words.text), dtype=bool)
    for i in range(3):
        repeated[at[twice] + i] = True

    breaks = np.flatnonzero(data == 10)
    start, end = np.sort(np.append(offsets[:-1], breaks + 1)), np.sort(np.append(offsets[1:], breaks))
    filled = np.concatenate([[0], np.cumsum(inside)])
    full = filled[end] > filled[start]
    start, end = start[full], end[full]
    line_text = np.searchsorted(offsets, start, side="right") - 1
    _, again = _repeats(W.range_hashes(data, start, end), line_text)
    return np.stack([
        np.bincount(words.text, minlength=n), per_text(inside & (data & 0xC0 != 0x80)),
        per_text(np.isin(data, np.frombuffer(SYMBOLS, np.uint8))), np.bincount(line_text[again], minlength=n),
        np.bincount(words.text[repeated], minlength=n), per_text((data >= 65) & (data <= 90)), per_text(data == 33)])


@F.arrow_udf(returnType=StructType([StructField(c, LongType()) for c in COUNTS]))
def text_counts(texts: pa.Array) -> pa.Array:
    """COUNTS of each text. A null text counts as empty."""
    parts = [count_texts(x) for x in W.text_chunks(texts)] or [np.zeros((len(COUNTS), 0), np.int64)]
    return pa.StructArray.from_arrays(list(map(pa.array, np.concatenate(parts, axis=1).astype(np.int64))), list(COUNTS))


# Spark would otherwise count the texts once for a filter and again for the result.
text_counts = text_counts.asNondeterministic()


def with_counts(docs: DataFrame, text: str) -> DataFrame:
    """The columns of ``docs`` but ``text``, and COUNTS. Only the texts leave the JVM."""
    keep = [c for c in docs.columns if c != text]
    return docs.select(*keep, text_counts(text).alias("_counts")).select(*keep, "_counts.*")


def base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def surely_below(k: int, n: int, share: float, level: float) -> bool:
    """Whether k hits in n trials show, at error ``level``, a hit probability below ``share``.

    Exact: the chance of k or fewer hits at that share is at most the level.
    """
    if k >= n * share:
        return False
    term = math.exp(math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
                    + k * math.log(share) + (n - k) * math.log1p(-share))
    total, i = 0.0, k
    while i >= 0 and term > total * 1e-17:
        total += term
        term *= i / (n - i + 1) * (1 - share) / share
        i -= 1
    return total <= level


def cutoff_steps(bad: np.ndarray, n_bad: np.ndarray, good: np.ndarray, n_good: np.ndarray) -> list[tuple[int, int]]:
    """(rule, cutoff) in the order in which to tighten the rules, as indexes.

    ``bad`` and ``good`` have the levels of documents, a column per rule; a cutoff rejects
    the levels above its index. First come the steps that reject most further bad documents for
    each good one, then those that reject fewest good ones; of equal steps the loosest.
    """
    size, rules = len(CUTOFFS), bad.shape[1]
    now, steps = np.full(rules, size), []

    def further(levels: np.ndarray, n: np.ndarray) -> np.ndarray:
        left = (levels <= now).all(axis=1)
        counts = [np.bincount(levels[left, r], n[left], size + 1)[::-1].cumsum()[::-1][1:] for r in range(rules)]
        return np.array(counts)

    while now.any():
        more_bad, more_good = further(bad, n_bad), further(good, n_good)
        open_ = np.arange(size) < now[:, None]
        gain = np.where(open_, more_bad / (1 + more_good), -1)
        if gain.max() <= 0:
            next_ = np.arange(size) == now[:, None] - 1
            gain = np.where(next_, -more_good, -np.inf)
        rule, cutoff = max(np.argwhere(gain == gain.max()).tolist(), key=lambda x: x[1])
        now[rule] = cutoff
        steps.append((rule, cutoff))
    return steps


def learn_cutoffs(counts: DataFrame, labels: DataFrame, stratum: str = "stratum",
                  false_rejection: float = FALSE_REJECTION, error_level: float = ERROR_LEVEL) -> DataFrame:
    """(stratum, rule, cutoff, n_good, n_rejected): the strictest proven cutoffs per stratum.

    ``counts`` has doc_id, the stratum and COUNTS; ``labels`` has doc_id and
    quality (1: good). A document with several labels is good if all say so. Only
    documents that pass the base rule count. In each stratum all rules
    together reject less than ``false_rejection`` of the good ones, in all strata at once,
    except with probability ``error_level``. Rules without a proven cutoff are left out.
    n_good, n_rejected: good documents of the stratum's test, and those that all its rules reject.
    """
    # Bad documents and a quarter of the good ones set the order of the steps; the other good ones test them.
    part = F.when(F.col("_q") != 1, 0).when(F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0, 1).otherwise(2)
    known = labels.groupBy("doc_id").agg(F.min("quality").alias("_q")).where("_q IS NOT NULL").select("doc_id", part.alias("part"))
    grid = ", ".join(f"{c}D" for c in CUTOFFS)
    levels = [F.expr(f"size(filter(array({grid}), c -> {score} > c))").alias(rule) for rule, score in SCORES.items()]
    seen = materialize(
        counts.where(~base_failed()).join(known, "doc_id").select(F.col(stratum).alias("stratum"), "part", *levels)
        .groupBy("stratum", "part", *SCORES).agg(F.count(F.lit(1)).alias("n")), "rule-levels")
    level = error_level / max(1, seen.where("part > 0").select("stratum").distinct().count())

    def choose(group: pd.DataFrame) -> pd.DataFrame:
        parts = [group[group["part"] == i] for i in range(3)]
        (bad, n_bad), (pilot, n_pilot), (good, n_good) = ((p[list(SCORES)].to_numpy(np.int64), p["n"].to_numpy(np.int64)) for p in parts)
        total, rejected = int(n_good.sum()), 0
        now = np.full(len(SCORES), len(CUTOFFS))
        if surely_below(0, total, false_rejection, level):
            for rule, cutoff in cutoff_steps(bad, n_bad, pilot, n_pilot):
                tried = now.copy()
                tried[rule] = cutoff
                more = int(n_good[(good > tried).any(axis=1)].sum())
                if not surely_below(more, total, false_rejection, level):
                    break
                now, rejected = tried, more
        rows = [(group["stratum"].iloc[0], rule, CUTOFFS[i], total, rejected) for rule, i in zip(SCORES, now) if i < len(CUTOFFS)]
        return pd.DataFrame(rows, columns=["stratum", "rule", "cutoff", "n_good", "n_rejected"])

    return materialize(seen.groupBy("stratum").applyInPandas(
        choose, "stratum string, rule string, cutoff double, n_good long, n_rejected long"), "cutoffs")


def with_verdicts(counts: DataFrame, cutoffs: DataFrame, stratum: str = "stratum") -> DataFrame:
    """``counts`` with base_failed, kept and rejected_by (the learned rules that reject)."""
    table = cutoffs.groupBy(F.col("stratum").alias("_s")).agg(
        F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("_cutoffs"))
    over = F.array_compact(F.array(*[
        F.when(F.expr(score) > F.try_element_at("_cutoffs", F.lit(rule)), F.lit(rule)) for rule, score in SCORES.items()]))
    return (counts.join(table, F.col(stratum).eqNullSafe(F.col("_s")), "left")
            .withColumn("base_failed", base_failed())
            .withColumn("rejected_by", F.when(F.col("base_failed"), F.array().cast("array<string>")).otherwise(over))
            .withColumn("kept", ~F.col("base_failed") & (F.size("rejected_by") == 0)).drop("_s", "_cutoffs"))


def rate_documents(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", stratum: str = "lang") -> DataFrame:
    """Counts and verdict of every row of ``docs``, without its text.

    Null and empty texts have no words and fail the base rule. Rows without a doc_id
    are rated, not learned from; a null stratum is a stratum of its own. Repeated
    rows give repeated results. Other columns are ignored.
    """
    counts = materialize(with_counts(docs.select(
        F.col(doc_id).alias("doc_id"), F.col(stratum).cast("string").alias("stratum"), F.col(text).alias("text")), "text"), "counts")
    return with_verdicts(counts, learn_cutoffs(counts, labels))


def good_documents(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", stratum: str = "lang") -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all their columns.

    Null and empty texts go; repeated rows stay or go together. An empty table gives an empty table.
    """
    parts = [F.col(doc_id).alias("doc_id"), F.col(stratum).cast("string").alias("stratum"), F.col(text).alias("text")]
    cutoffs = learn_cutoffs(with_counts(docs.select(*parts), "text"), labels)
    rows = docs.select(F.struct("*").alias("_row"), F.col(stratum).cast("string").alias("stratum"), text_counts(text).alias("_counts"))
    return with_verdicts(rows.select("_row", "stratum", "_counts.*"), cutoffs).where("kept").select("_row.*")
