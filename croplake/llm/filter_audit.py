"""What each of several text filters removes, alone, together and in every order.

Each document is reduced to the set of filters that it fails. So the number of documents
that a coalition of filters removes is known for all 32 coalitions of five filters, and
every figure follows from these: a step removes what the filters up to it remove
together, less what those before it do. The fair share of a filter, its Shapley value, is the
solution of a least-squares problem: shares whose sums come closest to what the
coalitions remove, weighted by coalition size, while all shares add up to what all filters
remove. Its normal equations are solved once in exact fractions.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import permutations
from math import comb, factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from croplake.session import materialize

FILTERS = "ABCDE"
ALL = (1 << len(FILTERS)) - 1

MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_UPPER_PERCENT = 3
SYMBOLS = "[#$%&*|]"


def text_failures(text: Column) -> Column:
    """Bits of the filters A to D that the text fails.

    A: under 200 words. B: under 50 different words in 100. C: over 3 of A-Z in 100 characters.
    D: a symbol of ``#$%&*|``. Words are split at ASCII white space; upper and lower case differ.
    """
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    counted = F.struct(F.size(words).alias("n"), F.size(F.array_distinct(words)).alias("distinct"))
    upper = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    return F.element_at(F.transform(F.array(counted), lambda w: (
        F.when(w["n"] < MIN_WORDS, 1).otherwise(0)
        + F.when(100 * w["distinct"].cast("long") < MIN_DISTINCT_PERCENT * w["n"].cast("long"), 2).otherwise(0))), 1) + (
        F.when(100 * upper.cast("long") > MAX_UPPER_PERCENT * F.length(text).cast("long"), 4).otherwise(0)
        + F.when(F.regexp_like(text, F.lit(SYMBOLS)), 8).otherwise(0))


def shapley_weights(n: int) -> list[list[Fraction]]:
    """For each of n players the weight of every coalition's worth (by bit set) in its Shapley value.

    Minimises the sum over coalitions S, neither empty nor full, of k(S) * (worth(S) - sum of the
    shares in S)^2 with k(S) = (n - 1) / (C(n, |S|) * |S| * (n - |S|)), while all shares add up to worth(full).
    The equations, one per player and one for the sum, are solved for each coalition's worth at once.
    """
    if n == 1:
        return [[Fraction(0), Fraction(1)]]
    full = (1 << n) - 1
    kernel = {s: Fraction(n - 1, comb(n, s.bit_count()) * s.bit_count() * (n - s.bit_count())) for s in range(1, full)}
    rows = []
    for i in range(n):
        shares = [sum(k for s, k in kernel.items() if s >> i & s >> j & 1) for j in range(n)]
        rows.append([*shares, Fraction(1), *[kernel.get(s, Fraction(0)) * (s >> i & 1) for s in range(full + 1)]])
    rows.append([*[Fraction(1)] * n, Fraction(0), *[Fraction(int(s == full)) for s in range(full + 1)]])
    for i in range(n + 1):
        pivot = next(r for r in range(i, n + 1) if rows[r][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for r in range(n + 1):
            if r != i and rows[r][i]:
                rows[r] = [x - rows[r][i] * y for x, y in zip(rows[r], rows[i])]
    return [row[n + 1:] for row in rows[:n]]


def failures(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", part: str = "lang") -> DataFrame:
    """(doc_id, part, failed) per row: ``failed`` has a bit for each filter that the document fails.

    E is failed by a text that a smaller doc_id has as well, anywhere in the table. A null text
    counts as empty and a null part as an empty string. Rows without a doc_id have no place in
    the order: they neither fail E nor make others fail it. Repeated rows are one
    document more each, and fail E no more than the first of them.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = materialize(docs.select(
        F.col(doc_id).alias("doc_id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        text_failures(body).alias("_failed"), F.unhex(F.sha2(body, 256)).alias("_text")), "filter-failures")
    firsts = rows.groupBy("_text").agg(F.min("doc_id").alias("doc_id")).withColumn("_first", F.lit(True))
    copy = F.col("doc_id").isNotNull() & F.col("_first").isNull()
    return rows.join(firsts, ["_text", "doc_id"], "left").select(
        "doc_id", "part", (F.col("_failed") + F.when(copy, 16).otherwise(0)).alias("failed"))


def coalition_removals(failed: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, worth): ``worth`` maps each of the 32 coalitions to what its filters remove together.

    n: documents; good, toxic: those labelled so (by any of their labels). Coalition 0 has the
    documents of the part in ``n``, removed or not.
    """
    known = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("long")).alias("good"),
                                         F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    sets = failed.join(known, "doc_id", "left").groupBy("part", "failed").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.coalesce("good", F.lit(0))).alias("good"), F.sum(F.coalesce("toxic", F.lit(0))).alias("toxic"))
    hit = F.filter(F.sequence(F.lit(0), F.lit(ALL)), lambda s: (s == 0) | (s.bitwiseAND(F.col("failed")) != 0))
    removed = sets.withColumn("coalition", F.explode(hit)).groupBy("part", "coalition").agg(
        *[F.sum(c).alias(c) for c in ("n", "good", "toxic")])
    return removed.groupBy("part").agg(F.map_from_entries(F.collect_list(F.struct(
        "coalition", F.struct("n", "good", "toxic")))).alias("worth"))


def audit(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", part: str = "lang") -> DataFrame:
    """One row per part, order of the five filters (such as CABED) and step in that order.

    kept: documents left after the step; removed: those it takes out; redundant: those failing its
    filter that earlier steps took; unique_fails: those failing no other filter; good_lost,
    toxic_lost: removed ones with that label; shapley: what the filter removes, summed over all
    120 orders. ``labels`` has doc_id, quality and toxic. An empty table has no rows. See
    :func:`failures` for nulls and repeated rows.
    """
    worth = coalition_removals(failures(docs, doc_id, text, part), labels)
    steps = []
    for order in permutations(range(len(FILTERS))):
        before = 0
        for step, i in enumerate(order, 1):
            steps.append(("".join(FILTERS[j] for j in order), step, i, before, before | 1 << i))
            before |= 1 << i
    steps = docs.sparkSession.createDataFrame(steps, "filter_order string, step int, _filter int, _before int, _after int")

    def removes(coalition: Column, what: str = "n") -> Column:
        return F.when(coalition == 0, F.lit(0)).otherwise(F.coalesce(F.try_element_at("worth", coalition)[what], F.lit(0))).cast("long")

    orders = factorial(len(FILTERS))
    shares = F.array(*[
        sum((removes(F.lit(s)) * F.lit(int(w * orders)) for s, w in enumerate(weights) if w), F.lit(0).cast("long"))
        for weights in shapley_weights(len(FILTERS))])
    alone = F.expr("shiftleft(1, _filter)")

    def gain(what: str) -> Column:
        return removes(F.col("_after"), what) - removes(F.col("_before"), what)

    return worth.withColumn("_shares", shares).join(F.broadcast(steps)).select(
        "part", "filter_order", "step", (F.col("worth")[F.lit(0)]["n"] - removes(F.col("_after"))).alias("kept"),
        gain("n").alias("removed"), (removes(alone) - gain("n")).alias("redundant"),
        (removes(F.lit(ALL)) - removes(F.lit(ALL) - alone)).alias("unique_fails"),
        gain("good").alias("good_lost"), gain("toxic").alias("toxic_lost"), F.get("_shares", F.col("_filter")).alias("shapley"))
