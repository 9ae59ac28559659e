"""The documents most similar to each query, without scoring all that share a term with it.

A document's score is the sum of query weight x document weight over the terms that both
have, so a term can add no more than its query weight times its greatest weight in any
document. Each term's heaviest documents give a score that the k-th best document of a
query surely reaches. The query's most common terms, as far as all their bounds together stay
below that score, can't bring a document into the result alone: only documents with one
of the other terms are scored. So a term found in nearly every document costs
nothing, however many queries have it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from croplake.operators.latest import last_n_per_key

#: Scores this close to the k-th best are still compared in full (ties, and scores rounded to 4 places).
SLACK = 1e-4


def candidate_pairs(index: DataFrame, queries: DataFrame, top_k: int) -> DataFrame:
    """(query, doc) of all documents that can be among the ``top_k`` of a query, and some others.

    ``index``: doc, term, weight; ``queries``: query, term, qw; no weight is negative, and no
    pair is repeated in either.
    """
    postings = index.join(queries.select("term").distinct(), "term", "left_semi")
    heaviest = last_n_per_key(postings, "term", [F.desc("weight"), F.asc("doc")], top_k, "_place")
    partial = queries.join(heaviest, "term").groupBy("query", "doc").agg(F.sum(F.col("qw") * F.col("weight")).alias("score"))
    reached = last_n_per_key(partial, "query", [F.desc("score")], top_k, "_place").where(
        F.col("_place") == top_k).select("query", F.col("score").alias("reached"))
    terms = postings.groupBy("term").agg(F.max("weight").alias("most"), F.count(F.lit(1)).alias("docs"))
    common_first = Window.partitionBy("query").orderBy(F.desc("docs"), "term").rowsBetween(Window.unboundedPreceding, 0)
    needed = (queries.join(terms, "term").withColumn("bound", F.sum(F.col("qw") * F.col("most")).over(common_first))
              .join(reached, "query", "left").where(F.col("bound") >= F.coalesce("reached", F.lit(0.0)) - SLACK))
    return needed.select("query", "term").join(postings.select("doc", "term"), "term").select("query", "doc").distinct()


def best_matches(index: DataFrame, queries: DataFrame, top_k: int) -> DataFrame:
    """(query, doc, score): exact scores of all documents that can be among the ``top_k`` of a query.

    Documents without a common term have no row.
    """
    pairs = candidate_pairs(index, queries, top_k)
    return pairs.join(queries, "query").join(index, ["doc", "term"]).groupBy("query", "doc").agg(
        F.sum(F.col("qw") * F.col("weight")).alias("score"))
