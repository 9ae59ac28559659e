"""Connected components of a link table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from croplake.session import materialize


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(20,0)"))).first())


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, root) for every node that has a link to another; root is the component's smallest node.

    Each step hangs neighbours onto the smallest node seen near them. A node's
    links are only aggregated (minimum, combined before the shuffle) and joined,
    never gathered, and the table never grows beyond the number of links. The
    table is written after each step, which also cuts the lineage. Rows with a
    null end or equal ends say nothing about links and are left out.
    """
    links = links.select(
        F.greatest(left, right).alias("node"), F.least(left, right).alias("root"), F.col(left).alias("_l"), F.col(right).alias("_r"),
    ).where("_l <> _r").select("node", "root").distinct()
    links = materialize(links, "links")
    before = _state(links)
    while before[0]:
        both = links.union(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("_m")).select(
            F.col("node").alias("_n"), F.least("_m", "node").alias("_m"))
        large = both.join(least, F.col("node") == F.col("_n")).where("root > node").select(
            F.col("root").alias("node"), F.col("_m").alias("root")).distinct()
        least = large.groupBy("node").agg(F.min("root").alias("_m")).withColumnRenamed("node", "_n")
        small = large.join(least, F.col("node") == F.col("_n")).select(
            F.explode(F.array(F.struct(F.col("root").alias("node"), F.col("_m").alias("root")),
                              F.struct("node", F.col("_m").alias("root")))).alias("_x"),
        ).select("_x.*").where("node <> root").distinct()
        links = materialize(small, "links")
        after = _state(links)
        if after == before:
            break
        before = after
    return links
