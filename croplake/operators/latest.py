"""Newest row per key and last-n rows per key.

``latest_per_key`` is a ``max(struct(order..., values...))`` aggregate: it
combines map-side, so a key holding a third of the table still ships one
candidate per map task. ``last_n_per_key`` is a ``row_number() <= n`` filter,
which Spark plans with a partial window group limit before the shuffle, so
at most n rows per key and map task are exchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: Sequence[str] | str, order: Sequence[str],
                   values: Sequence[str], prefix: str = "") -> DataFrame:
    """One row per key: the values of the row with the greatest ``order``
    tuple (later fields break ties)."""
    keys = [key] if isinstance(key, str) else list(key)
    packed = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in values]))
    out = df.groupBy(*keys).agg(packed.alias("_latest"))
    return out.select(*keys, *[F.col(f"_latest.{c}").alias(prefix + c)
                               for c in list(order) + [v for v in values if v not in order]])


def last_n_per_key(df: DataFrame, key: str, order: Sequence[Column], n: int,
                   rank_col: str = "_rn") -> DataFrame:
    """Rows with rank 1..n per key under ``order`` (rank kept in ``rank_col``)."""
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)
