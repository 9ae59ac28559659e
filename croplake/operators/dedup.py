"""Keep one row per key with a deterministic survivor.

The survivor of a key is the first row when the rows sharing it are ordered by
the given columns ascending, NULLs first. It is found with
``groupBy(key).agg(min(struct(...)))`` over the rows of repeated keys only: a
partial (map-side) aggregate runs before the shuffle, so a key repeated
millions of times ships one candidate per map task instead of all its rows,
and no group is ever collected in one task.
Row identity columns at the end of the struct break ties between identical
copies, so exactly one physical row survives. The same aggregate counts the
copies per key, which gives the data-quality counts without another scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SURVIVOR = "_survivor"
COPIES = "_copies"
REPEATS = "_may_repeat"
#: Bits of the set of repeated keys that every task gets, 8 MB in all. In a fuller set more keys seen once count as repeated.
SET_BITS = 1 << 26


_MASK = "shiftleft(1L, cast(_bit & 63 AS int))"


def _key_set(hashes: DataFrame) -> DataFrame:
    return (hashes.select(F.col("_hash").bitwiseAND(F.lit(SET_BITS - 1)).alias("_bit"))
            .groupBy(F.shiftright("_bit", 6).alias("_word")).agg(F.bit_or(F.expr(_MASK)).alias("_bits")))


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """The hashes of keys seen more than once, as a set of SET_BITS bits in words of 64: _word, _bits.

    Hashes are dealt out to all shuffle partitions before they are counted. Adaptive execution merges small shuffled
    parts by their bytes, and the counts of a merged part take far more memory than its hashes, so they would be spilled.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hashes = df.select(F.xxhash64(key).alias("_hash")).repartition(parts, "_hash")
    return _key_set(hashes.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1"))


def rows_near(df: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """The rows of ``df`` whose ``key`` is in ``keys``, and a few others: a cheap first step before a join of a large table with few keys."""
    return may_repeat(df, key, _key_set(keys.select(F.xxhash64(key).alias("_hash")))).filter(F.col(REPEATS)).drop(REPEATS)


def may_repeat(df: DataFrame, key: str, repeated: DataFrame | None = None) -> DataFrame:
    """``df`` with a column REPEATS: false only for rows whose ``key`` no other row has.

    ``repeated`` is the set of repeated keys of ``df`` or of a table that holds its rows. It is broadcast; its
    size is fixed, so no table is large enough to have its rows shuffled for this. A key seen once may share a
    bit with a repeated one and is then marked too.
    """
    words = repeated_keys(df, key) if repeated is None else repeated
    bit = F.xxhash64(key).bitwiseAND(F.lit(SET_BITS - 1))
    rows = df.withColumn("_bit", bit).join(F.broadcast(words), F.shiftright("_bit", 6) == F.col("_word"), "left")
    return rows.withColumn(REPEATS, F.coalesce(F.col("_bits").bitwiseAND(F.expr(_MASK)) != 0, F.lit(False))).drop("_bit", "_word", "_bits")


def first_per_key(df: DataFrame, key: str, order_cols: Sequence[str],
                  id_cols: Sequence[str] = (), copies_col: str | None = COPIES, repeated: DataFrame | None = None) -> DataFrame:
    """One row per ``key``: the smallest by ``order_cols`` then ``id_cols``.

    Output columns: ``order_cols`` (which must contain ``key``), ``id_cols`` and,
    when ``copies_col`` is given, the number of input rows sharing the key.

    Only the rows of keys that may repeat (see ``may_repeat``, also for ``repeated``) are shuffled.
    """
    cols = list(order_cols) + [c for c in id_cols if c not in order_cols]
    copies = copies_col or COPIES
    marked = may_repeat(df, key, repeated)
    single = marked.filter(~F.col(REPEATS)).select(*cols, F.lit(1).cast("bigint").alias(copies))
    multi = (marked.filter(F.col(REPEATS))
             .groupBy(key)
             .agg(F.min(F.struct(*cols)).alias(SURVIVOR), F.count(F.lit(1)).alias(copies))
             .select(f"{SURVIVOR}.*", copies))
    out = single.unionByName(multi)
    return out if copies_col else out.drop(copies)


def rows_of_keys(df: DataFrame, key: str, condition: Column, repeated: DataFrame) -> DataFrame:
    """All rows of every key that has a row with ``condition``; ``repeated`` as for ``may_repeat``."""
    marked = may_repeat(df, key, repeated)
    several = marked.filter(F.col(REPEATS))
    keys = several.filter(condition).select(F.col(key).alias("_k")).distinct()
    return marked.filter(~F.col(REPEATS) & condition).unionByName(
        several.join(keys, F.col(key).eqNullSafe(F.col("_k")), "left_semi")).drop(REPEATS)


def non_survivors(df: DataFrame, survivors: DataFrame, key: str,
                  id_cols: Sequence[str]) -> DataFrame:
    """Rows of ``df`` that lost to the survivor of their key.

    Only keys with more than one row are joined back (the survivor side is
    filtered on its copy count first, so it is tiny in practice); AQE's
    skew-join handling splits a hot key's rows over several tasks.
    """
    s = survivors
    if COPIES in survivors.columns:
        s = s.filter(F.col(COPIES) > 1)
    s = s.select(F.col(key).alias("_k"), *[F.col(c).alias(f"_s{c}") for c in id_cols])
    same = None
    for c in id_cols:
        e = F.col(c).eqNullSafe(F.col(f"_s{c}"))
        same = e if same is None else same & e
    return (df.join(s, F.col(key).eqNullSafe(F.col("_k")), "inner")
            .filter(~same)
            .drop("_k", *[f"_s{c}" for c in id_cols]))
