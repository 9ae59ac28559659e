"""Compare two keyed tables field by field.

Both tables are first summed up: the keys fall into groups, and each side adds up a
hash of every row per group. Only rows of groups whose sums differ are matched, by
key with a full outer join (never by position), so two nearly equal tables are compared
without shuffling them. Each issue is
one output row: a key missing on one side, a field whose values differ (a
numeric field beyond a tolerance, a text field by equality, one NULL side
always counting as a difference), and a row-count line when counts differ.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from croplake.session import materialize

ISSUE_COLUMNS = ["issue", "field", "left_value", "right_value"]


#: Groups of keys that are compared by their sums; their number is fixed, so they can be sent to all tasks.
GROUPS = 1 << 16


def _group(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(GROUPS)).cast("int")


def group_sums(rows: DataFrame, key: str, fields: Sequence[str]) -> DataFrame:
    """(group, rows, total): the number of rows per group of keys, and the sum of their hashes."""
    return rows.groupBy(_group(key).alias("group")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.xxhash64(key, *fields).cast("decimal(20,0)")).alias("total"))


def changed_groups(left: DataFrame, right: DataFrame) -> DataFrame:
    """(group) in which two tables of group sums differ."""
    return left.join(right.toDF("group", "_rows", "_total"), "group", "full_outer").where(
        ~(F.col("rows").eqNullSafe(F.col("_rows")) & F.col("total").eqNullSafe(F.col("_total")))).select("group")


def rows_of_changed_groups(left: DataFrame, right: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Two tables of the same columns without the groups of rows that both have equally often; best given stored tables."""
    # A hash leaves out NULLs, so it also takes in which values are NULL.
    row = F.xxhash64(*left.columns, *[F.col(c).isNull() for c in left.columns])
    sides = [side.withColumn("_row", row) for side in (left, right)]
    changed = F.broadcast(materialize(changed_groups(*[group_sums(side, "_row", []) for side in sides]), "changed-groups"))
    first, second = (side.join(changed, _group("_row") == F.col("group"), "left_semi").drop("_row") for side in sides)
    return first, second


def table_diff(left: DataFrame, right: DataFrame, key: str, numeric: Sequence[str] = (),
               text: Sequence[str] = (), tol: float = 0.02) -> DataFrame:
    """One row per issue: key, issue, field, left_value, right_value. Best given stored tables, as each is read twice."""
    fields = list(numeric) + list(text)
    sums = [materialize(group_sums(side, key, fields), "group-sums") for side in (left, right)]
    changed = F.broadcast(changed_groups(*sums))

    def part(side: DataFrame) -> DataFrame:
        return side.join(changed, _group(key) == F.col("group"), "left_semi")

    l_ = part(left).select(F.col(key).alias("_k"), F.lit(True).alias("_l"),
                     *[F.col(c).alias(f"l_{c}") for c in fields])
    r_ = part(right).select(F.col(key).alias("_kr"), F.lit(True).alias("_r"),
                      *[F.col(c).alias(f"r_{c}") for c in fields])
    j = l_.join(r_, F.col("_k").eqNullSafe(F.col("_kr")), "full_outer").select(
        F.coalesce("_k", "_kr").alias(key), "_l", "_r", *[f"l_{c}" for c in fields],
        *[f"r_{c}" for c in fields])

    checks = []
    for c in fields:
        lv, rv = F.col(f"l_{c}"), F.col(f"r_{c}")
        if c in numeric:
            differs = F.when(lv.isNull() & rv.isNull(), F.lit(False)) \
                .when(lv.isNull() | rv.isNull(), F.lit(True)) \
                .when(F.isnan(lv.cast("double")) | F.isnan(rv.cast("double")),
                      F.isnan(lv.cast("double")) != F.isnan(rv.cast("double"))) \
                .otherwise(F.abs(lv - rv) > tol)
        else:
            differs = ~lv.eqNullSafe(rv)
        checks.append(F.struct(F.lit(c).alias("field"), lv.cast("string").alias("left_value"),
                               rv.cast("string").alias("right_value"), differs.alias("bad")))
    both = j.filter(F.col("_l") & F.col("_r"))
    mismatches = (both.select(key, F.explode(F.array(*checks)).alias("c"))
                  .filter("c.bad")
                  .select(key, F.lit("mismatch").alias("issue"), "c.field", "c.left_value",
                          "c.right_value"))
    null_s = F.lit(None).cast("string")
    missing = j.filter(F.col("_l").isNull() | F.col("_r").isNull()).select(
        key, F.when(F.col("_r").isNull(), F.lit("missing_right")).otherwise(F.lit("missing_left"))
        .alias("issue"), null_s.alias("field"), null_s.alias("left_value"), null_s.alias("right_value"))
    n_left, n_right = (F.coalesce(F.sum("rows"), F.lit(0)) for _ in sums)
    counts = sums[0].agg(n_left.alias("_nl")).select("_nl", sums[1].agg(n_right).scalar().alias("_nr"))
    count_row = counts.filter(F.col("_nl") != F.col("_nr")).select(
        F.lit(None).cast(left.schema[key].dataType).alias(key), F.lit("row_count").alias("issue"),
        null_s.alias("field"), F.col("_nl").cast("string").alias("left_value"),
        F.col("_nr").cast("string").alias("right_value"))
    return mismatches.unionByName(missing).unionByName(count_row)


_NUMERIC = ("double", "float", "int", "bigint", "smallint", "tinyint")


def diff_all_fields(left: DataFrame, right: DataFrame, key: str, tol: float = 0.02) -> DataFrame:
    """table_diff over the union of both sides' fields.

    Fields numeric on both sides compare with the tolerance, others as text; a
    field that exists on one side only gives a 'missing_field' issue for every
    matched row (the other side's value is reported as NULL).
    """
    ltypes = {f.name: f.dataType.simpleString() for f in left.schema.fields if f.name != key}
    rtypes = {f.name: f.dataType.simpleString() for f in right.schema.fields if f.name != key}
    shared = sorted(set(ltypes) & set(rtypes))
    numeric = [c for c in shared if ltypes[c].startswith(_NUMERIC) and rtypes[c].startswith(_NUMERIC)]
    text = [c for c in shared if c not in numeric]
    l2 = left.select(key, *[F.col(c).cast("double") if c in numeric else F.col(c).cast("string")
                            for c in shared])
    r2 = right.select(key, *[F.col(c).cast("double") if c in numeric else F.col(c).cast("string")
                             for c in shared])
    out = table_diff(l2, r2, key, numeric=numeric, text=text, tol=tol)
    only = [(c, "left") for c in sorted(set(ltypes) - set(rtypes))] + \
           [(c, "right") for c in sorted(set(rtypes) - set(ltypes))]
    if only:
        matched = left.select(key).join(right.select(key), key, "inner")
        rows = F.explode(F.array(*[F.struct(F.lit(c).alias("field"), F.lit(side).alias("side"))
                                   for c, side in only]))
        missing = matched.select(key, rows.alias("m")).select(
            key, F.lit("missing_field").alias("issue"), F.col("m.field").alias("field"),
            F.lit(None).cast("string").alias("left_value"), F.lit(None).cast("string").alias("right_value"))
        out = out.unionByName(missing)
    return out


def missing_keys(expected: DataFrame, actual: DataFrame, key: str) -> DataFrame:
    """Keys of ``expected`` absent from ``actual`` (empty when it is a subset)."""
    return expected.select(key).distinct().join(actual.select(key), key, "left_anti")
