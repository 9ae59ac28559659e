"""Column -> Column helpers shared by the jobs (all JVM-side expressions)."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from croplake import params


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_time(text: Column | str, fmt: str = params.RAW_TIME_FORMAT,
                pattern: str = params.RAW_TIME_PATTERN) -> Column:
    """Parse text as a timestamp only when it has exactly the given layout and
    names a real calendar time; anything else gives NULL (never an error)."""
    t = col_(text)
    return F.when(t.rlike(pattern), F.try_to_timestamp(t, F.lit(fmt)))


def in_range(c: Column | str, lo: float, hi: float) -> Column:
    """Inclusive range test; NULL input gives NULL."""
    return col_(c).between(F.lit(lo), F.lit(hi))


def null_outside(c: Column | str, lo: float, hi: float) -> Column:
    """Keep the value inside [lo, hi], NULL otherwise."""
    return F.when(in_range(c, lo, hi), col_(c))


def clamp(c: Column, lo: float | None, hi: float | None) -> Column:
    out = c
    if hi is not None:
        out = F.least(out, F.lit(hi))
    if lo is not None:
        out = F.greatest(out, F.lit(lo))
    return out


def level(score: Column | str, scale: tuple[float, float]) -> Column:
    """High / mid / low label of a score on the given (high, mid) scale."""
    hi, mid = scale
    s = col_(score)
    return (F.when(s >= hi, F.lit(params.HIGH))
            .when(s >= mid, F.lit(params.MID))
            .when(s.isNotNull(), F.lit(params.LOW)))


def lookup(key: Column | str, mapping: Mapping[str, float], default: float | None) -> Column:
    """Exact-text lookup in a small literal map (a CASE chain, codegen friendly)."""
    k = col_(key)
    expr = None
    for name, value in mapping.items():
        expr = (F.when(k == name, F.lit(value)) if expr is None
                else expr.when(k == name, F.lit(value)))
    if default is None:
        return expr
    return expr.otherwise(F.lit(default))


def severity_from_incidence(incidence: Column | str) -> Column:
    """Severity implied by the incidence rate."""
    x = col_(incidence)
    expr = None
    for bound, label in params.SEVERITY_STEPS:
        expr = (F.when(x < bound, F.lit(label)) if expr is None
                else expr.when(x < bound, F.lit(label)))
    return expr.when(x.isNotNull(), F.lit(params.SEVERITY_TOP))


def first_of_max(values: Iterable[tuple[str, Column]]) -> Column:
    """Label of the largest value; ties go to the earliest entry.

    Built as array_max over (value, -position, label) structs so it stays a
    single codegen'd expression.
    """
    items = [F.struct(v.alias("v"), F.lit(-i).alias("o"), F.lit(label).alias("k"))
             for i, (label, v) in enumerate(values)]
    return F.array_max(F.array(*items)).getField("k")


def month_key(d: Column | str) -> Column:
    return F.date_format(col_(d), "yyyy-MM")


def plain_decimal(text: Column | str) -> Column:
    """Trimmed text as a double when it is a plain decimal number
    (optional sign, digits, optional fraction), else NULL."""
    t = F.trim(col_(text))
    return F.when(t.rlike(r"^[+-]?\d+(\.\d+)?$"), t.try_cast("double"))


# Measures are summed as DECIMAL(18, 6): the sum is exact, so a rounded mean
# does not depend on the order rows arrive in (float sums differ between
# partition layouts and would flip results that sit on a rounding tie).
EXACT = "decimal(18,6)"


def round_half_up(c: Column, scale: int) -> Column:
    """Half-up rounding of a computed double, taken on its value to ten
    decimals so floating-point noise (2.3649999999999998 for 2.365) does not
    decide the direction."""
    return F.round(c.cast("decimal(38,10)"), scale).cast("double")


def exact_mean(c: Column | str, scale: int) -> Column:
    """round(mean(c), scale) half up, computed exactly; NULLs skipped."""
    return F.round(F.avg(col_(c).cast(EXACT)), scale).cast("double")


def exact_sum(c: Column | str, scale: int) -> Column:
    """round(sum(c), scale) half up, computed exactly; NULLs skipped."""
    return F.round(F.sum(col_(c).cast(EXACT)), scale).cast("double")


def month_spans(first_month: Column | str, months: int) -> Column:
    """(first_day, last_day) of each of ``months`` months starting at the month
    of ``first_month`` (a date), as an array of structs."""
    start = F.trunc(col_(first_month), "month")
    days = F.sequence(start, F.add_months(start, months - 1), F.expr("interval 1 month"))
    return F.transform(days, lambda d: F.struct(d.alias("first_day"), F.last_day(d).alias("last_day")))
