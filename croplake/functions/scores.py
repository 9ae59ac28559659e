"""Risk scoring expressions of the farm-day table and the rule-based model."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from croplake import params
from croplake.functions.columns import clamp, col_, first_of_max, level, lookup, round_half_up


def _score(x: Column, lo: float | None, hi: float) -> Column:
    """round(clamp(x), 2); an absent input scores 0.

    The NULL test comes first: least/greatest skip NULL arguments, so a
    missing input would otherwise clamp to the maximum score.
    """
    return F.when(x.isNull(), F.lit(0.0)).otherwise(round_half_up(clamp(x, lo, hi), 2))


def humid_score(avg_humidity: Column | str) -> Column:
    return _score((col_(avg_humidity) - 60) / 35 * 34, 0.0, 34.0)


def rain_score(rainfall_mm: Column | str) -> Column:
    return _score(col_(rainfall_mm) / 30 * 18, None, 18.0)


def moist_score(avg_soil_moisture: Column | str) -> Column:
    return _score((col_(avg_soil_moisture) - 0.32) / 0.35 * 16, 0.0, 16.0)


def hist_score(hist_incidence: Column | str) -> Column:
    return _score(col_(hist_incidence) / 20 * 22, None, 22.0)


def temp_score(avg_temp: Column | str) -> Column:
    return _score((col_(avg_temp) - 18) / 14 * 10, 0.0, 10.0)


SCORE_COLUMNS = ("humid_score", "rain_score", "moist_score", "hist_score", "temp_score")


def susceptibility(crop: Column | str) -> Column:
    return lookup(crop, params.CROP_SUSCEPTIBILITY, params.DEFAULT_SUSCEPTIBILITY)


def risk_score(weight: Column | str = "susceptibility") -> Column:
    """round(min(100, sum of the five rounded scores * weight), 2).

    Scores carry two decimals and weights two, so the product is computed
    exactly in DECIMAL and a value such as 1.265 rounds up as written.
    """
    total = None
    for c in SCORE_COLUMNS:
        term = F.col(c).cast("decimal(10,2)")
        total = term if total is None else total + term
    product = total * col_(weight).cast("decimal(6,4)")
    return F.round(F.least(F.lit(100).cast("decimal(10,2)"), product), 2).cast("double")


def lake_level(score: Column | str) -> Column:
    return level(score, params.LAKE_LEVEL_SCALE)


def online_level(score: Column | str) -> Column:
    return level(score, params.ONLINE_LEVEL_SCALE)


def top_factor() -> Column:
    """Label of the largest factor score, ties to the earliest factor."""
    return first_of_max(zip(params.FACTOR_LABELS, [F.col(c) for c in SCORE_COLUMNS]))
