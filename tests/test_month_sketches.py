"""Merged monthly sketches against exact figures."""

from __future__ import annotations

from pyspark.sql import functions as F

from croplake.plans import month_sketches as M
from croplake.plans.farm_daily import dws_farm_daily
from croplake.session import materialize


def test_years_are_close_to_exact_figures(spark, sf):
    days = materialize(dws_farm_daily(spark, sf))
    exact = days.groupBy(F.year("stat_date").alias("year")).agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("farm_id").alias("farms"),
        *[F.percentile("risk_score", F.lit(p)).alias(f"{side}{q}") for q, rank in ((80, 0.80), (96, 0.96)) for side, p in (("lo", rank - 0.01), ("hi", rank + 0.01))])
    found = {r.year: r for r in M.yearly_risk_figures(spark, sf).collect()}
    for r in exact.collect():
        f = found.pop(r.year)
        assert f.farm_days == r.n and abs(f.farms - r.farms) <= 0.03 * r.farms + 1
        assert r.lo80 <= f.p80 <= r.hi80 and r.lo96 <= f.p96 <= r.hi96
    assert not found


def test_a_month_replaces_its_own_row(spark, scratch):
    days = spark.createDataFrame([("2024-01", 1, 10.0), ("2024-01", 2, 20.0), ("2024-02", 2, None)], "dt string, farm_id long, risk_score double")
    M.store_month_sketches(days, scratch)
    M.store_month_sketches(days.where("dt = '2024-01' AND farm_id = 1"), scratch)
    stored = spark.read.parquet(scratch)
    rows = M.merged_figures(stored.withColumn("dt", F.date_format("dt", "yyyy-MM")), "dt").orderBy("dt").collect()
    assert [tuple(r) for r in rows] == [("2024-01", 1, 1, 10.0, 10.0), ("2024-02", 1, 1, None, None)]
    assert M.merged_figures(M.month_sketches(days.limit(0)), "dt").count() == 0
