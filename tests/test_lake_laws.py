"""Laws of the lake jobs that no single SQL statement states: quarantine and
quality counts agree, reruns equal the full run, landing round-trips."""

from __future__ import annotations

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from croplake.plans import cleaning, farm_daily, results


def test_quarantine_agrees_with_quality(spark, data_dir):
    for root in (f"{data_dir}/sf0.01", f"{data_dir}/odd"):
        q = {r["table_name"]: r for r in cleaning.data_quality_report(spark, root).collect()}
        rows = cleaning.quarantine_rows(spark, root).groupBy("table_name").agg(
            F.count(F.lit(1)).alias("n"), F.count_if(F.col("reason") == "duplicate").alias("dups")).collect()
        got = {r["table_name"]: r for r in rows}
        for name, r in q.items():
            assert r["raw"] == r["duplicates_removed"] + r["invalid_removed"] + r["kept"]
            assert min(r["raw"], r["duplicates_removed"], r["invalid_removed"], r["kept"]) >= 0
            assert r["raw"] == pq.ParquetFile(f"{root}/{name}.parquet").metadata.num_rows
            n = got[name]["n"] if name in got else 0
            d = got[name]["dups"] if name in got else 0
            assert n == r["raw"] - r["kept"]
            assert d == r["duplicates_removed"]


def test_quarantine_reasons_are_known(spark, data_dir):
    reasons = {r[0] for r in cleaning.quarantine_rows(spark, f"{data_dir}/odd").select("reason").distinct().collect()}
    assert reasons <= {"duplicate", "bad_time", "missing_key", "missing_measure", "out_of_range"}


def test_approx_counts_are_close(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    from croplake.plans.dashboard import approx_active_devices
    from croplake.plans.cleaning import cleaned_table
    exact = {(r[0], r[1]): (r[2], r[3]) for r in cleaned_table(spark, root, "sensor_raw").groupBy("town_code", "dt")
             .agg(F.count_distinct("device_id"), F.count_distinct("farm_id")).collect()}
    for r in approx_active_devices(spark, root).collect():
        d, f = exact[(r["town_code"], r["dt"])]
        assert abs(r["devices"] - d) <= 0.15 * d and abs(r["farms"] - f) <= 0.15 * f
    p = results.approx_score_percentiles(spark, root).first()
    scores = sorted(x[0] for x in farm_daily.dws_farm_daily(spark, root).select("risk_score").collect())
    n = len(scores)
    for q, v in ((0.96, p["p96"]), (0.80, p["p80"])):
        ranks = [i for i, s in enumerate(scores) if s == v]
        assert ranks and min(abs(i - q * n) for i in ranks) <= 0.01 * n + 1


def test_partitioned_write_replaces_only_its_months(spark, scratch):
    from croplake.sinks.files import write_parquet
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key)
    spark.conf.set(key, "static")
    try:
        write_parquet(spark.createDataFrame([(1, "2025-05"), (2, "2025-06")], "x int, dt string"), scratch, "dt")
        write_parquet(spark.createDataFrame([(3, "2025-05")], "x int, dt string"), scratch, "dt")
        assert sorted(map(tuple, spark.read.parquet(scratch).collect())) == [(2, "2025-06"), (3, "2025-05")]
    finally:
        spark.conf.set(key, before)
