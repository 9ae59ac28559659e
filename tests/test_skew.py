"""A key holding a third of all rows: exact survivor, map-side combining."""

from __future__ import annotations

from croplake import schemas
from croplake.operators.dedup import COPIES, first_per_key, non_survivors
from croplake.sources.tables import ROW_ID_COLUMNS, raw_columns, read_raw


def test_hot_record_id(spark, tmp_path):
    rows = []
    for i in range(3000):
        rid = "HOT" if i % 3 == 0 else f"R{i}"
        # Made-up readings for the test; the hot id's rows differ in moisture.
        rows.append((rid, "D1", 1, "F1", "T1", "桑岗镇", "水稻", "2025-06-01 08:00:00",
                     0.2 + (i % 97) / 1000, 20.0, 7.0, 1.0, 1.0, 1.0, 1.0, 1.0, "2025-06"))
    root = str(tmp_path)
    spark.createDataFrame(rows, schemas.SENSOR_RAW).repartition(8).write.parquet(f"{root}/sensor_raw.parquet")
    raw = read_raw(spark, root, "sensor_raw")
    cols = raw_columns("sensor_raw")
    surv = first_per_key(raw, "record_id", cols, list(ROW_ID_COLUMNS))
    got = {r["record_id"]: r for r in surv.collect()}
    assert len(got) == 2001
    hot = [r for r in rows if r[0] == "HOT"]
    assert got["HOT"][COPIES] == len(hot) == 1000
    assert tuple(got["HOT"][c] for c in cols) == min(hot, key=lambda r: tuple(r))
    assert non_survivors(raw, surv, "record_id", list(ROW_ID_COLUMNS)).count() == 999
    plan = surv._jdf.queryExecution().executedPlan().toString()
    assert "partial_min" in plan and "partial_count" in plan
