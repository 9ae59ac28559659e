"""Late landings, emptied months, odd text and odd numbers, on small made-up changes to the tables."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from croplake.operators.diff import table_diff
from croplake.plans import dashboard, knowledge, reports
from croplake.sources.tables import Tables


def late_lake(spark, data_dir, scratch):
    """The smallest tables, with one June reading that lands in August and one that lands before it was taken."""
    for name in ("sensor_raw", "weather_raw", "scout_raw"):
        raw = getattr(Tables(spark, f"{data_dir}/sf0.001"), name)
        if name == "sensor_raw":
            june = raw.where("collect_time LIKE '2025-06-1%' AND farm_id IS NOT NULL AND soil_moisture BETWEEN 0.1 AND 0.5").orderBy("record_id").limit(2).collect()
            rows = [{**r.asDict(), "record_id": f"made-up-{dt}", "dt": dt} for r, dt in zip(june, ("2025-08", "2025-05"))]
            raw = raw.union(spark.createDataFrame(rows, raw.schema))
        raw.write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def test_nan_equals_nan_only(spark):
    left = spark.createDataFrame([(1, math.nan), (2, math.nan), (3, 1.0)], "k int, v double")
    right = spark.createDataFrame([(1, math.nan), (2, 1.0), (3, 1.0)], "k int, v double")
    assert [r.k for r in table_diff(left, right, "k", numeric=["v"]).collect()] == [2]


def test_text_after_a_json_value_makes_it_invalid(spark):
    texts = ["[[1, 2]]", " [[1, 2]] ", "[[1, 2]] x", "[[1, 2]", "", None, "[]", '[[1, 2]], "end": 1, "x": [']
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, t string").select(
        "i", dashboard.whole_json("t", "array<array<double>>").alias("v"))
    assert {r.i: r.v for r in rows.collect() if r.v} == {0: [[1.0, 2.0]], 1: [[1.0, 2.0]]}


def test_reports_and_answers(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    pages = reports.report_markdown_html(spark, root).collect()
    assert {"county"} < {r.scope for r in pages} and all(r.markdown.startswith("# ") and "<h1>" in r.html for r in pages)
    assert reports.risk_aggregation_batch(spark, root).count() <= 3
    answers = knowledge.answer_context(spark, root)
    assert answers.count() == Tables(spark, root).questions.count() and answers.where("answer = ''").isEmpty()
    text = "# A\n\n\n\n**b** ##3$$ c[ID:12]"
    assert spark.range(1).select(knowledge.clean_answer(F.lit(text))).first()[0] == "A\n\nb  c"
