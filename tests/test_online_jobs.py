"""Import, workflow and model jobs against brute-force Python over the same rows."""

from __future__ import annotations

import json
import math
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from croplake.plans import dashboard, imports, reports, vision, workflows


def _rows(root, table):
    return duckdb.sql(f"SELECT * FROM '{root}/{table}.parquet'").df().to_dict("records")


def _plain(text):
    t = (text or "").strip()
    return float(t) if re.fullmatch(r"[+-]?\d+(\.\d+)?", t) else None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_farm_import_matches_brute_force(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    farms = _rows(root, "farms")
    crops = {f["crop"] for f in farms}
    lines = sorted(_rows(root, "farm_import"), key=lambda r: (r["uploaded_at"], r["file_name"], r["line_no"]))
    rejects, winners = {}, {}
    for ln in lines:
        v = {k: (ln[k] or "").strip() for k in ("name", "town", "crop", "area_mu", "lat", "lng", "owner")}
        reason = ("unknown_crop" if v["crop"] not in crops else "bad_area_mu" if _plain(v["area_mu"]) is None
                  else "bad_lat" if _plain(v["lat"]) is None else "bad_lng" if _plain(v["lng"]) is None else None)
        if reason:
            rejects[(ln["file_name"], ln["line_no"])] = reason
        else:
            winners[v["name"]] = (v, ln)
    got_rej = {(r["file_name"], r["line_no"]): r["reason"]
               for r in imports.farm_import_rejects(spark, root).collect()}
    assert got_rej == rejects
    by_name = {}
    for f in sorted(farms, key=lambda f: f["farm_id"]):
        by_name.setdefault(f["name"], f["farm_id"])
    got = {r["name"]: r for r in imports.farm_import_upsert(spark, root).collect()}
    assert got.keys() == winners.keys()
    ids = set()
    for name, (v, ln) in winners.items():
        r = got[name]
        assert r["outcome"] == ("updated" if name in by_name else "inserted")
        if name in by_name:
            assert r["farm_id"] == by_name[name]
        else:
            assert r["farm_id"] not in {f["farm_id"] for f in farms}
        ids.add(r["farm_id"])
        assert (r["town"], r["crop"], r["area_mu"], r["lat"], r["lng"]) == \
            (v["town"], v["crop"], _plain(v["area_mu"]), _plain(v["lat"]), _plain(v["lng"]))
        assert r["owner"] == (v["owner"] or "导入数据")
        assert (r["source_file"], r["source_line"]) == (ln["file_name"], ln["line_no"])
    assert len(ids) == len(winners)


def test_upload_file_names_rule(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    for r in imports.upload_file_names(spark, root).collect():
        base = r["file_name"].rsplit("/", 1)[-1]
        safe = "".join(c if (c.isalnum() or c in "_.-" or "\u4e00" <= c <= "\u9fff") else "_" for c in base)[:120]
        safe = safe or "upload.csv"
        assert r["safe_name"] == safe
        assert r["is_csv"] == safe.lower().endswith(".csv")


def test_safe_name_on_made_up_names(spark):
    # Made-up upload names for the test: paths, a backslash, punctuation, empty.
    names = ["a/b/农场 名录?.CSV", "c:\\dir\\x.csv", "/", "", "名" * 130 + ".csv"]
    df = spark.createDataFrame([(n,) for n in names], "f string")
    got = [r[0] for r in df.select(imports.safe_name("f")).collect()]
    assert got == ["农场_名录_.CSV", "c__dir_x.csv", "upload.csv", "upload.csv", "名" * 120]


def test_polygon_and_factor_decoding(spark, data_dir):
    root = f"{data_dir}/odd"
    expect = {}
    for f in _rows(root, "farms"):
        try:
            pts = json.loads(f["polygon_json"]) if f["polygon_json"] else None
        except ValueError:
            pts = None
        if isinstance(pts, list) and pts:
            lats, lngs = [p[0] for p in pts], [p[1] for p in pts]
            expect[f["farm_id"]] = (min(lats), max(lats), min(lngs), max(lngs), len(pts))
    got = {r["farm_id"]: (r["min_lat"], r["max_lat"], r["min_lng"], r["max_lng"], r["points"])
           for r in dashboard.farm_polygon_bbox(spark, root).collect()}
    assert got == expect
    n = 0
    for p in _rows(root, "risk_predictions"):
        try:
            items = json.loads(p["top_factors"]) if p["top_factors"] else []
        except ValueError:
            items = []
        n += len(items) if isinstance(items, list) else 0
    assert dashboard.prediction_factors_flat(spark, root).count() == n


def test_snapshot_diff_matches_brute_force(spark, data_dir):
    root = f"{data_dir}/odd"
    farms = {f["farm_id"]: f for f in _rows(root, "farms")}
    latest = {}
    for p in sorted(_rows(root, "risk_predictions"), key=lambda p: (p["prediction_date"], p["id"])):
        latest[p["farm_id"]] = p
    expected = set()
    for k in farms.keys() | latest.keys():
        if k not in latest:
            expected.add((k, "missing_right", None))
        elif k not in farms:
            expected.add((k, "missing_left", None))
        else:
            a, b = farms[k]["current_risk_score"], latest[k]["risk_score"]
            if (a is None) != (b is None) or (a is not None and abs(a - b) > 0.02):
                expected.add((k, "mismatch", "risk_score"))
            la, lb = farms[k]["risk_level"], latest[k]["risk_level"]
            if la != lb and not (la is None and lb is None):
                expected.add((k, "mismatch", "risk_level"))
    if len(farms) != len(latest):
        expected.add((None, "row_count", None))
    got = {(r["farm_id"], r["issue"], r["field"]) for r in dashboard.farm_snapshot_diff(spark, root).collect()}
    assert got == expected


def test_material_plan_from_queue(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    queue = workflows.daily_dispatch(spark, root).collect()
    plan = {r["material"]: r for r in workflows.material_plan(spark, root).collect()}
    high = [q for q in queue if q["priority"] == "高"]
    for crop in {q["crop"] for q in high}:
        n = sum(q["crop"] == crop for q in high)
        assert plan[crop + "病害防治药剂"]["quantity"] == max(1, math.ceil(0.8 * n))
    assert len(queue) <= 12


def test_detection_rollup_on_made_up_boxes(spark):
    # Made-up detector output for the test: image b has no box.
    images = spark.createDataFrame([("a",), ("b",)], "image_id string")
    boxes = spark.createDataFrame([("a", 0, 0.9, 0.0, 0.0, 400.0, 300.0, 640, 480),
                                   ("a", 1, 0.5, 0.0, 0.0, 10.0, 10.0, 640, 480)], vision.BOX_SCHEMA)
    names = spark.createDataFrame([(0, "番茄早疫病"), (1, "rice blast")], "class_id int, name string")
    got = {r["image_id"]: r for r in vision.rollup_detections(images, boxes, names).collect()}
    assert got["a"]["disease_name"] == "番茄早疫病" and got["a"]["severity"] == "重"
    assert got["a"]["need_review"] is True and got["a"]["detections"] == 2
    assert got["b"]["disease_name"] == vision.NOTHING_FOUND and got["b"]["confidence"] == 0.0


def test_classification_metrics_on_made_up_pairs(spark):
    pairs = spark.createDataFrame([("x", "x"), ("x", "y"), ("y", "y"), ("z", "y")], "label string, prediction string")
    r = vision.classification_metrics(pairs).first()
    assert r["accuracy"] == pytest.approx(0.5)
    # per class precision x 1, y 1/3, z 0; recall x 1/2, y 1, z 0
    assert r["macro_precision"] == pytest.approx((1 + 1 / 3 + 0) / 3)
    assert r["macro_recall"] == pytest.approx((0.5 + 1 + 0) / 3)


def test_markdown_to_html(spark):
    md = "# 标题\n\n## 小节 <b>\n- 项 & 目\n正文\n  \n"
    out = spark.createDataFrame([(md,)], "m string").select(reports.markdown_to_html(F.col("m"))).first()[0]
    assert out == "<h1>标题</h1>\n<h2>小节 &lt;b&gt;</h2>\n<ul>\n<li>项 &amp; 目</li>\n</ul>\n<p>正文</p>"
