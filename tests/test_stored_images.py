"""Image and citation jobs against plain loops over the stored rows."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import duckdb
import pytest

from croplake.plans import knowledge, vision


@pytest.fixture(params=["sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def _rows(root, table, key):
    """One row per key, as the jobs choose it where the smallest is plain to tell."""
    found = duckdb.sql(f"SELECT DISTINCT * FROM '{root}/{table}.parquet' WHERE {key} IS NOT NULL")
    by_key = defaultdict(list)
    for row in found.fetchall():
        by_key[row[found.columns.index(key)]].append(dict(zip(found.columns, row)))
    return {k: rows[0] for k, rows in by_key.items() if len(rows) == 1}


def _class(name):
    try:
        number = int(name)
    except (TypeError, ValueError):
        return None
    return 101 if number == 102 else number if 0 <= number < 102 else None


def test_labels(spark, root):
    found = {r.image_id: r for r in vision.annotation_label_export(spark, root).collect()}
    for image_id, r in _rows(root, "images", "image_id").items():
        w, h, lines = r["width"], r["height"], []
        for o in r["objects"] or []:
            if not w or not h or _class(o and o["name"]) is None:
                continue
            x1, x2 = (min(max(o[c] or 0, 0), w) for c in ("xmin", "xmax"))
            y1, y2 = (min(max(o[c] or 0, 0), h) for c in ("ymin", "ymax"))
            if x2 > x1 and y2 > y1:
                lines.append((_class(o["name"]), (x1 + x2) / 2 / w, (y1 + y2) / 2 / h, (x2 - x1) / w, (y2 - y1) / h))
        got = [tuple(map(float, line.split())) for line in found[image_id].label_text.splitlines()]
        assert [g == pytest.approx(e, abs=1e-6) for g, e in zip(got, lines, strict=True)] == [True] * len(lines)
        assert found[image_id].boxes + found[image_id].skipped == len(r["objects"] or [])


def test_findings(spark, root):
    found = {r.image_id: r for r in vision.detections_rollup(spark, root).collect()}
    for image_id, r in _rows(root, "images", "image_id").items():
        boxes = [b for b in r["boxes"] or [] if b and b["class_id"] is not None and 0 <= b["class_id"] < 102]
        got = found[image_id]
        assert got.detections == len(boxes)
        if boxes:
            best = max(boxes, key=lambda b: (b["confidence"] is not None, b["confidence"] or 0, -b["class_id"]))
            assert got.disease_name == f"害虫类别{best['class_id']}"
        else:
            assert got.disease_name == vision.NOTHING_FOUND


def test_classifier_accuracy(spark, sf):
    pairs = Counter((r["true_label"], r["predicted_label"]) for r in _rows(sf, "images", "image_id").values() if r["true_label"] and r["predicted_label"])
    m = vision.disease_classifier_metrics(spark, sf).first()
    assert {(c["label"], c["prediction"]): c["count"] for c in m.confusion_matrix} == pairs
    assert m.accuracy == pytest.approx(sum(n for (a, b), n in pairs.items() if a == b) / sum(pairs.values()))


def test_citations(spark, root):
    found = defaultdict(dict)
    for r in knowledge.answer_citation_cleanup(spark, root).collect():
        assert not r.answer or "[ID:" not in r.answer and "**" not in r.answer
        found[r.answer_id][r.source] = r.score
    for answer_id, r in _rows(root, "citation_chunks", "answer_id").items():
        first = {}
        for c in r["chunks"] or []:
            first.setdefault(c["document_name"] or knowledge.UNNAMED_SOURCE, round(min(max(c["similarity"] or 0, 0), 1), 4))
        assert found[answer_id] == pytest.approx(first or {None: None}, abs=1.01e-4)
