"""File readers on made-up files."""

from __future__ import annotations

import os

import pytest

from croplake.plans import vision
from croplake.sources import files


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_markdown_docs(spark, tmp_path):
    # Made-up knowledge documents for the test.
    _write(f"{tmp_path}/kb/a.md", "intro\n## 稻瘟病防治 \n- 排水\n")
    _write(f"{tmp_path}/kb/b-notes.md", "no heading here\n")
    rows = {os.path.basename(r["source"]): r for r in files.read_markdown_docs(spark, f"{tmp_path}/kb").collect()}
    assert rows["a.md"]["title"] == "稻瘟病防治"
    assert rows["b-notes.md"]["title"] == "b-notes"
    assert rows["a.md"]["content"].startswith("intro\n")


def test_voc_annotations_to_labels(spark, tmp_path):
    # Made-up annotation files: one box past the border, one empty box, one unknown name.
    _write(f"{tmp_path}/ann/img1.xml", """<annotation><filename>img1.jpg</filename>
      <size><width>100</width><height>50</height></size>
      <object><name>aphid</name><bndbox><xmin>-10</xmin><ymin>0</ymin><xmax>50</xmax><ymax>25</ymax></bndbox></object>
      <object><name>aphid</name><bndbox><xmin>20</xmin><ymin>20</ymin><xmax>20</xmax><ymax>30</ymax></bndbox></object>
      <object><name> mite </name><bndbox><xmin>0</xmin><ymin>0</ymin><xmax>100</xmax><ymax>60</ymax></bndbox></object>
    </annotation>""")
    _write(f"{tmp_path}/ann/img2.xml", """<annotation><filename>img2.jpg</filename>
      <size><width>10</width><height>10</height></size></annotation>""")
    ann = files.read_voc_annotations(spark, f"{tmp_path}/ann", "train")
    labels = {r["image_id"]: r for r in vision.label_files(ann).collect()}
    assert labels["img1"]["label_text"] == "0 0.250000 0.250000 0.500000 0.500000\n1 0.500000 0.500000 1.000000 1.000000"
    assert (labels["img1"]["boxes"], labels["img1"]["skipped"]) == (2, 1)
    assert (labels["img2"]["boxes"], labels["img2"]["label_text"]) == (0, "")


def test_class_and_split_lists(spark, tmp_path):
    _write(f"{tmp_path}/classes.txt", "2  rice   leaf roller\n1 rice borer\nnot a class line\n")
    _write(f"{tmp_path}/train.txt", "img1 1\n\n  img2\n")
    classes = [tuple(r) for r in files.read_class_list(spark, f"{tmp_path}/classes.txt").collect()]
    assert sorted(classes) == [(0, "rice borer"), (1, "rice leaf roller")]
    assert files.read_class_list(spark, f"{tmp_path}/classes.txt", expected=2).count() == 2
    with pytest.raises(ValueError, match="2 classes instead of 102"):
        files.read_class_list(spark, f"{tmp_path}/classes.txt", expected=102)
    ids = sorted(r[0] for r in files.read_split_list(spark, f"{tmp_path}/train.txt").collect())
    assert ids == ["img1", "img2"]


def test_upload_header_check(spark, tmp_path):
    # Made-up upload for the test: one required column is missing.
    _write(f"{tmp_path}/up.csv", " name ,town,crop,area_mu,lat\n甲,乙,水稻,1,2\n")
    r = files.check_upload(spark, f"{tmp_path}/up.csv", "farms").first()
    assert r["missing"] == ["lng"] and r["has_rows"] is True and r["columns"][0] == "name"
    _write(f"{tmp_path}/empty.csv", "name,town\n")
    assert files.check_upload(spark, f"{tmp_path}/empty.csv", "custom").first()["has_rows"] is False


def test_views_and_parameters(spark, data_dir):
    from croplake.sources import views
    views.register_views(spark, f"{data_dir}/sf0.01")
    n = views.query(spark, "SELECT count(*) AS n FROM dwd_scout WHERE incidence_rate >= :lo", lo=10.0).first()["n"]
    from croplake.plans.cleaning import cleaned_table
    assert n == cleaned_table(spark, f"{data_dir}/sf0.01", "scout_raw").filter("incidence_rate >= 10").count()


def test_class_counts(spark, tmp_path):
    # Made-up annotations for the test.
    _write(f"{tmp_path}/ann/i.xml", """<annotation><filename>i.jpg</filename><size><width>10</width><height>10</height></size>
      <object><name>b</name><bndbox><xmin>0</xmin><ymin>0</ymin><xmax>5</xmax><ymax>5</ymax></bndbox></object>
      <object><name>a</name><bndbox><xmin>0</xmin><ymin>0</ymin><xmax>5</xmax><ymax>5</ymax></bndbox></object>
      <object><name>b</name><bndbox><xmin>1</xmin><ymin>1</ymin><xmax>6</xmax><ymax>6</ymax></bndbox></object>
    </annotation>""")
    ann = files.read_voc_annotations(spark, f"{tmp_path}/ann", "val")
    got = sorted(tuple(r) for r in vision.class_counts(ann).collect())
    assert got == [("val", 0, "a", 1), ("val", 1, "b", 2)]
