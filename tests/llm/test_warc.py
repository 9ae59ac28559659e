"""Archives: exact round trip, and the ZIP reader against packages of the standard library."""

from __future__ import annotations

import hashlib
import io
import zipfile

from croplake.llm import warc


def test_round_trip(spark, scratch):
    long = "x" * 150
    rows = [(5, "http://a.test/é", "<p>é</p>" + long), (3, None, "<p>é</p>" + long), (3, "u", "<p>é</p>" + long), (1, "b", None), (2, "c", None),
            (7, "d", "short"), (8, "d", "short"), (None, "e", long), (9, "f", long), (10, "g", "\r\n\r\n: " * 60), (11, "x\r\ny", "é" * 50), (12, "", "é" * 50)]
    spark.createDataFrame([(*r, "z") for r in rows], "page_id long, url string, html string, digest string").write.parquet(f"{scratch}/pages")
    pages = spark.read.parquet(f"{scratch}/pages")
    found = warc.archive_round_trip(spark, pages).collect()
    assert len(found) == len(rows)
    payloads = {(i, hashlib.sha256((h or "").encode()).hexdigest()): (h or "").encode() for i, _, h in rows}
    for r in found:
        payload = payloads[r.page_id and int(r.page_id), r.payload_digest]
        assert r.payload_bytes == len(payload) and r.payload == (payload if r.record_type == "response" else None)
    kinds = sorted((str(r.page_id), r.record_type, r.refers_to) for r in found)
    assert kinds == sorted([("5", "revisit", "3"), ("3", "response", None), ("3", "revisit", "3"), ("1", "response", None), ("2", "response", None),
                            ("7", "response", None), ("8", "response", None), ("None", "revisit", "9"), ("9", "response", None),
                            ("10", "response", None), ("11", "response", None), ("12", "revisit", "11")])
    assert warc.archive_round_trip(spark, pages.limit(0)).count() == 0


def test_zip_members_with_and_without_zip64(monkeypatch):
    for limit in (zipfile.ZIP64_LIMIT, 10):
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)
        monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1 if limit == 10 else 65535)
        file = io.BytesIO()
        with zipfile.ZipFile(file, "w", zipfile.ZIP_STORED) as z:
            z.writestr("é.txt", b"first" * 9)
            z.writestr("packed", b"a" * 99, zipfile.ZIP_DEFLATED)
            z.writestr("b/c", b"second" * 9)
            z.comment = b"a comment"
        found = warc.zip_members(file, len(file.getvalue()))
        assert {m.name: file.getvalue()[m.offset:m.offset + m.size] for m in found} == {"é.txt": b"first" * 9, "b/c": b"second" * 9}
