"""Web archives: WARC records in ZIP packages, written and read in place.

A package is a ZIP file with stored (uncompressed) members: ``archive/data.warc.gz``,
one gzip member per record, and ``indexes/index.cdx``, one line per record with
its place in the archive. Reading takes the ZIP directory at the file's end (ZIP64
where needed), then the index, then just the bytes of each record. Nothing is
extracted. Files are opened by URI through Arrow's file systems, so they may be in
any store that those reach.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from typing import Any, NamedTuple

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from croplake.session import materialize, new_run_dir

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.cdx"
REVISIT_BYTES = 100
PACKAGE_BYTES = 1 << 30
LEVEL = 3


class Member(NamedTuple):
    """A stored ZIP member; offset is that of its data in the file."""

    name: str
    offset: int
    size: int


def _open(uri: str):
    system, path = fs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("file:") else f"file://{uri}")
    return system, path


def _read(file: Any, offset: int, size: int) -> bytes:
    file.seek(offset)
    data = file.read(size)
    if len(data) != size:
        raise ValueError(f"the file ends within {size} bytes at {offset}")
    return data


def zip_members(file: Any, size: int) -> list[Member]:
    """The members of a ZIP file, from its central directory; only stored ones can be read in place."""
    tail_at = max(0, size - 65_557)
    tail = _read(file, tail_at, size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("no ZIP directory")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    if 0xFFFF == count or 0xFFFFFFFF in (length, start):
        place = struct.unpack_from("<4sIQI", _read(file, tail_at + end - 20, 20))
        if place[0] != b"PK\x06\x07":
            raise ValueError("no ZIP64 locator")
        count, length, start = struct.unpack_from("<QQQ", _read(file, place[2], 56), 32)
    directory, at, found = _read(file, start, length), 0, []
    for _ in range(count):
        method = struct.unpack_from("<H", directory, at + 10)[0]
        packed, full, n_name, n_extra, n_comment = struct.unpack_from("<IIHHH", directory, at + 20)
        local = struct.unpack_from("<I", directory, at + 42)[0]
        name = directory[at + 46:at + 46 + n_name].decode()
        extra, at = directory[at + 46 + n_name:at + 46 + n_name + n_extra], at + 46 + n_name + n_extra + n_comment
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:  # 64-bit values, for the fields that are full, in this order
                values = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                full = next(values) if full == 0xFFFFFFFF else full
                packed = next(values) if packed == 0xFFFFFFFF else packed
                local = next(values) if local == 0xFFFFFFFF else local
            extra = extra[4 + n:]
        if method:
            continue
        n_name, n_extra = struct.unpack_from("<HH", _read(file, local + 26, 4))
        found.append(Member(name, local + 30 + n_name + n_extra, packed))
    return found


def _record(row: dict[str, Any]) -> bytes:
    """One gzip member: a WARC response with its HTTP block, or a revisit without payload."""
    payload = row["payload"] or b""
    revisit = row["refers_to"] is not None
    http = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            + f"Content-Length: {row['payload_bytes']}\r\n\r\n".encode())
    block = http if revisit else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
             f"WARC-Record-ID: <urn:page:{row['page_id']}>", f"WARC-Target-URI: {row['url'] or ''}".replace("\r", "").replace("\n", ""),
             "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha256:{row['digest']}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if revisit:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: <urn:page:{row['refers_to']}>"]
    packer = zlib.compressobj(LEVEL, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


class _Package:
    """Writes one ZIP package; the index follows once the archive member is complete."""

    def __init__(self, folder: str):
        self.uri = f"{folder}/{uuid.uuid4().hex}.wacz"
        system, path = _open(self.uri)
        system.create_dir(path.rpartition("/")[0], recursive=True)
        self._out = system.open_output_stream(path)
        self._zip = zipfile.ZipFile(self._out, "w", zipfile.ZIP_STORED)
        self._member = self._zip.open(zipfile.ZipInfo(ARCHIVE), "w", force_zip64=True)
        self._index: list[str] = []
        self.size = 0

    def add(self, record: bytes) -> None:
        self._member.write(record)
        self._index.append(f"{self.size} {len(record)}\n")
        self.size += len(record)

    def close(self) -> tuple[str, int]:
        self._member.close()
        self._zip.writestr(zipfile.ZipInfo(INDEX), "".join(self._index))
        self._zip.close()
        self._out.close()
        return self.uri, len(self._index)


def write_packages(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Writes a record per page below ``folder``; returns the packages (uri, n_records).

    Of pages with equal payloads of at least REVISIT_BYTES bytes, the one with the
    smallest id (nulls last; the first stored of equal ids) keeps the payload, and
    the others refer to it. ``pages`` must be a stored table, whose rows come in the
    same order each time. A null payload is empty. A task that runs again writes new
    files; only those of the run that counted are listed.
    """
    payload = F.coalesce(F.encode(F.col(html), "UTF-8"), F.lit(b""))
    rows = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), payload.alias("payload"),
                        F.monotonically_increasing_id().alias("_at")).withColumns({
        "digest": F.sha2("payload", 256), "payload_bytes": F.octet_length("payload").cast("long")})
    rank = F.struct(F.col("page_id").isNull().alias("no_id"), "page_id", "_at")
    copies = materialize(rows.where(F.col("payload_bytes") >= REVISIT_BYTES).groupBy("digest").agg(
        F.min(rank).alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1").select("digest", "_first"), "page-copies")
    other = F.col("_first._at") != F.col("_at")
    records = rows.join(copies, "digest", "left").select(
        "page_id", "url", F.when(~F.coalesce(other, F.lit(False)), F.col("payload")).alias("payload"), "digest", "payload_bytes",
        F.when(other, F.coalesce(F.col("_first.page_id").cast("string"), F.lit(""))).alias("refers_to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        package = None
        for batch in batches:
            for start in range(0, len(batch), 256):
                for row in batch.slice(start, 256).to_pylist():
                    package = package or _Package(folder)
                    package.add(_record({**row, "page_id": "" if row["page_id"] is None else row["page_id"]}))
                    if package.size >= PACKAGE_BYTES:
                        yield pa.RecordBatch.from_pylist([dict(zip(("uri", "n_records"), package.close()))])
                        package = None
        if package:
            yield pa.RecordBatch.from_pylist([dict(zip(("uri", "n_records"), package.close()))])

    return materialize(records.mapInArrow(run, "uri string, n_records long"), "packages")


def _places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The byte range of every record, from the packages' indexes."""
    for batch in batches:
        for uri in batch["uri"]:
            system, path = _open(uri)
            with system.open_input_file(path) as file:
                members = {m.name: m for m in zip_members(file, file.size())}
                index = _read(file, members[INDEX].offset, members[INDEX].size).decode().split()
            starts = pd.Series(index[::2], dtype="int64") + members[ARCHIVE].offset
            yield pd.DataFrame({"uri": uri, "offset": starts, "size": pd.Series(index[1::2], dtype="int64")})


def _records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Reads and parses the records at the given ranges."""
    for batch in batches:
        for uri, part in batch.groupby("uri"):
            system, path = _open(uri)
            with system.open_input_file(path) as file:
                rows = []
                for offset, size in zip(part["offset"], part["size"]):
                    head, _, block = zlib.decompress(_read(file, offset, size), 31).partition(b"\r\n\r\n")
                    fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
                    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
                    revisit = fields["WARC-Type"] == "revisit"
                    rows.append((
                        fields["WARC-Record-ID"][10:-1] or None, fields["WARC-Target-URI"], fields["WARC-Type"],
                        fields["WARC-Refers-To"][10:-1] or None if revisit else None, None if revisit else payload,
                        int(http.rpartition(b": ")[2]) if revisit else len(payload),
                        fields["WARC-Payload-Digest"][7:] if revisit else hashlib.sha256(payload).hexdigest()))
                    if len(rows) == 256:
                        yield pd.DataFrame(rows, columns=_COLUMNS)
                        rows = []
                yield pd.DataFrame(rows, columns=_COLUMNS)


_COLUMNS = ["page_id", "url", "record_type", "refers_to", "payload", "payload_bytes", "payload_digest"]
_SCHEMA = ("page_id string, url string, record_type string, refers_to string, payload binary, "
           "payload_bytes long, payload_digest string")


def read_packages(spark: SparkSession, packages: DataFrame) -> DataFrame:
    """One row per record of the packages listed in column ``uri``.

    A revisit has no payload of its own; its size and digest are those of the page
    it refers to. A package larger than a task's share is read by many tasks. An
    empty list gives no rows.
    """
    places = packages.select("uri").mapInPandas(_places, "uri string, offset long, size long")
    n = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return places.repartition(n).sortWithinPartitions("uri", "offset").mapInPandas(_records, _SCHEMA)


def archive_round_trip(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Archives the pages in the shared folder and reads every record back."""
    return read_packages(spark, write_packages(pages, new_run_dir(spark, "web-archive")))
