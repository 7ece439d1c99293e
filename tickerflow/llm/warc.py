"""Web archives (WARC) as a Spark data source, for writing and for reading.

``register(spark)`` makes the format ``warc`` known.  A written folder holds one file per task and a
list of the files that were committed, so files of failed or repeated tasks are never read.  Each
record is a gzip member of its own.  The reader takes a file per task, reads a record's headers
first, and passes over the payloads of records that the pushed-down filters exclude.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import io
import json
import posixpath
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, In, InputPartition, StringStartsWith, WriterCommitMessage

SCHEMA = "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, payload_length long, payload binary"
MANIFEST = "_committed.json"
#: Payload bytes that the reader gathers before it hands a batch on.
BATCH_BYTES = 8 << 20

_HEADERS = {"WARC-Record-ID": "record_id", "WARC-Type": "record_type", "WARC-Target-URI": "target_uri", "WARC-Refers-To": "refers_to", "WARC-Payload-Digest": "payload_digest"}


def register(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def payload_digest(payload: bytes) -> str:
    """The SHA-1 of a payload in base32, as archives state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def with_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Records for ``pages`` (page_id, url, html): equal payloads are stored once.

    Of pages with equal payloads of ``least_bytes`` or more, the one with the largest page_id is the
    response and the others refer to it.  A null html is an empty payload.
    """
    read = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload")).withColumn("sha1", F.sha1("payload"))
    stored = read.where(F.length("payload") >= least_bytes).groupBy("sha1").agg(F.max("page_id").alias("original"))
    revisits = (F.col("original") != F.col("page_id")).eqNullSafe(True)
    return read.join(stored, "sha1", "left").select(
        F.concat(F.lit("urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit(""))).alias("record_id"),
        F.when(revisits, "revisit").otherwise("response").alias("record_type"),
        F.col("url").alias("target_uri"),
        F.when(revisits, F.concat(F.lit("urn:page:"), F.col("original").cast("string"))).alias("refers_to"),
        F.lit(None).cast("string").alias("payload_digest"),
        F.length("payload").cast("long").alias("payload_length"),
        "payload",
    )


class WarcSource(DataSource):
    """Options: ``path``, a folder in any store that pyarrow reaches; it must be new when written."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"])

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"])


def _store(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if ":" in path else "file://" + path)


@dataclass
class WrittenFile(WriterCommitMessage):
    name: str


class WarcWriter(DataSourceArrowWriter):
    """Writes rows of the source's schema; a record's digest is taken from its payload."""

    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFile:
        store, folder = _store(self.path)
        store.create_dir(folder, recursive=True)
        name = f"part-{uuid.uuid4().hex}.warc.gz"
        now = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        with store.open_output_stream(posixpath.join(folder, name), compression=None) as out:
            for batch in iterator:
                for row in batch.to_pylist():
                    out.write(gzip.compress(record(row, now), 1))
        return WrittenFile(name)

    def commit(self, messages: list[WrittenFile | None]) -> None:
        store, folder = _store(self.path)
        store.create_dir(folder, recursive=True)
        with store.open_output_stream(posixpath.join(folder, MANIFEST), compression=None) as out:
            out.write(json.dumps(sorted(m.name for m in messages if m)).encode())

    def abort(self, messages: list[WrittenFile | None]) -> None:
        """Nothing refers to the files, as no list of them was written."""


def record(row: dict, date: str) -> bytes:
    """A response with its payload, or a revisit, which has the headers only."""
    payload = row["payload"] or b""
    stored = b"" if row["record_type"] == "revisit" else payload
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode() + stored
    headers = {
        "WARC-Type": row["record_type"],
        "WARC-Record-ID": f"<{row['record_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": row["target_uri"],
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "WARC-Refers-To": f"<{row['refers_to']}>" if row["refers_to"] else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if row["record_type"] == "revisit" else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(f"{k}: {' '.join(str(v).split())}\r\n" for k, v in headers.items() if v is not None)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


@dataclass
class ArchiveFile(InputPartition):
    name: str


class WarcReader(DataSourceReader):
    def __init__(self, path: str):
        self.path, self.tests = path, []

    def pushFilters(self, filters) -> Iterator:
        """Tests on headers are made before a payload is read; the others are left to Spark."""
        for f in filters:
            column = f.attribute[0] if len(getattr(f, "attribute", ())) == 1 else None
            if column in _HEADERS.values() and isinstance(f, EqualTo):
                self.tests.append((column, "in", (f.value,)))
            elif column in _HEADERS.values() and isinstance(f, In):
                self.tests.append((column, "in", tuple(f.value)))
            elif column in _HEADERS.values() and isinstance(f, StringStartsWith):
                self.tests.append((column, "starts", f.value))
            else:
                yield f

    def partitions(self) -> list[ArchiveFile]:
        store, folder = _store(self.path)
        with store.open_input_stream(posixpath.join(folder, MANIFEST), compression=None) as f:
            return [ArchiveFile(name) for name in json.loads(f.read())]

    def read(self, partition: ArchiveFile) -> Iterator[pa.RecordBatch]:
        store, folder = _store(self.path)
        rows, size = [], 0
        with store.open_input_stream(posixpath.join(folder, partition.name), compression=None) as raw:
            for row in records(io.BufferedReader(gzip.GzipFile(fileobj=raw), 1 << 16), self._wanted):
                rows.append(row)
                size += len(row["payload"] or b"")
                if size >= BATCH_BYTES or len(rows) >= 10_000:
                    yield pa.RecordBatch.from_pylist(rows, _ARROW)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, _ARROW)

    def _wanted(self, row: dict) -> bool:
        for column, kind, value in self.tests:
            own = row[column]
            if own is None or (own not in value if kind == "in" else not own.startswith(value)):
                return False
        return True


_ARROW = pa.schema([*((c, pa.string()) for c in ("record_id", "record_type", "target_uri", "refers_to", "payload_digest")), ("payload_length", pa.int64()), ("payload", pa.binary())])


def records(stream: io.BufferedReader, wanted=lambda row: True) -> Iterator[dict]:
    """The wanted records of an archive.  A payload that doesn't have its stated digest is an error."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a record should begin here: {line[:40]!r}")
        headers = _read_headers(stream)
        row = {column: headers.get(name.lower()) for name, column in _HEADERS.items()}
        row |= {c: row[c].strip("<>") for c in ("record_id", "refers_to") if row[c]}
        row["payload_digest"] = (row["payload_digest"] or "").removeprefix("sha1:") or None
        left = int(headers["content-length"])
        if not wanted(row):
            while left:
                left -= len(stream.read(min(left, 1 << 20))) or left
            continue
        block = stream.read(left)
        head, _, payload = block.partition(b"\r\n\r\n")
        http = _read_headers(io.BytesIO(head + b"\r\n\r\n"))
        digest = row["payload_digest"]
        revisit = row["record_type"] == "revisit"
        if digest and not revisit and payload_digest(payload) != digest:
            raise ValueError(f"the payload of {row['record_id']} doesn't have its digest")
        length = int(http.get("content-length", 0)) if revisit else len(payload)
        yield row | {"payload_length": length, "payload": None if revisit else payload}


def _read_headers(stream) -> dict[str, str]:
    headers = {}
    while (line := stream.readline()).strip():
        name, _, value = line.decode("utf-8", errors="replace").partition(":")
        headers[name.strip().lower()] = value.strip()
    return headers
