"""Writes WARC archives and reads them back in parallel.

Writing: every record is a gzip member of its own. A payload of at least
``min_bytes`` that several pages share is stored once, with the page of the
smallest id; the others become ``revisit`` records that point to it. Each
task writes its own archive under a fresh name and reports it; only reported
archives count, so a task that is repeated leaves no double records.

Reading: archives are cut into byte ranges. A task looks for gzip magic from
the start of its range, accepts the first candidate that decodes to a WARC
header and then follows the members. It owns the records that start inside
its range and may read beyond the end for the last one.

Folders are addressed by URI (``file:``, ``hdfs:``, ``s3:``) through pyarrow's
file systems and must be visible to every executor.

Defined results: a null payload is an empty one; a null URL leaves out the
target header, blanks and control characters in a URL come back percent-encoded; rows that repeat the smallest id of a payload are all
responses; pages without an id get a record without a page id, are never
referred to and come back with a null id.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refillwise.llm.common import open_path

MAGIC = b"\x1f\x8b\x08"
VERSION = b"WARC/1.1\r\n"
SPLIT_BYTES = 32 << 20
READ_BYTES = 1 << 20
RECORD = ("record_id string, url string, record_type string, refers_to_record string, "
          "payload_bytes long, payload_digest string, payload binary")
PAGE_ID = r"^<urn:page:(-?[0-9]+)>$"
BLANK = re.compile(r"[\x00-\x20\x7f]")


def with_revisits(pages: DataFrame, min_bytes: int = 100, page_id: str = "page_id",
                  url: str = "url", payload: str = "html") -> DataFrame:
    """Pages as records to write; ``refers_to`` is set for repeated payloads."""
    page = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).alias("url"),
                        F.coalesce(F.col(payload).cast("binary"), F.lit(b"")).alias("payload"))
    page = page.withColumn("digest", F.sha2("payload", 256))
    repeated = (page.where(F.col("page_id").isNotNull() & (F.octet_length("payload") >= min_bytes))
                .groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
                .where(F.col("n") > 1).select("digest", "first"))
    return page.join(repeated, "digest", "left").select(
        "page_id", "url", "payload", "digest",
        F.when(F.col("first") != F.col("page_id"), F.col("first")).alias("refers_to"))


def record_bytes(page_id: int | None, url: str | None, payload: bytes, digest: str,
                 refers_to: int | None) -> bytes:
    """One WARC record; a revisit keeps the HTTP header but not the payload."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http + (payload if refers_to is None else b"")
    head = [f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'none' if page_id is None else page_id}>",
            "WARC-Date: 1970-01-01T00:00:00Z",
            f"WARC-Payload-Digest: sha256:{digest}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        head.append(f"WARC-Target-URI: {BLANK.sub(lambda m: f'%{ord(m[0]):02X}', url)}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return VERSION + "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(records: DataFrame, folder: str) -> list[tuple[str, int]]:
    """Write the rows of ``with_revisits``; returns each archive's name and size."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_path(folder)
        name, size = f"part-{uuid.uuid4().hex}.warc.gz", 0
        store.create_dir(root, recursive=True)
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                for row in zip(*(batch.column(c) for c in (
                        "page_id", "url", "payload", "digest", "refers_to"))):
                    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                    data = packer.compress(record_bytes(*(v.as_py() for v in row))) + packer.flush()
                    out.write(data)
                    size += len(data)
        yield pa.RecordBatch.from_pydict({"name": [name], "size": [size]})

    made = records.mapInArrow(write, "name string, size long").collect()
    return [(f"{folder}/{r['name']}", r["size"]) for r in made if r["size"]]


class _Range:
    """Buffered reading of one archive from a given offset."""

    def __init__(self, handle, start: int):
        self.handle, self.at, self.data = handle, start, b""
        handle.seek(start)

    def more(self) -> bool:
        new = self.handle.read(READ_BYTES)
        self.data += new
        return bool(new)

    def skip(self, n: int) -> None:
        self.data, self.at = self.data[n:], self.at + n


def _is_record(source: _Range) -> bool:
    """Does the member at the current place decode to a WARC header?"""
    try:
        return zlib.decompressobj(31).decompress(source.data, len(VERSION)).startswith(b"WARC/")
    except zlib.error:
        return False


def _member(source: _Range) -> bytes:
    """Decode the member at the current place and move behind it."""
    unpack, parts = zlib.decompressobj(31), []
    while not unpack.eof:
        if not source.data and not source.more():
            raise EOFError(f"archive ends inside the record at {source.at}")
        size = len(source.data)
        parts.append(unpack.decompress(source.data))
        source.skip(size - len(unpack.unused_data))
    return b"".join(parts)


def range_records(handle, start: int, end: int) -> Iterator[bytes]:
    """The decoded records that start in ``[start, end)`` of an open archive."""
    source, synced = _Range(handle, start), start == 0
    while source.at < end:
        if len(source.data) < READ_BYTES // 2 and not source.more() and not source.data:
            return
        if not synced:
            found = source.data.find(MAGIC)
            if found < 0:
                source.skip(max(1, len(source.data) - len(MAGIC) + 1))
                continue
            source.skip(found)
            if source.at >= end:
                return
            if len(source.data) < READ_BYTES // 2:
                source.more()
            if not _is_record(source):
                source.skip(1)
                continue
            synced = True
        yield _member(source)


def header_fields(lines: bytes) -> dict[str, str]:
    """Header lines by lower-case name."""
    named = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in named}


def parse_record(record: bytes) -> dict | None:
    """The columns of a response or revisit record, with the size and digest of its full payload.

    Other records give None. A revisit tells the size and digest only if its
    headers do; a digest other than SHA-256 keeps its prefix.
    """
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = header_fields(head)
    kind = fields.get("warc-type")
    if kind not in ("response", "revisit"):
        return None
    block = rest[:int(fields.get("content-length", len(rest)))]
    http, _, payload = block.partition(b"\r\n\r\n") if block.startswith(b"HTTP/") else (b"", b"", block)
    row = {"record_id": fields.get("warc-record-id"), "url": fields.get("warc-target-uri"),
           "record_type": kind, "refers_to_record": fields.get("warc-refers-to")}
    if kind == "response":
        return row | {"payload_bytes": len(payload), "payload": payload,
                      "payload_digest": hashlib.sha256(payload).hexdigest()}
    length, digest = header_fields(http).get("content-length", ""), fields.get("warc-payload-digest")
    return row | {"payload_bytes": int(length) if length.isdigit() else None, "payload": None,
                  "payload_digest": digest and digest.removeprefix("sha256:")}


def read_archives(spark: SparkSession, archives: list[tuple[str, int]],
                  split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """All responses and revisits in the archives, given as (URI, size), one row each.

    ``page_id`` and ``refers_to`` are the page numbers that ``write_archives``
    puts into record ids, and null in archives from elsewhere.
    """
    files = spark.createDataFrame(archives, "path string, size long")
    ranges = files.select("path", F.explode(F.sequence(
        F.lit(0).cast("long"), F.greatest(F.col("size") - 1, F.lit(0)),
        F.lit(split_bytes).cast("long"))).alias("start"))
    count = sum(1 + size // split_bytes for _, size in archives)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("record_id", pa.string()), ("url", pa.string()),
                            ("record_type", pa.string()), ("refers_to_record", pa.string()),
                            ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                            ("payload", pa.binary())])
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                store, name = open_path(os.path.dirname(path))
                with store.open_input_file(f"{name}/{os.path.basename(path)}") as handle:
                    rows, held = [], 0
                    for record in range_records(handle, start, start + split_bytes):
                        if (row := parse_record(record)) is None:
                            continue
                        rows.append(row)
                        held += len(record)
                        if held > 8 * READ_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, schema=schema)
                            rows, held = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema=schema)

    records = ranges.repartition(max(1, count)).mapInArrow(read, RECORD)
    return records.withColumns({name: F.regexp_extract(record, PAGE_ID, 1).try_cast("long") for name, record in (
        ("page_id", "record_id"), ("refers_to", "refers_to_record"))})
