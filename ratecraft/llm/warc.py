"""WARC archives: writing compressed records, and reading them back around damage."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.llm.tables import read, stored
from ratecraft.session import output_folder, ship_package

#: Equal payloads of at least this many bytes are stored once.
LEAST_REVISIT_BYTES = 1000
#: Records per archive; a reading task holds one archive at a time.
RECORDS_PER_FILE = 20_000
#: Uncompressed bytes per gzip member. Its length field then ends in a zero byte.
MEMBER_BYTES = 8 << 20
STEP = 1 << 16


def digest_label(sha1: bytes) -> str:
    return "sha1:" + base64.b32encode(sha1).decode()


def record(page: str, url: str, payload: bytes, refers_to: str | None) -> bytes:
    """One WARC record with its HTTP headers; a revisit leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    lines = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page}>",
        "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Target-URI: {re.sub(r'[\x00-\x20\x7f]+', '%20', url)}",
        f"WARC-Payload-Digest: {digest_label(hashlib.sha1(payload).digest())}", "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}"]
    if refers_to is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def compressed(data: bytes) -> bytes:
    """``data`` as gzip members, so that a reader can start at any record."""
    members = []
    for start in range(0, max(len(data), 1), MEMBER_BYTES):
        packer = zlib.compressobj(3, zlib.DEFLATED, 31)
        members.append(packer.compress(data[start:start + MEMBER_BYTES]) + packer.flush())
    return b"".join(members)


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write (page_id, url, html) as ``*.warc.gz``-style archives below ``folder``.

    Of equal payloads of at least ``LEAST_REVISIT_BYTES`` the largest page_id is
    written in full and the others as revisits of it. Null html is an empty
    payload, a null url an empty one; rows repeated with the same id are
    written in full each.
    """
    ship_package(pages.sparkSession)
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), payload.alias("payload"), F.sha2(payload, 256).alias("same"))
    repeated = (pages.select("page_id", F.sha2(payload, 256).alias("same"), F.octet_length(payload).alias("size"))
                .filter(F.col("size") >= LEAST_REVISIT_BYTES).groupBy("same").agg(F.max("page_id").alias("kept_id"), F.count("*").alias("n"))
                .filter("n > 1").select("same", "kept_id"))
    # Once written, the repeated payloads' true size lets Spark choose the join.
    planned = rows.join(stored(repeated, "repeated_payloads"), "same", "left").select(
        F.coalesce(F.col("page_id").cast("string"), F.lit("")), "url", "payload",
        F.when(F.col("kept_id") != F.coalesce("page_id", F.col("kept_id") - 1), F.col("kept_id")).cast("string"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(k, 200) for k in range(0, len(batch), 200)):
                records = [compressed(record(*row)) for row in zip(*(c.to_pylist() for c in part.columns))]
                yield pa.RecordBatch.from_arrays([pa.array([r[:-1] for r in records], pa.binary())], ["value"])

    # Spark's text writer puts the separator after each value: here the zero byte that ends every member.
    (planned.mapInArrow(run, "value binary").select(F.col("value").cast("string"))
     .write.option("lineSep", "\x00").option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder))


class Found(NamedTuple):
    """A record's place, headers and block, or a gap of bytes that hold no valid record."""

    start: int
    end: int
    headers: dict[str, str]
    block: bytes
    problem: str | None


_HEAD = re.compile(rb"WARC/1\.[0-9]\r\n((?:[^\r\n]+\r\n)*)\r\n")


def _parse(data: bytes | memoryview, at: int) -> tuple[dict[str, str], bytes, int] | None:
    """Headers, block and end of the valid record at ``at`` of uncompressed bytes; else None."""
    head = _HEAD.match(data, at)
    if not head:
        return None
    headers = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in head[1].decode("utf-8", "replace").split("\r\n") if x)}
    if not re.fullmatch("[0-9]{1,18}", headers.get("content-length", "")):
        return None
    end = head.end() + int(headers["content-length"])
    if bytes(data[end:end + 4]) != b"\r\n\r\n":
        return None
    block = bytes(data[head.end():end])
    _, _, payload = block.partition(b"\r\n\r\n")
    told = headers.get("warc-payload-digest", "")
    if headers.get("warc-type") == "response" and told.startswith("sha1:") and told != digest_label(hashlib.sha1(payload).digest()):
        return None
    return headers, block, end + 4


def _member(data: memoryview, at: int) -> tuple[bytes, int] | None:
    """The uncompressed gzip member at ``at`` and its end, or None if its checks fail."""
    reader, parts, here = zlib.decompressobj(31), [], at
    try:
        while not reader.eof and here < len(data):
            parts.append(reader.decompress(data[here:here + STEP]))
            here += min(STEP, len(data) - here)
    except zlib.error:
        return None
    return (b"".join(parts), here - len(reader.unused_data)) if reader.eof else None


def salvage(content: bytes) -> Iterator[Found]:
    """All valid records of an archive, compressed by record or not, and the gaps between them.

    Where a check fails (gzip CRC, header, length, payload digest) the reader
    searches for the next valid gzip member or version line and goes on there.
    """
    data, at, gap = memoryview(content), 0, None
    while at < len(data):
        found = None
        if content.startswith(b"\x1f\x8b\x08", at):
            text, end = b"", at
            while (member := _member(data, end)) and not (text and member[0].startswith(b"WARC/1.")):
                text, end = text + member[0], member[1]
                parsed = _parse(text, 0)
                if parsed or len(member[0]) < MEMBER_BYTES:  # only a full member's record goes on in the next
                    found = parsed and (parsed[0], parsed[1], end)
                    break
        elif content.startswith(b"WARC/1.", at):
            found = _parse(content, at)
        if found:
            if gap is not None:
                yield Found(gap, at, {}, b"", "no valid record")
                gap = None
            yield Found(at, found[2], found[0], found[1], None)
            at = found[2]
        else:
            gap = at if gap is None else gap
            starts = [k for k in (content.find(b"\x1f\x8b\x08", at + 1), content.find(b"WARC/1.", at + 1)) if k > 0]
            at = min(starts, default=len(data))
    if gap is not None:
        yield Found(gap, len(data), {}, b"", "no valid record")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archives below ``folder``: one row per record and per quarantined gap.

    path, start, end (bytes), problem (null for records), record_id, url,
    record_type, refers_to, payload_digest (hex SHA-1) and payload_bytes, both of
    the full payload, and html (null for revisits and gaps). A folder with only
    empty archives gives no rows.
    """
    ship_package(spark)

    def row(path: str, found: Found) -> tuple:
        if found.problem:
            return path, found.start, found.end, found.problem, *[None] * 7
        headers, (http, _, payload) = found.headers, found.block.partition(b"\r\n\r\n")
        full = headers.get("warc-type") != "revisit"
        size = len(payload) if full else int(re.search(rb"(?i)content-length:\s*([0-9]+)", http)[1])
        name = lambda key: headers[key].removeprefix("<urn:page:").removesuffix(">") if key in headers else None
        return (path, found.start, found.end, None, name("warc-record-id"), headers.get("warc-target-uri"), headers.get("warc-type"),
                name("warc-refers-to"), base64.b32decode(headers["warc-payload-digest"].removeprefix("sha1:")).hex(), size,
                payload.decode("utf-8", "replace") if full else None)

    fields = ("path string, start long, end long, problem string, record_id string, url string, record_type string, "
              "refers_to string, payload_digest string, payload_bytes long, html string")
    types = [pa.int64() if f.split()[1] == "long" else pa.string() for f in fields.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], [f.split()[0] for f in fields.split(", ")])

        for batch in batches:
            for k in range(len(batch)):
                path, rows = batch.column(0)[k].as_py(), []
                for found in salvage(batch.column(1)[k].as_py()):
                    rows.append(row(path, found))
                    if len(rows) == 500:
                        yield batch_of(rows)
                        rows = []
                if rows:
                    yield batch_of(rows)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    return files.select("path", "content").mapInArrow(run, fields)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and report each page's record."""
    archive = output_folder(spark, "page_archives")
    write_archives(read(spark, folder, "pages"), archive)
    return read_archives(spark, archive).filter(F.col("problem").isNull()).select(
        F.expr("try_cast(record_id as bigint)").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.expr("try_cast(refers_to as bigint)").alias("refers_to"))
