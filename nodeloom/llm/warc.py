"""WARC archives of web pages, written and read by Spark.

A large payload becomes a row for each of its parts, with the record's identifier and the
part's number, and is stored as a WARC record followed by continuation records. Each part
carries the SHA-1 digest of the payload up to its end, so that reader and writer go through a
payload part by part and never build the whole record again. Pages with the same payload are
stored once; the others refer to the stored one as revisits.

Every record names the archive in its second line. That line doesn't occur in payloads, so
Spark's text source can split archives between records and read one file in many tasks.
"""

from __future__ import annotations

import hashlib
import uuid
from base64 import b32encode
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nodeloom.session import checkpoint_dir, read_table

PART_CHARS = 1 << 20
LEAST_SHARED_BYTES = 0

PART_SCHEMA = ("record string, part int, parts int, page_id long, record_type string, refers_to long, "
               "payload_bytes long, payload_digest string, content string")
_START = "WARC/1.1\r\nWARC-Warcinfo-ID: <urn:uuid:{}>\r\n"


def _digest(sha1) -> str:
    return b32encode(sha1.digest()).decode()


def with_record_types(pages: DataFrame, least_bytes: int = LEAST_SHARED_BYTES) -> DataFrame:
    """Add ``record_type`` and ``refers_to`` to pages with ``page_id`` and ``html``.

    Of pages with equal payloads of at least ``least_bytes``, that with the largest id is the
    ``response`` and the others are ``revisit`` records that refer to it. Smaller payloads are
    all responses. Rows that repeat the largest id are responses too.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    pages = pages.withColumn("sha1", F.when(F.octet_length(payload) >= least_bytes, F.sha1(payload)))
    shared = (pages.filter("sha1 is not null").groupBy("sha1")
              .agg(F.count("*").alias("pages"), F.max("page_id").alias("stored"))
              .filter("pages > 1").select("sha1", "stored"))
    revisit = F.col("stored").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("stored"))
    return pages.join(shared, "sha1", "left").select(
        "page_id", "url", "html", F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.when(revisit, F.col("stored")).alias("refers_to"))


def _cut(text: str, length: int) -> Iterator[str]:
    for at in range(0, max(1, len(text)), length):
        yield text[at:at + length]


def write_archive(pages: DataFrame, path: str, part_chars: int = PART_CHARS,
                  least_bytes: int = LEAST_SHARED_BYTES) -> None:
    """Write one WARC record for each row of ``pages`` (``page_id``, ``url``, ``html``) as
    gzip-compressed files in the new folder ``path``. A null ``html`` is an empty payload."""
    start = _START.format(uuid.uuid4())
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def records(page_id: int | None, url: str | None, html: str | None, kind: str,
                refers_to: int | None) -> Iterator[str]:
        html, name = html or "", uuid.uuid4()
        whole, size = hashlib.sha1(), 0
        for part in _cut(html, part_chars):
            block = part.encode()
            whole.update(block)
            size += len(block)
        http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n"
        so_far, parts = hashlib.sha1(), -(-len(html) // part_chars) or 1
        for number, part in enumerate(_cut(html, part_chars) if kind == "response" else [""], 1):
            block = part.encode()
            so_far.update(block)
            head = [f"WARC-Type: {'continuation' if number > 1 else kind}", f"WARC-Date: {date}",
                    f"WARC-Record-ID: <urn:uuid:{uuid.uuid4() if number > 1 else name}>",
                    f"WARC-Target-URI: {' '.join((url or '').split())}",
                    f"WARC-Payload-Digest: sha1:{_digest(whole)}"]
            if page_id is not None:
                head.append(f"Page-ID: {page_id}")
            if refers_to is not None:
                head.append(f"Refers-To-Page-ID: {refers_to}")
            if kind == "response" and parts > 1:
                head += [f"WARC-Segment-Number: {number}", f"WARC-Segment-Origin-ID: <urn:uuid:{name}>",
                         f"Segments: {parts}", f"Digest-So-Far: sha1:{_digest(so_far)}"]
            before = http if number == 1 else ""
            head.append(f"Content-Length: {len(before) + len(block)}")
            yield start + "\r\n".join(head) + "\r\n\r\n" + before + part + "\r\n"

    def serialise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, chars = [], 0
            for row in zip(*batch.columns):
                for record in records(*(value.as_py() for value in row)):
                    held.append(record)
                    chars += len(record)
                    if chars > 4 * PART_CHARS:
                        yield pa.record_batch({"value": held})
                        held, chars = [], 0
            if held:
                yield pa.record_batch({"value": held})

    with_record_types(pages, least_bytes).mapInArrow(serialise, "value string").write.option(
        "lineSep", "\r\n").option("compression", "gzip").text(path)


def read_parts(spark: SparkSession, path: str) -> DataFrame:
    """The archive's record parts with columns ``PART_SCHEMA``. The digest of a payload in one
    part is checked here; ``content`` is kept where a payload has several parts."""
    first = [row["value"] for row in spark.read.text(path).head(2)]
    if not first:
        return spark.createDataFrame([], PART_SCHEMA)
    start = "WARC/1.1\r\n" + first[1].rstrip("\r") + "\r\n"

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_parse(value.as_py().removeprefix(start)) for value in batch.column(0)]
            yield pa.RecordBatch.from_pylist(rows, _PART_ARROW)

    return spark.read.option("lineSep", "\r\n\r\n" + start).text(path).mapInArrow(parse, PART_SCHEMA)


_PART_ARROW = pa.schema([
    ("record", pa.string()), ("part", pa.int32()), ("parts", pa.int32()), ("page_id", pa.int64()),
    ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()),
    ("payload_digest", pa.string()), ("content", pa.string())])


def _fields(head: str) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.split("\r\n") if ": " in line)


def _parse(text: str) -> dict:
    head, _, rest = text.partition("\r\n\r\n")
    fields = _fields(head)
    block = rest.encode()[:int(fields["Content-Length"])]
    number, parts = int(fields.get("WARC-Segment-Number", 1)), int(fields.get("Segments", 1))
    size = None
    if number == 1:
        http, _, block = block.partition(b"\r\n\r\n")
        size = int(_fields(http.decode())["Content-Length"])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response" and parts == 1:
        _check(hashlib.sha1(block), digest, fields)
    number_or_none = lambda name: int(fields[name]) if name in fields else None
    return {"record": fields.get("WARC-Segment-Origin-ID", fields["WARC-Record-ID"]), "part": number,
            "parts": parts, "page_id": number_or_none("Page-ID"), "record_type": fields["WARC-Type"],
            "refers_to": number_or_none("Refers-To-Page-ID"), "payload_bytes": size,
            "payload_digest": digest if parts == 1 else fields["Digest-So-Far"].removeprefix("sha1:"),
            "content": block.decode() if parts > 1 else None}


def _check(sha1, digest: str, fields: dict) -> None:
    if _digest(sha1) != digest:
        raise ValueError(f"payload digest does not match in {fields}")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """One row for each page in the archive: ``page_id``, ``payload_bytes``,
    ``payload_digest`` (base32 SHA-1), ``record_type`` and ``refers_to``.

    The parts of a payload are brought together in order and run through one digest; each
    part's own digest of all before it must match.
    """
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sha1 = hashlib.sha1()
        names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
        first: dict = {}
        for batch in batches:
            found = []
            for row in (dict(zip(batch.schema.names, (v.as_py() for v in values)))
                        for values in zip(*batch.columns)):
                if row["part"] == 1:
                    first, sha1 = row, hashlib.sha1()
                if row["parts"] > 1:
                    sha1.update(row["content"].encode())
                    _check(sha1, row["payload_digest"], {"record": row["record"], "part": row["part"]})
                if row["part"] == row["parts"]:
                    found.append({n: first[n] for n in names} | {"payload_digest": row["payload_digest"]})
            yield pa.RecordBatch.from_pylist(found, pa.schema([_PART_ARROW.field(n) for n in names]))

    return read_parts(spark, path).repartition("record").sortWithinPartitions("record", "part").mapInArrow(
        join, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archive_page_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the whole ``pages`` table as a WARC archive and read it back."""
    path = f"{checkpoint_dir(spark)}/archive-{uuid.uuid4().hex}"
    write_archive(read_table(spark, tables_dir, "pages"), path)
    return read_archive(spark, path)
