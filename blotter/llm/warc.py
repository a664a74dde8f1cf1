"""WARC archives written and read through a table of payload chunks.

A payload is streamed as rows of at most CHUNK_BYTES, each with the record's
number, the chunk's number and the SHA-1 of everything up to its end. A record
is an HTTP response in chunked transfer coding, so its rows can be written one
after another by Spark's text writer, to any storage Spark reaches, and no task
holds more of a record than one chunk while writing or reading it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.session import materialize, run_dir
from blotter.sources.tables import read_table

CHUNK_BYTES = 1 << 20
#: Smaller payloads are stored again each time rather than referred to.
REVISIT_BYTES = 1000
NEWLINE = "\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_chunks(pages: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The pages' HTML in UTF-8 as rows of record, page_id, url, chunk, last, data, size, sha1.

    ``size`` and ``sha1`` cover the payload up to the chunk's end, so those of the
    last chunk are the payload's. An empty or NULL payload is one empty chunk.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in range(0, batch.num_rows, 100):
                part = batch.slice(r, 100)
                rows = []
                for i, html in enumerate(part.column(3)):
                    payload = memoryview(html.as_buffer() or b"") if html.is_valid else memoryview(b"")
                    digest = hashlib.sha1()
                    for chunk, at in enumerate(range(0, max(len(payload), 1), chunk_bytes)):
                        data = payload[at : at + chunk_bytes]
                        digest.update(data)
                        end = at + len(data)
                        rows.append((i, chunk, end == len(payload), data.tobytes(), end, digest.hexdigest()))
                row, chunk, last, data, size, sha1 = zip(*rows)
                ids = part.select([0, 1, 2]).take(pa.array(row, pa.int64()))
                yield pa.record_batch(
                    [*ids.columns, pa.array(chunk, pa.int32()), pa.array(last), pa.array(data, pa.binary()), pa.array(size, pa.int64()), pa.array(sha1)],
                    names=["record", "page_id", "url", "chunk", "last", "data", "size", "sha1"],
                )

    id_type = pages.schema["page_id"].dataType.simpleString()
    return pages.select(
        F.monotonically_increasing_id().alias("record"), "page_id", "url", F.col("html").cast("binary")
    ).mapInArrow(
        split,
        f"record long, page_id {id_type}, url string, chunk int, last boolean, data binary, size long, sha1 string",
    )


def _lines(*lines: Column | str) -> Column:
    """Header lines, each ended by a line break; a NULL line is left out."""
    return F.concat(*(F.coalesce(F.concat(F.lit(x) if isinstance(x, str) else x, F.lit(NEWLINE)), F.lit("")) for x in lines))


def write_warc(pages: DataFrame, path: str, date: str, revisit_bytes: int = REVISIT_BYTES) -> None:
    """Write one WARC record per page to gzip files in the new folder ``path``.

    Of pages with equal payloads of at least ``revisit_bytes``, the one with the
    largest page_id is stored as a response and the others as revisits of it
    (of rows that share that page_id, one). ``date`` is the capture time
    in ISO form. NULL addresses are left out of the headers.
    """
    chunks = materialize(payload_chunks(pages), "payload-chunks")
    whole = chunks.where("last").select("record", "page_id", "size", "sha1")
    repeated = (
        whole.where(F.col("size") >= revisit_bytes)
        .groupBy("sha1")
        .agg(F.max(F.struct("page_id", "record")).alias("kept"), F.count("*").alias("n"))
        .where("n > 1")
        .select("sha1", F.col("kept.page_id").alias("refers_to"), F.col("kept.record").alias("kept"))
    )
    kinds = whole.join(repeated, "sha1", "left").select(
        "record",
        F.col("size").alias("payload_bytes"),
        F.col("sha1").alias("digest"),
        F.when(F.col("kept") != F.col("record"), F.struct("refers_to")).alias("revisit"),
    )
    rows = chunks.drop("size", "sha1").join(kinds, "record").where("revisit IS NULL OR chunk = 0")
    is_revisit = F.col("revisit").isNotNull()
    size = F.col("payload_bytes")
    http = _lines(
        "HTTP/1.1 200 OK",
        "Content-Type: text/html; charset=utf-8",
        F.when(~is_revisit, "Transfer-Encoding: chunked"),
        "",
    )

    def coded(n: Column) -> Column:
        return F.length(F.hex(n)) + 4  # a chunk's size line and its closing line break

    full, rest = F.floor(size / CHUNK_BYTES), size % CHUNK_BYTES
    body = size + full * coded(F.lit(CHUNK_BYTES)) + F.when(rest > 0, coded(rest)).otherwise(0) + 5
    head = _lines(
        "WARC/1.1",
        F.concat(F.lit("WARC-Type: "), F.when(is_revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.col("page_id").cast("string"), F.lit(">")),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]", "")),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.concat(F.lit("WARC-Payload-Length: "), size.cast("string")),
        F.when(is_revisit, f"WARC-Profile: {PROFILE}"),
        F.concat(F.lit("WARC-Refers-To: <urn:page:"), F.col("revisit.refers_to").cast("string"), F.lit(">")),
        "Content-Type: application/http;msgtype=response",
        F.concat(F.lit("Content-Length: "), (F.octet_length(http) + F.when(is_revisit, 0).otherwise(body)).cast("string")),
        "",
    )
    data = F.when(is_revisit | (F.length("data") == 0), F.lit(b"")).otherwise(
        F.concat(F.hex(F.length("data")).cast("binary"), F.lit(NEWLINE.encode()), F.col("data"), F.lit(NEWLINE.encode()))
    )
    # The writer adds one line break to each row. It ends a chunk's data, or the
    # last of the two that end a record.
    end = F.when(is_revisit, F.lit(NEWLINE.encode())).otherwise(F.lit(f"0{NEWLINE * 3}".encode()))
    text = F.concat(
        F.when(F.col("chunk") == 0, F.concat(head, http)).otherwise("").cast("binary"),
        F.when(F.col("last") | is_revisit, F.concat(data, end)).otherwise(F.substring(data, F.lit(1), F.length(data) - 2)),
    )
    (
        rows.repartition("record")
        .sortWithinPartitions("record", "chunk")
        .select(text.cast("string").alias("value"))
        .write.option("lineSep", NEWLINE)
        .option("compression", "gzip")
        .text(path)
    )


class _Record:
    """One record as its lines arrive: headers, then the payload chunk by chunk."""

    def __init__(self):
        self.headers: dict[bytes, bytes] = {}
        self.digest, self.size = hashlib.sha1(), 0
        self.left = -1  # bytes missing from the chunk at hand; -1: a size line comes next

    def header(self, line: bytes) -> None:
        name, _, value = line.partition(b":")
        self.headers[name.strip().lower()] = value.strip()

    def add(self, line: bytes) -> bool:
        """Take a body line; True when the payload is complete."""
        if self.left < 0:
            self.left = int(line, 16)
            return self.left == 0
        self.digest.update(line)
        self.size += len(line)
        self.left -= len(line)
        if self.left:  # the line break was part of the data
            data = NEWLINE.encode()[: self.left]
            self.digest.update(data)
            self.size += len(data)
            self.left -= len(data)
            if not self.left:
                self.left = -2  # the break that ends the chunk follows on its own line
                return False
        else:
            self.left = -1
        return False


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read back archives written by :func:`write_warc`: one row per record.

    Columns: page_id, payload_bytes, payload_digest, record_type, refers_to. Size
    and digest of a response are taken from its payload as read, and a payload
    that differs from its header's digest is an error; those of a revisit are
    the ones it states. Gzip files are not split, so each is parsed in order.
    """

    def number(value: bytes | None) -> int | None:
        return int(value.removeprefix(b"<urn:page:").rstrip(b">")) if value else None

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        record, part, found = None, "", []
        for batch in batches:
            for value in batch.column(0):
                line = value.as_py()
                if record is None:
                    if line == b"WARC/1.1":
                        record, part = _Record(), "warc"
                    continue
                if part in ("warc", "http"):
                    if line:
                        record.header(line)
                        continue
                    part = {"warc": "http", "http": "body"}[part]
                    if part == "http" or record.headers[b"warc-type"] == b"response":
                        continue
                elif record.left == -2:
                    record.left = -1
                    continue
                elif not record.add(line):
                    continue
                h = record.headers
                kind = h[b"warc-type"].decode()
                digest = h[b"warc-payload-digest"].removeprefix(b"sha1:").decode()
                size = int(h[b"warc-payload-length"])
                if kind == "response" and (record.digest.hexdigest(), record.size) != (digest, size):
                    raise ValueError(f"damaged record {h.get(b'warc-record-id')}")
                found.append((number(h.get(b"warc-record-id")), size, digest, kind, number(h.get(b"warc-refers-to"))))
                record = None
            if found:
                ids, sizes, digests, kinds, targets = zip(*found)
                yield pa.record_batch(
                    [pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(digests), pa.array(kinds), pa.array(targets, pa.int64())],
                    names=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"],
                )
                found = []
        if record is not None:
            raise ValueError("an archive ends inside a record")

    lines = spark.read.option("lineSep", NEWLINE).text(path)
    return lines.select(F.col("value").cast("binary")).mapInArrow(
        parse, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    )


def archived_pages(
    spark: SparkSession, root: str, path: str | None = None, date: str = "2024-01-01T00:00:00Z"
) -> DataFrame:
    """Archive all pages as WARC records and read the archives back.

    ``path`` is the new folder for the archives, by default one under the
    session's shared folder. Returns one row per page: page_id, payload_bytes,
    payload_digest, record_type, refers_to.
    """
    path = path or run_dir(spark, "warc")
    write_warc(read_table(spark, root, "pages"), path, date)
    return read_warc(spark, path)
