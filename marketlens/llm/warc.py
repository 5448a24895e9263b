"""WARC archives in which every record can be read on its own.

Crawlers often compress a whole archive as one gzip stream, which can only be
read from its start. ``normalise`` inflates such a stream once and writes each
record as a gzip member of its own; ``index`` lists where each member lies.

Archives are written by Spark's text writer, so they can lie in any store that
Spark writes to, and a lost task leaves no half-written archive behind.
"""

from __future__ import annotations

import gzip
import hashlib
import struct
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.tables import stored
from marketlens.operators.joins import broadcast_if_small

#: Payloads of fewer bytes are never revisits.
SMALLEST_REVISIT = 1000
#: Records in one archive, at most.
ARCHIVE_RECORDS = 5000
CHUNK = 1 << 20
OUT_BYTES = 8 << 20
#: How hard gzip works, from 1 to 9.
LEVEL = 6
#: Bytes of a record that are inflated at a time in search of its header's end.
HEADER_BYTES = 1 << 14
#: A gzip header with one extra field: magic, method, flags, time, two more
#: flags, size of the extra field, its name and size, both skip lengths.
SKIP = struct.Struct("<2sBBIBBH2sHII")
SKIP_START = (b"\x1f\x8b", 8, 4, 0, 0, 255, 12, b"sl", 8)
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def records(pages: DataFrame, id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """One column ``record``: a WARC record for each page, without its last line feed.

    Of pages with equal payloads of SMALLEST_REVISIT bytes or more, the one with
    the greatest id is a response and the others are revisits that refer to
    it. Null counts as an empty payload. Line breaks in a url are left out.
    """
    pages = pages.select(F.col(id).alias("id"), F.coalesce(F.regexp_replace(url, r"[\r\n]", ""), F.lit("")).alias("url"), F.coalesce(html, F.lit("")).alias("html"))
    pages = pages.withColumns({"bytes": F.octet_length("html"), "digest": F.sha1("html")})
    same = pages.where(F.col("bytes") >= SMALLEST_REVISIT).groupBy("digest").agg(F.max("id").alias("first"), F.count("*").alias("n"))
    same = broadcast_if_small(stored(same.where("n > 1").select("digest", "first"), "equal_payloads"))
    pages = pages.join(same, "digest", "left")
    revisit = F.coalesce(F.col("first") != F.col("id"), F.lit(False))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("bytes"), F.lit("\r\n\r\n"))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("html")))
    name = lambda key: F.concat(F.lit("<urn:page:"), F.coalesce(key.cast("string"), F.lit("")), F.lit(">"))
    header = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        F.when(revisit, f"WARC-Type: revisit\r\nWARC-Profile: {REVISIT}").otherwise("WARC-Type: response"),
        F.concat(F.lit("WARC-Record-ID: "), name(F.col("id"))),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), name(F.col("first")))),
        F.concat(F.lit("WARC-Target-URI: "), F.col("url")),
        F.date_format(F.current_timestamp(), "'WARC-Date: 'yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length("block")),
    )
    return pages.withColumn("block", block).select(F.concat(header, F.lit("\r\n\r\n"), F.col("block"), F.lit("\r\n\r")).alias("record"))


def write_streams(records: DataFrame, path: str) -> None:
    """Archives that are one gzip stream each, as a crawler leaves them."""
    records.write.option("maxRecordsPerFile", ARCHIVE_RECORDS).text(path, compression="gzip", lineSep="\n")


def archives(spark: SparkSession, path: str) -> DataFrame:
    """(path, content) of each archive in a folder."""
    return spark.read.format("binaryFile").load(path).select("path", "content")


def inflate(content: memoryview) -> Iterator[bytes]:
    """The data of a gzip file of one or more members, in pieces."""
    start = 0
    while start < len(content):
        stream, at = zlib.decompressobj(31), start
        while not stream.eof:
            if at >= len(content):
                raise EOFError("an archive ends inside a gzip member")
            yield stream.decompress(content[at : at + CHUNK])
            at += CHUNK
        start = min(at, len(content)) - len(stream.unused_data)


def split(content: memoryview) -> Iterator[bytes]:
    """Each whole record of an archive."""
    data = bytearray()
    for piece in inflate(content):
        data += piece
        while (body := data.find(b"\r\n\r\n") + 4) > 3:
            size = int(fields(data[:body])[b"content-length"])
            if len(data) < body + size + 4:
                break
            yield bytes(data[: body + size + 4])
            del data[: body + size + 4]
    if data:
        raise EOFError("an archive ends inside a record")


def fields(header: bytes) -> dict[bytes, bytes]:
    """The named fields of a WARC or HTTP header."""
    lines = (line.partition(b":") for line in bytes(header).split(b"\r\n")[1:] if line)
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def member(record: bytes) -> bytes:
    """A record as gzip data whose header says how long it is.

    The length stands in an extra field named ``sl`` (skip lengths: compressed,
    inflated), so that a reader finds the next record without inflating this
    one. Other gzip readers pass over the field. The last byte is always 0.
    """
    deflate = zlib.compressobj(LEVEL, zlib.DEFLATED, -15)
    data = deflate.compress(record) + deflate.flush()
    tail = struct.pack("<II", zlib.crc32(record), len(record))
    if tail[-1]:  # 16 MB or more: an empty member follows, which ends in 0
        tail += gzip.compress(b"", mtime=0)
    length = SKIP.size + len(data) + len(tail)
    return SKIP.pack(*SKIP_START, length, len(record)) + data + tail


def places(archive: memoryview) -> Iterator[tuple[int, int]]:
    """(offset, length) of each record of an archive that ``normalise`` wrote, from the gzip headers alone."""
    at = 0
    while at < len(archive):
        *start, length, _ = SKIP.unpack_from(archive, at)
        if tuple(start) != SKIP_START:
            raise ValueError("an archive has gzip members without skip lengths; normalise it first")
        yield at, length
        at += length


def header(record: memoryview) -> bytes:
    """The WARC header of a compressed record; no more of it is inflated than that takes."""
    stream = zlib.decompressobj(31)
    data = stream.decompress(record, HEADER_BYTES)
    while b"\r\n\r\n" not in data and not stream.eof:
        data += stream.decompress(stream.unconsumed_tail, HEADER_BYTES)
    return data[: data.find(b"\r\n\r\n")]


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch["content"]:
            out, size = [], 0
            for record in split(memoryview(content.as_buffer())):
                out.append(member(record)[:-1])  # the writer supplies the last byte
                size += len(out[-1])
                if size > OUT_BYTES:
                    yield pa.record_batch([pa.array(out, pa.binary())], ["member"])
                    out, size = [], 0
            yield pa.record_batch([pa.array(out, pa.binary())], ["member"])


def normalise(spark: SparkSession, source: str, target: str) -> None:
    """Rewrites the archives of ``source`` to ``target`` with a gzip member for each record."""
    members = archives(spark, source).mapInArrow(_members, "member binary")
    members.select(F.col("member").cast("string")).write.text(target, lineSep="\0")


def _located(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("path", pa.string()), ("record_id", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            archive = memoryview(content.as_buffer())
            rows = [(path.as_py(), fields(header(archive[at : at + size]))[b"warc-record-id"].decode(), at, size) for at, size in places(archive)]
            yield _batch(rows, schema)


def index(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Writes (path, record_id, offset, length) of every record of the archives in ``source`` beside them.

    ``source`` holds archives that ``normalise`` wrote. Of each record only the
    header is inflated.
    """
    archives(spark, source).mapInArrow(_located, "path string, record_id string, offset long, length long").write.parquet(target)
    return spark.read.parquet(target)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    texts, numbers = pa.string(), pa.int64()
    schema = pa.schema([("path", texts), ("offset", numbers), ("record_id", texts), ("record_type", texts), ("refers_to", texts), ("payload_bytes", numbers), ("payload_digest", texts)])
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            archive, rows = memoryview(content.as_buffer()), []
            for at, length in places(archive):
                record = gzip.decompress(archive[at : at + length])
                head, _, block = record[:-4].partition(b"\r\n\r\n")
                warc, (http, _, payload) = fields(head), block.partition(b"\r\n\r\n")
                size, digest = len(payload), hashlib.sha1(payload).hexdigest()
                if warc[b"warc-type"] == b"revisit":  # the payload is elsewhere; the headers describe it
                    size, digest = int(fields(http)[b"content-length"]), warc[b"warc-payload-digest"].decode().removeprefix("sha1:")
                rows.append((path.as_py(), at, warc[b"warc-record-id"].decode(), warc[b"warc-type"].decode(), warc.get(b"warc-refers-to", b"").decode() or None, size, digest))
            yield _batch(rows, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.record_batch([pa.array(list(c), t) for c, t in zip(columns, schema.types)], schema=schema)


def read_records(spark: SparkSession, source: str, located: DataFrame) -> DataFrame:
    """(record_id, record_type, refers_to, payload_bytes, payload_digest) of the records in ``located``.

    ``located`` has rows of ``index``, all or some. Size and digest are those of
    the full payload, also for revisits. Archives are read where they lie, a
    record at a time; only these short rows meet the index, so what is
    shuffled follows the number of records and not the size of the archives.
    """
    found = archives(spark, source).mapInArrow(
        _read, "path string, offset long, record_id string, record_type string, refers_to string, payload_bytes long, payload_digest string"
    )
    return found.join(located, ["path", "offset"], "left_semi").drop("path", "offset")
