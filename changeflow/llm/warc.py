"""Write web pages to WARC archives and read them back.

Archives are gzip files of standard records. Large responses are split into segments:
a first record and continuations that name it. Pages with a payload that another page
already stores become revisit records. Reading frames the records by their stated
length, puts segments together by origin and number, checks the total length, and
removes the chunked transfer framing of the responses.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.session import run_folder

BREAK = "\r\n\r\n"
GAP = BREAK.encode()
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

#: Bytes of a response in one record; longer ones are continued in further records.
SEGMENT_BYTES = 1 << 20
CHUNK_BYTES = 1 << 14

HEADERS = {
    "record_id": "WARC-Record-ID", "record_type": "WARC-Type", "url": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest", "refers_to": "WARC-Refers-To",
    "origin": "WARC-Segment-Origin-ID", "segment": "WARC-Segment-Number", "total": "WARC-Segment-Total-Length",
}


def payload_digest(payload: bytes) -> str:
    """Base32 SHA-1, as archives state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def add_chunks(payload: bytes) -> bytes:
    """The payload in chunked transfer framing."""
    parts = (payload[i : i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES))
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0" + GAP


def remove_chunks(body: bytes) -> bytes | None:
    """The payload of a chunked body; null if its framing is broken."""
    parts, at = [], 0
    while True:
        end = body.find(b"\r\n", at)
        try:
            size = int(body[at:end].split(b";")[0], 16) if end >= 0 else -1
        except ValueError:
            return None
        if size < 0 or len(body) < end + 2 + size:
            return None
        if size == 0:
            return b"".join(parts)
        parts.append(body[end + 2 : end + 2 + size])
        at = end + 4 + size


def _record(block: bytes, **headers: str | int | None) -> bytes:
    """A record up to, but without, the two line breaks that end it."""
    lines = [f"{HEADERS[k]}: {v}" for k, v in headers.items() if v is not None]
    return "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]).encode() + block


def page_records(record_id: str, url: str, payload: bytes, refers_to: str | None, segment_bytes: int) -> Iterator[bytes]:
    """The records that store one page."""
    url = "".join(url.split())
    about = {"record_id": record_id, "url": url or None, "payload_digest": f"sha1:{payload_digest(payload)}"}
    if refers_to is not None:
        block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Length: {len(payload)}{BREAK}".encode()
        yield _record(block, record_type="revisit", refers_to=refers_to, **about)
        return
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nTransfer-Encoding: chunked{BREAK}".encode()
    block += add_chunks(payload)
    if len(block) <= segment_bytes:
        yield _record(block, record_type="response", **about)
        return
    yield _record(block[:segment_bytes], record_type="response", segment=1, **about)
    for number, at in enumerate(range(segment_bytes, len(block), segment_bytes), 2):
        last = at + segment_bytes >= len(block)
        yield _record(
            block[at : at + segment_bytes], record_type="continuation", record_id=f"{record_id[:-1]}:{number}>",
            origin=record_id, segment=number, total=len(block) if last else None,
        )


def _revisits(pages: DataFrame, least_bytes: int) -> DataFrame:
    """Pages whose payload a page with a larger id stores: ``(id, refers_to)``."""
    payloads = pages.where(F.octet_length("payload") >= least_bytes).select("id", F.sha1("payload").alias("digest"))
    shared = payloads.groupBy("digest").agg(F.max("id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    return payloads.join(shared, "digest").where("id < refers_to").select("id", "refers_to").distinct()


def write_archive(
    pages: DataFrame,
    path: str,
    least_bytes: int = 0,
    segment_bytes: int = SEGMENT_BYTES,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
) -> None:
    """Write a record for every page to gzip archives in the folder ``path``.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with the
    largest id is stored; the others revisit it. A null payload counts as empty, a null
    url is left out, a null id is written as an empty one. Repeated rows give repeated records.
    """
    spark = pages.sparkSession
    given = pages.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(url_col), F.lit("")).alias("url"),
        F.coalesce(F.col(payload_col).cast("binary"), F.lit(b"")).alias("payload"),
    )
    # Written first, so that Spark knows how large it is when it plans the join with the payloads.
    revisits = run_folder(spark, "revisits")
    _revisits(given, least_bytes).write.parquet(revisits)
    joined = given.join(spark.read.parquet(revisits), "id", "left").select(
        F.coalesce(F.col("id").cast("string"), F.lit("")).alias("id"), "url", "payload",
        F.col("refers_to").cast("string").alias("refers_to"),
    )

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 50):
                records = [
                    record
                    for page, url, payload, other in zip(*(c.to_pylist() for c in batch.slice(at, 50).columns))
                    for record in page_records(
                        f"<urn:page:{page}>", url, payload, None if other is None else f"<urn:page:{other}>", segment_bytes
                    )
                ]
                yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], names=["record"])

    records = joined.mapInArrow(write, "record binary").select(F.col("record").cast("string"))
    records.write.option("lineSep", BREAK).option("compression", "gzip").text(path)


class RecordReader:
    """Cuts a stream of bytes into records by their stated length."""

    def __init__(self) -> None:
        self._parts: list[bytes] = []
        self._held = 0
        self._needed = 0

    def feed(self, data: bytes) -> Iterator[tuple]:
        """Add bytes; yield the fields of every record that is now complete."""
        self._parts.append(data)
        self._held += len(data)
        if self._held < self._needed:
            return
        stream, at = b"".join(self._parts), 0
        self._needed = 0
        while (begin := stream.find(b"WARC/", at)) >= 0 and (end := stream.find(GAP, begin)) >= 0:
            lines = stream[begin:end].decode("utf-8", "replace").split("\r\n")[1:]
            headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
            length = int(headers.get("content-length", 0))
            if len(stream) < end + len(GAP) + length:
                self._needed = end + len(GAP) + length - begin
                at = begin
                break
            at = end + len(GAP) + length
            yield *(headers.get(h.lower()) for h in HEADERS.values()), stream[end + len(GAP) : at]
        rest = stream[at:]
        self._parts, self._held = [rest], len(rest)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the gzip archives at ``path``: header fields as text, and ``block``.

    Spark's text reader hands over each archive in order and in pieces between empty
    lines; it never splits gzip files. A record that the end of its file cuts off is left out.
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, current = RecordReader(), None
        names = [*HEADERS, "block"]
        types = [pa.string()] * len(HEADERS) + [pa.binary()]
        for batch in batches:
            found = []
            for file, piece in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if file != current:
                    reader, current = RecordReader(), file
                found.extend(reader.feed(piece + GAP))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names=names)

    pieces = spark.read.option("lineSep", BREAK).text(path)
    pieces = pieces.select(F.col("_metadata.file_path"), F.col("value").cast("binary"))
    return pieces.mapInArrow(read, ", ".join([f"{h} string" for h in HEADERS] + ["block binary"]))


def join_segments(records: DataFrame) -> DataFrame:
    """Records with the blocks of their continuations; ``whole`` tells whether nothing is missing.

    Segments are grouped by the record they continue and ordered by number. A record is
    whole if each number from one on is there once and the blocks have the stated total
    length. Records without segments are passed on without a shuffle.
    """
    fields = ["record_id", "record_type", "url", "payload_digest", "refers_to"]
    single = records.where("segment is null").select(*fields, "block", F.lit(True).alias("whole"))
    parts = records.where("segment is not null").select(
        F.coalesce("origin", "record_id").alias("id"),
        F.struct(F.col("segment").cast("int").alias("number"), F.col("total").cast("bigint").alias("total"), *fields, "block")
        .alias("part"),
    )
    grouped = parts.groupBy("id").agg(F.sort_array(F.collect_set("part")).alias("parts"))
    block = F.array_join(F.transform("parts.block", lambda b: b.cast("string")), "").cast("binary")
    numbers = F.sequence(F.lit(1), F.size("parts"))
    first = F.get("parts", F.lit(0))
    joined = grouped.select(
        *[first[f].alias(f) for f in fields], block.alias("block"), F.col("parts.number").alias("numbers"),
        numbers.alias("expected"), F.array_max("parts.total").alias("total"),
    ).select(
        *fields, "block",
        F.coalesce((F.col("numbers") == F.col("expected")) & (F.octet_length("block") == F.col("total")), F.lit(False))
        .alias("whole"),
    )
    return single.unionByName(joined)


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored page of the archives at ``path``.

    Columns: ``record_id``, ``record_type``, ``url``, ``refers_to``, ``payload`` (null for
    revisits and for broken records), ``payload_bytes``, ``payload_digest`` (computed from
    the payload, or as stated by a revisit) and ``valid``: all segments are there and the
    payload has the stated digest.
    """
    names = ["record_id", "record_type", "url", "refers_to", "payload", "payload_bytes", "payload_digest", "valid"]
    types = [pa.string()] * 4 + [pa.binary(), pa.int64(), pa.string(), pa.bool_()]

    def decode(record_id, record_type, url, stated, refers_to, block, whole) -> tuple:
        head, _, body = block.partition(GAP)
        headers = {k.strip().lower(): v.strip() for k, _, v in (x.partition(b":") for x in head.split(b"\r\n")[1:])}
        stated = (stated or "").removeprefix("sha1:")
        if record_type == "revisit":
            size = int(headers.get(b"content-length", 0))
            return record_id, record_type, url, refers_to, None, size, stated, True
        chunked = headers.get(b"transfer-encoding", b"").lower() == b"chunked"
        payload = (remove_chunks(body) if chunked else body) if whole else None
        if payload is None:
            return record_id, record_type, url, refers_to, None, None, stated, False
        digest = payload_digest(payload)
        return record_id, record_type, url, refers_to, payload, len(payload), digest, stated in ("", digest)

    def pages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 50):
                rows = [decode(*row) for row in zip(*(c.to_pylist() for c in batch.slice(at, 50).columns))]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    stored = join_segments(read_records(spark, path).where("record_type in ('response', 'revisit', 'continuation')"))
    schema = (
        "record_id string, record_type string, url string, refers_to string, payload binary, "
        "payload_bytes bigint, payload_digest string, valid boolean"
    )
    return stored.mapInArrow(pages, schema)
