"""Write pages as WARC archives and read archives back, with segmented records put together again.

Writing: a payload that several pages share is stored once, with the largest
``page_id``; the others become ``revisit`` records that refer to it.  Responses are sent
in chunked transfer framing, and a record above ``segment_bytes`` continues in further
records.  Spark's text writer stores the records as gzip files, so a lost task is
simply written again.

Reading: archives may come from anywhere.  Records that continue another are grouped by
the identifier of their origin, put in order of their segment number and checked
against the stated total length before the transfer framing is decoded.
"""

from __future__ import annotations

import base64
import hashlib
import io
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CHUNK_BYTES = 8192
RECORDS_PER_FILE = 5000
RECORD_SCHEMA = (
    "record_id string, origin_id string, record_type string, url string, refers_to string, payload_digest string, "
    "segment int, total_length long, block binary"
)
#: Place of the segment number in a record's row; 0 if the record is whole.
SEGMENT = 6
DESCRIPTION = ["record_id", "record_type", "url", "refers_to", "payload_digest"]


def base32_sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record(headers: dict[str, object], block: bytes) -> bytes:
    """One WARC record without its last line feed, which the text writer adds."""
    lines = [f"{k}: {v}" for k, v in headers.items() if v is not None]
    head = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return head.encode() + b"\r\n\r\n" + block + b"\r\n\r"


def _chunked(payload: bytes) -> bytes:
    parts = [payload[k : k + CHUNK_BYTES] for k in range(0, len(payload), CHUNK_BYTES)]
    return b"".join(b"%x\r\n%s\r\n" % (len(x), x) for x in [*parts, b""])


def page_records(record_id: str, url: str | None, payload: bytes, refers_to: str | None, segment_bytes: int) -> list[bytes]:
    """The records that store one page: a revisit, or a response with its continuations."""
    headers = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": None if url is None else quote(url, safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": f"sha1:{base32_sha1(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if refers_to:
        headers["WARC-Refers-To"] = f"<{refers_to}>"
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        return [_record(headers, http + b"Content-Length: %d\r\n\r\n" % len(payload))]
    block = http + b"Transfer-Encoding: chunked\r\n\r\n" + _chunked(payload)
    if len(block) <= segment_bytes:
        return [_record(headers, block)]
    parts = [block[k : k + segment_bytes] for k in range(0, len(block), segment_bytes)]
    records = [_record(headers | {"WARC-Segment-Number": 1}, parts[0])]
    for number, part in enumerate(parts[1:], 2):
        more = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": f"<{record_id}:{number}>",
            "WARC-Date": headers["WARC-Date"],
            "WARC-Segment-Origin-ID": f"<{record_id}>",
            "WARC-Segment-Number": number,
            "WARC-Segment-Total-Length": len(block) if number == len(parts) else None,
        }
        records.append(_record(more, part))
    return records


def write_archives(pages: DataFrame, folder: str, segment_bytes: int = 1 << 15, revisit_bytes: int = 0) -> None:
    """Write every row of ``pages`` (``page_id``, ``url``, ``html``) to gzip archives in a new ``folder``.

    The payload is the html in UTF-8, empty for NULL.  Payloads shorter than
    ``revisit_bytes`` are stored each time.  A NULL ``page_id`` is always a response.
    Rows that repeat the responding row are responses too.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn(
        "record_id",
        F.concat_ws(":", F.lit("urn:page"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.hex(F.xxhash64("url", "html"))),
    )
    digest = F.sha2("html", 256)
    shared = (
        rows.where((F.octet_length("html") >= revisit_bytes) & F.col("page_id").isNotNull())
        .groupBy(digest.alias("digest"))
        .agg(F.max(F.struct("page_id", "record_id")).alias("response"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
        .checkpoint()
    )
    # Stored first, the table of shared payloads is an ordinary join side, so a payload with very many pages can be split.
    revisits = F.when(F.col("page_id") != F.col("response.page_id"), F.col("response.record_id"))
    joined = rows.withColumn("digest", digest).join(shared, "digest", "left")

    def store(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for k in range(0, len(batch), 500):
                part = batch[k : k + 500]
                yield pd.DataFrame(
                    {
                        "record": [
                            record
                            for record_id, url, html, refers_to in part.itertuples(index=False)
                            for record in page_records(record_id, url, html.encode(), refers_to, segment_bytes)
                        ]
                    }
                )

    (
        joined.select("record_id", "url", "html", revisits.alias("refers_to"))
        .mapInPandas(store, "record binary")
        .select(F.col("record").cast("string"))
        .write.option("compression", "gzip")
        .option("maxRecordsPerFile", RECORDS_PER_FILE)
        .text(folder)
    )


class _Members(io.RawIOBase):
    """The bytes of a file that may consist of any number of gzip members, or of none."""

    def __init__(self, data: bytes) -> None:
        self.rest, self.unzip = data, None
        self.packed = data[:2] == b"\x1f\x8b"

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        if not self.packed:
            out, self.rest = self.rest[: len(buffer)], self.rest[len(buffer) :]
        else:
            out = b""
            while not out and self.rest:
                self.unzip = self.unzip or zlib.decompressobj(31)
                out = self.unzip.decompress(self.rest, len(buffer))
                self.rest = self.unzip.unconsumed_tail or self.unzip.unused_data
                if self.unzip.eof:
                    self.unzip = None
        buffer[: len(out)] = out
        return len(out)


def parse_archive(content: bytes) -> Iterator[tuple]:
    """The records of one archive file, as rows of ``RECORD_SCHEMA``."""
    stream = io.BufferedReader(io.BytesIO(content) if content[:2] != b"\x1f\x8b" else _Members(content), 1 << 16)
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        headers = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.strip().lower()] = value.strip()
        block = stream.read(int(headers["content-length"]))
        bare = lambda name: headers[name].strip("<>") if name in headers else None
        total = headers.get("warc-segment-total-length")
        yield (
            bare("warc-record-id"),
            bare("warc-segment-origin-id"),
            headers.get("warc-type"),
            headers.get("warc-target-uri"),
            bare("warc-refers-to"),
            headers.get("warc-payload-digest"),
            int(headers.get("warc-segment-number", 0)),
            None if total is None else int(total),
            block,
        )


def read_records(spark: SparkSession, folder: str, segmented: bool | None = None) -> DataFrame:
    """The records of the archives in ``folder``, as stored: all, or only those that are (not) segments."""

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [x.split()[0] for x in RECORD_SCHEMA.split(", ")]
        for batch in batches:
            for content in batch["content"]:
                rows: list[tuple] = []
                for row in parse_archive(content):
                    if segmented in (None, row[SEGMENT] > 0):
                        rows.append(row)
                    if len(rows) == 500:
                        yield pd.DataFrame(rows, columns=names).astype({"total_length": "Int64"})
                        rows = []
                yield pd.DataFrame(rows, columns=names).astype({"total_length": "Int64"})

    return spark.read.format("binaryFile").load(folder).select("content").mapInPandas(parse, RECORD_SCHEMA)


def reassemble(records: DataFrame) -> DataFrame:
    """Records with their whole block as ``parts`` in order; ``parts`` is NULL if a segment is missing.

    Only segmented records are shuffled.  A record that was stored several times with the
    same identifier comes back as often.
    """
    return _whole(records.where("segment = 0")).unionByName(_joined_segments(records.where("segment > 0")))


def _whole(records: DataFrame) -> DataFrame:
    return records.select(*DESCRIPTION, F.array("block").alias("parts"))


def _joined_segments(segments: DataFrame) -> DataFrame:
    origin = F.coalesce("origin_id", "record_id")
    first = F.col("segment") == 1
    parts = F.transform(F.col("segments"), lambda x: x["block"])
    whole = (F.size("segments") == F.col("last")) & (
        F.aggregate(parts, F.lit(0).cast("long"), lambda n, x: n + F.octet_length(x)) == F.col("total_length")
    )
    joined = (
        segments.groupBy(origin.alias("record_id"))
        .agg(
            *[F.max(F.when(first, F.col(c))).alias(c) for c in DESCRIPTION[1:]],
            F.max("total_length").alias("total_length"),
            F.max("segment").alias("last"),
            F.array_sort(F.collect_set(F.struct("segment", "block"))).alias("segments"),
            F.count(F.when(first, 1)).cast("int").alias("copies"),
        )
        .withColumn("copy", F.explode(F.array_repeat(F.lit(1), F.greatest("copies", F.lit(1)))))
    )
    return joined.select(*DESCRIPTION, F.when(whole, parts).alias("parts"))


def decode_http(block: bytes) -> tuple[bytes | None, int]:
    """Payload (None if only its headers were stored) and its length, with chunked framing removed."""
    head, _, body = block.partition(b"\r\n\r\n")
    headers = dict(x.lower().split(b":", 1) for x in head.split(b"\r\n")[1:] if b":" in x)
    if b"chunked" in headers.get(b"transfer-encoding", b""):
        parts, at = [], 0
        while size := int(body[at : (end := body.index(b"\r\n", at))].split(b";")[0], 16):
            parts.append(body[end + 2 : end + 2 + size])
            at = end + 4 + size
        body = b"".join(parts)
        return body, len(body)
    length = int(headers.get(b"content-length", len(body)))
    return (body, length) if len(body) == length else (None, length)


def read_pages(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """The archived pages: identifiers, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``payload``.

    ``payload`` is NULL for revisits, and for all pages unless ``with_payload`` is set.  A payload that is incomplete or differs from its
    stated digest raises ``ValueError``.
    """

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for record_id, parts, stated in zip(batch["record_id"], batch.pop("parts"), batch["payload_digest"]):
                if parts is None:
                    raise ValueError(f"record {record_id} lacks segments")
                payload, length = decode_http(b"".join(parts))
                digest = stated.removeprefix("sha1:") if payload is None else base32_sha1(payload)
                if stated and digest != stated.removeprefix("sha1:"):
                    raise ValueError(f"record {record_id} differs from its digest")
                found.append((payload if with_payload else None, length, digest))
            batch["payload"], batch["payload_bytes"], batch["payload_digest"] = zip(*found) if found else ([], [], [])
            yield batch

    schema = (
        "record_id string, record_type string, url string, refers_to string, payload_digest string, "
        "payload binary, payload_bytes long"
    )
    # Whole records and segments are read apart, so that each block reaches Spark once.
    whole, segments = (read_records(spark, folder, segmented) for segmented in (False, True))
    pages = _whole(whole).unionByName(_joined_segments(segments))
    return pages.where("record_type in ('response', 'revisit')").mapInPandas(decode, schema)


def page_id_of(record_id: str) -> Column:
    """The ``page_id`` in an identifier that :func:`write_archives` made."""
    part = F.split_part(F.col(record_id), F.lit(":"), F.lit(3))
    return F.when(part != "", part).cast("long")
