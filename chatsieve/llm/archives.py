"""Convert legacy ARC web archives to WARC, and write and read WARC files.

An ARC file opens with a ``filedesc:`` record whose body names the format's
version.  Version 1 puts five fields in each record's header line, version 2
ten; the last is the length of what follows.  The converter walks a file by
these lengths and gives every record what WARC needs and ARC lacks: an
identifier, an ISO date, a type and a payload digest.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsieve.session import run_dir

#: Header fields by ARC version, the length included.
FIELDS = {b"1": 5, b"2": 10}
#: Rows go on to Spark when their payloads pass this many bytes.
BATCH_BYTES = 4 << 20
BLANK = b"\r\n\r\n"

RECORD = pa.schema(
    [("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()), ("record_date", pa.string())]
    + [("content_type", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64())]
    + [("refers_to", pa.string()), ("head", pa.binary()), ("payload", pa.binary())]
)
RECORD_DDL = (
    "record_id string, record_type string, target_uri string, record_date string, content_type string, "
    "payload_digest string, payload_bytes long, refers_to string, head binary, payload binary"
)


class BadArchive(ValueError):
    """An archive whose header lines or lengths do not hold."""


def arc_records(content: bytes) -> Iterator[tuple[int, list[bytes], bytes]]:
    """Offset, header fields (URL, IP, date, type first) and body of each record of one ARC file."""
    at, fields = 0, FIELDS[b"1"]
    while at < len(content):
        if content[at : at + 1] == b"\n":
            at += 1
            continue
        end = content.find(b"\n", at)
        header = content[at:end].rsplit(b" ", fields - 1) if end >= 0 else []
        if end >= 0 and content.startswith(b"filedesc:", at):
            body = content[end + 1 :]
            fields = FIELDS.get(body[:1], 0)
            header = content[at:end].rsplit(b" ", fields - 1) if fields else []
        if len(header) != fields or not header or not header[-1].isdigit():
            raise BadArchive(f"no valid record header at byte {at}")
        length = int(header[-1])
        if end + 1 + length > len(content):
            raise BadArchive(f"the record at byte {at} is cut short")
        yield at, header, content[end + 1 : end + 1 + length]
        at = end + 1 + length


def digest_of(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def to_warc(name: str, offset: int, header: list[bytes], body: bytes) -> dict:
    """The WARC equivalent of one ARC record; its identifier depends only on the archive's name and the record's place."""
    uri, _, date, kind = (x.decode("utf-8", "replace") for x in header[:4])
    date = date.ljust(14, "0")
    head, payload, record_type = b"", body, "resource"
    if uri.startswith("filedesc:"):
        record_type, kind = "warcinfo", "application/warc-fields"
    elif body.startswith(b"HTTP/") and BLANK in body:
        head, _, payload = body.partition(BLANK)
        record_type, kind = "response", "application/http; msgtype=response"
    return {
        "record_id": f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{offset}')}",
        "record_type": record_type,
        "target_uri": uri,
        "record_date": f"{date[:4]}-{date[4:6]}-{date[6:8]}T{date[8:10]}:{date[10:12]}:{date[12:14]}Z",
        "content_type": kind,
        "payload_digest": digest_of(payload),
        "payload_bytes": len(payload),
        "refers_to": None,
        "head": head,
        "payload": payload,
    }


def _batches(rows: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row["payload"] or b"")
        if size > BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(held, RECORD)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, RECORD)


def convert_arc(archives: DataFrame) -> DataFrame:
    """WARC records of ARC files given as ``name string, content binary``, gzipped or not.

    A null or empty file has no records; one whose lengths do not add up fails
    with ``BadArchive``.  Columns are those of ``RECORD``; ``head`` is the HTTP
    header without its blank line.
    """

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["name"].to_pylist(), batch["content"]):
                content = content.as_py() or b""
                content = gzip.decompress(content) if content.startswith(b"\x1f\x8b") else content
                yield from _batches(to_warc(name, *record) for record in arc_records(content))

    return archives.select("name", "content").mapInArrow(convert, RECORD_DDL)


def mark_revisits(records: DataFrame, order: Column, least_bytes: int = 0) -> DataFrame:
    """Of responses with equal payloads, keep the one with the smallest ``order`` and make the others revisits of it.

    ``order`` must tell records apart.  Smaller payloads than ``least_bytes``
    stay responses.  Payloads are not compared but by digest and length, and
    travel once, by their own record's identifier.
    """
    spark, path = records.sparkSession, f"{run_dir(records.sparkSession, 'revisits')}/digests"
    records.filter((F.col("record_type") == "response") & (F.col("payload_bytes") >= least_bytes)).select(
        "record_id", F.struct("payload_digest", "payload_bytes").alias("same"), order.alias("rank")
    ).write.parquet(path)
    light = spark.read.parquet(path)
    firsts = light.groupBy("same").agg(F.min_by("record_id", "rank").alias("first_id"), F.count("*").alias("n"))
    firsts = firsts.filter("n > 1").select(F.struct("same.payload_digest", "same.payload_bytes").alias("copy"), "first_id")
    # A key of its own on each side leaves both exchanges bare under the join, so that Spark can split a common payload.
    revisits = (
        light.join(firsts, F.col("same") == F.col("copy"))
        .filter("record_id != first_id")
        .select(F.col("record_id").alias("revisit_id"), "first_id")
    )
    joined = records.join(revisits, F.col("record_id") == F.col("revisit_id"), "left")
    again = F.col("revisit_id").isNotNull()
    return joined.select(
        "record_id",
        F.when(again, F.lit("revisit")).otherwise(F.col("record_type")).alias("record_type"),
        *("target_uri", "record_date", "content_type", "payload_digest", "payload_bytes"),
        F.col("first_id").alias("refers_to"),
        "head",
        F.when(~again, F.col("payload")).alias("payload"),
    )


def write_warc(records: DataFrame, folder: str, records_per_file: int = 4000) -> None:
    """Write ``records`` as gzipped WARC files.

    A revisit has no payload, only the HTTP header and the original's digest.
    """
    line = lambda name, value: F.when(value.isNotNull(), F.concat(F.lit(f"\r\n{name}: "), value)).otherwise("")
    http = F.length("head") > 0
    blank = F.lit(BLANK).cast("binary")
    block = F.concat(F.when(http, F.concat("head", blank)).otherwise(F.lit(b"")), F.coalesce("payload", F.lit(b"")))
    wrapped = F.concat(F.lit("<"), F.col("record_id"), F.lit(">"))
    header = F.concat(
        F.lit("WARC/1.1"),
        line("WARC-Type", F.col("record_type")),
        line("WARC-Record-ID", wrapped),
        line("WARC-Target-URI", F.col("target_uri")),
        line("WARC-Date", F.col("record_date")),
        line("WARC-Payload-Digest", F.col("payload_digest")),
        line("WARC-Refers-To", F.concat(F.lit("<"), F.col("refers_to"), F.lit(">"))),
        line("WARC-Profile", F.when(F.col("record_type") == "revisit", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        line("X-Payload-Length", F.col("payload_bytes").cast("string")),
        line("Content-Type", F.col("content_type")),
        line("Content-Length", F.length(block).cast("string")),
    )
    # The writer ends each row with the blank lines that end a WARC record.
    records.select(F.concat(header.cast("binary"), blank, block).cast("string").alias("record")).write.option(
        "lineSep", BLANK.decode()
    ).option("compression", "gzip").option("maxRecordsPerFile", records_per_file).text(folder)


def warc_records(content: bytes) -> Iterator[dict]:
    """Records of one WARC file, walked by their declared lengths."""
    at = 0
    while at < len(content):
        end = content.find(BLANK, at)
        first, *lines = content[at:end].decode("utf-8", "replace").split("\r\n")
        if end < 0 or not first.startswith("WARC/"):
            raise BadArchive(f"no WARC record at byte {at}")
        named = {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
        body = end + len(BLANK)
        at = body + int(named["content-length"])
        block = content[body:at]
        at += len(BLANK)
        http = named.get("content-type", "").startswith("application/http")
        head, _, payload = block.partition(BLANK) if http else (b"", b"", block)
        yield {
            "record_id": named["warc-record-id"].strip("<>"),
            "record_type": named["warc-type"],
            "target_uri": named.get("warc-target-uri"),
            "record_date": named.get("warc-date"),
            "content_type": named.get("content-type"),
            "payload_digest": named.get("warc-payload-digest"),
            "payload_bytes": int(named.get("x-payload-length", len(payload))),
            "refers_to": named["warc-refers-to"].strip("<>") if "warc-refers-to" in named else None,
            "head": head,
            "payload": None if named["warc-type"] == "revisit" else payload,
        }


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the WARC files in ``folder``, with the columns of ``RECORD``; a revisit's payload is null."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                yield from _batches(warc_records(gzip.decompress(content.as_py())))

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder)
    return files.select("content").mapInArrow(read, RECORD_DDL)
