"""Convert legacy ARC web archives to WARC files, and read WARC files back."""

from __future__ import annotations

import gzip
import uuid
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adledger.operators.joins import broadcast_if_small, computed_once

#: Archive files are read whole, so they are written in about this size (before compression).
FILE_BYTES = 64 << 20
#: Records are passed on in batches of about this size.
BATCH_BYTES = 8 << 20

RECORD = pa.schema(
    [
        ("record_id", pa.string()),
        ("type", pa.string()),
        ("url", pa.string()),
        ("date", pa.string()),
        ("ip", pa.string()),
        ("content_type", pa.string()),
        ("refers_to", pa.string()),
        ("truncated", pa.string()),
        ("head", pa.binary()),
        ("payload", pa.binary()),
        ("payload_digest", pa.string()),
        ("payload_bytes", pa.int64()),
    ]
)
RECORD_DDL = (
    "record_id string, type string, url string, date string, ip string, content_type string, refers_to string,"
    " truncated string, head binary, payload binary, payload_digest string, payload_bytes long"
)
HTTP = "application/http; msgtype=response"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def digest(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """HTTP headers with the empty line that ends them, and what follows."""
    for end in (b"\r\n\r\n", b"\n\n"):
        place = block.find(end)
        if place >= 0:
            return block[: place + len(end)], block[place + len(end) :]
    return block, b""


def arc_records(data: bytes) -> Iterator[dict]:
    """Records of one ARC file, as WARC records would describe them.

    The file's first record describes it: its second line names the fields of
    all header lines, five in version 1 and ten in version 2.  The last field is
    the length of what follows the line.  A URL may hold spaces, so the others
    are counted from the right.
    """
    place, name, fields = 0, "", []
    while place < len(data):
        if data[place] in b"\r\n":
            place += 1
            continue
        start, end = place, data.find(b"\n", place)
        end = len(data) if end < 0 else end
        line = data[place:end].decode("utf-8", "replace").rstrip("\r")
        values = line.rsplit(" ", len(fields) - 1 if fields else 4)
        if not values[-1].isdecimal() or (fields and len(values) != len(fields)):
            # No length to go by, so what follows is kept as it stands.
            yield _record(name, start, "metadata", None, None, None, "application/octet-stream", b"", data[start:], "unspecified")
            return
        length = int(values[-1])
        block = data[end + 1 : end + 1 + length]
        place = end + 1 + length
        truncated = "length" if len(block) < length else None
        if not fields:
            name = line.split(" ", 1)[0]
            fields = block.decode("utf-8", "replace").splitlines()[1].lower().split(" ")
            values = line.rsplit(" ", len(fields) - 1)
            about = dict(zip(fields, values, strict=False))
            yield _record(name, start, "warcinfo", None, about, None, "application/warc-fields",
                          b"", b"description: converted from " + name.encode() + b"\r\n", truncated)
            continue
        about = dict(zip(fields, values, strict=True))
        if about["url"].lower().startswith(("http:", "https:")) and block.startswith(b"HTTP/"):
            yield _record(name, start, "response", about["url"], about, about["ip-address"], HTTP, *split_http(block), truncated)
        else:
            yield _record(name, start, "resource", about["url"], about, about["ip-address"], about["content-type"], b"", block, truncated)


def _record(name, start, kind, url, about, ip, content_type, head, payload, truncated) -> dict:
    moment = about["archive-date"] if about else ""
    moment = (moment + "00000101000000"[len(moment) :])[:14] if moment.isdecimal() else "19700101000000"
    y, rest = moment[:4], [moment[i : i + 2] for i in range(4, 14, 2)]
    return {
        # The same record of the same archive has the same identifier in every run.
        "record_id": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{start}')}>",
        "type": kind,
        "url": url,
        "date": f"{y}-{rest[0]}-{rest[1]}T{rest[2]}:{rest[3]}:{rest[4]}Z",
        "ip": ip,
        "content_type": content_type,
        "refers_to": None,
        "truncated": truncated,
        "head": head,
        "payload": payload,
        "payload_digest": digest(payload),
        "payload_bytes": len(payload),
    }


def warc_records(data: bytes) -> Iterator[dict]:
    """Records of one WARC file; a revisit has no payload, but the digest of the one it refers to."""
    place = 0
    while place < len(data):
        if data[place] in b"\r\n":
            place += 1
            continue
        head_end = data.index(b"\r\n\r\n", place)
        lines = data[place:head_end].decode("utf-8", "replace").split("\r\n")[1:]
        about = {key.lower(): value for key, _, value in (line.partition(": ") for line in lines)}
        place = head_end + 4 + int(about["content-length"])
        block = data[head_end + 4 : place]
        http = about.get("content-type") == HTTP
        head, payload = split_http(block) if http else (b"", block)
        revisit = about["warc-type"] == "revisit"
        yield {
            "record_id": about["warc-record-id"],
            "type": about["warc-type"],
            "url": about.get("warc-target-uri"),
            "date": about["warc-date"],
            "ip": about.get("warc-ip-address"),
            "content_type": about.get("content-type"),
            "refers_to": about.get("warc-refers-to"),
            "truncated": about.get("warc-truncated"),
            "head": head,
            "payload": None if revisit else payload,
            "payload_digest": about["warc-payload-digest"].removeprefix("sha1:") if revisit else digest(payload),
            "payload_bytes": None if revisit else len(payload),
        }


def _read(spark: SparkSession, path: str, parse) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                data = content.as_py()
                rows, size = [], 0
                for record in parse(gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data):
                    rows.append(record)
                    size += len(record["payload"] or b"")
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, RECORD)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, RECORD)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, RECORD_DDL)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """All records of the ARC files in ``path``, version 1 or 2, plain or gzipped.

    Each has what WARC asks for: ``record_id, type`` (``response`` for HTTP,
    ``resource`` for others, ``warcinfo`` for the file), ``url, date, ip,
    content_type, head`` (HTTP headers), ``payload, payload_digest`` (base32
    SHA-1) and ``payload_bytes``; ``refers_to`` is NULL.  ``truncated`` says why
    a record is shorter than declared.  After a header line that declares no
    length, the rest of a file is one ``metadata`` record.
    """
    return _read(spark, path, arc_records)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """All records of the WARC files in ``path``, with the columns of ``read_arc``.

    A revisit names the record it repeats in ``refers_to``; its ``payload`` and
    ``payload_bytes`` are NULL.
    """
    return _read(spark, path, warc_records)


def mark_revisits(records: DataFrame, order: Column, least_bytes: int = 0) -> DataFrame:
    """Turn responses that repeat an earlier payload into revisits of the first one.

    ``order`` decides which of several equal payloads is first.  Payloads under
    ``least_bytes`` stay responses.  Only digests that occur more than once are
    looked up, so payloads do not move.
    """
    responses = records.where((F.col("type") == "response") & (F.col("payload_bytes") >= least_bytes))
    first = (
        responses.groupBy(F.col("payload_digest").alias("same"))
        .agg(F.min(F.struct(order.alias("place"), "record_id")).alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .select("same", F.col("first.record_id").alias("original"))
    )
    first = broadcast_if_small(first, materialize=True)
    revisit = F.col("original").isNotNull() & (F.col("original") != F.col("record_id"))
    repeatable = (F.col("type") == "response") & (F.col("payload_bytes") >= least_bytes)
    return (
        records.join(first, repeatable & (F.col("payload_digest") == F.col("same")), "left")
        .withColumns(
            {
                "type": F.when(revisit, "revisit").otherwise(F.col("type")),
                "refers_to": F.when(revisit, F.col("original")),
                "payload": F.when(~revisit | F.col("original").isNull(), F.col("payload")),
            }
        )
        .select(records.columns)
    )


def write_warc(records: DataFrame, path: str) -> None:
    """Write records as gzipped WARC 1.1 files to a new folder."""
    def field(name: str, value: Column | str) -> Column:
        return F.concat(F.lit(f"{name}: "), F.col(value) if isinstance(value, str) else value)

    block = F.concat("head", F.coalesce("payload", F.lit(b"")))
    header = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        field("WARC-Type", "type"),
        field("WARC-Record-ID", "record_id"),
        field("WARC-Date", "date"),
        field("WARC-Target-URI", "url"),
        field("WARC-IP-Address", "ip"),
        field("WARC-Refers-To", "refers_to"),
        F.when(F.col("type") == "revisit", field("WARC-Profile", F.lit(SAME_PAYLOAD))),
        field("WARC-Truncated", "truncated"),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        field("Content-Type", "content_type"),
        field("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
    )
    write_records(records.select(F.concat(header.cast("binary"), block).alias("record")), path, "\r\n\r\n")


def records_per_file(sizes: DataFrame) -> int:
    """How many records of average size fill a file; ``sizes`` has one column of bytes."""
    average = sizes.toDF("bytes").agg(F.avg("bytes")).first()[0]
    return max(1, int(FILE_BYTES / max(average or 1, 1)))


def write_records(records: DataFrame, path: str, end: str, per_file: int = 0) -> None:
    """Write the one binary column of ``records`` back to back, each value followed by ``end``, gzipped.

    The text writer copies bytes as they are.
    """
    values = records.toDF("record")
    per_file = per_file or records_per_file(values.select(F.octet_length("record")))
    writer = values.select(F.col("record").cast("string")).write.option("lineSep", end)
    writer.option("maxRecordsPerFile", per_file).option("compression", "gzip").text(path)


def convert_archives(spark: SparkSession, source: str, target: str, order: Column | None = None, least_bytes: int = 0) -> DataFrame:
    """Convert the ARC files in ``source`` to WARC files in the new folder ``target``; return what those hold.

    Equal payloads are stored once, for the response that comes first by
    ``order`` (by date unless given); the others refer to it.
    """
    records = read_arc(spark, source)
    write_warc(mark_revisits(records, F.col("date") if order is None else order, least_bytes), target)
    return read_warc(spark, target)


def with_originals(records: DataFrame) -> DataFrame:
    """Resolve revisits: ``payload_bytes`` and ``original`` (HTTP headers of the response repeated, else NULL).

    Returns ``record_id, type, url, date, head, payload_digest, payload_bytes, original``.
    """
    described = computed_once(
        records.select("record_id", "type", "url", "date", "head", "payload_digest", "payload_bytes", "refers_to")
    )
    repeated = described.where("refers_to IS NOT NULL").select(F.col("refers_to").alias("first_id")).distinct()
    originals = described.join(repeated, F.col("record_id") == F.col("first_id")).select(
        "first_id", F.col("head").alias("original"), F.col("payload_bytes").alias("first_bytes")
    )
    return described.join(originals, F.col("refers_to") == F.col("first_id"), "left").select(
        "record_id", "type", "url", "date", "head", "payload_digest",
        F.coalesce("payload_bytes", "first_bytes").alias("payload_bytes"), "original",
    )
