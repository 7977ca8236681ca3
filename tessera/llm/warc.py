"""Write and read WARC archives, and assemble their records into captures.

An archive is plain gzip files under a folder, written and read by Spark's text
source, so any file system that Spark knows will do.  Records are found by the text
that opens each of them and by their declared length, so a page that quotes an
archive does not break it.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = "WARC/1."
NEWLINE = "\r\n"
RECORD_SCHEMA = ("record_id string, record_type string, date string, target_uri string, concurrent_to array<string>, "
                 "refers_to string, payload_digest string, content_type string, payload_bytes long, payload binary")


def payload_digest(payload: Column) -> Column:
    """Upper-case base32 SHA-1: five hexadecimal digits at a time are four digits of base 32."""
    parts = [F.lpad(F.conv(F.substring(F.sha1(payload), 5 * k + 1, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def name_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Add ``digest`` and ``original`` to (page_id, payload): of pages with equal payloads of ``min_bytes`` or more, that
    with the largest id is stored and the others name it as their original; it and all smaller ones have none."""
    rows = pages.withColumn("digest", payload_digest(F.col("payload")))
    newest = rows.where(F.octet_length("payload") >= min_bytes).groupBy(F.col("digest").alias("n_digest")).agg(
        F.max("page_id").alias("newest"), F.count(F.lit(1)).alias("copies")).where("copies > 1").drop("copies")
    return rows.join(newest, F.col("digest") == F.col("n_digest"), "left").withColumn(
        "original", F.when(F.col("newest") != F.col("page_id"), F.col("newest"))).drop("n_digest", "newest")


def _header_value(value: Column) -> Column:
    """A header's value stays on its line: control characters are written as in URLs."""
    safe = F.replace(F.replace(value, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.trim(safe)


def write_warc(records: DataFrame, path: str) -> None:
    """Write (record_id, record_type, date, target_uri, concurrent_to, refers_to, payload_digest, content_type,
    block) as gzip archives into the new folder ``path``; null fields are left out, a null block is empty."""
    block = F.coalesce("block", F.lit(b""))
    fields = {"WARC-Type": "record_type", "WARC-Record-ID": "record_id", "WARC-Date": "date",
              "WARC-Target-URI": "target_uri", "WARC-Refers-To": "refers_to", "WARC-Payload-Digest": "payload_digest",
              "Content-Type": "content_type"}
    lines = [F.concat(F.lit(f"{name}: "), _header_value(F.col(column))) for name, column in fields.items()]
    lines.append(F.array_join(F.transform("concurrent_to", lambda x: F.concat(F.lit("WARC-Concurrent-To: "), x)), NEWLINE))
    lines.append(F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")))
    header = F.concat_ws(NEWLINE, F.lit(f"{VERSION}1"), *[F.when(x != "", x) for x in lines])
    record = F.concat(F.encode(F.concat(header, F.lit(NEWLINE * 2)), "UTF-8"), block, F.lit(NEWLINE.encode()))
    # The line separator is the second line end after the block.
    records.select(record.cast("string").alias("value")).write.option("lineSep", NEWLINE).option(
        "compression", "gzip").text(path)


def _parse(record: bytes) -> dict | None:
    """The record's fields, or None while its block is incomplete."""
    head, found, rest = record.partition(b"\r\n\r\n")
    if not found:
        return None
    fields: dict[str, list[str]] = {}
    for line in head.split(b"\r\n")[1:]:
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields.setdefault(name.strip().lower(), []).append(value.strip())
    length = int(fields.get("content-length", ["0"])[0])
    if len(rest) < length:
        return None

    def first(name):
        return fields.get(name, [None])[0]

    payload = rest[:length]
    if (first("content-type") or "").startswith("application/http"):
        payload = payload.partition(b"\r\n\r\n")[2]
    digest = first("warc-payload-digest")
    if first("warc-type") == "response" and (digest or "").startswith("sha1:"):
        found = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if digest != f"sha1:{found}":
            raise ValueError(f"the payload of {first('warc-record-id')} has the digest sha1:{found}, not {digest}")
    return {"record_id": first("warc-record-id"), "record_type": first("warc-type"), "date": first("warc-date"),
            "target_uri": first("warc-target-uri"), "concurrent_to": fields.get("warc-concurrent-to", []),
            "refers_to": first("warc-refers-to"), "payload_digest": digest and digest.removeprefix("sha1:"),
            "content_type": first("content-type"), "payload_bytes": len(payload), "payload": payload}


def _read_records(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Join the pieces between the opening texts to records; a piece that is too short goes on in the next."""
    file, pending, rows, held = None, None, [], 0
    for batch in batches:
        for name, piece in zip(batch.column("file").to_pylist(), batch.column("piece").to_pylist()):
            if name != file:
                if pending is not None:
                    raise ValueError(f"{file} ends within a record")
                file = name
                if piece:
                    raise ValueError(f"{file} does not begin with a WARC record")
                continue
            pending = piece if pending is None else pending + VERSION.encode() + piece
            row = _parse(pending)
            if row is not None:
                rows.append(row)
                held += len(pending)
                pending = None
            if held > 4 << 20:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, held = [], 0
    if pending is not None:
        raise ValueError(f"{file} ends within a record")
    yield pa.RecordBatch.from_pylist(rows, schema)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of gzip archives in ``path`` as rows of ``RECORD_SCHEMA``.

    A gzip file is read by one task from its start, one record in memory at a time.
    Of HTTP messages the payload is what follows the header.  A truncated archive is
    an error, and so is a response whose payload does not have the SHA-1 that its header
    gives.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    schema = to_arrow_schema(_parse_datatype_string(RECORD_SCHEMA))
    pieces = spark.read.option("lineSep", VERSION).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("piece"))
    return pieces.mapInArrow(lambda batches: _read_records(batches, schema), RECORD_SCHEMA)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per response or revisit: (record_id, capture, request, metadata, original).

    Requests and metadata belong to a capture if either names the other as concurrent.
    Copies of a record count once.  ``request`` is the first by record id, null if there
    is none; ``metadata`` lists all of them by record id; ``original`` is the response
    that a revisit refers to, null if the archives lack it.
    """
    fields = F.struct(*[c for c in records.columns if c != "concurrent_to"])
    is_capture = F.col("record_type").isin("response", "revisit")
    known = records.where(F.col("record_id").isNotNull())
    captures = known.where(is_capture).groupBy("record_id").agg(F.first(fields).alias("capture"))
    others = known.where(F.col("record_type").isin("request", "metadata")).select("record_id", fields.alias("part"))
    named = known.select("record_id", is_capture.alias("names_part"), F.explode("concurrent_to").alias("other"))
    pairs = named.select(F.when(F.col("names_part"), F.col("record_id")).otherwise(F.col("other")).alias("capture_id"),
                         F.when(F.col("names_part"), F.col("other")).otherwise(F.col("record_id")).alias("part_id")).distinct()
    parts = others.join(pairs, F.col("record_id") == F.col("part_id")).groupBy("capture_id", "part_id").agg(
        F.first("part").alias("part"))
    grouped = parts.groupBy("capture_id").agg(
        F.min_by("part", F.when(F.col("part.record_type") == "request", F.col("part_id"))).alias("request"),
        F.array_sort(F.collect_list(F.when(F.col("part.record_type") == "metadata", F.col("part")))).alias("metadata"))
    originals = captures.where("capture.record_type = 'response'").select(
        F.col("record_id").alias("original_id"), F.struct(
            F.col("capture.record_id"), F.col("capture.target_uri"), F.col("capture.payload_bytes")).alias("original"))
    # A capture that refers to nothing looks for itself under a name that no record has, so that such captures are spread out.
    refers_to = F.coalesce(F.col("capture.refers_to"), F.concat(F.lit("none for "), "record_id"))
    return (captures.join(grouped, F.col("record_id") == F.col("capture_id"), "left")
            .join(originals, refers_to == F.col("original_id"), "left")
            .select("record_id", "capture", "request", "metadata", "original"))
