"""Web captures as WARC archives: writing them, reading them back and assembling transactions."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caravan.llm.scratch import Scratch

VERSION = "WARC/1."
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = ("record_id string, concurrent_to string, record_type string, refers_to string, "
          "url string, captured_at string, headers string, payload binary, payload_bytes long, "
          "payload_digest string")


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of a payload in base32, as WARC headers carry it: four groups of 40 bits, each
    written as eight digits of base 32."""
    digest = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digest, i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV",
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_warc(pages: DataFrame, path: str, id: str = "page_id", url: str = "url",
               payload: str = "html", min_revisit_bytes: int = 0,
               captured_at: str = "1970-01-01T00:00:00Z") -> None:
    """Write each page as a capture of three records: request, response and metadata.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes, that with the largest
    id is written in full and the others as revisits that refer to it. Null payloads are empty;
    white space in a URL becomes ``%20`` and a null URL is empty; rows without an id are left out.
    The archives are gzip files of text parts, so any file system that Spark writes will do.
    """
    pages = pages.where(F.col(id).isNotNull()).select(
        F.col(id).alias("id"),
        F.regexp_replace(F.coalesce(F.col(url), F.lit("")), r"[\s\p{Cntrl}]", "%20").alias("url"),
        F.coalesce(F.col(payload).cast("string"), F.lit("")).alias("payload"))
    with Scratch(pages.sparkSession, "warc") as scratch:
        digests = scratch.table(pages.select(
            "id", F.octet_length("payload").cast("long").alias("bytes"),
            base32_sha1(F.col("payload")).alias("digest")).distinct())
        full = (digests.where(F.col("bytes") >= min_revisit_bytes)
                .groupBy("digest").agg(F.max("id").alias("original")))
        revisits = scratch.table(digests.where(F.col("bytes") >= min_revisit_bytes)
                                 .join(full, "digest").where("id <> original")
                                 .select("id", "original").distinct())
        (pages.join(revisits, "id", "left").select(F.explode(_records(captured_at)))
         .write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path))


def _records(captured_at: str) -> Column:
    def name(part: str, of: str = "id") -> Column:
        return F.concat(F.lit("<urn:capture:"), F.url_encode(F.col(of).cast("string")),
                        F.lit(f":{part}>"))

    def record(kind: Column, part: str, content: str, block: Column, *more: Column) -> Column:
        return F.concat_ws(
            "\r\n", F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), kind),
            F.concat(F.lit("WARC-Record-ID: "), name(part)),
            F.lit(f"WARC-Date: {captured_at}"),
            F.concat(F.lit("WARC-Target-URI: "), F.col("url")), *more,
            F.lit(f"Content-Type: {content}"),
            F.concat(F.lit("Content-Length: "), F.octet_length(block)), F.lit(""), block)

    size = F.octet_length("payload")
    digest = base32_sha1(F.col("payload"))
    answer = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
                            "Content-Length: "), size, F.lit("\r\n\r\n"))
    with_response = F.concat(F.lit("WARC-Concurrent-To: "), name("response"))
    first_time = F.col("original").isNull()
    return F.array(
        record(F.lit("request"), "request", "application/http; msgtype=request",
               F.concat(F.lit("GET "), F.col("url"), F.lit(" HTTP/1.1\r\n\r\n")), with_response),
        record(F.when(first_time, "response").otherwise("revisit"), "response",
               "application/http; msgtype=response",
               F.when(first_time, F.concat(answer, "payload")).otherwise(answer),
               F.concat(F.lit("WARC-Payload-Digest: sha1:"), digest),
               F.when(~first_time, F.lit(f"WARC-Profile: {SAME_PAYLOAD}")),
               F.concat(F.lit("WARC-Refers-To: "), name("response", "original"))),
        record(F.lit("metadata"), "metadata", "application/warc-fields",
               F.concat(F.lit("sourceId: "), "id", F.lit("\r\npayloadBytes: "), size,
                        F.lit("\r\n")), with_response))


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of gzip-compressed archives, one row each, with size and digest of the payload
    they hold. ``payloads=False`` leaves the payloads themselves out.

    Spark splits the text at the version mark that opens a record. Where a header or payload contains
    the mark itself, the parts are put together again: up to the blank line that ends a header, and
    by the record's stated length. A record that
    the end of its file cuts off is left out.
    """
    parts = spark.read.text(path, lineSep=VERSION).select(
        F.col("value").cast("binary").alias("part"), F.col("_metadata.file_path").alias("file"))
    schema = spark.createDataFrame([], RECORD).schema

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = schema.fieldNames()
        types = pa.schema([(f.name, {"binary": pa.binary(), "bigint": pa.int64()}.get(
            f.dataType.simpleString(), pa.string())) for f in schema.fields])
        file, held, whole, missing = None, [], False, 0  # whole: the header has ended
        for batch in batches:
            rows = []
            for part, source in zip(batch["part"], batch["file"]):
                part = part.as_py()
                if source != file:
                    file, held, whole, missing = source, [], False, 0
                if not held and not part.strip():
                    continue
                held.append(part)
                if whole:
                    missing -= len(part) + len(VERSION)
                elif b"\r\n\r\n" in part:
                    header, _, block = VERSION.encode().join(held).partition(b"\r\n\r\n")
                    whole, missing = True, _length(header) - len(block)
                if whole and missing <= 0:
                    rows.append(_record(VERSION.encode().join(held), payloads))
                    held, whole = [], False
            yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], schema=types)

    return parts.mapInArrow(parse, schema)


def _fields(header: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in header.decode("utf-8", "replace").split("\r\n"))
    return {name.strip().lower(): value.strip() for name, colon, value in lines if colon}


def _length(header: bytes) -> int:
    return int(_fields(header).get("content-length", 0))


def _record(record: bytes, payloads: bool) -> tuple:
    header, _, rest = record.partition(b"\r\n\r\n")
    fields = _fields(header)
    block = rest[:int(fields.get("content-length", 0))]
    if fields.get("content-type", "").startswith("application/http"):
        headers, _, payload = block.partition(b"\r\n\r\n")
    else:
        headers, payload = block, b""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    if fields.get("warc-type") == "revisit":
        digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    return (fields.get("warc-record-id"), fields.get("warc-concurrent-to"),
            fields.get("warc-type"), fields.get("warc-refers-to"), fields.get("warc-target-uri"),
            fields.get("warc-date"), headers.decode("utf-8", "replace"),
            payload if payloads else None, len(payload), digest)


def transactions(records: DataFrame) -> DataFrame:
    """One nested row per capture: its response or revisit record joined with the request and
    metadata records that name it as concurrent. A capture that lacks either has null there. The
    archives are read once."""
    with Scratch(records.sparkSession, "captures") as scratch:
        records = scratch.table(records)

        def concurrent(kind: str) -> DataFrame:
            return (records.where(F.col("record_type") == kind)
                    .groupBy(F.col("concurrent_to").alias("record_id"))
                    .agg(F.min(F.struct("record_id", "headers")).alias(kind)))

        answers = records.where(F.col("record_type").isin("response", "revisit"))
        return scratch.result(
            answers.select("record_id", "url", "captured_at", "record_type", "refers_to",
                           F.struct("headers", "payload", "payload_bytes", "payload_digest")
                           .alias("response"))
            .join(concurrent("request"), "record_id", "left")
            .join(concurrent("metadata"), "record_id", "left"))


def metadata_field(name: str) -> Column:
    """A field of a capture's metadata record, as text."""
    return F.nullif(F.regexp_extract(F.col("metadata.headers"), rf"(?:^|\n){name}: ([^\r\n]*)", 1),
                    F.lit(""))
