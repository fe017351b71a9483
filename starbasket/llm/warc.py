"""Read and write WARC records (ISO 28500) as a DataFrame with their raw bytes in one binary column, ``record``."""

import gzip
import io
import re
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starbasket.operators.skew import lookup_join
from starbasket.sources.scratch import materialize

# Terminates both header blocks and records.
BLANK_LINE = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
GZIP_MAGIC = b"\x1f\x8b"
BATCH_BYTES = 2**23


def build_page_records(
    pages: DataFrame, min_revisit_bytes: int = 100, date: str = UNKNOWN_DATE
) -> DataFrame:
    """Build a record for each row of ``page_id``, ``url`` and ``html``, with the UTF-8 encoded HTML as its payload.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id becomes a
    response record and the others become revisit records that refer to it. Pages tied on that id are all responses,
    and null ids sort last. A null ``html`` or ``url`` is treated as empty. Other columns are ignored.
    """
    captures = pages.select(
        "page_id",
        F.expr(r"replace(replace(ifnull(url, ''), '\r', '%0D'), '\n', '%0A')").alias(
            "url"
        ),
        F.expr("CAST(ifnull(html, '') AS binary)").alias("payload"),
    ).withColumn("digest", F.sha2("payload", 256))
    captures = captures.withColumn(
        "record_id", _record_id(F.concat_ws(" ", "page_id", "digest", "url"))
    )
    originals = (
        captures.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.min(
                F.when(F.isnotnull("page_id"), F.struct("page_id", "record_id"))
            ).alias("original"),
            F.count("*").alias("n_captures"),
        )
        .filter("n_captures > 1 AND original IS NOT NULL")
    )
    is_revisit = F.expr("original IS NOT NULL AND NOT page_id <=> original.page_id")
    return lookup_join(captures, originals, ["digest"], "left").select(
        _record(is_revisit, date).alias("record")
    )


def _record_id(name: Column) -> Column:
    """Build a deterministic, name-based UUID so that task retries write identical records."""
    return F.regexp_replace(
        F.md5(name), "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _header_block(start_line: str, fields: dict[str, Column]) -> Column:
    """Serialize a header block to bytes, omitting fields with null values."""
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    return F.concat(
        F.concat_ws("\r\n", F.lit(start_line), *lines), F.lit(BLANK_LINE)
    ).cast("binary")


def _record(is_revisit: Column, date: str) -> Column:
    body = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    http_header = _header_block(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": F.lit("text/html; charset=utf-8"),
            "Content-Length": F.length("payload"),
        },
    )
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.lit(date),
        "WARC-Target-URI": F.col("url"),
        "WARC-Page-ID": F.col("page_id"),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Refers-To": F.when(is_revisit, F.col("original.record_id")),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(http_header) + F.length(body),
    }
    return F.concat(
        _header_block("WARC/1.1", fields), http_header, body, F.lit(BLANK_LINE.encode())
    )


def _up_to_blank_line(record: Column, n: int) -> Column:
    return F.substring_index(record.cast("string"), BLANK_LINE, n)


def header_field(record: Column, name: str) -> Column:
    """Extract the value of a WARC header field, or null if it is missing or empty."""
    value = F.regexp_extract(
        _up_to_blank_line(record, 1), rf"(?i)\n{re.escape(name)}:[ \t]*([^\r\n]*)", 1
    )
    return F.nullif(value, F.lit(""))


def split_records(records: DataFrame) -> DataFrame:
    """Split each record into ``head`` (the WARC header and any HTTP header) and ``payload``."""
    record = F.col("record")
    is_http = F.lower(header_field(record, "Content-Type")).startswith(
        "application/http"
    )
    headers = F.when(is_http, _up_to_blank_line(record, 2)).otherwise(
        _up_to_blank_line(record, 1)
    )
    payload_end = F.length(record) - len(BLANK_LINE)
    head_len = F.col("n_head")
    return records.select(
        record,
        F.least(F.octet_length(headers) + len(BLANK_LINE), payload_end).alias("n_head"),
    ).select(
        F.substring(record, 1, head_len).alias("head"),
        F.substring(record, head_len + 1, payload_end - head_len).alias("payload"),
    )


def assemble_record(head: Column, payload: Column) -> Column:
    """Rebuild a record from its head and payload. This is the inverse of ``split_records``."""
    return F.concat(head, payload, F.lit(BLANK_LINE.encode()))


def list_captures(records: DataFrame) -> DataFrame:
    """Return ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to`` and ``url`` per record.

    Sizes and SHA-256 digests are computed from the payloads, not copied from the headers. A revisit takes its size,
    digest and ``refers_to`` page id from the response it references, or gets nulls if that response is missing.
    """
    head = F.col("head")
    captures = materialize(
        split_records(records).select(
            header_field(head, "WARC-Page-ID").try_cast("long").alias("page_id"),
            F.length("payload").cast("long").alias("payload_bytes"),
            F.sha2("payload", 256).alias("payload_digest"),
            header_field(head, "WARC-Type").alias("record_type"),
            header_field(head, "WARC-Target-URI").alias("url"),
            header_field(head, "WARC-Record-ID").alias("record_id"),
            header_field(head, "WARC-Refers-To").alias("original_id"),
        )
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    non_revisits = captures.filter(~is_revisit)
    originals = non_revisits.selectExpr(
        "record_id AS original_id",
        "page_id AS refers_to",
        "payload_bytes",
        "payload_digest",
    )
    revisits = captures.filter(is_revisit).drop("payload_bytes", "payload_digest")
    resolved_revisits = lookup_join(
        revisits, originals.distinct(), ["original_id"], "left"
    )
    return non_revisits.unionByName(resolved_revisits, allowMissingColumns=True).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def write_warc_files(records: DataFrame, output_dir: str) -> None:
    """Write one gzipped WARC file per partition to a new directory, using Spark's default part file names."""
    unterminated = F.expr(
        f"CAST(substring(record, 1, length(record) - {len(BLANK_LINE)}) AS string)"
    )
    records.select(unterminated).write.text(
        output_dir, compression="gzip", lineSep=BLANK_LINE
    )


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read records from plain or gzipped WARC files.

    A task holds one file's raw bytes in memory, and fails if the file is malformed.
    """
    return (
        spark.read.format("binaryFile")
        .load(path)
        .select("content")
        .mapInArrow(_read_record_batches, "record binary")
    )


def _read_record_batches(files: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for content in (file.as_py() for batch in files for file in batch["content"]):
        stream = io.BytesIO(content)
        for record in _parse_records(
            gzip.open(stream) if content.startswith(GZIP_MAGIC) else stream
        ):
            buffer.append(record)
            buffered_bytes += len(record)
            if buffered_bytes >= BATCH_BYTES:
                yield pa.record_batch({"record": pa.array(buffer, pa.binary())})
                buffer, buffered_bytes = [], 0
    yield pa.record_batch({"record": pa.array(buffer, pa.binary())})


def _parse_records(stream: BinaryIO) -> Iterator[bytes]:
    while header := stream.readline():
        while not header.endswith(BLANK_LINE.encode()) and (line := stream.readline()):
            header += line
        length_match = re.search(rb"(?i)\nContent-Length:[ \t]*(\d+)", header)
        if not header.startswith(b"WARC/") or length_match is None:
            raise ValueError(f"not a WARC header: {header[:80]!r}")
        remainder = stream.read(int(length_match[1]) + len(BLANK_LINE))
        if remainder[int(length_match[1]) :] != BLANK_LINE.encode():
            raise ValueError(
                f"a WARC record does not end where its Content-Length says: {header[:200]!r}"
            )
        yield header + remainder
