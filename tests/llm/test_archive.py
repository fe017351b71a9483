"""Test byte-exact WARC round trips through files and the archive. Pages and corrupt data are synthetic."""

import gzip
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import PythonException, SparkRuntimeException
from pyspark.sql import functions as F

from starbasket.llm import archive, jobs, jobs_sql
from starbasket.llm.archive import DigestCollisionError, add_to_archive, read_archive
from starbasket.llm.warc import build_page_records, read_warc_files, write_warc_files
from starbasket.sources.store import Store
from tests.brute_force import create_materialized_df
from tests.compare import assert_same_rows
from tests.llm.corpus import run_page_sql, write_corpus

PAGES = [
    *[(page_id, "http://a.test/", "é" * 50) for page_id in (7, 3, 3, 9, None)],
    *[
        (page_id, "http://b.test/\r\nWARC-Type: revisit", "x" * 99)
        for page_id in (10, 11)
    ],
    *[(None, "http://c.test/", "n" * 100)] * 2,
    *[(100 + i, f"http://hot.test/{i}", "hot " * 40) for i in range(60)],
    (12, None, None),
    (13, "", ""),
    (
        -14,
        "http://ü.test/",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\0😀" * 30_000,
    ),
]


def make_external_warc_record(warc_type: str, content_type: str, block: bytes) -> bytes:
    header = f"WARC/1.0\r\nwarc-type:  {warc_type}\r\nContent-Type: {content_type}\r\ncontent-length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def collect_record_counts(records) -> Counter:
    return Counter(bytes(row.record) for row in records.collect())


@pytest.fixture(scope="module")
def records(spark):
    return build_page_records(
        create_materialized_df(
            spark, PAGES[:-1], "page_id long, url string, html string"
        )
    )


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_edge_case_page_captures_match_reference_sql(request, session, tmp_path):
    data_dir = write_corpus(tmp_path, pages=PAGES)
    captures = jobs.page_archive(request.getfixturevalue(session), data_dir)
    assert_same_rows(captures, run_page_sql(jobs_sql.PAGE_CAPTURES, data_dir))


def test_round_trips_external_and_generated_records_and_deduplicates_payloads(
    spark, records, tmp_path, out
):
    external_records = [
        make_external_warc_record(
            "response",
            "application/http",
            b"HTTP/1.0 200 OK\r\nX: \xe9\r\n\r\n" + b"hot " * 40,
        ),
        make_external_warc_record(
            "resource", "image/png", bytes(range(256)) + b"\r\n\r\n"
        ),
        make_external_warc_record("revisit", "application/http", b""),
        make_external_warc_record("request", "application/http", b"GET / HTTP/1.0\r\n"),
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(
        b"".join(map(gzip.compress, external_records))
    )
    add_to_archive(records, out)
    add_to_archive(read_warc_files(spark, str(tmp_path / "crawl.warc.gz")), out)
    write_warc_files(read_archive(spark, out), str(tmp_path / "export"))

    assert collect_record_counts(
        read_warc_files(spark, str(tmp_path / "export"))
    ) == collect_record_counts(records) + Counter(external_records)
    payload_counts = Counter(
        bytes(row.payload) for row in Store(spark, out).read("payloads").collect()
    )
    assert payload_counts[b"hot " * 40] == max(payload_counts.values()) == 1


def test_page_archive_is_idempotent(spark, sample_dir, out):
    first_run = jobs.page_archive(spark, sample_dir, out).toArrow()
    assert_same_rows(jobs.page_archive(spark, sample_dir, out), first_run)


def test_detects_corrupted_payload(spark, records, out):
    add_to_archive(records, out)
    store = Store(spark, out)
    with store.publishing():
        store.replace(
            "payloads", store.read("payloads").withColumn("payload", F.lit(b"changed"))
        )
    with pytest.raises(SparkRuntimeException, match="damaged payload"):
        read_archive(spark, out).collect()


def test_rejects_digest_collision(spark, records, out, monkeypatch):
    monkeypatch.setattr(archive, "_digest", lambda: F.lit(b"same"))
    with pytest.raises(DigestCollisionError):
        add_to_archive(records, out)
    assert "heads" not in Store(spark, out)


def test_rejects_truncated_warc_file(spark, tmp_path):
    Path(tmp_path, "cut.warc").write_bytes(
        make_external_warc_record("resource", "text/plain", b"whole")[:-6]
    )
    with pytest.raises(PythonException, match="Content-Length"):
        read_warc_files(spark, str(tmp_path)).collect()
