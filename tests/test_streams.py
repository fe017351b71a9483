"""Tests that streaming results are independent of batch boundaries, arrival order, restarts and replays."""

import os
import random
from pathlib import Path

import pytest

from starbasket.limits import POLL_SECONDS
from starbasket.sources.files import Location
from starbasket.sources.scratch import materialize
from starbasket.sources.store import Store
from starbasket.streaming import baskets, extracts, results_sql, reviews
from starbasket.streaming.batches import publish_batches, stream_lines
from tests.compare import assert_same_rows, rows_of, run_sql
from tests.tables import append_rows, make_edge_case_tables, write_lines, write_tables

STREAM_CASES = [
    (reviews.stream_review_summary, "reviews", results_sql.REVIEW_SUMMARY),
    (reviews.stream_top_words, "reviews", results_sql.TOP_WORDS),
    (reviews.stream_monthly_reviews, "reviews", results_sql.MONTHLY_REVIEWS),
    (reviews.stream_category_ratings, "reviews", results_sql.CATEGORY_MEANS),
    (reviews.stream_popular_businesses, "review_lines", results_sql.POPULAR_BUSINESSES),
    (baskets.stream_qualified_baskets, "interactions", results_sql.QUALIFIED_BASKETS),
    (baskets.stream_frequent_pairs, "interactions", results_sql.FREQUENT_PAIRS),
]


def stage_initial_files(data_dir: Path, table: str) -> list[tuple]:
    """Write a table as two files in random row order, holding back and returning a few rows for a later batch."""
    tables = make_edge_case_tables()
    rows = random.Random(1).sample(tables[table], len(tables[table]))
    write_tables(data_dir, **(tables | {table: rows[20::2]}))
    append_rows(data_dir, table, rows[21::2])
    return rows[:20]


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    STREAM_CASES,
    ids=[case[0].__name__ for case in STREAM_CASES],
)
def test_stream_resumes_without_data_loss_or_duplicates(
    file_by_file, tmp_path, out, stopped_at, job, table, sql
):
    data_dir = tmp_path / "data"
    late_rows = stage_initial_files(data_dir, table)
    # The first batch is published and will be replayed. The second is computed but not published.
    stopped_at(1, job, file_by_file, str(data_dir), out, after=True)
    stopped_at(1, job, file_by_file, str(data_dir), out)
    append_rows(data_dir, table, late_rows)

    assert_same_rows(job(file_by_file, str(data_dir), out), run_sql(sql, str(data_dir)))
    assert Store(file_by_file, out).facts["batch"] == 2


def test_extract_is_idempotent_on_batch_replay(file_by_file, tmp_path, out):
    data_dir = tmp_path / "data"
    late_rows = stage_initial_files(data_dir, "reviews")
    extracts.stream_state_extract(file_by_file, str(data_dir), out)
    # Simulate a crash after writing the last batch but before committing it to the checkpoint.
    for commit_file in ("1", ".1.crc"):
        Path(out, "_checkpoint", "commits", commit_file).unlink()
    append_rows(data_dir, "reviews", late_rows)

    extract_df = extracts.stream_state_extract(file_by_file, str(data_dir), out)
    assert_same_rows(extract_df, run_sql(results_sql.STATE_EXTRACT, str(data_dir)))
    headers = {
        part.read_text().partition("\n")[0]
        for part in Path(out, "extract").glob("*.csv")
    }
    assert headers == {"user_id,business_id"}


def test_stream_quarantines_malformed_lines_and_continues(
    spark, empty_dir, tmp_path, out
):
    input_dir = tmp_path / "inbox"
    # The malformed line is synthetic test data.
    write_lines(
        input_dir / "1.jsonl", ['{"business_id": "b"}', '{"business_id": "cu', "{}"]
    )
    assert (
        rows_of(
            reviews.stream_popular_businesses(
                spark, empty_dir, out, str(input_dir), n=1
            )
        )
        == []
    )

    write_lines(input_dir / "2.jsonl", ['{"business_id": "b"}', '{"business_id": 5}'])
    popular_df = reviews.stream_popular_businesses(
        spark, empty_dir, out, str(input_dir), n=1
    )
    assert rows_of(popular_df) == [("b", 2), (None, 2)]
    assert [row.line for row in Store(spark, out).read("quarantine").collect()] == [
        '{"business_id": "cu'
    ]


def test_summary_has_zero_counts_without_input_files(spark, tmp_path, out):
    (tmp_path / "reviews.parquet").mkdir()
    summary_df = reviews.stream_review_summary(spark, str(tmp_path), out)
    assert rows_of(summary_df) == [(section, 1, None, 0) for section in "ABC"]


def test_stream_ingests_file_with_old_modification_time(
    spark, empty_dir, tmp_path, out
):
    input_dir = tmp_path / "inbox"
    write_lines(input_dir / "new.jsonl", ['{"business_id": "b"}'])
    reviews.stream_popular_businesses(spark, empty_dir, out, str(input_dir), n=0)
    os.utime(
        write_lines(input_dir / "restored.jsonl", ['{"business_id": "b"}']),
        (10**9, 10**9),
    )
    assert rows_of(
        reviews.stream_popular_businesses(spark, empty_dir, out, str(input_dir), n=0)
    ) == [("b", 2)]


def test_polling_stream_ingests_new_files_and_cleans_up_scratch_tables(
    spark, tmp_path, out
):
    session = spark.newSession()
    session.conf.set(POLL_SECONDS.key, "1")
    input_dir, scratch_files = tmp_path / "inbox", []
    write_lines(input_dir / "first", ["one"])

    def process_batch(batch_df) -> None:
        batch_df = materialize(batch_df)
        scratch_files.extend(batch_df.inputFiles())
        if batch_df.first().line == "two":
            raise InterruptedError
        Path(write_lines(tmp_path / "second", ["two"])).rename(input_dir / "second")

    with pytest.raises(InterruptedError):
        publish_batches(
            stream_lines(session, str(input_dir)), Store(session, out), process_batch
        )
    assert scratch_files and not any(
        Location(session, file).exists() for file in scratch_files
    )


def test_stream_rejects_state_inconsistent_with_checkpoint(spark, awkward_dir, out):
    with Store(spark, out).publishing(batch=5):
        pass
    with pytest.raises(RuntimeError, match="at batch 5"):
        reviews.stream_category_ratings(spark, awkward_dir, out)
