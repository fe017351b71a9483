"""Test date parsing, the year-partitioned archive and year predicate pushdown. The invalid dates are synthetic."""

import json
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from starbasket.plans import deliveries_sql
from starbasket.plans.archive import (
    review_archive,
    run_archive,
    run_archive_range,
    run_year_reviews,
)
from starbasket.sources.tables import table_path
from tests.compare import assert_same_rows, rows_of, run_sql
from tests.plans import count_files_read, get_plan_text
from tests.tables import write_tables
from tests.test_extracts import get_file_mtimes

VALID_DATES = {
    "2017-12-31 23:59:59": date(2017, 12, 31),
    "2018-01-01T00:00:00Z": date(2018, 1, 1),
    "2018-03-11 02:30:00": date(2018, 3, 11),
    "12/31/2018": date(2018, 12, 31),
    "2019-01-01": date(2019, 1, 1),
    "02/29/2016": date(2016, 2, 29),
    "0001-01-01": date(1, 1, 1),
    "1582-10-10": date(1582, 10, 10),
    "9999-12-31": date(9999, 12, 31),
}
INVALID_DATES = [
    "2018-02-30",
    "1900-02-29",
    "0000-01-01",
    "01/01/0000",
    "31/12/2018",
    "2018-1-02",
    " 2018-01-02",
    " ",
]
INVALID_DATES += [
    "2018-01-02\n",
    "2018-01-02 24:00:00",
    "2018-01-02 10:00:60",
    "2018-01-02T10:00:00",
    "２０１８-01-02",
]


def write_reviews_with_dates(data_dir: Path, dates: list) -> str:
    return write_tables(
        data_dir,
        reviews=[
            (f"r{raw_date}", "u", "b", 4.0, raw_date, "good") for raw_date in dates
        ],
    )


@pytest.mark.parametrize("zone", ["America/Los_Angeles", "Pacific/Kiritimati"])
def test_every_review_is_archived_or_quarantined(spark, tmp_path, out, zone):
    session = spark.newSession()
    data_dir = write_reviews_with_dates(
        tmp_path / "data", [*VALID_DATES, *INVALID_DATES, None, ""] * 2
    )
    session.conf.set("spark.sql.session.timeZone", zone)
    result = review_archive(session, data_dir, out)
    assert_same_rows(result, run_sql(deliveries_sql.ARCHIVED_REVIEWS, data_dir))

    assert {
        row["date"]: row["review_day"] for row in pq.read_table(out).to_pylist()
    } == VALID_DATES
    quarantined = {
        row["date"]: row["status"]
        for row in pq.read_table(f"{out}/_quarantine/reviews").to_pylist()
    }
    assert quarantined == dict.fromkeys(INVALID_DATES, "unreadable") | {
        None: "missing",
        "": "missing",
    }
    assert (
        json.loads(Path(out, "_range.json").read_text())["n_reviews"]
        == result.filter("in_range").count()
        == 3
    )


def test_range_query_prunes_partitions_and_rerun_overwrites_only_target_year(
    spark, tmp_path, out, stopped_at
):
    review_archive(
        spark, write_reviews_with_dates(tmp_path / "first", list(VALID_DATES)), out
    )
    range_df = run_archive_range(spark, out, "2018-02-01", "2019-01-01")
    assert (range_df.count(), count_files_read(range_df)) == (
        2,
        len(list(Path(out).glob("year=2018/*.parquet"))),
    )
    assert (
        "GreaterThanOrEqual(review_day,2018-02-01), LessThan(review_day,2019-01-01)"
        in get_plan_text(range_df)
    )

    untouched_mtimes = get_file_mtimes(Path(out, "year=2017")) | get_file_mtimes(
        Path(out, "_quarantine")
    )
    path_without_2018 = table_path(
        write_reviews_with_dates(tmp_path / "second", ["2017-05-05", "x"]), "reviews"
    )
    rerun_args = spark, path_without_2018, out, "2017-01-01", "2020-01-01"
    stopped_at(2, run_archive, *rerun_args, year=2018)
    with pytest.raises(FileNotFoundError, match="no finished archive"):
        run_archive_range(spark, out, "2018-01-01", "2019-01-01")
    assert rows_of(
        run_archive(*rerun_args, year=2018).filter("in_range").select("year")
    ) == [(2017,), (2019,)]
    assert (
        untouched_mtimes.items() <= get_file_mtimes(Path(out)).items()
        and pq.read_table(out).num_rows == len(VALID_DATES) - 3
    )


@pytest.mark.parametrize("date_type", ["date", "timestamp", "timestamp_ntz"])
def test_year_filter_on_typed_dates_is_pushed_down_as_range(spark, out, date_type):
    date_literals = "'2017-12-31 23:59:59', '2018-01-01', '2018-12-31 23:59:59.9', '2019-01-01', NULL"
    date_literals += ", '2016-01-01 00:00:00.2018'"
    spark.sql(
        f"SELECT CAST(col AS {date_type}) AS date FROM explode(array({date_literals}))"
    ).write.parquet(out)
    reviews = run_year_reviews(spark, out, 2018)
    assert reviews.count() == 2
    assert (
        "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2018-01-01"
        in get_plan_text(reviews)
    )


def test_year_filter_on_string_dates_matches_by_substring(spark, tmp_path):
    reviews_path = table_path(
        write_reviews_with_dates(
            tmp_path, ["2018-02-30", "01/02/2018", "2017-2018", "2017-01-18", None]
        ),
        "reviews",
    )
    assert [
        run_year_reviews(spark, reviews_path, year).count() for year in (2018, 18)
    ] == [3, 4]
