"""Test the report jobs against files on disk. All reviews and malformed lines are synthetic."""

import json
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from starbasket.limits import REPORT_PART_BYTES
from starbasket.plans import deliveries_sql, mining_sql, reports
from starbasket.plans.itemset_reports import run_itemsets, run_qualified_itemsets
from starbasket.plans.itemsets import itemsets_by_size
from starbasket.plans.pairs import hash_filtered_pairs
from tests import brute_force
from tests.compare import assert_same_rows, run_sql
from tests.tables import json_line, write_lines

REVIEWS = [
    ("r1", "u1", "b1", 5, "2018-01-05 10:00:00", "Great pizza! The pizza (really)."),
    ("r2", "u1", "b1", 4, "2018-06-01 12:00:00", "great  service ..."),
    ("r3", "u2", "b1", 3, "2017-03-18 09:00:00", "Good.food don't"),
    ("r4", "u2", "b2", 1, "2018-12-31 23:59:59", "slow\nservice"),
    ("r5", "u10", None, 2, "2016-07-04 08:00:00", "THE pizza"),
    ("r6", "u10", None, 5, "2019-02-02 02:02:02", ""),
    ("r7", None, "b4", 4, None, None),
]
BUSINESSES = [
    ("b1", "Pizza, Food", "NV"),
    ("b2", "Food, Bars", "AZ"),
    ("b4", "Tea,Cafe", "nv"),
]


@pytest.fixture
def reviews(tmp_path) -> str:
    return write_lines(
        tmp_path / "reviews.json",
        [*(json_line("reviews", row) for row in REVIEWS), "", '{"cut'],
    )


def load(path: str) -> dict:
    return json.loads(Path(path).read_text(encoding="utf-8"))


def write_pairs_csv(directory: Path, baskets: brute_force.Baskets) -> str:
    lines = [f"{basket},{item}" for basket, items in baskets.items() for item in items]
    return write_lines(
        directory / "pairs.csv",
        ["user_id, business_id", *lines, "user_id,business_id", *lines[:9]],
    )


def group_by_size(itemsets) -> list:
    sizes = sorted({len(items) for items in itemsets})
    return [
        sorted(list(items) for items in itemsets if len(items) == size)
        for size in sizes
    ]


def test_review_summary_is_written_and_overwritten_on_rerun(
    spark, reviews, tmp_path, out
):
    stopwords_path = write_lines(tmp_path / "stopwords", ["a the", "Pizza"])
    result = reports.run_review_summary(spark, reviews, stopwords_path, out, n_words=4)
    assert result.skipped_lines == 2
    assert load(out) == {
        "A": 7,
        "B": 3,
        "C": 4,
        "D": [["u1", 2], ["u10", 2], ["u2", 2], [None, 1]],
        "E": ["pizza", "great", "don't", "goodfood"],
    }
    reports.run_review_summary(
        spark, reviews, stopwords_path, out, year=18, n_users=1, n_words=0
    )
    assert load(out) == {"A": 7, "B": 4, "C": 4, "D": [["u1", 2]], "E": []}


def test_top_categories(spark, reviews, tmp_path, out):
    businesses_path = write_lines(
        tmp_path / "listing.json",
        ["[]", *(json_line("businesses", row) for row in BUSINESSES)],
    )
    assert (
        reports.run_top_categories(
            spark, reviews, businesses_path, out, n=3
        ).skipped_lines
        == 3
    )
    assert load(out) == {"result": [["Pizza", 4.0], ["Tea,Cafe", 4.0], ["Food", 3.25]]}


@pytest.mark.parametrize(
    ("n", "expected"), [(1, [[None, 2], ["b1", 3]]), (2, [["b1", 3]]), (3, [])]
)
def test_popular_businesses_threshold_is_exclusive(spark, reviews, out, n, expected):
    assert (
        reports.run_popular_businesses(
            spark, reviews, out, n, n_partitions=5
        ).skipped_lines
        == 2
    )
    report = load(out)
    assert report["result"] == expected
    assert (report["n_partitions"], len(report["n_items"]), sum(report["n_items"])) == (
        5,
        5,
        len(expected),
    )


@pytest.mark.parametrize(
    "job",
    [
        reports.popular_businesses_report,
        reports.popular_businesses_repartitioned_report,
    ],
)
def test_popular_businesses_report_matches_actual_partitions(
    spark, sample_dir, out, job
):
    result_df = job(spark, sample_dir, out)
    rows = result_df.withColumn("actual", F.spark_partition_id()).collect()
    report = load(f"{out}/report.json")
    partition_sizes = Counter(row.actual for row in rows)

    expected = run_sql(deliveries_sql.POPULAR_BUSINESSES, sample_dir)
    assert_same_rows(result_df.select("business_id", "n_reviews"), expected)
    assert all(
        (row.partition_id, row.n_items) == (row.actual, partition_sizes[row.actual])
        for row in rows
    )
    assert {row.n_partitions for row in rows} == {
        report["n_partitions"],
        result_df.rdd.getNumPartitions(),
    }
    assert report["n_items"] == [
        partition_sizes[index] for index in range(report["n_partitions"])
    ]
    rows_nulls_first = sorted(
        rows, key=lambda row: (row.business_id is not None, row.business_id)
    )
    assert report["result"] == [
        [row.business_id, row.n_reviews] for row in rows_nulls_first
    ]


def test_businesses_are_distributed_evenly_across_partitions(spark, tmp_path, out):
    reviews_path = write_lines(
        tmp_path / "many.json",
        [json.dumps({"business_id": f"b{i}"}) for i in range(300)],
    )
    reports.run_popular_businesses(spark, reviews_path, out, n=0, n_partitions=15)
    assert all(0 < n <= 40 for n in load(out)["n_items"])


@pytest.mark.parametrize(("case", "n_chunks"), [(1, None), (1, 2), (2, 2)])
def test_itemset_report_groups_candidates_and_frequent_itemsets_by_size(
    spark, tmp_path, out, case, n_chunks
):
    baskets = brute_force.make_skewed_baskets(0, n_long=1)
    items = set().union(*baskets.values())
    transposed = {
        item: {basket for basket in baskets if item in baskets[basket]}
        for item in items
    }
    result_df = run_itemsets(
        spark,
        write_pairs_csv(tmp_path, baskets if case == 1 else transposed),
        out,
        case,
        8,
        n_chunks,
    )

    expected = brute_force.frequent(baskets, 8)
    report = load(out)
    candidates = [tuple(itemset) for group in report["Candidates"] for itemset in group]
    assert list(report) == ["Candidates", "Frequent Itemsets", "Runtime"]
    assert report["Frequent Itemsets"] == group_by_size(expected)
    assert report["Candidates"] == group_by_size(set(candidates) | set(expected))
    assert set(candidates) > set(expected), "some candidate of a chunk is not frequent"
    assert report["Runtime"] > 0
    assert {
        tuple(row.itemset.split(",")): row.support for row in result_df.collect()
    } == expected


def test_infrequent_businesses_count_towards_basket_size_threshold(
    spark, tmp_path, out
):
    baskets = {"1": {"a", "b", "rare1"}, "2": {"a", "b", "rare2"}, "3": {"a", "b"}}
    run_qualified_itemsets(
        spark, write_pairs_csv(tmp_path, baskets), out, k=2, support=2
    )
    assert load(out)["Frequent Itemsets"] == [[["a"], ["b"]], [["a", "b"]]]
    run_qualified_itemsets(
        spark, write_pairs_csv(tmp_path, baskets), out, k=2, support=3
    )
    assert load(out)["Candidates"] == load(out)["Frequent Itemsets"] == []


def test_multipart_report_is_single_document_and_rerun_leaves_no_temp_files(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set(REPORT_PART_BYTES.key, "500")
    baskets = brute_force.make_skewed_baskets(0, n_long=0)
    path = tmp_path / "reports" / "sets.json"
    for support in (9, 8):
        run_itemsets(
            session, write_pairs_csv(tmp_path, baskets), str(path), support=support
        )

    assert path.stat().st_size > 5 * 500
    assert load(path)["Frequent Itemsets"] == group_by_size(
        brute_force.frequent(baskets, 8)
    )
    assert [
        entry.name for entry in path.parent.iterdir() if entry.suffix != ".crc"
    ] == [path.name]


def test_report_does_not_overwrite_directory(spark, reviews, tmp_path):
    with pytest.raises(IsADirectoryError):
        reports.run_popular_businesses(spark, reviews, str(tmp_path))
    assert Path(reviews).exists()


@pytest.mark.parametrize(
    ("job", "options"),
    [
        (run_itemsets, {"case": 3}),
        (run_itemsets, {"support": 0}),
        (run_itemsets, {"n_chunks": 8, "support": 8}),
        (run_qualified_itemsets, {"support": 0}),
        (reports.run_popular_businesses, {"n_partitions": 0}),
    ],
)
def test_rejects_invalid_arguments_before_reading_input(
    spark, tmp_path, out, job, options
):
    with pytest.raises(ValueError, match=next(iter(options))):
        job(spark, str(tmp_path / "missing"), out, **options)


def test_bucket_report_and_pairs(spark, sample_dir, out):
    pairs_df = hash_filtered_pairs(spark, sample_dir, out, n_buckets=5000)
    assert_same_rows(
        pairs_df.drop("bucket", "bucket_total"),
        run_sql(mining_sql.INTERACTION_PAIRS, sample_dir),
    )
    report = load(f"{out}/report.json")
    assert (
        pairs_df.select("bucket").distinct().count()
        <= report["n_frequent_buckets"]
        < report["n_buckets"]
        == 5000
    )


def test_size_partitions_are_sorted_by_rank_and_rerun_removes_stale_partitions(
    spark, sample_dir, out
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")

    def write_and_get_max_size(support: int) -> int:
        rows = itemsets_by_size(session, sample_dir, out, support=support).collect()
        assert session.read.json(out).count() == len(rows)
        written = [
            (
                int(part.parent.name.removeprefix("size=")),
                entry["rank"],
                ",".join(entry["items"]),
                entry["support"],
            )
            for part in sorted(Path(out).glob("size=*/part-*"))
            for entry in map(json.loads, part.read_text().splitlines())
        ]
        assert written == sorted(row[:4] for row in rows)
        return written[-1][0]

    assert write_and_get_max_size(support=8) > write_and_get_max_size(support=20)
