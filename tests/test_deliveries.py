"""Failure recovery and idempotency tests for ingestion, upserts, refreshes and level-wise mining.

All records and malformed lines are synthetic.
"""

from collections import Counter

import pytest

from starbasket.plans import deliveries_sql, mining_sql
from starbasket.plans.ingest import BadLineError, run_ingest
from starbasket.plans.levelwise import levelwise_itemsets
from starbasket.plans.refreshes import category_ratings_refresh, itemsets_refresh
from starbasket.plans.upserts import business_upsert, review_upsert, run_upsert
from starbasket.sources.store import Store
from starbasket.sources.tables import table_path
from tests.compare import assert_same_rows, rows_of, run_sql
from tests.tables import json_line, write_lines, write_tables


@pytest.mark.parametrize(
    "after", [False, True], ids=["before publishing", "after publishing"]
)
def test_restarted_ingest_processes_each_file_exactly_once(
    file_by_file, tmp_path, out, stopped_at, after
):
    input_dir = tmp_path / "inbox"
    for name in "abc":
        write_lines(
            input_dir / f"{name}.csv",
            ["user_id,business_id", f"{name},1", f"{name},1", f"{name};2", ""],
        )
    stopped_at(
        2, run_ingest, file_by_file, "interactions", str(input_dir), out, after=after
    )
    write_lines(input_dir / "d.csv", ["d,1", "d,1", "d;2"])

    statuses = Counter(
        row.status
        for row in run_ingest(
            file_by_file, "interactions", str(input_dir), out
        ).collect()
    )
    store = Store(file_by_file, out)
    assert statuses == {"ok": 8, "malformed": 4, "header": 3, "blank": 3}
    assert Counter(
        row.user_id for row in store.read("interactions").collect()
    ) == dict.fromkeys("abcd", 2)
    quarantined = sorted(
        (row.file_name[-5:], row.line, row.status)
        for row in store.read("quarantine").collect()
    )
    assert quarantined == [(f"{name}.csv", f"{name};2", "malformed") for name in "abcd"]


def test_bad_line_blocks_commit_only_in_strict_mode(file_by_file, tmp_path, out):
    input_dir = tmp_path / "inbox"
    write_lines(input_dir / "first.json", ['{"business_id": "a"}'])
    assert (
        run_ingest(file_by_file, "businesses", str(input_dir), out, strict=True).count()
        == 1
    )

    write_lines(input_dir / "good.json", ['{"business_id": "b"}'])
    write_lines(
        input_dir / "worse.json", ['{"business_id": "c"}', '{"business_id": 7}']
    )
    with pytest.raises(BadLineError, match="incomplete line in .*worse.json"):
        run_ingest(file_by_file, "businesses", str(input_dir), out, strict=True)
    assert [
        row.business_id for row in Store(file_by_file, out).read("businesses").collect()
    ] == ["a"]

    run_ingest(file_by_file, "businesses", str(input_dir), out)
    assert sorted(
        row.business_id for row in Store(file_by_file, out).read("businesses").collect()
    ) == ["a", "b", "c"]


@pytest.mark.parametrize(
    ("job", "table"), [(review_upsert, "reviews"), (business_upsert, "businesses")]
)
def test_upsert_is_idempotent(spark, awkward_dir, out, job, table):
    first_df = job(spark, awkward_dir, out)
    rerun_df = job(spark, awkward_dir, out)
    assert_same_rows(Store(spark, out).read(table), first_df.drop("action"))
    assert {row.action for row in rerun_df.collect()} <= {"unchanged", "kept"}


def test_interrupted_upsert_preserves_table_and_completes_on_restart(
    spark, tmp_path, out, stopped_at
):
    base_path = table_path(
        write_tables(tmp_path / "data", businesses=[("a", "Old", "NV")]), "businesses"
    )
    first_batch = write_lines(
        tmp_path / "first.json", [json_line("businesses", ("b", "Bars", "AZ"))]
    )
    updates = [
        json_line("businesses", ("a", "Draft", "NV")),
        "cut {",
        json_line("businesses", ("a", None, "NV")),
    ]
    second_batch = write_lines(tmp_path / "second.json", updates)

    run_upsert(spark, "businesses", base_path, first_batch, out)
    stopped_at(1, run_upsert, spark, "businesses", base_path, second_batch, out)
    assert rows_of(Store(spark, out).read("businesses")) == [
        ("a", "Old", "NV"),
        ("b", "Bars", "AZ"),
    ]

    merged_df = run_upsert(spark, "businesses", base_path, second_batch, out)
    assert rows_of(merged_df) == [
        ("a", None, "NV", "updated"),
        ("b", "Bars", "AZ", "kept"),
    ]
    assert [row.line for row in Store(spark, out).read("quarantine").collect()] == [
        "cut {"
    ]


@pytest.mark.parametrize(
    "after", [False, True], ids=["before publishing", "after publishing"]
)
def test_ratings_refresh_counts_resumed_or_replayed_batch_once(
    spark, awkward_dir, out, stopped_at, after
):
    stopped_at(2, category_ratings_refresh, spark, awkward_dir, out, after=after)
    expected = run_sql(deliveries_sql.REFRESHED_CATEGORY_RATINGS, awkward_dir)
    for _ in range(2):
        assert_same_rows(category_ratings_refresh(spark, awkward_dir, out), expected)


def test_replay_keeps_newer_update_and_large_rating_leaves_no_rounding_error(
    spark, tmp_path, out
):
    reviews = [("r1", "u", "b", 1e17, "", ""), ("r2", "u", "b", 3.0, "", "")]
    data_dir = write_tables(
        tmp_path / "data", reviews=reviews, businesses=[("b", "Bars", "NV")]
    )

    def apply_rating_update(file_name: str, stars: float) -> list[tuple]:
        path = write_lines(
            tmp_path / file_name,
            [json_line("reviews", ("r1", "u", "b", stars, "", ""))],
        )
        return rows_of(category_ratings_refresh(spark, data_dir, out, path))

    assert apply_rating_update("first", 5.0) == [("Bars", 2, 5e16, 2, 4.0)]
    assert apply_rating_update("second", 1.0) == [("Bars", 2, 4.0, 2, 2.0)]
    assert apply_rating_update("first again", 5.0) == [("Bars", 2, 5e16, 2, 4.0)]
    assert Store(spark, out).read("ratings").first().avg_stars == 2.0


def test_review_update_retracts_rating_from_previous_category(spark, tmp_path, out):
    businesses = [("b1", "Bars", "NV"), ("b2", "Gyms", "NV")]
    data_dir = write_tables(
        tmp_path / "data",
        reviews=[("r", "u", "b1", 5.0, "", "")],
        businesses=businesses,
    )
    update_path = write_lines(
        tmp_path / "edit.json", [json_line("reviews", ("r", "u", "b2", 2.0, "", ""))]
    )
    ratings_df = category_ratings_refresh(spark, data_dir, out, update_path)
    assert rows_of(ratings_df) == [("Bars", 1, 5.0, 0, None), ("Gyms", 0, None, 1, 2.0)]


def test_itemsets_refresh_is_incremental_and_idempotent(
    spark, tmp_path, out, stopped_at
):
    pairs = [
        ("1", "a"),
        ("2", "a"),
        ("1", "b"),
        ("8", "y"),
        ("8", "z"),
        ("9", "y"),
        ("9", "z"),
    ]
    data_dir = write_tables(tmp_path / "data", interactions=pairs)
    batch_path = write_lines(tmp_path / "new.csv", ["2,b", "2,b", "1,a"])
    unchanged = [
        ("a", 1, 2, 2, False),
        ("y", 1, 2, 2, False),
        ("y,z", 2, 2, 2, False),
        ("z", 1, 2, 2, False),
    ]

    stopped_at(2, itemsets_refresh, spark, data_dir, out, batch_path, support=2)
    resumed = rows_of(itemsets_refresh(spark, data_dir, out, batch_path, support=2))
    assert resumed == sorted([*unchanged, ("a,b", 2, 2, 1, True), ("b", 1, 2, 1, True)])

    replayed = rows_of(itemsets_refresh(spark, data_dir, out, batch_path, support=2))
    assert replayed == resumed
    assert rows_of(Store(spark, out).read("baskets")) == sorted([*pairs, ("2", "b")])


def test_levelwise_mining_resumes_after_last_completed_level(
    spark, sample_dir, out, stopped_at
):
    stopped_at(4, levelwise_itemsets, spark, sample_dir, out)
    interrupted_store = Store(spark, out)
    assert "level_2" in interrupted_store and "level_3" not in interrupted_store

    level_stats_df = levelwise_itemsets(spark, sample_dir, out)
    store = Store(spark, out)
    assert store.folders("level_2") == interrupted_store.folders("level_2")
    assert_same_rows(level_stats_df, run_sql(mining_sql.LEVEL_STATS, sample_dir))
    stored_itemsets = [
        (",".join(sorted(row["items"])), level.size, row.support)
        for level in level_stats_df.collect()
        for row in store.read(f"level_{level.size}").collect()
    ]
    assert sorted(stored_itemsets) == sorted(
        rows_of(run_sql(mining_sql.BUSINESS_SETS, sample_dir))
    )

    assert levelwise_itemsets(spark, sample_dir, out, support=10_000).count() == 1
    assert "level_2" not in Store(spark, out)
