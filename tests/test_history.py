"""Tests for bucketed history tables: bucket pruning on incremental runs and basket store versioning."""

import re
from collections import Counter
from pathlib import Path

import pytest

from starbasket.limits import BUCKET_ROWS
from starbasket.operators.history import (
    BasketHistory,
    upsert_totals,
    lookup_stored_rows,
)
from starbasket.plans import deliveries_sql
from starbasket.plans.basket_store import run_basket_delivery, run_basket_lookup
from starbasket.plans.refreshes import itemsets_refresh
from starbasket.sources import store as store_module
from starbasket.sources.store import Store
from starbasket.sources.tables import literal_table, table_path
from starbasket.streaming import results_sql
from starbasket.streaming.baskets import stream_frequent_pairs
from tests.compare import assert_same_rows, rows_of, run_sql
from tests.plans import count_shuffled_rows
from tests.tables import append_rows, to_landing_rows, write_lines, write_tables

# 500 clusters of 8 users. In each cluster, all users share two businesses and 7 share a third.
CLUSTERED_INTERACTIONS = [
    (f"u{user}", f"{name}{user // 8}")
    for user in range(4_000)
    for name in ("abc" if user % 8 else "ab")
]


def spy_on_lookups(monkeypatch) -> dict[str, list]:
    """Record subsequent bucket lookups by table, and fail on full scans of edge, basket or itemset tables."""
    lookups = {}
    original_read = Store.read
    original_read_buckets = Store.read_buckets

    def read_buckets_spy(store: Store, name: str, *args):
        lookups.setdefault(name, []).append(original_read_buckets(store, name, *args))
        assert count_shuffled_rows(lookups[name][-1]) < 100
        return lookups[name][-1]

    def guarded_read(store: Store, name: str, **kwargs):
        assert not re.match("edges|baskets|itemsets", name)
        return original_read(store, name, **kwargs)

    monkeypatch.setattr(Store, "read_buckets", read_buckets_spy)
    monkeypatch.setattr(Store, "read", guarded_read)
    return lookups


def max_file_fraction_read(lookups: dict[str, list], root: str, table: str) -> float:
    file_counts = [
        sum(f"/{table}/" in file for file in df.inputFiles()) for df in lookups[table]
    ]
    return max(file_counts) / len(list(Path(root, table).rglob("*.parquet")))


@pytest.fixture
def in_small_buckets(spark):
    session = spark.newSession()
    session.conf.set(BUCKET_ROWS.key, 200)
    return session


def test_small_streaming_batch_reads_only_matching_buckets(
    in_small_buckets, tmp_path, out, monkeypatch
):
    data_dir = write_tables(tmp_path / "data", interactions=CLUSTERED_INTERACTIONS)
    stream_frequent_pairs(in_small_buckets, data_dir, out)
    append_rows(Path(data_dir), "interactions", [("u0", "c0"), ("u1", "c0")])

    lookups = spy_on_lookups(monkeypatch)
    assert_same_rows(
        stream_frequent_pairs(in_small_buckets, data_dir, out),
        run_sql(results_sql.FREQUENT_PAIRS, data_dir),
    )
    assert all(
        0 < max_file_fraction_read(lookups, out, table) <= 1 / 8
        for table in ("edges", "edges_by_item", "pairs")
    )


def test_small_itemsets_refresh_reads_only_matching_buckets(
    in_small_buckets, tmp_path, out, monkeypatch
):
    data_dir = write_tables(
        tmp_path / "data",
        interactions=CLUSTERED_INTERACTIONS,
        interaction_lines=to_landing_rows(["u0,c0", "u1,c0"]),
    )
    itemsets_refresh(
        in_small_buckets, data_dir, out, write_lines(tmp_path / "nothing.csv", [])
    )

    lookups = spy_on_lookups(monkeypatch)
    assert_same_rows(
        itemsets_refresh(in_small_buckets, data_dir, out),
        run_sql(deliveries_sql.REFRESHED_ITEMSETS, data_dir),
    )
    for table in ("baskets", "baskets_by_item", "itemsets"):
        assert 0 < max_file_fraction_read(lookups, out, table) <= 1 / 8
    written_df = in_small_buckets.read.parquet(
        Store(in_small_buckets, out).folders("itemsets")[-1]
    )
    assert sorted(",".join(row["items"]) for row in written_df.collect()) == [
        "a0,b0,c0",
        "a0,c0",
        "b0,c0",
        "c0",
    ]


def test_replayed_batch_returns_original_support_changes_after_later_updates(
    spark, tmp_path, out
):
    data_dir = write_tables(
        tmp_path / "data",
        interactions=[(f"u{user}", f"b{user // 2}") for user in range(20)],
    )

    def refresh_and_get_changes(*lines: str, support: int = 2) -> list[tuple]:
        rows = rows_of(
            itemsets_refresh(
                spark, data_dir, out, write_lines(tmp_path / "new.csv", lines), support
            )
        )
        assert all(row[2] >= support for row in rows)
        return [row for row in rows if row[2] != row[3]]

    first_changes = [("b0", 1, 3, 2, False), ("b1", 1, 3, 2, False)]
    assert refresh_and_get_changes("v,b0", "w,b1") == first_changes
    assert refresh_and_get_changes("x,b0") == [("b0", 1, 4, 3, False)]
    assert refresh_and_get_changes("w,b1", "v,b0") == first_changes
    assert refresh_and_get_changes("y,b1", support=4) == [("b1", 1, 4, 3, True)]


def test_lookup_avoids_full_history_shuffle_when_keys_exceed_broadcast_limit(
    strained, out
):
    history = BasketHistory(Store(strained, out), "edges")
    history.add(
        strained.range(50_000).selectExpr(
            "string(id DIV 5) AS basket", "string(id) AS item"
        )
    )
    matched_df = history.of_baskets(
        strained.range(200).selectExpr("string(id) AS basket")
    )
    assert matched_df.count() == 1_000 and count_shuffled_rows(matched_df) < 2_000


def test_lookups_are_correct_after_compaction_with_mixed_bucket_counts(
    spark, out, monkeypatch
):
    monkeypatch.setattr(store_module, "FOLDERS_PER_MERGE", 2)
    session, totals = spark.newSession(), Counter()
    session.conf.set(BUCKET_ROWS.key, 1)
    for keys in [
        [None, "0"],
        [str(i) for i in range(30)],
        [None, "7"],
        [],
        ["7", "new"],
    ]:
        totals.update(keys)
        store = Store(session, out)
        with store.publishing():
            upsert_totals(
                store,
                "totals",
                literal_table(session, Counter(keys).items(), "key string, n long"),
                "key",
            )
    lookup_keys_df = literal_table(
        session, zip([None, "7", "29", "absent"]), "key string"
    )
    assert dict(rows_of(lookup_stored_rows(store, "totals", lookup_keys_df))) == {
        None: 2,
        "7": 3,
        "29": 1,
    }
    assert dict(rows_of(store.read("totals"))) == totals


def test_basket_store_supports_time_travel_and_ingests_each_file_once(
    spark, tmp_path, out, stopped_at
):
    base_path = table_path(
        write_tables(
            tmp_path / "data",
            interactions=[*CLUSTERED_INTERACTIONS[:400], ("u0", None)],
        ),
        "interactions",
    )
    # The malformed line is synthetic test data.
    files = {
        "a": ["user_id,business_id", "u0,97", "u0,100", "u0,a0"],
        "b": ["broken"],
        "c": ["u0,97", "v,97", "u0,z"],
    }
    for name, lines in files.items():
        write_lines(tmp_path / "inbox" / f"{name}.csv", lines)
    args = spark, base_path, str(tmp_path / "inbox"), out

    stopped_at(2, run_basket_delivery, *args, max_files=2)
    assert run_basket_delivery(*args, max_files=1).skipped_lines == 1
    for _ in range(2):
        additions_df, skipped = run_basket_delivery(*args)
        expected_additions = [
            (1, "u0", "100,97", 2, 4),
            (3, "u0", "z", 1, 5),
            (3, "v", "97", 1, 1),
        ]
        assert (rows_of(additions_df.filter("version > 0")), skipped) == (
            expected_additions,
            2,
        )

    assert [
        run_basket_lookup(spark, out, version).count() for version in (0, 1, 2, 3)
    ] == [400, 402, 402, 404]
    user_basket_df = run_basket_lookup(spark, out, 2, ["u0"])
    assert [business for _, business in rows_of(user_basket_df)] == [
        "100",
        "97",
        "a0",
        "b0",
    ]
    assert (
        len(user_basket_df.inputFiles())
        <= 3
        < len(run_basket_lookup(spark, out).inputFiles()) / 5
    )
    with pytest.raises(ValueError, match="version"):
        run_basket_lookup(spark, out, 4)
