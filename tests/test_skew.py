"""Test that hot keys are split and small lookups are broadcast without changing results."""

import random
from collections import defaultdict
from itertools import accumulate, combinations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starbasket.limits import HOT_KEY_ROWS
from starbasket.operators.baskets import collect_basket_items
from starbasket.operators.partitions import assign_balanced_partitions
from starbasket.operators.ranking import with_running_total
from starbasket.operators.skew import lookup_join, many_to_many_join
from starbasket.plans import activity, categories, layout, pairs, watch_sets, words
from starbasket.sources.store import Store
from starbasket.sources.tables import read_table
from tests.brute_force import create_materialized_df
from tests.compare import assert_same_rows, rows_of
from tests.plans import get_plan_text


def max_partition_rows(df: DataFrame) -> int:
    return max(
        row.n
        for row in df.groupBy(F.spark_partition_id())
        .agg(F.count("*").alias("n"))
        .collect()
    )


@pytest.fixture(scope="module")
def unaided(spark):
    """Return a session with auto-broadcast and adaptive execution disabled so they cannot mask shuffle skew."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set(HOT_KEY_ROWS.key, "200")
    return session


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(unaided, how):
    df = unaided.range(0, 4000, 1, 4).selectExpr(
        "id", "get(array(0, -1, NULL, id), int(id % 4)) AS key"
    )
    # The lookup has two rows per key and a narrower join key type.
    lookup_df = unaided.range(0, 400, 1, 1).selectExpr(
        "int(id DIV 2) AS key", "id AS value"
    )
    assert_same_rows(
        lookup_join(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("hot", ["0", "NULL"])
def test_lookup_join_distributes_duplicate_hot_key_rows(unaided, hot):
    df = unaided.range(0, 30_000, 1, 32).selectExpr(f"if(id % 3 = 0, {hot}, id) AS key")
    lookup_df = unaided.range(0, 30_000, 1, 2).selectExpr("id AS key", "-id AS value")
    assert max_partition_rows(df.join(lookup_df, "key", "left")) > 10_000
    assert max_partition_rows(lookup_join(df, lookup_df, ["key"], "left")) < 4_000


def test_many_to_many_join_reduces_skew_on_either_or_both_sides(unaided):
    left_df = unaided.range(0, 3000, 1, 8).selectExpr(
        "id AS a", "CASE WHEN id % 5 < 2 THEN id % 5 ELSE id END AS key"
    )
    right_df = unaided.range(0, 3000, 1, 8).selectExpr(
        "id AS b", "CASE WHEN id % 3 < 2 THEN id % 3 + 1 ELSE 0 END AS key"
    )
    joined_df = many_to_many_join(left_df, right_df, ["key"])
    baseline_df = left_df.join(right_df, "key")

    def compute_checksums(df: DataFrame) -> DataFrame:
        return df.groupBy("key").agg(F.count("*"), F.sum(F.hash("a", "b")))

    assert_same_rows(compute_checksums(joined_df), compute_checksums(baseline_df))
    assert max_partition_rows(joined_df) < max_partition_rows(baseline_df) / 2


def test_broadcasts_lookup_only_within_size_limit(spark):
    df = spark.range(10**9)
    assert "BroadcastHashJoin" in get_plan_text(
        lookup_join(df, spark.range(10), ["id"])
    )
    assert "Broadcast" not in get_plan_text(
        lookup_join(df, spark.range(10**9), ["id"], skewed_like=spark.range(1))
    )


def test_running_totals_continue_across_range_partitions(unaided):
    rows = [("hot" if i % 5 else f"cold{i % 3}", i, i % 7) for i in range(600)]
    groups = defaultdict(list)
    for row in rows:
        groups[row[0]].append(row)
    expected = [
        (*row, running_total, sum(weight for *_, weight in group_rows))
        for group_rows in groups.values()
        for row, running_total in zip(
            group_rows, accumulate(weight for *_, weight in group_rows), strict=True
        )
    ]
    actual_df = with_running_total(
        create_materialized_df(unaided, rows, "key string, id int, w int"),
        ["key"],
        ["id"],
        "w",
    )
    assert sorted(
        map(tuple, actual_df.select("key", "id", "w", "running", "total").collect())
    ) == sorted(expected)


def test_hot_basket_items_are_sorted_by_code_point_across_range_partitions(unaided):
    items = [
        "".join(chars)
        for size in range(5)
        for chars in combinations(" ,019a～😀", size)
    ]
    rows = [*(("hot", item) for item in items * 3), ("cold", "b"), ("cold", "a")]
    baskets_df = collect_basket_items(
        create_materialized_df(unaided, rows, "basket string, item string")
    )
    assert "rangepartitioning" in get_plan_text(baskets_df)
    assert rows_of(baskets_df) == [
        ("cold", "a,b", 2),
        ("hot", ",".join(sorted(items)), len(items)),
    ]


def assert_balanced(assignments: list[tuple], n_partitions: int) -> None:
    partitions = defaultdict(list)
    for _, weight, partition in assignments:
        partitions[partition].append(weight)
    load_limit = 1.1 * sum(weight for _, weight, _ in assignments) / n_partitions
    assert set(partitions) <= set(range(n_partitions))
    for weights in partitions.values():
        assert sum(weights) - min(weights) <= load_limit


@pytest.mark.parametrize(
    "weights",
    [
        [],
        [5],
        [1] * 16,
        [4000, 700, 650] + [7] * 900,
        [int(random.Random(n).paretovariate(1)) for n in range(800)],
    ],
    ids=["none", "one", "few", "hot", "long tail"],
)
def test_partition_assignment_is_balanced_and_deterministic(spark, unaided, weights):
    rows = [(f"b{i}" if i else None, weight) for i, weight in enumerate(weights)]
    first, second = (
        rows_of(
            assign_balanced_partitions(
                create_materialized_df(session, input_rows, "id string, n bigint"),
                "id",
                "n",
                15,
            )
        )
        for session, input_rows in ((spark, rows), (unaided, rows[::-1]))
    )
    assert first == second
    assert sorted((row[:2] for row in first), key=repr) == sorted(rows, key=repr)
    assert_balanced(first, 15)


def test_every_review_is_written_to_its_business_partition(strained, awkward_dir, out):
    assignments = rows_of(
        layout.balanced_business_partitions(strained, awkward_dir, out, n_partitions=70)
    )
    store = Store(strained, out)
    written_df = strained.read.parquet(*store.folders("reviews"))

    assert_balanced(assignments, 70)
    assert_same_rows(
        written_df.drop("partition_id"), read_table(strained, awkward_dir, "reviews")
    )
    counts_df = (
        written_df.groupBy("business_id", "partition_id")
        .count()
        .select("business_id", "count", "partition_id")
    )
    assert rows_of(counts_df) == assignments
    counts_by_partition = [
        [n for _, n, partition in assignments if partition == index]
        for index in range(70)
    ]
    assert sorted(rows_of(store.read("loads"))) == [
        (index, len(counts), sum(counts))
        for index, counts in enumerate(counts_by_partition)
    ]


@pytest.mark.parametrize(
    "job",
    [
        activity.top_users_by_year,
        categories.top_businesses_by_category,
        words.top_words_by_category,
    ],
    ids=lambda job: job.__name__,
)
def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir, job):
    assert "row_number(), 10, Partial" in get_plan_text(job(spark, sample_dir))


@pytest.mark.parametrize(
    "job",
    [
        watch_sets.watch_set_support,
        pairs.frequent_user_pairs,
        pairs.candidate_triples,
        words.word_counts,
    ],
    ids=lambda job: job.__name__,
)
def test_plans_avoid_python_udfs_and_use_only_equi_joins(spark, sample_dir, job):
    plan = get_plan_text(job(spark, sample_dir))
    assert not [
        operator
        for operator in ("CartesianProduct", "NestedLoop", "Python", "InArrow")
        if operator in plan
    ]


def test_category_ratings_prunes_unused_columns(spark, sample_dir):
    assert "ReadSchema: struct<business_id:string,stars:double>" in get_plan_text(
        categories.category_ratings(spark, sample_dir)
    )
