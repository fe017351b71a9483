"""Test the three bitmap-based operators: the bucket filter, vertical counting and the Bloom semi-join."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from starbasket.limits import MAX_BASKET_ITEMS, FILTER_BYTES, TILE_ITEMS
from starbasket.operators.bitmaps import bloom_semi_join
from starbasket.operators.itemsets import mine_frequent_itemsets
from starbasket.operators.listings import reviews_by_state
from starbasket.operators.overlap import high_frequency_threshold
from starbasket.operators.pair_buckets import BucketFilter, PairBuckets
from starbasket.operators.pairs import frequent_pairs
from starbasket.operators.projection import Projection, occurrences_of
from starbasket.operators.threshold import Threshold
from starbasket.operators.vertical import BasketBitmaps
from starbasket.sources.scratch import materialize
from tests import brute_force
from tests.brute_force import collect_by_itemset, create_edges_df, make_skewed_baskets
from tests.compare import assert_same_rows, rows_of
from tests.plans import get_plan_text, count_shuffled_rows


@pytest.fixture(scope="module")
def without_broadcasts(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def make_edges_with_hot_basket(spark):
    """Build edges for 6,000 items, each in one hot basket and about ten random short ones, with one frequent pair."""
    short_baskets = spark.range(60_000).selectExpr(
        "string(id DIV 6) AS basket", "string(pmod(xxhash64(id), 6000)) AS item"
    )
    pair_baskets = spark.range(14).selectExpr(
        "concat('pair', id DIV 2)", "string(id % 2)"
    )
    return materialize(
        short_baskets.union(pair_baskets)
        .union(spark.range(6_000).selectExpr("'hot'", "string(id)"))
        .distinct()
    )


@pytest.mark.parametrize("session", ["spark", "without_broadcasts"])
def test_bucket_filter_prunes_most_occurrences_despite_hot_basket(request, session):
    edges = make_edges_with_hot_basket(request.getfixturevalue(session))
    buckets = PairBuckets.sized_for(edges, 8)
    projection = Projection(edges, Threshold(8))
    bucket_filter = BucketFilter(
        buckets,
        materialize(buckets.totals(edges).filter("bucket_total >= 8")),
        projection,
    )

    candidates = bucket_filter.passing(projection.credited_tails())
    assert (
        7
        <= candidates.agg(F.sum("weight")).first()[0]
        < occurrences_of(projection.credited_tails()).count() / 100
    )
    plan = get_plan_text(candidates)
    assert (
        "first#" in plan
        and "second#" in plan
        and ("Broadcast" in plan) == (session == "spark")
    )
    assert [
        {row.anchor, row.item}
        for row in projection.pairs(bucket_filter.passing).collect()
    ] == [{"0", "1"}]


def test_second_stage_prunes_first_stage_false_positives(spark):
    edges = make_edges_with_hot_basket(spark).filter("basket != 'hot'")
    buckets = PairBuckets(20_000)
    projection = Projection(edges, Threshold(8))
    frequent_buckets = materialize(buckets.totals(edges).filter("n_baskets >= 8"))
    n_passing_both = (
        BucketFilter(buckets, frequent_buckets, projection)
        .passing(projection.credited_tails())
        .count()
    )
    assert (
        0 < n_passing_both < frequent_buckets.agg(F.sum("bucket_total")).first()[0] / 4
    )


def test_hot_basket_tiles_are_balanced_across_partitions(spark):
    tiles = PairBuckets(10**7).tile_pairs(
        make_edges_with_hot_basket(spark).filter("basket = 'hot'")
    )
    partition_stats = tiles.groupBy(F.spark_partition_id()).agg(
        F.expr("sum(size(left) * size(right))"), F.max(F.size("left"))
    )
    pair_counts, tile_sizes = zip(*(row[1:] for row in partition_stats.collect()))
    assert (
        max(tile_sizes) < 1.3 * MAX_BASKET_ITEMS.default
        and max(pair_counts) < sum(pair_counts) / 3
    )


def test_high_frequency_users_are_compared_once_with_exact_counts(spark, monkeypatch):
    session = spark.newSession()
    rng = np.random.default_rng(0)
    session.conf.set(MAX_BASKET_ITEMS.key, 16)
    session.conf.set(TILE_ITEMS.key, 40)
    # 300 users appear in 40 to 200 long baskets, and 600 in up to 20. Each also shares a short basket with one user.
    visits = np.zeros((900, 850), np.int64)
    for user, n_baskets in enumerate(
        [*rng.integers(40, 201, 300), *rng.integers(1, 21, 600)]
    ):
        visits[
            user,
            [
                *rng.choice(400 if user < 300 else 60, n_baskets, replace=False),
                400 + user % 450,
            ],
        ] = 1
    edges = create_edges_df(
        session,
        {
            str(n): set(map(str, np.flatnonzero(users)))
            for n, users in enumerate(visits.T)
        },
    )

    captured = []
    original_method = BasketBitmaps.meetings
    monkeypatch.setattr(
        BasketBitmaps,
        "meetings",
        lambda *args: captured.append(original_method(*args)) or captured[-1],
    )
    monkeypatch.delattr(Projection, "_look_up")
    actual = [
        (*sorted([int(a), int(b)]), n) for a, b, n in rows_of(frequent_pairs(edges, 8))
    ]

    cooccurrences = np.triu(visits @ visits.T, 1)
    assert sorted(actual) == [
        (a, b, cooccurrences[a, b]) for a, b in np.argwhere(cooccurrences >= 8)
    ]
    assert high_frequency_threshold(8) <= 40 and (cooccurrences[300:, 300:] >= 8).any()
    assert captured[0].count() < cooccurrences[:300].sum() / 20


@pytest.mark.parametrize("tile_items", [3, 100])
def test_bitmaps_count_support_per_part_and_scope(spark, tile_items):
    session = spark.newSession()
    rng = random.Random(0)
    session.conf.set(MAX_BASKET_ITEMS.key, 8)
    session.conf.set(TILE_ITEMS.key, tile_items)
    items = [str(item_id) for item_id in range(90, 290)]
    baskets = make_skewed_baskets(0, 0) | {
        f"long{n}": {*rng.sample(items, 30), *items[-3:]} for n in range(60)
    }
    edges = create_edges_df(session, baskets).selectExpr(
        "*", "int(right(basket, 1)) % 2 AS part"
    )
    edges = edges.withColumn("area", F.explode(F.lit([1, 2])))
    parts = [
        {name: basket for name, basket in baskets.items() if int(name[-1]) % 2 == part}
        for part in (0, 1)
    ]
    frequent_itemsets = brute_force.frequent(parts[0], 5) | brute_force.frequent(
        parts[1], 6
    )

    actual = materialize(
        mine_frequent_itemsets(edges, Threshold.in_any_part(5, 6), ["area"])
    )
    expected = {
        itemset: [brute_force.support(part, itemset) for part in parts]
        for itemset in frequent_itemsets
    }
    assert (
        collect_by_itemset(actual.filter("area = 1"), "supports")
        == collect_by_itemset(actual.filter("area = 2"), "supports")
        == expected
    )


def test_non_broadcast_join_filters_reviews_by_state_before_shuffle(without_broadcasts):
    spark_range = without_broadcasts.range
    reviews = spark_range(100_000).selectExpr(
        "string(id) AS user_id", "string(id % 20000) AS business_id"
    )
    businesses = spark_range(21_000).selectExpr(
        "string(id % 19000) AS business_id", "string(id % 10) AS state"
    )
    reviews = materialize(reviews)
    businesses = materialize(businesses)
    actual = reviews_by_state(reviews, businesses, "3")
    assert_same_rows(
        actual,
        reviews.join(businesses.filter("state = '3'"), "business_id").select(
            *actual.columns
        ),
    )
    n_reviews, n_business_rows = 9_500, 2_100
    assert (
        n_reviews + n_business_rows
        <= count_shuffled_rows(actual)
        < 1.1 * n_reviews + n_business_rows
    )


@pytest.mark.parametrize(
    ("filter_bytes", "n_keys", "most_passing"),
    [(2**20, 0, 0), (2**20, 30_000, 31_000), (8, 9, 60_000)],
)
def test_bloom_filter_has_no_false_negatives_at_any_size(
    spark, filter_bytes, n_keys, most_passing
):
    session = spark.newSession()
    session.conf.set(FILTER_BYTES.key, filter_bytes)
    candidates = bloom_semi_join(session.range(100_000), session.range(n_keys), ["id"])
    assert (
        candidates.filter(f"id < {n_keys}").count()
        == n_keys
        <= candidates.count()
        <= most_passing
    )
