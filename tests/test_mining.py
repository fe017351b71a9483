"""Check the mining operators against brute force, using limits low enough to trigger every splitting rule."""

import math
import random
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from starbasket.functions.sets import sorted_pair_columns
from starbasket.limits import MAX_BASKET_ITEMS, MAX_TASK_CELLS
from starbasket.operators.baskets import filter_baskets_by_size
from starbasket.operators.candidates import mine_chunk_candidates
from starbasket.operators.history import MiningHistory
from starbasket.operators.increments import BasketIncrement
from starbasket.operators.itemsets import (
    mine_frequent_itemsets,
    mine_frequent_sequences,
)
from starbasket.operators.overlap import find_overlap_candidates
from starbasket.operators.pair_buckets import PairBuckets
from starbasket.operators.pairs import frequent_pairs
from starbasket.operators.projection import Projection
from starbasket.operators.threshold import Threshold
from starbasket.operators.top_sets import mine_top_itemsets
from starbasket.sources.store import Store
from tests import brute_force
from tests.brute_force import (
    collect_by_itemset,
    create_edges_df,
    make_skewed_baskets,
    create_materialized_df,
)


@pytest.fixture(scope="module")
def cramped(spark):
    """Return a session with task size limits low enough to force repeated splitting of subproblems."""
    session = spark.newSession()
    session.conf.set(MAX_TASK_CELLS.key, "12")
    session.conf.set(MAX_BASKET_ITEMS.key, "8")
    return session


def collect_pair_supports(pairs_df) -> dict:
    return {
        (a, b): support
        for a, b, support in pairs_df.select(
            *sorted_pair_columns(), "support"
        ).collect()
    }


@pytest.mark.parametrize(
    ("session", "n_long"),
    [("spark", 2), ("strained", 2), ("cramped", 0), ("cramped", 3)],
)
def test_itemsets_match_brute_force(request, session, n_long):
    baskets = make_skewed_baskets(n_long, n_long)
    itemsets_df = mine_frequent_itemsets(
        create_edges_df(request.getfixturevalue(session), baskets), 4
    )
    assert collect_by_itemset(itemsets_df) == brute_force.frequent(baskets, 4)


@pytest.mark.parametrize("max_size", [1, 2, 3])
def test_max_size_excludes_only_larger_itemsets(cramped, max_size):
    baskets = make_skewed_baskets(5, n_long=0)
    expected = {
        items: n
        for items, n in brute_force.frequent(baskets, 3).items()
        if len(items) <= max_size
    }
    assert (
        collect_by_itemset(
            mine_frequent_itemsets(
                create_edges_df(cramped, baskets), 3, max_size=max_size
            )
        )
        == expected
    )


def test_min_support_is_inclusive_and_items_sort_lexicographically(spark):
    baskets = {f"u{i}": {"97", "100"} if i < 7 else {"97"} for i in range(25)}
    edges_df = create_edges_df(spark, baskets)
    assert collect_by_itemset(mine_frequent_itemsets(edges_df, 7)) == {
        ("97",): 25,
        ("100",): 7,
        ("100", "97"): 7,
    }
    assert collect_by_itemset(mine_frequent_itemsets(edges_df, 8)) == {("97",): 25}
    assert collect_by_itemset(mine_frequent_itemsets(edges_df, 26)) == {}


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_duplicate_edges_do_not_affect_support(request, session):
    baskets = make_skewed_baskets(8) | {"loyal": {"rare", "90", "hot"}}
    rows = [(basket, item) for basket, items in baskets.items() for item in items]
    rows += rows[::2] + [("loyal", "rare"), ("loyal", "90")] * 600
    edges_df = create_materialized_df(
        request.getfixturevalue(session), rows, "basket string, item string"
    )
    assert collect_by_itemset(
        mine_frequent_itemsets(edges_df, 5)
    ) == brute_force.frequent(baskets, 5)


def test_identical_baskets_are_deduplicated_and_weighted(strained):
    baskets = make_skewed_baskets(6, n_long=1) | {
        f"copy{i}": {"90", "91", "92", "hot"} for i in range(200)
    }
    edges_df = create_edges_df(strained, baskets)
    suffixes_df, _ = Projection(edges_df, Threshold(5)).tails()
    assert suffixes_df.filter("weight >= 200").count() == 3
    assert collect_by_itemset(
        mine_frequent_itemsets(edges_df, 5)
    ) == brute_force.frequent(baskets, 5)


def test_groups_are_mined_independently(cramped):
    groups = {"NV": make_skewed_baskets(1, 1), "nv": make_skewed_baskets(2, 1)}
    rows = [
        (state, basket, item)
        for state in groups
        for basket in groups[state]
        for item in groups[state][basket]
    ]
    itemsets_df = mine_frequent_itemsets(
        create_materialized_df(
            cramped, rows, "state string, basket string, item string"
        ),
        7,
        ["state"],
    )
    expected = {
        (state, *items): n
        for state in groups
        for items, n in brute_force.frequent(groups[state], 7).items()
    }
    assert (
        collect_by_itemset(
            itemsets_df.withColumn("items", F.array_prepend("items", F.col("state")))
        )
        == expected
    )


@pytest.mark.parametrize(
    ("support", "n_long"), [(1, 2), (2, 6), (4, 6), (9, 1), (12, 22), (45, 85)]
)
def test_pairs_match_brute_force_with_any_number_of_long_baskets(
    strained, support, n_long
):
    baskets = make_skewed_baskets(support, n_long)
    expected = {
        pair: n
        for pair, n in brute_force.count_itemsets(baskets, 2).items()
        if n >= support
    }
    assert (
        collect_pair_supports(
            frequent_pairs(create_edges_df(strained, baskets), support)
        )
        == expected
    )


def test_skewed_basket_is_not_expanded(spark):
    n_items = 30_000
    # Every item is frequent: it appears in the hot basket and in two short baskets with an adjacent item.
    edges_df = spark.range(n_items).selectExpr(
        "explode(array('hot', concat('a', id DIV 2), concat('b', id DIV 2))) AS basket",
        "string(id) AS item",
    )
    suffixes_df, _ = Projection(edges_df, Threshold(3)).tails()
    assert suffixes_df.selectExpr("sum(size(tail))").first()[0] < 2 * n_items
    size_counts_df = (
        mine_frequent_itemsets(edges_df, 3).groupBy(F.size("items"), "support").count()
    )
    assert sorted(map(tuple, size_counts_df.collect())) == [
        (1, 3, n_items),
        (2, 3, n_items // 2),
    ]


def test_candidate_pairs_require_min_overlap_on_dense_data(spark):
    rng = random.Random(0)
    visited = [frozenset(rng.sample(range(50), 9)) for _ in range(8_000)]
    visited += [visited[0], visited[1] - {min(visited[1])} | {50}]
    rows = [
        (str(user), business, 3)
        for user, businesses in enumerate(visited)
        for business in businesses
    ]
    candidates = find_overlap_candidates(
        create_materialized_df(
            spark, rows, "item string, basket long, n_segments long"
        ),
        8,
    ).collect()
    assert {("0", "8000"), ("8001", "1")} <= set(map(tuple, candidates))
    assert len(candidates) == len(set(candidates)) < 100
    assert all(len(visited[int(a)] & visited[int(b)]) >= 8 for a, b in candidates)


@pytest.mark.parametrize("max_size", [2, None])
def test_small_increment_expands_only_changed_baskets(spark, out, max_size):
    existing = make_skewed_baskets(2, n_long=0)
    added = {
        "short1": {"90", "91", "92"} - existing["short1"],
        "short40": {"hot"},
        "fresh": {"hot", "93", "94", "95", "x"},
    }
    merged = existing | {
        basket: existing.get(basket, set()) | items for basket, items in added.items()
    }
    history = MiningHistory(Store(spark, out), "edges")
    history.add(create_edges_df(spark, existing))
    increment = BasketIncrement(history, create_edges_df(spark, added))
    assert increment.is_small()
    assert {row.basket for row in increment.grown.collect()} == set(added)

    stored_df = create_materialized_df(
        spark,
        list(brute_force.frequent(existing, 5).items()),
        "items array<string>, support long",
    )
    updated_df = increment.risen_sets(
        lambda itemsets_df: stored_df.join(itemsets_df, "items"), 5, max_size
    )
    assert collect_by_itemset(
        updated_df.withColumn("both", F.array("support", "old_support")), "both"
    ) == {
        items: [n, brute_force.support(existing, items)]
        for items, n in brute_force.frequent(merged, 5).items()
        if n > brute_force.support(existing, items)
        and len(items) <= (max_size or math.inf)
    }


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_sequences_require_strictly_increasing_steps(request, session):
    rng = random.Random(7)
    visits = {
        basket: {
            item: int(item[-1], 36) % 5 + rng.randint(-2, 0) for item in sorted(items)
        }
        for basket, items in make_skewed_baskets(7).items()
    }
    sequence_supports = Counter()
    for itemset in brute_force.frequent(
        {basket: set(steps) for basket, steps in visits.items()}, 3
    ):
        for steps in (
            steps for steps in visits.values() if steps.keys() >= set(itemset)
        ):
            sequence = tuple(sorted(itemset, key=steps.get))
            sequence_supports[sequence] += all(
                steps[a] < steps[b] for a, b in pairwise(sequence)
            )
    rows = [
        (basket, item, step)
        for basket, steps in visits.items()
        for item, step in steps.items()
    ]
    edges_df = create_materialized_df(
        request.getfixturevalue(session), rows, "basket string, item string, step int"
    )

    expected = {sequence: n for sequence, n in sequence_supports.items() if n >= 3}
    assert max(map(len, expected)) > 2
    assert collect_by_itemset(mine_frequent_sequences(edges_df, 3)) == expected


@pytest.mark.parametrize(
    ("session", "n_chunks"), [("spark", 1), ("spark", 3), ("cramped", 2)]
)
def test_chunk_candidates_meet_local_threshold_and_report_global_support(
    request, session, n_chunks
):
    baskets, min_support = make_skewed_baskets(3), 11
    chunk_counts = Counter()
    for chunk in range(n_chunks):
        chunk_baskets = {
            basket: items
            for basket, items in baskets.items()
            if int(basket[-1]) % n_chunks == chunk
        }
        chunk_counts.update(
            list(
                brute_force.frequent(
                    chunk_baskets,
                    math.ceil(min_support * len(chunk_baskets) / len(baskets)),
                )
            )
        )
    edges_df = create_edges_df(request.getfixturevalue(session), baskets)

    candidates = mine_chunk_candidates(
        edges_df, min_support, n_chunks, F.expr("int(right(basket, 1))")
    )
    candidates = collect_by_itemset(
        candidates.withColumn("both", F.array("n_chunks", "support")), "both"
    )
    assert candidates == {
        items: [n, brute_force.support(baskets, items)]
        for items, n in chunk_counts.items()
    }
    assert candidates.keys() >= brute_force.frequent(baskets, min_support).keys()


@pytest.mark.parametrize(
    ("session", "n_buckets"),
    [("spark", 1), ("spark", 10**6), ("cramped", 400), ("strained", 7)],
)
def test_bucket_filter_has_no_false_negatives_and_counts_all_pairs(
    request, session, n_buckets
):
    baskets = make_skewed_baskets(4)
    buckets = PairBuckets(n_buckets)
    edges_df = create_edges_df(request.getfixturevalue(session), baskets)
    supports = brute_force.count_itemsets(baskets, 2)

    all_pairs = buckets.frequent_pairs(edges_df, buckets.totals(edges_df), 1).collect()
    bucket_totals = Counter()
    for pair in all_pairs:
        bucket_totals[pair.bucket] += pair.support
    assert len(all_pairs) == len(supports)
    assert all(
        0 <= pair.bucket < n_buckets and pair.bucket_total == bucket_totals[pair.bucket]
        for pair in all_pairs
    )

    filtered_df = buckets.frequent_pairs(
        edges_df, buckets.totals(edges_df).filter("bucket_total >= 8"), 8
    )
    assert collect_pair_supports(filtered_df) == {
        pair: n for pair, n in supports.items() if n >= 8
    }


def test_top_itemsets_fall_back_to_support_of_one(spark):
    baskets = {
        "a": set("abcdefghijklmnopqrstuvwxyz"),
        "b": set("xyz"),
        "c": set("0xyz"),
        "d": set("01"),
    }
    expected = []
    for size in (2, 3, 4):
        ranked = sorted(
            brute_force.count_itemsets(baskets, size).items(),
            key=lambda entry: (-entry[1], entry[0]),
        )
        expected += [
            (size, rank, list(items), n)
            for rank, (items, n) in enumerate(ranked[:6], 1)
        ]
    top_df = mine_top_itemsets(create_edges_df(spark, baskets), (2, 3, 4), 6).select(
        "size", "rank", "items", "support"
    )
    assert sorted(map(tuple, top_df.collect())) == expected


def test_top_itemsets_with_large_identical_baskets(spark):
    item_ids = [f"{i:03d}" for i in range(1_000)]
    baskets = {f"member{i}": set(item_ids) for i in range(20)} | {
        f"guest{item}": {item} for item in item_ids[::3]
    }
    top_df = mine_top_itemsets(create_edges_df(spark, baskets), (2, 3, 4), 10).select(
        "size", "rank", "items", "support"
    )
    expected = [
        (size, rank, [*item_ids[: size - 1], item_ids[size + rank - 2]], 20)
        for size in (2, 3, 4)
        for rank in range(1, 11)
    ]
    assert sorted(map(tuple, top_df.collect())) == expected


def test_frequent_bucket_fraction_stays_low_as_basket_count_grows(spark):
    def get_frequent_bucket_fraction(n_baskets: int) -> float:
        edges_df = spark.range(5 * n_baskets).selectExpr(
            "string(id DIV 5) AS basket", "string(id) AS item"
        )
        buckets = PairBuckets.sized_for(edges_df, 8)
        return (
            buckets.totals(edges_df).filter("bucket_total >= 8").count()
            / buckets.n_buckets
        )

    assert (
        max(get_frequent_bucket_fraction(2_000), get_frequent_bucket_fraction(20_000))
        < 0.01
    )


def test_basket_size_threshold_is_exclusive(spark):
    edges_df = create_edges_df(spark, {"two": set("ab"), "three": set("abc")})
    assert {row.basket for row in filter_baskets_by_size(edges_df, 2).collect()} == {
        "three"
    }


def test_invalid_thresholds_are_rejected(spark):
    edges_df = create_edges_df(spark, {"u": {"a"}})
    with pytest.raises(ValueError, match="support"):
        mine_frequent_itemsets(edges_df, 0)
    with pytest.raises(ValueError, match="max_size"):
        mine_frequent_itemsets(edges_df, 1, max_size=0)
