"""Test the similarity and graph operators against brute-force results."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest

from starbasket.operators import similarity
from starbasket.operators.graph import connected_components, find_dense_core
from starbasket.operators.similarity import (
    Neighbourhood,
    find_nearest_items,
    find_similar_baskets,
)
from starbasket.sources.scratch import materialize
from tests.brute_force import (
    create_edges_df,
    make_skewed_baskets,
    create_materialized_df,
)


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right)


@pytest.mark.parametrize(
    ("n_long", "mask_bits"), [(1, 512), (4, 512), (63, 512), (200, 512), (70, 64)]
)
def test_nearest_items_are_exact_without_expanding_long_baskets(
    strained, monkeypatch, n_long, mask_bits
):
    monkeypatch.setattr(similarity, "MASK_BITS", mask_bits)
    baskets = make_skewed_baskets(n_long, n_long)
    baskets_by_item = {
        item: {b for b in baskets if item in baskets[b]}
        for item in set().union(*baskets.values())
    }
    expected = set()
    for item, item_baskets in baskets_by_item.items():
        neighbours = [
            (-jaccard(item_baskets, other_baskets), other)
            for other, other_baskets in baskets_by_item.items()
            if other != item and item_baskets & other_baskets
        ]
        for rank, (neg_score, other) in enumerate(sorted(neighbours)[:3], 1):
            expected.add(
                (
                    item,
                    other,
                    len(item_baskets & baskets_by_item[other]),
                    -neg_score,
                    rank,
                )
            )
    assert (
        set(
            map(
                tuple,
                find_nearest_items(create_edges_df(strained, baskets), 3).collect(),
            )
        )
        == expected
    )


def test_tiles_prune_most_candidate_pairs_from_long_baskets(spark):
    rng = random.Random(0)
    baskets = {
        f"user{i}": set(map(str, rng.sample(range(2_000), 600))) for i in range(63)
    }
    neighbourhood = Neighbourhood(create_edges_df(spark, baskets), 10)
    candidates_df = neighbourhood.challengers(materialize(neighbourhood.first_lists()))
    assert candidates_df.distinct().count() < 63 * 600 * 599 / 50


@pytest.mark.parametrize(
    ("session", "k", "least"),
    [("spark", 0, 0.3), ("strained", 5, 0.5), ("spark", 0, 1.0)],
)
def test_similar_baskets_match_brute_force(request, session, k, least):
    baskets = make_skewed_baskets(k, 3) | {"one": {"x"}, "same": {"x"}}
    qualified_ids = sorted(basket for basket in baskets if len(baskets[basket]) > k)
    expected = [
        (a, b, len(baskets[a] & baskets[b]), jaccard(baskets[a], baskets[b]))
        for a, b in combinations(qualified_ids, 2)
        if jaccard(baskets[a], baskets[b]) >= least
    ]
    actual = find_similar_baskets(
        create_edges_df(request.getfixturevalue(session), baskets), k, least
    ).collect()
    assert expected
    assert sorted((*sorted(row[:2]), *row[2:]) for row in actual) == expected


@pytest.mark.parametrize(("session", "length"), [("spark", 300), ("strained", 6)])
def test_connected_components_of_shuffled_chain_star_and_pair(request, session, length):
    chain = random.Random(0).sample([f"c{i}" for i in range(length)], length)
    spokes = [f"s{i}" for i in range(40)]
    edges = [
        *pairwise(chain),
        *(("zhub", spoke) for spoke in spokes),
        ("", "p"),
        ("p", ""),
    ]
    actual_df = connected_components(
        create_materialized_df(
            request.getfixturevalue(session), edges, "a string, b string"
        ),
        "a",
        "b",
    )
    components = [chain, [*spokes, "zhub"], ["", "p"]]
    assert sorted(map(tuple, actual_df.collect())) == sorted(
        (node, min(nodes)) for nodes in components for node in nodes
    )


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_dense_core_prunes_until_convergence(request, session):
    # The chain is attached to the biclique at only one end, so pruning cascades along it one edge at a time.
    biclique = {"x": {"p", "q"}, "y": {"p", "q"}}
    baskets = biclique | {
        f"link{i}": set(endpoints) for i, endpoints in enumerate(pairwise("qabcd"))
    }
    core_df = find_dense_core(
        create_edges_df(request.getfixturevalue(session), baskets), 2, 2
    )
    actual = Counter(
        map(tuple, core_df.select("basket", "item", "n_items", "support").collect())
    )
    assert actual == Counter(
        (basket, item, 2, 2) for basket in biclique for item in biclique[basket]
    )
