"""Test closed itemsets, top-N itemsets and support counting against brute force and on dense data."""

import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starbasket.limits import MAX_BASKET_ITEMS, MAX_TASK_CELLS
from starbasket.operators.closed import mine_closed_itemsets
from starbasket.operators.prefix_tree import PrefixTree
from starbasket.operators.search import BranchAndBoundSearch, ClosureSearch, SearchNode
from starbasket.operators.top_sets import mine_top_itemsets
from starbasket.operators.verification import count_itemset_support
from tests import brute_force
from tests.brute_force import (
    collect_by_itemset,
    create_edges_df,
    make_skewed_baskets,
    create_materialized_df,
)

ITEMS = st.sets(st.sampled_from(["", "a", "b", "c", "d", "z", "😀"]))
TAILS = st.lists(
    st.tuples(st.sampled_from(["bb", "y"]), ITEMS, st.integers(1, 3)),
    min_size=1,
    max_size=25,
)


@pytest.fixture(scope="module")
def cramped(spark):
    """Return a session with task size limits low enough to force splitting of larger subproblems."""
    session = spark.newSession()
    session.conf.set(MAX_TASK_CELLS.key, "60")
    session.conf.set(MAX_BASKET_ITEMS.key, "8")
    return session


def tails_to_table(tails: list[tuple]) -> pa.Table:
    """Build an Arrow table with each tail split into two rows, mimicking how long baskets are split."""
    rows = [
        {
            "anchor": anchor,
            "basket": basket_id,
            "weight": weight,
            "items": sorted(items)[offset::2],
        }
        for offset in (0, 1)
        for basket_id, (anchor, items, weight) in enumerate(tails)
    ]
    string_type, int_type = pa.string(), pa.int64()
    schema = pa.schema(
        {
            "anchor": string_type,
            "basket": int_type,
            "weight": int_type,
            "items": pa.list_(string_type),
        }
    )
    return pa.Table.from_pylist(rows, schema)


def get_anchor_baskets(tails: list[tuple], target_anchor: str) -> dict:
    return dict(
        enumerate(
            items
            for anchor, items, weight in tails
            if anchor == target_anchor
            for _ in range(weight)
        )
    )


def mine_tails(search, tails: list[tuple]) -> list[dict]:
    return [
        row for batch in search.mine(tails_to_table(tails)) for row in batch.to_pylist()
    ]


def find_closed_itemsets(frequent: dict) -> list[tuple]:
    max_superset_support = Counter()
    for items, n in frequent.items():
        for subset in combinations(items, len(items) - 1):
            max_superset_support[subset] = max(max_superset_support[subset], n)
    return sorted(
        (list(items), n, not max_superset_support[items])
        for items, n in frequent.items()
        if max_superset_support[items] < n
    )


def get_top_itemsets(supports: dict, size: int, n: int) -> list[tuple]:
    return sorted(
        (-support, items) for items, support in supports.items() if len(items) == size
    )[:n]


@settings(deadline=None)
@given(TAILS, st.integers(1, 5))
def test_closure_search_emits_each_closed_itemset_once(tails, min_support):
    rows = mine_tails(ClosureSearch(["anchor"], min_support), tails)
    for anchor in ("bb", "y"):
        actual = [
            (sorted(row["items"]), row["support"], row["is_maximal"])
            for row in rows
            if row["anchor"] == anchor
        ]
        assert sorted(actual) == find_closed_itemsets(
            brute_force.frequent(get_anchor_baskets(tails, anchor), min_support)
        )


@settings(deadline=None, max_examples=300)
@given(
    TAILS, st.integers(1, 3), st.sets(st.integers(2, 5), min_size=1), st.integers(1, 4)
)
def test_branch_and_bound_finds_all_top_itemsets(tails, min_support, sizes, n):
    supports = {
        tuple(sorted([anchor, *items])): count
        for anchor in ("bb", "y")
        for items, count in brute_force.frequent(
            get_anchor_baskets(tails, anchor), min_support
        ).items()
    }
    rows = mine_tails(
        BranchAndBoundSearch(["anchor"], min_support, sorted(sizes), n), tails
    )
    actual = [
        (-row["support"], tuple(sorted([row["anchor"], *row["items"]]))) for row in rows
    ]
    assert actual == [
        entry for size in sorted(sizes) for entry in get_top_itemsets(supports, size, n)
    ]


def test_tied_branches_are_pruned_by_item_id(monkeypatch):
    branches = []
    original_narrowed_to = SearchNode.narrowed_to
    monkeypatch.setattr(
        SearchNode,
        "narrowed_to",
        lambda node, selected: branches.append(selected)
        or original_narrowed_to(node, selected),
    )
    tails = [("y", {f"{i:03d}" for i in range(500)}, 1)] * 20
    assert (
        len(mine_tails(BranchAndBoundSearch(["anchor"], 8, (2, 3, 4), 10), tails))
        == 30
        > len(branches)
    )


@settings(deadline=None)
@given(
    TAILS,
    st.lists(st.tuples(st.sampled_from(["bb", "w"]), ITEMS.filter(len)), min_size=1),
    st.integers(1, 30),
)
def test_prefix_tree_counts_support_and_deduplicates_itemsets(
    tails, itemsets, max_cells
):
    tree = PrefixTree(
        pa.Table.from_pylist(
            [
                {"anchor": anchor, "others": list(items)}
                for anchor, items in itemsets * 2
            ]
        )
    )
    counts = tree.count(tails_to_table(tails), ["anchor", "basket"], max_cells)[
        tree.ends
    ]
    assert counts.tolist() == [
        brute_force.support(get_anchor_baskets(tails, anchor), items)
        for anchor, items in itemsets * 2
    ]
    assert len(set(tree.ends)) == len(
        {(anchor, frozenset(items)) for anchor, items in itemsets}
    )


def test_itemsets_with_common_prefix_share_nodes():
    itemsets = [{"anchor": "a", "others": [*"bcdef", str(i)]} for i in range(100)]
    n_items = 106
    assert PrefixTree(pa.Table.from_pylist(itemsets)).n_nodes == n_items + 5 + 100


@pytest.mark.parametrize("session", ["spark", "cramped", "strained"])
def test_itemset_support_matches_brute_force(request, session):
    session = request.getfixturevalue(session)
    baskets = make_skewed_baskets(1, n_long=3)
    rng = random.Random(0)
    itemsets = {
        *brute_force.frequent(baskets, 6),
        ("unknown",),
        ("90", "unknown"),
        tuple(sorted(baskets["long0"])),
    }
    itemsets |= {
        tuple(sorted(rng.sample(sorted(baskets["long1"]), rng.randint(1, 5))))
        for _ in range(100)
    }
    support_df = count_itemset_support(
        create_materialized_df(session, list(zip(itemsets)), "items array<string>"),
        create_edges_df(session, baskets),
    )
    assert collect_by_itemset(support_df) == {
        items: brute_force.support(baskets, items) for items in itemsets
    }


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_closed_and_top_itemsets_match_brute_force(request, session):
    baskets = make_skewed_baskets(2) | {
        f"copy{i}": {"90", "91", "twin", "twine"} for i in range(6)
    }
    edges_df = create_edges_df(request.getfixturevalue(session), baskets)
    assert sorted(
        map(tuple, mine_closed_itemsets(edges_df, 5).collect())
    ) == find_closed_itemsets(brute_force.frequent(baskets, 5))

    top_rows = (
        mine_top_itemsets(edges_df, (2, 3, 4), 7).orderBy("size", "rank").collect()
    )
    expected = [
        entry
        for size in (2, 3, 4)
        for entry in get_top_itemsets(
            brute_force.count_itemsets(baskets, size), size, 7
        )
    ]
    assert [(-row.support, tuple(row["items"])) for row in top_rows] == expected


def test_mines_dense_group_with_overlapping_baskets_without_full_enumeration(spark):
    business_ids = [f"{i:03d}" for i in range(1_000)]
    rng = random.Random(0)
    sparse_baskets = {
        f"guest{i}": {business_ids[i % 1_000], *rng.sample(business_ids, 3)}
        for i in range(1_500)
    }
    edges_df = create_edges_df(
        spark, sparse_baskets | {f"member{i}": set(business_ids) for i in range(20)}
    )

    # The 20 dense baskets contain every itemset, so the sparse baskets determine closure and ranking.
    supports = sum(
        (brute_force.count_itemsets(sparse_baskets, size) for size in range(1, 5)),
        Counter(),
    )
    closed = [(items, 20 + n, False) for items, n, _ in find_closed_itemsets(supports)]
    assert sorted(map(tuple, mine_closed_itemsets(edges_df, 8).collect())) == sorted(
        [*closed, (business_ids, 20, True)]
    )
    top_rows = (
        mine_top_itemsets(edges_df, (2, 3, 4), 10).orderBy("size", "rank").collect()
    )
    expected = [
        entry for size in (2, 3, 4) for entry in get_top_itemsets(supports, size, 10)
    ]
    assert [(20 - row.support, tuple(row["items"])) for row in top_rows] == expected
