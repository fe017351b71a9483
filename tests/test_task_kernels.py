"""Properties of the two array routines that run inside tasks."""

import math

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from starbasket.operators.growth import PatternGrowthMiner
from starbasket.operators.pair_matrix import count_pairs
from tests import brute_force

ITEMS = st.sets(st.sampled_from(["", "a", "b", "c", "d", "e", "😀"]))
WEIGHTED_TAILS = st.tuples(st.sampled_from("xy"), ITEMS, st.integers(1, 3))


@settings(deadline=None)
@given(st.lists(WEIGHTED_TAILS, min_size=1), st.integers(1, 6), st.integers(1, 30))
def test_growth_equals_brute_force_for_any_cell_limit(tails, support, max_cells):
    # Each tail is cut into two rows, as the tails of long baskets are.
    rows = [
        {
            "anchor": anchor,
            "basket": number,
            "weight": weight,
            "items": sorted(items)[half::2],
        }
        for half in (0, 1)
        for number, (anchor, items, weight) in enumerate(tails)
    ]
    text, count = pa.string(), pa.int64()
    schema = pa.schema(
        {"anchor": text, "basket": count, "weight": count, "items": pa.list_(text)}
    )
    batches = PatternGrowthMiner(["anchor"], support, (), math.inf, max_cells).mine(
        pa.Table.from_pylist(rows, schema)
    )
    mined = [row for batch in batches for row in batch.to_pylist()]
    found = [
        (row["anchor"], tuple(sorted(row["items"])), row["support"]) for row in mined
    ]

    expected = []
    for wanted in "xy":
        copies = [
            items
            for anchor, items, weight in tails
            if anchor == wanted
            for _ in range(weight)
        ]
        baskets = {str(number): items for number, items in enumerate(copies)}
        expected += [
            (wanted, *entry) for entry in brute_force.frequent(baskets, support).items()
        ]
    assert sorted(found) == sorted(expected)


@settings(deadline=None)
@given(st.lists(st.none() | ITEMS), ITEMS)
def test_pair_matrix_counts_the_pairs_of_its_vocabulary(baskets, known):
    vocabulary = sorted(known)
    column = pa.array(
        [None if items is None else list(items) for items in baskets],
        pa.list_(pa.string()),
    )
    counted = count_pairs(
        vocabulary, pa.table({"items": column}).to_batches(max_chunksize=3)
    )
    found = {
        tuple(vocabulary[code] for code in divmod(row["cell"], len(vocabulary))): row[
            "n"
        ]
        for batch in counted
        for row in batch.to_pylist()
    }
    trimmed = {
        str(number): items & known for number, items in enumerate(baskets) if items
    }
    assert found == brute_force.count_itemsets(trimmed, 2)
