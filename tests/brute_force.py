"""Brute-force reference implementations of itemset mining over in-memory sets."""

import random
from collections import Counter
from collections.abc import Mapping
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from starbasket.sources.scratch import materialize
from starbasket.sources.tables import literal_table

Baskets = Mapping[str, set[str]]


def create_materialized_df(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    return materialize(literal_table(spark, rows, schema).repartition(3))


def create_edges_df(spark: SparkSession, baskets: Baskets) -> DataFrame:
    rows = [(basket, item) for basket, items in baskets.items() for item in items]
    return create_materialized_df(spark, rows, "basket string, item string")


def support(baskets: Baskets, itemset: tuple[str, ...]) -> int:
    return sum(items.issuperset(itemset) for items in baskets.values())


def frequent(baskets: Baskets, min_support: int) -> dict[tuple[str, ...], int]:
    items = sorted(set().union(*baskets.values()))
    frequent_itemsets, level = {}, [()]
    while level:
        candidates = [
            (*prefix, item)
            for prefix in level
            for item in items
            if not prefix or item > prefix[-1]
        ]
        level = {
            itemset: n
            for itemset in candidates
            if (n := support(baskets, itemset)) >= min_support
        }
        frequent_itemsets |= level
    return frequent_itemsets


def count_itemsets(baskets: Baskets, size: int) -> Counter:
    return Counter(
        itemset
        for items in baskets.values()
        for itemset in combinations(sorted(items), size)
    )


def make_skewed_baskets(seed: int, n_long: int = 2) -> dict[str, set[str]]:
    """Generate short overlapping baskets, most sharing one hot item, plus ``n_long`` baskets with most items."""
    rng = random.Random(seed)
    items = [str(i) for i in range(90, 150)]
    baskets = {
        f"short{i}": {*rng.sample(items[:12], 5), rng.choice(items)} for i in range(50)
    }
    for basket in list(baskets.values())[:35]:
        basket.add("hot")
    return baskets | {
        f"long{i}": {"hot", *rng.sample(items, 45)} for i in range(n_long)
    }


def collect_by_itemset(itemsets: DataFrame, value_col: str = "support") -> dict:
    rows = itemsets.collect()
    values_by_itemset = {tuple(row["items"]): row[value_col] for row in rows}
    assert len(values_by_itemset) == len(rows), "an itemset is listed twice"
    return values_by_itemset
