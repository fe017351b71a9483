"""Mine the most frequent itemsets of each size without a caller-supplied support threshold."""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import combinations, islice
from statistics import median_high

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starbasket.functions.sets import set_digest
from starbasket.limits import require_at_least
from starbasket.operators import search
from starbasket.operators.baskets import (
    item_supports,
    prune_edges,
    filter_baskets_by_size,
    filter_frequent_items,
)
from starbasket.operators.itemsets import search_itemsets
from starbasket.operators.ranking import top_n_per_group
from starbasket.sources.scratch import (
    iterate_until_converged,
    materialize,
    materialize_with_metrics,
)
from starbasket.sources.tables import literal_table

# Pickle by value so that the executors don't need this package installed.
cloudpickle.register_pickle_by_value(search)


def mine_top_itemsets(edges: DataFrame, sizes: Sequence[int], n: int) -> DataFrame:
    """Return ``size``, ``rank``, ``items`` and ``support`` for the top ``n`` itemsets of each size.

    Ties are broken by ``items``. The support threshold is lowered until every size has ``n`` frequent itemsets.
    No itemset below it can outrank them, so the result is exact without enumerating the long tail of rare
    itemsets. Dense groups above the threshold are not fully enumerated either: each task prunes its search
    against its local top ``n`` (see ``search``).
    """
    sizes = sorted(set(sizes))
    require_at_least(1, n=n, sizes=sizes[0])
    edges = materialize(edges)
    thresholds = _iter_descending_thresholds(edges, n)

    def mine_at_next_threshold(_: DataFrame) -> tuple[DataFrame, bool]:
        support = next(thresholds)
        search_factory = partial(
            search.BranchAndBoundSearch, support=support, sizes=sizes, n=n
        )
        itemsets = search_itemsets(
            _prune_dominated_edges(edges, support, sizes, n),
            support,
            sizes[-1],
            search_factory,
        )
        top_itemsets, metrics = materialize_with_metrics(
            _top_n_per_size(itemsets, sizes, n), n_rows=F.count("*")
        )
        return top_itemsets, metrics["n_rows"] == n * len(sizes) or support == 2

    top_itemsets = iterate_until_converged(edges, mine_at_next_threshold)
    if top_itemsets.count() == n * len(sizes):
        return top_itemsets
    candidates = top_itemsets.select("items", "support").union(
        _first_itemsets_per_basket(edges, sizes, n)
    )
    return _top_n_per_size(
        candidates.groupBy("items").agg(F.max("support").alias("support")), sizes, n
    )


def _prune_dominated_edges(
    edges: DataFrame, support: int, sizes: Sequence[int], n: int
) -> DataFrame:
    """Keep only the edges that can contribute to a top itemset at this support threshold.

    Items that occur in the same baskets are interchangeable, and ties go to the smaller item. So only the
    first ``size + n - 1`` of them can reach the top ``n``, however many businesses a group of users shares.
    """
    edges = materialize(
        filter_baskets_by_size(
            filter_frequent_items(edges, support), sizes[0] - 1
        ).select("basket", "item")
    )
    item_digests = edges.groupBy("item").agg(set_digest("basket").alias("baskets"))
    return prune_edges(
        edges,
        top_n_per_group(item_digests, ["baskets"], ["item"], sizes[-1] + n - 1).select(
            "item"
        ),
    )


def _top_n_per_size(itemsets: DataFrame, sizes: Sequence[int], n: int) -> DataFrame:
    candidates = itemsets.withColumn("size", F.size("items")).filter(
        F.col("size").isin(*sizes)
    )
    return top_n_per_group(candidates, ["size"], [F.desc("support"), "items"], n)


def _iter_descending_thresholds(edges: DataFrame, n: int) -> Iterator[int]:
    """Yield thresholds from the median support of the top items down to 2.

    Steps are smaller at low support, where the number of itemsets grows fastest.
    """
    top_items = item_supports(edges).orderBy(F.desc("support")).limit(50 * n).collect()
    support = median_high([row.support for row in top_items] or [2])
    while support > 2:
        yield support
        support = support // 2 if support > 16 else support * 3 // 4
    yield 2


def _first_itemsets_per_basket(
    edges: DataFrame, sizes: Sequence[int], n: int
) -> DataFrame:
    """Return the only itemsets that can reach the top ``n`` with a support of 1.

    These are each basket's first ``n`` itemsets of each size in lexicographic order, since they outrank any
    later one with a support of 1. They use only the basket's first ``size + n - 1`` items.
    """
    max_prefix_length = sizes[-1] + n - 1
    basket_prefixes = (
        top_n_per_group(edges, ["basket"], ["item"], max_prefix_length)
        .groupBy("basket")
        .agg(F.sort_array(F.collect_list("item")).alias("front"))
        .withColumn("length", F.size("front"))
    )
    index_combinations = [
        (length, indices)
        for length in range(1, max_prefix_length + 1)
        for size in sizes
        for indices in islice(combinations(range(length), size), n)
    ]
    index_combinations = literal_table(
        edges.sparkSession, index_combinations, "length int, pick array<int>"
    )
    return basket_prefixes.join(F.broadcast(index_combinations), "length").selectExpr(
        "transform(pick, position -> front[position]) AS items", "1L AS support"
    )
