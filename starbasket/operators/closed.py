"""Closed and maximal itemset mining without enumerating all frequent itemsets.

As in frequent itemset mining, Spark partitions the problem by anchor and recursively splits large subproblems. Each
task then enumerates the closed itemsets of an anchor's tails directly (see ``search``). A task cannot see the items
that precede its anchor, so two joins enforce global closedness and maximality.
"""

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starbasket.functions.sets import fingerprint
from starbasket.operators import search
from starbasket.operators.containment import (
    find_containing_baskets,
    count_match_support,
    with_set_key,
)
from starbasket.operators.itemsets import Subproblems
from starbasket.operators.projection import Projection
from starbasket.operators.threshold import Threshold
from starbasket.sources.scratch import materialize

# Pickle the module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(search)


def mine_closed_itemsets(edges: DataFrame, support: int) -> DataFrame:
    """Return the sorted ``items`` and ``support`` of frequent itemsets that have no superset of equal support.

    ``is_maximal`` is true if the itemset has no frequent superset. Duplicate edges are allowed.
    """
    closed = materialize(
        with_set_key(
            _mine_closed_per_scope(edges.select("basket", "item"), support, [])
        )
    )
    # Every frequent superset is contained in a maximal itemset, so comparing the locally maximal ones is enough.
    locally_maximal = closed.filter("is_maximal")
    members = locally_maximal.selectExpr("set_key AS basket", "explode(items) AS item")
    superset_counts = count_match_support(
        find_containing_baskets(locally_maximal, members)
    ).toDF("set_key", "n_supersets")
    return closed.join(superset_counts, "set_key", "left").selectExpr(
        "items", "support", "n_supersets <=> 1 AS is_maximal"
    )


def _mine_closed_per_scope(
    edges: DataFrame, support: int, scope: list[str]
) -> DataFrame:
    """Mine closed itemsets per scope. ``is_maximal`` flags every maximal itemset but may have false positives."""
    projection = Projection(edges, Threshold(support), scope)
    subproblems = Subproblems(*projection.tails(), scope)
    keys = subproblems.keys
    anchor = subproblems.keys[-1]
    suffixes = subproblems.finished_by(
        search.ClosureSearch(keys, support), "is_maximal boolean"
    )
    if subproblems.large_edges is not None:
        suffixes = suffixes.unionByName(
            _mine_closed_per_scope(subproblems.large_edges, support, keys)
        )
    suffixes = materialize(suffixes)

    # An anchor on its own is locally closed unless some item occurs in all of its tails.
    max_supports = suffixes.groupBy(*keys).agg(F.max("support").alias("best"))
    singletons = (
        projection.items.withColumnRenamed("item", anchor)
        .join(max_supports, keys, "left")
        .filter("NOT best <=> support")
    )
    singletons = singletons.selectExpr(
        *scope, f"array({anchor}) AS items", "support", "best IS NULL AS is_maximal"
    )
    candidates = singletons.union(
        suffixes.selectExpr(
            *scope,
            f"sort_array(array_append(items, {anchor}))",
            "support",
            "is_maximal",
        )
    )
    # If earlier items occur in all of an itemset's baskets, the last one has it as a suffix with equal support.
    subsumed = suffixes.select(
        *scope, "support", fingerprint(F.sort_array("items")).alias("set_key")
    )
    return (
        with_set_key(candidates)
        .join(subsumed, subsumed.columns, "left_anti")
        .drop("set_key")
    )
