"""Frequent pair mining."""

import json
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starbasket.limits import MAX_MATRIX_ITEMS
from starbasket.operators import pair_matrix
from starbasket.operators.baskets import prune_edges
from starbasket.operators.projection import Projection
from starbasket.operators.threshold import Threshold

# Serialize the module with the tasks, so this package need not be installed on the executors.
cloudpickle.register_pickle_by_value(pair_matrix)


def frequent_pairs(edges: DataFrame, threshold: int | Threshold) -> DataFrame:
    """Return ``anchor``, ``item`` and ``support`` for every pair that meets the threshold.

    The edges may contain duplicates. The anchor is the item with fewer edges, so all pairs follow one global order.
    """
    return Projection(edges, Threshold.of(threshold)).pairs()


def frequent_pairs_in_arrays(
    baskets: DataFrame, candidate_items: DataFrame, support: int
) -> DataFrame:
    """Return the frequent pairs of ``candidate_items``, given rows of a ``basket`` and its distinct ``items``.

    With few candidate items, each task counts its own baskets in a matrix and only the matrices are
    merged, so neither baskets nor pairs are shuffled. Otherwise this falls back to ``frequent_pairs``.
    The order of the items within a pair is unspecified.
    """
    max_items = MAX_MATRIX_ITEMS.of(baskets.sparkSession)
    vocabulary = [row.item for row in candidate_items.limit(max_items + 1).collect()]
    if len(vocabulary) > max_items:
        edges = baskets.selectExpr("basket", "explode(items) AS item")
        return frequent_pairs(
            prune_edges(edges, candidate_items.select("item")), support
        )

    item_names = F.from_json(F.lit(json.dumps(vocabulary)), "array<string>")
    return (
        baskets.select("items")
        .mapInArrow(
            partial(pair_matrix.count_pairs, vocabulary), "cell bigint, n bigint"
        )
        .groupBy("cell")
        .agg(F.sum("n").alias("support"))
        .filter(f"support >= {support}")
        .select(
            item_names[F.expr(f"cell DIV {len(vocabulary)}")].alias("anchor"),
            item_names[F.expr(f"cell % {len(vocabulary)}")].alias("item"),
            "support",
        )
    )


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Return each pair in both directions, as ``item``, ``other`` and ``support``."""
    return pairs.selectExpr(
        "stack(2, anchor, item, item, anchor) AS (item, other)", "support"
    )
