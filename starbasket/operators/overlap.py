"""Find candidate item pairs that may share many long baskets, without exploding those baskets.

This is prefix filtering. Sort the baskets in a fixed global order. If two items share s baskets, their first d
shared baskets are among the first ``n - s + d`` of either item's n baskets, so the items can be joined on
*paths* of d such baskets. Each extra basket in a path reduces false positives but multiplies the paths per
item. Every item therefore uses the greatest depth that its path budget allows, and a pair is joined at the
smaller of its two depths.

An item in so many baskets that its paths would be single baskets is *high-frequency*. It would join with every
item in each of those baskets, so it is handled by ``vertical`` instead.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import count
from math import comb

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starbasket.operators.skew import with_group_size
from starbasket.sources.scratch import materialize_with_metrics

MAX_PATHS_PER_ITEM = 512
MAX_DEPTH = 8
# An item's baskets are never collected into an array if there are more than this many.
MAX_LIST_SIZE = 64


def _max_path_depth(n_baskets: int, min_overlap: int) -> int:
    depths = range(1, min(min_overlap, MAX_DEPTH) + 1)
    return max(
        depth
        for depth in depths
        if comb(max(0, n_baskets - min_overlap) + depth, depth) <= MAX_PATHS_PER_ITEM
    )


def high_frequency_threshold(min_overlap: int) -> int:
    """Return the minimum basket count at which an item is considered high-frequency."""
    return next(
        n
        for n in count(min_overlap)
        if n > MAX_LIST_SIZE or _max_path_depth(n, min_overlap) == 1
    )


def find_overlap_candidates(
    edges: DataFrame, min_overlap: int, scope: Sequence[str] = ()
) -> DataFrame:
    """Return a superset of the (``item``, ``other``) pairs that share ``min_overlap`` baskets, in both directions.

    The edges must be distinct, with an ``item``, a numeric ``basket`` and the basket's length in ``n_segments``.
    High-frequency items are excluded.
    """
    depth_by_count = F.lit(
        [
            _max_path_depth(n_baskets, min_overlap)
            for n_baskets in range(MAX_LIST_SIZE + 1)
        ]
    )
    eligible_edges = with_group_size(
        edges, [*scope, "item"], "n_baskets", at_least=min_overlap
    )
    eligible_edges = eligible_edges.filter(
        f"n_baskets < {high_frequency_threshold(min_overlap)}"
    ).withColumn("depth", depth_by_count[F.col("n_baskets")])
    eligible_edges, metrics = materialize_with_metrics(
        eligible_edges, depths=F.collect_set("depth")
    )
    paths = _build_item_paths(
        eligible_edges, min_overlap, scope, list(metrics["depths"]) or [1]
    )
    other_paths = paths.withColumnsRenamed(
        {"item": "other", "skipped": "other_skipped", "is_final": "other_is_final"}
    )
    return (
        other_paths.join(paths.filter("is_final").hint("merge"), [*scope, "path"])
        # Deduplicate: if both items skipped the same basket, this is not the pair's first shared path.
        .filter(
            "(item < other OR NOT other_is_final) AND NOT arrays_overlap(skipped, other_skipped)"
        ).selectExpr(*scope, "stack(2, item, other, other, item) AS (item, other)")
    )


def _build_item_paths(
    edges: DataFrame, min_overlap: int, scope: Sequence[str], depths: Sequence[int]
) -> DataFrame:
    """Build each item's paths at the given ``depths``, up to its own maximum. Shorter baskets sort first."""
    group_keys = [*scope, "item", "depth"]
    paths = edges.groupBy(*group_keys).agg(
        F.expr("sort_array(collect_list(struct(n_segments, basket))) AS rest")
    )
    paths = paths.selectExpr(
        "*",
        "CAST(array() AS array<long>) AS path",
        "CAST(array() AS array<long>) AS skipped",
    )
    levels = []
    for depth in range(1, max(depths) + 1):
        next_basket_sql = f"posexplode(slice(rest, 1, size(rest) - {min_overlap - depth})) AS (position, next)"
        paths = (
            paths.filter(f"depth >= {depth}")
            .selectExpr("*", next_basket_sql)
            .selectExpr(
                *group_keys,
                "array_append(path, next.basket) AS path",
                "concat(skipped, slice(rest.basket, 1, position)) AS skipped",
                "slice(rest, position + 2, size(rest)) AS rest",
            )
        )
        if depth in depths:
            levels.append(
                paths.selectExpr(
                    "* EXCEPT (depth, rest)", f"depth = {depth} AS is_final"
                )
            )
    return reduce(DataFrame.unionByName, levels)
