"""Pack edges into bounded-length arrays, the input format for basket projection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starbasket.limits import MAX_BASKET_ITEMS
from starbasket.operators.skew import lookup_join
from starbasket.operators.threshold import Threshold
from starbasket.sources.scratch import materialize_if_needed
from starbasket.sources.sizes import sources_fit_broadcast


def basket_keys(threshold: Threshold, scope: Sequence[str]) -> list[str]:
    """Return the grouping keys of a basket. ``weight`` is the number of identical baskets it represents."""
    return [*scope, *threshold.part_columns, "basket", "weight"]


def pack_segments(
    edges: DataFrame, threshold: Threshold, scope: Sequence[str]
) -> DataFrame:
    """Collect each basket's frequent items into ``members``, a sorted array of ``(place, item)``.

    ``place`` is the edge's ``step`` if present, and otherwise the item's support. A short basket produces
    one row. A long basket is hash-partitioned into ``n_segments`` rows, indexed by ``segment``.

    Edges are deduplicated in this aggregation to avoid a separate shuffle. Duplicates inflate the earlier
    counts, but that only lets a few infrequent items pass the filter: all reported counts are computed later.
    """
    item_cols = [*scope, "item"]
    basket_cols = basket_keys(threshold, scope)
    edges = materialize_if_needed(edges)
    if "weight" not in edges.columns:
        edges = edges.selectExpr("*", "1L AS weight")
    frequent_items = threshold.frequent(edges, item_cols).select(*item_cols, "support")
    frequent_edges = materialize_if_needed(
        lookup_join(edges, frequent_items, item_cols)
    )
    long_baskets = (
        frequent_edges.groupBy(*basket_cols)
        .agg(
            F.expr(
                f"ceil(count(*) / {MAX_BASKET_ITEMS.of(edges.sparkSession)}) AS n_segments"
            )
        )
        .filter("n_segments > 1")
    )
    segments = (
        lookup_join(frequent_edges, long_baskets, basket_cols, "left")
        .selectExpr(
            *basket_cols,
            "coalesce(n_segments, 1) AS n_segments",
            "coalesce(pmod(xxhash64(item), n_segments), 0) AS segment",
            f"struct({'step' if 'step' in edges.columns else 'support'} AS place, item) AS member",
        )
        .groupBy(*basket_cols, "n_segments", "segment")
        .agg(F.expr("sort_array(collect_set(member)) AS members"))
    )
    return (
        segments
        if sources_fit_broadcast(edges)
        else _merge_identical_baskets(segments, [*scope, *threshold.part_columns])
    )


def _merge_identical_baskets(
    segments: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Merge short baskets with identical members into one weighted row with a new basket ID."""
    long_basket_id = F.expr("if(n_segments > 1, concat('#', basket), NULL)").alias(
        "basket"
    )
    return (
        segments.groupBy(
            *group_cols, long_basket_id, "n_segments", "segment", "members"
        )
        .agg(F.sum("weight").alias("weight"))
        .withColumn(
            "basket", F.expr("coalesce(basket, string(monotonically_increasing_id()))")
        )
    )
