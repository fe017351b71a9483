"""Set containment joins between itemsets and baskets, using only equi-joins.

An itemset can only occur in baskets that contain its rarest item. A join on that item finds the candidate
baskets. The remaining items are then joined on (basket, item), a key that hot items and baskets do not skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starbasket.functions.sets import fingerprint
from starbasket.operators.baskets import item_supports
from starbasket.operators.skew import lookup_join
from starbasket.sources.scratch import materialize


def with_set_key(itemsets: DataFrame, items_col: str = "items") -> DataFrame:
    """Add a ``set_key`` fingerprint column. Equal itemsets in canonical form get the same key."""
    return itemsets.withColumn("set_key", fingerprint(items_col))


def find_containing_baskets(itemsets: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``set_key`` and ``basket`` for each distinct non-empty itemset and each basket that contains it.

    ``itemsets`` has ``set_key`` and canonical ``items``, and may contain duplicates. ``edges`` is read several
    times, so it should be materialized.
    """
    members = itemsets.selectExpr("set_key", "explode(items) AS item").distinct()
    # An item absent from all baskets has null support and sorts first, so its itemset matches nothing.
    rarest_first = (
        lookup_join(members, item_supports(edges), ["item"], "left")
        .groupBy("set_key")
        .agg(
            F.expr("sort_array(collect_list(struct(support, item))).item").alias(
                "items"
            )
        )
    )
    return match_ordered_itemsets(materialize(rarest_first), edges)


def match_ordered_itemsets(itemsets: DataFrame, edges: DataFrame) -> DataFrame:
    """Like ``find_containing_baskets``, for distinct itemsets with ``items`` already sorted by ascending support."""
    join_keys = ["basket", "item"]
    edges = edges.select(*join_keys)
    first_matches = lookup_join(
        edges, itemsets.selectExpr("set_key", "items", "items[0] AS item"), ["item"]
    )
    # Filter on the second rarest item to prune most baskets before exploding the remaining items.
    # An itemset that is too short for a step reuses its last item.
    second_item = F.expr("element_at(items, least(2, size(items)))")
    second_matches = first_matches.withColumn("item", second_item).join(
        edges, join_keys, "left_semi"
    )
    remaining_items = (
        "explode(slice(items, least(3, size(items)), size(items))) AS item"
    )
    return (
        second_matches.selectExpr(
            "set_key",
            "basket",
            "greatest(1, size(items) - 2) AS n_wanted",
            remaining_items,
        )
        .join(edges, join_keys, "left_semi")
        .groupBy("set_key", "basket", "n_wanted")
        .count()
        .filter("count = n_wanted")
        .select("set_key", "basket")
    )


def count_match_support(matches: DataFrame) -> DataFrame:
    """Return ``set_key`` and ``support`` for each itemset that occurs in at least one basket."""
    return matches.groupBy("set_key").agg(F.count("*").alias("support"))
