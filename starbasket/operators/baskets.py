"""Baskets represented as *edges*: one non-null (``basket``, ``item``) row per item in a basket.

All mining operators take edges rather than arrays, so a basket of any size is distributed across the
cluster like any other rows. Edges must be distinct unless an operator explicitly allows duplicates.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starbasket.operators.skew import lookup_join, split_off_hot_keys, with_group_size

# Each case determines the source columns for the basket and the item.
BUSINESSES_PER_USER = 1
USERS_PER_BUSINESS = 2
_CASES = {
    BUSINESSES_PER_USER: ("user_id", "business_id"),
    USERS_PER_BUSINESS: ("business_id", "user_id"),
}


def require_case(case: int) -> None:
    if case not in _CASES:
        raise ValueError(
            f"case must be 1 (businesses per user) or 2 (users per business), got {case}"
        )


def to_basket_items(
    pairs: DataFrame, case: int = BUSINESSES_PER_USER, keep: Sequence[str] = ()
) -> DataFrame:
    """Map user-business pairs to ``basket`` and ``item``, dropping pairs with a null id and keeping duplicates."""
    require_case(case)
    basket_col, item_col = _CASES[case]
    valid_pairs = pairs.filter("user_id IS NOT NULL AND business_id IS NOT NULL")
    return valid_pairs.selectExpr(
        *keep, f"{basket_col} AS basket", f"{item_col} AS item"
    )


def basket_edges(
    pairs: DataFrame, case: int = BUSINESSES_PER_USER, keep: Sequence[str] = ()
) -> DataFrame:
    """Convert user-business pairs to edges, deduplicated within each combination of the ``keep`` columns."""
    return to_basket_items(pairs, case, keep).distinct()


def filter_baskets_by_size(
    edges: DataFrame, k: int, scope: Sequence[str] = ()
) -> DataFrame:
    """Keep the edges of baskets with more than ``k`` items, adding the basket size as ``n_items``."""
    return with_group_size(edges, [*scope, "basket"], "n_items", at_least=k + 1)


def basket_sizes(edges: DataFrame) -> DataFrame:
    return edges.groupBy("basket").agg(F.count("*").alias("n_items"))


def basket_count(edges: DataFrame) -> DataFrame:
    """Return a single row with ``n_baskets``, for use as a scalar subquery."""
    return edges.agg(F.count_distinct("basket").alias("n_baskets"))


def item_supports(edges: DataFrame, at_least: int = 1) -> DataFrame:
    """Return the ``support`` of each ``item`` that occurs in ``at_least`` or more baskets."""
    return (
        edges.groupBy("item")
        .agg(F.count("*").alias("support"))
        .filter(f"support >= {at_least}")
    )


def basket_sizes_by_case(pairs: DataFrame) -> DataFrame:
    """Compute ``basket_case``, ``basket`` and ``n_items`` for both cases in a single pass over the pairs."""
    unpivot_sql = f"stack(2, {BUSINESSES_PER_USER}, basket, {USERS_PER_BUSINESS}, item)"
    return (
        basket_edges(pairs)
        .selectExpr(f"{unpivot_sql} AS (basket_case, basket)")
        .groupBy("basket_case", "basket")
        .agg(F.count("*").alias("n_items"))
    )


def filter_frequent_items(edges: DataFrame, support: int) -> DataFrame:
    """Keep the edges of items that occur in at least ``support`` baskets."""
    return with_group_size(edges, ["item"], "support", support).drop("support")


def prune_edges(edges: DataFrame, retained_items: DataFrame) -> DataFrame:
    """Inner join edges to ``retained_items`` on ``item``, returning one row per match with both sides' columns."""
    return lookup_join(edges, retained_items, ["item"])


def get_updated_basket_edges(edges: DataFrame, new_edges: DataFrame) -> DataFrame:
    """Return all edges of the baskets that appear in ``new_edges``."""
    return lookup_join(
        edges, new_edges.select("basket").distinct(), ["basket"], "left_semi"
    )


def collect_basket_items(rows: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return one row per basket with ``items`` (comma-separated, in code point order) and ``n_items``.

    The input may contain duplicates. Hot baskets are deduplicated, then sorted and concatenated per range
    partition across many tasks, so the final task only concatenates the partial strings.
    """
    keys = [*scope, "basket"]
    regular_rows, hot_rows = split_off_hot_keys(rows.select(*keys, "item"), keys)
    if hot_rows is None:
        return _format_baskets(regular_rows, keys)
    hot_ranges = (
        hot_rows.distinct()
        .repartitionByRange(*keys, "item")
        .withColumn("range", F.spark_partition_id())
    )
    merged_items = F.expr(
        "array_join(sort_array(collect_list(struct(range, items))).items, ',')"
    )
    return _format_baskets(regular_rows, keys).union(
        _format_baskets(hot_ranges, [*keys, "range"])
        .groupBy(*keys)
        .agg(merged_items, F.sum("n_items"))
    )


def _format_baskets(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    baskets = rows.groupBy(*keys).agg(
        F.sort_array(F.collect_set("item")).alias("members")
    )
    return baskets.selectExpr(
        *keys, "array_join(members, ',') AS items", "bigint(size(members)) AS n_items"
    )
