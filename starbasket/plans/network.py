"""Similarity and graph analysis of the user-business review network."""

from pyspark.sql import DataFrame, SparkSession

from starbasket.operators.baskets import (
    USERS_PER_BUSINESS,
    basket_edges,
    to_basket_items,
    filter_frequent_items,
)
from starbasket.operators.graph import connected_components, find_dense_core
from starbasket.operators.pairs import frequent_pairs
from starbasket.operators.similarity import find_nearest_items, find_similar_baskets
from starbasket.operators.skew import with_group_size
from starbasket.plans.defaults import (
    POPULARITY_THRESHOLD,
    BASKET_SIZE_THRESHOLD,
    SUPPORT,
    TOP_N,
)
from starbasket.sources.scratch import materialize
from starbasket.sources.tables import read_table


def similar_businesses(
    spark: SparkSession,
    data_dir: str,
    popular_above: int = POPULARITY_THRESHOLD,
    n: int = TOP_N,
) -> DataFrame:
    """For each popular business, return the top n other popular businesses by Jaccard similarity of their users."""
    edges = basket_edges(read_table(spark, data_dir, "reviews"))
    popular_edges = filter_frequent_items(edges, popular_above + 1)
    return find_nearest_items(popular_edges, n).selectExpr(
        "item AS business_id", "rank", "other AS other_id", "n_shared", "similarity"
    )


def similar_users(
    spark: SparkSession,
    data_dir: str,
    k: int = BASKET_SIZE_THRESHOLD,
    min_similarity: float = 0.5,
) -> DataFrame:
    """Find all pairs of qualified users whose baskets meet the Jaccard similarity threshold. The search is exact."""
    pairs = find_similar_baskets(
        basket_edges(read_table(spark, data_dir, "reviews")), k, min_similarity
    )
    return pairs.selectExpr(
        "least(basket, other) AS user_a",
        "greatest(basket, other) AS user_b",
        "n_shared",
        "similarity",
    )


def user_groups(
    spark: SparkSession, data_dir: str, support: int = SUPPORT
) -> DataFrame:
    """Find connected components of users linked by at least ``support`` shared businesses, such as review rings."""
    edges = to_basket_items(read_table(spark, data_dir, "reviews"), USERS_PER_BUSINESS)
    user_pairs = materialize(frequent_pairs(edges, support))
    members = with_group_size(
        connected_components(user_pairs, "anchor", "item"), ["component"], "group_size"
    )
    degrees = (
        user_pairs.selectExpr("explode(array(anchor, item)) AS node")
        .groupBy("node")
        .count()
    )
    return members.join(degrees, "node").selectExpr(
        "node AS user_id", "component AS group_id", "group_size", "count AS n_links"
    )


def qualified_core(
    spark: SparkSession,
    data_dir: str,
    k: int = BASKET_SIZE_THRESHOLD,
    support: int = SUPPORT,
) -> DataFrame:
    """Return the user-business subgraph in which every user is qualified and every business is frequent."""
    core = find_dense_core(
        basket_edges(read_table(spark, data_dir, "reviews")), k + 1, support
    )
    return core.selectExpr(
        "basket AS user_id",
        "item AS business_id",
        "n_items AS user_businesses",
        "support AS business_users",
    )
