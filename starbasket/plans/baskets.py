"""Jobs that build baskets and compute statistics for choosing mining thresholds."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starbasket.operators.baskets import (
    BUSINESSES_PER_USER,
    USERS_PER_BUSINESS,
    basket_edges,
    collect_basket_items,
    item_supports,
    to_basket_items,
    prune_edges,
    basket_sizes_by_case,
)
from starbasket.operators.listings import get_state_edges
from starbasket.operators.pairs import frequent_pairs
from starbasket.plans.defaults import BASKET_SIZE_THRESHOLD, DEFAULT_STATE, SUPPORT
from starbasket.sources.scratch import materialize_if_needed
from starbasket.sources.tables import read_table


def user_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each user's distinct businesses."""
    basket_items = to_basket_items(
        read_table(spark, data_dir, "interactions"), BUSINESSES_PER_USER
    )
    return collect_basket_items(basket_items).withColumnRenamed("basket", "user_id")


def business_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each business's distinct users, with no limit on basket size."""
    basket_items = to_basket_items(
        read_table(spark, data_dir, "interactions"), USERS_PER_BUSINESS
    )
    return collect_basket_items(basket_items).withColumnRenamed("basket", "business_id")


def qualified_state_baskets(
    spark: SparkSession,
    data_dir: str,
    state: str = DEFAULT_STATE,
    k: int = BASKET_SIZE_THRESHOLD,
) -> DataFrame:
    """Return the baskets of users who reviewed more than k distinct businesses in a state."""
    reviews, businesses = (
        read_table(spark, data_dir, name) for name in ("reviews", "businesses")
    )
    baskets = collect_basket_items(get_state_edges(reviews, businesses, state))
    return baskets.filter(F.col("n_items") > k).withColumnRenamed("basket", "user_id")


def basket_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the baskets of each size and those larger than it, for both user and business baskets."""
    size_counts = (
        basket_sizes_by_case(read_table(spark, data_dir, "interactions"))
        .groupBy("basket_case", "n_items")
        .agg(F.count("*").alias("n_baskets"))
    )
    # Window partitions stay small: one row per distinct size, and n pairs yield fewer than sqrt(2n) sizes.
    running_total = F.sum("n_baskets").over(
        Window.partitionBy("basket_case").orderBy(F.desc("n_items"))
    )
    return size_counts.withColumn("n_longer", running_total - F.col("n_baskets"))


def frequent_items(
    spark: SparkSession, data_dir: str, support: int = SUPPORT
) -> DataFrame:
    """List the frequent businesses (case 1) and users (case 2) with their relative support."""
    sizes = basket_sizes_by_case(read_table(spark, data_dir, "interactions"))
    totals_by_case = sizes.groupBy("basket_case").agg(
        F.count_if(F.col("n_items") > 0).alias("n_baskets")
    )
    # A basket in one case is an item in the other, and its size is that item's support.
    items = sizes.filter(F.col("n_items") >= support).selectExpr(
        f"{BUSINESSES_PER_USER + USERS_PER_BUSINESS} - basket_case AS basket_case",
        "basket AS item",
        "n_items AS support",
    )
    return items.join(F.broadcast(totals_by_case), "basket_case").selectExpr(
        "basket_case", "item", "support", "support / n_baskets AS share"
    )


def pruned_baskets(
    spark: SparkSession, data_dir: str, support: int = SUPPORT
) -> DataFrame:
    """Prune each user's basket to the frequent businesses (level 1) and to those in a frequent pair (level 2)."""
    edges = materialize_if_needed(
        basket_edges(read_table(spark, data_dir, "interactions"))
    )
    frequent = item_supports(edges, support).selectExpr("1 AS level", "item")
    pair_items = frequent_pairs(edges, support).selectExpr(
        "2 AS level", "explode(array(anchor, item))"
    )
    baskets = collect_basket_items(
        prune_edges(edges, frequent.union(pair_items.distinct())), scope=["level"]
    )
    return baskets.withColumnRenamed("basket", "user_id")
