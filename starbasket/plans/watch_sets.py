"""Exact support counts and matches for watch sets, the sets of businesses that analysts monitor."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starbasket.functions.sets import canonicalize
from starbasket.operators.baskets import (
    basket_count,
    basket_edges,
    basket_sizes,
    to_basket_items,
    prune_edges,
)
from starbasket.operators.containment import (
    find_containing_baskets,
    count_match_support,
    with_set_key,
)
from starbasket.operators.skew import lookup_join, many_to_many_join
from starbasket.plans.defaults import SUPPORT
from starbasket.sources.scratch import materialize
from starbasket.sources.tables import read_table


def _read_watch_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    sets = read_table(spark, data_dir, "watch_sets").withColumn(
        "items", canonicalize("business_ids")
    )
    return with_set_key(sets).withColumn("size", F.size("items"))


def _match_watch_sets(sets: DataFrame, interactions: DataFrame) -> DataFrame:
    """Return ``set_key`` and ``basket`` for each match, pruning unwatched businesses before materializing."""
    watched_items = sets.selectExpr("explode(items) AS item").distinct()
    return find_containing_baskets(
        sets,
        materialize(
            prune_edges(to_basket_items(interactions), watched_items).distinct()
        ),
    )


def watch_set_support(
    spark: SparkSession, data_dir: str, support: int = SUPPORT
) -> DataFrame:
    """Count the users whose baskets contain each watch set. An empty set matches every basket."""
    sets = _read_watch_sets(spark, data_dir)
    interactions = read_table(spark, data_dir, "interactions")
    supports = count_match_support(_match_watch_sets(sets, interactions))
    n_baskets = basket_count(to_basket_items(interactions)).scalar()
    support_count = F.when(F.col("size") == 0, n_baskets).otherwise(
        F.zeroifnull("support")
    )
    return (
        lookup_join(
            sets.select("set_id", "set_key", "size"), supports, ["set_key"], "left"
        )
        .select("set_id", "size", support_count.alias("support"))
        .withColumn("is_frequent", F.col("support") >= support)
    )


def watch_set_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the users whose baskets contain each watch set, with the number of other businesses in each basket."""
    sets = _read_watch_sets(spark, data_dir)
    interactions = read_table(spark, data_dir, "interactions")
    matches = lookup_join(
        _match_watch_sets(sets, interactions),
        basket_sizes(basket_edges(interactions)),
        ["basket"],
    )
    matches_with_ids = many_to_many_join(
        matches, sets.select("set_id", "set_key", "size"), ["set_key"]
    )
    return matches_with_ids.selectExpr(
        "set_id", "basket AS user_id", "n_items - size AS n_other"
    )
