"""Recommend businesses based on those a user has already reviewed (item-based collaborative filtering).

The model stores a popularity ranking and each business's neighbours: the businesses that a sufficient
share of its users also reviewed. A user's score for a business is the sum of those shares over their
basket. If that yields too few recommendations, the list is backfilled with popular businesses.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starbasket.models.holdout import HOLDOUT_YEAR, split_by_year
from starbasket.operators.baskets import (
    basket_edges,
    basket_sizes,
    item_supports,
    filter_baskets_by_size,
)
from starbasket.operators.pairs import frequent_pairs, symmetrize_pairs
from starbasket.operators.ranking import top_n_per_group, with_running_total
from starbasket.operators.skew import lookup_join
from starbasket.plans.defaults import BASKET_SIZE_THRESHOLD, TOP_N
from starbasket.plans.outputs import open_store
from starbasket.sources.scratch import materialize
from starbasket.sources.store import Store
from starbasket.sources.tables import read_table

# Minimum support and confidence. Pairs below either threshold are treated as noise.
MIN_SHARED_USERS = 4
MIN_SHARE = 0.1

# Smoothing pseudo-count: shares are computed as if the business had this many extra users with no other items.
DAMPING = 5

POPULARITY_PAGE_SIZE = 32


def train(edges: DataFrame, model: Store) -> None:
    """Train on materialized edges and publish the model."""
    with model.publishing():
        popularity = with_running_total(
            item_supports(edges), [], [F.desc("support"), "item"]
        )
        popularity = model.replace(
            "chart",
            popularity.selectExpr("item", "support AS n_users", "running AS place"),
        )
        pairs = lookup_join(
            symmetrize_pairs(frequent_pairs(edges, MIN_SHARED_USERS)),
            popularity,
            ["item"],
        )
        share_sql = f"CAST(support / (n_users + {DAMPING}) AS decimal(8, 7)) AS share"
        model.replace(
            "neighbours",
            pairs.selectExpr("item", "other", share_sql).filter(
                f"share >= {MIN_SHARE}"
            ),
        )


def recommend(edges: DataFrame, model: Store, n: int) -> DataFrame:
    """Return the top ``n`` new items, with their ``rank``, for each basket in the materialized edges."""
    edge_keys = ["basket", "item"]
    scored = (
        lookup_join(edges.select(*edge_keys), model.read("neighbours"), ["item"])
        .groupBy("basket", F.col("other").alias("item"))
        .agg(F.sum("share").cast("double").alias("score"))
    )
    # Popularity fallbacks get negative scores, so they always rank below neighbour-based candidates.
    popular = _popular_item_candidates(
        basket_sizes(edges), model.read("chart"), n
    ).selectExpr(*edge_keys, "-place")
    candidates = (
        scored.union(popular).groupBy(*edge_keys).agg(F.max("score").alias("score"))
    )
    return top_n_per_group(
        candidates.join(edges, edge_keys, "left_anti"),
        ["basket"],
        [F.desc("score"), "item"],
        n,
    )


def _popular_item_candidates(
    sizes: DataFrame, popularity: DataFrame, n: int
) -> DataFrame:
    """Return enough of the most popular items for each basket to include ``n`` that it does not already contain.

    The ranking is joined by page, so the work for a very large basket is distributed across many tasks.
    """
    pages = sizes.selectExpr(
        "*", f"explode(sequence(0, (n_items + {n}) DIV {POPULARITY_PAGE_SIZE})) AS page"
    )
    paged_popularity = popularity.selectExpr(
        "item", "place", f"place DIV {POPULARITY_PAGE_SIZE} AS page"
    )
    return lookup_join(pages, paged_popularity, ["page"]).filter(
        f"place <= n_items + {n}"
    )


def business_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = HOLDOUT_YEAR,
    k: int = BASKET_SIZE_THRESHOLD,
    n: int = TOP_N,
) -> DataFrame:
    """Train with one year's reviews held out, then recommend n new businesses to each user with more than k."""
    training, _ = split_by_year(read_table(spark, data_dir, "reviews"), year)
    edges = materialize(basket_edges(training))
    model = open_store(spark, output_dir)
    train(edges, model)
    recommendations = recommend(
        materialize(filter_baskets_by_size(edges, k)), Store(spark, model.root), n
    )
    return recommendations.selectExpr(
        "basket AS user_id", "rank", "item AS business_id"
    )
