"""Frequent business and user pairs, and the candidate triples generated from them."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starbasket.functions.fields import contains_year
from starbasket.functions.sets import sorted_pair_columns
from starbasket.limits import require_at_least
from starbasket.operators.baskets import (
    USERS_PER_BUSINESS,
    basket_edges,
    to_basket_items,
    filter_frequent_items,
)
from starbasket.operators.candidates import generate_next_candidates
from starbasket.operators.pair_buckets import PairBuckets
from starbasket.operators.pairs import frequent_pairs
from starbasket.operators.threshold import Threshold
from starbasket.plans.defaults import SUPPORT, DEFAULT_YEAR
from starbasket.plans.outputs import resolve_report_path
from starbasket.sources.json_report import write_report
from starbasket.sources.scratch import materialize, materialize_with_metrics
from starbasket.sources.tables import read_table

log = logging.getLogger(__name__)


def frequent_business_pairs(
    spark: SparkSession, data_dir: str, support: int = SUPPORT
) -> DataFrame:
    """Find pairs of businesses with at least ``support`` reviewers in common."""
    edges = to_basket_items(read_table(spark, data_dir, "reviews"))
    return frequent_pairs(edges, support).select(*sorted_pair_columns(), "support")


def frequent_user_pairs(
    spark: SparkSession, data_dir: str, support: int = SUPPORT
) -> DataFrame:
    """Find pairs of users with at least ``support`` businesses in common, including the most-reviewed ones."""
    edges = to_basket_items(read_table(spark, data_dir, "reviews"), USERS_PER_BUSINESS)
    return frequent_pairs(edges, support).select(
        *sorted_pair_columns("user_a", "user_b"), "support"
    )


def hash_filtered_pairs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    support: int = SUPPORT,
    n_buckets: int | None = None,
) -> DataFrame:
    """Find frequent business pairs using a hash bucket filter, and report the number of frequent buckets.

    The filter is effective when most buckets are below the support threshold, so the default bucket count
    scales with the number of pairs in the baskets. Filtering does not affect which pairs are returned.
    """
    require_at_least(1, support=support)
    edges = basket_edges(read_table(spark, data_dir, "interactions"))
    edges = materialize(filter_frequent_items(edges, support))
    buckets = (
        PairBuckets.sized_for(edges, support)
        if n_buckets is None
        else PairBuckets(n_buckets)
    )
    frequent_buckets, metrics = materialize_with_metrics(
        buckets.totals(edges).filter(F.col("bucket_total") >= support), n=F.count("*")
    )
    log.info(
        "%d of %d buckets reach support %d", metrics["n"], buckets.n_buckets, support
    )
    report = {"n_buckets": buckets.n_buckets, "n_frequent_buckets": metrics["n"]}
    write_report(spark, resolve_report_path(spark, output_dir), report)
    pairs = buckets.frequent_pairs(edges, frequent_buckets, support)
    return pairs.select(*sorted_pair_columns(), "support", "bucket", "bucket_total")


def candidate_triples(
    spark: SparkSession, data_dir: str, support: int = SUPPORT
) -> DataFrame:
    """Return business triples whose three pairs are all frequent, with the minimum pair support as an upper bound."""
    pairs = frequent_pairs(
        to_basket_items(read_table(spark, data_dir, "interactions")), support
    )
    pair_itemsets = materialize(
        pairs.selectExpr("array(anchor, item) AS items", "support")
    )
    triples = generate_next_candidates(pair_itemsets).withColumn(
        "items", F.sort_array("items")
    )
    return triples.selectExpr(
        "items[0] AS item_a",
        "items[1] AS item_b",
        "items[2] AS item_c",
        "support_bound",
    )


def pair_year_shift(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, support: int = SUPPORT
) -> DataFrame:
    """Classify co-reviewed business pairs as emerging, lasting or fading by their year-over-year support."""
    parts = F.array_compact(
        F.array(F.when(contains_year(year - 1), 0), F.when(contains_year(year), 1))
    )
    reviews_by_year = read_table(spark, data_dir, "reviews").withColumn(
        "part", F.explode(parts)
    )
    pairs = frequent_pairs(
        to_basket_items(reviews_by_year, keep=["part"]),
        Threshold.in_any_part(support, support),
    )
    previous_support = F.col("supports")[0]
    current_support = F.col("supports")[1]
    trend = (
        F.when(current_support < support, "fading")
        .when(previous_support < support, "emerging")
        .otherwise("lasting")
    )
    return pairs.select(
        *sorted_pair_columns(),
        previous_support.alias(f"support_{year - 1}"),
        current_support.alias(f"support_{year}"),
        trend.alias("trend"),
    )
