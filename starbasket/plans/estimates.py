"""Approximate queries with known error bounds, for when an exact job is too expensive."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starbasket.functions.fields import extract_year_string
from starbasket.functions.sets import itemset_output_columns
from starbasket.limits import require_at_least
from starbasket.operators.baskets import to_basket_items, basket_sizes_by_case
from starbasket.operators.itemsets import mine_frequent_itemsets
from starbasket.operators.listings import explode_business_categories
from starbasket.operators.skew import lookup_join
from starbasket.operators.words import without_stopwords, word_occurrences
from starbasket.plans.defaults import QUALIFIED_SUPPORT
from starbasket.plans.outputs import open_store
from starbasket.sources.lines import read_stopword_table
from starbasket.sources.tables import read_review_texts, read_table

# A HyperLogLog sketch with 2^13 registers uses at most 8 KiB and has a relative error of about 1.2%.
SKETCH_BITS = 13

# Pre-aggregate word sketches into this many groups so that no single task merges the sketches of all input splits.
MERGE_GROUPS = 256

# Limits the rank error of an approximate quantile to 1/10,000 of the basket count.
QUANTILE_ACCURACY = 10_000


def approx_distinct_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the distinct user count of each category, per year and across all years.

    The published ``sketches`` table has one HyperLogLog sketch per category and year. Sketches can be
    merged with ``hll_union_agg``, which is how the "all" period is computed.
    """
    business_sketches = (
        read_table(spark, data_dir, "reviews")
        .filter("user_id IS NOT NULL AND business_id IS NOT NULL")
        .groupBy(
            "business_id",
            F.coalesce(extract_year_string(), F.lit("unknown")).alias("period"),
        )
        # Hash the id first because the sketch ignores empty strings.
        .agg(F.hll_sketch_agg(F.xxhash64("user_id"), SKETCH_BITS).alias("users"))
    )
    categories = explode_business_categories(read_table(spark, data_dir, "businesses"))
    merged_sketch = F.hll_union_agg("users").alias("users")
    store = open_store(spark, output_dir)
    with store.publishing():
        yearly = lookup_join(categories, business_sketches, ["business_id"]).groupBy(
            "category", "period"
        )
        sketches = store.replace("sketches", yearly.agg(merged_sketch))
    overall = sketches.groupBy("category", F.lit("all").alias("period")).agg(
        merged_sketch
    )
    n_users = F.hll_sketch_estimate("users").alias("n_users")
    return sketches.union(overall).select("category", "period", n_users)


def approx_heavy_words(
    spark: SparkSession, data_dir: str, one_in: int = 1000
) -> DataFrame:
    """Find heavy hitters, the words with a relative frequency of at least ``1 / one_in``, in bounded memory.

    A frequent-items sketch with ``20 * one_in`` counters has an error below a quarter of that threshold.
    Filtering at three quarters of the threshold keeps every heavy hitter and no word below half of it.
    """
    require_at_least(1, one_in=one_in)
    reviews = read_review_texts(spark, data_dir)
    occurrences = without_stopwords(
        word_occurrences(reviews), read_stopword_table(spark, data_dir)
    )
    n_counters = 20 * one_in
    return (
        occurrences.withColumn("merge_group", F.spark_partition_id() % MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(word, {n_counters}) AS sketch"),
            F.count("*").alias("n"),
        )
        # Group by an always-true key because a global approx_top_k_combine fails on empty input.
        .groupBy(F.expr("n > 0"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {n_counters}) AS sketch"),
            F.sum("n").alias("total"),
        )
        .selectExpr(
            "total",
            f"inline(approx_top_k_estimate(sketch, {2 * one_in})) AS (word, n_estimate)",
        )
        .filter(f"4 * {one_in} * n_estimate >= 3 * total")
        .drop("total")
    )


def approx_basket_size_quantiles(
    spark: SparkSession,
    data_dir: str,
    per_milles: Sequence[int] = (500, 750, 900, 990, 999),
) -> DataFrame:
    """Estimate basket size quantiles for both basket cases, to help choose mining thresholds."""
    quantiles = F.percentile_approx(
        "n_items", [per_mille / 1000 for per_mille in per_milles], QUANTILE_ACCURACY
    )
    return (
        basket_sizes_by_case(read_table(spark, data_dir, "reviews"))
        .groupBy("basket_case")
        .agg(F.lit(list(per_milles)).alias("per_mille"), quantiles.alias("n_items"))
        .select("basket_case", F.inline(F.arrays_zip("per_mille", "n_items")))
    )


def sampled_itemsets(
    spark: SparkSession,
    data_dir: str,
    support: int = QUALIFIED_SUPPORT,
    fraction: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Mine frequent business itemsets on a random sample of users and extrapolate their support.

    Sampling by a hash of the user id keeps baskets intact and makes the sample reproducible.
    """
    if not 0 < fraction <= 1:
        raise ValueError(f"fraction must be above 0 and at most 1, got {fraction}")
    normalized_hash = F.xxhash64(F.lit(seed), "user_id") / 2.0**64 + 0.5
    sample = read_table(spark, data_dir, "reviews").filter(normalized_hash <= fraction)
    itemsets = mine_frequent_itemsets(
        to_basket_items(sample), math.ceil(support * fraction)
    )
    support_estimate = F.round(F.col("support") / fraction).cast("bigint")
    return itemsets.select(
        *itemset_output_columns(), support_estimate.alias("support_estimate")
    )
