"""Frequent itemsets and sequences of any size, mined from the stored tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starbasket.functions.fields import CATEGORY_SEPARATOR, parse_date_prefix
from starbasket.functions.sets import itemset_output_columns
from starbasket.operators import candidates, closed
from starbasket.operators.baskets import (
    USERS_PER_BUSINESS,
    basket_edges,
    to_basket_items,
    filter_baskets_by_size,
)
from starbasket.operators.itemsets import (
    mine_frequent_itemsets,
    mine_frequent_sequences,
)
from starbasket.operators.listings import explode_business_categories, get_state_edges
from starbasket.operators.ranking import with_running_total
from starbasket.operators.threshold import Threshold
from starbasket.operators.top_sets import mine_top_itemsets
from starbasket.plans.defaults import (
    CHUNK_BY_LAST_CHARACTER,
    BASKET_SIZE_THRESHOLD,
    QUALIFIED_SUPPORT,
    SUPPORT,
    TOP_N,
)
from starbasket.plans.outputs import resolve_output_folder
from starbasket.sources.part_folder import PartFolder
from starbasket.sources.scratch import materialize
from starbasket.sources.tables import read_table


def _read_user_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return basket_edges(read_table(spark, data_dir, "interactions"))


def _read_user_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_basket_items(read_table(spark, data_dir, "interactions"))


def frequent_business_sets(
    spark: SparkSession,
    data_dir: str,
    support: int = SUPPORT,
    max_size: int | None = None,
) -> DataFrame:
    """Mine frequent business itemsets from the interactions table, with one basket per user."""
    itemsets = mine_frequent_itemsets(
        _read_user_memberships(spark, data_dir), support, max_size=max_size
    )
    return itemsets.select(*itemset_output_columns(), "support")


def frequent_user_sets(
    spark: SparkSession,
    data_dir: str,
    support: int = SUPPORT,
    max_size: int | None = None,
) -> DataFrame:
    """Mine frequent user itemsets from the interactions table, with one basket per business."""
    edges = to_basket_items(
        read_table(spark, data_dir, "interactions"), USERS_PER_BUSINESS
    )
    return mine_frequent_itemsets(edges, support, max_size=max_size).select(
        *itemset_output_columns(), "support"
    )


def chunk_candidates(
    spark: SparkSession, data_dir: str, support: int = SUPPORT, n_chunks: int = 2
) -> DataFrame:
    """Return the business itemsets that are frequent in at least one chunk of users, with their global support.

    Users are assigned to chunks by the last character of their id, so the result is easy to reproduce.
    """
    chunk_key = F.expr(CHUNK_BY_LAST_CHARACTER)
    itemsets = candidates.mine_chunk_candidates(
        _read_user_memberships(spark, data_dir), support, n_chunks, chunk_key
    )
    is_frequent = (F.col("support") >= support).alias("is_frequent")
    return itemsets.select(
        *itemset_output_columns(), "n_chunks", "support", is_frequent
    )


def closed_itemsets(
    spark: SparkSession, data_dir: str, support: int = SUPPORT
) -> DataFrame:
    """Mine closed frequent business itemsets and flag the maximal ones."""
    itemsets = closed.mine_closed_itemsets(
        _read_user_memberships(spark, data_dir), support
    )
    return itemsets.select(*itemset_output_columns(), "support", "is_maximal")


def top_itemsets(
    spark: SparkSession, data_dir: str, sizes: Sequence[int] = (2, 3, 4), n: int = TOP_N
) -> DataFrame:
    """Return the top n business itemsets of each size by support, without requiring a minimum support."""
    label, size = itemset_output_columns()
    return mine_top_itemsets(_read_user_edges(spark, data_dir), sizes, n).select(
        size, "rank", label, "support"
    )


def itemsets_by_size(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = BASKET_SIZE_THRESHOLD,
    support: int = QUALIFIED_SUPPORT,
) -> DataFrame:
    """Write the frequent business itemsets of qualified users as JSON Lines, partitioned by size.

    Use this for results too large for a single report. Reading the files of a ``size=N`` partition in
    name order yields the itemsets in rank order. A rerun overwrites all previous output.
    """
    itemsets = mine_frequent_itemsets(
        materialize(filter_baskets_by_size(_read_user_edges(spark, data_dir), k)),
        support,
    )
    itemsets = materialize(itemsets.withColumn("size", F.size("items")))
    ranked = with_running_total(itemsets, ["size"], ["items"])
    ranked = materialize(
        ranked.withColumnsRenamed({"running": "rank", "total": "n_itemsets"})
    )
    sorted_itemsets = ranked.select("size", "rank", "items", "support").orderBy(
        "size", "rank"
    )
    PartFolder(spark, resolve_output_folder(spark, output_dir)).replace(
        sorted_itemsets.write.partitionBy("size").json
    )
    label, size = itemset_output_columns()
    return ranked.select(size, "rank", label, "support", "n_itemsets")


def itemsets_by_state(
    spark: SparkSession,
    data_dir: str,
    k: int = BASKET_SIZE_THRESHOLD,
    support: int = QUALIFIED_SUPPORT,
) -> DataFrame:
    """Mine frequent business itemsets per state, for users with more than k distinct businesses in that state."""
    reviews, businesses = (
        read_table(spark, data_dir, name) for name in ("reviews", "businesses")
    )
    edges = get_state_edges(reviews, businesses).distinct()
    itemsets = mine_frequent_itemsets(
        materialize(filter_baskets_by_size(edges, k, ["state"])), support, ["state"]
    )
    return itemsets.select("state", *itemset_output_columns(), "support")


def frequent_category_sets(
    spark: SparkSession, data_dir: str, support: int = SUPPORT
) -> DataFrame:
    """Mine frequent category itemsets, with one basket per business."""
    edges = explode_business_categories(read_table(spark, data_dir, "businesses")).toDF(
        "basket", "item"
    )
    return mine_frequent_itemsets(edges, support).select(
        *itemset_output_columns(CATEGORY_SEPARATOR), "support"
    )


def frequent_visit_sequences(
    spark: SparkSession, data_dir: str, support: int = SUPPORT
) -> DataFrame:
    """Mine frequent sequences of two or more businesses that users first reviewed on strictly increasing dates."""
    reviews = read_table(spark, data_dir, "reviews").withColumn(
        "step", F.unix_date(parse_date_prefix())
    )
    first_visits = (
        to_basket_items(reviews, keep=["step"])
        .groupBy("basket", "item")
        .agg(F.min("step").alias("step"))
    )
    sequences = mine_frequent_sequences(
        materialize(first_visits.filter("step IS NOT NULL")), support
    )
    return sequences.filter("size(items) > 1").select(
        *itemset_output_columns(label="route"), "support"
    )


def support_sweep(
    spark: SparkSession,
    data_dir: str,
    ks: Sequence[int] = (0, 5, 10),
    supports: Sequence[int] = (8, 12, 20),
) -> DataFrame:
    """Count frequent business itemsets by size for each combination of k and minimum support.

    Baskets are bucketed by the highest k their size exceeds and mined once, at the lowest thresholds.
    An itemset's support for any k is then the sum over that bucket and all higher ones.
    """
    ks, supports = sorted(set(ks)), sorted(set(supports))
    size_bucket = F.expr(" + ".join(f"int(n_items > {k})" for k in ks) + " - 1")
    edges = materialize(
        filter_baskets_by_size(_read_user_edges(spark, data_dir), ks[0]).withColumn(
            "part", size_bucket
        )
    )
    baskets_per_bucket = dict(
        edges.groupBy("part").agg(F.count_distinct("basket")).collect()
    )

    def build_stack_row(min_bucket: int, k: int) -> str:
        buckets = range(min_bucket, len(ks))
        n_baskets = sum(baskets_per_bucket.get(bucket, 0) for bucket in buckets)
        return f"{k}, {n_baskets}L, " + " + ".join(
            f"supports[{bucket}]" for bucket in buckets
        )

    stack_args = ", ".join(build_stack_row(bucket, k) for bucket, k in enumerate(ks))
    return (
        mine_frequent_itemsets(edges, Threshold(supports[0], per_part=(0,) * len(ks)))
        .selectExpr(
            "size(items) AS size",
            f"stack({len(ks)}, {stack_args}) AS (k, n_baskets, support)",
        )
        .withColumn("min_support", F.explode(F.lit(supports)))
        .filter("support >= min_support")
        .groupBy("k", "min_support", "size", "n_baskets")
        .agg(F.count("*").alias("n_itemsets"), F.max("support").alias("max_support"))
    )
