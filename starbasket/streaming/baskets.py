"""Incrementally update baskets and frequent pairs as user-business pairs arrive.

Each micro-batch appends its new pairs to the ``edges`` table and expands only the baskets that gained items. The
table is bucketed by user, so a small batch reads only a small part of it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starbasket.functions.sets import sorted_pair_columns
from starbasket.operators.baskets import collect_basket_items, to_basket_items
from starbasket.operators.history import (
    BasketHistory,
    MiningHistory,
    lookup_stored_rows,
)
from starbasket.operators.increments import BasketIncrement
from starbasket.operators.pairs import frequent_pairs
from starbasket.plans.defaults import BASKET_SIZE_THRESHOLD, SUPPORT
from starbasket.plans.outputs import open_store
from starbasket.streaming.batches import publish_batches, stream_table

_PAIR_COLUMNS = ["item_a", "item_b"]
_PAIR_SCHEMA = "item_a string, item_b string, support bigint"


def _stream_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_basket_items(stream_table(spark, data_dir, "interactions"))


def stream_qualified_baskets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = BASKET_SIZE_THRESHOLD,
) -> DataFrame:
    """Incrementally update the ``baskets`` table for users with more than ``k`` distinct businesses."""
    store = open_store(spark, output_dir)
    history = BasketHistory(store, "edges")

    def process_batch(batch_df: DataFrame) -> None:
        new_edges_df = history.unseen(batch_df.distinct())
        history.add(new_edges_df)
        updated_baskets_df = collect_basket_items(
            history.of_baskets(new_edges_df)
        ).filter(F.col("n_items") > k)
        store.upsert(
            "baskets",
            updated_baskets_df.withColumnRenamed("basket", "user_id"),
            ["user_id"],
        )

    publish_batches(_stream_edges(spark, data_dir), store, process_batch)
    return store.read(
        "baskets", if_absent="user_id string, items string, n_items bigint"
    )


def stream_frequent_pairs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    support: int = SUPPORT,
) -> DataFrame:
    """Incrementally update the ``pairs`` table of frequent business pairs.

    Keeping a count for every pair would need state quadratic in basket size, so only frequent pairs are
    stored. Each batch increments their counts and looks up the other pairs that involve one of its edges.
    If a batch is large relative to the history, as the first one is, a full recompute is cheaper. Support
    never decreases, so no pair has to be deleted.
    """
    store = open_store(spark, output_dir)
    history = MiningHistory(store, "edges")

    def lookup_stored_support(itemsets_df: DataFrame) -> DataFrame:
        pairs_df = lookup_stored_rows(
            store,
            "pairs",
            itemsets_df.selectExpr("items[0] AS item_a", "items[1] AS item_b"),
        )
        return pairs_df.select(F.array(*_PAIR_COLUMNS).alias("items"), "support")

    def process_batch(batch_df: DataFrame) -> None:
        new_edges_df = history.unseen(batch_df.distinct())
        pairs_df = None
        if (
            history.n_edges()
            and (increment := BasketIncrement(history, new_edges_df)).is_small()
        ):
            updated_itemsets_df = increment.risen_sets(
                lookup_stored_support, support, max_size=2
            ).filter("size(items) = 2")
            pairs_df = updated_itemsets_df.selectExpr(
                "items[0] AS item_a", "get(items, 1) AS item_b", "support"
            )
        history.add(new_edges_df)
        if pairs_df is None:
            pairs_df = frequent_pairs(history.edges(), support).select(
                *sorted_pair_columns(), "support"
            )
        store.upsert("pairs", pairs_df, _PAIR_COLUMNS, bucket_by=_PAIR_COLUMNS)

    publish_batches(_stream_edges(spark, data_dir), store, process_batch)
    return store.read("pairs", if_absent=_PAIR_SCHEMA)
