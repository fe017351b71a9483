"""Incrementally refresh stored results with a delivered batch and report the changes.

The first run in an output directory initializes the results from the source tables. Every run then
applies a batch to the published state and publishes a before/after comparison keyed by a content hash
of the batch's records. Refreshes are therefore idempotent: replaying a batch, at any later time and
from any path, changes nothing and returns the same rows as its first run.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starbasket.functions.sets import itemset_output_columns, set_digest
from starbasket.operators.baskets import basket_edges
from starbasket.operators.history import MiningHistory, lookup_stored_rows
from starbasket.operators.increments import BasketIncrement
from starbasket.operators.itemsets import mine_frequent_itemsets
from starbasket.operators.merge import latest_per_key
from starbasket.operators.ratings import (
    sum_rating_totals,
    aggregate_business_ratings,
    join_listing_categories,
)
from starbasket.operators.skew import lookup_join
from starbasket.operators.threshold import Threshold
from starbasket.plans.defaults import SUPPORT
from starbasket.plans.outputs import open_store
from starbasket.sources.lines import read_lines
from starbasket.sources.records import parse_json_lines, read_pairs, review_fields
from starbasket.sources.scratch import materialize, materialize_with_metrics
from starbasket.sources.store import Store
from starbasket.sources.tables import read_table, table_path


def _deduplicate_and_hash(records: DataFrame) -> tuple[DataFrame, str]:
    """Materialize a batch's distinct records and return them with their content hash."""
    records, metrics = materialize_with_metrics(
        records, digest=F.md5(set_digest(F.to_json(F.struct("*"))).cast("string"))
    )
    return records, metrics["digest"]


def category_ratings_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    delivery_path: str | None = None,
) -> DataFrame:
    """Upsert new and edited reviews and return the category ratings before and after the update.

    Star totals are stored per business and recomputed for businesses with an added, removed or updated
    review, since subtracting a very large previous value would leave rounding errors. The business listing
    is stored with the ratings so that stars are always removed from the categories they were added to.
    """
    fields = review_fields("review_id", "business_id", "stars")
    store = open_store(spark, output_dir)
    if "ratings" not in store:
        with store.publishing():
            reviews = store.replace(
                "reviews",
                read_table(spark, data_dir, "reviews").select(*fields).distinct(),
            )
            store.replace(
                "listing", read_table(spark, data_dir, "businesses").drop("state")
            )
            store.replace("totals", aggregate_business_ratings(reviews))
            store.replace("ratings", _ratings_from_totals(store))

    lines = read_lines(spark, delivery_path or table_path(data_dir, "review_lines"))
    batch, digest = _deduplicate_and_hash(
        latest_per_key(parse_json_lines(lines, fields), "review_id", list(fields))
    )
    if f"moved_{digest}" not in store:
        with store.publishing():
            before = store.read("ratings").selectExpr(
                "category", "n_ratings AS n_before", "avg_stars AS avg_before"
            )
            after = _apply_review_batch(store, batch)
            after = after.selectExpr(
                "category", "n_ratings AS n_after", "avg_stars AS avg_after"
            )
            store.replace(
                f"moved_{digest}",
                before.join(after, "category", "full").fillna(
                    0, ["n_before", "n_after"]
                ),
            )
    return store.read(f"moved_{digest}")


def _apply_review_batch(store: Store, batch: DataFrame) -> DataFrame:
    existing_reviews = lookup_join(
        store.read("reviews"), batch.select("review_id"), ["review_id"], "left_semi"
    )
    affected_businesses = materialize(
        existing_reviews.unionByName(batch).select("business_id").dropna().distinct()
    )
    store.upsert("reviews", batch, ["review_id"])
    totals = aggregate_business_ratings(
        lookup_join(
            store.read("reviews"), affected_businesses, ["business_id"], "left_semi"
        )
    )
    store.upsert(
        "totals",
        affected_businesses.join(totals, "business_id", "left").fillna(0),
        ["business_id"],
    )
    return store.replace("ratings", _ratings_from_totals(store))


def _ratings_from_totals(store: Store) -> DataFrame:
    rated_businesses = store.read("totals").filter("n_ratings > 0")
    return sum_rating_totals(
        join_listing_categories(rated_businesses, store.read("listing")), ["category"]
    )


def itemsets_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    delivery_path: str | None = None,
    support: int = SUPPORT,
) -> DataFrame:
    """Apply new user-business pairs to the stored frequent itemsets and flag the newly frequent ones.

    Only baskets with new items are read from their buckets and expanded. Their itemsets are also looked up by bucket,
    and only those whose support increased are written. If the batch is large enough that a full recompute is cheaper,
    it is mined together with the stored baskets, which gives the same result. Each stored itemset records the last
    batch that wrote it in ``delivery`` and its support before that batch in ``old_support``.
    """
    store = open_store(spark, output_dir)
    history = MiningHistory(store, "baskets")
    if not store.has_facts(support=support):
        with store.publishing(support=support):
            if "baskets" not in store:
                history.add(
                    history.unseen(
                        basket_edges(read_table(spark, data_dir, "interactions"))
                    )
                )
            store.withdraw("itemsets")
            _upsert_itemsets(
                store,
                mine_frequent_itemsets(history.edges(), support).withColumn(
                    "old_support", F.col("support")
                ),
            )

    pairs = read_pairs(
        spark, delivery_path or table_path(data_dir, "interaction_lines")
    )
    batch, digest = _deduplicate_and_hash(basket_edges(pairs))
    snapshot_name = f"moved_{digest}_{support}"
    if snapshot_name not in store:
        with store.publishing():
            _apply_edge_batch(store, history, history.unseen(batch), support, digest)
            store.keep_as("itemsets", snapshot_name)
    old_support = F.when(F.col("delivery") == digest, F.col("old_support")).otherwise(
        F.col("support")
    )
    change_columns = old_support.alias("old_support"), (old_support < support).alias(
        "is_new"
    )
    return store.read(snapshot_name).select(
        *itemset_output_columns(), "support", *change_columns
    )


def _upsert_itemsets(
    store: Store, sets: DataFrame, batch_digest: str | None = None
) -> None:
    sets = sets.select(
        "items",
        "support",
        "old_support",
        F.lit(batch_digest).cast("string").alias("delivery"),
    )
    store.upsert("itemsets", materialize(sets), ["items"], bucket_by=["items"])


def _apply_edge_batch(
    store: Store,
    history: MiningHistory,
    new_edges: DataFrame,
    support: int,
    batch_digest: str,
) -> None:
    def lookup_stored_support(sets: DataFrame) -> DataFrame:
        return lookup_stored_rows(store, "itemsets", sets).select("items", "support")

    increment = BasketIncrement(history, new_edges)
    if increment.is_small():
        sets = increment.risen_sets(lookup_stored_support, support)
    else:
        store.withdraw("itemsets")
        sets = _mine_old_and_new_support(history.edges(), new_edges, support)
    _upsert_itemsets(store, sets, batch_digest)
    history.add(new_edges)


def _mine_old_and_new_support(
    old_edges: DataFrame, new_edges: DataFrame, support: int
) -> DataFrame:
    # Count support for the merged baskets (part 0) and the old baskets (part 1) in a single mining run.
    edges = old_edges.withColumn("parts", F.lit([0, 1])).union(
        new_edges.withColumn("parts", F.lit([0]))
    )
    edges = edges.selectExpr("basket", "item", "explode(parts) AS part")
    return mine_frequent_itemsets(
        edges, Threshold.in_any_part(support, support)
    ).selectExpr("items", "supports[0] AS support", "supports[1] AS old_support")
