"""Count the exact support of a large number of candidate itemsets in one pass over the baskets.

Each itemset is anchored on its rarest item and cogrouped with that anchor's basket suffixes (see ``projection``), which
a task matches against a prefix tree. Counts are additive, so an anchor with too many suffixes is split by basket into
*slices*, and one with too many itemsets into several *trees*. Nothing is broadcast, and the input per task stays
bounded as the data grows. Tasks process anchors in batches of about ``get_step_cells`` cells, and extend that many
matches at a time.
"""

import math
from collections.abc import Sequence

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from starbasket.limits import MAX_TASK_CELLS, get_step_cells
from starbasket.operators import growth, prefix_tree
from starbasket.operators.baskets import prune_edges
from starbasket.operators.projection import Projection
from starbasket.operators.skew import lookup_join
from starbasket.operators.threshold import Threshold
from starbasket.sources.scratch import materialize_with_metrics

# Pickle by value so that the executors don't need this package installed.
cloudpickle.register_pickle_by_value(growth)
cloudpickle.register_pickle_by_value(prefix_tree)

TOTAL_ITEMS_SQL = "zeroifnull(sum(size(items)))"


def count_itemset_support(itemsets: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``support`` (possibly 0) to materialized rows of distinct, non-empty ``items``. Edges may have duplicates."""
    members = itemsets.withColumn("item", F.explode("items"))
    projection = Projection(
        prune_edges(edges.select("basket", "item"), members.select("item").distinct()),
        Threshold(1),
    )
    # An item that is in no basket has a null place and sorts first, so its itemsets match no suffix.
    members_with_place = lookup_join(members, projection.places(), ["item"], "left")
    anchored = members_with_place.groupBy(*itemsets.columns).agg(
        F.expr("min(struct(place, item)).item AS anchor")
    )
    anchored, metrics = materialize_with_metrics(
        anchored, n_cells=F.expr(TOTAL_ITEMS_SQL)
    )
    anchor_item_pairs = (
        anchored.selectExpr("anchor", "explode(items) AS item")
        .filter("item != anchor")
        .distinct()
    )
    return count_anchored_support(
        anchored,
        metrics["n_cells"],
        projection,
        *projection.tails_towards(anchor_item_pairs),
    )


def count_anchored_support(
    itemsets: DataFrame,
    itemset_cells: int,
    projection: Projection,
    suffixes: DataFrame,
    suffix_cells: int,
) -> DataFrame:
    """Replace the ``anchor`` column of materialized, distinct itemsets with their ``support``.

    The suffixes must cover all the items in these itemsets.
    """
    key_cols = [column for column in itemsets.columns if column != "anchor"]
    anchor_supports = projection.items.selectExpr("item AS anchor", "support")
    singletons = itemsets.filter("size(items) = 1").join(
        anchor_supports, "anchor", "left"
    )

    suffix_keys = ["anchor", *projection.threshold.part_columns, "basket"]
    itemsets = itemsets.filter("size(items) > 1").withColumn(
        "others", F.expr("array_remove(items, anchor)")
    )
    suffixes = suffixes.select(
        *suffix_keys, "weight", F.col("tail.item").alias("items")
    )
    supports = count_support_in_suffixes(
        itemsets, itemset_cells, suffixes, suffix_cells, key_cols
    )
    return supports.union(singletons.select(*key_cols, F.zeroifnull("support")))


def count_support_in_suffixes(
    itemsets: DataFrame,
    itemset_cells: int,
    suffixes: DataFrame,
    suffix_cells: int,
    key_cols: Sequence[str],
) -> DataFrame:
    """Return ``key_cols`` and ``support`` for each itemset, given as an ``anchor`` and its ``others``.

    ``key_cols`` must uniquely identify an itemset. Suffixes have an ``anchor``, a ``basket``, its ``weight`` and
    distinct ``items``. Rows that differ only in ``items`` form one suffix. Both inputs are read several times.
    """
    spark = itemsets.sparkSession
    max_cells = MAX_TASK_CELLS.of(itemsets.sparkSession)
    suffix_keys = [column for column in suffixes.columns if column != "items"]
    tile_keys = ["anchor"]
    n_cells = itemset_cells + suffix_cells
    if max(itemset_cells, suffix_cells) > max_cells:
        itemsets, suffixes, n_replicated = _split_into_tiles(
            itemsets, suffixes, max_cells
        )
        tile_keys = ["anchor", "tree", "slice"]
        n_cells = n_cells + n_replicated
    n_batches = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(n_cells / get_step_cells(spark)),
    )
    batch_id = F.pmod(F.xxhash64(*tile_keys), F.lit(n_batches)).alias("batch")

    schema = itemsets.select(*key_cols).schema.toNullable().add("support", LongType())
    # Tiles of one anchor replicate its itemsets or suffixes, so they need separate groups even within a batch.
    split_cols = tile_keys[1:]
    itemsets = itemsets.select(
        *dict.fromkeys([*key_cols, "anchor", "others"]), batch_id, *split_cols
    )
    suffixes = suffixes.select(*suffix_keys, "items", batch_id, *split_cols)
    cogrouped = itemsets.groupBy("batch", *split_cols).cogroup(
        suffixes.groupBy("batch", *split_cols)
    )
    supports = cogrouped.applyInArrow(
        prefix_tree.task_function(suffix_keys, get_step_cells(spark), key_cols), schema
    )
    return (
        supports.groupBy(*key_cols).agg(F.sum("support").alias("support"))
        if "slice" in tile_keys
        else supports
    )


def _split_into_tiles(
    itemsets: DataFrame, suffixes: DataFrame, max_cells: int
) -> tuple[DataFrame, DataFrame, int]:
    """Add ``tree`` and ``slice`` columns, replicating rows so that each tree of an anchor is paired with each slice.

    Return both DataFrames and the estimated number of replicated cells.
    """
    cell_counts = itemsets.selectExpr(
        "anchor", "size(others) + 1 AS in_sets", "0 AS in_tails"
    )
    split_counts, metrics = materialize_with_metrics(
        cell_counts.union(suffixes.selectExpr("anchor", "0", "size(items)"))
        .groupBy("anchor")
        .agg(
            F.expr(f"1 + sum(in_sets) DIV {max_cells} AS n_trees"),
            F.expr(f"1 + sum(in_tails) DIV {max_cells} AS n_slices"),
        )
        .filter("n_trees * n_slices > 1"),
        n_pieces=F.expr("zeroifnull(sum(n_trees * n_slices))"),
    )

    def assign_tiles(
        df: DataFrame, hash_key: str, bucket_col: str, replica_col: str
    ) -> DataFrame:
        return lookup_join(df, split_counts, ["anchor"], "left").selectExpr(
            "*",
            f"pmod(xxhash64({hash_key}), ifnull(n_{bucket_col}s, 1)) AS {bucket_col}",
            f"explode(sequence(0, ifnull(n_{replica_col}s, 1) - 1)) AS {replica_col}",
        )

    return (
        assign_tiles(itemsets, "others", "tree", "slice"),
        assign_tiles(suffixes, "basket", "slice", "tree"),
        metrics["n_pieces"] * max_cells,
    )
