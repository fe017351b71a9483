"""Count pairs in vertical format: store each item's baskets as a bitmap and intersect, instead of exploding baskets.

Baskets get ids that place similar baskets close together, and are grouped into *blocks* of 64. An item has one row,
holding one 64-bit word, for each block in which it occurs. Empty words are omitted, so the bitmaps are compressed,
and a hot item's bitmap is distributed across the cluster like any other rows.

To find all pairs that meet the support threshold, items are partitioned into *tiles*. Two tiles are compared only if
they share a basket, using only the words that overlap the other tile's baskets. One task aggregates all blocks of a
tile pair, so each item pair is counted in a single task, 64 baskets at a time, and only qualifying pairs are emitted.
"""

from collections.abc import Sequence
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starbasket.limits import TILE_ITEMS
from starbasket.operators import tile_counts
from starbasket.operators.bitmaps import bit_position_sql
from starbasket.operators.skew import (
    lookup_join,
    repartition_across_tasks,
    many_to_many_join,
)
from starbasket.operators.threshold import Threshold
from starbasket.sources.scratch import materialize

# Serialize the module with the tasks, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(tile_counts)


def _with_ordered_id(df: DataFrame, *sort_columns: str) -> DataFrame:
    """Add a ``number`` column that increases in sort order, with gaps only between partitions."""
    return materialize(
        df.orderBy(*sort_columns).withColumn("number", F.monotonically_increasing_id())
    )


class BasketBitmaps:
    """Per-item bitmaps of distinct edges, grouped by the ``scope`` columns and materialized on construction."""

    def __init__(
        self, edges: DataFrame, threshold: Threshold, scope: Sequence[str] = ()
    ):
        self._threshold = threshold
        self._scope = list(scope)
        self._by_item = [*scope, "item"]
        edges = edges if threshold.per_part else edges.withColumn("part", F.lit(0))
        basket_keys = [*scope, "part", "basket"]
        # MinHash: baskets with high overlap are likely to share the same minimum item hash.
        baskets = edges.groupBy(*basket_keys).agg(
            F.min(F.xxhash64("item")).alias("likeness")
        )
        basket_ids = _with_ordered_id(
            baskets, *scope, "part", "likeness", "basket"
        ).drop("likeness")
        block, bit = bit_position_sql("number")
        blocks = lookup_join(edges, basket_ids, basket_keys).groupBy(
            *self._by_item, "part", F.expr(block).alias("block")
        )
        self._words = materialize(blocks.agg(F.expr(f"bit_or({bit}) AS bits")))

    def intersections(self, pairs: DataFrame) -> DataFrame:
        """Return one row per ``anchor``, ``item`` and common block, with the shared basket count as ``weight``."""
        anchors = self._words.withColumnsRenamed(
            {"item": "anchor", "bits": "anchor_bits"}
        )
        joined = many_to_many_join(pairs, anchors, [*self._scope, "anchor"])
        return joined.join(self._words, [*self._by_item, "part", "block"]).selectExpr(
            *self._by_item,
            "anchor",
            *self._threshold.part_columns,
            "bigint(bit_count(bits & anchor_bits)) AS weight",
        )

    def overlaps(self, items: DataFrame) -> DataFrame:
        """Return ``item``, ``other`` and the counts for each unordered pair that meets the support threshold.

        Only pairs of the given ``items`` with at least one ``is_active`` member are considered.
        """
        tile_items = TILE_ITEMS.of(items.sparkSession)
        first_blocks = (
            self._words.groupBy(*self._by_item)
            .agg(F.min("block").alias("first"))
            .join(items, self._by_item)
        )
        # Active items get odd tile ids.
        tile_slots = _with_ordered_id(
            first_blocks, "is_active", "first", *self._by_item
        ).selectExpr(
            *self._by_item,
            f"number DIV {tile_items} * 2 + int(is_active) AS tile",
            f"number % {tile_items} AS slot",
        )
        count_pairs = partial(
            tile_counts.count_shared,
            tile_items=tile_items,
            n_parts=len(self._threshold.per_part) or 1,
            at_least=self._threshold.support,
        )
        pairs = (
            repartition_across_tasks(self.meetings(tile_slots), "low", "high")
            .groupBy("low", "high", "part", "block")
            .agg(F.collect_list(F.struct("tile", "slot", "bits")).alias("members"))
            .sortWithinPartitions("low", "high")
            .select(
                "low", "high", "part", "members.tile", "members.slot", "members.bits"
            )
            .mapInArrow(count_pairs, tile_counts.SCHEMA)
        )
        pairs = lookup_join(
            materialize(pairs),
            tile_slots.toDF(*self._by_item, "low", "low_slot"),
            ["low", "low_slot"],
        )
        pairs = lookup_join(
            pairs,
            tile_slots.drop(*self._scope).toDF("other", "high", "high_slot"),
            ["high", "high_slot"],
        )
        support_sql = " + ".join(
            f"supports[{part}]" for part in range(len(self._threshold.per_part) or 1)
        )
        count_columns = self._threshold.count_columns
        return pairs.withColumn("support", F.expr(support_sql)).select(
            *self._by_item, "other", *count_columns
        )

    def meetings(self, tile_slots: DataFrame) -> DataFrame:
        """Replicate each bitmap word of the items in ``tile_slots`` to every tile pair where it may overlap another."""
        words = materialize(
            lookup_join(self._words, tile_slots, self._by_item).drop(*self._by_item)
        )
        tile_masks = words.groupBy(F.col("tile").alias("met"), "part", "block").agg(
            F.bit_or("bits").alias("reach")
        )
        return (
            many_to_many_join(words, tile_masks, ["part", "block"])
            .filter("(tile % 2 = 1 OR met % 2 = 1) AND (bits & reach) != 0")
            .selectExpr(
                "least(tile, met) AS low", "greatest(tile, met) AS high", *words.columns
            )
        )
