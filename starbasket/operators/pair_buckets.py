"""The PCY bucket filter (Park, Chen and Yu, 1995): a pair cannot be more frequent than its bucket.

Items are hashed into *slots*, and a pair's two slots identify its bucket. A basket's bucket counts can then be
derived from its item count per slot, so it produces at most one row per bucket regardless of its length.

Frequent buckets are stored in a bitmap with one shard per slot. A pair's bit is in the shard of its anchor, so each
tail joins to a single shard, using a broadcast join while the bitmap is small and a shuffle join otherwise. Pairs
that pass are rehashed independently into a second bitmap (the multistage scheme of Fang et al., 1998), and only
those that pass both filters are counted.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starbasket.limits import MAX_BASKET_ITEMS, require_at_least
from starbasket.operators.baskets import basket_sizes
from starbasket.operators.bitmaps import bit_position_sql, has_bits, build_bitmap_shards
from starbasket.operators.projection import Projection, occurrences_of
from starbasket.operators.skew import lookup_join, repartition_across_tasks, salted_join
from starbasket.operators.threshold import Threshold
from starbasket.sources.scratch import materialize, materialize_if_needed
from starbasket.sources.sizes import broadcast_bytes

# Memory overhead per shard, excluding its bits.
SHARD_OVERHEAD_BYTES = 96


class PairBuckets:
    """Hash buckets for item pairs. Uses as many slots as fit in ``n_buckets``, so the last few buckets may be empty."""

    def __init__(self, n_buckets: int):
        require_at_least(1, n_buckets=n_buckets)
        self.n_buckets = n_buckets
        self.n_slots = (math.isqrt(8 * n_buckets + 1) - 1) // 2

    @classmethod
    def sized_for(cls, edges: DataFrame, support: int) -> "PairBuckets":
        """Size the table so the mean bucket count is a quarter of ``support`` and few buckets pass at any scale.

        For a long basket, only the pairs within its segments are counted. It could fill any number of buckets, but it
        adds at most one to each bucket's ``n_baskets``.
        """
        n_pairs = f"double(n_items) * (least(n_items, {MAX_BASKET_ITEMS.of(edges.sparkSession)}) - 1) / 2"
        total_pairs = (
            basket_sizes(edges).selectExpr(f"coalesce(sum({n_pairs}), 0)").first()[0]
        )
        return cls(1 + math.ceil(4 * total_pairs / support))

    def slot(self, *item_columns: str) -> str:
        return f"pmod(xxhash64({', '.join(item_columns)}), {self.n_slots})"

    def totals(self, edges: DataFrame) -> DataFrame:
        """Return each ``bucket`` with its ``low`` and ``high`` slots and two upper bounds on its pairs' support.

        ``bucket_total`` is the summed support of the bucket's pairs. ``n_baskets``, the number of baskets that contain
        any of them, is the tighter bound.
        """
        low = F.expr("least(a.slot, b.slot) AS low")
        high = F.expr("greatest(a.slot, b.slot) AS high")
        n_pairs = "if(a.slot = b.slot, a.n * (a.n - 1) DIV 2, a.n * b.n)"
        return (
            self.tile_pairs(edges)
            .selectExpr("right", "is_same", "posexplode(left) AS (position, a)")
            .selectExpr(
                "a",
                "explode(if(is_same, slice(right, position + 1, size(right)), right)) AS b",
            )
            .filter("a.slot != b.slot OR a.n > 1")
            .groupBy(low, high)
            .agg(
                F.expr(f"sum({n_pairs}) AS bucket_total"),
                F.count("*").alias("n_baskets"),
            )
            .withColumn("bucket", _pair_bucket_id("low", "high"))
        )

    def tile_pairs(self, edges: DataFrame) -> DataFrame:
        """Split each basket's slot counts into bounded-size tiles and return each tile pair as ``left`` and ``right``.

        The tile pairs of a large basket are repartitioned across all tasks to avoid skew.
        """
        spark = edges.sparkSession
        slot_counts = materialize_if_needed(
            edges.groupBy("basket", F.expr(self.slot("item")).alias("slot")).agg(
                F.count("*").alias("n")
            )
        )
        tile_counts = slot_counts.groupBy("basket").agg(
            F.expr(f"ceil(count(*) / {MAX_BASKET_ITEMS.of(spark)}) AS n_tiles")
        )
        tiles = materialize(
            lookup_join(
                slot_counts, tile_counts.filter("n_tiles > 1"), ["basket"], "left"
            )
            .groupBy(
                "basket", "n_tiles", F.expr("pmod(xxhash64(slot), n_tiles) AS tile")
            )
            .agg(F.collect_list(F.struct("slot", "n")).alias("slots"))
        )
        replicated_tiles = tiles.filter("n_tiles > 1").withColumn(
            "other", F.expr("explode(sequence(0, n_tiles - 1))")
        )
        left = replicated_tiles.filter("tile < other").selectExpr(
            "basket", "tile", "other", "slots AS left"
        )
        right = replicated_tiles.filter("tile > other").selectExpr(
            "basket", "other AS tile", "tile AS other", "slots AS right"
        )
        join_keys = ["basket", "tile", "other"]
        cross_tile_pairs = (
            repartition_across_tasks(left, *join_keys)
            .join(right.hint("merge"), join_keys)
            .selectExpr("left", "right", "false")
        )
        return tiles.selectExpr(
            "slots AS left", "slots AS right", "true AS is_same"
        ).union(cross_tile_pairs)

    def frequent_pairs(
        self, edges: DataFrame, frequent_buckets: DataFrame, support: int
    ) -> DataFrame:
        """Return frequent pairs and their buckets, counting only ``frequent_buckets`` (materialized ``totals`` rows)."""
        projection = Projection(edges, Threshold(support))
        pairs = projection.pairs(
            BucketFilter(self, frequent_buckets, projection).passing
        )
        bucket = _pair_bucket_id(self.slot("anchor"), self.slot("item"))
        totals = frequent_buckets.select("bucket", "bucket_total")
        return lookup_join(pairs.withColumn("bucket", bucket), totals, ["bucket"])


def _pair_bucket_id(slot_a: str, slot_b: str) -> Column:
    low = f"least({slot_a}, {slot_b})"
    high = f"greatest({slot_a}, {slot_b})"
    return F.expr(f"{high} * ({high} + 1) DIV 2 + {low}")


class BucketFilter:
    """Two-stage bitmap filter for a projection's pairs. The constructor runs the pass that builds the second bitmap."""

    def __init__(
        self, buckets: PairBuckets, frequent_buckets: DataFrame, projection: Projection
    ):
        support = projection.threshold.support
        self._shard = buckets.slot("anchor")
        self._n_bytes = buckets.n_slots * (
            SHARD_OVERHEAD_BYTES + 2 * buckets.n_slots // 8
        )
        set_bits = frequent_buckets.filter(f"n_baskets >= {support}").selectExpr(
            "stack(2, low, high, high, low) AS (row, at)"
        )
        self._shards = materialize(
            build_bitmap_shards(set_bits, "row", *bit_position_sql("at")).toDF(
                "shard", "first"
            )
        )
        self._passes = has_bits("first", *bit_position_sql(buckets.slot("item")))

        # Long baskets are not exploded here, so the upper bound assumes a pair is in every long basket of its anchor.
        set_bits = (
            self.passing(projection.credited_tails())
            .groupBy(
                F.expr(self._shard).alias("row"),
                F.expr(buckets.slot("anchor", "item")).alias("at"),
            )
            .agg(F.expr("sum(weight) + zeroifnull(max(n_long)) AS bound"))
            .filter(f"bound >= {support}")
        )
        second_bitmap = build_bitmap_shards(
            set_bits, "row", *bit_position_sql("at")
        ).toDF("shard", "second")
        self._shards = materialize(
            self._shards.hint("merge").join(second_bitmap, "shard")
        )
        self._passes &= has_bits(
            "second", *bit_position_sql(buckets.slot("anchor", "item"))
        )

    def passing(self, tails: DataFrame) -> DataFrame:
        """Return the occurrences in ``tails`` that may belong to a frequent pair."""
        tails = tails.withColumn("shard", F.expr(self._shard))
        # Use the computed size, since file size is a poor estimate for bitmaps that are mostly zeros.
        if self._n_bytes <= broadcast_bytes(tails.sparkSession):
            joined = tails.join(F.broadcast(self._shards), "shard")
        else:
            joined = salted_join(tails, self._shards.hint("merge"), ["shard"])
        return occurrences_of(joined).filter(self._passes).drop(*self._shards.columns)
