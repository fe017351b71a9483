"""Split a mining problem into one independent subproblem per item.

Items are ordered by ascending frequency, or by time when the edges have a ``step`` column. A pattern
belongs to its first item, the *anchor*. Counting an anchor's patterns requires only the *tail* of each
basket that contains it: the suffix of frequent items after the anchor.

Three optimizations keep the tails far smaller than all pairs of every basket:

* In itemset mining, a hot item sorts last, so its tails are nearly empty in its many baskets.
* Baskets with the same frequent items are deduplicated into one basket with a ``weight``.
* Long baskets are not exploded. The items of a frequent pair either share a short basket, or share so many
  long ones that the pair is found by prefix filtering (see ``overlap``) or, if one item is high-frequency,
  by bitmap intersection (see ``vertical``). Only these candidates are looked up in an anchor's long
  baskets.
"""

from collections.abc import Callable, Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starbasket.limits import TILE_ITEMS
from starbasket.operators.overlap import (
    find_overlap_candidates,
    high_frequency_threshold,
)
from starbasket.operators.segments import basket_keys, pack_segments
from starbasket.operators.skew import (
    lookup_join,
    repartition_across_tasks,
    many_to_many_join,
)
from starbasket.operators.threshold import Threshold
from starbasket.operators.vertical import BasketBitmaps
from starbasket.sources.scratch import materialize, materialize_with_metrics

# Bitmaps are cheaper than path joins when the items that are frequent in long baskets fit in this many tiles.
SMALL_TILE_COUNT = 16
# Approximate cost of looking up one tail item, relative to producing it by exploding a basket.
LOOKUP_COST = 8


def occurrences_of(tails: DataFrame) -> DataFrame:
    """Explode each tail into one row per ``item``."""
    # A plain explode would make Spark evaluate each tail two more times to filter out empty ones.
    return tails.selectExpr(
        "* EXCEPT (tail)", "explode_outer(tail.item) AS item"
    ).filter("item IS NOT NULL")


class LongBasketCounts(NamedTuple):
    """Long basket count ``n_long`` per anchor. Anchors with at least ``active_from`` are compared using bitmaps."""

    counts: DataFrame
    active_from: int
    needs_bitmaps: bool
    needs_paths: bool


class Projection:
    """Edges, possibly with duplicates, projected onto each frequent item within each ``scope`` group.

    The constructor packs and materializes the baskets. ``items`` holds the frequent items with their counts.
    """

    def __init__(
        self, edges: DataFrame, threshold: Threshold, scope: Sequence[str] = ()
    ):
        self.threshold = threshold
        self.timed = "step" in edges.columns
        self._scope = list(scope)
        self._by_anchor = [*scope, "anchor"]
        self._by_basket = basket_keys(threshold, scope)
        # Whether `member` may follow `head`. Itemsets break ties by item; sequences require a strictly later step.
        self._follows = "member.place > head.place" if self.timed else "member > head"

        cell_count_sql = "n_segments * size(members) * size(members) DIV 2"
        segments, metrics = materialize_with_metrics(
            pack_segments(edges, threshold, scope),
            short_cells=F.expr(
                f"coalesce(sum(if(n_segments = 1, {cell_count_sql}, 0)), 0)"
            ),
            long_cells=F.expr(
                f"coalesce(sum(if(n_segments > 1, double({cell_count_sql}), 0)), 0)"
            ),
        )
        self._long = segments.filter("n_segments > 1")
        self._short_tails = self._tails_of_short(segments.filter("n_segments = 1"))
        self._n_cells = metrics["short_cells"]
        self._long_cells = metrics["long_cells"]
        self._long_tails = None
        self._spares_long = metrics["long_cells"] > metrics["short_cells"]
        if metrics["long_cells"] and not self._spares_long:
            # Exploding these long baskets costs less than exploding the short ones, and less than candidate lookups.
            self._expand_long()
        self._members = segments.selectExpr(*self._by_basket, "inline(members)")
        self.items = threshold.frequent(self._members, [*scope, "item"])

    def _expand_long(self) -> None:
        self._long_tails, self._spares_long = (
            self._tails_of_long(self._long_heads()),
            False,
        )
        self._n_cells += int(self._long_cells)

    def places(self) -> DataFrame:
        """Return each ``item`` with its itemset sort key, ``place``. A pattern's anchor has the lowest (place, item)."""
        return self._members.select(*self._scope, "item", "place").distinct()

    def tails(self) -> tuple[DataFrame, int]:
        """Return rows of basket keys, ``anchor`` and ``tail``, plus the estimated total number of tail items.

        A tail is an array of ``(place, item)``. A long basket's tail spans several rows and may
        omit items that cannot form a frequent pair with the anchor.
        """
        if (
            self._spares_long
            and self._credit.needs_bitmaps
            and self._active_pairs[1] * LOOKUP_COST > self._long_cells
        ):
            # So many pairs in the long baskets are frequent that candidate lookups would save little.
            self._expand_long()
        if not self._spares_long:
            return self._open_tails(), self._n_cells
        candidates = self._with_path_partners(
            self._possible_pairs(occurrences_of(self._with_credit("inner")))
        )
        if self._credit.needs_bitmaps:
            candidates = candidates.union(
                self._active_pairs[0].select(*candidates.columns)
            ).distinct()
        return self.tails_towards(candidates)

    def tails_towards(self, candidates: DataFrame) -> tuple[DataFrame, int]:
        """Like ``tails``, but covering at least the given distinct (``anchor``, ``item``) candidates."""
        if not self._spares_long:
            return self._open_tails(), self._n_cells
        matches = self._look_up(candidates).selectExpr(
            *self._by_basket, "anchor", "array(member) AS tail"
        )
        long_tails, metrics = materialize_with_metrics(matches, n_cells=F.count("*"))
        return (
            self._short_tails.unionByName(long_tails),
            self._n_cells + metrics["n_cells"],
        )

    def credited_tails(self) -> DataFrame:
        """Return the tails of exploded baskets with ``n_long``, the anchor's count of unexploded baskets or null."""
        if self._spares_long:
            return self._with_credit("left")
        return self._open_tails().withColumn("n_long", F.lit(None).cast("long"))

    def pairs(
        self, explode_tails: Callable[[DataFrame], DataFrame] = occurrences_of
    ) -> DataFrame:
        """Return ``anchor``, ``item`` and the counts for each pair that meets the threshold.

        ``explode_tails`` converts tails to occurrences, and may drop those of pairs known to be infrequent.
        """
        occurrences = explode_tails(self.credited_tails())
        pair_keys = [*self._by_anchor, "item"]
        if not self._spares_long:
            return self.threshold.frequent(occurrences, pair_keys)
        short_counts = materialize(self._possible_pairs(occurrences))
        candidates = self._with_path_partners(short_counts)
        count_columns = [*pair_keys, self.threshold.counts_as_rows()]
        if self._credit.needs_bitmaps:
            counted_pairs = self._active_pairs[0]
            long_counts = self._bitmaps.intersections(
                candidates.join(counted_pairs, pair_keys, "left_anti")
            )
            long_counts = long_counts.unionByName(counted_pairs.select(*count_columns))
        else:
            long_counts = self._look_up(candidates).select(
                *pair_keys, *self.threshold.part_columns, "weight"
            )
        return self.threshold.frequent(
            short_counts.select(*count_columns).unionByName(long_counts), pair_keys
        )

    def _tails_of_short(self, baskets: DataFrame) -> DataFrame:
        # For sequences, the tail starts after the last member with the same step as the head.
        last_tied_sql = (
            "size(members) - int(array_position(reverse(members.place), head.place))"
        )
        tail_sql = f"slice(members, {last_tied_sql if self.timed else 'position'} + 2, size(members)) AS tail"
        heads = baskets.selectExpr(
            "*", "posexplode(slice(members, 1, size(members) - 1)) AS (position, head)"
        )
        return heads.selectExpr(*self._by_basket, "head.item AS anchor", tail_sql)

    def _long_heads(self) -> DataFrame:
        heads = self._long.selectExpr(
            *self._by_basket, "n_segments", "explode(members) AS head"
        )
        return heads.selectExpr("*", "head.item AS anchor")

    @cached_property
    def _credit(self) -> LongBasketCounts:
        support = self.threshold.support
        high_frequency_cutoff = high_frequency_threshold(self.threshold.support)
        min_place = F.min("head.place").alias("place")
        counts, metrics = materialize_with_metrics(
            self._long_heads()
            .groupBy(*self._by_anchor)
            .agg(F.count("*").alias("n_long"), min_place),
            n_busy=F.expr(f"count_if(n_long >= {support})"),
            n_active=F.expr(f"count_if(n_long >= {high_frequency_cutoff})"),
        )
        if metrics["n_busy"] <= SMALL_TILE_COUNT * TILE_ITEMS.of(counts.sparkSession):
            return LongBasketCounts(counts, support, metrics["n_busy"] > 1, False)
        return LongBasketCounts(
            counts,
            high_frequency_cutoff,
            metrics["n_active"] > 0,
            metrics["n_busy"] - metrics["n_active"] > 1,
        )

    @cached_property
    def _bitmaps(self) -> BasketBitmaps:
        return BasketBitmaps(
            self._long_heads().withColumnRenamed("anchor", "item"),
            self.threshold,
            self._scope,
        )

    @cached_property
    def _active_pairs(self) -> tuple[DataFrame, int]:
        """Pairs with a high-frequency item that are frequent in long baskets, their counts there, and total support."""
        frequent_items = self._credit.counts.filter(
            f"n_long >= {self.threshold.support}"
        )
        frequent_items = frequent_items.selectExpr(
            *self._scope,
            "anchor AS item",
            f"n_long >= {self._credit.active_from} AS is_active",
        )
        pairs, metrics = materialize_with_metrics(
            self._anchored(self._bitmaps.overlaps(frequent_items)),
            n_cells=F.zeroifnull(F.sum("support")),
        )
        return pairs, metrics["n_cells"]

    def _anchored(self, pairs: DataFrame) -> DataFrame:
        """Convert long-basket (``item``, ``other``) pairs to (``anchor``, ``item``). Sequences get both orders."""
        passthrough_columns = [
            column for column in pairs.columns if column not in ("item", "other")
        ]
        if self.timed:
            return pairs.selectExpr(
                *passthrough_columns,
                "stack(2, item, other, other, item) AS (anchor, item)",
            )
        for side in ("item", "other"):
            heads = self._credit.counts.selectExpr(
                *self._scope, f"anchor AS {side}", f"(place, anchor) AS {side}_head"
            )
            pairs = lookup_join(pairs, heads, [*self._scope, side])
        pair_columns = (
            "least(item_head, other_head).anchor AS anchor",
            "greatest(item_head, other_head).anchor AS item",
        )
        return pairs.selectExpr(*passthrough_columns, *pair_columns)

    def _tails_of_long(self, heads: DataFrame) -> DataFrame:
        """Build tails by joining each head to every segment of its basket, with segments spread across tasks."""
        segment_keys = [*self._by_basket, "segment"]
        # The members are sorted, so a binary search finds where the tail starts.
        search_steps_sql = "transform(sequence(length(bin(size(members))) - 1, 0), power -> shiftleft(1, power))"
        follows_sql = self._follows.replace("member", "get(members, n + step - 1)")
        tail_offset_sql = f"aggregate({search_steps_sql}, 0, (n, step) -> n + if(NOT {follows_sql}, step, 0))"
        return (
            heads.selectExpr("*", "explode(sequence(0, n_segments - 1)) AS segment")
            .join(
                repartition_across_tasks(self._long, *segment_keys).hint("merge"),
                segment_keys,
            )
            .selectExpr(
                *self._by_basket,
                "anchor",
                f"slice(members, {tail_offset_sql} + 1, size(members)) AS tail",
            )
        )

    def _open_tails(self) -> DataFrame:
        """Return the tails of all exploded baskets."""
        if self._long_tails is None:
            return self._short_tails
        return self._short_tails.unionByName(self._long_tails)

    def _with_credit(self, how: str) -> DataFrame:
        """Join the short-basket tails with their anchor's ``n_long``."""
        return lookup_join(self._short_tails, self._credit.counts, self._by_anchor, how)

    def _possible_pairs(self, occurrences: DataFrame) -> DataFrame:
        """Return the pairs that would be frequent if every long basket of their anchor contained them."""
        counts = occurrences.groupBy(*self._by_anchor, "item", "n_long").agg(
            *self.threshold.counts()
        )
        return counts.filter(
            f"support + coalesce(n_long, 0) >= {self.threshold.support}"
        )

    def _with_path_partners(self, pairs: DataFrame) -> DataFrame:
        """Extend the short-basket candidates with lower-frequency pairs that may occur only in long baskets."""
        pairs = pairs.select(*self._by_anchor, "item")
        if not self._credit.needs_paths:
            return pairs
        basket_hash = F.xxhash64(*self._by_basket).alias("basket")
        edges = self._long_heads().select(
            *self._scope, F.col("anchor").alias("item"), basket_hash, "n_segments"
        )
        overlap_candidates = find_overlap_candidates(
            edges, self.threshold.support, self._scope
        )
        return pairs.union(
            self._anchored(overlap_candidates.filter("item < other"))
        ).distinct()

    def _look_up(self, pairs: DataFrame) -> DataFrame:
        """Given distinct pairs, return one row per pair and long basket containing it, with the item as ``member``."""
        heads = self._long_heads()
        basket_items = heads.selectExpr(
            *self._by_basket, "anchor AS item", "head AS member"
        )
        return (
            many_to_many_join(pairs, heads, self._by_anchor)
            .join(basket_items, [*self._by_basket, "item"])
            .filter(self._follows)
        )
