"""Incrementally update frequent itemsets from a small batch of new edges, without re-mining the history.

An itemset gains support only in an updated basket, and only if it contains one of that basket's new items. These
occurrences are extended level by level. A known itemset adds its delta to its stored support, so only unknown
itemsets are counted against the stored edges (the FUP algorithm of Cheung et al., ICDE 1996). The stored
edges are bucketed by basket and by item, so each lookup reads only the buckets it needs.
"""

from collections.abc import Callable
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starbasket.operators.containment import count_match_support, match_ordered_itemsets
from starbasket.operators.history import MiningHistory
from starbasket.operators.skew import lookup_join, many_to_many_join
from starbasket.sources.scratch import materialize, materialize_with_metrics

# Takes sorted itemsets and returns ``items`` and ``support`` for those whose support over the old edges is known.
ItemsetEnumerator = Callable[[DataFrame], DataFrame]


class BasketIncrement:
    """A materialized batch of ``new_edges``, none of which is in ``history`` yet.

    ``grown`` holds all edges of the updated baskets, with an ``is_new`` flag.
    """

    def __init__(self, history: MiningHistory, new_edges: DataFrame):
        self._old, self._added = history, new_edges
        existing_edges = history.of_baskets(new_edges).withColumn(
            "is_new", F.lit(False)
        )
        self.grown = materialize(
            existing_edges.unionByName(new_edges.withColumn("is_new", F.lit(True)))
        )

    def is_small(self) -> bool:
        """Return whether the new edges form fewer pairs than there are old edges. If not, re-mining is cheaper."""
        pair_counts = self.grown.groupBy("basket").agg(
            F.expr("double(count_if(is_new)) * count(*) AS n_pairs")
        )
        return (
            pair_counts.agg(F.zeroifnull(F.sum("n_pairs"))).first()[0]
            < self._old.n_edges()
        )

    def risen_sets(
        self,
        lookup_supports: ItemsetEnumerator,
        support: int,
        max_size: int | None = None,
    ) -> DataFrame:
        """Return ``items``, ``support`` and ``old_support`` for the frequent itemsets whose support increased."""
        items = self._frequent_items(support)
        levels = [
            items.filter("support > old_support").selectExpr(
                "array(item) AS items", "support", "old_support"
            )
        ]
        members = materialize(
            lookup_join(self.grown, items, ["item"]).selectExpr(
                "basket", "is_new", "struct(support, item) AS next"
            )
        )
        # Start each occurrence at its first new item and extend it in order, so it is generated only once.
        seeds = members.filter("is_new").selectExpr("basket", "array(next) AS stem")
        occurrences = (
            many_to_many_join(members, seeds, ["basket"])
            .filter("NOT is_new OR next > stem[0]")
            .drop("is_new")
        )
        rarest_first = F.expr("sort_array(array_append(stem, next)).item")
        for size in count(2):
            occurrences = materialize(occurrences.withColumn("rarest", rarest_first))
            level, metrics = materialize_with_metrics(
                self._supports(occurrences, lookup_supports).filter(
                    f"support >= {support}"
                ),
                n=F.count("*"),
            )
            levels.append(level.select("items", "support", "old_support"))
            if size == max_size or metrics["n"] < 2:
                return reduce(DataFrame.union, levels)
            frequent = materialize(
                lookup_join(
                    occurrences, level.select("rarest"), ["rarest"], "left_semi"
                ).drop("rarest")
            )
            occurrences = (
                many_to_many_join(
                    frequent,
                    frequent.withColumnRenamed("next", "sibling"),
                    ["basket", "stem"],
                )
                .filter("next < sibling")
                .selectExpr(
                    "basket", "array_append(stem, next) AS stem", "sibling AS next"
                )
            )

    def _frequent_items(self, support: int) -> DataFrame:
        """Return the frequent items that occur in the updated baskets."""
        deltas = self.grown.groupBy("item").agg(F.count_if("is_new").alias("gain"))
        totals = deltas.join(
            self._old.supports(self.grown).toDF("item", "before"), "item", "left"
        )
        return materialize(
            _compute_updated_support(totals, "item").filter(f"support >= {support}")
        )

    def _supports(
        self, occurrences: DataFrame, lookup_supports: ItemsetEnumerator
    ) -> DataFrame:
        """Compute updated itemset supports. For an unknown itemset, scan only the baskets of its rarest item."""
        deltas = occurrences.groupBy("rarest").agg(
            F.count("*").alias("gain"), F.sort_array("rarest").alias("items")
        )
        deltas = materialize(
            deltas.join(
                lookup_supports(deltas.select("items")).toDF("items", "listed"),
                "items",
                "left",
            )
        )
        unknown = deltas.filter("listed IS NULL").selectExpr(
            "rarest AS set_key", "rarest AS items"
        )
        candidate_edges = self._old.of_baskets(
            self._old.of_items(unknown.selectExpr("items[0] AS item"))
        )
        old_supports = count_match_support(
            match_ordered_itemsets(unknown, materialize(candidate_edges))
        ).toDF("rarest", "counted")
        totals = deltas.join(old_supports, "rarest", "left").withColumn(
            "before", F.ifnull("listed", "counted")
        )
        return _compute_updated_support(totals, "items", "rarest")


def _compute_updated_support(totals: DataFrame, *keys: str) -> DataFrame:
    return totals.selectExpr(
        *keys, "zeroifnull(before) AS old_support", "old_support + gain AS support"
    )
