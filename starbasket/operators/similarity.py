"""Exact Jaccard similarity search without an all-pairs comparison."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starbasket.functions.sets import set_digest
from starbasket.limits import MAX_BASKET_ITEMS
from starbasket.operators.baskets import basket_sizes, filter_baskets_by_size
from starbasket.operators.pairs import frequent_pairs, symmetrize_pairs
from starbasket.operators.ranking import top_n_per_group, top_n_rows, with_running_total
from starbasket.operators.skew import (
    lookup_join,
    many_to_many_join,
    tiled_join,
    with_group_size,
)
from starbasket.sources.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_if_needed,
)

# Maximum width of the bitmask that encodes an item's long baskets. With more baskets than this, bits are shared.
MASK_BITS = 512

# Number of rare items two baskets must share before their full overlap is computed.
N_RARE_SHARED = 3


def find_nearest_items(edges: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` nearest ``other`` items for each ``item``, by Jaccard similarity of their baskets.

    Rows include ``rank``, ``n_shared`` and ``similarity``; ties go to the smaller ``other``. One shared
    basket is enough to make two items neighbours, so the pairs of a long basket cannot be pruned by
    support. To avoid shuffling them, an initial top ``n`` is built for each item from its short baskets
    and a few items of each long one. The remaining pairs are scored with bitmasks within their tile,
    and are shuffled only if they outrank the item's last initial neighbour.
    """
    neighbourhood = Neighbourhood(edges, n)
    initial_top_n = neighbourhood.first_lists()
    if not neighbourhood.n_long:
        return initial_top_n
    initial_top_n = materialize(initial_top_n)
    candidates = neighbourhood.scored(
        neighbourhood.challengers(initial_top_n).distinct()
    )
    by_pair = initial_top_n.drop("rank").union(candidates).groupBy("item", "other")
    return neighbourhood.best(
        by_pair.agg(
            F.max("n_shared").alias("n_shared"), F.max("similarity").alias("similarity")
        )
    )


class Neighbourhood:
    """Edges split into short and long baskets, with each item's basket count ``n`` and long-basket bitmask."""

    def __init__(self, edges: DataFrame, n: int):
        self.n, self._edges = n, materialize(edges)
        self._width = MAX_BASKET_ITEMS.of(edges.sparkSession)
        long_baskets, metrics = materialize_with_metrics(
            basket_sizes(self._edges).filter(f"n_items > {self._width}"), n=F.count("*")
        )
        self.n_long = metrics["n"]
        self._masks_are_exact = self.n_long <= MASK_BITS
        if self._masks_are_exact:
            long_baskets = top_n_rows(long_baskets, ["basket"], MASK_BITS).selectExpr(
                "basket", "n_items", "rank - 1 AS bit"
            )
        else:
            long_baskets = long_baskets.selectExpr(
                "*", f"int(pmod(xxhash64(basket), {MASK_BITS})) AS bit"
            )
        edges_with_bit = materialize_if_needed(
            lookup_join(self._edges, long_baskets, ["basket"], "left")
        )
        self._short = edges_with_bit.filter("bit IS NULL")
        self._long = edges_with_bit.filter("bit IS NOT NULL")
        self._words = [
            f"mask_{word}" for word in range(-(-min(self.n_long, MASK_BITS) // 64))
        ]
        masks = [
            F.expr(
                f"bit_or(if(bit DIV 64 = {word}, shiftleft(1L, bit % 64), 0)) AS {name}"
            )
            for word, name in enumerate(self._words)
        ]
        self._items = materialize(
            edges_with_bit.groupBy("item").agg(
                F.count("*").alias("n"),
                F.count("bit").alias("n_long"),
                set_digest(F.expr("if(bit IS NULL, NULL, basket)")).alias(
                    "long_baskets"
                ),
                *masks,
            )
        )

    def best(self, scored_pairs: DataFrame) -> DataFrame:
        return top_n_per_group(
            scored_pairs, ["item"], [F.desc("similarity"), "other"], self.n
        )

    def first_lists(self) -> DataFrame:
        pairs = symmetrize_pairs(
            frequent_pairs(self._short.select("basket", "item"), 1)
        )
        if self.n_long:
            members = self._members(self._items)
            rarest = top_n_per_group(members, ["basket"], ["n", "item"], self.n + 1)
            sampled = top_n_per_group(
                members, ["basket"], [F.xxhash64("basket", "item")], self.n + 1
            )
            seed_pairs = self._meet(members, rarest.union(sampled)).selectExpr(
                "item", "other", "0L"
            )
            pairs = (
                pairs.union(seed_pairs)
                .groupBy("item", "other")
                .agg(F.sum("support").alias("support"))
            )
        return self.best(self.scored(pairs))

    def challengers(self, initial_top_n: DataFrame) -> DataFrame:
        """Return candidate pairs that may enter the top ``n`` through long baskets alone, once per shared basket.

        Items with identical long baskets overlap equally with any other item, so only the rarest few can qualify.
        """
        cutoffs = initial_top_n.filter(f"rank = {self.n}").selectExpr(
            "item", "similarity AS floor", "other AS last"
        )
        candidates = top_n_per_group(
            self._items.filter("n_long > 0"),
            ["long_baskets"],
            ["n", "item"],
            self.n + 1,
        )
        pairs = self._meet(
            self._members(self._items.join(cutoffs, "item", "left")),
            self._members(candidates),
        )
        score_sql = f"{self._long_overlap()} / (n + other_n - {self._long_overlap()})"
        beats_cutoff = f"floor IS NULL OR {score_sql} >= floor AND (other < last OR {score_sql} > floor)"
        return pairs.filter(beats_cutoff).selectExpr("item", "other", "0L AS support")

    def scored(self, pairs: DataFrame) -> DataFrame:
        """Compute ``n_shared`` and ``similarity`` for pairs whose ``support`` counts their shared short baskets."""
        overlap_sql = self._long_overlap()
        if not self._masks_are_exact:
            pairs = materialize(pairs)
            overlap_sql = "coalesce(count, 0)"
            long_edges = self._long.select("basket", "item")
            pair_baskets = many_to_many_join(
                pairs.select("item", "other"), long_edges, ["item"]
            )
            overlaps = (
                pair_baskets.join(
                    long_edges.toDF("basket", "other"), ["basket", "other"]
                )
                .groupBy("item", "other")
                .count()
            )
            pairs = pairs.join(overlaps, ["item", "other"], "left")
        items = self._items.drop("long_baskets")
        other_edges = self._edges.selectExpr("item AS other")
        pairs = lookup_join(
            pairs, self._as_other(items), ["other"], skewed_like=other_edges
        )
        return lookup_join(pairs, items, ["item"], skewed_like=self._edges).selectExpr(
            "item",
            "other",
            f"support + {overlap_sql} AS n_shared",
            "n_shared / (n + other_n - n_shared) AS similarity",
        )

    def _long_overlap(self) -> str:
        """Return SQL for the number of long baskets a pair shares, or an upper bound if baskets share bits."""
        if self._masks_are_exact:
            return "({})".format(
                " + ".join(f"bit_count({word} & other_{word})" for word in self._words)
                or 0
            )
        minus_item_only = "".join(
            f" - bit_count({word} & ~other_{word})" for word in self._words
        )
        minus_other_only = "".join(
            f" - bit_count(other_{word} & ~{word})" for word in self._words
        )
        return f"least(n_long{minus_item_only}, other_n_long{minus_other_only})"

    def _members(self, items: DataFrame) -> DataFrame:
        return lookup_join(self._long.drop("bit"), items.drop("long_baskets"), ["item"])

    def _as_other(self, items: DataFrame, *keep: str) -> DataFrame:
        aliased_stats = (
            f"{name} AS other_{name}" for name in ("n", "n_long", *self._words)
        )
        return items.selectExpr(*keep, "item AS other", *aliased_stats)

    def _meet(self, members: DataFrame, others: DataFrame) -> DataFrame:
        join_keys = ["basket", "n_items"]
        n_tiles = F.expr(f"ceil(n_items / {self._width})")
        return tiled_join(
            members, self._as_other(others, *join_keys), join_keys, n_tiles
        ).filter("item != other")


def find_similar_baskets(edges: DataFrame, k: int, min_similarity: float) -> DataFrame:
    """Return all pairs of baskets with more than ``k`` items and a Jaccard similarity of at least ``min_similarity``.

    Rows have ``basket``, ``other``, ``n_shared`` and ``similarity``. Two baskets that share most of their
    items must also share some of their rarest ones (the prefix filter of Bayardo, Ma and Srikant), so
    baskets are joined only on rare items and hot items generate no candidate pairs.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError(
            f"min_similarity must be above 0 and at most 1, got {min_similarity}"
        )
    numerator, denominator = (
        Fraction(min_similarity).limit_denominator(10**6).as_integer_ratio()
    )

    def min_overlap_sql(size: str, other_size: str) -> str:
        return (
            f"ceil({numerator} * ({size} + {other_size}) / {numerator + denominator})"
        )

    def in_prefix_sql(position: str, size: str, other_size: str) -> str:
        return f"{position} <= {size} - {min_overlap_sql(size, other_size)} + {N_RARE_SHARED}"

    edges = materialize(filter_baskets_by_size(edges, k))
    ranked = with_running_total(
        with_group_size(edges, ["item"], "support"), ["basket"], ["support", "item"]
    )
    min_other_size = f"greatest({k + 1}, ceil({numerator} * n_items / {denominator}))"
    prefix_edges = materialize(
        ranked.filter(
            f"support > 1 AND {in_prefix_sql('running', 'n_items', min_other_size)}"
        ).drop("total")
    )
    # The shorter basket of a pair is matched with one at least as long, so it needs an even shorter prefix.
    other_prefix_edges = prefix_edges.filter(
        in_prefix_sql("running", "n_items", "n_items")
    ).selectExpr(
        "item",
        "support",
        "basket AS other",
        "n_items AS other_n",
        "running AS other_running",
    )
    n_tiles = F.expr(f"ceil(support / {MAX_BASKET_ITEMS.of(edges.sparkSession)})")
    pair_cols = ["basket", "other", "n_items", "other_n"]
    candidates = (
        tiled_join(prefix_edges, other_prefix_edges, ["item", "support"], n_tiles)
        .filter("other_n < n_items OR (other_n = n_items AND other < basket)")
        .filter(in_prefix_sql("running", "n_items", "other_n"))
        .filter(in_prefix_sql("other_running", "other_n", "n_items"))
        .groupBy(*pair_cols)
        .count()
        .filter(
            f"count >= least({N_RARE_SHARED}, {min_overlap_sql('n_items', 'other_n')})"
        )
    )
    return (
        lookup_join(
            edges.selectExpr("basket AS other", "item"),
            candidates.select(*pair_cols),
            ["other"],
        )
        .join(edges, ["basket", "item"], "left_semi")
        .groupBy(*pair_cols)
        .agg(F.count("*").alias("n_shared"))
        .filter(f"n_shared >= {min_overlap_sql('n_items', 'other_n')}")
        .selectExpr(
            "basket",
            "other",
            "n_shared",
            "n_shared / (n_items + other_n - n_shared) AS similarity",
        )
    )
