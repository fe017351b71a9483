"""Candidate itemset generation using Apriori and the SON algorithm."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starbasket.limits import require_at_least
from starbasket.operators.baskets import item_supports, prune_edges
from starbasket.operators.itemsets import Subproblems
from starbasket.operators.pairs import frequent_pairs
from starbasket.operators.projection import Projection
from starbasket.operators.skew import lookup_join
from starbasket.operators.threshold import Threshold
from starbasket.operators.verification import (
    TOTAL_ITEMS_SQL,
    count_anchored_support,
    count_itemset_support,
)
from starbasket.sources.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_if_needed,
)

# Below roughly this per-chunk support, random co-occurrences produce many false-positive candidates.
MIN_CHUNK_SUPPORT = 8
MAX_DEFAULT_CHUNKS = 4


def generate_next_candidates(itemsets: DataFrame) -> DataFrame:
    """Generate Apriori candidates: the (k+1)-itemsets whose k-item subsets are all in ``itemsets``.

    ``itemsets`` has ``items`` and ``support`` columns. Itemsets may differ in size, but must have at least two
    items and share one item ordering. Ordering by ascending support means few itemsets start with a hot item,
    which avoids a join explosion on that item. The result preserves the ordering and includes
    ``support_bound``, the minimum support among the subsets.
    """
    left = itemsets.selectExpr(
        "slice(items, 2, size(items)) AS overlap", "items", "support"
    )
    right = itemsets.selectExpr(
        "slice(items, 1, size(items) - 1) AS overlap",
        "element_at(items, -1) AS last",
        "support AS bound",
    )
    joined = lookup_join(left, right, ["overlap"]).selectExpr(
        "overlap",
        "array_append(items, last) AS items",
        "least(support, bound) AS bound",
    )
    # The join already covers the subsets that omit the first or last item, so only the others need a lookup.
    inner_subsets = joined.selectExpr("*", "explode(overlap) AS gap").selectExpr(
        "items", "bound", "array_remove(items, gap) AS subset"
    )
    return (
        lookup_join(
            inner_subsets, itemsets.selectExpr("items AS subset", "support"), ["subset"]
        )
        .groupBy("items")
        .agg(
            F.count("*").alias("n_found"),
            F.min(F.least("bound", "support")).alias("support_bound"),
        )
        .filter("n_found = size(items) - 2")
        .drop("n_found")
    )


def revalidate_itemsets(
    itemsets: DataFrame, edges: DataFrame, support: int
) -> DataFrame:
    """Recount itemsets against materialized edges and find the minimal frequent itemsets missing from them.

    ``itemsets`` must have distinct, sorted ``items`` and be downward closed. If any frequent itemset is missing,
    at least one lies on the *negative border* (Toivonen, 1996), meaning all its proper subsets are present. Counting
    that border is therefore enough, and no mining is needed. Returns ``items``, ``is_listed`` and ``support``.
    """
    # Any item, or any pair of known items, may be on the border. Count these without generating candidates.
    pruned_edges = prune_edges(
        edges, itemsets.filter("size(items) = 1").selectExpr("items[0] AS item")
    )
    pairs = frequent_pairs(pruned_edges, support).selectExpr(
        "sort_array(array(anchor, item)) AS items", "support"
    )
    short_itemsets = pairs.union(
        item_supports(edges, support).selectExpr("array(item)", "support")
    )

    members = itemsets.filter("size(items) > 1").withColumn("item", F.explode("items"))
    rarest_first = F.expr(
        "sort_array(collect_list(struct(support, item))).item AS ordered"
    )
    ordered = (
        lookup_join(members, item_supports(members), ["item"])
        .groupBy("items")
        .agg(rarest_first)
    )
    candidates = generate_next_candidates(
        materialize(ordered.selectExpr("ordered AS items", "0 AS support"))
    )
    flagged = itemsets.selectExpr("items", "true AS is_listed").union(
        candidates.selectExpr("sort_array(items)", "false")
    )
    counted = count_itemset_support(
        materialize(
            flagged.groupBy("items").agg(F.expr("any(is_listed) AS is_listed"))
        ),
        edges,
    )
    missing = short_itemsets.join(itemsets, "items", "left_anti").withColumn(
        "is_listed", F.lit(False)
    )
    return counted.filter(f"is_listed OR support >= {support}").unionByName(missing)


def default_chunk_count(support: int) -> int:
    """Return the default chunk count: usually two, or more if per-chunk support allows. Does not affect parallelism."""
    return max(
        1, min(support // 2, max(2, support // MIN_CHUNK_SUPPORT), MAX_DEFAULT_CHUNKS)
    )


def validate_chunk_count(support: int, n_chunks: int | None) -> None:
    require_at_least(1, support=support, n_chunks=1 if n_chunks is None else n_chunks)
    if n_chunks is not None and n_chunks > max(1, support - 1):
        raise ValueError(
            f"n_chunks must be below the support, got {n_chunks} for {support}: "
            "with a local support of 1, every subset of every basket is a candidate"
        )


class ChunkedEdges(NamedTuple):
    """Edges with their chunk ID in ``part``, plus the basket count and local support threshold of each chunk."""

    edges: DataFrame
    sizes: list[int]
    threshold: Threshold


def split_into_chunks(
    edges: DataFrame, support: int, n_chunks: int, chunk_key: Column
) -> ChunkedEdges:
    """Assign each basket to chunk ``chunk_key`` modulo ``n_chunks``. Duplicate edges are allowed."""
    edges = materialize_if_needed(edges).withColumn(
        "part", F.pmod(chunk_key, F.lit(n_chunks)).cast("int")
    )
    basket_counts = dict(
        edges.groupBy("part").agg(F.count_distinct("basket")).collect()
    )
    sizes = [basket_counts.get(chunk, 0) for chunk in range(n_chunks)]
    # Round local thresholds up. An empty chunk yields no candidates, so its threshold is arbitrary.
    local_thresholds = [
        -(-support * size // sum(sizes)) if size else support for size in sizes
    ]
    return ChunkedEdges(edges, sizes, Threshold.in_any_part(*local_thresholds))


class SONMiner:
    """The two-pass SON algorithm (Savasere, Omiecinski and Navathe, 1995). Duplicate edges are allowed.

    Edges are chunked by a hash of ``basket`` unless ``chunk_key`` is given. The constructor packs the baskets
    for reuse by both passes. ``sizes`` holds the number of baskets in each chunk.
    """

    def __init__(
        self,
        edges: DataFrame,
        support: int,
        n_chunks: int | None = None,
        chunk_key: Column | None = None,
    ):
        validate_chunk_count(support, n_chunks)
        chunk_key = F.xxhash64("basket") if chunk_key is None else chunk_key
        chunks = split_into_chunks(
            edges, support, n_chunks or default_chunk_count(support), chunk_key
        )
        # On small inputs, the default split can be so skewed that a chunk gets a local support threshold of 1.
        while (
            n_chunks is None and chunks.threshold.support == 1 and len(chunks.sizes) > 1
        ):
            chunks = split_into_chunks(
                chunks.edges, support, len(chunks.sizes) - 1, chunk_key
            )
        self.sizes = chunks.sizes
        self._projection = Projection(
            chunks.edges.select("part", "basket", "item"), chunks.threshold
        )
        self._tails, self._n_cells = self._projection.tails()

    def candidates(self) -> DataFrame:
        """Pass 1: mine each chunk independently for itemsets that meet its local support threshold.

        Every globally frequent itemset is locally frequent in at least one chunk. Returns the sorted ``items``,
        their ``anchor``, and the ``chunks`` in which they are frequent.
        """
        threshold = self._projection.threshold
        singletons = self._projection.items.selectExpr(
            "array(item) AS items", "posexplode(supports) AS (chunk, local)"
        )
        singletons = singletons.filter(
            F.col("local") >= F.lit(list(threshold.per_part))[F.col("chunk")]
        )
        patterns = Subproblems(
            self._tails.withColumn("chunk", F.col("part")), self._n_cells, ["chunk"]
        ).patterns(threshold)
        return (
            singletons.select("chunk", "items")
            .union(patterns.select("chunk", "items"))
            .groupBy(F.sort_array("items").alias("items"), F.expr("items[0] AS anchor"))
            .agg(F.sort_array(F.collect_list("chunk")).alias("chunks"))
        )

    def verified(self, candidates: DataFrame, n_cells: int) -> DataFrame:
        """Pass 2: add the global ``support`` to materialized candidates. ``n_cells`` is their total item count."""
        return count_anchored_support(
            candidates, n_cells, self._projection, self._tails, self._n_cells
        )


def mine_chunk_candidates(
    edges: DataFrame,
    support: int,
    n_chunks: int | None = None,
    chunk_key: Column | None = None,
) -> DataFrame:
    """Run both SON passes. Return each candidate's ``items``, ``n_chunks`` where it is frequent, and ``support``."""
    miner = SONMiner(edges, support, n_chunks, chunk_key)
    candidates, metrics = materialize_with_metrics(
        miner.candidates(), n_cells=F.expr(TOTAL_ITEMS_SQL)
    )
    return miner.verified(candidates, **metrics).select(
        "items", F.size("chunks").alias("n_chunks"), "support"
    )
