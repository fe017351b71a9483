"""A distributed k-means tree index that scales with a table of vectors while each machine holds a bounded part of it.

The top-level tree (the *trunk*) is fitted on a sample and shipped to every task. Each oversized leaf is split by a
*subtree*, which a single task fits on a sample of that leaf. Splitting repeats in *tiers*, each a materialized table
of subtrees, and rows and queries are shuffled to the subtrees they need. A leaf is identified by its path: its index
in the trunk, followed by its index in each subtree.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starbasket.limits import require_at_least
from starbasket.llm.batches import as_matrix
from starbasket.llm.kmeans_tree import KMeansTree, normalize_rows
from starbasket.llm.rows import hash_fraction
from starbasket.operators.ranking import top_n_per_group
from starbasket.operators.skew import lookup_join
from starbasket.sources.scratch import materialize, materialize_with_metrics

# Approximate number of queries, or rows to assign, that a task processes against one subtree or shard at a time.
QUERIES_PER_TILE = 512
ROWS_PER_TILE = 16_384
QUERIES_PER_BATCH = 64
# Approximate maximum fill factor of the leaves created by a split, so that few need another tier.
FILL_AFTER_SPLIT = 0.25
# Composite key that distinguishes queries even when they share an id.
QUERY_KEY = ["vec_id", "vector_hash"]
_CHILD_LEAF_EXPR = "leaf || lpad(hex(bin), 8, '0') AS leaf"
_BINS_SCHEMA = (
    "vec_id long, vector_hash long, leaf string, bin long, rank long, cosine double"
)


@dataclass(frozen=True)
class VectorIndex:
    """An index over ``rows``, a materialized table of ``vec_id``, ``vector`` and ``leaf``.

    Each of the ``tiers`` maps an oversized ``leaf`` to the ``subtree`` that splits it. An empty index has no trunk.
    """

    rows: DataFrame
    dimension: int
    trunk: KMeansTree | None
    tiers: tuple[DataFrame, ...] = ()


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    rows = vectors.select(
        F.col("vec_id").cast("long"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    return rows.filter(
        "vec_id IS NOT NULL AND forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x != 0)"
    )


def sample_vectors(rows: DataFrame, size: int) -> DataFrame:
    """Return a deterministic sample of at most ``size`` distinct vectors, with one id each."""
    n_distinct = rows.agg(F.approx_count_distinct(F.xxhash64("vector"))).first()[0]
    sampled = rows.filter(
        hash_fraction("vector", F.lit(size)) * n_distinct < 1.2 * size + 50
    )
    deduplicated = sampled.groupBy("vector").agg(F.min("vec_id").alias("vec_id"))
    return deduplicated.orderBy(hash_fraction("vector", F.lit(size))).limit(size)


def cogroup_in_tiles(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    tile_size: int,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each key's rows, in tiles of about ``tile_size``, cogrouped with that key's ``lookup`` rows.

    ``lookup`` must have a bounded number of rows per key. Keys missing from either side are dropped. Tiles are
    assigned by hash, so a tile may receive none of ``rows``.
    """
    counts = rows.groupBy(key).agg(F.ceil(F.count("*") / tile_size).alias("n_tiles"))
    tile_counts = materialize(counts.join(lookup.select(key).distinct(), key))
    salted = lookup_join(rows, tile_counts, [key]).withColumn(
        "tile", F.expr("pmod(xxhash64(vec_id, vector), n_tiles)")
    )
    replicated = lookup_join(lookup, tile_counts, [key]).withColumn(
        "tile", F.expr("explode(sequence(0, n_tiles - 1))")
    )
    # Re-alias the columns to avoid ambiguous references when both sides derive from the same table.
    left, right = (
        side.drop("n_tiles").toDF(*side.drop("n_tiles").columns)
        for side in (salted, replicated)
    )
    return (
        left.groupBy(key, "tile")
        .cogroup(right.groupBy(key, "tile"))
        .applyInArrow(lambda a, b: func(a, b), schema)
    )


def build_index(
    vectors: DataFrame,
    branching: int = 16,
    leaf_size: int = 16,
    max_sample: int = 20_000,
    max_leaf_rows: int = 512,
) -> VectorIndex:
    """Build an index from rows of ``vec_id`` and ``embedding``.

    The trunk and each subtree are fitted on at most ``max_sample`` vectors, down to ``leaf_size`` sampled vectors
    per leaf. Leaves are split until none has more than ``max_leaf_rows`` distinct vectors, unless those vectors all
    have the same direction.

    A row is dropped if its id is null, or if its vector is null, zero, or contains a null or non-finite component.
    Rows are deduplicated, and other columns are ignored. Vectors of mixed dimensions raise ``ValueError``; use
    ``nearest_neighbours_by_dimension`` for those.
    """
    require_at_least(
        1, leaf_size=leaf_size, max_sample=max_sample, max_leaf_rows=max_leaf_rows
    )
    require_at_least(2, branching=branching)
    rows = filter_valid_vectors(vectors).withColumn("leaf", F.lit(""))
    min_dimension, dimension = rows.selectExpr(
        "min(size(vector))", "max(size(vector))"
    ).first()
    if dimension is None:
        return VectorIndex(rows, 0, None)
    if min_dimension != dimension:
        raise ValueError(
            f"an index needs vectors of one length, got lengths from {min_dimension} to {dimension}"
        )
    fit_tree = partial(KMeansTree, branching=branching, leaf_size=leaf_size)
    trunk = fit_tree(as_matrix(sample_vectors(rows, max_sample).toArrow()["vector"]))

    @F.arrow_udf("int")
    def assign_bin(vectors: pa.Array) -> pa.Array:
        return pa.array(trunk.leaves_of(as_matrix(vectors)))

    rows = materialize(
        rows.withColumn("bin", assign_bin("vector"))
        .selectExpr("vec_id", "vector", _CHILD_LEAF_EXPR)
        .distinct()
    )
    tiers, prev_n_leaves = [], 0
    while True:
        sizes = rows.groupBy("leaf").agg(
            F.count_distinct(F.xxhash64("vector")).alias("size")
        )
        sizes, metrics = materialize_with_metrics(
            sizes, n_leaves=F.count("*"), largest=F.max("size")
        )
        if metrics["largest"] <= max_leaf_rows or metrics["n_leaves"] == prev_n_leaves:
            break
        sample_fraction = F.least(
            max_sample / F.col("size"),
            F.lit(leaf_size / (FILL_AFTER_SPLIT * max_leaf_rows)),
        )
        oversized = sizes.filter(F.col("size") > max_leaf_rows).select(
            "leaf", sample_fraction.alias("share")
        )
        subtrees = _fit_subtrees(rows, oversized, max_sample, fit_tree)
        if subtrees.isEmpty():
            break
        rows = _reassign_leaves(rows, subtrees)
        prev_n_leaves = metrics["n_leaves"]
        tiers.append(subtrees)
    return VectorIndex(rows, dimension, trunk, tuple(tiers))


def _fit_subtrees(
    rows: DataFrame,
    oversized: DataFrame,
    max_sample: int,
    fit_tree: Callable[..., KMeansTree],
) -> DataFrame:
    """Fit a subtree for each oversized leaf that can be split, using its ``share`` as the sampling fraction."""

    def fit_subtree(sample: pa.Table) -> pa.Table:
        tree = fit_tree(as_matrix(sample["vector"]))
        return pa.table(
            {"leaf": sample["leaf"][:1], "subtree": [tree.to_bytes()]}
        ).filter([tree.n_leaves > 1])

    sample_hash = hash_fraction("vector", "leaf")
    candidates = (
        lookup_join(rows, oversized, ["leaf"])
        .filter(sample_hash < F.col("share"))
        .select("leaf", "vector")
        .distinct()
    )
    samples = top_n_per_group(candidates, ["leaf"], [sample_hash], max_sample)
    return materialize(
        samples.groupBy("leaf").applyInArrow(fit_subtree, "leaf string, subtree binary")
    )


def _deserialize_subtree(subtree: pa.Table) -> KMeansTree:
    return KMeansTree.from_bytes(subtree["subtree"][0].as_py())


def _reassign_leaves(rows: DataFrame, subtrees: DataFrame) -> DataFrame:
    """Reassign the rows of split leaves to their child leaves, keeping all other rows unchanged."""

    def assign_bins(tile: pa.Table, subtree: pa.Table) -> pa.Table:
        bins = (
            _deserialize_subtree(subtree).leaves_of(as_matrix(tile["vector"]))
            if len(tile)
            else []
        )
        return tile.select(["vec_id", "vector", "leaf"]).append_column(
            "bin", pa.array(bins, pa.int32())
        )

    schema = "vec_id long, vector array<double>, leaf string, bin int"
    reassigned = cogroup_in_tiles(
        rows, subtrees, "leaf", ROWS_PER_TILE, assign_bins, schema
    ).selectExpr("vec_id", "vector", _CHILD_LEAF_EXPR)
    return materialize(
        reassigned.unionByName(
            lookup_join(rows, subtrees.select("leaf"), ["leaf"], "left_anti")
        )
    )


def with_query_key(queries: DataFrame) -> DataFrame:
    """Add the ``vector_hash`` column required by ``QUERY_KEY``."""
    return queries.withColumn("vector_hash", F.xxhash64("vector"))


def find_best_leaves(
    index: VectorIndex, queries: DataFrame, beam_width: int
) -> DataFrame:
    """Return ``QUERY_KEY``, ``leaf`` and ``rank`` for the top ``beam_width`` candidate leaves of each query.

    Each query runs a best-bin-first search of the trunk, then of the subtree of every split leaf it reaches. After
    each tier, candidates are ranked by cosine similarity to their centroids and pruned to the top ``beam_width``.
    """
    trunk = index.trunk

    def search_trunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), QUERIES_PER_BATCH):
                yield from _search_tree(
                    trunk, beam_width, pa.table(batch.slice(offset, QUERIES_PER_BATCH))
                ).to_batches()

    def search_subtree(query_tile: pa.Table, subtree: pa.Table) -> pa.Table:
        return _search_tree(_deserialize_subtree(subtree), beam_width, query_tile)

    columns = [*QUERY_KEY, _CHILD_LEAF_EXPR, "rank", "cosine"]
    repartitioned = with_query_key(queries).repartition(
        queries.sparkSession.sparkContext.defaultParallelism
    )
    leaves = (
        repartitioned.withColumn("leaf", F.lit(""))
        .mapInArrow(search_trunk, _BINS_SCHEMA)
        .selectExpr(*columns)
    )
    for subtrees in index.tiers:
        leaves = materialize(leaves)
        split_leaves = subtrees.select("leaf")
        tier_queries = lookup_join(leaves, split_leaves, ["leaf"], "left_semi").join(
            with_query_key(queries), QUERY_KEY
        )
        child_bins = cogroup_in_tiles(
            materialize(tier_queries),
            subtrees,
            "leaf",
            QUERIES_PER_TILE,
            search_subtree,
            _BINS_SCHEMA,
        )
        candidates = child_bins.selectExpr(*columns).unionByName(
            lookup_join(leaves, split_leaves, ["leaf"], "left_anti")
        )
        leaves = top_n_per_group(
            candidates, QUERY_KEY, [F.desc("cosine"), "leaf"], beam_width
        )
    return materialize(leaves.drop("cosine"))


def _search_tree(tree: KMeansTree, beam_width: int, queries: pa.Table) -> pa.Table:
    """Return the first ``beam_width`` bins of a best-bin-first search for each query."""
    points = normalize_rows(as_matrix(queries["vector"])) if len(queries) else []
    bins_per_query = [
        list(islice(tree.best_bins(point), beam_width)) for point in points
    ]
    keys = queries.select([*QUERY_KEY, "leaf"])
    keys = keys.take(
        pa.array(
            [row_index for row_index, bins in enumerate(bins_per_query) for _ in bins],
            pa.int64(),
        )
    )
    bin_columns = {
        "bin": pa.array(
            [bin_id for bins in bins_per_query for bin_id, _ in bins], pa.int64()
        ),
        "rank": pa.array(
            [rank + 1 for bins in bins_per_query for rank in range(len(bins))],
            pa.int64(),
        ),
        "cosine": pa.array(
            [cosine for bins in bins_per_query for _, cosine in bins], pa.float64()
        ),
    }
    return pa.table(
        dict(zip(keys.column_names, keys.columns, strict=True)) | bin_columns
    )
