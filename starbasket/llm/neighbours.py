"""Approximate nearest neighbour search by cosine similarity, for a table of queries against a table of vectors.

Every row is assigned to a leaf of a k-means tree (see ``vector_index``). Each query traverses the tree
best-bin-first and is routed to the shards that hold its leaves. The number of leaves to probe is calibrated: a
sample of queries is searched by brute force, and the search widens until it reaches the target recall.
"""

import logging
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starbasket.limits import require_at_least
from starbasket.llm.batches import as_lists, as_matrix
from starbasket.llm.kmeans_tree import rescale_rows, normalize_rows
from starbasket.llm.vector_index import (
    QUERIES_PER_TILE,
    QUERY_KEY,
    VectorIndex,
    find_best_leaves,
    build_index,
    cogroup_in_tiles,
    with_query_key,
    sample_vectors,
    filter_valid_vectors,
)
from starbasket.operators.ranking import top_n_per_group, with_running_total
from starbasket.operators.skew import lookup_join
from starbasket.sources.scratch import materialize
from starbasket.sources.tables import literal_table

log = logging.getLogger(__name__)

# Calibration starts with a search width of this many leaves and grows it by this factor.
INITIAL_SEARCH_WIDTH = 20
WIDTH_GROWTH_FACTOR = 3
# Rounding error in matrix products varies by row, so scores this close to the top-k cutoff are recomputed.
ROUNDING_MARGIN = 1e-9
MATCHES_SCHEMA = "query_id long, vec_id long, score double, leaf string"
NEIGHBOURS_SCHEMA = "query_id long, rank int, vec_id long, score double"


def nearest_neighbours_by_dimension(
    vectors: DataFrame, queries: DataFrame, k: int = 5
) -> DataFrame:
    """Run ``nearest_neighbours`` with one index per query dimension, since cosine similarity needs equal dimensions.

    Empty inputs return no rows.
    """
    result = literal_table(queries.sparkSession, [], NEIGHBOURS_SCHEMA)
    for (dim,) in sorted(
        filter_valid_vectors(queries).select(F.size("vector")).distinct().collect()
    ):
        result = result.union(
            nearest_neighbours(
                build_index(vectors.filter(F.size("embedding") == dim)), queries, k
            )
        )
    return result


def nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 5,
    recall: float = 0.97,
    calibration_queries: int = 256,
    shard_rows: int = 4_096,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` nearest rows found for each query.

    Queries need the same columns as the indexed rows and must pass the same validation. A query never matches its own
    id, and gets fewer than ``k`` rows only if no more exist. ``score`` is the exact cosine similarity in double
    precision, with ties broken by the smaller id. Queries with the same id share one result list.
    """
    require_at_least(
        1, k=k, calibration_queries=calibration_queries, shard_rows=shard_rows
    )
    if not 0 < recall <= 1:
        raise ValueError(f"recall must be above 0 and at most 1, got {recall}")
    if index.trunk is None:
        return literal_table(queries.sparkSession, [], NEIGHBOURS_SCHEMA)
    # Ties go to the smaller id, so only the first k duplicates of a vector, excluding the query itself, can match.
    candidates = materialize(
        top_n_per_group(index.rows, ["vector"], ["vec_id"], k + 1).drop("rank")
    )
    queries = materialize(
        filter_valid_vectors(queries)
        .filter(F.size("vector") == index.dimension)
        .distinct()
    )
    sample = materialize(sample_vectors(queries, calibration_queries))
    leaves = select_probe_leaves(
        index, queries, sample, exact_neighbours(candidates, sample, k), k, recall
    )
    return _search_leaves(candidates, queries, leaves, k, shard_rows).select(
        "query_id", "rank", "vec_id", "score"
    )


def _top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    return top_n_per_group(matches, ["query_id"], [F.desc("score"), "vec_id"], k)


def exact_neighbours(rows: DataFrame, sample: DataFrame, k: int) -> DataFrame:
    """Find the exact neighbours and their leaves for a bounded query sample, without shuffling the indexed rows."""
    queries = sample.toArrow()
    probes = queries.append_column(
        "places", as_lists(np.zeros((len(queries), 1), np.int64))
    )

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _top_k_in_tile(k, probes, pa.table(batch)).to_batches()

    return materialize(
        _top_k_matches(
            rows.withColumn("place", F.lit(0)).mapInArrow(
                search_batches, MATCHES_SCHEMA
            ),
            k,
        )
    )


def select_probe_leaves(
    index: VectorIndex,
    queries: DataFrame,
    sample: DataFrame,
    ground_truth: DataFrame,
    k: int,
    recall: float,
) -> DataFrame:
    """Select the leaves each query probes, using as many as the sample needs to reach the target ``recall``.

    A query probes additional leaves if those hold too few rows to return ``k`` results.
    """
    n_required = math.ceil(recall * ground_truth.count())
    width = max(INITIAL_SEARCH_WIDTH, k + 1)
    expected = ground_truth.selectExpr(
        "query_id AS vec_id", "rank AS neighbour", "leaf"
    )
    while True:
        hits = find_best_leaves(index, sample, width).join(
            F.broadcast(expected), ["vec_id", "leaf"]
        )
        ranks = sorted(
            rank
            for *_, rank in hits.groupBy("vec_id", "neighbour").min("rank").collect()
        )
        if len(ranks) >= n_required:
            break
        width *= WIDTH_GROWTH_FACTOR
    n_probes = max(ranks[:n_required], default=1)
    log.info(
        "a recall of %s takes %d leaves, from walks of %d", recall, n_probes, width
    )
    max_probes = max(n_probes, k + 1)
    # Without subtrees there is a single traversal, whose first results do not depend on the search width.
    leaves = find_best_leaves(
        index, queries, width if index.tiers else max_probes
    ).filter(F.col("rank") <= max_probes)
    if n_probes == max_probes:
        return leaves
    sized = lookup_join(
        leaves, index.rows.groupBy("leaf").agg(F.count("*").alias("size")), ["leaf"]
    )
    n_before = F.sum("size").over(
        Window.partitionBy(*QUERY_KEY).orderBy("rank")
    ) - F.col("size")
    return (
        sized.withColumn("n_before", n_before)
        .filter(f"rank <= {n_probes} OR n_before <= {k}")
        .select(leaves.columns)
    )


def _search_leaves(
    rows: DataFrame, queries: DataFrame, leaves: DataFrame, k: int, shard_rows: int
) -> DataFrame:
    """Return each query's top ``k`` matches within its probed leaves.

    Leaves are packed into shards of roughly equal size: small leaves share a shard, and large ones span several. A
    leaf's ``place`` is its row offset, the number of rows before it.
    """
    sizes = rows.groupBy(F.lit(0).alias("tree"), "leaf").agg(F.count("*").alias("size"))
    offsets = with_running_total(sizes, ["tree"], ["leaf"], "size").selectExpr(
        "leaf", "size", "running - size AS place"
    )
    offsets = materialize(offsets)
    shard = F.expr(f"(place + pmod(xxhash64(vec_id, vector), size)) DIV {shard_rows}")
    sharded = (
        lookup_join(rows, offsets, ["leaf"]).withColumn("shard", shard).drop("size")
    )

    shards = F.expr(
        f"explode(sequence(place DIV {shard_rows}, (place + size - 1) DIV {shard_rows}))"
    )
    query_shards = (
        lookup_join(leaves, offsets, ["leaf"])
        .withColumn("shard", shards)
        .groupBy(*QUERY_KEY, "shard")
    )
    probes = materialize(
        query_shards.agg(F.collect_list("place").alias("places")).join(
            with_query_key(queries), QUERY_KEY
        )
    )
    return _top_k_matches(
        cogroup_in_tiles(
            probes,
            sharded,
            "shard",
            QUERIES_PER_TILE,
            partial(_top_k_in_tile, k),
            MATCHES_SCHEMA,
        ),
        k,
    )


def _top_k_in_tile(k: int, visits: pa.Table, rows: pa.Table) -> pa.Table:
    """Return the top ``k`` rows of one shard for each query, restricted to the leaves it probes."""
    rows = rows.sort_by("place")
    query_idx, row_idx, scores = (
        _find_candidate_pairs(k, visits, rows)
        if len(visits) and len(rows)
        else np.zeros((3, 0), int)
    )
    order = np.lexsort((rows["vec_id"].to_numpy()[row_idx], -scores, query_idx))
    top_k = order[np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k]
    return pa.table(
        {
            "query_id": visits["vec_id"].take(query_idx[top_k]),
            "vec_id": rows["vec_id"].take(row_idx[top_k]),
            "score": scores[top_k].astype(np.float64),
            "leaf": rows["leaf"].take(row_idx[top_k]),
        }
    )


def _find_candidate_pairs(
    k: int, visits: pa.Table, rows: pa.Table
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query index, row index and exact cosine similarity of each top-k candidate, ordered by query."""
    queries = rescale_rows(as_matrix(visits["vector"]))
    vectors = rescale_rows(as_matrix(rows["vector"]))
    unit_queries = normalize_rows(queries)
    unit_vectors = normalize_rows(vectors)
    probe_query_idx = np.asarray(pc.list_parent_indices(visits["places"]))
    probe_offsets = np.asarray(pc.list_flatten(visits["places"]))
    scores = np.full((len(queries), len(vectors)), -np.inf)
    for offset, start, size in zip(
        *np.unique(rows["place"], return_index=True, return_counts=True), strict=True
    ):
        leaf_queries = probe_query_idx[probe_offsets == offset]
        scores[leaf_queries, start : start + size] = (
            unit_queries[leaf_queries] @ unit_vectors[start : start + size].T
        )
    scores[visits["vec_id"].to_numpy()[:, None] == rows["vec_id"].to_numpy()] = -np.inf

    kth = max(0, len(vectors) - k)
    cutoff = np.maximum(np.partition(scores, kth)[:, kth], -1) - ROUNDING_MARGIN
    query_idx, row_idx = np.nonzero(scores >= cutoff[:, None])
    query_norms = np.linalg.norm(queries, axis=1)
    norms = np.linalg.norm(vectors, axis=1)
    rows_by_query = np.split(
        row_idx, np.searchsorted(query_idx, np.arange(1, len(queries)))
    )
    dot_products = [
        (vectors[idx] * vector).sum(axis=1)
        for vector, idx in zip(queries, rows_by_query, strict=True)
    ]
    return (
        query_idx,
        row_idx,
        np.concatenate(dot_products) / (query_norms[query_idx] * norms[row_idx]),
    )
