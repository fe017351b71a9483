"""Test nearest neighbour search against a brute-force reference."""

import math

import numpy as np
import pytest

from starbasket.llm import jobs
from starbasket.llm.kmeans_tree import KMeansTree, normalize_rows
from starbasket.llm.neighbours import (
    select_probe_leaves,
    exact_neighbours,
    nearest_neighbours,
)
from starbasket.llm.vector_index import build_index, filter_valid_vectors
from tests.brute_force import create_materialized_df
from tests.compare import rows_of
from tests.llm.corpus import read_records, write_corpus


def make_clustered_vectors(n_rows: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    return rng.normal(size=(25, 12))[np.arange(n_rows) % 25] + 0.15 * rng.normal(
        size=(n_rows, 12)
    )


def brute_force_neighbours(
    vectors: dict[int, list[float]], query_ids: list[int]
) -> dict[tuple, float]:
    def cosine_similarity(a: list[float], b: list[float]) -> float:
        return math.fsum(x * y for x, y in zip(a, b, strict=True)) / (
            math.hypot(*a) * math.hypot(*b)
        )

    top_k = {}
    for query_id in query_ids:
        ranked = sorted(
            (-cosine_similarity(vectors[query_id], vector), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        )
        top_k |= {
            (query_id, rank, vec_id): -score
            for rank, (score, vec_id) in enumerate(ranked[:5], 1)
        }
    return top_k


def test_sample_data_meets_recall_target_with_exact_scores(spark, sample_dir):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_records(sample_dir, "embeddings")
    }
    ground_truth = brute_force_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 50 == 0]
    )
    expected = {
        (query_id, vec_id): score
        for (query_id, _, vec_id), score in ground_truth.items()
    }
    actual = {
        (row.query_id, row.vec_id): row.score
        for row in jobs.embedding_neighbours(spark, sample_dir).collect()
    }
    assert len(actual) == len(expected) and len(
        actual.keys() & expected.keys()
    ) >= 0.9 * len(expected)
    assert all(
        math.isclose(actual[pair], expected[pair], abs_tol=1e-14)
        for pair in actual.keys() & expected.keys()
    )


def test_sharded_search_is_exact_at_full_recall_and_breaks_ties_by_smallest_id(
    strained,
):
    vectors = dict(enumerate(make_clustered_vectors(600).tolist()))
    vectors |= {vec_id: vectors[0] for vec_id in range(0, 600, 3)}
    df = create_materialized_df(
        strained, list(vectors.items()), "vec_id long, embedding array<double>"
    )
    index = build_index(df, branching=4, leaf_size=8, max_sample=200)
    result_df = nearest_neighbours(
        index, df.filter("vec_id % 20 = 0"), recall=1, shard_rows=10
    )
    assert index.rows.count() == 600
    assert {row[:3]: row.score for row in result_df.collect()} == pytest.approx(
        brute_force_neighbours(vectors, range(0, 600, 20))
    )


def make_small_clusters(spark, n_rows: int):
    """Return clustered unit vectors as both an array and a DataFrame.

    Each cluster has 20 vectors, so the number of clusters grows with the row count.
    """
    rng = np.random.default_rng(1)
    centres = np.repeat(rng.normal(size=(n_rows // 20, 8)), 20, axis=0)
    points = normalize_rows(centres + 0.05 * rng.normal(size=centres.shape))
    return points, create_materialized_df(
        spark, list(enumerate(points.tolist())), "vec_id long, embedding array<double>"
    )


def test_rows_scored_per_query_stay_bounded_when_table_exceeds_sample_size(spark):
    rows_per_query = {}
    for n_rows in (2_000, 20_000):
        points, df = make_small_clusters(spark, n_rows)
        index = build_index(df, max_sample=200, max_leaf_rows=100)
        leaf_sizes_df = index.rows.groupBy("leaf").count()
        assert tuple(
            leaf_sizes_df.selectExpr("sum(count)", "max(count) <= 100").first()
        ) == (n_rows, True)
        sample_df = filter_valid_vectors(df.filter(f"vec_id % {n_rows // 100} = 0"))
        probes_df = select_probe_leaves(
            index,
            sample_df,
            sample_df,
            exact_neighbours(index.rows, sample_df, 5),
            5,
            0.97,
        )
        rows_per_query[n_rows] = (
            probes_df.join(leaf_sizes_df, "leaf").groupBy().sum("count").first()[0]
            / 100
        )
    assert rows_per_query[20_000] < 1.5 * rows_per_query[2_000]

    similarities = points[::50] @ points.T
    ground_truth = {
        (50 * row, vec_id)
        for row, neighbour_ids in enumerate(np.argsort(-similarities)[:, 1:6].tolist())
        for vec_id in neighbour_ids
    }
    actual = nearest_neighbours(
        index, df.filter("vec_id % 50 = 0"), calibration_queries=100
    ).collect()
    assert len(actual) == len(ground_truth) and len(
        ground_truth & {(row.query_id, row.vec_id) for row in actual}
    ) >= 0.9 * len(ground_truth)


def test_multi_tier_index_is_exact_at_full_recall_and_keeps_parallel_vectors_in_one_leaf(
    spark,
):
    vectors = dict(enumerate(make_clustered_vectors(400).tolist()))
    vectors |= {
        400 + power: [x * 2.0**power for x in vectors[0]] for power in range(60)
    }
    df = create_materialized_df(
        spark, list(vectors.items()), "vec_id long, embedding array<double>"
    )
    index = build_index(df, branching=3, leaf_size=4, max_sample=12, max_leaf_rows=40)
    result_df = nearest_neighbours(
        index, df.filter("vec_id % 20 = 0"), recall=1, shard_rows=25
    )
    assert (
        len(index.tiers) > 1
        and index.rows.filter("vec_id >= 400").select("leaf").distinct().count() == 1
    )
    assert {row[:3]: row.score for row in result_df.collect()} == pytest.approx(
        brute_force_neighbours(vectors, range(0, 460, 20))
    )
    assert nearest_neighbours(index, df.filter("vec_id < 0")).isEmpty()


def test_clustered_neighbours_are_in_first_few_probed_bins():
    points = normalize_rows(make_clustered_vectors(2_000))
    tree = KMeansTree(points, branching=4, leaf_size=16)
    leaves, probe_ranks = tree.leaves_of(points), []
    for point, leaf in zip(points[:100], leaves, strict=False):
        probe_order = [leaf_id for leaf_id, _ in tree.best_bins(point)]
        assert probe_order[0] == leaf and sorted(probe_order) == list(
            range(tree.n_leaves)
        )
        probe_ranks += [
            probe_order.index(leaves[neighbour])
            for neighbour in np.argsort(-points @ point)[1:6]
        ]
    assert np.quantile(probe_ranks, 0.95) < 0.1 * tree.n_leaves


def test_excludes_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(
    spark, tmp_path
):
    invalid_vectors = [
        None,
        [],
        [0, -0.0],
        [1, None],
        [1, math.nan],
        [math.inf, 1],
        [1, 2, 3],
    ]
    rows = [(0, [1, 0]), (0, [1, 0]), (1, [-3e38, 0]), (2, [0, 1e-40]), (None, [1, 0])]
    rows += [(50 * i, vector) for i, vector in enumerate(invalid_vectors, 1)]
    result_df = jobs.embedding_neighbours(
        spark, write_corpus(tmp_path, embeddings=rows)
    )
    assert rows_of(result_df) == [(0, 1, 2, 0.0), (0, 2, 1, -1.0)]


def test_only_vectors_of_same_dimension_are_compared(spark, tmp_path):
    rows = [
        (0, [1, 0]),
        (1, [0, 1]),
        (2, [-1, 0]),
        (50, [0, 0, 2]),
        (51, [0, 0, 1]),
        (7, [1]),
    ]
    result_df = jobs.embedding_neighbours(
        spark, write_corpus(tmp_path, embeddings=rows)
    )
    assert rows_of(result_df) == [(0, 1, 1, 0.0), (0, 2, 2, -1.0), (50, 1, 51, 1.0)]
