import math
from collections import defaultdict

import numpy as np
import pytest

from tapwatch.llm.centroid_graph import (
    CentroidGraph,
    fit_balanced_centroids,
    find_nearest_centroids,
)
from tapwatch.llm.posting_index import IndexSettings, PostingIndex
from tests.compare import values
from tests.llm import brute_force
from tests.llm.builders import embeddings


def answers(result_df):
    neighbours_by_query = defaultdict(list)
    for query_id, rank, vec_id, score in values(result_df, *result_df.columns):
        neighbours_by_query[query_id].append((vec_id, score))
        assert rank == len(neighbours_by_query[query_id])
    return neighbours_by_query


def test_recall_with_varying_norms_skew_and_split_shards(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(40, 12))
    points = (
        centres[rng.integers(0, 40, 4_000)] + rng.normal(0, 0.3, (4_000, 12))
    ) * rng.uniform(0.5, 2, (4_000, 1))
    points[rng.random(4_000) < 1 / 3] = 2 * centres[0]
    vectors = dict(enumerate(points))
    input_df = embeddings(
        spark, [(vec_id, vector, None) for vec_id, vector in vectors.items()]
    )
    index = PostingIndex.build(input_df, IndexSettings(block_rows=150))
    queries_df = input_df.filter("vec_id % 20 = 0")
    result_df = index.search(queries_df)

    hits = []
    for query_id, neighbours in answers(result_df).items():
        assert len(neighbours) == 20 and neighbours == sorted(
            neighbours, key=lambda hit: (-hit[1], hit[0])
        )
        assert [score for _, score in neighbours] == pytest.approx(
            [points[query_id] @ points[vec_id] for vec_id, _ in neighbours]
        )
        hits.append(
            len(
                dict(neighbours).keys()
                & dict(brute_force.neighbours(vectors, query_id, 20))
            )
        )
    assert len(hits) == 200 and np.mean(hits) / 20 >= 0.9
    assert index.recall(queries_df, result_df) == pytest.approx(
        np.mean(hits) / 20, abs=0.01
    )


@pytest.mark.parametrize("length", [3e2, 3e3, 1e30])
def test_large_norm_outlier_does_not_degrade_recall(spark, length):
    points = np.random.default_rng(2).normal(size=(4_000, 12))
    points[7] *= length
    input_df = embeddings(
        spark, [(vec_id, vector, None) for vec_id, vector in enumerate(points)]
    )
    index = PostingIndex.build(input_df)
    queries_df = input_df.filter("vec_id % 20 = 0")
    assert index.recall(queries_df, index.search(queries_df)) >= 0.9


def test_small_index_returns_all_valid_candidates_and_breaks_ties_by_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [None, 1.0],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 2.0]),
        (0, [1.0, 2.0]),
        (5, [3.0]),
        (2, [1.0, 1.0]),
        (7, [-1.0, 0.0]),
        (None, [9.0, 9.0]),
    ]
    input_df = embeddings(
        spark,
        [
            (vec_id, vector, 0)
            for vec_id, vector in (*rows, *zip(range(20, 200, 20), invalid_vectors))
        ],
    )
    result_df = PostingIndex.build(input_df).search(input_df.filter("vec_id % 20 = 0"))
    assert answers(result_df) == {0: [(2, 3.0), (5, 3.0), (7, -1.0)]}


def test_empty_input(spark):
    empty_df = embeddings(spark, [])
    assert PostingIndex.build(empty_df).search(empty_df).collect() == []


def test_clusters_are_balanced_and_graph_search_respects_distance_ratio():
    rng = np.random.default_rng(1)
    points = np.vstack(
        [rng.normal(0, 0.05, (3_000, 4)), rng.normal(0, 1, (6_000, 4))]
    ).astype(np.float32)
    graph = CentroidGraph.over(fit_balanced_centroids(points, 300, seed=0))
    sizes = np.bincount(
        find_nearest_centroids(points, graph.centroids, 1)[0][:, 0],
        minlength=len(graph.centroids),
    )
    assert sizes.max() <= 3 * sizes.mean()
    for point in rng.normal(0, 1, (50, 4)).astype(np.float32):
        distances = np.linalg.norm(graph.centroids - point, axis=1)
        assert set(graph.search(point, 1.3, sizes, 0)) == set(
            np.flatnonzero(distances <= 1.3 * distances.min())
        )
        assert sizes[graph.search(point, 1.0, sizes, 500)].sum() >= 500


def clustered_points(rng, n_points, n_clusters, dim):
    """Generate unit vectors in well-separated clusters. A tenth are near-duplicates of a single vector."""
    points = rng.normal(size=(n_clusters, dim))[rng.integers(0, n_clusters, n_points)]
    points += rng.normal(0, 0.2, points.shape)
    points[: n_points // 10] = points[0] + rng.normal(0, 0.01, (n_points // 10, dim))
    return (points / np.linalg.norm(points, axis=1, keepdims=True)).astype(np.float32)


def test_graph_search_is_exact_with_separated_clusters_and_near_duplicates():
    rng = np.random.default_rng(3)
    queries, centroids = np.split(
        rng.permutation(clustered_points(rng, 4_300, 80, 32)), [300]
    )
    graph = CentroidGraph.over(centroids)
    sizes = np.ones(len(centroids), np.int64)
    for point in queries:
        distances = np.linalg.norm(centroids - point, axis=1)
        actual = set(graph.search(point, 1.3, sizes, 0))
        assert actual == set(np.flatnonzero(distances <= 1.3 * distances.min()))
        assert (
            list(distances[graph.search(point, 1.0, sizes, 100)])
            == sorted(distances)[:100]
        )
    for point in (*queries, *centroids[:50]):
        assert set(graph.search(point, 10, sizes, 0)) == set(
            np.flatnonzero(graph.ratios(point) <= 10)
        )


def test_per_query_recall_when_clusters_span_many_posting_lists(spark):
    points = clustered_points(np.random.default_rng(4), 20_000, 60, 16)
    input_df = embeddings(
        spark, [(vec_id, vector, None) for vec_id, vector in enumerate(points)]
    )
    neighbours_by_query = answers(
        PostingIndex.build(input_df, IndexSettings(list_rows=8)).search(
            input_df.filter("vec_id % 20 = 0")
        )
    )
    hits = []
    for query_id, neighbours in neighbours_by_query.items():
        scores = points.astype(float) @ points[query_id]
        scores[query_id] = -np.inf
        hits.append(len(dict(neighbours).keys() & set(scores.argsort()[-20:])))
    assert len(hits) == 1_000 and min(hits) >= 5 and np.mean(hits) / 20 >= 0.95
