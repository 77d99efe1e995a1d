"""Test top-k inner product search against a brute-force reference."""

import math

import numpy as np
import pytest

from tests.llm.support import read_rows
from tests.support import LARGE_DATA_CONF, sorted_rows, settings
from tillrank.llm import plans, voronoi
from tillrank.llm.nearest import top_inner_products

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(queries, data, k):
    results = []
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in data
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted_rows(results)


def clustered(count, seed=0):
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(8, 6))
    centroids *= 1000 / np.linalg.norm(centroids, axis=1)[:, None]
    return (
        centroids[rng.integers(8, size=count)] + rng.integers(-9, 10, (count, 6))
    ).astype(int)


def test_plan_matches_brute_force(spark, corpus):
    data = [
        (vec_id, [math.floor(64 * x) for x in vector])
        for vec_id, vector in read_rows(
            corpus, "vec_id", "embedding", table="embeddings"
        )
        if vec_id is not None
        and vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    actual = plans.nearest_embeddings(spark, corpus)
    assert (
        actual.schema.simpleString()
        == "struct<query_id:bigint,rank:int,vec_id:bigint,score:bigint>"
    )
    assert sorted_rows(actual) == brute_force_top_k(
        [row for row in data if row[0] % 20 == 0], data, 20
    )


@pytest.mark.parametrize("k", [1, 7, 2000])
def test_pruning_and_small_tiles_match_brute_force_with_many_duplicate_vectors(
    spark, k
):
    vectors = clustered(900)
    vectors[::3] = vectors[0]
    data = list(enumerate(vectors.tolist()))
    queries = [*data[::23], data[0], (-1, [0] * 6)]
    with settings(spark, LARGE_DATA_CONF):
        dfs = (spark.createDataFrame(rows, VECTOR_SCHEMA) for rows in (queries, data))
        actual = top_inner_products(*dfs, k, tile_queries=6, tile_rows=100)
        assert sorted_rows(actual) == brute_force_top_k(queries, data, k)


def test_scores_are_exact_beyond_double_precision(spark):
    data = [
        (vec_id, [2**30 + vec_id, 2**30 - vec_id, vec_id % 3]) for vec_id in range(12)
    ]
    df = spark.createDataFrame(data, VECTOR_SCHEMA)
    assert sorted_rows(top_inner_products(df, df, 3)) == brute_force_top_k(
        data, data, 3
    )


def test_pruning_bounds_exclude_distant_clusters():
    points = clustered(2000) / 1100
    pivots = voronoi.choose_pivots(points, 40)
    pivot_distances = voronoi.pairwise_distances(points, pivots)
    cells = pivot_distances.argmin(axis=1)
    distances = pivot_distances.min(axis=1)
    radii = np.array([distances[cells == cell].max() for cell in range(len(pivots))])
    summary = voronoi.CellSummary(np.bincount(cells), radii)
    bounds = voronoi.compute_pruning_bounds(
        voronoi.pairwise_distances(pivots, pivots), summary, cells, distances, 10
    )
    assert (distances >= bounds[:, cells]).mean() < 0.15
