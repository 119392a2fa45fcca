"""Tests that prefix forest nearest neighbour search meets its target recall, measured against brute force."""

import math

import numpy as np
import pytest

from filmframe.llm.neighbours import NeighbourSearch
from filmframe.llm.prefix_forest import PrefixForest
from filmframe.llm.queries import nearest_embeddings
from filmframe.runtime import create_small_df
from tests.support import read_pandas


def make_embeddings_df(spark, rows):
    schema = "vec_id bigint, embedding array<double>, score string, shard string, length string"
    return create_small_df(
        spark, [(*row, "x", "y", None) for row in rows], schema
    ).repartition(3)


def validate_and_compute_recall(neighbours_df, vectors, k=20):
    """Assert that scores and ranks are correct, then return the mean recall@k."""
    recalls = []
    for query_id, rows in (
        neighbours_df.toPandas().sort_values("rank").groupby("query_id")
    ):
        scores = vectors @ vectors[query_id]
        scores[query_id] = -math.inf
        assert (
            rows["rank"].tolist() == list(range(1, k + 1))
            and rows.score.is_monotonic_decreasing
        )
        assert rows.score.to_numpy() == pytest.approx(scores[rows.vec_id], rel=1e-12)
        recalls.append(
            np.isin(np.argsort(-scores, kind="stable")[:k], rows.vec_id).mean()
        )
    assert len(recalls) == math.ceil(len(vectors) / 20)
    return np.mean(recalls)


def test_recall_on_sample_embeddings(spark, large_dir):
    vectors = np.stack(
        read_pandas(large_dir, "embeddings").sort_values("vec_id").embedding
    ).astype(float)
    assert (
        validate_and_compute_recall(nearest_embeddings(spark, large_dir), vectors)
        >= 0.9
    )


def test_clustered_vectors_with_varying_norms_need_few_candidates(
    spark, many_partitions
):
    rng = np.random.default_rng(1)
    centroids = rng.standard_normal((100, 24))[rng.integers(100, size=6_000)]
    vectors = (centroids + 0.2 * rng.standard_normal(centroids.shape)) * rng.uniform(
        0.7, 1.3, (6_000, 1)
    )
    embeddings_df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    search = NeighbourSearch(sample_queries=60, shard_rows=2_000, block_queries=120)
    result = search.run(embeddings_df, embeddings_df.where("vec_id % 20 = 0"))
    assert result.budget < 200 and result.sample_recall >= search.target_recall
    assert validate_and_compute_recall(result.neighbours, vectors) >= 0.9


def test_budgets_needed_returns_minimum_budget_for_each_candidate():
    rng = np.random.default_rng(2)
    forest = PrefixForest(rng.standard_normal((500, 8)), n_trees=6, seed=1)
    queries = rng.standard_normal((30, 8))
    min_budgets = np.array(forest.budgets_needed(queries, [np.arange(500)] * 30))
    for budget in (1, 10, 200, 10_000):
        assert np.array_equal(forest.candidates(queries, budget), min_budgets <= budget)


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (1, [2.0, 0.0]),
        (1, [2.0, 0.0]),
        (2, [-1.0, 0.0]),
        (4, [1.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    embeddings_df = make_embeddings_df(
        spark, [*valid_rows, *enumerate(invalid_vectors, 5), (None, [9.0, 9.0])]
    )
    neighbours_df = (
        NeighbourSearch()
        .run(embeddings_df, embeddings_df.where("vec_id NOT BETWEEN 1 AND 3"))
        .neighbours
    )
    assert sorted(map(tuple, neighbours_df.collect())) == [
        (0, 1, 1, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 2, -1.0),
    ]


def test_duplicate_vectors_return_lowest_ids(spark):
    embeddings_df = make_embeddings_df(
        spark, [(vec_id, [0.1, 0.7, 0.3]) for vec_id in range(900)]
    )
    neighbours_df = (
        NeighbourSearch(k=5, shard_rows=300)
        .run(embeddings_df, embeddings_df.where("vec_id = 2"))
        .neighbours
    )
    assert [row.vec_id for row in neighbours_df.orderBy("rank").collect()] == [
        0,
        1,
        3,
        4,
        5,
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 2.0])]])
def test_empty_or_single_row_input_returns_no_neighbours(spark, rows):
    assert (
        NeighbourSearch()
        .run(make_embeddings_df(spark, rows), make_embeddings_df(spark, rows))
        .neighbours.count()
        == 0
    )


def test_prefix_routing_limits_ranges_scanned_on_clustered_vectors(spark):
    rng, search_costs = np.random.default_rng(3), []
    for n_rows in (4_000, 16_000):
        centroids = rng.standard_normal((n_rows // 40, 24))
        vectors = (centroids / np.linalg.norm(centroids, axis=1, keepdims=True)).repeat(
            40, axis=0
        )
        vectors += 0.01 * rng.standard_normal(vectors.shape)
        # Make this query an outlier: its ranges are nearly empty, so it must fall back to shorter prefixes.
        vectors[0] = -vectors[0]
        embeddings_df = make_embeddings_df(spark, enumerate(vectors.tolist()))
        result = NeighbourSearch(n_trees=8, shard_rows=400).run(
            embeddings_df, embeddings_df.where("vec_id % 20 = 0")
        )
        assert (
            result.routing.bits > 0
            and validate_and_compute_recall(result.neighbours, vectors) >= 0.9
        )
        search_costs.append(result.work)
    assert search_costs[1] < 8 * search_costs[0]
