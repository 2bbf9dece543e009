"""Tests for forest-based approximate nearest neighbour search against a brute-force baseline."""

import math

import numpy as np
import pytest

from changewatch.llm import jobs
from changewatch.llm.forest import Forest
from changewatch.llm.neighbours import find_nearest_neighbours
from tests.llm.support import read_table_rows, with_conflicting_columns
from tests.support import rows

VECTOR_SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>"


def brute_force_neighbours(vectors, k):
    ids = np.array([row[0] for row in vectors])
    matrix = np.float64(np.float32([row[1] for row in vectors]))
    for query in np.flatnonzero(ids % 20 == 0):
        scores = np.cumsum(matrix * matrix[query], axis=1)[:, -1]
        top_k = [row for row in np.lexsort((ids, -scores))[: k + 1] if row != query][:k]
        yield from (
            (ids[query], rank, ids[row], scores[row])
            for rank, row in enumerate(top_k, 1)
        )


def compute_recall(actual, vectors, k):
    """Return recall@k, counting a true neighbour only if its score matches exactly."""
    expected = {
        (query_id, neighbour_id, score)
        for query_id, _, neighbour_id, score in brute_force_neighbours(vectors, k)
    }
    assert len(actual) == len(expected)
    return len(
        expected
        & {
            (query_id, neighbour_id, score)
            for query_id, _, neighbour_id, score, _ in actual
        }
    ) / len(expected)


def search(spark, vectors, k, **options):
    df = with_conflicting_columns(spark.createDataFrame(vectors, VECTOR_SCHEMA))
    return rows(find_nearest_neighbours(df, df.filter("vec_id % 20 = 0"), k, **options))


def test_traversal_starts_at_query_leaves_and_visits_each_leaf_once():
    sample = np.random.default_rng(0).normal(size=(512, 8))
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    forest = Forest.fit(sample, 1.0, trees=3, depth=4)
    order = list(forest.visiting_order(sample[0]))
    assert order[:3] == forest.leaves_of(sample[:1])[0].tolist()
    assert sorted(order) == list(range(48))
    assert set(np.bincount(forest.leaves_of(sample).ravel())) == {32}


def test_recall_on_sample_embeddings(spark, large_source):
    vectors = read_table_rows(large_source, "embeddings", "vec_id", "embedding")
    assert (
        compute_recall(
            rows(jobs.find_nearest_vectors(spark, large_source)), vectors, 20
        )
        >= 0.93
    )


@pytest.mark.usefixtures("like_a_cluster", "losses")
def test_recall_with_varying_norms_duplicate_vectors_and_split_leaves(spark):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(6000, 16)) * rng.lognormal(0, 0.4, (6000, 1))
    matrix[::3] = matrix[0]
    vectors = list(enumerate(matrix.tolist()))
    actual = search(
        spark,
        vectors,
        10,
        leaf_rows=128,
        block_rows=100,
        max_sample_values=1,
        calibration_queries=150,
        trees=4,
    )
    assert compute_recall(actual, vectors, 10) >= 0.9


def test_breaks_ties_by_smallest_id_with_many_duplicates(spark):
    vectors = [(n, [1.0, 2.0] if n % 2 == 0 else [-1.0, n / 1000]) for n in range(200)]
    assert [row[:4] for row in search(spark, vectors, 5)] == list(
        brute_force_neighbours(vectors, 5)
    )


@pytest.mark.parametrize(("row_count", "k"), [(18, 20), (100, 60)])
def test_returns_k_or_all_available_neighbours_per_query(spark, row_count, k):
    vectors = list(
        enumerate(np.random.default_rng(2).normal(size=(row_count, 4)).tolist())
    )
    actual = search(spark, vectors, k, target_recall=0.5)
    ranks = range(1, min(k, row_count - 1) + 1)
    assert [row[:2] for row in actual] == [
        (query_id, rank) for query_id in range(0, row_count, 20) for rank in ranks
    ]


def test_batched_merge_matches_single_merge(spark, monkeypatch):
    vectors = list(enumerate(np.random.default_rng(3).normal(size=(200, 4)).tolist()))
    expected = search(spark, vectors, 5)
    monkeypatch.setattr("changewatch.llm.neighbours._HITS_PER_MERGE", 15)
    assert search(spark, vectors, 5) == expected


@pytest.mark.parametrize(
    ("usable", "expected"),
    [
        ([], []),
        ([(0, [1.0])], []),
        (
            [(0, [1.0, 1.0]), (1, [2.0]), (1, [2.0]), (2, [0.0, -1.0])],
            [(0, 1, 1, 2.0), (0, 2, 2, -1.0)],
        ),
    ],
    ids=["none", "alone", "fewer_than_k"],
)
def test_ignores_invalid_vectors(spark, usable, expected):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    vectors = [
        *usable,
        *((20 * n, vector) for n, vector in enumerate(invalid_vectors, 1)),
        (None, [9.0, 9.0]),
    ]
    assert [row[:4] for row in search(spark, vectors, 20)] == expected
