"""Test collision-counting nearest neighbour search against exact search."""

import math

import numpy as np
import pytest

from clickloom.llm import jobs
from clickloom.llm.collisions import CollisionIndex
from clickloom.llm.neighbours import nearest_neighbours
from tests.llm.corpus import read_sample_rows
from tests.support import collect_sorted_rows, get_sample_dir

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def validate_and_compute_recall(results, vectors, k):
    """Validate the ranks and scores in the results and return the mean recall@k."""
    recalls = []
    for query_id in sorted({row[0] for row in results}):
        _, ranks, ids, scores = map(
            list, zip(*(row for row in results if row[0] == query_id))
        )
        exact_scores = vectors @ vectors[query_id]
        assert ranks == list(range(1, k + 1)) and scores == sorted(scores, reverse=True)
        assert query_id not in ids and scores == pytest.approx(
            exact_scores[ids], abs=1e-12
        )
        exact_scores[query_id] = -np.inf
        recalls.append(np.isin(np.argsort(-exact_scores)[:k], ids).mean())
    return np.mean(recalls)


@pytest.mark.parametrize(
    "kind", ["uniform", "clustered", "uneven lengths", "one giant"]
)
def test_index_meets_recall_target_across_distributions(kind):
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((4000, 32))
    if kind == "clustered":
        vectors = 0.1 * vectors + vectors[rng.integers(40, size=4000)]
    elif kind == "uneven lengths":
        vectors *= rng.lognormal(size=(4000, 1))
    elif kind == "one giant":
        vectors[0] *= 1e6
    results = CollisionIndex(vectors, 64, 0.9, 0).search(
        vectors[:50], 20, np.full(50, -np.inf)
    )
    exact_top_k = np.argsort(-vectors[:50] @ vectors.T)[:, :20]
    assert (
        np.mean(
            [
                np.isin(exact_ids, ids)
                for exact_ids, (ids, _) in zip(exact_top_k, results)
            ]
        )
        >= 0.9
    )


def test_job_meets_recall_target(spark):
    rows = sorted(read_sample_rows("sf0.1", "embeddings", "vec_id", "embedding"))
    results = collect_sorted_rows(jobs.similar_vectors(spark, get_sample_dir("sf0.1")))
    assert {row[0] for row in results} == set(range(0, len(rows), 20))
    assert (
        validate_and_compute_recall(
            results, np.array([vector for _, vector in rows]), 20
        )
        >= 0.9
    )


def test_meets_recall_target_with_multiple_shards_and_query_blocks(frame):
    vectors = (
        np.random.default_rng(1).standard_normal((600, 8), np.float32).astype(float)
    )
    vectors_df = frame(enumerate(vectors.tolist()), VECTORS_SCHEMA)
    queries_df = vectors_df.filter("vec_id < 30")
    results = collect_sorted_rows(
        nearest_neighbours(
            vectors_df, queries_df, 5, shard_numbers=1600, block_queries=15
        )
    )
    assert (
        len(results) == 150 and validate_and_compute_recall(results, vectors, 5) >= 0.9
    )


def test_breaks_ties_by_vec_id_across_shards(frame):
    vectors_df = frame(
        [(vec_id, [0.3, -0.7, 0.1]) for vec_id in range(60)], VECTORS_SCHEMA
    )
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 1"), 4, shard_numbers=45
    )
    assert collect_sorted_rows(neighbours_df, "rank", "vec_id") == [
        (1, 0),
        (2, 2),
        (3, 3),
        (4, 4),
    ]


def test_handles_ties_and_edge_cases(frame):
    rows = [(vec_id, [1.0, 0.0]) for vec_id in (5, 3, 4, 9, 9)] + [
        (6, [-2.0, 1.0]),
        (7, [2.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    vectors_df = frame(
        [*rows, (8, [3.0]), *enumerate(invalid_vectors, 10), (None, [9.0, 0.0])],
        VECTORS_SCHEMA,
    )
    assert collect_sorted_rows(
        nearest_neighbours(vectors_df, vectors_df.filter("vec_id >= 6"), k=2)
    ) == [
        (6, 1, 3, -2.0),
        (6, 2, 4, -2.0),
        (7, 1, 8, 6.0),
        (8, 1, 7, 6.0),
        (9, 1, 3, 1.0),
        (9, 2, 4, 1.0),
    ]


def test_handles_empty_input(frame):
    assert nearest_neighbours(
        frame([], VECTORS_SCHEMA), frame([(1, [1.0])], VECTORS_SCHEMA)
    ).isEmpty()
