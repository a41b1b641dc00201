"""Test the projection forest's approximate nearest neighbours against brute-force search."""

from collections import defaultdict

import numpy as np
import pytest

from spotledger.llm import neighbours
from spotledger.llm.neighbours import find_nearest_neighbours
from spotledger.llm.projection_forest import LeafQueue, ProjectionForest
from tests.llm.corpus import embeddings


def collect_neighbours(vectors_df, queries_df, **options):
    results = defaultdict(list)
    for row in sorted(
        find_nearest_neighbours(vectors_df, queries_df, **options).collect()
    ):
        assert row.rank == len(results[row.query_id]) + 1
        results[row.query_id].append((row.distance, row.vec_id))
    return results


def generate_vectors(kind, count=6000):
    rng = np.random.default_rng(0)
    noise = rng.normal(size=(count, 64))
    centres = rng.choice(rng.normal(size=(40, 64)), count)
    is_query = np.arange(count)[:, None] % 100 == 0
    noise_scale = rng.choice([0.01, 0.2, 2], (count, 1))
    return {
        "unclustered": noise,
        "clustered": 3 * centres + noise,
        "queries outside the clusters": np.where(
            is_query, noise, centres + 0.05 * noise
        ),
        "mixed densities": centres + noise_scale * noise,
    }[kind].astype(np.float32)


@pytest.mark.parametrize(
    "kind",
    ["unclustered", "clustered", "queries outside the clusters", "mixed densities"],
)
def test_recall_is_at_least_95_percent_and_distances_are_exact(
    spark, monkeypatch, kind
):
    monkeypatch.setattr(neighbours, "SHARD_VALUES", 64 * 2500)
    vectors = generate_vectors(kind)
    df = embeddings(spark, vectors)
    results = collect_neighbours(df, df.filter("vec_id % 100 = 0"))
    hits = 0
    assert sorted(results) == list(range(0, 6000, 100))
    for query_id, nearest in results.items():
        exact_distances = np.linalg.norm(
            vectors.astype(np.float64) - vectors[query_id], axis=1
        )
        actual_distances, ids = map(list, zip(*nearest))
        assert nearest == sorted(nearest) and len(set(ids) - {query_id}) == 10
        assert actual_distances == pytest.approx(exact_distances[ids], rel=1e-12)
        hits += len(set(ids) & set(np.argsort(exact_distances)[1:11]))
    assert hits >= 0.95 * 10 * len(results)


def test_search_scans_few_candidates_on_low_rank_data():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(8000, 6)) @ rng.normal(size=(6, 64))
    forest = ProjectionForest.grow(vectors, 8, 32, rng)
    assert np.mean(
        [len(forest.search(query, 10, 0.97)[0]) for query in vectors[:50]]
    ) < 0.05 * len(vectors)


def test_query_visits_few_leaves_and_covers_true_neighbours_on_clustered_data():
    rng = np.random.default_rng(0)
    sample = 0.2 * rng.normal(size=(8000, 64)) + rng.choice(
        5 * rng.normal(size=(200, 64)), 8000
    )
    routing_tree = ProjectionForest.grow(sample, 1, 125, rng)
    visited = []
    for query in sample[:50]:
        distances = np.linalg.norm(sample - query, axis=1)
        visited.append(
            {
                node - 64
                for _, node in LeafQueue(routing_tree, query, np.sort(distances)[10])
            }
        )
        assert visited[-1] >= set(
            routing_tree.leaves_of(sample[np.argsort(distances)[:11]])
        )
    assert routing_tree.leaves == 64 and np.mean(list(map(len, visited))) < 16


def test_returns_k_neighbours_when_most_vectors_lie_on_split_planes(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_VALUES", 2000)
    df = embeddings(spark, np.eye(100, dtype=np.float32))
    assert [len(nearest) for nearest in collect_neighbours(df, df).values()] == [
        10
    ] * 100


def test_breaks_ties_between_duplicate_vectors_by_smallest_id(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_VALUES", 500)
    df = embeddings(
        spark,
        [[1.0, 1.0] if vec_id % 3 == 0 else [vec_id, 5.0] for vec_id in range(900)],
    )
    results = collect_neighbours(df, df.filter("vec_id IN (0, 300)"), k=3)
    assert results == {0: [(0, 3), (0, 6), (0, 9)], 300: [(0, 0), (0, 3), (0, 6)]}


def test_skips_invalid_vectors_and_returns_all_neighbours_when_fewer_than_k(spark):
    df = embeddings(
        spark,
        [
            [1.0, 0.0],
            None,
            [0.0, 0.0],
            [1.0, None],
            [np.nan, 1.0],
            [4.0, 4.0],
            [2.0],
            [1.0, 1.0],
        ],
    )
    assert collect_neighbours(df, df.filter("vec_id < 5")) == {
        0: [(1, 6), (1, 7), (5, 5)]
    }


def test_empty_and_single_row_inputs_return_no_neighbours(spark):
    empty_df = embeddings(spark, [])
    single_df = embeddings(spark, [[1.0]])
    assert not any(
        collect_neighbours(*inputs)
        for inputs in [
            (empty_df, empty_df),
            (empty_df, single_df),
            (single_df, empty_df),
            (single_df, single_df),
        ]
    )
