"""Test vantage-point tree search against brute-force nearest neighbour search."""

import numpy as np
import pytest

from priceloupe.llm import queries, vantage_tree
from priceloupe.llm.neighbours import nearest_neighbours, recall
from priceloupe.llm.vantage_tree import VantageTree
from tests.llm.corpora import with_conflicting_columns


def create_embeddings_df(spark, rows):
    df = spark.createDataFrame(list(rows), "vec_id long, embedding array<float>")
    return with_conflicting_columns(df)


def brute_force(vectors, query_ids, k):
    for query_id in query_ids:
        scores = {
            n: float(np.dot(vectors[query_id], v))
            for n, v in vectors.items()
            if n != query_id
        }
        for rank, vec_id in enumerate(
            sorted(scores, key=lambda n: (-scores[n], n))[:k], 1
        ):
            yield query_id, rank, vec_id, scores[vec_id]


def test_relaxation_scans_fewer_points_and_factor_one_is_exact(monkeypatch):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(40, 12)) * rng.uniform(0.7, 1.3, (40, 1))
    vectors = centroids[rng.integers(40, size=8000)] + 0.1 * rng.normal(size=(8000, 12))
    query_vectors = vectors[:200]
    ground_truth = np.argsort(-query_vectors @ vectors.T, axis=1)[:, :10]
    tree = VantageTree(vectors, leaf_size=32)
    scan_counts = []
    original_scan = vantage_tree._SearchState._scan

    def scan_spy(self, points, query_indices):
        scan_counts[-1] += len(points) * len(query_indices)
        original_scan(self, points, query_indices)

    def search(relaxation):
        scan_counts.append(0)
        return tree.search(query_vectors, 10, relaxation)[0]

    monkeypatch.setattr(vantage_tree._SearchState, "_scan", scan_spy)
    assert (search(1.0) == ground_truth).all()
    assert (
        np.mean([np.isin(*pair).mean() for pair in zip(ground_truth, search(1.5))])
        >= 0.9
    )
    assert scan_counts[1] < scan_counts[0] < len(query_vectors) * len(vectors)


def test_exact_search_handles_ties_and_duplicate_vectors_across_shards(spark):
    rng = np.random.default_rng(1)
    grid = rng.integers(-3, 4, (900, 3)).astype(float)
    grid[::3] = [3, 3, 2]
    vectors = {
        vec_id: list(map(float, row)) for vec_id, row in enumerate(grid) if row.any()
    }
    embeddings_df = create_embeddings_df(spark, vectors.items())
    neighbours_df = nearest_neighbours(
        embeddings_df.filter("vec_id < 40"), embeddings_df, 7, 1.0, 300, 15
    )
    expected = brute_force(vectors, [vec_id for vec_id in vectors if vec_id < 40], 7)
    assert sorted(neighbours_df.collect()) == sorted(expected)


def test_handles_edge_case_rows(spark):
    valid_vectors = {1: [1.0, 0.0], 2: [-2.0, 0.5], 3: [2.0**100, 1.0]}
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    edge_case_rows = [
        (None, [9.0, 9.0]),
        (1, [1.0, 0.0]),
        (2, [-3.0, 0.0]),
        (4, [1.0, 1.0, 1.0]),
    ]
    embeddings_df = create_embeddings_df(
        spark,
        [*valid_vectors.items(), *enumerate(invalid_vectors, 10), *edge_case_rows],
    )
    neighbours_df = nearest_neighbours(embeddings_df, embeddings_df)
    assert sorted(neighbours_df.collect()) == sorted(
        brute_force(valid_vectors, valid_vectors, 20)
    )
    assert recall(neighbours_df.filter("rank = 1"), neighbours_df) == 0.5

    empty_df = nearest_neighbours(embeddings_df, create_embeddings_df(spark, []))
    assert empty_df.isEmpty() and recall(empty_df, empty_df) == 1


def test_embedding_neighbours_query_on_sample_data(spark, larger_dir):
    rows = queries.read_table(spark, larger_dir, "embeddings").collect()
    vectors = {row.vec_id: np.array(row.embedding) for row in rows}
    exact_pairs = {
        (q, n)
        for q, _, n, _ in brute_force(vectors, [n for n in vectors if n % 20 == 0], 20)
    }
    actual = queries.embedding_neighbours(spark, larger_dir).collect()
    assert len(actual) == len(exact_pairs)
    assert len(
        exact_pairs & {(row.query_id, row.vec_id) for row in actual}
    ) >= 0.9 * len(exact_pairs)
    for row in actual:
        assert row.score == pytest.approx(
            vectors[row.query_id] @ vectors[row.vec_id], abs=1e-14
        )
