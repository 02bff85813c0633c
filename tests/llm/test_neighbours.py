"""Tests for approximate nearest neighbour search against brute-force results."""

import numpy as np
import pandas as pd
import pytest

from tests.llm.samples import table
from tillhouse.llm import neighbours, queries
from tillhouse.llm.partitioning import (
    partition_graph,
    normalize_vectors,
    build_knn_graph,
)

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def generate_clustered_vectors(n_vectors: int, n_clusters: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(n_clusters, 24))
    return centroids[np.arange(n_vectors) % n_clusters] + 0.3 * rng.normal(
        size=(n_vectors, 24)
    )


def compute_recall(result: pd.DataFrame, vectors: np.ndarray, k: int) -> float:
    """Assert that ranks and scores are correct, then return the mean recall@k."""
    recalls = []
    for query_id, rows in result.sort_values("rank").groupby("query_id"):
        scores = vectors @ vectors[query_id]
        assert rows["rank"].tolist() == list(range(1, k + 1))
        assert rows.score.tolist() == pytest.approx(
            sorted(scores[rows.vec_id])[::-1], abs=1e-12
        )
        scores[query_id] = -np.inf
        recalls.append(np.isin(np.argsort(-scores)[:k], rows.vec_id).mean())
    return float(np.mean(recalls))


def test_partitions_are_balanced_and_colocate_neighbours():
    points = normalize_vectors(generate_clustered_vectors(1200, 60))
    graph = build_knn_graph(points, 10)
    partition_ids = partition_graph(points, graph, 6)
    assert np.bincount(partition_ids).tolist() == [200] * 6
    assert (partition_ids[graph] == partition_ids[:, None]).mean() > 0.95


def test_clustered_data_needs_few_probes_even_with_small_cells(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL_VALUES", 24 * 40)
    vectors = (
        generate_clustered_vectors(3000, 64) * np.linspace(0.8, 1.2, 3000)[:, None]
    )
    vectors_df = table(spark, list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
    index = neighbours.build_index(vectors_df, partitions=32, sample_size=2000)
    queries_df = vectors_df.where("vec_id % 7 = 0")
    assert index.sizes.sum() == 3000 and index.sizes.max() < 3 * 3000 / 32
    assert neighbours.recall_by_probes(index, queries_df, 10)[2] >= 0.95
    assert (
        compute_recall(neighbours.search(index, queries_df, 10).toPandas(), vectors, 10)
        >= 0.9
    )


def test_sample_embeddings_meet_recall_target(spark, medium_dir):
    embeddings = pd.read_parquet(f"{medium_dir}/embeddings.parquet").sort_values(
        "vec_id"
    )
    result = queries.nearest_embeddings(spark, medium_dir).toPandas()
    assert set(result.query_id) == set(embeddings.vec_id[embeddings.vec_id % 20 == 0])
    assert (
        compute_recall(result, np.stack(embeddings.embedding).astype(float), 20) >= 0.9
    )


def test_breaks_ties_between_duplicate_vectors_by_smallest_id(spark):
    vectors = normalize_vectors(generate_clustered_vectors(600, 20))
    vectors[::3] = vectors[0]
    vectors_df = table(spark, list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
    result = neighbours.search(
        neighbours.build_index(vectors_df), vectors_df.where("vec_id IN (3, 300)"), 3
    )
    assert [row.vec_id for row in sorted(result.collect())] == [0, 6, 9, 0, 3, 6]


def test_handles_edge_case_rows(spark):
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, np.nan],
        [np.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [(vec_id, vector, "mine") for vec_id, vector in enumerate(invalid, 10)]
    rows += [(1, [1.0, 0.0], None)] * 2 + [
        (2, [-2.0, 5.0], None),
        (3, [3.0, 1.0], None),
    ]
    rows += [(3, [0.0, 9.0], None), (None, [9.0, 9.0], None)]
    vectors_df = table(spark, rows, f"{VECTORS_SCHEMA}, part string")
    index = neighbours.build_index(vectors_df)
    assert sorted(neighbours.search(index, vectors_df, 20).collect()) == [
        *[(1, 1, 3, 3.0), (1, 2, 2, -2.0)],
        *[(2, 1, 3, -1.0), (2, 2, 1, -2.0)],
        *[(3, 1, 1, 3.0), (3, 2, 2, -1.0)],
    ]
    assert neighbours.search(index, vectors_df.limit(0), 20).collect() == []
    assert (
        neighbours.search(
            neighbours.build_index(vectors_df.limit(0)), vectors_df, 20
        ).collect()
        == []
    )
