"""Test the learned nearest-neighbour index against brute-force search."""

import math
import tracemalloc

import numpy as np
import pytest

from cartlake.llm import neighbours
from cartlake.llm.routing import partition_graph, fit_router
from tests.comparison import get_physical_plan
from tests.llm.corpus import with_conflicting_columns

SCHEMA = "vec_id long, embedding array<float>"


def make_clustered_vectors(n_rows: int, n_clusters: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(n_clusters, 16))[np.arange(n_rows) % n_clusters]
    scales = rng.uniform(0.8, 1.2, (n_rows, 1))
    return ((centroids + 0.3 * rng.normal(size=centroids.shape)) * scales).astype(
        np.float32
    )


def brute_force_knn(vectors: np.ndarray, query_ids: range, k: int) -> list[tuple]:
    hits, vectors = [], vectors.astype(np.float64)
    for query_id in query_ids:
        scores = np.cumsum(vectors * vectors[query_id], axis=1)[:, -1]
        ranked_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ]
        hits += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(ranked_ids[:k], 1)
        ]
    return hits


def recall(actual: list, expected: list) -> float:
    pairs = [
        {(query_id, vec_id) for query_id, _, vec_id, _ in hits}
        for hits in (actual, expected)
    ]
    return len(pairs[0] & pairs[1]) / len(pairs[1])


def table(spark, vectors: np.ndarray):
    return spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)


def test_partitions_are_balanced_and_learnable_with_low_edge_cut():
    vectors = make_clustered_vectors(803, 8)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    graph = np.argsort(-vectors @ vectors.T, axis=1)[:, 1:11]
    partition_ids = partition_graph(graph, halvings=3, seed=0)
    assert sorted(set(np.bincount(partition_ids))) == [100, 101]
    assert (partition_ids[graph] != partition_ids[:, None]).mean() < 0.1
    assert (
        fit_router(vectors, graph, partition_ids, 0).ranking(vectors)[:, 0]
        == partition_ids
    ).mean() > 0.9


def test_memory_scales_with_edge_count_for_many_partitions():
    ring_graph = (np.arange(2**15)[:, None] + [1, 2]) % 2**15
    tracemalloc.start()
    partition_ids = partition_graph(ring_graph, halvings=12, seed=0)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert np.bincount(partition_ids).tolist() == [8] * 2**12
    assert peak_bytes < 500 * ring_graph.size


def test_sample_size_scales_with_table_up_to_max_sample(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "MIN_SAMPLE", 64)
    df = table(spark, make_clustered_vectors(1100, 16))
    assert len(neighbours.build_index(df).sizes) == 16
    assert len(neighbours.build_index(df, max_sample=128).sizes) == 4


def test_reaches_target_recall_with_few_probes_on_clustered_vectors(spark, tmp_path):
    vectors = make_clustered_vectors(3000, 40)
    df = with_conflicting_columns(table(spark, vectors), "id", "vector", "partition")
    index = neighbours.build_index(df, k=10, max_sample=1500)
    hits = neighbours.search(index, df.filter("vec_id % 7 = 0"), k=10).collect()
    assert index.sizes.sum() == 3000
    assert index.probes <= len(index.sizes) / 3
    assert recall(hits, brute_force_knn(vectors, range(0, 3000, 7), 10)) >= 0.9

    neighbours.write_index(index, f"{tmp_path}/index")
    loaded_index = neighbours.read_index(spark, f"{tmp_path}/index")
    loaded_hits_df = neighbours.search(
        loaded_index, df.filter("vec_id IN (0, 7)"), k=10
    )
    assert (loaded_index.probes, loaded_index.recall) == (index.probes, index.recall)
    assert "PartitionFilters: [" in get_physical_plan(loaded_hits_df)
    assert sorted(loaded_hits_df.collect()) == sorted(
        hit for hit in hits if hit.query_id <= 7
    )


def test_probing_all_partitions_is_exact_with_ties_and_small_tiles(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LISTS_PER_MERGE", 4)
    monkeypatch.setattr(neighbours, "SCORES_AT_ONCE", 500)
    vectors = make_clustered_vectors(600, 5)
    vectors[::3] = vectors[0]
    df = table(spark, vectors)
    index = neighbours.build_index(df, k=5)
    hits_df = neighbours.search(
        index, df.filter("vec_id % 4 = 0"), 5, probes=99, tile_rows=40
    )
    assert sorted(map(tuple, hits_df.collect())) == brute_force_knn(
        vectors, range(0, 600, 4), 5
    )


def test_ignores_invalid_and_duplicate_rows(spark):
    valid_rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.0, 2.0]), (3, [-3.0, 1.0])]
    vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0],
    ]
    df = spark.createDataFrame(
        [*valid_rows, *enumerate(vectors, 10), (None, [1.0, 1.0])], SCHEMA
    )
    hits = neighbours.search(neighbours.build_index(df), df).collect()
    assert sorted(map(tuple, hits)) == [
        (1, 1, 2, 0),
        (1, 2, 3, -3),
        (2, 1, 3, 2),
        (2, 2, 1, 0),
        (3, 1, 2, 2),
        (3, 2, 1, -3),
    ]


@pytest.mark.parametrize("values", [[], [(0, [1.0, 2.0])]])
def test_returns_no_hits_without_candidates(spark, tmp_path, values):
    df = spark.createDataFrame(values, SCHEMA)
    built_index = neighbours.build_index(df)
    neighbours.write_index(built_index, f"{tmp_path}/index")
    for index in (built_index, neighbours.read_index(spark, f"{tmp_path}/index")):
        assert neighbours.search(index, df).collect() == []
    assert neighbours.search(built_index, df.filter("false")).collect() == []
