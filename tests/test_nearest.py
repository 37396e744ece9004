"""Tests for the per-task memory usage of exact nearest-neighbour search."""

import tracemalloc

import numpy as np
import pyarrow as pa

from cartlake.operators.matrices import to_vectors
from cartlake.operators.nearest import _search_batches


def test_peak_memory_stays_below_batch_size_for_high_dimensional_vectors():
    vectors = np.random.default_rng(4).random((6000, 768), dtype=np.float32)
    vectors[::1000] = vectors[0]
    ids = np.arange(len(vectors))
    item_batch = pa.record_batch(
        {"item_id": ids, "vector": to_vectors(vectors), "cell": ids * 0}
    )
    query_table = pa.table(
        {
            "query_id": [1],
            "vector": to_vectors(vectors[:1]),
            "cells": [[0]],
            "excluded_id": [0],
        }
    )

    tracemalloc.start()
    try:
        hits = _search_batches(
            query_table, [item_batch.slice(0, 0), item_batch], 4, None
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert hits["item_id"].to_pylist() == [1000, 2000, 3000, 4000]
    assert peak_bytes < vectors.nbytes
