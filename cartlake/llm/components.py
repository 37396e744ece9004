"""Distributed connected components, computed without collecting the graph to the driver."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from cartlake.llm.frames import Workspace

EDGE_SCHEMA = "node long, parent long"
EDGES_PER_BATCH = 2**20


def find_component_roots(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Map each connected non-root ``node`` to its ``root``, the smallest node in its component.

    Each iteration makes every node's smallest neighbour its parent and replaces edge endpoints with
    their parents (Liu and Tarjan, "Simple concurrent labeling algorithms", 2019). The edge count
    never increases, and the number of iterations is logarithmic in the length of a chain.
    """
    node, parent = col("node"), col("parent")
    while True:
        edges = workspace.stage(
            edges.repartition("node").mapInArrow(_contract_edges, EDGE_SCHEMA)
        )
        roots = workspace.stage(
            edges.groupBy("node").agg(F.min("parent").alias("root"))
        )
        joined = edges.join(roots, "node").join(
            roots.toDF("parent", "above"), "parent", "left"
        )
        if joined.filter("parent != root OR above IS NOT NULL").isEmpty():
            return roots
        endpoints = (
            when(parent == col("root"), node).otherwise(col("root")),
            coalesce("above", "parent"),
        )
        relabeled = joined.select(
            greatest(*endpoints).alias("node"), least(*endpoints).alias("parent")
        )
        edges = relabeled.filter(node != parent).distinct()


def reduce_to_star_edges(edge_arrays: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Reduce edge arrays of shape (2, n) to star edges with the same connected components.

    Each batch of ``EDGES_PER_BATCH`` edges yields at most one edge per node, regardless of density.
    """
    buffer, n_buffered = [], 0
    for edges in edge_arrays:
        buffer.append(edges)
        n_buffered += edges.shape[1]
        if n_buffered >= EDGES_PER_BATCH:
            yield _build_star_edges(np.hstack(buffer))
            buffer, n_buffered = [], 0
    if n_buffered:
        yield _build_star_edges(np.hstack(buffer))


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return reduce_to_star_edges(
        np.stack([batch["node"], batch["parent"]]) for batch in batches
    )


def _build_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = nodes != nodes[roots]
    return pa.record_batch({"node": nodes[is_child], "parent": nodes[roots[is_child]]})
