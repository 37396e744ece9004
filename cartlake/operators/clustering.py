"""Spherical k-means for clustering vectors into inverted lists and selecting lists to probe.

MLlib's k-means produces different centroids for different partitionings of the same rows and
compares one pair at a time. This implementation is deterministic and vectorized. Centroids are a
table of ``list_id`` and ``centre``, which is broadcast if small and otherwise searched in tiles.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    lit,
    posexplode,
    row_number,
    size,
    when,
)

from cartlake.functions.vectors import cosine_distance
from cartlake.operators.matrices import (
    split_vector_batches,
    row_chunks,
    sum_vectors,
    to_matrix,
    to_vectors,
    unit_rows,
)
from cartlake.operators.nearest import find_nearest_neighbours, group_rows_by_cell
from cartlake.operators.skew import top_n_per_key
from cartlake.sources.scratch import materialize

# Broadcast the centroids if they have at most this many elements in total (128 MB).
BROADCAST_NUMBERS = 16_000_000
MIN_LISTS_PER_REGION = 128
# Fitting has converged once this fraction of the vectors is in lists whose centroid has at least
# this cosine similarity to the list's mean.
SETTLED_SHARE = 0.96
SETTLED_COSINE = 0.992
# Unit vectors are quantized to multiples of this power of two, so sums are exact in any order.
_GRAIN = 2.0**-20


def limit_duplicate_vectors(items: DataFrame, kept: int) -> DataFrame:
    """Keep at most ``kept`` items per identical vector, preferring the lowest ids."""
    return top_n_per_key(items, "vector", ["item_id"], kept, "copy").drop("copy")


def fit_centroids(items: DataFrame, count: int, dimension: int) -> DataFrame:
    """Fit about ``sqrt(count)`` centroids to ``count`` items, numbered from 0.

    Fitting has two levels. A few coarse centroids split the items into regions, and each region's
    centroids are fitted to its own items. Only the final iterations compare every item with every
    centroid, since the centroids move little once the region boundaries are removed.
    """
    n_lists = math.ceil(math.sqrt(count))
    n_regions = min(math.isqrt(n_lists), n_lists // MIN_LISTS_PER_REGION)
    all_items = items.select("item_id", "vector", lit(0).cast("bigint").alias("region"))
    if n_regions > 1:
        coarse_centroids = _refine_centroids(
            all_items,
            _sample_initial_centroids(all_items, n_regions / count),
            n_regions * dimension,
        )
        regional_items = _assign_nearest_centroid(
            all_items, coarse_centroids, n_regions * dimension
        )
        regional_items = materialize(
            regional_items.selectExpr("item_id", "vector", "list_id AS region")
        )
        seeds = _refine_centroids(
            regional_items,
            _sample_initial_centroids(regional_items, n_lists / count),
            (n_lists + n_regions) * dimension,
        )
    else:
        seeds = _sample_initial_centroids(all_items, n_lists / count)
    seeds = seeds.withColumn("region", lit(0).cast("bigint"))
    centroids = _refine_centroids(all_items, seeds, (n_lists + n_regions) * dimension)
    row_numbers = centroids.select(
        "list_id", row_number().over(Window.orderBy("list_id")).alias("n")
    )
    return materialize(
        centroids.join(row_numbers, "list_id").selectExpr("n - 1 AS list_id", "centre")
    )


def assign_lists(
    items: DataFrame, centroids: DataFrame, n_centroid_elements: int
) -> DataFrame:
    """Add the ``list_id`` and cosine ``similarity`` of each item's nearest centroid."""
    inputs = (
        df.withColumn("region", lit(0).cast("bigint")) for df in (items, centroids)
    )
    assigned = _assign_nearest_centroid(*inputs, n_centroid_elements)
    return assigned.select(*items.columns, col("list_id").cast("int"), "similarity")


def select_probe_cells(
    queries: DataFrame, lists: DataFrame, probes: int, k: int
) -> DataFrame:
    """Replace each query's requested labels, given in ``cells``, with the index cells to probe.

    A list's ``sizes`` holds its item count per label, and a cell is a (list, label) pair. A query
    probes at least its ``probes`` nearest lists, adding more until they contain as many matching
    items as ``probes`` average-sized lists would. A rare label therefore widens the search instead
    of yielding too few candidates.
    """
    n_centroid_elements, n_labels = lists.agg(
        F.sum(size("centre")), F.max(size("sizes"))
    ).first()
    if n_centroid_elements > BROADCAST_NUMBERS:
        return _nearest_nonempty_cells(queries, lists, n_labels, probes * n_labels + k)
    table = lists.select("list_id", "centre", "sizes").toArrow().sort_by("list_id")
    centroids = unit_rows(to_matrix(table["centre"]))
    sizes = to_matrix(table["sizes"])
    broadcast_lists = queries.sparkSession.sparkContext.broadcast((centroids, sizes))
    min_candidates = max(k + 1, probes * int(sizes.sum()) // len(sizes))

    def select_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in row_chunks(len(batch), broadcast_lists.value[1].size):
                sub_batch = batch[chunk]
                cells = _nearest_cells(
                    sub_batch, *broadcast_lists.value, probes, min_candidates
                )
                yield sub_batch.set_column(
                    sub_batch.schema.get_field_index("cells"), "cells", cells
                )

    return queries.mapInArrow(select_cells, queries.schema.toNullable())


def _sample_initial_centroids(items: DataFrame, fraction: float) -> DataFrame:
    """Deterministically sample ``fraction`` of each region's items, all with distinct directions.

    Each direction is hashed to a value between 0 and 1 (``lot``), and the lowest are selected.
    """

    def hash_directions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Round to four decimals so that scalar multiples of a vector yield only one centroid.
            quantized = np.rint(unit_rows(to_matrix(batch["vector"])) * 10_000).astype(
                np.int64
            )
            hashes = quantized @ np.random.default_rng(0).integers(
                2**63, size=quantized.shape[1]
            )
            yield batch.drop_columns("vector").append_column(
                "lot", hashes / 2**64 + 0.5
            )

    hashed = items.mapInArrow(
        hash_directions, "item_id bigint, region bigint, lot double"
    )
    min_item_id = F.min("item_id").alias("item_id")
    directions = materialize(
        hashed.groupBy("region", "lot").agg(min_item_id, F.count("*").alias("n"))
    )
    quotas = directions.groupBy("region").agg(
        ceil(F.round(F.sum("n") * fraction, 6)).alias("quota"),
        F.count("*").alias("choices"),
    )
    # Prefilter to far more rows than the quota, but few enough to rank in a single task.
    candidates = directions.join(quotas, "region").filter(
        "lot < (2 * quota + 100) / choices"
    )
    rank = row_number().over(Window.partitionBy("region").orderBy("lot"))
    sampled = candidates.withColumn("place", rank).filter("place <= greatest(quota, 1)")
    seeds = items.join(sampled.select("item_id"), "item_id")
    return seeds.selectExpr(
        "item_id AS list_id", "CAST(vector AS ARRAY<DOUBLE>) centre", "region"
    )


def _refine_centroids(
    items: DataFrame, centroids: DataFrame, n_centroid_elements: int
) -> DataFrame:
    """Move centroids to the means of their lists until convergence, with one pass per iteration.

    Every iteration improves the fit, so the loop terminates. Centroids with no items are dropped.
    """

    def truncate_lineage(df: DataFrame) -> DataFrame:
        is_small = n_centroid_elements <= BROADCAST_NUMBERS
        return (
            df.sparkSession.createDataFrame(df.toArrow())
            if is_small
            else materialize(df)
        )

    # The distance is null if a list's vectors sum to zero; its centroid is then left unchanged.
    distance = cosine_distance("centre", "mean")
    unconverged_count = F.sum(
        when(col("distance") > 1 - SETTLED_COSINE, col("size")).otherwise(0)
    )
    centroids = truncate_lineage(centroids)
    while True:
        means = _sum_vectors_per_list(items, centroids, n_centroid_elements).selectExpr(
            "row AS list_id",
            "vector[0] AS size",
            f"transform(slice(vector, 2, size(vector)), x -> x * {_GRAIN}D / vector[0]) AS mean",
        )
        lists = truncate_lineage(
            centroids.join(means, "list_id").withColumn("distance", distance)
        )
        if lists.agg(unconverged_count / F.sum("size")).first()[0] <= 1 - SETTLED_SHARE:
            return lists.select(*centroids.columns)
        centroids = lists.selectExpr(
            "list_id", "nvl2(distance, mean, centre) AS centre", "region"
        )


def _sum_vectors_per_list(
    items: DataFrame, centroids: DataFrame, n_centroid_elements: int
) -> DataFrame:
    """Return a ``vector`` per list (``row``): its size, then the sum of its quantized unit vectors.

    Assignment and summation are fused into one Python step. Separate steps would need two workers
    per task and send every vector back through the executor.
    """

    def quantize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_vector_batches(batches):
            unit_vectors = unit_rows(to_matrix(batch["vector"]))
            with_counts = np.column_stack(
                [np.ones(len(unit_vectors)), np.rint(unit_vectors / _GRAIN)]
            )
            yield pa.record_batch(
                {"row": batch["list_id"], "vector": to_vectors(with_counts)}
            )

    if n_centroid_elements > BROADCAST_NUMBERS:
        assigned = _assign_nearest_centroid(items, centroids, n_centroid_elements)
        return sum_vectors(assigned.select("list_id", "vector"), quantize)
    assign = _make_centroid_assigner(centroids)
    return sum_vectors(
        items.select("vector", "region"), lambda batches: quantize(assign(batches))
    )


def _assign_nearest_centroid(
    items: DataFrame, centroids: DataFrame, n_centroid_elements: int
) -> DataFrame:
    """Add the ``list_id`` and ``similarity`` of the nearest centroid in each item's region."""
    if n_centroid_elements > BROADCAST_NUMBERS:
        queries = items.selectExpr(
            "item_id AS query_id",
            "vector",
            "array(region) AS cells",
            "BIGINT(NULL) AS excluded_id",
        )
        targets = centroids.selectExpr(
            "BIGINT(list_id) item_id", "centre vector", "region cell"
        )
        hits = find_nearest_neighbours(queries, targets, 1, tiled=True)
        assignments = hits.select("query_id", "item_id", col("similarity") / 100)
        return items.join(
            assignments.toDF("item_id", "list_id", "similarity"), "item_id"
        )
    schema = f"{items.schema.toDDL()}, list_id bigint, similarity double"
    return items.mapInArrow(_make_centroid_assigner(centroids), schema)


def _make_centroid_assigner(
    centroids: DataFrame,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Broadcast centroids and return a batch mapper that adds ``list_id`` and ``similarity``."""
    table = centroids.select("list_id", "centre", "region").toArrow().sort_by("list_id")
    ids = table["list_id"].to_numpy()
    unit_vectors = unit_rows(to_matrix(table["centre"]))
    centroid_rows_by_region = group_rows_by_cell(
        table["region"].to_numpy(), np.arange(len(table))
    )
    broadcast_centroids = centroids.sparkSession.sparkContext.broadcast(
        {
            region: (ids[rows], unit_vectors[rows])
            for region, rows in centroid_rows_by_region.items()
        }
    )

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_vector_batches(batches):
            vectors = unit_rows(to_matrix(batch["vector"]))
            assigned_ids = np.empty(len(batch), np.int64)
            similarities = np.empty(len(batch))
            item_rows_by_region = group_rows_by_cell(
                batch["region"].to_numpy(), np.arange(len(batch))
            )
            for region, rows in item_rows_by_region.items():
                list_ids, region_centroids = broadcast_centroids.value[region]
                for chunk in row_chunks(len(rows), len(list_ids)):
                    chunk_rows = rows[chunk]
                    nearest = (vectors[chunk_rows] @ region_centroids.T).argmax(axis=1)
                    assigned_ids[chunk_rows] = list_ids[nearest]
                    similarities[chunk_rows] = (
                        vectors[chunk_rows] * region_centroids[nearest]
                    ).sum(axis=1)
            yield batch.append_column("list_id", assigned_ids).append_column(
                "similarity", similarities
            )

    return assign


def _nearest_nonempty_cells(
    queries: DataFrame, lists: DataFrame, labels: int, n_cells: int
) -> DataFrame:
    """Assign each query the ``n_cells`` nearest non-empty cells with a requested label."""
    label_sizes = lists.select(
        "list_id", "centre", posexplode("sizes").alias("label", "size")
    )
    cells = label_sizes.filter("size > 0").selectExpr(
        f"list_id * {labels}L + label AS item_id",
        "centre AS vector",
        "BIGINT(label) AS cell",
    )
    hits = find_nearest_neighbours(queries, cells, n_cells)
    probe_cells = hits.groupBy("query_id").agg(collect_list("item_id").alias("cells"))
    return queries.drop("cells").join(probe_cells, "query_id")


def _nearest_cells(
    queries: pa.RecordBatch,
    centroids: np.ndarray,
    sizes: np.ndarray,
    probes: int,
    min_candidates: int,
) -> pa.ListArray:
    labels = queries["cells"]
    query_indices = np.repeat(
        np.arange(len(queries)), labels.value_lengths().to_numpy()
    )
    label_mask = np.zeros((len(queries), sizes.shape[1]), dtype=bool)
    label_mask[query_indices, labels.flatten().to_numpy()] = True

    lists_by_distance = np.argsort(
        -(to_matrix(queries["vector"]) @ centroids.T), axis=1
    )
    match_counts = np.take_along_axis(
        label_mask @ sizes.T.astype(float), lists_by_distance, axis=1
    )
    probe_mask = (match_counts.cumsum(axis=1) - match_counts < min_candidates) | (
        np.arange(len(centroids)) < probes
    )

    rows, ranks = np.nonzero(probe_mask)
    list_ids = lists_by_distance[rows, ranks]
    pair_indices, selected_labels = np.nonzero(label_mask[rows] & (sizes[list_ids] > 0))
    offsets = np.searchsorted(rows[pair_indices], np.arange(len(queries) + 1)).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(
        offsets, list_ids[pair_indices] * sizes.shape[1] + selected_labels
    )
