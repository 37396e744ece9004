"""Approximate maximum inner product search (MIPS) over learned partitions.

A classifier trained on a bounded sample (``routing``) assigns each vector to one partition and
routes each query to its most probable partitions, where candidates are ranked exactly. The number
of probes is calibrated against brute-force search when the index is built. Partitions are searched
in tiles of bounded size, which spreads large or frequently probed ones across tasks to limit skew.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    desc,
    exists,
    explode,
    flatten,
    greatest,
    isnotnull,
    isnull,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    xxhash64,
)

from cartlake.llm import arrays
from cartlake.llm.frames import Workspace, stage
from cartlake.llm.routing import Router, partition_graph, fit_router

GRAPH_DEGREE = 10
MIN_SAMPLE = 10_000
MIN_SAMPLE_PER_PARTITION = 32
SCORES_AT_ONCE = 2**21
LISTS_PER_MERGE = 256

_ROWS = "id long, vector array<double>, partition int"
_HITS = "query_id long, hits array<struct<cost: double, id: long>>"
_RESULT = "query_id long, rank int, vec_id long, score double"


@dataclass
class LearnedIndex:
    """A partitioned vector index and its router.

    ``rows`` has ``id``, ``vector`` and ``partition`` columns. ``recall`` was measured at ``probes``.
    """

    rows: DataFrame
    router: Router
    sizes: np.ndarray
    probes: int = 1
    recall: float = 1.0

    @property
    def dimension(self) -> int:
        return len(self.router.weights)


def build_index(
    vectors: DataFrame,
    k: int = 20,
    *,
    target_recall: float = 0.95,
    max_sample: int = 150_000,
    test_queries: int = 500,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> LearnedIndex:
    """Index all valid vectors and calibrate the probe count to reach ``target_recall`` at ``k``.

    The index has about ``sqrt(n_rows) / 2`` partitions. They are learned from a sample of 32
    vectors per partition, with a minimum of 10,000 and capped at ``max_sample``, whose default is
    enough for 4,096 partitions. Recall is measured with at most ``test_queries`` vectors against
    all rows.

    A row is dropped if its id is null, or if its vector is null, all zeros, has a non-finite
    element or differs from the most common length. Rows are deduplicated by id, keeping the
    lexicographically smallest vector. Other columns are ignored. An empty index returns no results.
    """
    spark = vectors.sparkSession
    with Workspace(spark, "neighbours") as workspace:
        valid_rows = workspace.stage(
            _select_valid_vectors(vectors, id_column, vector_column)
        )
        length_counts = valid_rows.groupBy(F.size("vector").alias("length")).count()
        dimension, n_rows = length_counts.orderBy(desc("count"), "length").first() or (
            0,
            0,
        )
        if not n_rows:
            rows = spark.createDataFrame([], _ROWS)
            return LearnedIndex(
                rows, Router(np.zeros((0, 1)), np.zeros(1)), np.zeros(1, int)
            )
        valid_rows = valid_rows.filter(F.size("vector") == dimension)
        target_partitions = math.sqrt(n_rows) / 2
        sample_size = min(
            max_sample,
            max(MIN_SAMPLE, math.ceil(target_partitions * MIN_SAMPLE_PER_PARTITION)),
        )
        sample = np.unique(
            _to_matrix(_sample_rows(valid_rows, n_rows, sample_size, seed)["vector"]),
            axis=0,
        )
        n_partitions = max(
            1, min(target_partitions, len(sample) / MIN_SAMPLE_PER_PARTITION)
        )
        graph = _build_knn_graph(spark, sample)
        labels = partition_graph(graph, int(math.log2(n_partitions)), seed)
        router = fit_router(sample, graph, labels, seed)

        @arrow_udf("int")
        def assign_partition(column: pa.Array) -> pa.Array:
            predictions = [
                router.logits(batch).argmax(axis=1)
                for batch in _iter_routing_batches(column, router)
            ]
            return pa.array(np.concatenate(predictions), pa.int32())

        rows = stage(valid_rows.withColumn("partition", assign_partition("vector")))
    index = LearnedIndex(rows, router, _count_per_partition(rows, len(router.bias)))
    return _calibrate_probes(
        index, _sample_rows(rows, n_rows, test_queries, seed + 1), k, target_recall
    )


def search(
    index: LearnedIndex,
    queries: DataFrame,
    k: int = 20,
    *,
    probes: int | None = None,
    tile_rows: int = 8192,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each query.

    The result has ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. The score is the
    double-precision inner product of the original vectors, with ties broken by the smaller id. A
    query never matches the row with its own id. Extra partitions are probed if needed to get ``k``
    candidates. Queries that fail the validation applied to indexed rows return no results.
    """
    router, sizes, probes = index.router, index.sizes, probes or index.probes
    if not sizes.any():
        return queries.sparkSession.createDataFrame([], _RESULT)

    def select_partitions(vectors: np.ndarray) -> pa.Array:
        ranking = router.ranking(vectors)
        rows_before = np.cumsum(sizes[ranking], axis=1) - sizes[ranking]
        is_probed = ((np.arange(len(sizes)) < probes) | (rows_before <= k)) & (
            sizes[ranking] > 0
        )
        offsets = arrays.lengths_to_offsets(is_probed.sum(axis=1))
        return pa.ListArray.from_arrays(offsets, ranking[is_probed].astype(np.int32))

    @arrow_udf("array<int>")
    def route(column: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            list(map(select_partitions, _iter_routing_batches(column, router)))
        )

    def search_tile(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        return pa.table(_top_k_hit_lists(query_table, candidate_table, k))

    valid_queries = _select_valid_vectors(queries, id_column, vector_column).filter(
        F.size("vector") == index.dimension
    )
    routed = stage(valid_queries.withColumn("partition", route("vector")))
    routed = routed.withColumn("partition", explode("partition"))
    n_row_blocks, n_query_blocks = (
        lit(np.ceil(counts / tile_rows).astype(np.int32))[col("partition")]
        for counts in (sizes, _count_per_partition(routed, len(sizes)))
    )
    tiled_queries = _assign_tiles(
        routed, "query_block", n_query_blocks, "row_block", n_row_blocks
    )
    tiled_rows = _assign_tiles(
        index.rows, "row_block", n_row_blocks, "query_block", n_query_blocks
    )
    tile_keys = ["partition", "row_block", "query_block"]
    hit_lists = (
        tiled_queries.groupBy(tile_keys)
        .cogroup(tiled_rows.groupBy(tile_keys))
        .applyInArrow(search_tile, _HITS)
    )
    return _merge_top_k(hit_lists, k, int(np.ceil(sizes / tile_rows).sum()))


def write_index(index: LearnedIndex, path: str) -> None:
    """Write an index to a new path as partitioned Parquet. The router is written last."""
    index.rows.hint("rebalance", "partition").write.partitionBy("partition").parquet(
        f"{path}/rows"
    )
    columns = {
        "partition": np.arange(len(index.sizes)),
        "weights": pa.array(list(index.router.weights.T), pa.list_(pa.float64())),
        "bias": index.router.bias,
        "size": index.sizes,
    }
    calibration = {"probes": lit(index.probes), "recall": lit(index.recall)}
    router_df = index.rows.sparkSession.createDataFrame(pa.table(columns)).withColumns(
        calibration
    )
    router_df.coalesce(1).write.parquet(f"{path}/router")


def read_index(spark: SparkSession, path: str) -> LearnedIndex:
    """Load a stored index. Searches read only the directories of the partitions they probe."""
    router_table = spark.read.parquet(f"{path}/router").toArrow().sort_by("partition")
    router = Router(
        _to_matrix(router_table["weights"]).T, router_table["bias"].to_numpy()
    )
    sizes = router_table["size"].to_numpy()
    rows = (
        spark.read.parquet(f"{path}/rows")
        if sizes.any()
        else spark.createDataFrame([], _ROWS)
    )
    probes, recall = (router_table[name][0].as_py() for name in ("probes", "recall"))
    return LearnedIndex(rows, router, sizes, probes, recall)


def _select_valid_vectors(
    vectors: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    is_float = dict(vectors.dtypes)[vector_column] == "array<float>"
    vector = col(vector_column).cast("array<float>" if is_float else "array<double>")
    rows = vectors.select(
        col(id_column).cast("long").alias("id"), vector.alias("vector")
    )
    # Spark orders NaN above infinity, so the upper bound below also rejects NaN.
    max_abs = greatest(array_max("vector"), -array_min("vector"))
    is_valid = (max_abs > 0) & (max_abs < math.inf) & ~exists("vector", isnull)
    return (
        rows.filter(isnotnull("id") & is_valid)
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )


def _sample_rows(rows: DataFrame, n_rows: int, size: int, seed: int) -> pa.Table:
    """Deterministically sample at most ``size`` rows, regardless of the input partitioning."""
    draw = pmod(xxhash64(lit(seed), "id"), lit(2**40)) / 2**40
    oversampled = rows.select("id", "vector").filter(draw < (1.2 * size + 50) / n_rows)
    return oversampled.orderBy(draw, "id").limit(size).toArrow()


def _count_per_partition(rows: DataFrame, n_partitions: int) -> np.ndarray:
    counts = dict(rows.groupBy("partition").count().collect())
    return np.array([counts.get(partition, 0) for partition in range(n_partitions)])


def _build_knn_graph(spark: SparkSession, sample: np.ndarray) -> np.ndarray:
    """Return the indices of each sample vector's nearest neighbours, excluding itself."""
    degree = min(GRAPH_DEGREE, len(sample) - 1)
    sample_bc = spark.sparkContext.broadcast(sample)

    def find_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = batch["id"].to_numpy()
            all_nodes = np.arange(len(sample_bc.value))
            query_idx, neighbours, _ = _search_top_k(
                nodes, sample_bc.value[nodes], all_nodes, sample_bc.value, degree
            )
            yield pa.record_batch({"node": nodes[query_idx], "neighbour": neighbours})

    edges = (
        spark.range(len(sample))
        .mapInArrow(find_edges, "node long, neighbour long")
        .toArrow()
    )
    edges = edges.sort_by([("node", "ascending"), ("neighbour", "ascending")])
    return edges["neighbour"].to_numpy().reshape(len(sample), degree)


def _calibrate_probes(
    index: LearnedIndex, test_queries: pa.Table, k: int, target: float
) -> LearnedIndex:
    """Return the index with the fewest probes whose recall is two standard errors above the target."""
    queries_bc = index.rows.sparkSession.sparkContext.broadcast(test_queries)

    def brute_force_search(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _top_k_hit_lists(queries_bc.value, pa.table(batch), k) for batch in batches
        )

    ground_truth = _merge_top_k(
        index.rows.mapInArrow(brute_force_search, _HITS),
        k,
        int(index.sizes.sum()) // 1000,
    )
    true_neighbours = index.rows.join(
        broadcast(ground_truth), col("id") == col("vec_id")
    )
    query_id, partition = map(
        np.asarray, true_neighbours.select("query_id", "partition").toArrow().columns
    )
    if not len(query_id):
        return index
    test_queries = test_queries.sort_by("id")
    query_idx = np.searchsorted(test_queries["id"].to_numpy(), query_id)
    partition_ranks = index.router.ranking(_to_matrix(test_queries["vector"])).argsort(
        axis=1
    )
    hit_counts = np.zeros(partition_ranks.shape)
    np.add.at(hit_counts, (query_idx, partition_ranks[query_idx, partition]), 1)
    recalls = hit_counts.cumsum(axis=1) / hit_counts.sum(axis=1, keepdims=True)
    lower_bounds = recalls.mean(axis=0) - 2 * recalls.std(axis=0) / math.sqrt(
        len(test_queries)
    )
    last_probe = int(np.argmax(lower_bounds >= min(target, 1)))
    return replace(
        index, probes=last_probe + 1, recall=float(recalls[:, last_probe].mean())
    )


def _assign_tiles(
    rows: DataFrame,
    block_column: str,
    n_blocks: Column,
    other_column: str,
    n_other_blocks: Column,
) -> DataFrame:
    """Hash each row into one block, and replicate it for every block on the other side."""
    return rows.filter(n_other_blocks > 0).select(
        "id",
        "vector",
        "partition",
        pmod(xxhash64("id"), n_blocks).cast("int").alias(block_column),
        explode(sequence(lit(0), n_other_blocks - 1)).alias(other_column),
    )


def _merge_top_k(hit_lists: DataFrame, k: int, n_lists: int) -> DataFrame:
    """Merge about ``n_lists`` hit lists per query into its top ``k``, in rounds of bounded fan-in."""
    top_k = F.slice(sort_array(flatten(collect_list("hits"))), 1, k).alias("hits")
    while n_lists > LISTS_PER_MERGE:
        n_lists = math.ceil(n_lists / LISTS_PER_MERGE)
        hit_lists = hit_lists.groupBy(
            "query_id", pmod(xxhash64("hits.id"), lit(n_lists))
        ).agg(top_k)
    hits = (
        hit_lists.groupBy("query_id").agg(top_k).select("query_id", posexplode("hits"))
    )
    return hits.selectExpr(
        "query_id", "pos + 1 rank", "col.id vec_id", "0 - col.cost score"
    )


def _to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = column.flatten().to_numpy().astype(np.float64)
    return values.reshape(len(column), len(values) // max(1, len(column)))


def _iter_routing_batches(column: pa.Array, router: Router) -> Iterator[np.ndarray]:
    """Yield the vectors in batches small enough for all their partition scores to fit in memory."""
    for batch_slice in arrays.slice_by_size(
        np.full(len(column), len(router.bias)), SCORES_AT_ONCE
    ):
        yield _to_matrix(column[batch_slice])


def _top_k_hit_lists(
    query_table: pa.Table, candidate_table: pa.Table, k: int
) -> pa.RecordBatch:
    """Return one row per query with its top ``k`` candidates as (negated score, id) structs."""
    query_ids = query_table["id"].to_numpy()
    ids = candidate_table["id"].to_numpy()
    queries = _to_matrix(query_table["vector"])
    vectors = _to_matrix(candidate_table["vector"])
    query_idx, hit_ids, scores = _search_top_k(query_ids, queries, ids, vectors, k)
    hits = pa.StructArray.from_arrays([-scores, hit_ids], ["cost", "id"])
    offsets = arrays.lengths_to_offsets(
        np.bincount(query_idx, minlength=len(query_ids))
    )
    return pa.record_batch(
        {"query_id": query_ids, "hits": pa.ListArray.from_arrays(offsets, hits)}
    )


def _search_top_k(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> tuple[np.ndarray, ...]:
    """Return the query index, id and score of each exact top-k hit, sorted by query and rank."""
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if not len(ids):
        return results[0]
    # Duplicate vectors tie for every query, so only their k + 1 smallest ids can be hits.
    row_bounds = np.arange(len(ids) + 1) * vectors[0].nbytes
    vector_codes, _ = arrays.dictionary_encode(
        arrays.to_binary_array(vectors.ravel(), row_bounds)
    )
    order = np.lexsort((ids, vector_codes))
    order = order[arrays.positions_in_runs(vector_codes[order]) <= k]
    ids, vectors = ids[order], vectors[order]
    tolerance = (
        4
        * np.finfo(float).eps
        * vectors.shape[1]
        * np.linalg.norm(vectors, axis=1).max()
    )
    for batch_slice in arrays.slice_by_size(
        np.full(len(queries), len(ids)), SCORES_AT_ONCE
    ):
        approx_scores = queries[batch_slice] @ vectors.T
        kth = max(0, len(ids) - k - 1)
        threshold = np.partition(approx_scores, kth, axis=1)[:, kth]
        threshold -= tolerance * np.linalg.norm(queries[batch_slice], axis=1)
        query_idx, candidate_idx = np.nonzero(
            (approx_scores >= threshold[:, None])
            & (query_ids[batch_slice, None] != ids)
        )
        query_idx += batch_slice.start
        # Rescore in a fixed summation order, because a matrix product's order depends on the tile.
        scores = np.zeros(len(query_idx))
        for query_coords, vector_coords in zip(queries.T, vectors.T):
            scores += query_coords[query_idx] * vector_coords[candidate_idx]
        order = np.lexsort((ids[candidate_idx], -scores, query_idx))
        order = order[arrays.positions_in_runs(query_idx[order]) < k]
        results.append((query_idx[order], ids[candidate_idx[order]], scores[order]))
    return tuple(map(np.concatenate, zip(*results)))
