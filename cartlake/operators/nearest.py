"""Exact cosine nearest-neighbour search without materializing a query-item cross join.

Items are assigned to numbered cells, and each query lists the cells it probes. A plain search has
one cell, a filtered search one per filter value, and an indexed search one per inverted list. Tasks
score by matrix multiplication and emit only their top hits per query, which Spark ranks globally.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from cartlake.functions.vectors import DIMENSION, is_valid_vector
from cartlake.operators.matrices import (
    split_vector_batches,
    row_chunks,
    to_matrix,
    unit_rows,
)
from cartlake.operators.skew import top_n_per_key
from cartlake.sources.scratch import materialize

# Queries totalling at most this many elements (32 MB) are broadcast to avoid shuffling the items.
BROADCAST_NUMBERS = 4_000_000
# Above that, each cell's queries and items are split into blocks of about this many elements.
TILE_NUMBERS = 2_000_000

_HITS = "query_id bigint, item_id bigint, similarity double"


def to_search_items(
    rows: DataFrame,
    key: str,
    vector: str,
    dimension: int = DIMENSION,
    cell: Column | int = 0,
) -> DataFrame:
    """Convert rows with a valid vector to search items."""
    return rows.filter(is_valid_vector(vector, dimension)).select(
        col(key).alias("item_id"),
        col(vector).alias("vector"),
        lit(cell).cast("bigint").alias("cell"),
    )


def to_search_queries(
    rows: DataFrame,
    key: str,
    vector: str,
    dimension: int = DIMENSION,
    cells: Column | None = None,
    exclude: str | None = None,
) -> DataFrame:
    """Convert rows with a valid vector to queries. Each skips the item id in column ``exclude``."""
    return rows.filter(is_valid_vector(vector, dimension)).select(
        col(key).alias("query_id"),
        col(vector).alias("vector"),
        (lit([0]) if cells is None else cells).cast("array<bigint>").alias("cells"),
        (col(exclude) if exclude else lit(None)).cast("bigint").alias("excluded_id"),
    )


def find_nearest_neighbours(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    decimals: int | None = None,
    tiled: bool = False,
) -> DataFrame:
    """Return the top ``k`` items per query as query_id, item_id, similarity and hit_rank.

    Similarity is 100 times the cosine, rounded before ranking if ``decimals`` is given. Ties are
    broken by lowest item id. The total query size determines whether to broadcast or tile; set
    ``tiled`` to skip that check and force tiling when the queries are a whole table.
    """
    element_count = queries.agg(F.sum(size("vector") + size("cells")))
    use_broadcast = not tiled and (element_count.first()[0] or 0) <= BROADCAST_NUMBERS
    search = _search_by_partition if use_broadcast else _search_by_tile
    hits = search(queries, items.select("item_id", "vector", "cell"), k, decimals)
    return top_n_per_key(
        hits, "query_id", [desc("similarity"), "item_id"], k, "hit_rank"
    )


def _search_by_partition(
    queries: DataFrame, items: DataFrame, k: int, decimals: int | None
) -> DataFrame:
    broadcast_queries = queries.sparkSession.sparkContext.broadcast(queries.toArrow())

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if broadcast_queries.value.num_rows:
            yield from _search_batches(
                broadcast_queries.value, batches, k, decimals
            ).to_batches()

    return items.mapInArrow(search_partition, _HITS)


def _search_by_tile(
    queries: DataFrame, items: DataFrame, k: int, decimals: int | None
) -> DataFrame:
    probes = queries.withColumn("cell", explode("cells")).withColumn(
        "cells", array("cell")
    )
    num_blocks = ceil(F.sum(size("vector")) / TILE_NUMBERS)
    block_counts = materialize(
        probes.groupBy("cell")
        .agg(num_blocks.alias("query_blocks"))
        .join(items.groupBy("cell").agg(num_blocks.alias("item_blocks")), "cell")
    )

    def group_by_tile(rows: DataFrame, side: str, other_side: str) -> GroupedData:
        """Hash each row to one block of its side and replicate it to every block of the other."""
        own_block = pmod(xxhash64(f"{side}_id"), col(f"{side}_blocks"))
        other_blocks = sequence(lit(0).cast("bigint"), col(f"{other_side}_blocks") - 1)
        return (
            rows.join(block_counts, "cell")
            .withColumn(f"{side}_block", own_block)
            .withColumn(f"{other_side}_block", explode(other_blocks))
            .select(*rows.columns, "query_block", "item_block")
            .groupBy("cell", "query_block", "item_block")
        )

    def search_tile(tile_queries: pa.Table, tile_items: pa.Table) -> pa.Table:
        batches = tile_items.to_batches() if tile_queries.num_rows else []
        return _search_batches(tile_queries, batches, k, decimals)

    cogrouped = group_by_tile(probes, "query", "item").cogroup(
        group_by_tile(items, "item", "query")
    )
    return cogrouped.applyInArrow(search_tile, _HITS)


class _Hits(NamedTuple):
    """Parallel arrays of query row index, item id and similarity."""

    query: np.ndarray
    item_id: np.ndarray
    similarity: np.ndarray


def _best(partial_hits: list[_Hits], k: int) -> _Hits:
    query_idx, item_id, similarity = (
        np.concatenate(arrays) for arrays in zip(*partial_hits, strict=True)
    )
    order = np.lexsort((item_id, -similarity, query_idx))
    rank = np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order])
    top_k_idx = order[rank < k]
    return _Hits(query_idx[top_k_idx], item_id[top_k_idx], similarity[top_k_idx])


def group_rows_by_cell(cells: np.ndarray, rows: np.ndarray) -> dict[int, np.ndarray]:
    """Group the row indices in ``rows`` by the corresponding entry of ``cells``."""
    order = np.argsort(cells, kind="stable")
    unique_cells, starts = np.unique(cells[order], return_index=True)
    return dict(
        zip(unique_cells.tolist(), np.split(rows[order], starts)[1:], strict=True)
    )


def _search_batches(
    queries: pa.Table, batches: Iterable[pa.RecordBatch], k: int, decimals: int | None
) -> pa.Table:
    """Return the top ``k`` hits per query across item batches, scoring one block at a time."""
    cells = queries["cells"].combine_chunks()
    queries_by_cell = group_rows_by_cell(
        cells.flatten().to_numpy(), cells.value_parent_indices().to_numpy()
    )
    has_exclusion = np.asarray(pc.is_valid(queries["excluded_id"]))
    excluded_ids = queries["excluded_id"].fill_null(0).to_numpy()
    query_vectors = to_matrix(queries["vector"]) if queries.num_rows else None

    top_hits = _Hits(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
    for batch in split_vector_batches(batches):
        item_ids = batch["item_id"].to_numpy()
        item_vectors = to_matrix(batch["vector"])
        items_by_cell = group_rows_by_cell(
            batch["cell"].to_numpy(), np.arange(len(batch))
        )
        partial_hits = [top_hits]
        for cell in items_by_cell.keys() & queries_by_cell.keys():
            cell_item_ids = item_ids[items_by_cell[cell]]
            cell_vectors = item_vectors[items_by_cell[cell]]
            for chunk in row_chunks(len(queries_by_cell[cell]), len(cell_item_ids)):
                query_rows = queries_by_cell[cell][chunk]
                # Fetch k + 1 candidates in case the query's excluded item is among them.
                query_pos, item_pos, scores = _top_k_candidates(
                    query_vectors[query_rows], cell_vectors, k + 1, decimals
                )
                query_idx = query_rows[query_pos]
                item_id = cell_item_ids[item_pos]
                allowed = ~has_exclusion[query_idx] | (
                    excluded_ids[query_idx] != item_id
                )
                partial_hits.append(
                    _best(
                        [_Hits(query_idx[allowed], item_id[allowed], scores[allowed])],
                        k,
                    )
                )
        top_hits = _best(partial_hits, k)
    query_ids = queries["query_id"].to_numpy()[top_hits.query]
    return pa.table(
        {
            "query_id": query_ids,
            "item_id": top_hits.item_id,
            "similarity": top_hits.similarity,
        }
    )


def _top_k_candidates(
    queries: np.ndarray, items: np.ndarray, k: int, decimals: int | None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query index, item index and similarity for each query's top ``k`` and possible ties.

    Candidates come from a matrix product, whose floating-point error depends on row position. They
    are rescored pairwise so that identical vectors tie exactly wherever they are stored.
    """
    cosines = unit_rows(queries) @ unit_rows(items).T
    kth = max(len(items) - k, 0)
    tolerance = 1e-12 if decimals is None else 1e-12 + 10.0 ** -(decimals + 2)
    thresholds = np.partition(cosines, kth, axis=1)[:, kth] - tolerance
    query_idx, item_idx = np.nonzero(cosines >= thresholds[:, None])

    scores = np.empty(len(query_idx))
    for chunk in row_chunks(len(query_idx), items.shape[1]):
        a = queries[query_idx[chunk]]
        b = items[item_idx[chunk]]
        scores[chunk] = 100 * (
            (a * b).sum(1) / np.sqrt((a * a).sum(1) * (b * b).sum(1))
        )
    return (
        query_idx,
        item_idx,
        scores if decimals is None else _round_half_away_from_zero(scores, decimals),
    )


def _round_half_away_from_zero(values: np.ndarray, decimals: int) -> np.ndarray:
    """Round halves away from zero, with an epsilon to absorb floating-point error at the half."""
    scale = 10.0**decimals
    return np.sign(values) * np.floor(np.abs(values) * scale + 0.5 + 1e-9) / scale + 0.0
