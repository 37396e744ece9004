"""NumPy helpers for vector math inside tasks, since Spark has no native dot product."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

# Maximum elements in one intermediate matrix within a task: 16 MB of doubles.
MAX_WORKING_ELEMENTS = 2_000_000
# Maximum elements of a batch converted to doubles at once, since each step copies them: 2 MB.
MAX_BLOCK_ELEMENTS = 250_000

_Batches = Iterator[pa.RecordBatch]


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length vectors to a float64 matrix with one row per vector."""
    return np.asarray(pc.list_flatten(vectors), dtype=np.float64).reshape(
        len(vectors), -1
    )


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to an Arrow list array."""
    num_rows, num_cols = matrix.shape
    offsets = np.arange(num_rows + 1, dtype=np.int32) * num_cols
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def unit_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving all-zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def row_chunks(num_rows: int, num_cols: int) -> Iterator[slice]:
    """Return row slices sized to keep each chunk within ``MAX_WORKING_ELEMENTS``."""
    chunk_size = max(1, MAX_WORKING_ELEMENTS // max(1, num_cols))
    return (
        slice(start, start + chunk_size) for start in range(0, num_rows, chunk_size)
    )


def split_vector_batches(batches: Iterable[pa.RecordBatch]) -> _Batches:
    """Split batches to keep each ``vector`` column within ``MAX_BLOCK_ELEMENTS``.

    Spark limits batches by row count, so a batch of high-dimensional vectors can be very large.
    """
    for batch in filter(len, batches):
        chunk_size = max(1, MAX_BLOCK_ELEMENTS // max(1, len(batch["vector"][0])))
        yield from (
            batch.slice(start, chunk_size) for start in range(0, len(batch), chunk_size)
        )


def sum_rows_by(
    group_ids: np.ndarray, matrix: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct group ids and the sum of the matrix rows in each group."""
    order = np.argsort(group_ids, kind="stable")
    unique_ids, starts = np.unique(group_ids[order], return_index=True)
    return unique_ids, np.add.reduceat(matrix[order], starts)


def sum_vectors(
    df: DataFrame, map_batches: Callable[[_Batches], _Batches]
) -> DataFrame:
    """Apply ``map_batches`` to ``df`` and sum the resulting ``vector`` column by ``row`` index.

    Each task pre-aggregates its output, so it shuffles only one array per row index.
    """
    schema = "row bigint, vector array<double>"
    partial_sums = df.mapInArrow(
        lambda batches: _sum_batches(map_batches(batches)), schema
    )
    return partial_sums.repartition("row").mapInArrow(_sum_batches, schema)


def aggregate_matrix(
    df: DataFrame,
    shape: tuple[int, int],
    accumulate: Callable[[np.ndarray, pa.RecordBatch], None],
) -> np.ndarray:
    """Aggregate ``df`` into a matrix; ``accumulate`` adds one batch's contribution in place.

    Only the final, model-sized matrix is collected. Its size is independent of the row count.
    """

    def aggregate_partition(batches: _Batches) -> _Batches:
        sums = np.zeros(shape)
        for batch in batches:
            accumulate(sums, batch)
        nonzero_rows = np.flatnonzero(sums.any(axis=1))
        yield pa.record_batch(
            {"row": nonzero_rows, "vector": to_vectors(sums[nonzero_rows])}
        )

    row_sums = sum_vectors(df, aggregate_partition).toArrow()
    matrix = np.zeros(shape)
    if len(row_sums):
        matrix[row_sums["row"].to_numpy()] = to_matrix(row_sums["vector"])
    return matrix


def _sum_batches(batches: _Batches) -> _Batches:
    def merge_batches(partials: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        table = pa.Table.from_batches(partials)
        row_indices, sums = sum_rows_by(
            table["row"].to_numpy(), to_matrix(table["vector"])
        )
        return [pa.record_batch([row_indices, to_vectors(sums)], schema=table.schema)]

    buffer = []
    for batch in filter(len, batches):
        buffer.append(batch)
        # Merge only once the buffered row count has doubled, to keep the total work linear.
        if sum(map(len, buffer)) > 2 * len(buffer[0]):
            buffer = merge_batches(buffer)
    yield from merge_batches(buffer) if buffer else ()
