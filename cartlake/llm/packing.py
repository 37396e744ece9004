"""Pack tokenized documents into fixed-length training sequences.

Each partition streams its documents through a bounded number of open bins. Each piece goes into the
best-fitting bin; if none has space, the fullest bin is closed and a new one is opened (Csirik and
Johnson, "Bounded space on-line bin packing: best is better than first", 2001). Bins still open at
the end are merged with those of neighbouring partitions, so only these leftovers are shuffled.
A document is split only if it exceeds the sequence length.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from itertools import count
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    lit,
    make_valid_utf8,
    rpad,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cartlake.llm import arrays
from cartlake.llm.frames import stage
from cartlake.llm.tokens import BatchTokenizer, broadcast_tokenizer

PARTITIONS_PER_MERGE = 4
TEXT_BYTES_PER_BATCH = 2**22
TOKEN_ID_DTYPE = np.dtype("<u4")

_INTEGER_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
_PIECE_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _INTEGER_COLUMNS), ("ids", pa.binary())]
)


class Piece(NamedTuple):
    """A span of ``length`` token ids from a document, beginning at offset ``start``."""

    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes


class BestFitPacker:
    """Online best-fit bin packer with at most ``limit`` open bins (unfinished sequences)."""

    def __init__(self, capacity: int, limit: int):
        self._capacity, self._limit = capacity, limit
        self._by_room: list[tuple[int, int, list[Piece]]] = []
        self._ages = count()

    def place(self, piece: Piece) -> list[list[Piece]]:
        """Add a piece to the best-fitting bin, and return any bins closed as a result."""
        idx = bisect_left(self._by_room, (piece.length,))
        if idx < len(self._by_room):
            free_space, creation_order, pieces = self._by_room.pop(idx)
        else:
            free_space = self._capacity
            creation_order = next(self._ages)
            pieces = []
        pieces.append(piece)
        if free_space == piece.length:
            return [pieces]
        closed_bins = (
            [self._by_room.pop(0)[2]] if len(self._by_room) == self._limit else []
        )
        insort(self._by_room, (free_space - piece.length, creation_order, pieces))
        return closed_bins

    def leftovers(self) -> list[list[Piece]]:
        """Return the bins that are still open, fullest first."""
        return [pieces for _, _, pieces in self._by_room]


def pack(
    docs: DataFrame,
    tokenizer_file: str | Path,
    *,
    end_id: int,
    sequence_length: int = 2048,
    open_windows: int = 128,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with its position in a sequence.

    A document is encoded as its token ids followed by ``end_id``, for ``doc_tokens`` in total. A
    piece holds ``length`` of them beginning at ``start``, stored in ``ids`` as little-endian
    uint32, and is placed at ``offset`` in sequence ``sequence_id``. Offsets are contiguous;
    sequence ids are not. Each partition keeps at most ``open_windows`` bins open.

    Every token belongs to exactly one piece. A null or empty text yields only the end id, and a
    long text fills as many whole sequences as possible. Every row is packed, including duplicates
    and rows with a null id. Best-fit ties go to the oldest bin. Invalid UTF-8 is replaced with
    U+FFFD. Other columns are ignored, and empty input yields no pieces.
    """
    if sequence_length < 1 or open_windows < 1:
        raise ValueError("sequence_length and open_windows must be positive.")
    get_tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = BestFitPacker(sequence_length, open_windows)
        sequence_ids = _generate_sequence_ids(2 * TaskContext.get().partitionId())
        for batch in arrays.split_batches(batches, "text", TEXT_BYTES_PER_BATCH):
            pieces = _pieces(batch, get_tokenizer(), end_id, sequence_length)
            yield _rows(
                (closed_bin for piece in pieces for closed_bin in packer.place(piece)),
                sequence_ids,
            )
        yield _rows(packer.leftovers(), iter(()))

    def repack_leftovers(group_key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        pieces = [Piece(**row) for row in rows.select(Piece._fields).to_pylist()]
        pieces.sort(key=lambda piece: (-piece.length, piece.doc_id is None, piece))
        packer = BestFitPacker(sequence_length, len(pieces))
        closed_bins = [
            closed_bin for piece in pieces for closed_bin in packer.place(piece)
        ]
        sequence_ids = _generate_sequence_ids(2 * group_key[0].as_py() + 1)
        return pa.table(_rows(closed_bins + packer.leftovers(), sequence_ids))

    schema = from_arrow_schema(_PIECE_SCHEMA)
    text = make_valid_utf8(coalesce(col(text_column).cast("string"), lit("")))
    texts = docs.select(col(id_column).cast("long").alias("doc_id"), text.alias("text"))
    merge_group = floor(spark_partition_id() / PARTITIONS_PER_MERGE)
    packed = stage(
        texts.mapInArrow(pack_partition, schema).withColumn("merge_group", merge_group)
    )
    repacked = (
        packed.where("sequence_id IS NULL")
        .groupBy("merge_group")
        .applyInArrow(repack_leftovers, schema)
    )
    return (
        packed.where("sequence_id IS NOT NULL")
        .drop("merge_group")
        .unionByName(repacked)
    )


def build_sequences(
    pieces: DataFrame, *, pad_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Return one row per sequence, with its piece offsets and ``ids`` padded to the full length.

    A sequence whose ``n_tokens`` is a power of two can be batched as is, so it is not padded.
    """
    sorted_pieces = array_sort(collect_list(struct("offset", "ids"))).alias("parts")
    n_tokens = col("n_tokens")
    padded_length = when(bit_count(n_tokens) == 1, n_tokens).otherwise(sequence_length)
    concatenated_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padding = lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes())
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces, F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            "n_tokens",
            col("parts.offset").alias("piece_offsets"),
            rpad(
                concatenated_ids,
                (padded_length * TOKEN_ID_DTYPE.itemsize).cast("int"),
                padding,
            ).alias("ids"),
        )
    )


def _pieces(
    batch: pa.RecordBatch, tokenizer: BatchTokenizer, end_id: int, capacity: int
) -> Iterator[Piece]:
    ids, offsets = tokenizer.encode(batch["text"])
    ids = np.insert(ids, offsets[1:], end_id).astype(TOKEN_ID_DTYPE, copy=False)
    bounds = (offsets + np.arange(len(offsets))).tolist()
    for doc_id, doc_start, doc_end in zip(
        batch["doc_id"].to_pylist(), bounds, bounds[1:]
    ):
        for start in range(doc_start, doc_end, capacity):
            piece_ids = ids[start : min(start + capacity, doc_end)]
            yield Piece(
                doc_id,
                start - doc_start,
                len(piece_ids),
                doc_end - doc_start,
                piece_ids.tobytes(),
            )


def _generate_sequence_ids(packer_id: int) -> Iterator[int]:
    """Generate sequence ids. Partitions use even packer ids and merges odd, to avoid collisions."""
    return count(packer_id << 32)


def _rows(bins: Iterable[list[Piece]], sequence_ids: Iterator[int]) -> pa.RecordBatch:
    """Flatten bins to one row per piece. The sequence id is null once ``sequence_ids`` is exhausted."""
    rows = []
    for pieces in bins:
        sequence_id, offset = next(sequence_ids, None), 0
        for piece in pieces:
            rows.append((*piece[:-1], sequence_id, offset, piece.ids))
            offset += piece.length
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(_PIECE_SCHEMA)))
