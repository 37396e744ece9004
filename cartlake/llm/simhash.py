"""Near-duplicate detection using SimHash fingerprints and multi-index hashing.

Fingerprints are split into segments, each with its own lookup table. Two fingerprints that differ
in few bits differ in even fewer within at least one segment, so probing a small Hamming ball around
every segment value finds all close pairs (Norouzi, Punjani and Fleet, "Fast search in Hamming
space with multi-index hashing", 2012). Candidate pairs are verified on all 64 bits.

Fingerprints are deduplicated before indexing. Buckets are shuffled in blocks of bounded size, and
each task emits only enough edges to preserve connectivity. Where a skewed bucket would still need
too many comparisons, its fingerprints are linked through Hamming balls over all 64 bits instead, so
the cost of a large near-duplicate cluster grows linearly with its size.
"""

from collections.abc import Iterable, Iterator
from itertools import combinations, islice, repeat
from math import comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    lit,
    pmod,
    posexplode,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from cartlake.llm import arrays
from cartlake.llm.components import (
    EDGE_SCHEMA,
    find_component_roots,
    reduce_to_star_edges,
)
from cartlake.llm.frames import Workspace, stage, unique_column_name, utf8_bytes
from cartlake.operators.tables import union_by_name

BITS = 64
HASH_SEED = 42
SHINGLES_AT_ONCE = 2**16 - 1
COMPARISONS_AT_ONCE = 2**19
MAX_COMPARISONS_IN_JOIN = 2**10
# Shuffling a row costs about as much as this many comparisons inside a task.
COMPARISONS_PER_MIDPOINT = 20


class Segment(NamedTuple):
    """A range of ``width`` bits starting at ``shift``, searched within Hamming distance ``radius``."""

    shift: int
    width: int
    radius: int

    def ball(self) -> np.ndarray:
        """Return the XOR masks, as longs, that enumerate the Hamming ball around a value."""
        bit_combinations = (
            combinations(range(self.width), size) for size in range(self.radius + 1)
        )
        masks = [
            sum(1 << bit for bit in bits)
            for group in bit_combinations
            for bits in group
        ]
        return np.array(masks, np.uint64).view(np.int64)

    def ball_size(self) -> int:
        """Return the number of masks in the Hamming ball."""
        return sum(comb(self.width, size) for size in range(self.radius + 1))


def fingerprint(text_column: str, shingle_words: int = 4) -> Column:
    """Return the 64-bit SimHash of a text column as a long.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. ASCII letters are
    lowercased and every occurrence of a shingle counts. A text with fewer than ``shingle_words``
    words is a single shingle, and a null or blank text has fingerprint zero.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_simhash(text.as_py(), shingle_words) for text in texts],
            pa.int64(),
        )

    return simhash(utf8_bytes(text_column))


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row.

    Fingerprints within Hamming distance ``max_distance`` are linked, and ``component_id`` is the
    smallest ID in the connected component. Texts are never truncated; null and blank texts are
    linked like any others. Duplicate rows are preserved. Rows with a null ID are linked too, but
    never supply the component ID. Other columns are ignored.
    """
    columns = col(id_column).cast("long"), fingerprint(text_column, shingle_words)
    fingerprints = stage(docs.select(*columns).toDF("doc_id", "fingerprint"))
    min_labels = min_label_per_component(fingerprints, col("doc_id"), max_distance)
    return fingerprints.join(min_labels, "fingerprint").select(
        "doc_id", "fingerprint", col("smallest").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per component of ``find_near_duplicates``.

    The row with the smallest ID is kept, with nulls ordered last. Ties are broken by a hash of the
    text; among rows with the same ID and text, an arbitrary one is kept.
    """
    doc_id = col(id_column).cast("long")
    row_key = struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("id"),
        xxhash64(utf8_bytes(text_column)).alias("digest"),
    )
    columns = row_key, fingerprint(text_column, shingle_words)
    fingerprints = stage(docs.select(*columns).toDF("identity", "fingerprint"))
    join_key = unique_column_name(docs, "_identity")
    min_labels = min_label_per_component(fingerprints, col("identity"), max_distance)
    representatives = min_labels.select(col("smallest").alias(join_key)).distinct()
    distinct_docs = docs.withColumn(join_key, row_key).dropDuplicates([join_key])
    return distinct_docs.join(representatives, join_key).drop(join_key)


def min_label_per_component(
    fingerprints: DataFrame,
    label: Column,
    max_distance: int = 4,
    segments: int | None = None,
    block_size: int = 512,
) -> DataFrame:
    """Return each distinct ``fingerprint`` with the ``smallest`` label in its connected component.

    ``segments`` and ``block_size`` only affect performance. By default the segment count is derived
    from the number of fingerprints: a large corpus uses fewer, wider segments to keep tables sparse.
    """
    if not 0 <= max_distance < BITS // 2:
        raise ValueError(f"max_distance must be from 0 to {BITS // 2 - 1}.")
    with Workspace(fingerprints.sparkSession, "simhash") as workspace:
        distinct = workspace.stage(
            fingerprints.groupBy("fingerprint").agg(F.min(label).alias("own"))
        )
        layout = _plan_segments(
            segments or _choose_segment_count(distinct.count(), max_distance),
            max_distance,
        )
        edges = _build_edges(
            _build_lookup_tables(distinct, layout, block_size, workspace),
            layout,
            max_distance,
        )
        roots = find_component_roots(edges, workspace).toDF("fingerprint", "root")
        with_roots = distinct.join(roots, "fingerprint", "left").withColumn(
            "root", coalesce("root", "fingerprint")
        )
        labels = workspace.stage(
            with_roots.groupBy("root").agg(F.min("own").alias("smallest"))
        )
        return stage(with_roots.join(labels, "root").select("fingerprint", "smallest"))


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    n_shingles = len(words) - shingle_size + 1
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(BITS, np.int64)
    for _ in range(0, n_shingles, SHINGLES_AT_ONCE):
        hash_bytes = np.fromiter(islice(hashes, SHINGLES_AT_ONCE), "<u8").view(np.uint8)
        bit_counts += (
            np.unpackbits(hash_bytes).reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
        )
    return int(np.packbits(2 * bit_counts > n_shingles).view("<i8")[0])


def _plan_segments(segments: int, max_distance: int) -> list[Segment]:
    """Return segments such that any pair within ``max_distance`` is within at least one's radius."""
    if not 2 <= segments <= BITS:
        raise ValueError(f"segments must be from 2 to {BITS}.")
    bounds = [-(-BITS * index // segments) for index in range(segments + 1)]
    return [
        Segment(low, high - low, (max_distance - index) // segments)
        for index, (low, high) in enumerate(zip(bounds, bounds[1:]))
        if index <= max_distance
    ]


def _choose_segment_count(n_fingerprints: int, max_distance: int) -> int:
    """Return the segment count that minimizes lookups plus expected collisions per fingerprint."""

    def estimate_cost(segments: int) -> float:
        layout = _plan_segments(segments, max_distance)
        return sum(
            segment.ball_size() * (1 + n_fingerprints / 2**segment.width)
            for segment in layout
        )

    # Segments narrower than those with radius one would put whole clusters into a single bucket.
    return min(range(2, max(2, max_distance // 2 + 1) + 1), key=estimate_cost)


def _build_lookup_tables(
    fingerprints: DataFrame,
    layout: list[Segment],
    block_size: int,
    workspace: Workspace,
) -> DataFrame:
    """Bucket fingerprints by ``segment`` and ``value``, in blocks of up to about ``block_size``.

    ``crowd`` is the total bucket size for buckets split into multiple blocks, and zero otherwise.
    """
    segment_values = [
        shiftrightunsigned("fingerprint", shift).bitwiseAND(2**width - 1)
        for shift, width, _ in layout
    ]
    entries = fingerprints.select(
        "fingerprint", posexplode(array(*segment_values)).alias("segment", "value")
    )
    bucket_sizes = entries.groupBy("segment", "value").count()
    skewed_buckets = workspace.stage(bucket_sizes.filter(col("count") > block_size))
    n_blocks = coalesce(ceil(col("count") / block_size), lit(1))
    skewed_bucket_size = zeroifnull(F.max("count")).alias("crowd")
    return workspace.stage(
        entries.join(skewed_buckets, ["segment", "value"], "left")
        .groupBy(
            "segment", "value", pmod(xxhash64("fingerprint"), n_blocks).alias("block")
        )
        .agg(collect_list("fingerprint").alias("members"), skewed_bucket_size)
    )


def _build_edges(
    tables: DataFrame, layout: list[Segment], max_distance: int
) -> DataFrame:
    """Build edges with the same connected components as the graph of all close pairs."""
    midpoint_segment = Segment(0, BITS, (max_distance + 1) // 2)
    is_dense = col("crowd") > COMPARISONS_PER_MIDPOINT * midpoint_segment.ball_size()
    dense = tables.filter(is_dense)
    sparse = tables.filter(~is_dense)
    if dense.isEmpty():
        return _probe_lookup_tables(tables, tables, layout, max_distance)
    dense_nodes = dense.select(explode("members").alias("node")).distinct()
    return union_by_name(
        [
            _probe_lookup_tables(sparse, tables, layout, max_distance),
            _probe_lookup_tables(dense, sparse, layout, max_distance),
            _link_via_midpoints(dense_nodes, midpoint_segment, max_distance),
        ]
    )


def _probe_lookup_tables(
    query_blocks: DataFrame, tables: DataFrame, layout: list[Segment], max_distance: int
) -> DataFrame:
    """Probe the Hamming ball around each query block's value and verify matches on all 64 bits."""
    segment_masks = array(*(lit(segment.ball()) for segment in layout))
    probe_value = col("value").bitwiseXOR(col("flips"))
    probes = (
        query_blocks.withColumn("flips", explode(segment_masks[col("segment")]))
        .filter(probe_value <= col("value"))
        .select("segment", probe_value, "flips", "block", "members")
        .toDF("segment", "value", "flips", "own_block", "askers")
    )

    def has_match(query: Column) -> Column:
        return exists(
            "members",
            lambda member: bit_count(query.bitwiseXOR(member)).between(1, max_distance),
        )

    def verify_candidates(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return reduce_to_star_edges(
            pairs
            for batch in batches
            for pairs in _find_close_pairs(batch, max_distance)
        )

    # Filter small blocks' false positives in the join. Repartition large blocks for comparison.
    is_large = (
        F.size("askers").cast("long") * F.size("members") > MAX_COMPARISONS_IN_JOIN
    )
    return (
        probes.join(tables, ["segment", "value"])
        .filter("flips != 0 OR own_block <= block")
        .filter(is_large | exists("askers", has_match))
        .select("askers", "members")
        .repartition("askers", "members")
        .mapInArrow(verify_candidates, EDGE_SCHEMA)
    )


def _link_via_midpoints(
    nodes: DataFrame, midpoint_segment: Segment, max_distance: int
) -> DataFrame:
    """Link nodes within ``max_distance`` of each other without pairwise comparisons.

    Two nodes are close if and only if some midpoint is within ``max_distance // 2`` of one and
    within the remaining distance of the other. The ball size bounds the node count per midpoint.
    """
    midpoint_window = Window.partitionBy(col("node").bitwiseXOR(col("flips")))
    parent = F.min(when(bit_count("flips") <= max_distance // 2, col("node"))).over(
        midpoint_window
    )
    exploded = nodes.withColumn("flips", explode(lit(midpoint_segment.ball())))
    return (
        exploded.select("node", parent.alias("parent"))
        .filter("node != parent")
        .distinct()
    )


def _find_close_pairs(
    blocks: pa.RecordBatch, max_distance: int
) -> Iterator[np.ndarray]:
    n_queries, n_members = (
        column.value_lengths().to_numpy() for column in blocks.columns
    )
    for chunk in arrays.slice_by_size(
        n_queries.astype(np.int64) * n_members, COMPARISONS_AT_ONCE
    ):
        queries, members = (
            column.flatten().to_numpy() for column in blocks[chunk].columns
        )
        member_offsets = np.repeat(
            arrays.lengths_to_offsets(n_members[chunk])[:-1], n_queries[chunk]
        )
        counts = np.repeat(n_members[chunk], n_queries[chunk])
        pairs = np.stack(
            [
                np.repeat(queries, counts),
                members[arrays.expand_ranges(member_offsets, counts)],
            ]
        )
        yield pairs[
            :, np.bitwise_count((pairs[0] ^ pairs[1]).view(np.uint64)) <= max_distance
        ]
