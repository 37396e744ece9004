"""Exact substring deduplication: remove every passage that occurs more than once in a corpus.

A window of ``min_length`` bytes is a duplicate if its suffix shares a prefix of that length with
an adjacent suffix in sorted order. A global suffix array is never built:

1. Texts are split into short excerpts, keyed so that equal windows have equal keys (``anchors``).
   An excerpt whose key occurs once has no duplicate window; the others are candidates.
2. Identical candidates are deduplicated and counted, and skewed keys are split again with longer
   anchors until no key has more than ``max_group`` distinct excerpts.
3. Each task sorts the suffixes of its excerpts column by column (``bwt``), which suits many short
   strings, and emits the unique windows. All other candidate windows are duplicates.

Hashes are only used to group excerpts. Equality is always checked on the bytes themselves.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    flatten,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from cartlake.llm import anchors, arrays
from cartlake.llm.bwt import sort_suffixes
from cartlake.llm.frames import Workspace, stage, unique_column_name, utf8_bytes

ANCHOR_LENGTH = 48
MAX_BATCH_BYTES = 2**22

_DOCUMENT_KEY = ["id", "digest"]
_LOCATION_SCHEMA = "id long, digest long, start int, windows int"
_SPANS_TYPE = "array<struct<start: long, end: long>>"


def remove_duplicate_substrings(
    docs: DataFrame,
    min_length: int = 200,
    *,
    whole_characters: bool = False,
    max_group: int = 512,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``removed_spans`` (maximal duplicate byte ranges) and ``kept_bytes`` (the remainder).

    A byte is removed if it lies in a substring of ``min_length`` UTF-8 bytes that also occurs at
    another position, in the same text or a different one. All occurrences are removed, and matches
    never cross document boundaries. ``whole_characters`` extends the spans to character boundaries
    so that the remaining bytes are valid UTF-8.

    Every row is returned. Null texts are treated as empty, and long texts are never truncated. IDs
    may be null or duplicated; duplicate rows count as copies, so the text is removed from both.
    """
    if min_length < anchors.WORD_BYTES:
        raise ValueError(f"min_length must be at least {anchors.WORD_BYTES}.")
    key_exprs = [
        coalesce(col(id_column).cast("long"), lit(0)),
        xxhash64(col(text_column).cast("binary")),
    ]
    texts = docs.select(*key_exprs, utf8_bytes(text_column)).toDF(
        *_DOCUMENT_KEY, "text"
    )
    temp_columns = [
        unique_column_name(docs, f"_{name}")
        for name in (*_DOCUMENT_KEY, "edges", "cut")
    ]
    *join_keys, edges_col, result_col = temp_columns
    duplicates = _find_duplicate_windows(texts, min_length, max_group).toDF(
        *join_keys, edges_col
    )
    candidate_text = when(col(edges_col).isNotNull(), utf8_bytes(text_column))
    return (
        docs.join(
            duplicates,
            [expr == col(key) for expr, key in zip(key_exprs, join_keys)],
            "left",
        )
        .withColumn(
            result_col,
            _remove_spans(candidate_text, col(edges_col), min_length, whole_characters),
        )
        .withColumns(
            {
                "removed_spans": coalesce(
                    col(result_col).spans, array().cast(_SPANS_TYPE)
                ),
                "kept_bytes": coalesce(col(result_col).kept, utf8_bytes(text_column)),
            }
        )
        .drop(*temp_columns)
    )


def _find_duplicate_windows(texts: DataFrame, length: int, max_group: int) -> DataFrame:
    """Return ``edges`` per text: offsets that, once sorted, pair up into runs of duplicate windows."""
    anchor_length = max(anchors.WORD_BYTES, min(ANCHOR_LENGTH, length // 2))
    choices = min(length - anchor_length + 1, anchors.MAX_ANCHOR_CANDIDATES)
    with Workspace(texts.sparkSession, "repeats") as workspace:
        candidates = workspace.stage(
            _find_candidate_excerpts(texts, length, choices, workspace)
        )
        excerpts = texts.join(candidates, _DOCUMENT_KEY).mapInArrow(
            partial(_fetch_excerpt_text, length=length),
            f"{_LOCATION_SCHEMA}, anchor long, text binary, copies long",
        )
        find_unique = partial(
            _find_unique_windows,
            length=length,
            choices=_reduce_anchor_candidates(choices),
            uri=workspace.uri,
        )
        unique_runs = (
            _split_oversized_groups(excerpts, length, choices, max_group, workspace)
            .repartition("anchor")
            .sortWithinPartitions("anchor")
            .mapInArrow(find_unique, _LOCATION_SCHEMA)
        )
        # Unique runs lie inside candidate runs, so their combined bounds delimit the set difference.
        runs = (
            candidates.select(*_DOCUMENT_KEY, inline("excerpts"))
            .drop("anchor")
            .unionByName(unique_runs)
        )
        bounds = array("start", col("start") + col("windows"))
        return stage(
            runs.groupBy(*_DOCUMENT_KEY).agg(
                flatten(collect_list(bounds)).alias("edges")
            )
        )


def _find_candidate_excerpts(
    texts: DataFrame, length: int, choices: int, workspace: Workspace
) -> DataFrame:
    """Return, per text, the excerpts whose anchor occurs more than once, without shuffling text."""

    def extract_locations(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text_indices, *fields in anchors.extract_excerpts(
                *arrays.flatten_texts(batch["text"]), length, choices
            ):
                columns = [
                    *batch.select(_DOCUMENT_KEY).take(text_indices).columns,
                    *fields,
                ]
                yield pa.record_batch(
                    columns, [*_DOCUMENT_KEY, *anchors.ExcerptBatch._fields[1:]]
                )

    locations = workspace.stage(
        texts.mapInArrow(
            extract_locations, f"{_LOCATION_SCHEMA}, anchor long, sightings int"
        )
    )
    anchor_counts = locations.groupBy("anchor").agg(
        F.sum("sightings").alias("sightings")
    )
    duplicate_anchors = workspace.stage(
        anchor_counts.filter("sightings > 1").select("anchor")
    )
    return (
        locations.join(duplicate_anchors, "anchor", "left_semi")
        .groupBy(*_DOCUMENT_KEY)
        .agg(collect_set(struct("start", "windows", "anchor")).alias("excerpts"))
    )


def _fetch_excerpt_text(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches, "text", MAX_BATCH_BYTES):
        text_indices = batch["excerpts"].value_parent_indices().to_numpy()
        start, windows, anchor = (
            field.to_numpy() for field in batch["excerpts"].flatten().flatten()
        )
        columns = _excerpt_columns(batch, text_indices, start, windows, anchor, length)
        yield pa.record_batch(
            columns | {"copies": np.ones(len(text_indices), np.int64)}
        )


def _resplit_excerpts(
    batches: Iterable[pa.RecordBatch], length: int, choices: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for excerpts in anchors.extract_excerpts(
            *arrays.flatten_texts(batch["text"]), length, choices
        ):
            columns = _excerpt_columns(batch, *excerpts[:4], length)
            columns["start"] = excerpts.start + batch["start"].to_numpy()[excerpts.text]
            yield pa.record_batch(
                columns | {"copies": batch["copies"].take(excerpts.text)}
            )


def _excerpt_columns(
    batch: pa.RecordBatch,
    text_indices: np.ndarray,
    start: np.ndarray,
    windows: np.ndarray,
    anchor: np.ndarray,
    length: int,
) -> dict:
    data, offsets = arrays.flatten_texts(batch["text"])
    view = memoryview(data)
    begins = offsets[text_indices] + start
    bounds = zip(begins.tolist(), (begins + windows + length - 1).tolist())
    content = pa.array(
        [view[begin:end].tobytes() for begin, end in bounds], pa.binary()
    )
    key_columns = {name: batch[name].take(text_indices) for name in _DOCUMENT_KEY}
    return key_columns | {
        "start": start,
        "windows": windows,
        "anchor": anchor,
        "text": content,
    }


def _split_oversized_groups(
    excerpts: DataFrame, length: int, choices: int, max_group: int, workspace: Workspace
) -> DataFrame:
    """Return the distinct excerpts with their copy counts, at most ``max_group`` per anchor.

    The loop terminates at the latest when the anchor spans the whole window. An excerpt's location
    is only used if it has no duplicates, so any aggregate of the location columns works.
    """
    completed_dfs = []
    while True:
        distinct = workspace.stage(
            excerpts.groupBy("anchor", "text").agg(
                *(F.min(name).alias(name) for name in (*_DOCUMENT_KEY, "start")),
                F.sum("copies").alias("copies"),
            )
        )
        group_sizes = distinct.groupBy("anchor").count()
        skewed_anchors = workspace.stage(
            group_sizes.filter(col("count") > max_group).select("anchor")
        )
        if choices == 1 or skewed_anchors.isEmpty():
            return reduce(DataFrame.unionByName, completed_dfs, distinct)
        completed_dfs.append(distinct.join(skewed_anchors, "anchor", "left_anti"))
        choices = _reduce_anchor_candidates(choices)
        excerpts = distinct.join(skewed_anchors, "anchor", "left_semi").mapInArrow(
            partial(_resplit_excerpts, length=length, choices=choices), excerpts.schema
        )


def _reduce_anchor_candidates(choices: int) -> int:
    """Reduce the number of candidate positions, which makes anchors longer and more selective."""
    return max(1, choices // 5)


def _find_unique_windows(
    batches: Iterable[pa.RecordBatch], length: int, choices: int, uri: str
) -> Iterator[pa.RecordBatch]:
    """Yield runs of windows whose suffix shares no ``length``-byte prefix with another suffix."""
    for batch in _batch_by_anchor(batches):
        data, offsets = arrays.flatten_texts(batch["text"])
        is_singleton = batch["copies"].to_numpy() == 1
        is_unique = np.zeros(len(data), bool)
        is_unique[
            arrays.expand_ranges(
                offsets[:-1][is_singleton], np.diff(offsets)[is_singleton] - length + 1
            )
        ] = True
        begins, ends = _find_unresolved_ranges(
            data, offsets, is_singleton, length, choices
        )
        for match_starts in _find_match_starts(data, begins, ends, length, uri):
            is_unique[match_starts] = False
        begin, end = np.flatnonzero(np.diff(is_unique, prepend=False)).reshape(-1, 2).T
        excerpt_indices = np.searchsorted(offsets, begin, "right") - 1
        start = (
            batch["start"].to_numpy()[excerpt_indices]
            + begin
            - offsets[excerpt_indices]
        )
        key_columns = {
            name: batch[name].take(excerpt_indices) for name in _DOCUMENT_KEY
        }
        yield pa.record_batch(
            key_columns
            | {
                "start": start.astype(np.int32),
                "windows": (end - begin).astype(np.int32),
            }
        )


def _find_unresolved_ranges(
    data: np.ndarray,
    offsets: np.ndarray,
    is_singleton: np.ndarray,
    length: int,
    choices: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the begin and end offsets of the range in each excerpt that needs sorting, if any.

    Each pass of the suffix sort is linear in the total number of symbols, so the candidate filter
    is applied again with longer anchors to shrink the input. Only singleton excerpts need to be
    checked, so windows whose anchor occurs in no singleton are pruned too.
    """
    text_indices, start, windows, anchor, occurrences = map(
        np.concatenate, zip(*anchors.extract_excerpts(data, offsets, length, choices))
    )
    group_ids, _ = arrays.dictionary_encode(anchor)
    needs_sort = (
        (np.bincount(group_ids, occurrences) > 1)
        & (np.bincount(group_ids, is_singleton[text_indices]) > 0)
    )[group_ids]
    begins = (offsets[text_indices] + start)[needs_sort]
    run_starts = arrays.find_run_starts(text_indices[needs_sort])
    return begins[run_starts], np.maximum.reduceat(
        begins + windows[needs_sort] + length - 1, run_starts
    )


def _find_match_starts(
    data: np.ndarray, begins: np.ndarray, ends: np.ndarray, length: int, uri: str
) -> Iterator[np.ndarray]:
    """Yield positions in the ranges whose suffix shares a ``length``-byte prefix with another."""
    if not len(begins):
        return
    strings = np.concatenate([data[begin:end] for begin, end in zip(begins, ends)])
    suffixes = sort_suffixes(
        strings, arrays.lengths_to_offsets(ends - begins), length, uri
    )
    match_lengths = suffixes.longest_matches()
    next_rows = suffixes.next_rows()
    rows, positions = suffixes.whole_strings, begins
    while len(rows):
        yield positions[match_lengths[rows] >= length]
        has_next = positions + length < ends
        rows, positions, ends = (
            next_rows[rows[has_next]],
            positions[has_next] + 1,
            ends[has_next],
        )


def _batch_by_anchor(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup excerpts sorted by anchor into bounded batches without splitting an anchor group."""
    pending = []
    for batch in arrays.split_batches(batches, "text", MAX_BATCH_BYTES):
        rows = pa.concat_batches([*pending, batch])
        last_group_start = int(arrays.find_run_starts(rows["anchor"].to_numpy())[-1])
        if rows["text"][:last_group_start].nbytes < MAX_BATCH_BYTES // 2:
            pending = [rows]
        else:
            yield rows[:last_group_start]
            pending = [rows[last_group_start:]]
    yield from pending


def _remove_spans(
    text: Column, edges: Column, length: int, whole_characters: bool
) -> Column:
    span_type = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    result_type = pa.struct([("spans", pa.list_(span_type)), ("kept", pa.binary())])

    def remove_from_text(content: bytes, bounds: np.ndarray) -> tuple[list, bytes]:
        spans = _covered_spans(content, bounds, length, whole_characters)
        gaps = zip(
            [0, *(end for _, end in spans)], [*(start for start, _ in spans), None]
        )
        return spans, b"".join(content[start:end] for start, end in gaps)

    @arrow_udf(f"struct<spans: {_SPANS_TYPE}, kept: binary>")
    def remove_spans_udf(texts: pa.Array, edge_lists: pa.Array) -> pa.Array:
        rows = zip(texts, edge_lists)
        results = [
            (
                remove_from_text(content.as_py(), bounds.values.to_numpy())
                if bounds.is_valid
                else None
            )
            for content, bounds in rows
        ]
        return pa.array(results, result_type)

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for a downstream filter.
    return remove_spans_udf.asNondeterministic()(text, edges)


def _covered_spans(
    content: bytes, edges: np.ndarray, length: int, whole_characters: bool
) -> list[tuple[int, int]]:
    spans = []
    for start, run_end in np.sort(edges).reshape(-1, 2).tolist():
        if start == run_end:
            continue
        end = run_end + length - 1
        while whole_characters and start and content[start] & 0xC0 == 0x80:
            start -= 1
        while whole_characters and end < len(content) and content[end] & 0xC0 == 0x80:
            end += 1
        if spans and start <= spans[-1][1]:
            start = spans.pop()[0]
        spans.append((start, end))
    return spans
