"""Split texts into overlapping excerpts so that identical windows get the same key.

A window is ``length`` consecutive bytes of one text. Its anchor is the substring that starts at the
minimizer, the position with the smallest hash among ``choices`` candidates (Schleimer, Wilkerson
and Aiken, "Winnowing", 2003). The anchor depends only on the window's content, and adjacent windows
usually share it. An excerpt is a run of windows with the same anchor; every window belongs to
exactly one excerpt.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from cartlake.llm.arrays import find_run_starts

# Number of bytes read as one integer, which is also the minimum anchor length.
WORD_BYTES = 8
# Positions within a block must fit in 16 bits.
MAX_ANCHOR_CANDIDATES = 2**12
WINDOWS_PER_BLOCK = 2**16 - MAX_ANCHOR_CANDIDATES
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class ExcerptBatch(NamedTuple):
    """A columnar batch of excerpts.

    ``sightings`` counts the anchor's occurrences in each excerpt, which exceed 1 in periodic text.
    """

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    sightings: np.ndarray


def extract_excerpts(
    data: np.ndarray, offsets: np.ndarray, length: int, choices: int
) -> Iterator[ExcerptBatch]:
    """Yield one batch of excerpts per block. Each excerpt has under ``2 * choices`` windows."""
    n_windows = len(data) - length + 1
    boundaries = np.union1d(offsets, offsets - length + 1)
    for block_start in range(0, n_windows, WINDOWS_PER_BLOCK):
        block_end = min(block_start + WINDOWS_PER_BLOCK, n_windows)
        words = np.ndarray(
            block_end - block_start + length - WORD_BYTES,
            "<u8",
            data,
            block_start,
            strides=(1,),
        )
        positions = _minimizer_positions(
            words[: block_end - block_start + choices - 1], choices
        )
        block_boundaries = boundaries[
            slice(*np.searchsorted(boundaries, [block_start, block_end]))
        ]
        starts = np.union1d(find_run_starts(positions) + block_start, block_boundaries)
        window_counts = np.diff(starts, append=block_end)
        text_indices = np.searchsorted(offsets, starts, "right") - 1
        in_bounds = starts + length <= offsets[text_indices + 1]
        text_indices = text_indices[in_bounds]
        starts = starts[in_bounds]
        window_counts = window_counts[in_bounds]
        anchor_hashes = _hash_anchors(
            words,
            positions[starts - block_start].astype(np.int64),
            length - choices + 1,
        )

        run_starts = find_run_starts(text_indices, anchor_hashes)
        offset_in_run = starts - np.repeat(
            starts[run_starts], np.diff(run_starts, append=len(starts))
        )
        run_starts = find_run_starts(
            text_indices, anchor_hashes, offset_in_run // choices
        )
        yield ExcerptBatch(
            text_indices[run_starts],
            (starts - offsets[text_indices])[run_starts].astype(np.int32),
            np.add.reduceat(window_counts, run_starts).astype(np.int32),
            anchor_hashes[run_starts],
            np.diff(run_starts, append=len(starts)).astype(np.int32),
        )


def _minimizer_positions(words: np.ndarray, choices: int) -> np.ndarray:
    """Return the position of the leftmost minimum hash in each window of ``choices`` words."""
    packed_keys = ((words * GOLDEN_RATIO) >> np.uint64(48)).astype(
        np.uint32
    ) << np.uint32(16)
    packed_keys |= np.arange(len(words), dtype=np.uint32)
    span = 1
    while span < choices:
        step = min(span, choices - span)
        packed_keys = np.minimum(packed_keys[:-step], packed_keys[step:])
        span += step
    return packed_keys.astype(np.uint16)


def _hash_anchors(words: np.ndarray, positions: np.ndarray, length: int) -> np.ndarray:
    hashes = np.full(len(positions), length, np.uint64)
    for offset in (*range(0, length - WORD_BYTES, WORD_BYTES), length - WORD_BYTES):
        hashes = (hashes ^ words[positions + offset]) * GOLDEN_RATIO
        hashes ^= hashes >> np.uint64(29)
    return hashes.view(np.int64)
