"""Segmentation lattices for a batch of words over a subword vocabulary.

Nodes are byte boundaries and edges are pieces. The forward pass sums over all paths in log space,
and the backward pass gives the expected count of each piece (Kudo, "Subword regularization",
2018).
"""

from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from cartlake.llm import arrays

WORD_BOUNDARY_MARKER = "▁"
# Zipf-Mandelbrot offset for converting ranks to weights; flattens the head of the distribution.
RANK_SHIFT = 10


def read_pieces(model_file: str | Path) -> tuple[list[bytes], np.ndarray]:
    """Load the SentencePiece pieces that can occur in lowercase words, with their probabilities.

    Word-initial pieces start with a space. All single bytes are included so that every word can be
    segmented. Unigram model scores are already log probabilities; BPE model scores are integer
    merge ranks, of which only the order is used.
    """
    model = SentencePieceProcessor(model_file=str(model_file))
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    scores = {}
    for piece_id in range(len(model)):
        piece = model.id_to_piece(piece_id).replace(WORD_BOUNDARY_MARKER, " ").encode()
        if (
            piece == piece.lower()
            and b" " not in piece[1:]
            and not any(f(piece_id) for f in special_checks)
        ):
            scores[piece] = model.get_score(piece_id)
    scores = (
        dict.fromkeys((bytes([byte]) for byte in range(256)), min(scores.values()))
        | scores
    )
    values = np.array(list(scores.values()))
    ranks = np.searchsorted(np.sort(-values), -values)
    weights = (
        1 / (ranks + RANK_SHIFT) if (values == values.round()).all() else np.exp(values)
    )
    return list(scores), weights / weights.sum()


class PieceTrie:
    """A trie of pieces stored as a transition table. State 0 is both the start and dead state."""

    def __init__(self, pieces: Sequence[bytes]):
        prefixes = dict.fromkeys(
            piece[:end] for piece in pieces for end in range(len(piece) + 1)
        )
        states = {prefix: state for state, prefix in enumerate(prefixes)}
        self.following = np.zeros(len(states) * 256, np.min_scalar_type(len(states)))
        transitions = [
            states[prefix[:-1]] * 256 + prefix[-1] for prefix in states if prefix
        ]
        self.following[transitions] = np.arange(1, len(states))
        self.piece_at = np.full(len(states), -1, np.int32)
        self.piece_at[[states[piece] for piece in pieces]] = np.arange(len(pieces))

    def matches(self, data: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the start, end and piece ID of each match. ``data`` must end with a space."""
        starts = np.arange(len(data) - 1, dtype=np.int32)
        states = np.zeros(len(starts), np.int32)
        length = 0
        results = []
        while len(starts):
            states = self.following[states * 256 + data[starts + length]].astype(
                np.int32
            )
            starts = starts[states > 0]
            states = states[states > 0]
            length = length + 1
            piece_ids = self.piece_at[states]
            match_starts = starts[piece_ids >= 0]
            results.append(
                (match_starts, match_starts + length, piece_ids[piece_ids >= 0])
            )
        return tuple(map(np.concatenate, zip(*results)))


class Lattice:
    """The segmentation lattice of one or more words, each prefixed with a space.

    Every path passes through any position that no piece spans, so the lattice is split at these
    cut points into segments that are summed in parallel. A long text without spaces therefore
    takes as few steps as a single word.
    """

    def __init__(self, words: pa.Array, trie: PieceTrie):
        data, offsets = arrays.flatten_texts(words)
        data = np.insert(data, offsets, 0x20)
        sources, targets, piece_ids = trie.matches(data)

        max_targets = np.zeros(len(data), np.int32)
        np.maximum.at(max_targets, sources + 1, targets)
        is_cut = np.maximum.accumulate(max_targets) == np.arange(len(data))
        cuts = np.flatnonzero(is_cut)
        segment_ids = (np.cumsum(is_cut, dtype=np.int32) - 1)[sources]
        self._word_bounds = np.searchsorted(cuts, offsets + np.arange(len(offsets)))
        # Each segment has its own end node, which offsets the node IDs of all later segments.
        bounds = cuts + np.arange(len(cuts))
        self._firsts = bounds[:-1]
        self._lasts = bounds[1:] - 1
        self._sizes = np.diff(bounds)

        depth = (sources - cuts[segment_ids]).astype(
            np.min_scalar_type(self._sizes.max())
        )
        order = np.argsort(depth, kind="stable")
        self._sources = (sources + segment_ids)[order]
        self._targets = (targets + segment_ids)[order]
        self._pieces = piece_ids[order]
        self._layers = arrays.lengths_to_offsets(np.bincount(depth)).tolist()

    def log_likelihoods(self, log_scores: np.ndarray) -> np.ndarray:
        """Return each word's natural-log likelihood, marginalized over its segmentations."""
        return arrays.segment_sums(
            self._forward(log_scores[self._pieces])[self._lasts], self._word_bounds
        )

    def expected_counts(
        self, log_scores: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count under the posterior over word segmentations."""
        weights = log_scores[self._pieces]
        log_alpha = self._forward(weights)
        log_beta = self._backward(weights)
        log_counts = np.repeat(np.log(word_counts), np.diff(self._word_bounds))
        log_alpha += np.repeat(log_counts - log_alpha[self._lasts], self._sizes)
        edge_counts = np.exp(
            log_alpha[self._sources] + weights + log_beta[self._targets]
        )
        return np.bincount(self._pieces, edge_counts, len(log_scores))

    def _forward(self, weights: np.ndarray) -> np.ndarray:
        layers = map(slice, self._layers, self._layers[1:])
        return self._sweep(self._firsts, self._sources, self._targets, weights, layers)

    def _backward(self, weights: np.ndarray) -> np.ndarray:
        layers = map(slice, self._layers[-2::-1], self._layers[::-1])
        return self._sweep(self._lasts, self._targets, self._sources, weights, layers)

    def _sweep(self, start_nodes, sources, targets, weights, layers) -> np.ndarray:
        log_probs = np.full(self._lasts[-1] + 1, -np.inf)
        log_probs[start_nodes] = 0
        for layer in layers:
            np.logaddexp.at(
                log_probs, targets[layer], log_probs[sources[layer]] + weights[layer]
            )
        return log_probs
