"""Column-wise construction of the Burrows-Wheeler transform and LCP array of many short strings.

Based on Bauer, Cox, Rosone and Sciortino, "Lightweight LCP construction for next-generation
sequencing datasets" (2012). Each row represents a suffix, in sorted order. The transform (BWT)
stores the symbol preceding each suffix, and the LCP array stores the length of its longest common
prefix with the previous row. Each pass inserts one more suffix per string, sequentially reading
the previous pass's two files and writing two new ones. Suffixes are never compared directly.
"""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from uuid import uuid4

import numpy as np
from pyarrow import NativeFile
from pyarrow.fs import FileSystem

ROWS_PER_READ = 2**17
SYMBOLS = np.arange(256, dtype=np.uint8)


@dataclass
class SortedSuffixes:
    """The final BWT and LCP array. The strings' empty suffixes occupy the first rows."""

    symbols: np.ndarray
    prefixes: np.ndarray
    whole_strings: np.ndarray

    def next_rows(self) -> np.ndarray:
        """Map each row to the row of the same suffix with its first symbol removed."""
        symbols = self.symbols.astype(np.int16)
        symbols[self.whole_strings] = -1
        return np.argsort(symbols, kind="stable")

    def longest_matches(self) -> np.ndarray:
        """Return the length of the longest prefix each row shares with any other suffix."""
        return np.maximum(self.prefixes, np.roll(self.prefixes, -1))


def sort_suffixes(
    data: np.ndarray,
    offsets: np.ndarray,
    max_lcp: int,
    uri: str,
    rows_per_read: int = ROWS_PER_READ,
) -> SortedSuffixes:
    """Sort the suffixes of one or more strings, using a new temporary directory under ``uri``.

    LCP values are capped at ``max_lcp``. Strings are left-aligned: shorter ones start in a later
    pass and all finish in the same pass, so no byte value has to be reserved as a sentinel.
    """
    lengths = np.diff(offsets)
    lcp_dtype = np.min_scalar_type(max_lcp)
    string_ids = new_rows = updated_rows = updated_lcp = np.empty(0, np.int64)
    n_rows = 0
    with _PassFiles(uri) as files:
        for column in range(lengths.max(), -1, -1):
            new_string_ids = np.flatnonzero(lengths == column)
            n_strings = len(string_ids) + len(new_string_ids)
            new_rows = np.concatenate(
                [np.arange(len(string_ids), n_strings), new_rows + n_strings]
            )
            updated_rows = updated_rows + n_strings
            string_ids = np.concatenate([new_string_ids, string_ids])
            new_symbols = (
                data[offsets[string_ids] + column - 1]
                if column
                else np.zeros(n_strings, np.uint8)
            )
            n_rows += n_strings
            scanner = _PassScanner(max_lcp)
            with files.next_pass() as (symbols_in, lcp_in, symbols_out, lcp_out):
                for start in range(0, n_rows, rows_per_read):
                    end = min(start + rows_per_read, n_rows)
                    inserts = slice(*np.searchsorted(new_rows, [start, end]))
                    updates = slice(*np.searchsorted(updated_rows, [start, end]))
                    is_existing = np.ones(end - start, bool)
                    is_existing[new_rows[inserts] - start] = False
                    symbols = _read_into_gaps(symbols_in, is_existing, np.uint8)
                    lcp = _read_into_gaps(lcp_in, is_existing, lcp_dtype)
                    symbols[new_rows[inserts] - start] = new_symbols[inserts]
                    lcp[updated_rows[updates] - start] = updated_lcp[updates]
                    symbols_out.write(symbols)
                    lcp_out.write(lcp)
                    scanner.add(symbols, lcp, is_existing)
            if column:
                string_ids = string_ids[np.argsort(new_symbols, kind="stable")]
                new_rows, updated_rows, updated_lcp = scanner.next_edits()
        symbols, lcp = files.read_last()
    return SortedSuffixes(
        np.frombuffer(symbols, np.uint8),
        np.frombuffer(lcp, lcp_dtype),
        new_rows[np.argsort(string_ids)],
    )


class _PassScanner:
    """Computes the next pass's inserts and LCP updates while streaming the current pass's rows.

    Prepending a row's BWT symbol to its suffix gives a suffix whose rank among those starting with
    that symbol equals the row's rank among the symbol's occurrences (LF mapping). Its LCP is one
    more than the minimum LCP since the symbol's previous occurrence.
    """

    def __init__(self, max_lcp: int):
        self.cap = max_lcp
        self.seen = np.zeros(256, np.int64)
        self.least_since = np.full(256, -1)
        self.edits = []

    def add(
        self, symbols: np.ndarray, lcp: np.ndarray, is_existing: np.ndarray
    ) -> None:
        order = np.argsort(symbols, kind="stable")
        bucket_starts = np.searchsorted(symbols, SYMBOLS, sorter=order)
        counts = np.diff(bucket_starts, append=len(order))
        present = np.flatnonzero(counts)
        is_new = ~is_existing.take(order)
        # Inserting a suffix also changes the LCP of its successor, which may be in a later chunk.
        is_affected = is_new.copy()
        is_affected[1:] |= is_new[:-1]
        is_affected[bucket_starts[present]] = True
        positions = np.flatnonzero(is_affected)
        rows = order[positions]
        symbol = symbols[rows]
        rank = positions - bucket_starts[symbol]
        last_rows = order[bucket_starts[present] + counts[present] - 1]
        minima = _range_minima(
            np.append(lcp, np.full(2, self.cap, lcp.dtype)),
            np.concatenate(
                [np.where(rank, order[positions - 1] + 1, 0), last_rows + 1]
            ),
            np.concatenate([rows, np.full(len(present), len(order))]) + 1,
        )
        min_lcp = minima[: len(rows)]
        trailing_min_lcp = minima[len(rows) :]
        min_lcp = np.where(rank, min_lcp, np.minimum(min_lcp, self.least_since[symbol]))
        new_lcp = np.minimum(min_lcp + 1, self.cap)
        self.edits.append(
            (symbol, self.seen[symbol] + rank, new_lcp, is_new[positions])
        )
        self.seen += counts
        self.least_since = np.minimum(self.least_since, lcp.min())
        self.least_since[present] = trailing_min_lcp

    def next_edits(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the rows to insert, the rows to update and their new LCP values.

        Row indices start after the empty suffixes.
        """
        symbol, rank, new_lcp, is_new = map(np.concatenate, zip(*self.edits))
        order = np.argsort(symbol, kind="stable")
        rows = ((np.cumsum(self.seen) - self.seen)[symbol] + rank)[order]
        return rows[is_new[order]], rows, new_lcp[order]


class _PassFiles:
    """Manages the latest pass's BWT and LCP files in a directory private to this task attempt."""

    def __init__(self, uri: str):
        self.file_system, parent = FileSystem.from_uri(uri)
        self.folder = f"{parent}/{uuid4().hex}"
        self.number = 0

    def __enter__(self) -> "_PassFiles":
        self.file_system.create_dir(self.folder)
        for path in self._paths():
            self.file_system.open_output_stream(path).close()
        return self

    def __exit__(self, *_) -> None:
        self.file_system.delete_dir(self.folder)

    @contextmanager
    def next_pass(self) -> Iterator[list[NativeFile]]:
        previous_paths = self._paths()
        self.number += 1
        with ExitStack() as stack:
            readers = map(self.file_system.open_input_stream, previous_paths)
            writers = map(self.file_system.open_output_stream, self._paths())
            yield [stack.enter_context(stream) for stream in (*readers, *writers)]
        for path in previous_paths:
            self.file_system.delete_file(path)

    def read_last(self) -> Iterator[bytes]:
        for path in self._paths():
            with self.file_system.open_input_file(path) as stream:
                yield stream.read()

    def _paths(self) -> list[str]:
        return [
            f"{self.folder}/{name}-{self.number}" for name in ("symbols", "prefixes")
        ]


def _read_into_gaps(
    stream: NativeFile, mask: np.ndarray, dtype: np.dtype
) -> np.ndarray:
    values = np.zeros(len(mask), dtype)
    values[mask] = np.frombuffer(
        stream.read(np.count_nonzero(mask) * values.itemsize), dtype
    )
    return values


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    # Process the ranges right to left so that reduceat does not also scan the gaps between them.
    order = np.argsort(starts)[::-1]
    bounds = np.column_stack([starts[order], ends[order]]).ravel()
    minima = np.empty(len(starts), np.int64)
    minima[order] = np.minimum.reduceat(values, bounds)[::2]
    return minima
