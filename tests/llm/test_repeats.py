"""Test duplicate substring removal and suffix sorting against brute-force references."""

import random
from collections import Counter
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest

from cartlake.llm import anchors, arrays
from cartlake.llm.bwt import sort_suffixes
from cartlake.llm.repeats import remove_duplicate_substrings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)


def brute_force_remove_repeats(
    texts: list[bytes], length: int
) -> list[tuple[list, bytes]]:
    """Return the removed spans and remaining bytes for each text."""
    window_counts = Counter(
        text[offset : offset + length]
        for text in texts
        for offset in range(len(text) - length + 1)
    )
    results = []
    for text in texts:
        removed_mask = np.zeros(len(text), bool)
        for offset in range(len(text) - length + 1):
            if window_counts[text[offset : offset + length]] > 1:
                removed_mask[offset : offset + length] = True
        spans = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        kept_bytes = np.frombuffer(text, np.uint8)[~removed_mask].tobytes()
        results.append((list(map(tuple, spans.tolist())), kept_bytes))
    return results


def assert_matches_brute_force(docs_df, length, **options):
    result_rows = remove_duplicate_substrings(docs_df, length, **options).collect()
    assert len(result_rows) == docs_df.count()
    expected = brute_force_remove_repeats(
        [(row.text or "").encode() for row in result_rows], length
    )
    assert [
        (list(map(tuple, row.removed_spans)), row.kept_bytes) for row in result_rows
    ] == expected
    return result_rows


@pytest.mark.parametrize("seed", range(30))
def test_bwt_and_lcp_match_naive_suffix_sort(tmp_path, seed):
    rng = random.Random(seed)
    alphabet = rng.choice([b"a", b"ab", b"\x00\xffabc", bytes(range(256))])
    strings = [
        bytes(rng.choices(alphabet, k=rng.randint(0, 14))) for _ in range(seed % 9 + 1)
    ]
    strings.sort(key=len, reverse=True)
    max_lcp = rng.choice([3, 255, 300])
    bwt = sort_suffixes(
        *arrays.flatten_texts(pa.array(strings)),
        max_lcp,
        tmp_path.as_uri(),
        seed % 11 + 1,
    )

    sorted_suffixes = sorted(
        (s[offset:], n, offset)
        for n, s in enumerate(strings)
        for offset in range(len(s) + 1)
    )
    expected_lcp = [
        min(max_lcp, len(commonprefix([a[0], b[0]])))
        for a, b in zip(sorted_suffixes, sorted_suffixes[1:])
    ]
    assert bwt.prefixes.tolist() == [0, *expected_lcp]
    next_rows = bwt.next_rows()
    for row, (suffix, string_index, offset) in enumerate(sorted_suffixes):
        if offset:
            assert bwt.symbols[row] == strings[string_index][offset - 1]
        else:
            assert bwt.whole_strings[string_index] == row
        if suffix:
            assert sorted_suffixes[next_rows[row]] == (
                suffix[1:],
                string_index,
                offset + 1,
            )
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("length, choices", [(8, 1), (20, 11), (200, 153)])
def test_excerpts_cover_each_window_once_and_equal_windows_share_anchor(
    length, choices
):
    long_text = generate_text(1, 12_000).encode()
    texts = [
        long_text,
        b"",
        b"ab" * 700,
        b"short",
        long_text[500:69_000] + b"!",
        b"ba" * 300,
        b"tail",
    ]
    anchor_by_window, position_counts = {}, Counter()
    for block in anchors.extract_excerpts(
        *arrays.flatten_texts(pa.array(texts)), length, choices
    ):
        for text_index, start, n_windows, anchor, _ in zip(
            *(column.tolist() for column in block)
        ):
            assert n_windows < 2 * choices
            for offset in range(start, start + n_windows):
                position_counts[text_index, offset] += 1
                assert (
                    anchor_by_window.setdefault(
                        texts[text_index][offset : offset + length], anchor
                    )
                    == anchor
                )
    expected_positions = (
        (n, offset)
        for n, text in enumerate(texts)
        for offset in range(len(text) - length + 1)
    )
    assert position_counts == Counter(expected_positions)


def test_handles_repeated_passages_duplicate_documents_and_edge_cases(spark):
    passage = generate_text(0, 80)
    boundary_text = "".join(random.Random(0).choices("abcdefgh", k=399))
    texts = [
        f"{generate_text(1, 60)} {passage} {generate_text(2, 60)}",
        f"{passage}{generate_text(3, 10)}",
        f"{generate_text(4, 40_000)} {generate_text(5, 70)} | {generate_text(5, 70)}",
        f"<{boundary_text[:200]}>",
        f"[{boundary_text[:200]}]",
        f"<{boundary_text[200:]}>",
        f"[{boundary_text[200:]}]",
        passage[:120],
        passage[120:240],
        *[generate_text(6, 90)] * 3,
        generate_text(7, 90),
        f"{generate_text(8, 90)} {passage}",
        *EDGE_CASE_TEXTS,
    ]
    ids = [*range(9), 9, 9, None, None, 0, *range(20, 20 + len(EDGE_CASE_TEXTS))]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, texts, ids),
        "id",
        "_id",
        "_edges",
        "_cut",
        "kept_bytes",
    )
    rows_by_id = {row.doc_id: row for row in assert_matches_brute_force(docs_df, 200)}
    assert (rows_by_id[3].kept_bytes, rows_by_id[5].removed_spans) == (b"<>", [])
    assert rows_by_id[7].removed_spans == rows_by_id[8].removed_spans == []
    assert {rows_by_id[1][name] for name in ("id", "_id", "_edges", "_cut", "a.b")} == {
        "mine"
    }


def test_splitting_oversized_groups_misses_no_duplicates(spark):
    passage = generate_text(0, 12)
    texts = [
        f"{generate_text(n, 8)} {passage} {generate_text(-n, 8)}" for n in range(1, 120)
    ]
    assert_matches_brute_force(make_documents_df(spark, texts), 40, max_group=3)


def test_small_alphabet(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices("aab", k=rng.randint(0, 150))) for _ in range(40)]
    result_rows = assert_matches_brute_force(make_documents_df(spark, texts), 16)
    assert (
        len(
            [
                key
                for key, _ in groupby(
                    sorted(len(row.removed_spans) for row in result_rows)
                )
            ]
        )
        > 2
    )


def test_whole_characters_option_preserves_valid_utf8(spark):
    # In UTF-8, é shares its first byte with è and its last byte with ©.
    docs_df = make_documents_df(spark, ["1é0123456789é2", "3©0123456789è4"])
    deduplicated_df = remove_duplicate_substrings(docs_df, 10, whole_characters=True)
    assert sorted(row.kept_bytes for row in deduplicated_df.collect()) == [b"12", b"34"]


def test_empty_table(spark):
    assert remove_duplicate_substrings(make_documents_df(spark, [])).collect() == []
