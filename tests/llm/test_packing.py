"""Test that sequence packing round-trips token ids exactly."""

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cartlake.llm import tokens
from cartlake.llm.packing import BestFitPacker, Piece, pack, build_sequences
from cartlake.llm.tokens import BatchTokenizer, resolve_vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

VOCABULARY = "byte_bpe_50k.json"


def reference_token_ids(
    texts: list, vocabulary_name: str = VOCABULARY
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(resolve_vocabulary_path(vocabulary_name)))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def validated_sequence_lengths(pieces: list, capacity: int) -> list[int]:
    """Return the sequence lengths, asserting that each is contiguous and within ``capacity``."""
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    assert max(lengths.values()) <= capacity
    return list(lengths.values())


@pytest.mark.parametrize("name", [VOCABULARY, "word_bpe_49k.json"])
def test_batch_tokenizer_matches_reference(name, monkeypatch):
    monkeypatch.setattr(tokens, "MAX_REMEMBERED_WORDS", 300)
    rng = random.Random(0)
    fragments = [
        *"ab Z.,'1 \n\t\r\x0b\x1c\x85\u00a0\u2028é漢🙂",
        "'s",
        "'ll",
        "  ",
        "<|endoftext|>",
    ]
    tokenizer = BatchTokenizer(resolve_vocabulary_path(name).read_text("utf-8"))
    batches = [
        ["".join(rng.choices(fragments, k=n % 25)) for n in range(800)]
        for _ in range(3)
    ]
    for texts in [*batches, [""], EDGE_CASE_TEXTS[1:], [generate_text(1, 500)] * 2]:
        ids, offsets = tokenizer.encode(pa.array(texts))
        assert [
            text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])
        ] == reference_token_ids(texts, name)


def test_packer_uses_best_fit_and_closes_fullest_window():
    packer = BestFitPacker(capacity=10, limit=2)

    def place(length: int) -> list[list[int]]:
        closed_windows = packer.place(Piece(0, 0, length, length, b""))
        return [[piece.length for piece in window] for window in closed_windows]

    assert [place(length) for length in (5, 7, 2, 10, 6, 4)] == [
        [],
        [],
        [],
        [[10]],
        [[7, 2]],
        [[6, 4]],
    ]
    assert [[piece.length for piece in window] for window in packer.leftovers()] == [
        [5]
    ]


def test_round_trips_token_ids_with_low_padding(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 20_000),
        *(generate_text(n, n * 7 % 90) for n in range(300)),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, texts), "start", "ids", "sequence_id", "merge_group"
    )
    packed_df = pack(
        docs,
        resolve_vocabulary_path(VOCABULARY),
        end_id=1,
        sequence_length=256,
        open_windows=16,
    )
    pieces = packed_df.orderBy("start").collect()
    expected = [ids + [1] for ids in reference_token_ids(texts)]
    ids_by_doc = defaultdict(list)
    for piece in pieces:
        assert piece.start == len(ids_by_doc[piece.doc_id])
        assert piece.doc_tokens == len(expected[piece.doc_id])
        assert piece.length == min(256, piece.doc_tokens - piece.start)
        ids_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert ids_by_doc == dict(enumerate(expected))
    assert np.mean(validated_sequence_lengths(pieces, 256)) > 0.97 * 256

    padded_df = build_sequences(packed_df, pad_id=7, sequence_length=256)
    sequences_by_id = {row.sequence_id: row for row in padded_df.collect()}
    for piece in pieces:
        sequence = sequences_by_id[piece.sequence_id]
        assert piece.offset in sequence.piece_offsets
        assert sequence.ids[4 * piece.offset :].startswith(piece.ids)
    for row in sequences_by_id.values():
        padding = np.frombuffer(row.ids, "<u4")[row.n_tokens :].tolist()
        assert padding == (
            [] if row.n_tokens.bit_count() == 1 else [7] * (256 - row.n_tokens)
        )


def test_merges_partial_sequences_across_partitions_with_duplicate_and_null_ids(spark):
    docs = make_documents_df(
        spark, ["a", "a", "b", "c", None, "d"], [1, 1, 1, None, None, 2]
    )
    pieces = pack(docs, resolve_vocabulary_path(VOCABULARY), end_id=1).collect()
    assert Counter(piece.doc_id for piece in pieces) == {1: 3, None: 2, 2: 1}
    assert validated_sequence_lengths(pieces, 2048) == [11]


def test_empty_table(spark):
    assert (
        pack(
            make_documents_df(spark, []), resolve_vocabulary_path(VOCABULARY), end_id=1
        ).collect()
        == []
    )
