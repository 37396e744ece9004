"""Test lattice sums against enumeration, and document scores against a reference forward pass."""

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest

from cartlake.llm import likelihood
from cartlake.llm.lattice import Lattice, PieceTrie, read_pieces
from cartlake.llm.tokens import resolve_vocabulary_path
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

VOCABULARY = "piece_bpe_32k.model"
TRAINING_TEXTS = [
    *(generate_text(n, 200) for n in range(40)),
    generate_text(0, 200),
    None,
    "Two words",
]


def enumerate_segmentations(word: bytes, pieces: list[bytes]) -> Iterator[list[int]]:
    if not word:
        yield []
    for piece_id, piece in enumerate(pieces):
        if word.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(word[len(piece) :], pieces)
            )


def tokenize_words(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), b""]


def reference_baseline(
    text: str | None, counts: Counter, total: int
) -> tuple[int, int, float]:
    tokens = tokenize_words(text)
    score = sum(
        math.log10((counts[token] + 1) / (total + len(counts) + 1)) for token in tokens
    )
    return len(tokens), sum(token in counts for token in tokens), score


def reference_score(
    text: str | None, scores: dict[bytes, float], log_end: float
) -> float:
    """Compute the log10 likelihood by running the forward algorithm over the entire text."""
    normalized = b"".join(b" " + word for word in tokenize_words(text)[:-1])
    log_alphas = [0.0]
    for end in range(1, len(normalized) + 1):
        starts = [
            start
            for start in range(max(0, end - 48), end)
            if normalized[start:end] in scores
        ]
        log_alphas.append(
            np.logaddexp.reduce(
                [log_alphas[start] + scores[normalized[start:end]] for start in starts]
            )
        )
    return (log_alphas[-1] + log_end) / math.log(10)


@pytest.fixture(scope="module")
def model(spark):
    return likelihood.fit(
        make_documents_df(spark, TRAINING_TEXTS), resolve_vocabulary_path(VOCABULARY)
    )


def test_lattice_sums_over_all_segmentations():
    pieces = [b" ", b"a", b"b", b" a", b"ab", b"ba", b"abab", b" abb", b"aa"]
    probs = np.random.default_rng(0).dirichlet(np.ones(len(pieces)))
    words = [b"a", b"abab", b"bbb", b"abbaabab", b"aaaaaaa"]
    counts = np.array([3, 1, 2, 5, 1])
    word_probs = []
    expected_counts = np.zeros(len(pieces))
    for word, count in zip(words, counts):
        paths = list(enumerate_segmentations(b" " + word, pieces))
        word_probs.append(sum(probs[path].prod() for path in paths))
        for path in paths:
            np.add.at(
                expected_counts, path, count * probs[path].prod() / word_probs[-1]
            )
    lattice = Lattice(pa.array(words), PieceTrie(pieces))
    assert np.exp(lattice.log_likelihoods(np.log(probs))) == pytest.approx(word_probs)
    assert lattice.expected_counts(np.log(probs), counts) == pytest.approx(
        expected_counts
    )


def test_model_preserves_vocabulary_and_probabilities_sum_to_one(model):
    assert model.pieces.value == read_pieces(resolve_vocabulary_path(VOCABULARY))[0]
    assert np.exp(model.log_scores).sum() + math.exp(model.log_end) == pytest.approx(1)


@pytest.mark.parametrize("common_words", [0, 50, 10**6])
def test_scores_match_reference_for_any_broadcast_size(spark, model, common_words):
    texts = [
        *EDGE_CASE_TEXTS,
        TRAINING_TEXTS[0],
        generate_text(100, 3000),
        generate_text(102, 900).replace(" ", ""),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, texts), "score", "word", "count", "row"
    )
    actual = (
        likelihood.score(docs, model, common_words=common_words)
        .orderBy("doc_id")
        .collect()
    )
    counts = Counter(token for text in TRAINING_TEXTS for token in tokenize_words(text))
    scores = dict(zip(model.pieces.value, model.log_scores))
    for row, text in zip(actual, texts, strict=True):
        expected = reference_baseline(text, counts, counts.total())
        assert (row.n_tokens, row.n_known, row.base_score) == pytest.approx(expected)
        assert row.score == pytest.approx(reference_score(text, scores, model.log_end))


def test_training_improves_unseen_text_score_and_ranks_noise_lower(spark, model):
    unseen_text = generate_text(101, 300)
    # The reversed text is deliberately corrupted for the test.
    docs = make_documents_df(spark, [unseen_text, unseen_text[::-1]])
    untrained_model = likelihood.fit(
        make_documents_df(spark, TRAINING_TEXTS), resolve_vocabulary_path(VOCABULARY), 0
    )
    before, _ = likelihood.score(docs, untrained_model).orderBy("doc_id").collect()
    after, noise = likelihood.score(docs, model).orderBy("doc_id").collect()
    assert after.score > 0.7 * before.score
    assert after.score > 0.7 * noise.score


def test_model_round_trip_preserves_scores(spark, model, tmp_path):
    likelihood.write_model(model, f"{tmp_path}/model")
    loaded_model = likelihood.read_model(spark, f"{tmp_path}/model")
    docs = make_documents_df(spark, [*EDGE_CASE_TEXTS, generate_text(103, 100)])
    assert_same_rows(
        likelihood.score(docs, loaded_model), likelihood.score(docs, model)
    )


def test_handles_empty_inputs_and_duplicate_or_null_ids(spark):
    model = likelihood.fit(
        make_documents_df(spark, []), resolve_vocabulary_path(VOCABULARY)
    )
    actual = likelihood.score(
        make_documents_df(spark, ["a b"] * 3, [1, 1, None]), model
    ).collect()
    assert [(row.n_tokens, row.n_known, row.base_score) for row in actual] == [
        (3, 0, 0)
    ] * 3
    assert all(-math.inf < row.score < 0 for row in actual)
    assert likelihood.score(make_documents_df(spark, []), model).collect() == []
