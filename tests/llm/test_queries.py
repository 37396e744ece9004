"""Test the predefined queries on the sample tables against brute-force references."""

import hashlib
import html
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from cartlake.llm import quality, queries
from tests.comparison import assert_same_table
from tests.llm import test_neighbours, test_repeats
from tests.llm.test_likelihood import reference_baseline, tokenize_words
from tests.llm.test_packing import validated_sequence_lengths, reference_token_ids
from tests.llm.test_quality import reference_metrics
from tests.llm.test_sharding import group_by_shard
from tests.llm.test_simhash import reference_connected_components, reference_simhash


@pytest.fixture(scope="module")
def folder(data_root):
    return data_root / "sf0.001"


@pytest.fixture(scope="module")
def texts(folder) -> dict[int, str]:
    table = pq.read_table(folder / "documents.parquet").sort_by("doc_id")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="module")
def run(spark, folder):
    return lambda query, data_dir=folder: sorted(
        query(spark, str(data_dir)).collect(), key=lambda r: r[0]
    )


def test_pack_documents(run, texts):
    ids_by_doc = {
        doc_id: [*ids, 1]
        for doc_id, ids in zip(texts, reference_token_ids(list(texts.values())))
    }
    pieces = run(queries.pack_documents)
    assert sum(validated_sequence_lengths(pieces, 2048)) == sum(
        map(len, ids_by_doc.values())
    )
    for piece in pieces:
        piece_ids = np.array(
            ids_by_doc[piece.doc_id][piece.start :][: piece.length], "<u4"
        )
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(piece_ids),
            len(ids_by_doc[piece.doc_id]),
        )


def test_subword_likelihoods(run, texts):
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in texts}
    counts = Counter(
        token
        for doc_id in texts
        if not held_out[doc_id]
        for token in tokenize_words(texts[doc_id])
    )
    actual = run(queries.subword_likelihoods)
    total = counts.total()
    assert {row.doc_id: row.held_out for row in actual} == held_out
    for row in actual:
        expected = reference_baseline(texts[row.doc_id], counts, total)
        assert (row.n_tokens, row.n_known, row.base_score) == pytest.approx(expected)
        assert row.train_tokens == total and row.score < 0


def test_nearest_embeddings(run, data_root):
    table = pq.read_table(data_root / "sf0.1/embeddings.parquet").sort_by("vec_id")
    vectors = np.array(table["embedding"].to_pylist())
    expected = test_neighbours.brute_force_knn(vectors, range(0, len(vectors), 20), 20)
    actual = run(queries.nearest_embeddings, data_root / "sf0.1")
    assert len(actual) == len(expected)
    assert test_neighbours.recall(actual, expected) >= 0.9


def test_mix_sources(run, data_root):
    actual = run(queries.mix_sources, data_root / "sf0.01")
    for dimension, target in queries.MIXTURE_TARGETS.items():
        available_tokens, expected_tokens = Counter(), Counter()
        for row in actual:
            available_tokens[row[dimension]] += row.n_tokens
            expected_tokens[row[dimension]] += row.n_tokens * row.probability
        weights = {
            value: tokens**target.exponent for value, tokens in available_tokens.items()
        }
        scale = (
            queries.SAMPLE_FRACTION * available_tokens.total() / sum(weights.values())
        )
        target_tokens = {
            value: min(weight * scale, available_tokens[value])
            for value, weight in weights.items()
        }
        assert dict(expected_tokens) == pytest.approx(target_tokens, rel=0.02)


def test_quality_ledger(run, texts, folder):
    rows_by_id = {row.doc_id: row for row in run(queries.quality_ledger)}
    for doc_id, text in texts.items():
        row, expected = rows_by_id[doc_id].asDict(), reference_metrics(text)
        assert all(
            row[name] == value for name, value in expected.items() if name in row
        )
        failed = row["n_words"] < 50 or 2 * row["n_repeat_words"] > row["n_words"]
        assert row["base_failed"] == failed and not (failed and row["kept"])
    labels = pq.read_table(folder / "labels.parquet").to_pylist()
    labelled_rows = [
        (rows_by_id[label["doc_id"]], label["quality"]) for label in labels
    ]
    assert (
        np.mean(
            [row.kept == is_good for row, is_good in labelled_rows if row.n_words >= 50]
        )
        > 0.95
    )


def test_quality_ablations(run):
    ledger = run(queries.quality_ledger)
    expected = set()
    for policy in (
        quality.BASIC_POLICY,
        quality.STANDARD_POLICY,
        quality.STRICT_POLICY,
    ):
        failed_rules = [
            [rule for rule in policy.rules if row.failures >> rule.bit & 1]
            for row in ledger
        ]
        for rule in policy.rules:
            n_failing = sum(rule in rules for rules in failed_rules)
            recovered_word_counts = [
                row.n_words
                for row, rules in zip(ledger, failed_rules)
                if rules == [rule]
            ]
            expected.add(
                (
                    policy.version,
                    rule.name,
                    n_failing,
                    len(recovered_word_counts),
                    sum(recovered_word_counts),
                )
            )
    assert {row[:5] for row in run(queries.quality_ablations)} == expected


def test_simhash_components(run, texts):
    fingerprints = [reference_simhash(text) for text in texts.values()]
    ids = list(texts)
    expected = zip(ids, fingerprints, reference_connected_components(fingerprints))
    assert run(queries.simhash_components) == [
        (doc_id, f"{fp:016x}", ids[root]) for doc_id, fp, root in expected
    ]


def test_repeated_passages(run, texts):
    encoded = [text.encode() for text in texts.values()]
    deduped = test_repeats.brute_force_remove_repeats(encoded, 200)
    expected = [
        (
            doc_id,
            len(text),
            len(text) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, text, (spans, kept_bytes) in zip(texts, encoded, deduped)
    ]
    assert run(queries.repeated_passages) == expected


def test_shard_documents(run, texts):
    actual = run(queries.shard_documents)
    group_by_shard(actual, 24)
    encoded = ((doc_id, text.encode()) for doc_id, text in texts.items())
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "rows") for doc_id, text in encoded
    ]
    assert [row[:4] for row in actual] == expected


def test_page_texts(run, data_root):
    pages = (
        pq.read_table(data_root / "sf0.01/pages.parquet").sort_by("page_id").to_pylist()
    )
    for row, page in zip(
        run(queries.page_texts, data_root / "sf0.01"), pages, strict=True
    ):
        blocks = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        assert row[:4] == (page["page_id"], page["url"], text, len(text))


def test_url_verdicts(spark, data_root):
    with duckdb.connect() as connection:
        connection.register("pages", pq.read_table(data_root / "sf0.01/pages.parquet"))
        expected = connection.sql(queries.URL_VERDICTS_SQL).to_arrow_table()
    assert_same_table(
        queries.url_verdicts(spark, str(data_root / "sf0.01")).toArrow(), expected
    )
