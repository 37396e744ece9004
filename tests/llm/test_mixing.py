"""Test that raked probabilities meet their target marginals and that samples follow them."""

import pytest
from pyspark.sql import functions as F

from cartlake.llm.mixing import (
    RakingConfig,
    TemperatureSampling,
    sample_mixture,
    summarize_token_shares,
    with_tokens_and_topic,
)
from tests.comparison import rows
from tests.llm.corpus import make_documents_df, with_conflicting_columns

TARGETS = {
    "source": {"web": 2, "books": 1, None: 1},
    "lang": TemperatureSampling(0),
    "topic": {0: 0.5, 1: 0.25, 2: 0.25, "absent": 9},
}
SCHEMA = "doc_id long, source string, lang string, n_tokens long"


@pytest.fixture(scope="module")
def corpus(spark):
    """Build a corpus with correlated source and language, so one sweep cannot meet both targets."""
    return spark.range(30_000).selectExpr(
        "id AS doc_id",
        "CASE WHEN id % 10 < 6 THEN 'web' WHEN id % 10 < 8 THEN 'books' WHEN id % 20 = 8"
        " THEN 'unlisted' END AS source",
        "IF(pmod(hash(id), 10) < IF(id % 10 < 6, 8, 4), 'en', 'de') AS lang",
        "pmod(hash(id, 1), 3) AS topic",
        "20 + pmod(hash(id, 2), 100) AS n_tokens",
    )


def test_meets_all_target_marginals(corpus):
    mixture_df = sample_mixture(corpus, TARGETS, keep_share=0.25)
    token_budget = 0.25 * corpus.agg(F.sum("n_tokens")).first()[0]
    target_shares = {
        "source": {"web": 0.5, "books": 0.25, None: 0.25, "unlisted": 0},
        "lang": {"en": 0.5, "de": 0.5},
        "topic": {0: 0.5, 1: 0.25, 2: 0.25},
    }
    for dimension, target in target_shares.items():
        summary = summarize_token_shares(mixture_df, dimension).collect()
        expected_shares = {
            row[0]: row.expected_tokens / token_budget for row in summary
        }
        sampled_shares = {row[0]: row.selected_tokens / token_budget for row in summary}
        assert expected_shares == pytest.approx(target, abs=1e-5)
        assert sampled_shares == pytest.approx(target, abs=0.025)


def test_distributed_raking_matches_local_raking(corpus):
    local, distributed = (
        sample_mixture(
            docs,
            TARGETS,
            0.25,
            raking=RakingConfig(max_sweeps=2, max_local_cells=limit),
        )
        .orderBy("doc_id")
        .toArrow()
        for docs, limit in ((corpus, 100), (corpus.repartition(5), 0))
    )
    assert local["probability"].to_numpy() == pytest.approx(
        distributed["probability"].to_numpy()
    )
    assert local["selected"].equals(distributed["selected"])


def test_two_by_two_table_matches_hand_computed_probabilities(spark):
    cells = [
        (1, "a", "x", 100),
        (2, "a", "y", 100),
        (3, "b", "x", 100),
        (4, "b", "y", 100),
    ]
    targets = {"source": {"a": 3, "b": 1}, "lang": {"x": 4, "y": 1}}
    mixture_df = sample_mixture(
        spark.createDataFrame(cells, SCHEMA), targets, 0.25
    ).orderBy("doc_id")
    assert [row.probability for row in mixture_df.collect()] == pytest.approx(
        [0.6, 0.15, 0.2, 0.05]
    )


def test_fully_samples_undersized_source_and_preserves_edge_case_rows(spark, caplog):
    values = [(1, "big", None, 990), (2, "small", None, 5), (2, "small", None, 5)]
    values += [(None, "big", None, None), (3, "void", None, -4)]
    docs = with_conflicting_columns(
        spark.createDataFrame(values, SCHEMA), "_cell", "_chance", "selected"
    )
    mixture_df = sample_mixture(docs, {"source": TemperatureSampling(0)}, 0.5)
    probabilities = dict(rows(mixture_df, "source", "probability"))
    assert probabilities == pytest.approx({"big": 490 / 990, "small": 1, "void": 0})
    assert (
        rows(mixture_df.filter("doc_id = 2"), "selected", "_cell")
        == [(True, "mine")] * 2
    )
    assert mixture_df.count() == 5
    assert not caplog.text


def test_first_target_takes_precedence_on_conflict(spark, caplog):
    docs = spark.createDataFrame([(1, "a", "x", 100), (2, "b", "y", 100)], SCHEMA)
    mixture_df = sample_mixture(
        docs, {"source": {"a": 3, "b": 1}, "lang": TemperatureSampling(0)}, 0.5
    )
    assert dict(rows(mixture_df, "source", "probability")) == pytest.approx(
        {"a": 0.75, "b": 0.25}
    )
    assert "misses one of its targets" in caplog.text


def test_assigns_topic_by_key_term(spark):
    texts = [
        "Planets orbit; planets shine",
        "the the the PLANETS " * 50_000,
        "a b c",
        "",
        None,
    ]
    actual = (
        with_tokens_and_topic(make_documents_df(spark, texts), 1000)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.n_tokens for row in actual] == [5, 200_001, 4, 1, 1]
    assert actual[0].topic is not None
    assert [row.topic for row in actual] == [actual[0].topic] * 2 + [None] * 3


def test_empty_table(spark):
    assert (
        sample_mixture(
            spark.createDataFrame([], SCHEMA), {"source": TemperatureSampling(0.5)}, 0.5
        ).collect()
        == []
    )
