"""Test quality metrics against plain Python, and policies and ablations against known cases."""

import random
import re
from collections import Counter

import pytest

from cartlake.llm import quality
from tests.comparison import get_physical_plan, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

CLEAN_TEXT = generate_text(0, 200)
# Synthetic low-quality texts, keyed by the rule that each is designed to fail.
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(1, 49),
    "repetitive": " ".join([generate_text(2, 30).replace("\n", " ")] * 3),
    "symbol_heavy": CLEAN_TEXT.replace(" ", "$ "),
    "repeated_lines": CLEAN_TEXT + "\nagain" * 40,
    "not_words": CLEAN_TEXT.replace(" ", " - "),
    "shouting": CLEAN_TEXT.upper(),
}


def reference_metrics(text: str | None) -> dict[str, int]:
    text, word_pattern = text or "", re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text)
    lines = [line for line in text.split("\n") if word_pattern.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_capitals": len(re.findall("[A-Z]", text)),
        "n_digits": len(re.findall("[0-9]", text)),
        "n_letterless_words": sum(
            not re.search("[A-Za-z]|[^\0-\x7f]", word) for word in words
        ),
        "n_repeat_words": len(repeated_positions),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
    }


@pytest.fixture(scope="module")
def ledger(spark):
    texts = [
        *LOW_QUALITY_TEXTS.values(),
        CLEAN_TEXT,
        generate_text(3, 50),
        "SHORT AND LOUD",
    ]
    return quality.build_ledger(make_documents_df(spark, texts))


def test_metrics_match_reference(spark):
    rng = random.Random(0)
    fragments = ["a ", "b ", "A1 ", "é#", "\n", "\r\n", " ", "a b a\n"]
    texts = [*EDGE_CASE_TEXTS, *LOW_QUALITY_TEXTS.values(), generate_text(4, 200_000)]
    texts += ["".join(rng.choices(fragments, k=n % 30)) for n in range(300)]
    docs = with_conflicting_columns(
        make_documents_df(spark, texts), "n_words", "failures", "counts"
    )
    actual = (
        quality.build_ledger(docs)
        .orderBy("doc_id")
        .select(*quality.MEASUREMENTS)
        .collect()
    )
    assert [row.asDict() for row in actual] == [
        reference_metrics(text) for text in texts
    ]


def test_each_failed_rule_sets_its_own_bit(ledger):
    results = quality.apply_policy(ledger).orderBy("doc_id").collect()
    failed_rules = [
        [
            rule.name
            for rule in quality.STANDARD_POLICY.rules
            if row.failures >> rule.bit & 1
        ]
        for row in results
    ]
    assert failed_rules == [
        *([name] for name in LOW_QUALITY_TEXTS),
        [],
        [],
        ["too_short", "shouting"],
    ]
    assert [row.doc_id for row in results if row.kept] == [6, 7]


def test_ablations_match_policy_without_rule(ledger):
    ablations = {
        row.rule: row for row in quality.compute_rule_ablations(ledger).collect()
    }
    for rule in quality.STANDARD_POLICY.rules:
        ablated_policy = quality.Policy(
            0, tuple(set(quality.STANDARD_POLICY.rules) - {rule})
        )
        recovered_rows = ledger.filter(
            quality.STANDARD_POLICY.rejects() & ~ablated_policy.rejects()
        ).collect()
        assert ablations[rule.name].saved_docs == len(recovered_rows) == 1
        assert ablations[rule.name].saved_words == recovered_rows[0].n_words
    uppercase_stats = ablations["shouting"]
    assert (
        uppercase_stats.failing_docs,
        uppercase_stats.always_with,
        uppercase_stats.ever_with,
    ) == (2, 32, 33)


def test_compares_policies_without_recomputing_metrics(ledger):
    comparison_df = quality.compare_policies(
        ledger, quality.BASIC_POLICY, quality.STANDARD_POLICY
    )
    expected = [(False, False, 3), (True, False, 4), (True, True, 2)]
    assert rows(comparison_df, "kept_before", "kept_after", "docs") == expected
    assert "Python" not in get_physical_plan(comparison_df)


def test_apply_policy_raises_when_ledger_is_missing_rules(spark, tmp_path):
    quality.build_ledger(
        make_documents_df(spark, [CLEAN_TEXT]),
        quality.BASIC_POLICY.rules,
        path=f"{tmp_path}/old",
    )
    with pytest.raises(Exception, match="lacks a rule of policy 2"):
        quality.apply_policy(spark.read.parquet(f"{tmp_path}/old")).collect()


def test_filter_preserves_rows_and_computes_metrics_once(spark):
    docs = make_documents_df(
        spark,
        [CLEAN_TEXT, CLEAN_TEXT, CLEAN_TEXT, None, *LOW_QUALITY_TEXTS.values()],
        [1, 1, None, *range(7)],
    )
    docs = with_conflicting_columns(docs, "_counts", "failures")
    filtered_df = quality.filter_by_policy(docs)
    assert filtered_df.columns == docs.columns
    assert get_physical_plan(filtered_df).count("measure(") == 1
    assert rows(filtered_df, "doc_id", "_counts") == [
        (1, "mine"),
        (1, "mine"),
        (None, "mine"),
    ]


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_empty_table_and_null_or_empty_text(spark, texts):
    result_df = quality.apply_policy(
        quality.build_ledger(make_documents_df(spark, texts))
    )
    assert rows(result_df, "failures", "kept") == [(1, False)] * len(texts)
