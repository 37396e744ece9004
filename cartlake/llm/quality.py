"""Record quality rule results in a ledger, to apply and compare policies without rescanning text.

Each rule is assigned one bit of ``failures``. A policy is a bitmask of rules, so evaluating a new
policy or ablating a rule takes only bitwise operations on a narrow table. The rules follow Rae et
al., "Scaling language models" (2021), appendix A.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_and,
    bit_or,
    col,
    count,
    inline,
    lit,
    raise_error,
    shiftleft,
    struct,
    when,
)

from cartlake.llm import arrays
from cartlake.llm.frames import stage, unique_column_name, utf8_bytes

TEXT_BYTES_PER_BATCH = 2**20
SYMBOLS = b"#*$%&|<>"

MEASUREMENTS = {
    "n_words": "runs of bytes other than the space and tab to carriage return",
    "word_chars": "code points in words",
    "n_symbols": "characters out of SYMBOLS",
    "n_capitals": "letters A to Z",
    "n_digits": "digits 0 to 9",
    "n_letterless_words": "words without an ASCII letter or any character beyond ASCII",
    "n_repeat_words": "words in a three-word window that the text holds twice or more",
    "n_lines": "lines with a word",
    "n_dup_lines": "lines with a word that equal an earlier line",
}


@dataclass(frozen=True)
class Rule:
    """A threshold check on ``measure``. If ``per`` is set, the thresholds are percentages of it.

    Ledgers persist across code versions, so a changed rule must use a new bit, not its old one.
    """

    bit: int
    name: str
    measure: str
    per: str | None = None
    at_least: int = 0
    at_most: int | None = None

    def fails(self, metrics: Column) -> Column:
        """Return a boolean column that is true where the ``metrics`` struct violates the rule."""
        value = metrics[self.measure]
        denominator = lit(1)
        if self.per:
            value = value * 100
            denominator = metrics[self.per]
        too_low = value < denominator * self.at_least
        return (
            too_low
            if self.at_most is None
            else too_low | (value > denominator * self.at_most)
        )


TOO_SHORT = Rule(0, "too_short", "n_words", at_least=50)
REPETITIVE = Rule(1, "repetitive", "n_repeat_words", "n_words", at_most=50)
SYMBOL_HEAVY = Rule(2, "symbol_heavy", "n_symbols", "n_words", at_most=10)
REPEATED_LINES = Rule(3, "repeated_lines", "n_dup_lines", "n_lines", at_most=50)
NON_ALPHABETIC = Rule(4, "not_words", "n_letterless_words", "n_words", at_most=20)
UPPERCASE_HEAVY = Rule(5, "shouting", "n_capitals", "word_chars", at_most=40)
ABNORMAL_WORD_LENGTH = Rule(
    6, "odd_word_length", "word_chars", "n_words", at_least=300, at_most=1000
)
DIGIT_HEAVY = Rule(7, "digit_heavy", "n_digits", "word_chars", at_most=15)
SOME_REPEATED_LINES = Rule(
    8, "some_repeated_lines", "n_dup_lines", "n_lines", at_most=30
)


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules that a document must pass to be kept."""

    version: int
    rules: tuple[Rule, ...]

    def rejects(self) -> Column:
        """Return a boolean column that is true for ledger rows that fail the policy.

        Evaluating it raises an error if the ledger was built without one of the policy's rules.
        """
        mask = _rules_bitmask(self.rules)
        return when(
            col("evaluated").bitwiseAND(mask) == mask,
            col("failures").bitwiseAND(mask) != 0,
        ).otherwise(raise_error(f"The ledger lacks a rule of policy {self.version}."))


BASIC_POLICY = Policy(1, (TOO_SHORT, REPETITIVE))
STANDARD_POLICY = Policy(
    2,
    (
        *BASIC_POLICY.rules,
        SYMBOL_HEAVY,
        REPEATED_LINES,
        NON_ALPHABETIC,
        UPPERCASE_HEAVY,
    ),
)
STRICT_POLICY = Policy(
    3, (*STANDARD_POLICY.rules, ABNORMAL_WORD_LENGTH, DIGIT_HEAVY, SOME_REPEATED_LINES)
)


def build_ledger(
    docs: DataFrame,
    rules: Sequence[Rule] = STRICT_POLICY.rules,
    *,
    path: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Write one row per document: ``doc_id``, the ``MEASUREMENTS``, ``failures`` and ``evaluated``.

    The ledger is written as plain Parquet to ``path``, which must not exist yet, or by default to
    the shared staging directory. All metrics are zero for null and empty texts, so they fail only
    rules with a minimum count. A value exactly on a threshold passes. Texts are not truncated, rows
    are measured independently regardless of id, and other columns are ignored.
    """
    doc_metrics = docs.select(
        col(id_column).alias("doc_id"), _measure_text(text_column).alias("counts")
    )
    ledger = doc_metrics.select(
        "doc_id",
        "counts.*",
        _failure_bitmask(col("counts"), rules).alias("failures"),
        lit(_rules_bitmask(rules)).cast("long").alias("evaluated"),
    )
    return stage(ledger, path)


def apply_policy(ledger: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Add a ``kept`` flag and the ``policy_version`` used to compute it."""
    return ledger.withColumns(
        {"kept": ~policy.rejects(), "policy_version": lit(policy.version)}
    )


def filter_by_policy(
    docs: DataFrame, policy: Policy = STANDARD_POLICY, *, text_column: str = "text"
) -> DataFrame:
    """Return the rows that pass the policy, unchanged. Rules run inline, so no text is shuffled."""
    metrics_column = unique_column_name(docs, "_counts")
    with_metrics = docs.withColumn(metrics_column, _measure_text(text_column))
    return with_metrics.filter(
        _failure_bitmask(col(metrics_column), policy.rules) == 0
    ).drop(metrics_column)


def compute_rule_ablations(
    ledger: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """For each rule, count the documents that fail it and those that would pass without it.

    ``always_with`` and ``ever_with`` are the bitwise AND and OR of ``failures`` over the documents
    that fail the rule.
    """
    failure_counts = ledger.filter(policy.rejects()).groupBy("failures")
    failure_counts = failure_counts.agg(
        count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    flags = ((lit(rule.name), lit(1 << rule.bit).cast("long")) for rule in policy.rules)
    rules = array(
        *(struct(name.alias("rule"), flag.alias("flag")) for name, flag in flags)
    )
    fails_rule = col("failures").bitwiseAND(col("flag")) != 0
    is_only_failure = col("failures").bitwiseAND(_rules_bitmask(policy.rules)) == col(
        "flag"
    )
    return (
        failure_counts.select("*", inline(rules))
        .groupBy("rule")
        .agg(
            F.sum(col("docs") * fails_rule.cast("long")).alias("failing_docs"),
            F.sum(col("docs") * is_only_failure.cast("long")).alias("saved_docs"),
            F.sum(col("words") * is_only_failure.cast("long")).alias("saved_words"),
            bit_and(when(fails_rule, col("failures"))).alias("always_with"),
            bit_or(when(fails_rule, col("failures"))).alias("ever_with"),
        )
    )


def compare_policies(ledger: DataFrame, old: Policy, new: Policy) -> DataFrame:
    """Count documents and words, grouped by whether the old and new policies keep them."""
    return ledger.groupBy(
        (~old.rejects()).alias("kept_before"), (~new.rejects()).alias("kept_after")
    ).agg(count("*").alias("docs"), F.sum("n_words").alias("words"))


def _rules_bitmask(rules: Sequence[Rule]) -> int:
    bits = {rule.bit for rule in rules}
    if len(bits) < len(rules) or not bits <= set(range(63)):
        raise ValueError("Every rule needs a bit of its own, from 0 to 62.")
    return sum(1 << bit for bit in bits)


def _failure_bitmask(metrics: Column, rules: Sequence[Rule]) -> Column:
    bits = (shiftleft(rule.fails(metrics).cast("long"), rule.bit) for rule in rules)
    return sum(bits, lit(0).cast("long"))


def _measure_text(text_column: str) -> Column:
    @arrow_udf(", ".join(f"{name} long" for name in MEASUREMENTS))
    def compute_metrics(texts: pa.Array) -> pa.Array:
        batch_slices = arrays.slice_texts_by_bytes(texts, TEXT_BYTES_PER_BATCH)
        metrics = (
            _compute_word_stats(texts[batch_slice])
            | _compute_line_stats(texts[batch_slice])
            for batch_slice in batch_slices
        )
        return pa.concat_arrays(
            [pa.record_batch(columns).to_struct_array() for columns in metrics]
        )

    # Mark the UDF nondeterministic so the optimizer does not inline it into every rule that uses it.
    return compute_metrics.asNondeterministic()(utf8_bytes(text_column))


def _compute_word_stats(texts: pa.Array) -> dict[str, np.ndarray]:
    words, offsets = arrays.split_words(texts)
    codes, vocabulary = arrays.dictionary_encode(words)
    data, word_offsets = arrays.flatten_texts(vocabulary)

    def sum_per_text(per_word_counts: np.ndarray) -> np.ndarray:
        return arrays.segment_sums(per_word_counts[codes], offsets)

    def count_per_word(byte_mask: np.ndarray) -> np.ndarray:
        return arrays.segment_sums(byte_mask, word_offsets)

    is_upper = (data >= ord("A")) & (data <= ord("Z"))
    is_letter = is_upper | ((data >= ord("a")) & (data <= ord("z"))) | (data >= 0x80)
    return {
        "n_words": np.diff(offsets),
        "word_chars": sum_per_text(count_per_word(data & 0xC0 != 0x80)),
        "n_symbols": sum_per_text(
            count_per_word(np.isin(np.arange(256), list(SYMBOLS))[data])
        ),
        "n_capitals": sum_per_text(count_per_word(is_upper)),
        "n_digits": sum_per_text(
            count_per_word((data >= ord("0")) & (data <= ord("9")))
        ),
        "n_letterless_words": sum_per_text(count_per_word(is_letter) == 0),
        "n_repeat_words": arrays.segment_sums(
            _repeated_ngram_mask(codes, len(vocabulary), offsets), offsets
        ),
    }


def _repeated_ngram_mask(
    codes: np.ndarray, n_codes: int, offsets: np.ndarray
) -> np.ndarray:
    text_idx = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    starts = np.flatnonzero(text_idx[:-2] == text_idx[2:])
    # Extend the n-grams one word at a time, pruning those whose prefix is not repeated.
    keys = text_idx[starts] * n_codes + codes[starts]
    for step in (1, 2):
        ngram_codes, _ = arrays.dictionary_encode(keys * n_codes + codes[starts + step])
        is_repeated = np.bincount(ngram_codes)[ngram_codes] > 1
        starts = starts[is_repeated]
        keys = ngram_codes[is_repeated]
    mask = np.zeros(len(codes), bool)
    mask[starts[:, None] + np.arange(3)] = True
    return mask


def _compute_line_stats(texts: pa.Array) -> dict[str, np.ndarray]:
    lines = pc.split_pattern(texts, b"\n")
    has_word = pc.match_substring_regex(lines.flatten(), r"[^\x20\x09-\x0D]")
    text_idx = lines.value_parent_indices().filter(has_word).to_numpy()
    codes, _ = arrays.dictionary_encode(lines.flatten().filter(has_word))
    n_lines = np.bincount(text_idx, minlength=len(texts))
    distinct_line_text_idx = np.unique(codes * len(texts) + text_idx) % len(texts)
    return {
        "n_lines": n_lines,
        "n_dup_lines": n_lines
        - np.bincount(distinct_line_text_idx, minlength=len(texts)),
    }
