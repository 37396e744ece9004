"""URL allowlists and blocklists, where the longest matching rule takes precedence.

Rules are stored in a trie keyed by host labels from right to left and then by path segments, so
lookup cost is independent of the number of rules. The trie is broadcast to avoid shuffling pages.
"""

import math
import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    greatest,
    lit,
    make_valid_utf8,
    pmod,
    regexp_extract,
    translate,
    when,
    xxhash64,
)

from cartlake.llm.frames import stage, unique_column_name

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
# Conservative estimate of the trie memory used per character of a rule.
TRIE_BYTES_PER_CHARACTER = 50
# Reserved trie keys. Host labels and path segments never contain a slash, so they cannot collide.
_PATHS, _ENDINGS = "/paths", "/endings"


class Rule(NamedTuple):
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, in ASCII lowercase."""
    return _ascii_lower(
        regexp_extract(coalesce(url, lit("")), HOST_AND_PATH_PATTERN, 1)
    )


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return regexp_extract(coalesce(url, lit("")), HOST_AND_PATH_PATTERN, 2)


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame | Iterable[Rule],
    *,
    default: str = ALLOW,
    max_trie_bytes: int = 2**27,
    url_column: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, the matched ``rule`` (its host and path) and the ``verdict``.

    A rules DataFrame must have the fields of ``Rule`` as columns. If the estimated trie size
    exceeds ``max_trie_bytes``, the rules are sharded into several tries, with one pass over the
    pages for each.

    The rule with the most characters wins; ties go to a blocking rule, then to the one that sorts
    last. If no rule matches, ``rule`` is null and the verdict is ``default``. That includes null
    URLs and those without ``://``, whose host and path are empty. Rules without a host are ignored,
    and a null path is treated as empty. Every row is evaluated independently and returned.
    """
    spark = pages.sparkSession
    if not isinstance(rules, DataFrame):
        rule_type = pa.struct([(name, pa.string()) for name in Rule._fields])
        rules = spark.createDataFrame(
            pa.Table.from_struct_array(pa.array(list(rules), rule_type))
        )
    rules = rules.filter("host != ''").select(
        "verdict",
        _ascii_lower(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
    )
    total_chars = rules.agg(F.sum(F.length(concat("host", "path")))).first()[0] or 1
    n_shards = math.ceil(total_chars * TRIE_BYTES_PER_CHARACTER / max_trie_bytes)

    url = make_valid_utf8(col(url_column).cast("string"))
    match_column = unique_column_name(pages, "_best")
    result = pages.withColumns(
        {"host": url_host(url), "path": url_path(url), match_column: lit(None)}
    )
    for shard in range(n_shards):
        shard_rules = rules.filter(
            pmod(xxhash64("host", "path"), lit(n_shards)) == shard
        )
        # Materialize the previous pass so that a task holds only one trie at a time.
        result = stage(result) if shard else result
        result = result.withColumn(
            match_column, greatest(match_column, _longest_match(shard_rules))
        )
    is_blocked = col(match_column).blocks
    verdict = when(is_blocked, BLOCK).when(~is_blocked, ALLOW).otherwise(default)
    return result.withColumns(
        {"rule": col(match_column).rule, "verdict": verdict}
    ).drop(match_column)


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _longest_match(rules: DataFrame) -> Column:
    trie = rules.sparkSession.sparkContext.broadcast(_build_trie(rules.collect()))

    @arrow_udf("length int, blocks boolean, rule string")
    def longest_match(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        match_type = pa.struct(
            [("length", pa.int32()), ("blocks", pa.bool_()), ("rule", pa.string())]
        )
        urls = zip(hosts.to_pylist(), paths.to_pylist())
        return pa.array(
            [max(_iter_matching_rules(trie.value, *url), default=None) for url in urls],
            match_type,
        )

    return longest_match("host", "path")


def _build_trie(rules: Iterable[Rule]) -> dict:
    """Build a trie of nested dicts. A rule's last path segment is matched as a prefix."""
    root = {}
    for verdict, host, path in rules:
        if verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"The rule for {host}{path} says {verdict!r}, not allow or block."
            )
        *segments, last_segment = path.split("/")
        node = root
        for key in (
            *reversed(host.split(".")),
            _PATHS,
            *segments,
            _ENDINGS,
            len(last_segment),
        ):
            node = node.setdefault(key, {})
        entry = (len(host + path), verdict == BLOCK, host + path)
        node[last_segment] = max(entry, node.get(last_segment, entry))
    return root


def _iter_matching_rules(
    trie: dict, host: str, path: str
) -> Iterator[tuple[int, bool, str]]:
    segments = path.split("/")
    for label in reversed(host.split(".")):
        if (trie := trie.get(label)) is None:
            return
        node = trie.get(_PATHS)
        for segment in segments:
            if node is None:
                break
            for length, entries_by_prefix in node.get(_ENDINGS, {}).items():
                if entry := entries_by_prefix.get(segment[:length]):
                    yield entry
            node = node.get(segment)
