"""Test SimHash fingerprints and connected components against an all-pairs reference."""

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col

from cartlake.llm import simhash
from cartlake.llm.components import EDGE_SCHEMA, find_component_roots
from cartlake.llm.frames import Workspace
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 4])
        for start in range(max(1, len(words) - 3))
        if words
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * ((hashes >> bit) & 1).sum() > len(hashes)
    )


def reference_connected_components(
    fingerprints: list[int], max_distance: int = 4
) -> list[int]:
    """Label each fingerprint with the lowest index in its connected component."""
    labels = [None] * len(fingerprints)
    for root in range(len(fingerprints)):
        stack = [root] if labels[root] is None else []
        while stack:
            current = stack.pop()
            for candidate, fingerprint in enumerate(fingerprints):
                if (
                    labels[candidate] is None
                    and (fingerprints[current] ^ fingerprint).bit_count()
                    <= max_distance
                ):
                    labels[candidate] = root
                    stack.append(candidate)
    return labels


def test_fingerprints_and_components_match_reference(spark):
    original = generate_text(0, 2000)
    texts = [
        *EDGE_CASE_TEXTS,
        original,
        original.upper(),
        f"{original} more",
        generate_text(1, 70_000),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, texts), "fingerprint", "component_id", "root"
    )
    result_rows = simhash.find_near_duplicates(docs_df).orderBy("doc_id").collect()
    fingerprints = [reference_simhash(text) for text in texts]
    assert [row.fingerprint % 2**64 for row in result_rows] == fingerprints
    assert [row.component_id for row in result_rows] == reference_connected_components(
        fingerprints
    )
    assert [row.component_id for row in result_rows[:3]] == [0, 0, 0]
    assert result_rows[-2].component_id == len(EDGE_CASE_TEXTS)


@pytest.mark.parametrize(
    "max_distance, segments, dense",
    [
        (4, 2, False),
        (4, 3, False),
        (4, 3, True),
        (3, 2, True),
        (0, None, False),
        (7, None, False),
    ],
)
def test_connects_all_pairs_within_max_distance(
    spark, monkeypatch, max_distance, segments, dense
):
    monkeypatch.setattr(simhash, "MAX_COMPARISONS_IN_JOIN", 20)
    if dense:
        monkeypatch.setattr(simhash, "COMPARISONS_PER_MIDPOINT", 0)
    rng = random.Random(max_distance)

    def flip_random_bits(value: int, n_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    fingerprints = [rng.getrandbits(64) for _ in range(150)]
    fingerprints += [
        flip_random_bits(value, max_distance + n % 2)
        for n, value in enumerate(fingerprints)
    ]
    fingerprints += [
        flip_random_bits(fingerprints[0], rng.randint(0, 7)) for _ in range(400)
    ]
    for _ in range(60):
        fingerprints.append(flip_random_bits(fingerprints[-1], max_distance))
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    fingerprints_df = spark.createDataFrame(
        list(enumerate(signed_fingerprints)), "id long, fingerprint long"
    )
    labels_df = simhash.min_label_per_component(
        fingerprints_df, col("id"), max_distance, segments, block_size=8
    )
    min_labels = dict(labels_df.collect())
    assert [
        min_labels[value] for value in signed_fingerprints
    ] == reference_connected_components(fingerprints, max_distance)


def test_components_converge_without_partition_coalescing(spark):
    nodes = random.Random(0).sample(range(-500, 500), 120)
    chains = [nodes[:90], nodes[90:]]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:])]
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    with Workspace(session, "test") as workspace:
        roots = dict(
            find_component_roots(
                session.createDataFrame(edges, EDGE_SCHEMA), workspace
            ).collect()
        )
    assert roots == {
        node: min(chain) for chain in chains for node in chain if node != min(chain)
    }


def test_deduplication_keeps_one_row_per_component(spark):
    a, b, c, d = (generate_text(n, 2000) for n in range(4))
    rows = [
        (5, a),
        (5, a),
        (None, a),
        (7, f"{a} more"),
        (5, b),
        (None, c),
        (None, c),
        (9, d),
    ]
    rows += [(11, None), (12, "")]
    docs_df = make_documents_df(
        spark, [text for _, text in rows], [doc_id for doc_id, _ in rows]
    )
    docs_df = with_conflicting_columns(docs_df, "_identity", "fingerprint")
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    actual = [(row.doc_id, row.text) for row in deduplicated_df.collect()]
    assert sorted(actual, key=repr) == sorted(
        [*rows[:1], *rows[4:6], *rows[7:9]], key=repr
    )


def test_empty_table(spark):
    assert simhash.find_near_duplicates(make_documents_df(spark, [])).collect() == []
