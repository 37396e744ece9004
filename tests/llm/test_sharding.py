"""Test that shards are balanced in size and source distribution, regardless of partitioning."""

from collections import Counter, defaultdict

import pytest

from cartlake.llm.sharding import assign_shards, write_shards
from tests.comparison import get_physical_plan, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
)


def group_by_shard(assigned_rows: list, n_shards: int) -> list[list]:
    """Return each shard's rows in slot order, asserting contiguous slots and sizes within one."""
    shards = defaultdict(list)
    for row in sorted(assigned_rows, key=lambda row: row.slot):
        assert row.slot == len(shards[row.shard]) and 0 <= row.shard < n_shards
        shards[row.shard].append(row)
    sizes = [len(shards[shard]) for shard in range(n_shards)]
    assert max(sizes) - min(sizes) <= 1
    return list(shards.values())


@pytest.fixture(scope="module")
def corpus(spark):
    source_expr = "CASE WHEN id < 6000 THEN 'hot' WHEN id < 9000 THEN '' WHEN id < 9950 THEN 'x' END"
    return spark.range(10_007).selectExpr("id AS doc_id", f"{source_expr} AS source")


def test_each_shard_and_its_prefix_match_source_distribution(corpus):
    assigned_df = assign_shards(corpus, 24)
    assert "Python" not in get_physical_plan(assigned_df)
    assigned_rows = assigned_df.collect()
    source_totals = Counter(row.source for row in assigned_rows)
    assert sorted(row.doc_id for row in assigned_rows) == list(range(10_007))
    for shard in group_by_shard(assigned_rows, 24):
        for sample in (shard, shard[:50]):
            counts = Counter(row.source for row in sample)
            assert all(
                abs(counts[s] - n * len(sample) / 10_007) < 3
                for s, n in source_totals.items()
            )


def test_assignment_depends_on_seed_not_partitioning(corpus):
    baseline, repartitioned, reseeded = (
        rows(assign_shards(docs_df, 5, seed=seed))
        for docs_df, seed in ((corpus, 1), (corpus.repartition(7), 1), (corpus, 2))
    )
    assert baseline == repartitioned
    assert len(set(baseline) & set(reseeded)) < 100


def test_single_row_sources_are_evenly_distributed(spark):
    docs_df = spark.range(4000).selectExpr(
        "id AS doc_id", "IF(id < 2000, -1, id) AS source"
    )
    for shard in group_by_shard(assign_shards(docs_df, 4).collect(), 4):
        assert 450 < sum(row.source == -1 for row in shard) < 550


def test_edge_case_rows_round_trip_through_written_shards(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, "same", "same", "y" * 2_000_000]
    docs_df = make_documents_df(
        spark, texts, [None, None, *[1] * 10], source=["a", None] * 6
    )
    docs_df = with_conflicting_columns(
        docs_df, "count", "rank", "_band", "_Size", "shard"
    )
    assigned_df = assign_shards(docs_df, 20)
    assert sorted(assigned_df.columns) == sorted([*docs_df.columns, "slot"])
    group_by_shard(assigned_df.collect(), 20)
    write_shards(assigned_df, f"{tmp_path}/shards")
    written_df = spark.read.parquet(f"{tmp_path}/shards")
    assert rows(written_df, "shard", "slot", "text") == rows(
        assigned_df, "shard", "slot", "text"
    )
    assert rows(written_df, "text", "_band", "count") == rows(
        docs_df, "text", "_band", "count"
    )


def test_empty_table(corpus):
    assert assign_shards(corpus.filter("false"), 3).collect() == []
