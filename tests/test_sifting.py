"""Tests for deletes and duplicate checks that prefilter rows to minimize the shuffle."""

import pytest
from pyspark.sql.functions import col, lit, nullif

from cartlake.operators import merge, skew
from tests.comparison import rows, measure_shuffle_bytes


def test_delete_does_not_shuffle_retained_rows(shuffling_spark):
    records_df = shuffling_spark.range(2000).selectExpr(
        "rpad(id, 1000, '.') AS text", "id"
    )
    remaining_df = merge.delete_few_rows(
        records_df, shuffling_spark.range(0, 4000, 50), "id"
    )
    assert measure_shuffle_bytes(remaining_df) < 2000 * 1000 / 10
    assert remaining_df.columns == ["text", "id"]
    assert sorted(rows(remaining_df, "id")) == [(i,) for i in range(2000) if i % 50]


@pytest.mark.parametrize("key_type", ["bigint", "int"])
def test_delete_is_exact_despite_prefilter_false_positives(
    spark, monkeypatch, key_type
):
    monkeypatch.setattr(skew, "SIEVE_WORDS", 1)
    records_df = spark.range(200).select(nullif(col("id") % 100, lit(0)).alias("id"))
    keys_df = records_df.filter("id IS NULL OR id > 60").select(
        col("id").cast(key_type)
    )
    remaining_df = merge.delete_few_rows(records_df, keys_df, "id").fillna(0)
    assert sorted(rows(remaining_df)) == sorted([(i,) for i in range(61)] * 2)
