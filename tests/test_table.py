"""Tests for table storage and keyed merge operations."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, upper, when

from cartlake.operators import merge
from cartlake.operators.refusals import with_rejection
from cartlake.operators.tables import literal_rows
from cartlake.sources import table as table_module
from tests.comparison import get_physical_plan, rows, measure_shuffle_bytes


@pytest.fixture
def frame(spark):
    def create_df(schema, *records):
        return literal_rows(
            spark, records, dict(field.split() for field in schema.split(", "))
        )

    return create_df


def plain_rows(table, *columns):
    """Read the table's Parquet files directly with PyArrow, as an external reader would."""
    arrow_tables = (
        pq.read_table(folder, columns=list(columns)) for folder in table.folders()
    )
    return [
        tuple(row.values())
        for arrow_table in arrow_tables
        for row in arrow_table.to_pylist()
    ]


def test_replace_from_same_table_preserves_earlier_snapshot(spark, store):
    table = store["t"].replace(spark.range(3))
    snapshot_df = table.read()
    table.replace(snapshot_df.select((col("id") + 5).alias("id")))
    assert rows(snapshot_df) == [(0,), (1,), (2,)]
    assert rows(table.read()) == [(5,), (6,), (7,)]
    assert len(table.unused_folders()) == 1


def test_failed_write_preserves_existing_rows(spark, store, stopped_before):
    table = store["t"].replace(spark.range(1))
    with stopped_before("t"):
        table.replace(spark.range(5))
    assert rows(table.read()) == [(0,)]
    assert rows(table.append(spark.range(1, 2)).read()) == [(0,), (1,)]


def test_concurrent_write_conflict_fails_later_commit(spark, store, monkeypatch):
    slow_writer = store["t"].replace(spark.range(1))
    original_write = slow_writer._write

    def write_with_concurrent_append(*args):
        store["t"].append(spark.range(1, 2))
        return original_write(*args)

    monkeypatch.setattr(slow_writer, "_write", write_with_concurrent_append)
    with pytest.raises(FileExistsError):
        slow_writer.append(spark.range(2, 3))
    assert rows(store.read("t")) == [(0,), (1,)]


def test_missing_table_raises_file_not_found(spark, store):
    with pytest.raises(FileNotFoundError):
        store.read("t")
    with pytest.raises(FileNotFoundError):
        store["t"].update(spark.range(1), "id")


def test_delete_and_compact_do_not_modify_external_source_files(odd_shop, store):
    source_path = Path(odd_shop.path("shop_categories"))
    original_bytes = source_path.read_bytes()
    table = store.adopt(odd_shop, "shop_categories")["shop_categories"]
    table.delete(table.read(), "category_id").compact()
    assert table.read().isEmpty()
    assert source_path.read_bytes() == original_bytes


def test_replace_accepted_writes_valid_rows_and_returns_rejected_rows(spark, store):
    input_df = spark.range(4).withColumn("note", lit("kept for refusals"))
    rejected_df = store["t"].replace_accepted(
        with_rejection(input_df, when(col("id") > 2, "big"), "note")
    )
    assert rows(store.read("t")) == [(0,), (1,), (2,)]
    assert rows(rejected_df) == [(3, "big", "kept for refusals")]


def test_versioned_upserts_handle_duplicate_and_out_of_order_changes(
    store, frame, monkeypatch
):
    monkeypatch.setattr(table_module, "BUCKET_BYTES", 2500)
    rng = random.Random(5)
    changes = [(rng.randrange(9), f"v{n}", n, rng.random() < 0.3) for n in range(40)]
    expected = {key: ("start", "kept") for key in range(5)}
    for key, value, _, is_deleted in changes:
        expected[key] = None if is_deleted else (value, "kept" if key < 5 else None)

    initial_df = frame(
        "k int, value string, other string", *((k, "start", "kept") for k in range(5))
    )
    table = store["t"].replace(initial_df)
    unordered_changes = rng.sample(changes * 2, 2 * len(changes))
    for batch in (unordered_changes[n::7] for n in range(7)):
        table.upsert(
            frame("k int, value string, _seq int, _deleted boolean", *batch),
            "k",
            "_seq",
        )

    assert rows(table.read()) == [
        (key, *row) for key, row in sorted(expected.items()) if row
    ]
    assert len(table.folders()) > 1
    assert sorted(plain_rows(table, "k", "value", "other")) == rows(table.read())


def test_upsert_ignores_stale_changes_after_rewrite(store, frame):
    schema = "k int, value string, _seq int, _deleted boolean"
    table = store["t"].upsert(
        frame(schema, (1, "new", 5, False), (2, None, 6, True)), "k", "_seq"
    )
    table.rewrite(lambda df: df.withColumn("value", upper("value")))
    table.upsert(frame(schema, (1, "old", 1, False), (2, "old", 2, False)), "k", "_seq")
    assert rows(table.read()) == [(1, "NEW")]


def test_unversioned_operations_use_last_write_wins(store, frame):
    table = store["t"].upsert(frame("k int, a string", (1, "first"), (2, "first")), "k")
    table.update(frame("k int, a string", (1, "second"), (3, "unknown key")), "k")
    table.update(frame("k int, a string", (1, None)), "k")
    table.upsert(frame("k int, b int", (2, 20), (4, 40)), "k")
    table.delete(frame("k int", (4,)), "k")
    table.append_new(frame("k int, a string", (2, "known key"), (4, "back")), "k")
    expected = [(1, None, None), (2, "first", 20), (4, "back", None)]
    assert rows(table.read()) == expected
    assert rows(table.compact().read()) == expected


def test_partition_expression_applies_to_upserted_and_appended_rows(store, frame):
    partition_expr = "if(n < 10, 'small', 'large')"
    table = store["t"].replace(
        frame("k int, n int", (1, 1), (2, 2)), "size", partition_expr
    )
    assert table.read_partition("large").isEmpty()
    table.upsert(frame("k int, n int", (2, 20), (3, 30)), "k")
    assert rows(table.read_partition("large")) == [(2, 20), (3, 30)]
    assert all(
        "/size=large/" in path for path in table.read_partition("large").inputFiles()
    )
    table.append(frame("k int, n int", (4, 4), (5, 50)))
    assert rows(table.read().filter("size = 'small'"), "k") == [(1,), (4,)]
    assert rows(table.compact().read_partition("large")) == [(2, 20), (3, 30), (5, 50)]


def test_single_key_upsert_and_lookup_prune_to_one_bucket(spark, store, frame):
    table = store["t"].replace(
        spark.range(1000).withColumn("a", lit(0)), key="id", buckets=8
    )
    original_folders = set(table.folders())
    changes_df = frame("id bigint, a int", (7, 1))
    table.upsert(changes_df, "id")
    assert (
        len(original_folders) == 8 and len(original_folders & set(table.folders())) == 7
    )
    assert set(table.unused_folders()) == original_folders - set(table.folders())
    assert sorted(plain_rows(table, "id", "a")) == [
        (n, int(n == 7)) for n in range(1000)
    ]
    assert "Join" not in get_physical_plan(table.read())
    matched_df = table.lookup(changes_df, "id")
    assert rows(matched_df) == [(7, 1)]
    assert len({Path(path).parent for path in matched_df.inputFiles()}) == 1


def test_appends_respect_folder_limit_and_empty_delete_is_noop(
    spark, store, monkeypatch
):
    monkeypatch.setattr(table_module, "MAX_APPENDED_FOLDERS", 3)
    table = store["t"]
    for row_id in range(9):
        assert len(table.append(spark.range(row_id, row_id + 1, 1, 1)).folders()) <= 3
    assert sorted(plain_rows(table, "id")) == [(row_id,) for row_id in range(9)]
    folders_before_delete = table.folders()
    assert table.delete(spark.range(0), "id").folders() == folders_before_delete


def test_upsert_preserves_struct_fields_missing_from_changes(spark):
    target_df = spark.createDataFrame(
        [(1, ("Oldtown", "AA")), (2, None), (3, ("Elsewhere", "CC"))],
        "k int, location struct<city: string, state: string>",
    )
    changes_df = spark.createDataFrame(
        [(1, (None,)), (2, ("Newtown",)), (4, ("Fresh",))],
        "k int, location struct<city: string>",
    )
    assert rows(merge.upsert_rows(target_df, changes_df, "k"), "k", "location.*") == [
        (1, None, "AA"),
        (2, "Newtown", None),
        (3, "Elsewhere", "CC"),
        (4, "Fresh", None),
    ]


@pytest.mark.parametrize("method", ["update", "upsert"])
def test_large_merge_shuffles_only_candidate_rows(
    shuffling_spark, tmp_path, monkeypatch, method
):
    target_df = shuffling_spark.range(5000).selectExpr(
        "rpad(id, 2000, '.') AS text",
        "nullif(id % 4990, 7) AS k",
        "struct(id AS a, id AS b) AS s",
    )
    payload_expr = (
        "array_join(transform(sequence(1, 40), n -> sha2(concat(id, '/', n), 512)), '')"
    )
    changes_df = shuffling_spark.range(0, 6000, 50).selectExpr(
        "id AS k",
        f"{payload_expr} AS note",
        "struct(-id AS b) AS s",
        "1 AS _seq",
        "id < 200 AS _deleted",
    )
    table = table_module.Table(shuffling_spark, tmp_path).replace(target_df)
    shuffle_bytes = []
    original_write = table._write

    def write_with_shuffle_metrics(df, *layout_args):
        if "text" in df.columns:
            shuffle_bytes.append(measure_shuffle_bytes(df))
        return original_write(df, *layout_args)

    monkeypatch.setattr(table, "_write", write_with_shuffle_metrics)
    getattr(table, method)(changes_df, "k", "_seq")
    assert 0 < sum(shuffle_bytes) < 5000 * 2000 / 4
    expected_df = merge.live_rows(
        getattr(merge, f"{method}_rows")(target_df, changes_df, "k", "_seq")
    )
    assert table.read().dtypes == expected_df.dtypes
    assert sorted(table.read().collect(), key=repr) == sorted(
        expected_df.collect(), key=repr
    )
