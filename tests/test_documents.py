"""Test migrating, enriching and querying the document collections."""

import json

import pytest
from pyspark.sql.functions import explode, expr

from cartlake.operators import activity, documents
from cartlake.plans import documents as collections
from cartlake.plans.lineage import LINEAGE_TABLE, require_success
from cartlake.queries import RUN_TIME
from cartlake.sources.store import Store
from tests.comparison import assert_same_rows, get_physical_plan, rows


def test_empty_input_preserves_collections_and_every_migration_logs_lineage(
    odd_shop, empty_shop, store
):
    for shop in (odd_shop, odd_shop, empty_shop):
        lineage_df = collections.migrate_documents(shop, store, RUN_TIME)
    assert rows(lineage_df, "records_moved", "status") == [(0, "Success")] * 3
    assert store.read("reviews").count() == odd_shop.reviews.count()
    assert rows(store.read(LINEAGE_TABLE), "batch_id") == [
        (batch_id,) for batch_id in range(1, 10)
    ]


def test_failed_collection_does_not_block_other_migrations(odd_shop, store):
    store.adopt(odd_shop, "shop_customers", "shop_reviews")
    lineage_df = collections.migrate_documents(store, store, RUN_TIME)
    assert rows(lineage_df, "target_system", "status") == [
        ("customer_profiles", "Success"),
        ("product_catalog", "Failure"),
        ("reviews", "Success"),
    ]
    with pytest.raises(RuntimeError, match="product_catalog"):
        require_success(lineage_df)


def test_set_specifications_leaves_other_columns_unchanged(odd_shop, store):
    collections.migrate_collection("product_catalog", odd_shop, store)
    before_df = store.read("product_catalog")
    for _ in range(2):
        collections.set_specifications(odd_shop.read("app_log"), store)
    after_df = store.read("product_catalog")
    assert_same_rows(
        after_df.drop("specifications", "spec_event_id"),
        before_df.drop("specifications"),
    )
    rejected_df = store.read("specifications_refused")
    assert 0 < rejected_df.count() == rejected_df.distinct().count()


def test_exported_documents_match_stored_documents(odd_shop, store, tmp_path):
    collections.migrate_collection("product_catalog", odd_shop, store)
    collections.set_specifications(odd_shop.read("app_log"), store)
    minimal_product_df = store.spark.sql("SELECT 404L AS product_id_sql, 'new' AS name")
    collections.export_collection(store["product_catalog"], tmp_path / "export")
    catalog = store["product_catalog"].upsert(minimal_product_df, "product_id_sql")
    collections.export_collection(catalog, tmp_path / "export")

    lines = [
        line
        for part_file in (tmp_path / "export").glob("part-*")
        for line in part_file.open()
    ]
    exported_by_id = {
        document["product_id_sql"]: document for document in map(json.loads, lines)
    }
    assert exported_by_id == {
        row[0]: row.asDict()
        | {"specifications": json.loads(row.specifications or "null")}
        for row in catalog.read().collect()
    }


def test_build_activity_documents_is_idempotent_and_preserves_other_fields(
    spark, odd_shop, store
):
    customers_df = odd_shop.customers
    log_df = odd_shop.read("app_log")
    single_run_store = Store.scratch(spark)
    collections.build_activity_documents(customers_df, log_df, single_run_store)

    segment_df = spark.createDataFrame(
        [(0, "gold")], "customer_id_sql bigint, segment string"
    )
    store[collections.ACTIVITY_COLLECTION].replace(segment_df)
    for _ in range(2):
        collections.build_activity_documents(customers_df, log_df, store)
    stored_df = store.read(collections.ACTIVITY_COLLECTION)
    assert rows(stored_df.dropna(subset="segment"), "customer_id_sql", "segment") == [
        (0, "gold")
    ]
    assert_same_rows(
        stored_df.drop("segment"),
        single_run_store.read(collections.ACTIVITY_COLLECTION),
    )
    assert "Join" not in get_physical_plan(stored_df.select("full_name"))


def test_large_activity_log_is_not_truncated_on_read_query_or_export(
    spark, rows_of, store, tmp_path
):
    customers_df = rows_of(
        "shop_customers", "customer_id first_name last_name", (1, "Ann", "Lee")
    )
    click_df = rows_of("app_log", "action customer_id", ("view_product", 1))
    log_df = click_df.withColumn("event_id", explode(expr("sequence(1L, 100050L)")))
    collections.build_activity_documents(customers_df, log_df, store)

    stored_df = store.read(collections.ACTIVITY_COLLECTION)
    log_size_df = spark.sql(
        "SELECT size(recent_activity_log) FROM {profiles}", profiles=stored_df
    )
    assert log_size_df.first()[0] == 100_050
    collections.export_collection(
        store[collections.ACTIVITY_COLLECTION], tmp_path / "export"
    )
    (line,) = (
        line
        for part_file in (tmp_path / "export").glob("part-*")
        for line in part_file.open()
    )
    exported_event_ids = [
        event["event_id"] for event in json.loads(line)[activity.ACTIVITY_LOG_COLUMN]
    ]
    assert exported_event_ids == list(range(1, 100_051))


def test_array_matches_when_nested_object_has_duplicate_keys(spark):
    values = [
        '["moss",{"a":1,"a":2}]',
        '[{"moss":1,"moss":"moss"}]',
        '"[\\"moss\\"]"',
        '"moss"',
    ]
    specifications = [
        (index, f'{{"color":{value}}}') for index, value in enumerate(values)
    ]
    catalog_df = spark.createDataFrame(
        specifications, "number int, specifications string"
    )
    matched_df = documents.find_documents(catalog_df, "specifications.color", ["moss"])
    assert rows(matched_df, "number") == [(0,), (3,)]


def test_finds_documents_by_nested_field(odd_shop):
    profiles_df = documents.customer_documents(odd_shop.customers)
    matched_df = documents.find_documents(profiles_df, "location.state", ["Ann", ""])
    expected_df = odd_shop.customers.filter("state IN ('Ann', '')")
    assert rows(matched_df, "customer_id_sql") == rows(expected_df, "customer_id") != []
