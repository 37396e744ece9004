"""Test that streaming jobs produce the expected results despite out-of-order input and failures."""

from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, posexplode

from cartlake.operators import outbox
from cartlake.operators.activity import ACTIVITY_LOG_COLUMN, empty_log
from cartlake.operators.changes import apply_changes
from cartlake.plans.documents import COLLECTIONS, migrate_collection
from cartlake.queries import RUN_TIME
from cartlake.queries.catalog import get_reference_sql
from cartlake.schemas import ENTITIES, ORDER_ITEM, TABLES
from cartlake.sources.shop import Inputs
from cartlake.streaming import activity, derived, load, replica, sync
from tests.comparison import assert_matches_sql, assert_same_rows, rows
from tests.odd_shop import build_arrow_table


@pytest.fixture
def run_roughly(spark, odd_tables, tmp_path, stopped_before):
    """Return a function that streams a table as three files of out-of-order rows.

    A failure is injected while the second file is processed, and the job is then restarted.
    """

    def run_with_failure(table, start_query, fail_before_table):
        folder = tmp_path / f"{table}.parquet"
        folder.mkdir()

        def write_and_process(part):
            batch = build_arrow_table(table, odd_tables[table][part::3])
            pq.write_table(batch, folder / f"{part}.parquet")
            start_query(
                Inputs(spark, tmp_path).stream(table, bytes_per_batch=1)
            ).awaitTermination()

        write_and_process(0)
        with stopped_before(fail_before_table):
            write_and_process(1)
        write_and_process(2)

    return run_with_failure


def test_feed_stream_loads_valid_lines_and_rejects_invalid(
    odd_shop, store, run_roughly
):
    run_roughly(
        "feed_lines", lambda df: load.load_feed_stream(df, store), "shop_order_items"
    )
    assert_matches_sql(
        store.items, get_reference_sql("stream_load_order_items"), odd_shop
    )
    rejects_sql = f"""
        SELECT * EXCLUDE (kept_line_id) FROM ({get_reference_sql("feed_rejects")})
        WHERE feed = 'order_items' AND reason <> 'duplicate_key'"""
    assert_matches_sql(store.read("order_items_rejects"), rejects_sql, odd_shop)


def test_cdc_replication_matches_batch_result(odd_shop, store, run_roughly):
    run_roughly(
        "row_changes", lambda df: replica.replicate(df, odd_shop, store), "shop_reviews"
    )
    assert_matches_sql(store.items, get_reference_sql("replicate_tables"), odd_shop)
    for entity in ENTITIES:
        expected_df = apply_changes(
            odd_shop.read(entity.table), odd_shop.read("row_changes"), entity
        )
        assert_same_rows(store.read(entity.table), expected_df)


def test_order_totals(odd_shop, store, run_roughly):
    store.adopt(odd_shop, "shop_orders", "shop_order_items")
    run_roughly(
        "row_changes", lambda df: derived.follow_order_totals(df, store), "shop_orders"
    )
    totals_df = store.orders.select("order_id", "total_amount")
    assert_matches_sql(totals_df, get_reference_sql("stream_order_totals"), odd_shop)


@pytest.mark.parametrize("table", ["review_ratings", derived.PRODUCT_RATINGS_TABLE])
def test_product_ratings(odd_shop, store, run_roughly, table):
    run_roughly(
        "row_changes",
        lambda df: derived.follow_product_ratings(df, odd_shop, store),
        table,
    )
    ratings_df = store.read(derived.PRODUCT_RATINGS_TABLE)
    assert_matches_sql(
        ratings_df, get_reference_sql("stream_product_ratings"), odd_shop
    )


def test_clickstream_updates_profile_activity_logs(odd_shop, store, run_roughly):
    migrate_collection(activity.PROFILES_COLLECTION, odd_shop, store)
    before_df = store.read(activity.PROFILES_COLLECTION).drop("recent_activity_log")
    run_roughly(
        "app_log", partial(activity.push_activity, store=store), "recent_activity_log"
    )
    logs_df = activity.read_activity_logs(store).withColumnRenamed(
        "timestamp", "event_time"
    )
    logs_df = logs_df.withColumn("log_position", col("log_position").cast("int"))
    assert_matches_sql(logs_df, get_reference_sql("stream_push_activity"), odd_shop)
    after_df = store.read(activity.PROFILES_COLLECTION)
    exploded_df = after_df.select(
        "customer_id_sql", posexplode("recent_activity_log.event_id")
    )
    expected_rows = rows(
        logs_df, "customer_id_sql", col("log_position") - 1, "event_id"
    )
    assert rows(exploded_df) == expected_rows
    assert_same_rows(after_df.drop("recent_activity_log"), before_df)

    migrate_collection(activity.PROFILES_COLLECTION, odd_shop, store)
    assert activity.read_activity_logs(store).isEmpty()


def assert_synced(store, shop, queue_df, routes=outbox.ROUTES):
    for route in routes:
        expected_df = outbox.apply_pending_patches(
            COLLECTIONS[route.collection].build(shop), queue_df, route, RUN_TIME
        )
        if route is outbox.CUSTOMER_ROUTE:
            # Stored profiles always have an activity log, including those just created by the sync.
            expected_df = expected_df.withColumn(ACTIVITY_LOG_COLUMN, empty_log())
        assert_same_rows(
            store.read(route.collection).select(*expected_df.columns), expected_df
        )


def test_drain_queue_requires_migrated_collections(odd_shop, store):
    with pytest.raises(FileNotFoundError, match="first: reviews"):
        sync.drain_queue(odd_shop.stream("sync_queue"), store, only=outbox.REVIEW_ROUTE)


def test_drain_queue_syncs_documents_and_records_outcomes(odd_shop, store, run_roughly):
    for name in COLLECTIONS:
        migrate_collection(name, odd_shop, store)
    run_roughly(
        "sync_queue",
        lambda df: sync.drain_queue(df, store, RUN_TIME),
        sync.OUTCOMES_TABLE,
    )
    queue_df = odd_shop.read("sync_queue")
    outcomes_df = store.read(sync.OUTCOMES_TABLE)
    assert_matches_sql(
        outbox.resolve_queue_statuses(queue_df, outcomes_df),
        get_reference_sql("drain_sync_queue"),
        odd_shop,
    )
    assert rows(outcomes_df.select("outcome", "reason").distinct()) == [
        ("COMPLETED", None),
        ("FAILED", "missing_key"),
        ("FAILED", "unknown_entity"),
    ]
    assert_synced(store, odd_shop, queue_df)


def test_captured_changes_are_queued_and_drained(
    odd_shop, store, run_roughly, stopped_before
):
    run_roughly(
        "row_changes", lambda df: sync.capture_changes(df, store), "review_sync_queue"
    )
    queue_df = sync.queued_rows(store)
    assert_matches_sql(
        queue_df.select(*TABLES["sync_queue"]),
        get_reference_sql("capture_sync_queue"),
        odd_shop,
    )

    for name in COLLECTIONS:
        migrate_collection(name, odd_shop, store)
    with stopped_before("product_sync_queue"):
        sync.drain_stored_queues(store, RUN_TIME)
    sync.drain_stored_queues(store, RUN_TIME)
    assert_synced(store, odd_shop, queue_df)
    assert_same_rows(
        sync.queued_rows(store), queue_df.withColumn("sync_status", lit("COMPLETED"))
    )
    assert rows(store.read(sync.OUTCOMES_TABLE), "queue_id") == rows(
        queue_df, "queue_id"
    )


def test_sync_changes_updates_product_catalog(odd_shop, store, run_roughly):
    route = outbox.PRODUCT_ROUTE
    migrate_collection(route.collection, odd_shop, store)
    start_query = partial(
        sync.sync_changes, routes=[route], store=store, run_time=RUN_TIME
    )
    run_roughly("row_changes", start_query, route.collection)
    queue_df = outbox.queue_rows(odd_shop.read("row_changes"), route).distinct()
    assert_same_rows(
        store.read(route.queue), queue_df.withColumn("sync_status", lit("COMPLETED"))
    )
    assert rows(store.read(sync.OUTCOMES_TABLE), "queue_id") == rows(
        queue_df, "queue_id"
    )
    assert_synced(store, odd_shop, queue_df, [route])


def test_query_with_trigger_interval_stays_active(
    spark, odd_tables, odd_shop, store, tmp_path
):
    folder = tmp_path / "row_changes.parquet"
    folder.mkdir()
    changes_df = Inputs(spark, tmp_path).stream("row_changes")
    query = replica.replicate(
        changes_df, odd_shop, store, [ORDER_ITEM], every="100 milliseconds"
    )
    try:
        for part in range(2):
            batch = build_arrow_table("row_changes", odd_tables["row_changes"][part::2])
            spark.createDataFrame(batch).write.parquet(str(folder), mode="append")
            query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert_matches_sql(store.items, get_reference_sql("replicate_tables"), odd_shop)
