"""Queries that sync the document collections with their source tables via the outbox."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cartlake.concurrency import map_concurrently
from cartlake.functions.dates import timestamp_literal
from cartlake.operators import documents, outbox, reconcile
from cartlake.operators.changes import apply_changes
from cartlake.operators.tables import union_by_name
from cartlake.plans.documents import COLLECTIONS, migrate_collection
from cartlake.queries import RUN_TIME
from cartlake.queries.documents import (
    MIGRATE_CUSTOMER_DOCUMENTS_SQL,
    MIGRATE_PRODUCT_DOCUMENTS_SQL,
    MIGRATE_REVIEW_DOCUMENTS_SQL,
)
from cartlake.queries.sql_parts import NOW_SQL, apply_changes_sql, trim_sql
from cartlake.schemas import CUSTOMER, PRODUCT, REVIEW, TABLES, Entity
from cartlake.sources.shop import Inputs
from cartlake.sources.store import Store
from cartlake.streaming import sync

SECOND_DELIVERY = datetime(2026, 3, 8)
_DOCUMENT_TEXTS = {"product": "name", "customer": "full_name", "review": "review_text"}
_STAMPS = ("last_synced_at", outbox.APPLIED_QUEUE_ID_COLUMN)


def _synced_sql(
    migrated_sql: str, entity: str, field_exprs: dict[str, str | None]
) -> str:
    """Build SQL that upserts pending outbox rows; fields mapped to ``None`` are left unchanged."""
    key = f"{entity}_id"
    select_list = ",\n       ".join(
        f"if(queue_id IS NULL, d.{name}, {expr}) AS {name}" if expr else f"d.{name}"
        for name, expr in field_exprs.items()
    )
    return f"""
SELECT coalesce(d.{key}_sql, q.{key}) AS {key}_sql, {select_list},
       if(queue_id IS NULL, NULL, {NOW_SQL}) AS last_synced_at, queue_id AS applied_queue_id
FROM ({migrated_sql}) d FULL JOIN (
    SELECT * FROM sync_queue
    WHERE entity = '{entity}' AND sync_status = 'PENDING' AND {key} IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY queue_id DESC) = 1
) q ON d.{key}_sql = q.{key}
"""


def _sync_collection(
    spark: SparkSession, data_dir: str, route: outbox.Route
) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    store = Store.scratch(spark)
    migrate_collection(route.collection, inputs, store)
    sync.drain_queue(
        inputs.stream("sync_queue"), store, RUN_TIME, only=route
    ).awaitTermination()
    return store.read(route.collection)


def capture_sync_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture the change stream as pending outbox rows and return the union of the three queues."""
    store = Store.scratch(spark)
    sync.capture_changes(
        Inputs(spark, data_dir).stream("row_changes"), store
    ).awaitTermination()
    return sync.queued_rows(store).select(*TABLES["sync_queue"])


CAPTURE_SYNC_QUEUE_SQL = f"""
WITH changes AS (
    SELECT DISTINCT *, seq AS queue_id, changed_at AS created_at, 'PENDING' AS sync_status
    FROM row_changes WHERE op IN ('I', 'U'))
SELECT {", ".join(TABLES["sync_queue"])} FROM (
    SELECT queue_id, created_at, entity, sync_status, product_id,
           new_product_name AS product_name, new_price AS price
    FROM changes WHERE entity = 'product' AND product_id IS NOT NULL AND (op = 'I'
        OR old_product_name IS DISTINCT FROM new_product_name
        OR old_price IS DISTINCT FROM new_price)
    UNION ALL BY NAME
    SELECT queue_id, created_at, entity, sync_status, customer_id, new_first_name AS first_name,
           new_last_name AS last_name, new_email AS email, new_city AS city, new_state AS state,
           new_zipcode AS zipcode
    FROM changes WHERE entity = 'customer' AND customer_id IS NOT NULL AND (op = 'I'
        OR [old_first_name, old_last_name, old_email, old_city, old_state, old_zipcode]
           IS DISTINCT FROM
           [new_first_name, new_last_name, new_email, new_city, new_state, new_zipcode])
    UNION ALL BY NAME
    SELECT queue_id, created_at, entity, sync_status, review_id, new_customer_id AS customer_id,
           new_product_id AS product_id, new_rating AS rating, new_review_text AS review_text,
           new_review_date AS review_date
    FROM changes WHERE entity = 'review' AND review_id IS NOT NULL AND (op = 'I'
        OR old_rating IS DISTINCT FROM new_rating
        OR old_review_text IS DISTINCT FROM new_review_text
        OR old_review_date IS DISTINCT FROM new_review_date))
"""


def drain_sync_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all pending outbox rows to the collections and return each row's status."""
    inputs = Inputs(spark, data_dir)
    store = Store.scratch(spark)
    map_concurrently(
        spark, lambda name: migrate_collection(name, inputs, store), COLLECTIONS
    )
    sync.drain_queue(inputs.stream("sync_queue"), store, RUN_TIME).awaitTermination()
    return outbox.resolve_queue_statuses(
        inputs.read("sync_queue"), store.read(sync.OUTCOMES_TABLE)
    )


DRAIN_SYNC_QUEUE_SQL = """
SELECT queue_id, entity, sync_status AS status_before,
       CASE WHEN sync_status IS DISTINCT FROM 'PENDING' THEN sync_status
            WHEN CASE entity WHEN 'product' THEN product_id WHEN 'customer' THEN customer_id
                             WHEN 'review' THEN review_id END IS NULL THEN 'FAILED'
            ELSE 'COMPLETED' END AS status_after
FROM sync_queue
"""


def sync_product_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply pending product outbox rows and return the updated catalog."""
    return _sync_collection(spark, data_dir, outbox.PRODUCT_ROUTE).drop(
        "specifications"
    )


SYNC_PRODUCT_DOCUMENTS_SQL = _synced_sql(
    MIGRATE_PRODUCT_DOCUMENTS_SQL,
    "product",
    {
        "name": trim_sql("product_name"),
        "price": "coalesce(q.price, 0)::DOUBLE",
        "category": None,
        "sql_current_rating": None,
    },
)


def sync_customer_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply pending customer outbox rows and return the updated profiles, flattened."""
    return _sync_collection(spark, data_dir, outbox.CUSTOMER_ROUTE).select(
        "customer_id_sql",
        "full_name",
        "email",
        "location.*",
        "registration_date",
        *_STAMPS,
    )


SYNC_CUSTOMER_DOCUMENTS_SQL = _synced_sql(
    MIGRATE_CUSTOMER_DOCUMENTS_SQL,
    "customer",
    {
        "full_name": trim_sql(
            f"concat({trim_sql('first_name')}, ' ', {trim_sql('last_name')})"
        ),
        "email": trim_sql("q.email"),
        "city": trim_sql("q.city"),
        "state": trim_sql("q.state"),
        "zip": trim_sql("zipcode"),
        "registration_date": None,
    },
)


def sync_review_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply pending review outbox rows and return the updated review documents."""
    return _sync_collection(spark, data_dir, outbox.REVIEW_ROUTE).drop(
        "media_attachments"
    )


SYNC_REVIEW_DOCUMENTS_SQL = _synced_sql(
    MIGRATE_REVIEW_DOCUMENTS_SQL,
    "review",
    {
        "product_id_sql": "product_id",
        "customer_id_sql": "customer_id",
        "rating": "coalesce(q.rating, 0)::DOUBLE",
        "review_text": trim_sql("q.review_text"),
        "review_date": "q.review_date::TIMESTAMP",
        "upvotes": None,
    },
)


def stream_changes_to_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync product changes via the outbox in a single streaming query and return the catalog."""
    inputs = Inputs(spark, data_dir)
    store = Store.scratch(spark)
    migrate_collection("product_catalog", inputs, store)
    changes = inputs.stream("row_changes")
    sync.sync_changes(
        changes, store, RUN_TIME, [outbox.PRODUCT_ROUTE]
    ).awaitTermination()
    return store.read("product_catalog").select(
        "product_id_sql",
        "name",
        "price",
        "category",
        col(outbox.APPLIED_QUEUE_ID_COLUMN).alias("applied_seq"),
    )


STREAM_CHANGES_TO_CATALOG_SQL = f"""
WITH sync_queue AS ({CAPTURE_SYNC_QUEUE_SQL})
SELECT product_id_sql, name, price, category, applied_queue_id AS applied_seq
FROM ({SYNC_PRODUCT_DOCUMENTS_SQL})
"""


def sync_changes_to_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync two batches of changes and return each outbox row with its statuses and document."""
    inputs = Inputs(spark, data_dir)
    store = Store.scratch(spark)
    map_concurrently(
        spark, lambda name: migrate_collection(name, inputs, store), COLLECTIONS
    )
    changes = inputs.stream("row_changes")
    is_first_batch = col("changed_at") < timestamp_literal(SECOND_DELIVERY)
    sync.sync_changes(
        changes.filter(is_first_batch), store, RUN_TIME
    ).awaitTermination()
    sync.capture_changes(changes.filter(~is_first_batch), store).awaitTermination()
    before_df = sync.queued_rows(store).select(
        "queue_id", col("sync_status").alias("status_before")
    )
    sync.drain_stored_queues(store, RUN_TIME)

    def join_queue_to_documents(route: outbox.Route) -> DataFrame:
        queue_cols = ("queue_id", "entity", route.entity.key, "sync_status")
        queue_df = store.read(route.queue).select(*queue_cols)
        document_cols = (
            route.document_key,
            outbox.APPLIED_QUEUE_ID_COLUMN,
            _DOCUMENT_TEXTS[route.entity.name],
        )
        documents_df = store.read(route.collection).select(*document_cols)
        return queue_df.toDF("queue_id", "entity", "entity_id", "status_after").join(
            documents_df.toDF(
                "entity_id", outbox.APPLIED_QUEUE_ID_COLUMN, "document_text"
            ),
            "entity_id",
            "left",
        )

    after_df = union_by_name(map(join_queue_to_documents, outbox.ROUTES)).join(
        before_df, "queue_id"
    )
    detail_cols = (
        "status_before",
        "status_after",
        outbox.APPLIED_QUEUE_ID_COLUMN,
        "document_text",
    )
    return after_df.select("queue_id", "entity", "entity_id", *detail_cols)


SYNC_CHANGES_TO_DOCUMENTS_SQL = f"""
WITH sync_queue AS ({CAPTURE_SYNC_QUEUE_SQL}),
synced(entity, entity_id, applied_queue_id, document_text) AS (
    SELECT 'product', product_id_sql, applied_queue_id, name FROM ({SYNC_PRODUCT_DOCUMENTS_SQL})
    UNION ALL SELECT 'customer', customer_id_sql, applied_queue_id, full_name
    FROM ({SYNC_CUSTOMER_DOCUMENTS_SQL})
    UNION ALL SELECT 'review', review_id_sql, applied_queue_id, review_text
    FROM ({SYNC_REVIEW_DOCUMENTS_SQL}))
SELECT queue_id, entity, entity_id,
       if(created_at < '{SECOND_DELIVERY}', 'COMPLETED', 'PENDING') AS status_before,
       'COMPLETED' AS status_after, applied_queue_id, document_text
FROM (SELECT *, coalesce(review_id, customer_id, product_id) AS entity_id FROM sync_queue)
JOIN synced USING (entity, entity_id)
"""


def count_profiles_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count synced customer profiles by the nested ``location.state`` field."""
    inputs = Inputs(spark, data_dir)
    migrated_df = documents.customer_documents(inputs.customers)
    profiles = outbox.apply_pending_patches(
        migrated_df, inputs.read("sync_queue"), outbox.CUSTOMER_ROUTE, RUN_TIME
    )
    return documents.count_documents_by(profiles, "location.state", "profile_count")


COUNT_PROFILES_BY_STATE_SQL = f"""
SELECT state, count(*) AS profile_count FROM ({SYNC_CUSTOMER_DOCUMENTS_SQL})
GROUP BY state
ORDER BY profile_count DESC, state NULLS FIRST
"""


def reconcile_product_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products that differ between the current source table and the synced catalog."""
    inputs = Inputs(spark, data_dir)
    snapshot = inputs.products.select("product_id", "product_name", "price")
    migrated_df = documents.build_product_documents(inputs.products, inputs.categories)
    return reconcile.diff_product_catalog(
        apply_changes(snapshot, inputs.read("row_changes"), PRODUCT),
        outbox.apply_pending_patches(
            migrated_df, inputs.read("sync_queue"), outbox.PRODUCT_ROUTE, RUN_TIME
        ),
    )


RECONCILE_PRODUCT_DOCUMENTS_SQL = f"""
SELECT coalesce(s.product_id, product_id_sql) AS product_id,
       CASE WHEN product_id_sql IS NULL THEN 'missing'
            WHEN s.product_id IS NULL THEN 'extra' ELSE 'changed' END AS difference,
       product_name AS source_name, name AS copy_name,
       s.price AS source_price, c.price::DECIMAL(10,2) AS copy_price
FROM ({apply_changes_sql("shop_products", "product", "product_name, price")}) s
FULL JOIN ({SYNC_PRODUCT_DOCUMENTS_SQL}) c ON s.product_id = product_id_sql
WHERE difference <> 'changed' OR source_name IS DISTINCT FROM copy_name
   OR source_price IS DISTINCT FROM copy_price
"""


def _reconcile_collection(
    inputs: Inputs, route: outbox.Route, to_documents: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    entity = route.entity
    snapshot = inputs.read(entity.table).select(entity.key, *entity.logged)
    current_df = apply_changes(snapshot, inputs.read("row_changes"), entity)
    synced_df = outbox.apply_pending_patches(
        to_documents(snapshot), inputs.read("sync_queue"), route, RUN_TIME
    )
    return reconcile.find_document_drift(to_documents(current_df), synced_df, route)


def _drift_sql(
    entity: Entity, migrated_sql: str, synced_sql: str, field_exprs: dict[str, str]
) -> str:
    key = f"{entity.key}_sql"
    current_sql = apply_changes_sql(entity.table, entity.name, ", ".join(entity.logged))
    select_list = ", ".join(f"{expr} AS {name}" for name, expr in field_exprs.items())
    diff_exprs = ", ".join(
        f"if(s.{name} IS DISTINCT FROM c.{name}, '{name}', NULL)"
        for name in field_exprs
    )
    return f"""
SELECT {key}, CASE WHEN c.{key} IS NULL THEN 'missing'
                   WHEN s.{key} IS NULL THEN 'extra' ELSE 'changed' END AS difference,
       if(difference = 'changed', concat_ws(',', {diff_exprs}), NULL) AS changed_columns
FROM (SELECT {key}, {select_list} FROM ({migrated_sql.replace(entity.table, f"({current_sql})")})) s
FULL JOIN (SELECT {key}, {select_list} FROM ({synced_sql})) c USING ({key})
WHERE changed_columns IS DISTINCT FROM ''
"""


def reconcile_customer_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers that differ between the current source table and the synced profiles."""
    return _reconcile_collection(
        Inputs(spark, data_dir), outbox.CUSTOMER_ROUTE, documents.customer_documents
    )


RECONCILE_CUSTOMER_DOCUMENTS_SQL = _drift_sql(
    CUSTOMER,
    MIGRATE_CUSTOMER_DOCUMENTS_SQL,
    SYNC_CUSTOMER_DOCUMENTS_SQL,
    {"full_name": "full_name", "email": "email", "location": "[city, state, zip]"},
)


def reconcile_review_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reviews that differ between the current source table and the synced documents."""
    return _reconcile_collection(
        Inputs(spark, data_dir), outbox.REVIEW_ROUTE, documents.review_documents
    )


RECONCILE_REVIEW_DOCUMENTS_SQL = _drift_sql(
    REVIEW,
    MIGRATE_REVIEW_DOCUMENTS_SQL,
    SYNC_REVIEW_DOCUMENTS_SQL,
    {
        n: n
        for n in (
            "product_id_sql",
            "customer_id_sql",
            "rating",
            "review_text",
            "review_date",
        )
    },
)
