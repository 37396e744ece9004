"""Queries that migrate, enrich and search the document collections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    col,
    json_object_keys,
    size,
    sort_array,
    transform,
)

from cartlake.functions.json import as_number, as_string
from cartlake.operators import documents
from cartlake.operators.activity import ACTIVITY_LOG_COLUMN
from cartlake.operators.merge import latest_per_key
from cartlake.operators.refusals import filter_accepted
from cartlake.plans import documents as collections
from cartlake.queries import RUN_TIME
from cartlake.queries.sql_parts import NOW_SQL, trim_sql
from cartlake.sources.shop import Inputs
from cartlake.sources.store import Store
from cartlake.streaming.activity import read_activity_logs, push_activity

_CLICKS = """
SELECT DISTINCT customer_id AS customer_id_sql, event_id, event_time, action, product_id, category
FROM app_log WHERE action IN ('view_product', 'add_to_cart', 'view_category')
"""


def _latest_payload_sql(action: str, key: str) -> str:
    return f"""
SELECT {key} AS {key}_sql, event_id, payload FROM app_log
WHERE action = '{action}' AND json_type(TRY_CAST(payload AS JSON)) = 'OBJECT'
QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY event_id DESC) = 1
"""


def _create_migrated_store(inputs: Inputs, collection: str) -> Store:
    store = Store.scratch(inputs.spark)
    collections.migrate_collection(collection, inputs, store)
    return store


def migrate_customer_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write customers as nested profile documents and return them flattened."""
    profiles = _create_migrated_store(
        Inputs(spark, data_dir), "customer_profiles"
    ).read("customer_profiles")
    return profiles.select(
        "customer_id_sql",
        "full_name",
        "email",
        "location.*",
        "registration_date",
        size(ACTIVITY_LOG_COLUMN).alias("activity_count"),
        "customer_preferences",
        "social_media_handles",
    )


MIGRATE_CUSTOMER_DOCUMENTS_SQL = f"""
SELECT customer_id AS customer_id_sql, first_name || ' ' || last_name AS full_name, email, city,
       state, {trim_sql("nullif(zipcode, '')")} AS zip,
       registration_date::TIMESTAMP AS registration_date, 0 AS activity_count,
       '{{}}' AS customer_preferences, '{{}}' AS social_media_handles
FROM shop_customers
"""


def migrate_product_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return products as catalog documents."""
    return _create_migrated_store(Inputs(spark, data_dir), "product_catalog").read(
        "product_catalog"
    )


MIGRATE_PRODUCT_DOCUMENTS_SQL = f"""
SELECT product_id AS product_id_sql, product_name AS name, price::DOUBLE AS price,
       coalesce(category_name, 'Uncategorized') AS category,
       nullif(current_rating, 0)::DOUBLE AS sql_current_rating,
       '{documents.DEFAULT_SPECIFICATIONS}' AS specifications
FROM shop_products LEFT JOIN shop_categories USING (category_id)
"""


def migrate_review_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return reviews as documents."""
    return _create_migrated_store(Inputs(spark, data_dir), "reviews").read("reviews")


MIGRATE_REVIEW_DOCUMENTS_SQL = """
SELECT review_id AS review_id_sql, product_id AS product_id_sql, customer_id AS customer_id_sql,
       rating::DOUBLE AS rating, review_text, review_date::TIMESTAMP AS review_date,
       []::VARCHAR[] AS media_attachments, 0 AS upvotes
FROM shop_reviews
"""


def migrate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate all three collections and return their lineage records."""
    return collections.migrate_documents(
        Inputs(spark, data_dir), Store.scratch(spark), RUN_TIME
    )


MIGRATE_DOCUMENTS_SQL = f"""
SELECT *, 'Success' AS status, {NOW_SQL} AS transfer_date FROM (
    SELECT 'customer_profiles' AS target_system, 'shop_customers' AS source_system,
           1::BIGINT AS batch_id, count(*) AS records_moved FROM shop_customers
    UNION ALL SELECT 'product_catalog', 'shop_products', 2, count(*) FROM shop_products
    UNION ALL SELECT 'reviews', 'shop_reviews', 3, count(*) FROM shop_reviews)
"""


def customer_activity_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert customer profiles with clicks and preferences; return them with their activity log."""
    inputs = Inputs(spark, data_dir)
    store = Store.scratch(spark)
    collections.build_activity_documents(
        inputs.customers, inputs.read("app_log"), store
    )
    channel = as_string(
        documents.get_free_form_value("customer_preferences.comm_channel")
    )
    return store.read(collections.ACTIVITY_COLLECTION).select(
        "customer_id_sql",
        "full_name",
        "location.*",
        "registration_date",
        transform(
            ACTIVITY_LOG_COLUMN, lambda event: event.dropFields("event_id")
        ).alias(ACTIVITY_LOG_COLUMN),
        "preferences_event_id",
        channel.alias("comm_channel"),
    )


CUSTOMER_ACTIVITY_DOCUMENTS_SQL = f"""
SELECT customer_id_sql, full_name, city, state, zip, registration_date,
       coalesce(events, []) AS recent_activity_log, event_id AS preferences_event_id,
       if(json_type(payload, '$.comm_channel') = 'VARCHAR', payload ->> '$.comm_channel', NULL)
           AS comm_channel
FROM ({MIGRATE_CUSTOMER_DOCUMENTS_SQL})
LEFT JOIN ({_latest_payload_sql("set_preferences", "customer_id")}) USING (customer_id_sql)
LEFT JOIN (
    SELECT customer_id_sql,
           list(struct_pack("timestamp" := event_time, action, product_id, category)
                ORDER BY event_time NULLS FIRST, event_id) AS events
    FROM ({_CLICKS}) GROUP BY customer_id_sql
) USING (customer_id_sql)
"""


def stream_push_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the clickstream to the stored profiles and return their flattened activity logs."""
    inputs = Inputs(spark, data_dir)
    store = _create_migrated_store(inputs, "customer_profiles")
    push_activity(inputs.stream("app_log"), store).awaitTermination()
    activity_logs = read_activity_logs(store).withColumnRenamed(
        "timestamp", "event_time"
    )
    return activity_logs.withColumn("log_position", col("log_position").cast("int"))


STREAM_PUSH_ACTIVITY_SQL = f"""
SELECT customer_id_sql,
       (row_number() OVER (PARTITION BY customer_id_sql ORDER BY event_id))::INT AS log_position,
       * EXCLUDE (customer_id_sql)
FROM ({_CLICKS}) WHERE customer_id_sql IN (SELECT customer_id FROM shop_customers)
"""


def set_product_specifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the catalog documents' specifications and return them with their top-level keys."""
    inputs = Inputs(spark, data_dir)
    store = _create_migrated_store(inputs, "product_catalog")
    collections.set_specifications(inputs.read("app_log"), store)
    spec_keys = sort_array(array_distinct(json_object_keys("specifications")))
    return store.read("product_catalog").select(
        "product_id_sql",
        "name",
        "spec_event_id",
        spec_keys.alias("spec_keys"),
        "specifications",
    )


SET_PRODUCT_SPECIFICATIONS_SQL = f"""
SELECT product_id_sql, name, event_id AS spec_event_id,
       list_sort(list_distinct(json_keys(coalesce(payload, d.specifications)))) AS spec_keys,
       coalesce(payload, d.specifications) AS specifications
FROM ({MIGRATE_PRODUCT_DOCUMENTS_SQL}) d
LEFT JOIN ({_latest_payload_sql("set_specifications", "product_id")}) USING (product_id_sql)
"""


def find_products_by_specification(
    spark: SparkSession,
    data_dir: str,
    path: str = "color",
    values: tuple = ("moss", "teal"),
) -> DataFrame:
    """Return products whose latest specifications match any of ``values`` at ``path``.

    The result includes each product's width.
    """
    inputs = Inputs(spark, data_dir)
    edits = filter_accepted(
        documents.extract_specification_edits(inputs.read("app_log"))
    )
    catalog = inputs.products.select(
        col("product_id").alias("product_id_sql"), col("product_name").alias("name")
    ).join(latest_per_key(edits, "product_id_sql", "spec_event_id"), "product_id_sql")
    width = as_number(documents.get_free_form_value("specifications.size_cm.w"))
    return documents.find_documents(catalog, f"specifications.{path}", values).select(
        "product_id_sql", "name", width.alias("width_cm")
    )


FIND_PRODUCTS_BY_SPECIFICATION_SQL = f"""
SELECT product_id_sql, product_name AS name,
       if(json_type(payload, '$.size_cm.w') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
          TRY_CAST(payload ->> '$.size_cm.w' AS DOUBLE), NULL) AS width_cm
FROM shop_products
JOIN ({_latest_payload_sql("set_specifications", "product_id")}) ON product_id = product_id_sql
WHERE (payload ->> '$.color') IN ('moss', 'teal')
   OR list_has_any(payload ->> '$.color[*]', ['moss', 'teal'])
"""
