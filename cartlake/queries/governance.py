"""Masking, data quality, auditing and role-based extracts."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from cartlake.concurrency import run_concurrently
from cartlake.operators import governance as rules
from cartlake.operators import quality
from cartlake.operators.changes import apply_changes
from cartlake.operators.tables import count_rows, union_by_name, count_values_by_group
from cartlake.plans import governance
from cartlake.plans.documents import build_activity_documents, migrate_documents
from cartlake.plans.embeddings import export_vectors
from cartlake.plans.erasure import ERASURE_KEYS, DataLocations, erase_customers
from cartlake.queries import RUN_TIME, reports
from cartlake.queries.embeddings import EXPORT_VECTORS_SQL
from cartlake.queries.sql_parts import MAX_LENGTH_SQL, NOW_SQL, apply_changes_sql
from cartlake.schemas import ENTITIES, FOREIGN_KEYS, SHOP_TABLES, primary_key
from cartlake.sources.shop import Inputs
from cartlake.sources.store import Store


def mask_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer table with contact details masked."""
    return rules.mask_customers(Inputs(spark, data_dir).customers)


MASK_CUSTOMERS_SQL = """
SELECT customer_id, first_name, last_name, first_name || ' ' || last_name AS full_name,
       left(email, 3) || '***@***.com' AS email,
       '***-***-' || right(phone_number, 4) AS phone_number,
       '*** Masked Address ***' AS address, registration_date
FROM shop_customers
"""


def access_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return database logins and statements from the last 24 hours, newest first."""
    return rules.build_access_audit(Inputs(spark, data_dir).read("app_log"), RUN_TIME)


ACCESS_AUDIT_SQL = f"""
SELECT DISTINCT event_id, event_time AS "timestamp", user_host AS user_and_host, action,
       payload AS query_executed
FROM app_log WHERE action IN ('Query', 'Connect') AND event_time > {NOW_SQL} - INTERVAL 1 DAY
ORDER BY event_time DESC, event_id DESC
"""


def find_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that violate any of the seven foreign key constraints."""
    shop = Inputs(spark, data_dir)
    return quality.broken_foreign_keys({name: shop.read(name) for name in SHOP_TABLES})


FIND_ORPHANS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{child}' AS child_table, {primary_key(child)} AS record_id, '{column}' AS column_name,
           '{parent}' AS parent_table, {column} AS missing_id
    FROM {child} WHERE {column} NOT IN (SELECT {column} FROM {parent})"""
    for child, column, parent in FOREIGN_KEYS
)


def check_table_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count constraint violations per table and rule after applying the change log."""
    inputs = Inputs(spark, data_dir)
    tables = {name: inputs.read(name) for name in SHOP_TABLES}
    for entity in ENTITIES:
        snapshot_df = tables[entity.table].select(entity.key, *entity.logged)
        tables[entity.table] = apply_changes(
            snapshot_df, inputs.read("row_changes"), entity
        )
    violations = quality.table_violations(tables)
    return count_values_by_group(
        violations, "table_name", list(SHOP_TABLES), "rule", quality.CONSTRAINTS
    )


_CURRENT = {
    **{name: f"SELECT * FROM {name}" for name in SHOP_TABLES},
    **{
        e.table: apply_changes_sql(e.table, e.name, ", ".join(e.logged))
        for e in ENTITIES
    },
}
_CELLS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS table_name, '{primary_key(name)}' AS key_column, *
    FROM (SELECT {primary_key(name)} AS record_id, COLUMNS(*)::VARCHAR FROM ({sql}))
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (record_id))))"""
    for name, sql in _CURRENT.items()
)
CHECK_TABLE_CONSTRAINTS_SQL = f"""
WITH cells AS (
    SELECT *, count(text) OVER (PARTITION BY table_name, record_id, column_name) AS copies
    FROM ({_CELLS}))
SELECT table_name,
       count(DISTINCT record_id) FILTER (column_name = key_column AND copies > 1) AS duplicate_key,
       count(*) FILTER (text IS NULL
           AND NOT regexp_matches(column_name, '_date|total_amount|rating|_text')) AS required,
       count(*) FILTER (length(text) > {MAX_LENGTH_SQL}) AS too_long,
       count(*) FILTER (column_name = 'rating' AND text NOT SIMILAR TO '[0-5]') AS rating_range
FROM (SELECT unnest({list(SHOP_TABLES)}) AS table_name) LEFT JOIN cells USING (table_name)
GROUP BY table_name
"""


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each operational table."""
    shop = Inputs(spark, data_dir)
    return count_rows({name: shop.read(name) for name in SHOP_TABLES})


TABLE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}"
    for name in SHOP_TABLES
)


def quality_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan for invalid emails, missing values and duplicates, and return the stored issue log."""
    return governance.log_quality_issues(
        Inputs(spark, data_dir), Store.scratch(spark), RUN_TIME
    )


QUALITY_LOG_SQL = rf"""
WITH emails(table_name, record_id, column_name, address) AS (
    SELECT 'shop_customers', customer_id, 'email', email FROM shop_customers
    UNION ALL
    SELECT 'shop_suppliers', supplier_id, 'contact_email', contact_email FROM shop_suppliers),
missing AS (
    SELECT * EXCLUDE (address) FROM emails WHERE address IN ('', 'unknown@example.invalid')
    UNION ALL
    SELECT 'shop_customers', customer_id, field
    FROM (UNPIVOT shop_customers ON first_name, last_name, city, state, zipcode
          INTO NAME field VALUE content) WHERE content = ''
    UNION ALL
    SELECT 'shop_customers', customer_id, 'registration_date' FROM shop_customers
    WHERE registration_date IS NULL
    UNION ALL
    SELECT 'shop_orders', order_id, 'order_date' FROM shop_orders WHERE order_date IS NULL
    UNION ALL
    SELECT 'shop_reviews', review_id, 'review_date' FROM shop_reviews WHERE review_date IS NULL
    UNION ALL
    SELECT 'shop_reviews', review_id, 'rating' FROM shop_reviews WHERE coalesce(rating, 0) = 0),
invalid AS (
    SELECT * EXCLUDE (address) FROM emails
    WHERE address NOT IN ('', 'unknown@example.invalid') AND (regexp_matches(address, '[ \t\r\n]')
        OR address NOT LIKE '_%@_%._%' OR address LIKE '%@%@%')),
copies(table_name, record_id) AS (
    SELECT 'shop_customers', customer_id FROM shop_customers
    QUALIFY customer_id > min(customer_id) OVER (
        PARTITION BY first_name, last_name, email, registration_date, city, state, zipcode)
    UNION ALL
    SELECT 'shop_order_items', order_item_id FROM shop_order_items
    QUALIFY order_item_id > min(order_item_id) OVER (
        PARTITION BY order_id, product_id, quantity, price)
    UNION ALL
    SELECT 'shop_reviews', review_id FROM shop_reviews
    QUALIFY review_id > min(review_id) OVER (
        PARTITION BY product_id, customer_id, rating, review_text, review_date))
SELECT *, 'Open' AS status, {NOW_SQL} AS detected_at FROM (
    SELECT *, 'Missing Value' AS issue_type FROM missing
    UNION ALL SELECT *, 'Invalid Email Format' FROM invalid
    UNION ALL SELECT *, '*', 'Duplicate Record' FROM copies)
"""


def _migrate_and_scan(shop: Inputs, store: Store, run_time: datetime) -> None:
    run_concurrently(
        store.spark,
        lambda: migrate_documents(shop, store, run_time),
        lambda: governance.log_quality_issues(shop, store, run_time),
    )


def governance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a migration and a data quality scan, then summarize the lineage and quality logs."""
    shop = Inputs(spark, data_dir)
    store = Store.scratch(spark)
    _migrate_and_scan(shop, store, RUN_TIME)
    return governance.governance_summary(shop, store)


GOVERNANCE_SUMMARY_SQL = f"""
SELECT 3::BIGINT AS total_lineage_records, count(*) AS open_data_quality_issues,
       (SELECT count(DISTINCT customer_id) FROM shop_customers) AS total_customers_tracked,
       {NOW_SQL} AS last_data_transfer, max(detected_at) AS last_quality_issue_detected
FROM ({QUALITY_LOG_SQL})
"""


def sql_governance_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the three governance views between two daily runs, then query them with SQL."""
    shop = Inputs(spark, data_dir)
    store = Store.scratch(spark).adopt(shop, "shop_customers", "app_log")
    _migrate_and_scan(shop, store, RUN_TIME - timedelta(days=1))
    governance.register_governance_views(store, audit_time=RUN_TIME)
    _migrate_and_scan(shop, store, RUN_TIME)
    views = ("mask_customers", "access_audit", "governance_summary")
    return union_by_name(
        spark.sql(f"SELECT '{name}' AS view_name, * FROM {name}") for name in views
    )


SQL_GOVERNANCE_VIEWS_SQL = f"""
SELECT 'mask_customers' AS view_name, * FROM ({MASK_CUSTOMERS_SQL})
UNION ALL BY NAME SELECT 'access_audit' AS view_name, * FROM ({ACCESS_AUDIT_SQL})
UNION ALL BY NAME SELECT 'governance_summary' AS view_name, * REPLACE (
    2 * total_lineage_records AS total_lineage_records,
    last_quality_issue_detected - INTERVAL 1 DAY AS last_quality_issue_detected)
FROM ({GOVERNANCE_SUMMARY_SQL})
"""


def publish_role_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each role's datasets to its own directory and return the row count of each extract."""
    return governance.publish_role_extracts(
        Inputs(spark, data_dir), Store.scratch(spark), RUN_TIME
    )


_DATASETS = {
    **{name: f"SELECT * FROM {name}" for name in SHOP_TABLES},
    "product_catalog": reports.PRODUCT_CATALOG_SQL,
    "mask_customers": MASK_CUSTOMERS_SQL,
    "sales_and_reviews_summary": reports.SALES_AND_REVIEWS_SUMMARY_SQL,
    "customer_order_history": reports.CUSTOMER_ORDER_HISTORY_SQL,
    "supplier_reviews": reports.SUPPLIER_REVIEWS_SQL,
    "order_dashboard": reports.ORDER_DASHBOARD_SQL,
    "quality_log": QUALITY_LOG_SQL,
}
_SIZES = " UNION ALL ".join(
    f"SELECT '{name}' AS dataset, count(*) AS row_count FROM ({sql})"
    for name, sql in _DATASETS.items()
)
PUBLISH_ROLE_EXTRACTS_SQL = f"""
WITH grants(audience, datasets) AS (VALUES
    ('public', ['product_catalog']),
    ('finance', ['shop_orders', 'shop_order_items', 'shop_products']),
    ('marketing', ['shop_products', 'shop_orders', 'shop_reviews', 'mask_customers']),
    ('customer_relations', ['shop_customers', 'shop_reviews', 'shop_orders',
                            'sales_and_reviews_summary', 'customer_order_history']),
    ('operations', {[*SHOP_TABLES, "supplier_reviews", "order_dashboard", "quality_log"]}),
    ('administrator', {list(_DATASETS)}))
SELECT audience, dataset, row_count
FROM (SELECT audience, unnest(datasets) AS dataset FROM grants) JOIN ({_SIZES}) USING (dataset)
"""


def erase_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase customers deleted in the change log and return row counts before and after."""
    inputs = Inputs(spark, data_dir)
    root_store = Store.scratch(spark)
    store = root_store.within("store").adopt(
        inputs, *SHOP_TABLES, "app_log", "sync_queue"
    )
    locations = DataLocations(
        store, f"{root_store.folder}/vectors", root_store.within("extracts")
    )
    run_concurrently(
        spark,
        lambda: migrate_documents(store, store, RUN_TIME),
        lambda: build_activity_documents(store.customers, store.read("app_log"), store),
        lambda: export_vectors(store, locations.vector_export),
        lambda: governance.publish_role_extracts(store, locations.extracts, RUN_TIME),
    )
    return erase_customers(inputs.read("row_changes"), locations, RUN_TIME)


_HELD = " UNION ALL ".join(
    [
        f"SELECT audience AS location, dataset, row_count FROM ({PUBLISH_ROLE_EXTRACTS_SQL})",
        *(
            f"SELECT 'tables', '{name}', count(*) FROM {name}"
            for name in ERASURE_KEYS["tables"]
        ),
        "SELECT 'documents', 'customer_profiles', count(*) FROM shop_customers",
        "SELECT 'documents', 'customer_activity', count(*) FROM shop_customers",
        "SELECT 'documents', 'reviews', count(*) FROM shop_reviews",
        *(
            f"SELECT 'vectors', '{e}', count(*) FROM ({EXPORT_VECTORS_SQL}) WHERE entity = '{e}'"
            for e in ("customer", "review")
        ),
    ]
)
_REMAINING = ", ".join(
    f"{name} AS (FROM main.{name} ANTI JOIN erased_{join_key}s USING ({join_key}))"
    for name, join_key in ERASURE_KEYS["tables"].items()
)
ERASE_CUSTOMER_SQL = f"""
WITH erased_customer_ids AS (
    SELECT customer_id FROM row_changes WHERE entity = 'customer' AND op IN ('I', 'U', 'D')
    GROUP BY customer_id HAVING arg_max(op, seq) = 'D'),
erased_order_ids AS (SELECT order_id FROM shop_orders JOIN erased_customer_ids USING (customer_id))
SELECT location, dataset, b.row_count AS rows_before, a.row_count AS rows_after
FROM ({_HELD}) b JOIN (WITH {_REMAINING} {_HELD}) a USING (location, dataset)
"""
