"""Raw CSV feed ingestion and extraction from operational tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cartlake.operators import feeds, quality, tables
from cartlake.plans import load, rebuild
from cartlake.queries import RUN_TIME
from cartlake.queries.sql_feeds import (
    ALL_FEEDS_CTES,
    ALL_LINES_SQL,
    FEED_COLUMN_EXPRESSIONS,
    FIELDS_CTE,
    SUPPLIER_EMAIL_SQL,
    judged,
    loaded_feed_sql,
    number,
    parse_id_sql,
)
from cartlake.queries.sql_parts import MAX_LENGTH_SQL, TODAY_SQL, amount_sql
from cartlake.schemas import SHOP_TABLES
from cartlake.sources.external import FileSource
from cartlake.sources.shop import Inputs
from cartlake.sources.store import Store
from cartlake.streaming.load import load_feed_stream


def _load_single_feed(
    spark: SparkSession, data_dir: str, feed: feeds.Feed
) -> DataFrame:
    store = Store.scratch(spark)
    load.load_feeds(Inputs(spark, data_dir).read("feed_lines"), store, [feed])
    return store.read(feed.table).select(*feed.columns)


def load_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all seven feeds into typed tables and return loaded and rejected counts per feed."""
    store = Store.scratch(spark)
    load.load_feeds(Inputs(spark, data_dir).read("feed_lines"), store)
    return load.summarize_load(store)


LOAD_FEEDS_SQL = f"""
WITH {ALL_FEEDS_CTES}
SELECT feed, count(line_id) AS data_lines, count(line_id) - count(reason) AS loaded,
       count(*) FILTER (reason = 'bad_key') AS bad_key,
       count(*) FILTER (reason = 'bad_number') AS bad_number,
       count(*) FILTER (reason = 'duplicate_key') AS duplicate_key
FROM (SELECT unnest({list(FEED_COLUMN_EXPRESSIONS)}) AS feed) LEFT JOIN ({ALL_LINES_SQL}) USING (feed)
GROUP BY feed
"""


def load_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the customer feed, replacing blank emails with a placeholder."""
    return _load_single_feed(spark, data_dir, feeds.CUSTOMERS)


LOAD_CUSTOMERS_SQL = loaded_feed_sql("customers")


def load_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the supplier feed, accepting files with or without a contact name column."""
    return _load_single_feed(spark, data_dir, feeds.SUPPLIERS)


LOAD_SUPPLIERS_SQL = loaded_feed_sql("suppliers")


def load_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the product feed, rejecting rows with invalid IDs or prices."""
    return _load_single_feed(spark, data_dir, feeds.PRODUCTS)


LOAD_PRODUCTS_SQL = loaded_feed_sql("products")


def load_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order feed, parsing dates in any of six formats."""
    return _load_single_feed(spark, data_dir, feeds.ORDERS)


LOAD_ORDERS_SQL = loaded_feed_sql("orders")


def load_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order item feed, rejecting rows with invalid IDs, quantities or prices."""
    return _load_single_feed(spark, data_dir, feeds.ORDER_ITEMS)


LOAD_ORDER_ITEMS_SQL = loaded_feed_sql("order_items")


def load_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the review feed, keeping reviews with an invalid rating as unrated."""
    return _load_single_feed(spark, data_dir, feeds.REVIEWS)


LOAD_REVIEWS_SQL = loaded_feed_sql("reviews")


def feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all feeds and return the quarantined lines with their source and rejection reason."""
    store = Store.scratch(spark)
    load.load_feeds(Inputs(spark, data_dir).read("feed_lines"), store)
    return store.read(load.REJECTS_TABLE)


FEED_REJECTS_SQL = f"""
WITH {ALL_FEEDS_CTES}
SELECT * EXCLUDE (first_good), if(reason = 'duplicate_key', first_good, NULL) AS kept_line_id
FROM ({ALL_LINES_SQL}) WHERE reason IS NOT NULL
"""


def append_new_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append feed orders not yet in the order table and return the table with an is_new flag."""
    inputs = Inputs(spark, data_dir)
    store = Store.scratch(spark).adopt(inputs, "shop_orders")
    load.append_delivery(inputs.read("feed_lines"), store)
    existing_ids_df = inputs.orders.select("order_id", lit(False).alias("is_new"))
    return store.orders.join(existing_ids_df, "order_id", "left").fillna(
        {"is_new": True}
    )


APPEND_NEW_ORDERS_SQL = f"""
WITH {FIELDS_CTE}, {judged("orders")}
SELECT *, false AS is_new FROM shop_orders
UNION ALL
SELECT *, true FROM loaded_orders ANTI JOIN shop_orders USING (order_id)
"""


def stream_load_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order item feed as a stream and return the table with each row's source line ID."""
    store = Store.scratch(spark)
    load_feed_stream(
        Inputs(spark, data_dir).stream("feed_lines"), store
    ).awaitTermination()
    return store.items


STREAM_LOAD_ORDER_ITEMS_SQL = f"""
WITH {FIELDS_CTE}, {judged("order_items")}
SELECT order_item_id, order_id, product_id, quantity, price, line_id
FROM judged_order_items WHERE reason IS NULL
"""


def rebuild_from_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from the raw feeds and return revenue by year and category."""
    lines = Inputs(spark, data_dir).read("feed_lines")
    return rebuild.rebuild(lines, Store.scratch(spark), RUN_TIME)


REBUILD_FROM_FEEDS_SQL = f"""
WITH {ALL_FEEDS_CTES}
SELECT year(coalesce(order_date, {TODAY_SQL}))::INT AS year, category_name, count(*) AS sale_count,
       sum({amount_sql(price="i.price")}) AS total_revenue
FROM loaded_order_items i
JOIN loaded_orders USING (order_id)
JOIN loaded_customers USING (customer_id)
JOIN loaded_products USING (product_id)
LEFT JOIN loaded_categories USING (category_id)
GROUP BY ALL
"""


def check_feed_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed fields that violate a key, required-value, length or rating constraint."""
    return quality.feed_violations(Inputs(spark, data_dir).read("feed_lines"))


CHECK_FEED_CONSTRAINTS_SQL = f"""
WITH {FIELDS_CTE},
layouts(feed, names) AS (
    VALUES {", ".join(f"('{feed}', {list(columns)})" for feed, columns in FEED_COLUMN_EXPRESSIONS.items())}),
cells AS (
    SELECT line_id, feed, place, names[place] AS column_name,
           if(column_name = 'contact_email', {SUPPLIER_EMAIL_SQL}, f[place]) AS text
    FROM (SELECT *, unnest(range(1, len(names) + 1)) AS place
          FROM fields JOIN layouts USING (feed)))
SELECT line_id, column_name, 'required' AS rule, feed FROM cells
WHERE text = '' AND NOT regexp_matches(column_name, 'email|_date|total_amount|rating|review_text')
UNION ALL
SELECT line_id, column_name, 'too_long', feed FROM cells
WHERE length(text) > {MAX_LENGTH_SQL}
UNION ALL
SELECT line_id, column_name, 'rating_range', feed FROM cells
WHERE column_name = 'rating' AND {number("text", "[+-]?[0-9]+", "DOUBLE")} NOT BETWEEN 0 AND 5
UNION ALL
SELECT line_id, column_name, 'duplicate_key', feed FROM cells
WHERE place = 1 AND {parse_id_sql("text")} IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY feed, {parse_id_sql("text")}) > 1
"""


def extract_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the order ID, customer ID and date of orders from 2025 or with a null date."""
    return load.extract_table(
        FileSource(Inputs(spark, data_dir).path("shop_orders")),
        SHOP_TABLES["shop_orders"],
        Store.scratch(spark)["orders_extract"],
        columns=["order_id", "customer_id", "order_date"],
        condition="order_date IS NULL OR order_date BETWEEN '2025-01-01' AND '2025-12-31'",
    )


EXTRACT_ORDERS_SQL = """
SELECT order_id, customer_id, order_date FROM shop_orders
WHERE order_date IS NULL OR year(order_date) = 2025
"""


def lookup_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order items for products referenced by similar-product search requests."""
    inputs = Inputs(spark, data_dir)
    requests_df = inputs.read("search_requests").filter("target = 'like_product'")
    return tables.lookup(inputs.items, "product_id", requests_df)


LOOKUP_ORDER_ITEMS_SQL = """
SELECT * FROM shop_order_items
WHERE product_id IN (SELECT product_id FROM search_requests WHERE target = 'like_product')
"""
