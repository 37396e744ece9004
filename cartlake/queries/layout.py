"""Table partitioning, schema evolution and order archiving."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cartlake.operators.partitions import PARTITION_COLUMN
from cartlake.operators.tables import union_by_name
from cartlake.plans import layout
from cartlake.queries import RUN_TIME
from cartlake.queries.sql_parts import NOW_SQL, TODAY_SQL, amount_sql
from cartlake.sources.shop import Inputs
from cartlake.sources.store import Store


def partition_orders_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write orders to five range partitions by year and return the stored table."""
    orders = Inputs(spark, data_dir).orders
    return layout.partition_orders(orders, Store.scratch(spark), RUN_TIME).read()


PARTITION_ORDERS_BY_YEAR_SQL = f"""
SELECT *, 'p_orders_' || if(year(order_date) > 2025, 'future',
                            greatest(year(order_date), 2022)::VARCHAR) AS partition_name
FROM (SELECT * REPLACE (coalesce(order_date, {TODAY_SQL}) AS order_date) FROM shop_orders)
"""


def partition_customers_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write customers to ten range partitions by zip code and return each row's partition."""
    table = layout.partition_customers(
        Inputs(spark, data_dir).customers, Store.scratch(spark)
    )
    return table.read().select("customer_id", "state", "zipcode", PARTITION_COLUMN)


PARTITION_CUSTOMERS_BY_ZIP_SQL = """
SELECT customer_id, state, zipcode,
       'p_zip' || (len(list_filter(range(1, 10), lambda d: zipcode >= d || '0000')) + 1) % 10
           AS partition_name
FROM shop_customers
"""


def partition_reviews_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write reviews to four list partitions by rating and return each row's partition."""
    table = layout.partition_reviews(
        Inputs(spark, data_dir).reviews, Store.scratch(spark)
    )
    return table.read().select("review_id", "product_id", "rating", PARTITION_COLUMN)


PARTITION_REVIEWS_BY_RATING_SQL = """
SELECT *, CASE WHEN rating = 0 THEN 'p_unrated' WHEN rating < 3 THEN 'p_poor_reviews'
               WHEN rating = 3 THEN 'p_average_reviews' ELSE 'p_good_reviews' END AS partition_name
FROM (SELECT review_id, product_id, coalesce(rating, 0) AS rating FROM shop_reviews)
WHERE rating BETWEEN 0 AND 5
"""


def read_order_partition(
    spark: SparkSession,
    data_dir: str,
    name: str = "p_orders_future",
    limit: int | None = None,
) -> DataFrame:
    """Partition orders by year, then read one partition without scanning the others."""
    table = layout.partition_orders(
        Inputs(spark, data_dir).orders, Store.scratch(spark), RUN_TIME
    )
    return layout.read_partition(table, name, limit)


READ_ORDER_PARTITION_SQL = f"""
SELECT * EXCLUDE (partition_name) FROM ({PARTITION_ORDERS_BY_YEAR_SQL})
WHERE partition_name = 'p_orders_future'
"""


def derive_and_partition_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute totals and ratings, write three partitioned tables and return partition stats."""
    store = Store.scratch(spark)
    layout.derive_and_partition(Inputs(spark, data_dir), store, RUN_TIME)
    return layout.partition_report(store)


DERIVE_AND_PARTITION_TABLES_SQL = f"""
WITH declared(table_name, partition_name, bound) AS (
    SELECT 'orders', 'p_orders_' || y, (y + 1)::VARCHAR FROM range(2022, 2026) years(y)
    UNION ALL SELECT 'customers', 'p_zip' || d, d || '0000' FROM range(1, 10) digits(d)
    UNION ALL VALUES ('orders', 'p_orders_future', 'MAXVALUE'), ('customers', 'p_zip0', 'MAXVALUE'),
        ('reviews', 'p_poor_reviews', '1,2'), ('reviews', 'p_average_reviews', '3'),
        ('reviews', 'p_good_reviews', '4,5'), ('reviews', 'p_unrated', '0')),
stored AS (
    SELECT partition_name, total FROM ({PARTITION_ORDERS_BY_YEAR_SQL})
    LEFT JOIN (SELECT order_id, sum({amount_sql()}) AS total FROM shop_order_items GROUP BY order_id)
        USING (order_id)
    UNION ALL SELECT partition_name, NULL FROM ({PARTITION_CUSTOMERS_BY_ZIP_SQL})
    UNION ALL SELECT partition_name, NULL FROM ({PARTITION_REVIEWS_BY_RATING_SQL}))
SELECT table_name, d.partition_name, bound, count(s.partition_name) AS row_count,
       if(table_name = 'orders', coalesce(sum(total), 0), NULL) AS amount
FROM declared d LEFT JOIN stored s ON s.partition_name = d.partition_name
GROUP BY table_name, d.partition_name, bound
"""


def archive_old_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive orders older than a year and return the union of the live and archive tables."""
    store = Store.scratch(spark).adopt(Inputs(spark, data_dir), "shop_orders")
    layout.archive_orders(store, RUN_TIME)
    return union_by_name(
        [
            store.orders.withColumn("kept_in", lit("live")),
            store.read(layout.ARCHIVE_TABLE).withColumn("kept_in", lit("archive")),
        ]
    )


ARCHIVE_OLD_ORDERS_SQL = f"""
SELECT *, if(order_date::TIMESTAMP < {NOW_SQL} - INTERVAL 365 DAY, 'archive', 'live') AS kept_in,
       if(kept_in = 'archive', {NOW_SQL}, NULL) AS archived_at
FROM shop_orders
"""


def evolve_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset or add the derived columns of orders and products, then profile the stored tables."""
    store = Store.scratch(spark).adopt(
        Inputs(spark, data_dir), "shop_orders", "shop_products"
    )
    return layout.evolve_schemas(store)


EVOLVE_SCHEMAS_SQL = """
WITH profiles AS (
    SELECT 'orders' AS table_name, count(*) AS row_count, unnest([
        ('order_id', 'kept', count(order_id), NULL),
        ('customer_id', 'kept', count(customer_id), NULL),
        ('order_date', 'kept', count(order_date), NULL),
        ('total_amount', 'reset', count(*), sum(0.00))]) AS p
    FROM shop_orders
    UNION ALL
    SELECT 'products', count(*), unnest([
        ('product_id', 'kept', count(product_id), NULL),
        ('product_name', 'kept', count(product_name), NULL),
        ('price', 'kept', count(price), sum(price)),
        ('category_id', 'kept', count(category_id), NULL),
        ('supplier_id', 'kept', count(supplier_id), NULL),
        ('current_rating', 'reset', 0, NULL),
        ('product_description', 'kept', count(product_description), NULL),
        ('product_embedding', 'kept', count(product_embedding), NULL),
        ('product_vector', 'added', 0, NULL)])
    FROM shop_products)
SELECT table_name, p[1] AS column_name, p[2] AS change, row_count, p[3] AS filled_count,
       p[4] AS value_sum
FROM profiles
"""
