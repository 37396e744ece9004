"""Revenue, customer and catalog reports, and their SQL entry points."""

from pyspark.sql import DataFrame, SparkSession

from cartlake.operators import reports
from cartlake.plans.sql import register_reports
from cartlake.queries.sql_parts import amount_sql, mean_rating_4dp_sql
from cartlake.sources.shop import Inputs


def total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The revenue of all order items."""
    return reports.total_revenue(Inputs(spark, data_dir).items)


TOTAL_REVENUE_SQL = f"SELECT sum({amount_sql()}) AS total_revenue FROM shop_order_items"


def monthly_revenue(spark: SparkSession, data_dir: str, year: int = 2025) -> DataFrame:
    """Return revenue per month for the given year."""
    shop = Inputs(spark, data_dir)
    return reports.monthly_revenue(shop.orders, shop.items, year)


def _monthly_revenue_sql(year: int) -> str:
    return f"""
SELECT month(order_date)::INT AS month_number, monthname(order_date) AS month,
       sum({amount_sql()}) AS monthly_revenue
FROM shop_order_items JOIN shop_orders USING (order_id)
WHERE year(order_date) = {year}
GROUP BY ALL
ORDER BY month_number
"""


MONTHLY_REVENUE_SQL = _monthly_revenue_sql(2025)


def orders_in_month(
    spark: SparkSession, data_dir: str, year: int = 2025, month: int = 11
) -> DataFrame:
    """Return the number of orders placed in the given month."""
    return reports.orders_in_month(Inputs(spark, data_dir).orders, year, month)


def _orders_in_month_sql(year: int, month: int) -> str:
    return f"""
SELECT count(*) AS total_orders FROM shop_orders
WHERE year(order_date) = {year} AND month(order_date) = {month}
"""


ORDERS_IN_MONTH_SQL = _orders_in_month_sql(2025, 11)


def orders_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count per customer state, in descending order."""
    shop = Inputs(spark, data_dir)
    return reports.orders_by_state(shop.orders, shop.customers)


ORDERS_BY_STATE_SQL = """
SELECT state, count(*) AS order_count
FROM shop_orders JOIN shop_customers USING (customer_id)
GROUP BY state
ORDER BY order_count DESC, state
"""


def running_sales_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales with a running total."""
    shop = Inputs(spark, data_dir)
    return reports.running_sales_total(shop.orders, shop.items)


RUNNING_SALES_TOTAL_SQL = f"""
SELECT *, sum(daily_sales) OVER (ORDER BY order_date NULLS FIRST) AS running_total_sales
FROM (SELECT order_date, sum({amount_sql()}) AS daily_sales
      FROM shop_order_items JOIN shop_orders USING (order_id) GROUP BY order_date)
ORDER BY order_date NULLS FIRST
"""


def geographic_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count and revenue per state and city."""
    shop = Inputs(spark, data_dir)
    return reports.geographic_sales(shop.customers, shop.orders, shop.items)


GEOGRAPHIC_SALES_SQL = f"""
SELECT state, city, count(DISTINCT order_id) AS number_of_orders, sum({amount_sql()}) AS total_revenue
FROM shop_order_items JOIN shop_orders USING (order_id) JOIN shop_customers USING (customer_id)
GROUP BY state, city
ORDER BY state, total_revenue DESC, city
"""


def customer_value_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lifetime order count and spend per customer with purchases, highest spend first."""
    shop = Inputs(spark, data_dir)
    return reports.customer_value_summary(shop.customers, shop.orders, shop.items)


CUSTOMER_VALUE_SUMMARY_SQL = f"""
SELECT customer_id, first_name, last_name, email, count(DISTINCT order_id) AS total_orders,
       count(*) AS order_lines, sum({amount_sql()}) AS total_spent
FROM shop_order_items JOIN shop_orders USING (order_id) JOIN shop_customers USING (customer_id)
GROUP BY ALL
ORDER BY total_spent DESC, customer_id
"""


def customer_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's orders, newest first."""
    shop = Inputs(spark, data_dir)
    return reports.customer_order_history(shop.customers, shop.orders)


CUSTOMER_ORDER_HISTORY_SQL = """
SELECT customer_id, first_name, order_id, order_date, total_amount
FROM shop_orders JOIN shop_customers USING (customer_id)
ORDER BY customer_id, order_date DESC NULLS LAST, order_id
"""


def order_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with the customer's name, city and state."""
    shop = Inputs(spark, data_dir)
    return reports.order_dashboard(shop.orders, shop.customers)


ORDER_DASHBOARD_SQL = """
SELECT order_id, order_date, total_amount, first_name || ' ' || last_name AS customer_name,
       city, state
FROM shop_orders JOIN shop_customers USING (customer_id)
"""


def sales_and_reviews_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold and average rating per product, best sellers first."""
    shop = Inputs(spark, data_dir)
    return reports.sales_and_reviews_summary(
        shop.products, shop.categories, shop.items, shop.reviews
    )


SALES_AND_REVIEWS_SUMMARY_SQL = f"""
SELECT product_id, product_name, category_name,
       (SELECT sum(quantity)::BIGINT FROM shop_order_items WHERE product_id = p.product_id)
           AS total_quantity_sold,
       (SELECT count(*) FROM shop_reviews WHERE product_id = p.product_id) AS review_count,
       (SELECT {mean_rating_4dp_sql()} FROM shop_reviews WHERE product_id = p.product_id) AS current_rating
FROM shop_products p JOIN shop_categories USING (category_id)
ORDER BY total_quantity_sold DESC NULLS LAST, product_id
"""


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the public product catalog with name, price, category and rating."""
    shop = Inputs(spark, data_dir)
    return reports.product_catalog(shop.products, shop.categories)


PRODUCT_CATALOG_SQL = """
SELECT product_id, product_name, price, category_name, current_rating
FROM shop_products JOIN shop_categories USING (category_id)
"""


def supplier_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review with its product and supplier."""
    shop = Inputs(spark, data_dir)
    return reports.supplier_reviews(shop.suppliers, shop.products, shop.reviews)


SUPPLIER_REVIEWS_SQL = """
SELECT review_id, supplier_name, product_name, rating, review_text, review_date
FROM shop_reviews JOIN shop_products USING (product_id) JOIN shop_suppliers USING (supplier_id)
ORDER BY supplier_name, product_name, review_date DESC NULLS LAST, review_id
"""


def purchase_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's purchased categories, or null for customers with no purchases."""
    shop = Inputs(spark, data_dir)
    categories_df = reports.categories_bought(
        shop.orders, shop.items, shop.products, shop.categories
    )
    return shop.customers.select("customer_id").join(
        categories_df, "customer_id", "left"
    )


PURCHASE_CATEGORIES_SQL = """
SELECT customer_id, string_agg(category_name, ', ' ORDER BY category_name) AS purchase_categories
FROM shop_customers LEFT JOIN (
    SELECT DISTINCT customer_id, category_name
    FROM shop_orders JOIN shop_order_items USING (order_id)
    JOIN shop_products USING (product_id) JOIN shop_categories USING (category_id)
) USING (customer_id)
GROUP BY customer_id
"""


def recent_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's five most recent purchases."""
    shop = Inputs(spark, data_dir)
    return reports.recent_purchases(shop.orders, shop.items, shop.products)


RECENT_PURCHASES_SQL = """
SELECT customer_id, (row_number() OVER newest_first)::INT AS purchase_rank, order_item_id,
       order_date, product_name
FROM shop_orders JOIN shop_order_items USING (order_id) JOIN shop_products USING (product_id)
WINDOW newest_first AS (PARTITION BY customer_id ORDER BY order_date DESC NULLS LAST, order_item_id)
QUALIFY purchase_rank <= 5
"""

# Maps each report's SQL invocation to the column summed for its control total.
_CONTROLS = {
    "total_revenue": "total_revenue",
    "monthly_revenue(2024)": "monthly_revenue",
    "orders_in_month(2024, 2)": "total_orders",
    "orders_by_state": "order_count",
    "running_sales_total": "daily_sales",
    "geographic_sales": "total_revenue",
    "customer_value_summary": "total_spent",
    "customer_order_history": "total_amount",
    "order_dashboard": "total_amount",
    "sales_and_reviews_summary": "total_quantity_sold",
    "product_catalog": "price",
    "supplier_reviews": "rating",
}


def _control_totals_sql(sources: list[str]) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{report_call.partition("(")[0]}' AS report, count(*) AS row_count,
                   CAST(sum({column}) AS DECIMAL(38,2)) AS control_total FROM {source}"""
        for (report_call, column), source in zip(
            _CONTROLS.items(), sources, strict=True
        )
    )


def sql_report_entry_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and query the twelve SQL reports, returning row counts and control totals."""
    register_reports(Inputs(spark, data_dir))
    return spark.sql(_control_totals_sql(list(_CONTROLS)))


SQL_REPORT_ENTRY_POINTS_SQL = _control_totals_sql(
    [
        f"({statement})"
        for statement in (
            TOTAL_REVENUE_SQL,
            _monthly_revenue_sql(2024),
            _orders_in_month_sql(2024, 2),
            ORDERS_BY_STATE_SQL,
            RUNNING_SALES_TOTAL_SQL,
            GEOGRAPHIC_SALES_SQL,
            CUSTOMER_VALUE_SUMMARY_SQL,
            CUSTOMER_ORDER_HISTORY_SQL,
            ORDER_DASHBOARD_SQL,
            SALES_AND_REVIEWS_SUMMARY_SQL,
            PRODUCT_CATALOG_SQL,
            SUPPLIER_REVIEWS_SQL,
        )
    ]
)
