"""Spark SQL views and functions for reports and ratings. Re-registering replaces them."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from cartlake.functions.ratings import mean_rating, countable_rating
from cartlake.operators import ratings, reports, totals
from cartlake.plans.maintenance import UPDATE_LOG
from cartlake.sources.shop import Shop
from cartlake.sources.store import Store
from cartlake.sources.views import register_live_view

REPORT_VIEWS: dict[str, Callable[[Shop], DataFrame]] = {
    "total_revenue": lambda s: reports.total_revenue(s.items),
    "orders_by_state": lambda s: reports.orders_by_state(s.orders, s.customers),
    "running_sales_total": lambda s: reports.running_sales_total(s.orders, s.items),
    "geographic_sales": lambda s: reports.geographic_sales(
        s.customers, s.orders, s.items
    ),
    "customer_value_summary": lambda s: reports.customer_value_summary(
        s.customers, s.orders, s.items
    ),
    "customer_order_history": lambda s: reports.customer_order_history(
        s.customers, s.orders
    ),
    "order_dashboard": lambda s: reports.order_dashboard(s.orders, s.customers),
    "sales_and_reviews_summary": lambda s: reports.sales_and_reviews_summary(
        s.products, s.categories, s.items, s.reviews
    ),
    "product_catalog": lambda s: reports.product_catalog(s.products, s.categories),
    "supplier_reviews": lambda s: reports.supplier_reviews(
        s.suppliers, s.products, s.reviews
    ),
}

# Both table functions filter on date ranges, not year() and month(), to allow predicate pushdown.
MONTHLY_REVENUE_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION monthly_revenue(of_year INT)
RETURNS TABLE (month_number INT, month STRING, monthly_revenue DECIMAL(38, 2))
RETURN SELECT month(order_date) AS month_number, date_format(order_date, 'MMMM'), sum(daily_sales)
       FROM cartlake_daily_sales
       WHERE order_date BETWEEN make_date(of_year, 1, 1) AND make_date(of_year, 12, 31)
       GROUP BY ALL
       ORDER BY month_number
"""
ORDERS_IN_MONTH_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION orders_in_month(of_year INT, of_month INT)
RETURNS TABLE (total_orders BIGINT)
RETURN SELECT count(*)
       FROM cartlake_orders
       WHERE order_date BETWEEN make_date(of_year, of_month, 1)
                            AND last_day(make_date(of_year, of_month, 1))
"""
COMPANY_AVG_RATING_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION company_avg_rating()
RETURNS DECIMAL(3, 2)
RETURN SELECT avg_rating FROM cartlake_company_rating
"""
PRODUCT_AVG_RATING_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION product_avg_rating(of_product BIGINT)
RETURNS DECIMAL(3, 2)
RETURN SELECT max(avg_rating) FROM cartlake_product_ratings WHERE product_id <=> of_product
"""


def register_reports(shop: Shop) -> None:
    """Register ten reports as temporary views and two parameterized reports as table functions.

    This enables queries such as ``SELECT * FROM geographic_sales``,
    ``SELECT * FROM monthly_revenue(2025)`` and ``SELECT * FROM orders_in_month(2025, 11)`` in the
    shop's Spark session.
    """
    for name, build_report in REPORT_VIEWS.items():
        build_report(shop).createOrReplaceTempView(name)
    shop.orders.createOrReplaceTempView("cartlake_orders")
    reports.daily_sales(shop.orders, shop.items).createOrReplaceTempView(
        "cartlake_daily_sales"
    )
    shop.spark.sql(MONTHLY_REVENUE_SQL)
    shop.spark.sql(ORDERS_IN_MONTH_SQL)


def register_rating_functions(reviews: DataFrame) -> None:
    """Offer ``company_avg_rating()`` and ``product_avg_rating(product_id)`` as SQL functions.

    Spark inlines them: a call per row becomes one aggregation and one join. That join is
    null-safe so that both its sides are shuffled afresh, which lets Spark split a hot product.
    """
    reviews_by_product = reviews.dropna(subset="product_id").groupBy("product_id")
    avg_ratings = reviews_by_product.agg(
        mean_rating(countable_rating()).alias("avg_rating")
    )
    avg_ratings.createOrReplaceTempView("cartlake_product_ratings")
    ratings.company_avg_rating(reviews).createOrReplaceTempView(
        "cartlake_company_rating"
    )
    reviews.sparkSession.sql(COMPANY_AVG_RATING_SQL)
    reviews.sparkSession.sql(PRODUCT_AVG_RATING_SQL)


def register_store(store: Store) -> None:
    """Register a store's tables as live views, along with its reports and rating functions.

    Reports and rating functions reflect the data at registration time. A table whose name
    collides with a report is prefixed with ``stored_``.
    """
    for name in store.names():
        if store[name].exists():
            view_name = f"stored_{name}" if name in REPORT_VIEWS else name
            register_live_view(view_name, [store[name].path], partial(store.read, name))
    if store[UPDATE_LOG].exists():
        totals.balance_sheet(store.read(UPDATE_LOG)).createOrReplaceTempView(
            "order_balance_sheet"
        )
    register_reports(store)
    register_rating_functions(store.reviews)
