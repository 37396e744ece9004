"""Revenue, customer and catalog reports over the operational tables.

No join hints are used, so Spark only broadcasts a side after checking its size.
"""

from calendar import monthrange
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    date_format,
    desc,
    desc_nulls_last,
    sort_array,
)

from cartlake.functions.money import line_amount, coalesce_zero, total
from cartlake.functions.ratings import precise_mean_rating, countable_rating
from cartlake.functions.text import full_name
from cartlake.operators.partitions import ORDERS_BY_YEAR, PARTITION_COLUMN
from cartlake.operators.skew import top_n_per_key
from cartlake.operators.totals import sum_items_by_order


def total_revenue(items: DataFrame) -> DataFrame:
    """Return a single row with the total revenue, which is null if there are no items."""
    return items.agg(total(line_amount()).alias("total_revenue"))


def daily_sales(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return revenue per order date. Orders with a null date are grouped into one row."""
    return (
        items.join(orders.select("order_id", "order_date"), "order_id")
        .groupBy("order_date")
        .agg(total(line_amount()).alias("daily_sales"))
    )


def monthly_revenue(orders: DataFrame, items: DataFrame, year: int) -> DataFrame:
    """Return revenue for each month of ``year`` that had sales, in calendar order."""
    orders_in_year = _filter_orders_by_date(
        orders, date(year, 1, 1), date(year, 12, 31)
    )
    return (
        daily_sales(orders_in_year, items)
        .groupBy(
            F.month("order_date").alias("month_number"),
            date_format("order_date", "MMMM").alias("month"),
        )
        .agg(total("daily_sales").alias("monthly_revenue"))
        .orderBy("month_number")
    )


def orders_in_month(orders: DataFrame, year: int, month: int) -> DataFrame:
    """Return a single row with the number of orders placed in the given month."""
    start_date = date(year, month, 1)
    end_date = date(year, month, monthrange(year, month)[1])
    return _filter_orders_by_date(orders, start_date, end_date).agg(
        count("*").alias("total_orders")
    )


def _filter_orders_by_date(
    orders: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Filter orders to an inclusive date range, pruning partitions if partitioned by year."""
    if PARTITION_COLUMN in orders.columns:
        orders = orders.filter(ORDERS_BY_YEAR.between(start_date.year, end_date.year))
    return orders.filter(col("order_date").between(start_date, end_date))


def orders_by_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Count orders per customer state, sorted by count descending."""
    order_counts = orders.groupBy("customer_id").count()
    return (
        order_counts.join(customers, "customer_id")
        .groupBy("state")
        .agg(F.sum("count").alias("order_count"))
        .orderBy(desc("order_count"), "state")
    )


def running_sales_total(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return daily sales with a running total, null dates first.

    The unpartitioned window runs after the aggregation, so it only sees one row per day.
    """
    cumulative_window = Window.orderBy("order_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        daily_sales(orders, items)
        .withColumn("running_total_sales", F.sum("daily_sales").over(cumulative_window))
        .orderBy("order_date")
    )


def _aggregate_customer_spending(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute order count, line count and total spend per customer, ignoring orders with no items.

    Pre-aggregating by order avoids a distinct count of orders.
    """
    return (
        sum_items_by_order(items)
        .join(orders, "order_id")
        .groupBy("customer_id")
        .agg(
            count("*").alias("total_orders"),
            F.sum("lines").alias("order_lines"),
            total("amount").alias("total_spent"),
        )
    )


def geographic_sales(
    customers: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Return order count and revenue per state and city, by state then revenue descending."""
    return (
        _aggregate_customer_spending(orders, items)
        .join(customers, "customer_id")
        .groupBy("state", "city")
        .agg(
            F.sum("total_orders").alias("number_of_orders"),
            total("total_spent").alias("total_revenue"),
        )
        .orderBy("state", desc("total_revenue"), "city")
    )


def customer_value_summary(
    customers: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Return lifetime orders, order lines and spend per buyer, sorted by spend descending."""
    return (
        customers.select("customer_id", "first_name", "last_name", "email")
        .join(_aggregate_customer_spending(orders, items), "customer_id")
        .orderBy(desc("total_spent"), "customer_id")
    )


def customer_order_history(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each customer's orders, newest first with null dates last."""
    return (
        orders.join(customers, "customer_id")
        .select("customer_id", "first_name", "order_id", "order_date", "total_amount")
        .orderBy("customer_id", desc_nulls_last("order_date"), "order_id")
    )


def order_dashboard(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return orders enriched with the customer's name, city and state."""
    return orders.join(customers, "customer_id").select(
        "order_id",
        "order_date",
        "total_amount",
        full_name().alias("customer_name"),
        "city",
        "state",
    )


def product_catalog(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Return the public-facing columns of every product that has a category."""
    return products.join(categories, "category_id").select(
        "product_id", "product_name", "price", "category_name", "current_rating"
    )


def sales_and_reviews_summary(
    products: DataFrame,
    categories: DataFrame,
    items: DataFrame,
    reviews: DataFrame,
    count_zero: bool = False,
) -> DataFrame:
    """Return units sold and average rating per categorized product, best sellers first.

    Unsold products sort last. Items and reviews are aggregated separately to avoid join fan-out,
    which would count each item once per review and explode the row count for popular products.
    """
    units_sold = items.groupBy("product_id").agg(
        F.sum("quantity").alias("total_quantity_sold")
    )
    review_stats = reviews.groupBy("product_id").agg(
        count("*").alias("review_count"),
        precise_mean_rating(countable_rating(count_zero)).alias("current_rating"),
    )
    return (
        products.join(categories, "category_id")
        .select("product_id", "product_name", "category_name")
        .join(units_sold, "product_id", "left")
        .join(review_stats, "product_id", "left")
        .withColumn("review_count", coalesce_zero("review_count"))
        .orderBy(desc_nulls_last("total_quantity_sold"), "product_id")
    )


def supplier_reviews(
    suppliers: DataFrame, products: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return reviews with supplier and product names, sorted by those names then newest first."""
    return (
        reviews.join(products.join(suppliers, "supplier_id"), "product_id")
        .select(
            "review_id",
            "supplier_name",
            "product_name",
            "rating",
            "review_text",
            "review_date",
        )
        .orderBy(
            "supplier_name", "product_name", desc_nulls_last("review_date"), "review_id"
        )
    )


def categories_bought(
    orders: DataFrame, items: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Return each buyer's distinct purchased categories as a sorted, comma-separated string.

    The collected set is bounded by the number of categories, regardless of purchase volume.
    """
    product_categories = products.join(categories, "category_id").select(
        "product_id", "category_name"
    )
    category_names = array_join(sort_array(collect_set("category_name")), ", ")
    return (
        items.join(orders, "order_id")
        .join(product_categories, "product_id")
        .groupBy("customer_id")
        .agg(category_names.alias("purchase_categories"))
    )


def recent_purchases(
    orders: DataFrame, items: DataFrame, products: DataFrame, limit: int = 5
) -> DataFrame:
    """Return each customer's latest order lines. Null dates rank last; lowest item ID wins ties."""
    purchases = items.join(orders, "order_id").join(
        products.drop("price"), "product_id"
    )
    newest_first = [desc_nulls_last("order_date"), "order_item_id"]
    return top_n_per_key(
        purchases, "customer_id", newest_first, limit, "purchase_rank"
    ).select(
        "customer_id", "purchase_rank", "order_item_id", "order_date", "product_name"
    )
