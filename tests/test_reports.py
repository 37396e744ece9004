"""Tests for reports: hand-computed results, predicate pushdown and SQL functions."""

from datetime import date
from decimal import Decimal

import pytest

from cartlake.operators import reports, tables
from cartlake.plans.sql import register_rating_functions, register_reports
from cartlake.queries.catalog import QUERIES
from tests.comparison import get_physical_plan, rows
from tests.odd_shop import write_tables


def test_predicate_pushdown_and_column_pruning(shop):
    plan = get_physical_plan(reports.monthly_revenue(shop.orders, shop.items, 2025))
    assert "GreaterThanOrEqual(order_date,2025-01-01)" in plan
    assert "ReadSchema: struct<order_id:bigint,order_date:date>" in plan
    assert "In(product_id, [7,8])" in get_physical_plan(
        tables.lookup(shop.items, "product_id", [7, 8])
    )


def test_parameterized_sql_reports_match_dataframe_api(spark, shop):
    for _ in range(2):
        register_reports(shop)
    revenue_df = spark.sql("SELECT * FROM monthly_revenue(2023)")
    assert (
        revenue_df.collect()
        == reports.monthly_revenue(shop.orders, shop.items, 2023).collect()
    )
    assert "GreaterThanOrEqual(order_date,2023-01-01)" in get_physical_plan(revenue_df)
    order_count_df = spark.sql("SELECT * FROM orders_in_month(2023, 12)")
    assert rows(order_count_df) == rows(reports.orders_in_month(shop.orders, 2023, 12))


def test_sql_rating_functions(spark, rows_of):
    reviews_df = rows_of(
        "shop_reviews", "product_id rating", (1, 5), (1, 4), (2, 0), (None, 3)
    )
    for _ in range(2):
        register_rating_functions(reviews_df)
    ratings_df = spark.sql(
        "SELECT id, product_avg_rating(id), company_avg_rating() FROM VALUES 1, 2, 3, NULL t(id)"
    )
    assert rows(ratings_df) == [
        (1, Decimal("4.5"), 4),
        (2, None, 4),
        (3, None, 4),
        (None, None, 4),
    ]


@pytest.fixture(scope="module")
def worked(spark, tmp_path_factory):
    """Return a function that runs a query on a dataset small enough to verify by hand.

    Ann buys 2 kettles at 10 and a tent at 100 in 2024, and 3 kettles at 9 in 2025. Bob buys a tent
    at 90 in 2024 and a kettle at 10 with a null order date. Cy has no orders, and the lamp has no
    sales.
    """

    def make_records(columns: str, *values: tuple) -> list[dict]:
        return [dict(zip(columns.split(), row, strict=True)) for row in values]

    march = date(2024, 3, 1)
    may = date(2024, 5, 1)
    january = date(2025, 1, 1)
    tables = {
        "shop_categories": make_records(
            "category_id category_name", (1, "Kitchen"), (2, "Camping")
        ),
        "shop_suppliers": make_records(
            "supplier_id supplier_name", (1, "Acme"), (2, "Birch")
        ),
        "shop_customers": make_records(
            "customer_id first_name city state",
            *(
                (1, "Ann", "Oldtown", "AA"),
                (2, "Bob", "Oldtown", "BB"),
                (3, "Cy", "Newtown", "AA"),
            ),
        ),
        "shop_products": make_records(
            "product_id product_name price category_id supplier_id",
            *((1, "Kettle", 99, 1, 1), (2, "Tent", 99, 2, 2), (3, "Lamp", 99, 2, 2)),
        ),
        "shop_orders": make_records(
            "order_id customer_id order_date",
            *((1, 1, march), (2, 1, january), (3, 2, may), (4, 2, None)),
        ),
        "shop_order_items": make_records(
            "order_item_id order_id product_id quantity price",
            *((1, 1, 1, 2, 10), (2, 1, 2, 1, 100), (3, 2, 1, 3, 9)),
            *((4, 3, 2, 1, 90), (5, 4, 1, 1, 10)),
        ),
        "shop_reviews": make_records(
            "review_id product_id customer_id rating review_date",
            *(
                (1, 1, 1, 5, march),
                (2, 1, 2, 2, march),
                (3, 1, 3, 0, may),
                (4, 3, 3, 4, january),
            ),
        ),
    }
    folder = write_tables(tmp_path_factory.mktemp("worked"), tables)

    def run_query(name: str, columns: str) -> list[tuple]:
        return rows(QUERIES[name](spark, folder), *columns.split())

    return run_query
