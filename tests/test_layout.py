"""Tests for partitioning, schema evolution and order archiving."""

from datetime import date, datetime

from cartlake.operators import partitions, reports
from cartlake.operators.tables import NewColumn, SchemaChange
from cartlake.plans import layout
from cartlake.queries import RUN_TIME
from tests.comparison import assert_same_rows, get_physical_plan, rows


def test_read_partition_scans_only_requested_partition(shop, store):
    table = layout.partition_orders(shop.orders, store, RUN_TIME)
    files = layout.read_partition(table, "p_orders_2024").inputFiles()
    assert files and all("=p_orders_2024/" in path for path in files)
    assert layout.read_partition(table, "p_orders_2024", limit=3).count() == 3


def test_range_filter_prunes_partitions(shop, store):
    table = layout.partition_customers(shop.customers, store)
    actual_df = table.read().filter(
        partitions.CUSTOMERS_BY_ZIP.between("15000", "30000")
    )
    assert (
        "IN (p_zip2,p_zip3,p_zip4)"
        in get_physical_plan(actual_df).partition("PartitionFilters")[2]
    )
    expected_df = shop.customers.filter("zipcode BETWEEN '15000' AND '30000'")
    assert_same_rows(actual_df.drop(partitions.PARTITION_COLUMN), expected_df)
    assert partitions.REVIEWS_BY_RATING.covering(3, 4) == [
        "p_average_reviews",
        "p_good_reviews",
    ]


def test_monthly_report_prunes_to_year_partition(shop, store):
    orders_df = shop.orders.dropna(subset="order_date")
    actual_df = reports.orders_in_month(
        layout.partition_orders(orders_df, store, RUN_TIME).read(), 2024, 5
    )
    assert (
        "p_orders_2024"
        in get_physical_plan(actual_df).partition("PartitionFilters")[2].splitlines()[0]
    )
    assert_same_rows(actual_df, reports.orders_in_month(orders_df, 2024, 5))


def test_reviews_with_out_of_range_ratings_are_quarantined(rows_of, store):
    reviews_df = rows_of("shop_reviews", "review_id rating", (1, None), (2, 2), (3, 7))
    for _ in range(2):
        table = layout.partition_reviews(reviews_df, store)
    assert rows(table.read(), "review_id", "rating", partitions.PARTITION_COLUMN) == [
        (1, 0, "p_unrated"),
        (2, 2, "p_poor_reviews"),
    ]
    assert rows(store.read("shop_reviews_refused"), "review_id") == [(3,)]


def test_archive_retries_do_not_lose_or_duplicate_orders(
    rows_of, store, stopped_before
):
    order_dates = [date(2022, 11, 25), date(2024, 11, 25), date(2024, 11, 26), None]
    store["shop_orders"].replace(
        rows_of("shop_orders", "order_id order_date", *enumerate(order_dates))
    )
    now = datetime(2025, 11, 25, 12)
    for table in (layout.ARCHIVE_TABLE, "shop_orders"):
        with stopped_before(table):
            layout.archive_orders(store, now)
        assert store.orders.count() == 4
    for _ in range(2):
        layout.archive_orders(store, now)
    assert rows(store.read(layout.ARCHIVE_TABLE), "order_id", "archived_at") == [
        (0, now),
        (1, now),
    ]
    assert rows(store.orders, "order_id") == [(2,), (3,)]


def test_schema_change_is_idempotent(rows_of, store):
    store["shop_orders"].replace(rows_of("shop_orders", "order_id customer_id", (1, 5)))
    change = SchemaChange(
        add={
            "customer_id": NewColumn("bigint", 0),
            "channel": NewColumn("string", "web"),
        },
        reset={"total_amount": NewColumn("int", 0)},
        drop=["order_date", "never_there"],
    )
    for _ in range(2):
        layout.evolve_schemas(store, {"orders": change})
        assert [row.asDict() for row in store.orders.collect()] == [
            {"order_id": 1, "customer_id": 5, "total_amount": 0, "channel": "web"}
        ]
