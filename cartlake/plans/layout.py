"""Storage layout of the operational tables: partitioning, schema evolution and order archival."""

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from cartlake.concurrency import map_concurrently, run_concurrently
from cartlake.functions.dates import start_of_day, timestamp_literal
from cartlake.operators import partitions
from cartlake.operators.partitions import PARTITION_COLUMN, PARTITIONINGS, Partitioning
from cartlake.operators.ratings import with_recomputed_ratings
from cartlake.operators.tables import (
    NewColumn,
    SchemaChange,
    profile_columns,
    literal_rows,
    union_by_name,
)
from cartlake.operators.totals import with_recomputed_totals
from cartlake.schemas import MEAN_RATING_TYPE, MONEY_TYPE, VECTOR_TYPE
from cartlake.sources.shop import Shop
from cartlake.sources.store import Store
from cartlake.sources.table import Table

ARCHIVE_TABLE = "orders_archive"

# Schema changes that prepare newly loaded tables for derived totals, ratings and search.
DERIVED_COLUMNS = {
    "orders": SchemaChange(reset={"total_amount": NewColumn(MONEY_TYPE, 0)}),
    "products": SchemaChange(
        reset={"current_rating": NewColumn(MEAN_RATING_TYPE)},
        add={
            "product_description": NewColumn("string"),
            "product_vector": NewColumn(VECTOR_TYPE),
        },
    ),
}


def write_partitioned(
    df: DataFrame, partitioning: Partitioning, table: Table
) -> DataFrame:
    """Overwrite a table with partitioned data and return the rows that match no partition.

    Rows are not repartitioned before the write: partitions are few and may be heavily skewed,
    so each task simply writes one file per partition.
    """
    has_partition = expr(partitioning.rule()).isNotNull()
    table.replace(df.filter(has_partition), PARTITION_COLUMN, partitioning.rule())
    return df.filter(~has_partition).drop(PARTITION_COLUMN)


def partition_orders(orders: DataFrame, store: Store, run_time: datetime) -> Table:
    """Write orders partitioned by year, filling missing order dates with the run date."""
    filled_orders = partitions.fill_missing_order_dates(orders, run_time)
    write_partitioned(filled_orders, partitions.ORDERS_BY_YEAR, store["shop_orders"])
    return store["shop_orders"]


def partition_customers(customers: DataFrame, store: Store) -> Table:
    """Write customers partitioned by zip code range."""
    write_partitioned(customers, partitions.CUSTOMERS_BY_ZIP, store["shop_customers"])
    return store["shop_customers"]


def partition_reviews(reviews: DataFrame, store: Store) -> Table:
    """Write reviews partitioned by rating group, quarantining those that match no group."""
    filled_reviews = partitions.fill_missing_ratings(reviews)
    rejects = write_partitioned(
        filled_reviews, partitions.REVIEWS_BY_RATING, store["shop_reviews"]
    )
    quarantine = store["shop_reviews_refused"]
    if quarantine.exists():
        # Keep earlier rejects: the input may be the stored table, which no longer contains them.
        rejects = union_by_name(
            [rejects, quarantine.read().join(reviews, "review_id", "left_anti")]
        )
    quarantine.replace(rejects)
    return store["shop_reviews"]


def read_partition(table: Table, name: str, limit: int | None = None) -> DataFrame:
    """Read one partition by name, optionally capped at ``limit`` rows."""
    df = table.read_partition(name)
    return df if limit is None else df.limit(limit)


def derive_and_partition(shop: Shop, store: Store, run_time: datetime) -> None:
    """Recompute order totals and product ratings, and write the partitioned tables.

    ``shop`` and ``store`` may be the same object.
    """
    orders = with_recomputed_totals(shop.orders, shop.items)
    customers, reviews = shop.customers, shop.reviews
    products = with_recomputed_ratings(shop.products, reviews)
    run_concurrently(
        store.spark,
        lambda: partition_orders(orders, store, run_time),
        lambda: partition_customers(customers, store),
        lambda: partition_reviews(reviews, store),
        lambda: store["shop_products"].replace(products),
    )


def partition_report(store: Store) -> DataFrame:
    """Report the bound and size of each partition of the partitioned tables, with order amounts."""
    return union_by_name(
        partitions.partition_stats(
            store.read(name),
            partitioning,
            "total_amount" if name == "shop_orders" else None,
        ).select(lit(name.removeprefix("shop_")).alias("table_name"), "*")
        for name, partitioning in PARTITIONINGS.items()
    )


def evolve_schemas(
    store: Store, changes: Mapping[str, SchemaChange] = DERIVED_COLUMNS
) -> DataFrame:
    """Apply schema changes to the ``shop_<name>`` tables and profile every column."""

    def evolve_table(name: str) -> DataFrame:
        table = store[f"shop_{name}"]
        change = changes[name]
        before_df = table.read()
        after_df = table.rewrite(change.apply).read()
        column_changes = literal_rows(
            store.spark,
            [
                (name, column, change.effect_on(column, before_df.columns))
                for column in after_df.columns
            ],
            {"table_name": "string", "column_name": "string", "change": "string"},
        )
        profile = profile_columns(after_df)
        return column_changes.join(profile, "column_name").select(
            *column_changes.columns, *profile.columns[1:]
        )

    return union_by_name(map_concurrently(store.spark, evolve_table, changes))


def archive_orders(store: Store, run_time: datetime, retention_days: int = 365) -> None:
    """Move orders older than ``retention_days`` to the archive, leaving their items in place.

    Age is measured from the start of the order's day. The archive is written first, so a failure
    between the two writes leaves expired orders in both tables, and the next run completes the
    move without duplicating them.
    """
    is_expired = (
        start_of_day("order_date")
        < timestamp_literal(run_time - timedelta(days=retention_days))
    ).eqNullSafe(True)
    expired_orders = store.orders.filter(is_expired).drop(PARTITION_COLUMN)
    store[ARCHIVE_TABLE].append_new(
        expired_orders.withColumn("archived_at", timestamp_literal(run_time)),
        "order_id",
    )
    store["shop_orders"].rewrite(lambda orders: orders.filter(~is_expired))
