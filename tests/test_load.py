"""Tests for CSV ingestion, load retries, the full rebuild and table extracts."""

import gzip
from collections import defaultdict
from datetime import date

import pytest

from cartlake.operators import feeds
from cartlake.plans import load
from cartlake.plans.rebuild import StageFailed, rebuild
from cartlake.queries import RUN_TIME
from cartlake.queries import load as queries
from cartlake.schemas import SHOP_TABLES
from cartlake.sources.csv_feeds import read_feed_lines
from cartlake.sources.external import DatabaseSource, FileSource, read_with_schema
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    rows,
)


@pytest.fixture(scope="module")
def feed_folder(shop, tmp_path_factory):
    """Recreate the source CSV files from the shop's feed lines and return their folder."""
    folder = tmp_path_factory.mktemp("feeds")
    lines_by_file = defaultdict(list)
    for line in shop.read("feed_lines").orderBy("line_no").collect():
        lines_by_file[line.file_name].append(f"{line.line_text}\n")
    for file_name, lines in lines_by_file.items():
        (folder / file_name).write_bytes("".join(lines).encode())
    return folder


def test_line_numbers_are_preserved_across_file_splits(spark, shop, feed_folder):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "20kb")
    lines_df = read_feed_lines(
        session, feed_folder, [feed.name for feed in feeds.FEEDS]
    )
    assert_same_rows(lines_df.drop("line_id"), shop.read("feed_lines").drop("line_id"))
    line_ids = [
        line.line_id for line in lines_df.orderBy("file_name", "line_no").collect()
    ]
    assert line_ids == list(range(1, len(line_ids) + 1))


def test_load_reconciles_line_counts_after_failure_and_rerun(
    shop, feed_folder, store, stopped_before
):
    with stopped_before("shop_orders"):
        load.load_feeds(feed_folder, store)
    load.load_feeds(feed_folder, store)
    assert_matches_sql(load.summarize_load(store), queries.LOAD_FEEDS_SQL, shop)
    assert_matches_sql(store.suppliers, queries.LOAD_SUPPLIERS_SQL, shop)

    load.load_feeds(feed_folder, store, [feeds.ORDERS])
    assert_matches_sql(load.summarize_load(store), queries.LOAD_FEEDS_SQL, shop)


def test_deduplication_keeps_first_valid_line_across_files_and_layouts(tmp_path, store):
    # Synthetic suppliers, with deliberately malformed lines.
    folder = tmp_path / "feeds"
    folder.mkdir()
    (folder / "suppliers-1.csv").write_bytes(
        b"id,name,contact_name,email\r\n"
        b'007," A, ""B"" \\",Kim,a@b.example\r\n\r\nx,Bad,,\r\n8,Short'
    )
    second_csv = b"id,name,email\n7,Again,c@d.example\n9,Three,e@f.example,surplus\n"
    (folder / "suppliers-2.csv.gz").write_bytes(gzip.compress(second_csv))
    (folder / "notes.txt").write_text("not a feed\n")

    load.load_feeds(folder, store, [feeds.SUPPLIERS])
    assert rows(store.suppliers) == [
        (7, 'A, "B" \\', "a@b.example"),
        (8, "Short", "unknown@example.invalid"),
        (9, "Three", "e@f.example"),
    ]
    assert rows(
        store.read(load.REJECTS_TABLE), "file_name", "line_no", "reason", "kept_line_id"
    ) == [
        ("suppliers-1.csv", 3, "bad_key", None),
        ("suppliers-1.csv", 4, "bad_key", None),
        ("suppliers-2.csv.gz", 2, "duplicate_key", 2),
    ]


@pytest.mark.parametrize(
    "feed", [feeds.SUPPLIERS, feeds.ORDERS], ids=lambda feed: feed.name
)
def test_each_line_is_parsed_once(odd_shop, feed):
    lines_df = odd_shop.read("feed_lines")
    assert (
        get_physical_plan(feeds.convert(lines_df, feed)).count("regexp_extract_all")
        == 1
    )
    assert "regexp_extract_all" not in get_physical_plan(
        feeds.normalize(lines_df, feed)
    )


def test_rebuild_with_missing_feeds_writes_no_tables(tmp_path, store):
    (tmp_path / "categories.csv").write_text("category_id,category_name\n1,Kitchen\n")
    with pytest.raises(StageFailed, match="'load'") as exc_info:
        rebuild(tmp_path, store, RUN_TIME)
    assert "no file for: suppliers, customers" in str(exc_info.value.__cause__)
    assert store.names() == []


def test_append_delivery_is_idempotent(odd_shop, store, stopped_before):
    store.adopt(odd_shop, "shop_orders")
    lines_df = odd_shop.read("feed_lines")
    with stopped_before("shop_orders"):
        load.append_delivery(lines_df, store)
    for _ in range(2):
        load.append_delivery(lines_df, store)
    orders_sql = f"SELECT * EXCLUDE (is_new) FROM ({queries.APPEND_NEW_ORDERS_SQL})"
    rejects_sql = f"SELECT * FROM ({queries.FEED_REJECTS_SQL}) WHERE feed = 'orders'"
    assert_matches_sql(store.orders, orders_sql, odd_shop)
    assert_matches_sql(store.read(load.REJECTS_TABLE), rejects_sql, odd_shop)


def test_extract_raises_on_missing_column(shop, store):
    source = FileSource(shop.path("shop_orders"))
    with pytest.raises(ValueError, match="lacks the columns status"):
        load.extract_table(
            source, {"order_id": "bigint", "status": "string"}, store["extract"]
        )


def test_extract_casts_csv_columns_to_schema(tmp_path, store):
    (tmp_path / "orders.csv").write_text("order_date,order_id\n2025-01-02,1\n,2\n")
    source = FileSource(tmp_path / "orders.csv", "csv", {"header": "true"})
    extract_df = load.extract_table(
        source, {"order_id": "bigint", "order_date": "date"}, store["extract"]
    )
    assert rows(extract_df) == [(1, date(2025, 1, 2)), (2, None)]


def test_partitioned_jdbc_read_returns_all_rows(spark, shop, store, tmp_path):
    # Use Spark's bundled Derby as an embedded in-memory database, so no server or port is needed.
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    url = "jdbc:derby:memory:orders;create=true"
    shop.orders.toDF(*map(str.upper, shop.orders.columns)).write.jdbc(url, "orders")

    source = DatabaseSource(url, "orders", split_column="order_date", partitions=4)
    schema = SHOP_TABLES["shop_orders"]
    plan = get_physical_plan(
        read_with_schema(spark, source, schema).filter("customer_id = 7")
    )
    assert "numPartitions=4" in plan and "EqualTo(CUSTOMER_ID,7)" in plan
    assert_same_rows(load.extract_table(source, schema, store["extract"]), shop.orders)
