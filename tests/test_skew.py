"""Test that skew helpers match plain windows and joins, and that AQE splits skewed joins."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lit, when

from cartlake.operators import reports
from cartlake.operators.skew import BlockedWindow, salted_join, with_min_duplicate_id
from cartlake.operators.tables import lookup
from cartlake.plans.sql import register_rating_functions
from tests.comparison import assert_same_rows, get_physical_plan


@pytest.fixture(scope="module")
def events(spark):
    """Return events with one hot key on half the rows, some null keys and highly uneven ids."""
    return spark.range(0, 3000, 1, 5).selectExpr(
        "if(id < 2990, id - 1000, id * 3000000000000000) AS id",
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 25 <> 1 THEN id % 1400 END AS key",
        "id % 17 - 8 AS value",
    )


def test_salted_join_matches_plain_join(events):
    sums_df = events.filter("value > 0").groupBy("key").agg(F.sum("value").alias("sum"))
    for how in ("inner", "left"):
        salted_df = salted_join(events, sums_df, "key", "id", how)
        assert_same_rows(salted_df, events.join(sums_df, "key", how))


def test_min_duplicate_id_matches_plain_window(events):
    window = Window.partitionBy("key")
    expected_id = when(count("key").over(window) > 1, F.min("id").over(window))
    actual_df = with_min_duplicate_id(events, ["key"], "id", "first")
    assert_same_rows(
        actual_df.select("id", "first"), events.select("id", expected_id.alias("first"))
    )


def test_running_sum_and_lag_match_plain_window(events):
    non_null_df = events.dropna()
    value = col("value")
    window = Window.partitionBy("key").orderBy("id")
    blocked_window = BlockedWindow(non_null_df, "id")
    assert_same_rows(
        blocked_window.running_sum(non_null_df, "key", value, "result"),
        non_null_df.withColumn("result", F.sum(value).over(window)),
    )
    assert_same_rows(
        blocked_window.previous(non_null_df, "key", value, "result"),
        non_null_df.withColumn("result", lag(value).over(window)),
    )


def test_ranks_with_ties(events):
    non_null_df = events.dropna()
    expected_rank = count("*").over(Window.partitionBy("key").orderBy("value", "id"))
    ranked_df = BlockedWindow(non_null_df, "value", "id").running_sum(
        non_null_df, "key", lit(1), "rank"
    )
    assert_same_rows(ranked_df, non_null_df.withColumn("rank", expected_rank))


@pytest.fixture(scope="module")
def skewed(spark):
    """Return rows where a third share one customer and product, with low AQE skew thresholds."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10kb")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10kb"
    )
    return session.range(0, 60_000, 1, 8).selectExpr(
        "xxhash64(id) AS order_id",
        "if(id % 3 = 0, 0, id) AS customer_id",
        "customer_id AS product_id",
        "int(id % 6) AS rating",
        "DATE '2025-01-01' AS order_date",
        "0 AS total_amount",
    )


def assert_skew_join_applied(df):
    df.collect()
    assert "skew=true" in get_physical_plan(df)


def test_customer_order_history_uses_skew_join(skewed):
    customers_df = skewed.sparkSession.range(60_000).selectExpr(
        "id AS customer_id", "'A' first_name"
    )
    assert_skew_join_applied(reports.customer_order_history(customers_df, skewed))


def test_lookup_uses_skew_join_before_aggregation_on_join_key(skewed):
    matched_df = lookup(skewed, "product_id", skewed.filter("rating = 0"))
    assert_skew_join_applied(matched_df.groupBy("product_id").agg(F.max("order_id")))


def test_sql_rating_function_uses_skew_join(skewed):
    register_rating_functions(skewed)
    assert_skew_join_applied(
        skewed.selectExpr("order_id", "product_avg_rating(product_id)")
    )
