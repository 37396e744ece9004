"""Set-based, in-order replay of item changes and quantity requests against the same orders.

An entry has a ``source``, an ``entry_id`` within that source, an ``order_item_id``, a timestamp and
a replay position (``turn``). A ``line`` is an item's state; ``present`` is false if the item does
not exist.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    create_map,
    explode,
    expr,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from cartlake.functions.money import line_amount, coalesce_zero
from cartlake.operators import totals
from cartlake.operators.changes import (
    SEQ_COLUMN,
    filter_entity_changes,
    filter_log_by_action,
)
from cartlake.operators.merge import DELETED
from cartlake.operators.skew import BlockedWindow, salted_join
from cartlake.schemas import ORDER_ITEM, SHOP_TABLES, TOTAL_TYPE

CHANGE, REQUEST = "change", "request"
ENTRY_KEY = ["entry_id", "source"]
# On equal timestamps, changes are replayed before requests because their source sorts first.
_REPLAY_ORDER = ("turn", "update_timestamp", "source", "entry_id")
_MAX_REPLAY_POSITION = 2**62


def extract_change_entries(changes: DataFrame) -> DataFrame:
    """Return the deduplicated item changes, each with its resulting ``line`` state."""
    new_values = (col(f"new_{name}") for name in ORDER_ITEM.logged)
    return (
        filter_entity_changes(changes, ORDER_ITEM)
        .select(
            lit(CHANGE).alias("source"),
            col("seq").alias("entry_id"),
            "order_item_id",
            col("changed_at").alias("update_timestamp"),
            when(col("op") == "D", _absent_line_struct())
            .otherwise(_line_struct(*new_values))
            .alias("line"),
        )
        .distinct()
    )


def extract_request_entries(log: DataFrame) -> DataFrame:
    """Return the deduplicated requests to set an item's ``quantity``."""
    return (
        filter_log_by_action(log, "set_quantity")
        .select(
            lit(REQUEST).alias("source"),
            col("event_id").alias("entry_id"),
            "order_item_id",
            col("event_time").alias("update_timestamp"),
            "quantity",
        )
        .distinct()
    )


def replay_position_by_time() -> Column:
    """Return a replay position that orders entries by timestamp, nulls last."""
    epoch_seconds = expr(
        "BIGINT(update_timestamp - TIMESTAMP_NTZ '1970-01-01 00:00:00')"
    )
    return coalesce(epoch_seconds, lit(_MAX_REPLAY_POSITION))


def replay_entries(
    entries: DataFrame, items: DataFrame, orders: DataFrame
) -> DataFrame:
    """Add each entry's ``stored`` line, resulting ``line`` and, for requests, rejection ``reason``.

    Requests only modify quantities, so whether a request matches an item and an order depends
    only on the item's most recent change.
    """
    stored_lines = items.select(
        "order_item_id", _line_struct(*map(col, ORDER_ITEM.logged)).alias("stored")
    )
    current_line = col("stored")
    if "line" in entries.columns:
        window = BlockedWindow(entries, *_REPLAY_ORDER)
        entries = window.previous(entries, "order_item_id", col("line"), "changed")
        current_line = coalesce("line", "changed", "stored")
    is_request = col("source") == REQUEST
    new_line = when(
        is_request, current_line.withField("quantity", col("quantity"))
    ).otherwise(current_line)
    known_orders = orders.select(col("order_id").alias("known_order"))
    reason = (
        when(isnull("quantity"), "missing_quantity")
        .when(~col("line.present"), "unknown_item")
        .when(isnull("known_order"), "unknown_order")
    )
    return (
        entries.join(stored_lines, "order_item_id", "left")
        .withColumn("stored", coalesce("stored", _absent_line_struct()))
        .withColumn("line", new_line)
        .join(known_orders, col("line.order_id") == col("known_order"), "left")
        .withColumn("reason", when(is_request, reason))
        .drop("changed", "known_order")
    )


def compute_order_movements(replayed_entries: DataFrame) -> DataFrame:
    """Return one row per accepted entry and order that contains its item just before or after it.

    ``taken_out`` and ``put_in`` are the item's amounts in that order before and after the entry,
    or null when the item is not in that order.
    """
    accepted = replayed_entries.filter("reason IS NULL")
    accepted = BlockedWindow(accepted, *_REPLAY_ORDER).previous(
        accepted, "order_item_id", col("line"), "old"
    )

    def amount_in_order(line_column: str) -> Column:
        amount = coalesce_zero(line_amount(f"{line_column}.")).cast(TOTAL_TYPE)
        return when(col(f"{line_column}.order_id") == col("order_id"), amount)

    affected_order_ids = array_distinct(
        array_compact(array("old.order_id", "line.order_id"))
    )
    return (
        accepted.withColumn("old", coalesce("old", "stored"))
        .withColumn("order_id", explode(affected_order_ids))
        .withColumns(
            {"taken_out": amount_in_order("old"), "put_in": amount_in_order("line")}
        )
        .withColumn(
            "balance_change", coalesce_zero("put_in") - coalesce_zero("taken_out")
        )
        .select(
            *_REPLAY_ORDER,
            "order_id",
            "order_item_id",
            "taken_out",
            "put_in",
            "balance_change",
        )
    )


def with_running_totals(movements: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the movements of existing orders, with the order total before and after each.

    Running totals start from ``total_amount`` and are computed in blocks to handle skew, since one
    order may receive most of the entries.
    """
    delta = col("balance_change")
    opening_totals = orders.select("order_id", "customer_id", "total_amount")
    running_sums = BlockedWindow(movements, *_REPLAY_ORDER).running_sum(
        movements, "order_id", delta, "so_far"
    )
    matched_entries = salted_join(
        movements.select(*ENTRY_KEY, "order_id"), opening_totals, "order_id", "entry_id"
    )
    new_total = col("total_amount") + col("so_far")
    return (
        running_sums.join(matched_entries, [*ENTRY_KEY, "order_id"])
        .withColumns({"previous_total": new_total - delta, "new_total": new_total})
        .drop("total_amount", "so_far")
    )


def get_final_item_states(replayed_entries: DataFrame) -> DataFrame:
    """Return each affected item's final state and highest change sequence number, for upserting."""
    max_change_seq = F.max(when(col("source") == CHANGE, col("entry_id")))
    return (
        replayed_entries.filter("reason IS NULL")
        .groupBy("order_item_id")
        .agg(
            max_by("line", struct(*_REPLAY_ORDER)).alias("line"),
            max_change_seq.alias(SEQ_COLUMN),
        )
        .select(
            "order_item_id", "line.*", SEQ_COLUMN, (~col("line.present")).alias(DELETED)
        )
        .drop("present")
    )


def postings(movements: DataFrame) -> DataFrame:
    """Convert movements to ledger postings. Changes get the same keys as when posted from the log."""
    is_change = col("source") == CHANGE
    amounts_by_kind = create_map(
        *(lit(totals.TAKEN_OUT), when(is_change, -col("taken_out"))),
        *(lit(totals.PUT_IN), when(is_change, col("put_in"))),
        *(lit(REQUEST), when(~is_change, col("balance_change"))),
    )
    exploded = movements.select(
        "order_id", "entry_id", explode(amounts_by_kind).alias("kind", "amount")
    )
    return exploded.dropna(subset="amount").withColumn(
        "quantity_rule_amount", col("amount")
    )


def _line_struct(*values: Column, present: bool = True) -> Column:
    fields = (
        value.alias(name) for name, value in zip(ORDER_ITEM.logged, values, strict=True)
    )
    return struct(lit(present).alias("present"), *fields)


def _absent_line_struct() -> Column:
    column_types = SHOP_TABLES[ORDER_ITEM.table]
    return _line_struct(
        *(lit(None).cast(column_types[name]) for name in ORDER_ITEM.logged),
        present=False,
    )
