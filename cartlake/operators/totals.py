"""Recompute order totals and build the ledger postings that track order item changes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, desc, inline, lit, struct, when

from cartlake.functions.money import line_amount, coalesce_zero, total
from cartlake.schemas import ORDER_ITEM, TOTAL_TYPE

OPENING = "opening"
TAKEN_OUT = "taken_out"
PUT_IN = "put_in"
POSTING_KEY = ["order_id", "entry_id", "kind"]


def sum_items_by_order(items: DataFrame) -> DataFrame:
    """Aggregate items into the total ``amount`` and number of ``lines`` per order.

    Reports use this instead of the raw items to avoid join fan-out.
    """
    return items.groupBy("order_id").agg(
        total(line_amount()).alias("amount"), count("*").alias("lines")
    )


def with_recomputed_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Set each order's ``total_amount`` to the sum of its items, or zero if it has none."""
    return (
        orders.join(sum_items_by_order(items), "order_id", "left")
        .withColumn("total_amount", coalesce_zero("amount"))
        .drop("amount", "lines")
    )


def build_opening_postings(items: DataFrame) -> DataFrame:
    """Build an opening balance posting for each order that has items."""
    amount = coalesce_zero("amount")
    return sum_items_by_order(items).select(
        "order_id",
        lit(0).cast("bigint").alias("entry_id"),
        lit(OPENING).alias("kind"),
        amount.alias("amount"),
        amount.alias("quantity_rule_amount"),
    )


def build_change_postings(changes: DataFrame) -> DataFrame:
    """Convert item change events into order postings. Duplicate events yield duplicate postings.

    ``amount`` reverses the old line and posts the new one, so it also captures price changes
    and moves between orders. ``quantity_rule_amount`` follows the simpler rule used by some order
    systems, where an update adds only the quantity delta at the new price.
    """

    def build_posting(
        prefix: str, kind: str, amount: Column, quantity_rule_amount: Column
    ) -> Column:
        return struct(
            col(f"{prefix}_order_id").alias("order_id"),
            col("seq").alias("entry_id"),
            lit(kind).alias("kind"),
            coalesce_zero(amount).cast(TOTAL_TYPE).alias("amount"),
            coalesce_zero(quantity_rule_amount)
            .cast(TOTAL_TYPE)
            .alias("quantity_rule_amount"),
        )

    op = col("op")
    old_amount = line_amount("old_")
    new_amount = line_amount("new_")
    delta_amount = (col("new_quantity").cast("bigint") - col("old_quantity")) * col(
        "new_price"
    )
    reversal = build_posting(
        "old", TAKEN_OUT, -old_amount, when(op == "D", -old_amount)
    )
    addition = build_posting(
        "new", PUT_IN, new_amount, when(op == "I", new_amount).otherwise(delta_amount)
    )
    postings = array(
        when(op.isin("U", "D"), reversal), when(op.isin("I", "U"), addition)
    )
    item_changes = changes.filter(col("entity") == ORDER_ITEM.name)
    return item_changes.select(inline(postings)).dropna(subset="order_id")


def compute_order_balances(postings: DataFrame) -> DataFrame:
    """Return each order's opening total and the sum of its postings under both rules."""
    opening_amount = when(col("kind") == OPENING, col("amount"))
    return postings.groupBy("order_id").agg(
        coalesce_zero(total(opening_amount)).alias("previous_total"),
        total("amount").alias("total_amount"),
        total("quantity_rule_amount").alias("quantity_rule_total"),
    )


def with_ledger_totals(orders: DataFrame, postings: DataFrame) -> DataFrame:
    """Set each order's ``total_amount`` to the sum of its postings, or zero if it has none."""
    ledger_totals = postings.groupBy("order_id").agg(total("amount").alias("amount"))
    joined = orders.join(ledger_totals, "order_id", "left")
    return joined.withColumn("total_amount", coalesce_zero("amount")).drop("amount")


def balance_sheet(update_log: DataFrame) -> DataFrame:
    """Return the log of order total changes, sorted newest first."""
    return update_log.orderBy(desc("update_timestamp"), desc("log_id"))
