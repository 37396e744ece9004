"""Order totals, audit trails, edits and replicas driven by the change and application logs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cartlake.operators import reconcile
from cartlake.operators.changes import extract_description_edits
from cartlake.plans import maintenance
from cartlake.queries.sql_parts import amount_sql, apply_item_changes_sql
from cartlake.schemas import ORDER_ITEM
from cartlake.sources.shop import Inputs
from cartlake.sources.store import Store
from cartlake.streaming.derived import follow_order_totals
from cartlake.streaming.replica import replicate

REPLICA_STOPPED_AT = datetime(2026, 3, 8)


def _create_order_store(inputs: Inputs) -> Store:
    return Store.scratch(inputs.spark).adopt(inputs, "shop_orders", "shop_order_items")


def backfill_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the orders with totals recomputed from their items."""
    store = _create_order_store(Inputs(spark, data_dir))
    maintenance.backfill_order_totals(store)
    return store.orders


BACKFILL_ORDER_TOTALS_SQL = f"""
SELECT order_id, customer_id, order_date, coalesce(sum({amount_sql()}), 0) AS total_amount
FROM shop_orders LEFT JOIN shop_order_items USING (order_id)
GROUP BY order_id, customer_id, order_date
"""


def maintain_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply item changes to the order totals using both the exact and quantity-only rules."""
    inputs = Inputs(spark, data_dir)
    return maintenance.maintain_order_totals(
        inputs.read("row_changes"), _create_order_store(inputs)
    )


MAINTAIN_ORDER_TOTALS_SQL = f"""
WITH changes AS (
    SELECT DISTINCT seq, op, old_order_id, new_order_id,
           {amount_sql("old_quantity", "old_price")} AS old_line,
           {amount_sql("new_quantity", "new_price")} AS new_line,
           {amount_sql("new_quantity::BIGINT - old_quantity", "new_price")} AS by_quantity
    FROM row_changes WHERE entity = 'order_item'),
terms(order_id, exact, simple) AS (
    SELECT old_order_id, -old_line, -old_line FROM changes WHERE op = 'D'
    UNION ALL SELECT new_order_id, new_line, new_line FROM changes WHERE op = 'I'
    UNION ALL SELECT old_order_id, -old_line, NULL FROM changes WHERE op = 'U'
    UNION ALL SELECT new_order_id, new_line, by_quantity FROM changes WHERE op = 'U')
SELECT order_id, o.total_amount AS previous_total,
       o.total_amount + coalesce(sum(exact), 0) AS total_amount,
       o.total_amount + coalesce(sum(simple), 0) AS quantity_rule_total
FROM ({BACKFILL_ORDER_TOTALS_SQL}) o LEFT JOIN terms USING (order_id)
GROUP BY order_id, o.total_amount
"""


def stream_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process item changes as a stream and return each order's final total."""
    inputs = Inputs(spark, data_dir)
    store = _create_order_store(inputs)
    follow_order_totals(inputs.stream("row_changes"), store).awaitTermination()
    return store.orders.select("order_id", "total_amount")


STREAM_ORDER_TOTALS_SQL = (
    f"SELECT order_id, total_amount FROM ({MAINTAIN_ORDER_TOTALS_SQL})"
)


def update_item_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply quantity update requests and return the balance sheet of order total changes."""
    inputs = Inputs(spark, data_dir)
    return maintenance.update_item_quantities(
        inputs.read("app_log"), _create_order_store(inputs)
    )


UPDATE_ITEM_QUANTITIES_SQL = f"""
WITH steps AS (
    SELECT event_id, event_time, order_item_id, order_id, price, r.quantity::BIGINT AS wanted,
           lag(r.quantity, 1, i.quantity) OVER (PARTITION BY order_item_id ORDER BY event_id) AS had
    FROM (SELECT DISTINCT * FROM app_log WHERE action = 'set_quantity' AND quantity IS NOT NULL) r
    JOIN shop_order_items i USING (order_item_id)),
balances AS (
    SELECT *, {amount_sql("wanted - had")} AS balance_change, total_amount
           + sum(balance_change) OVER (PARTITION BY order_id ORDER BY event_id) AS new_total
    FROM steps JOIN ({BACKFILL_ORDER_TOTALS_SQL}) USING (order_id))
SELECT event_id AS log_id, order_item_id, order_id, customer_id,
       new_total - balance_change AS previous_total, new_total, balance_change,
       event_time AS update_timestamp
FROM balances
ORDER BY update_timestamp DESC NULLS LAST, log_id DESC
"""


def apply_order_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay item changes and quantity requests together and return each order total change."""
    inputs = Inputs(spark, data_dir)
    logs = inputs.read("row_changes"), inputs.read("app_log")
    return maintenance.apply_order_activity(*logs, _create_order_store(inputs))


APPLY_ORDER_ACTIVITY_SQL = f"""
WITH entries AS (
    SELECT *, row_number() OVER (ORDER BY "time" NULLS LAST, source, entry_id) AS turn FROM (
        SELECT 'change' AS source, seq AS entry_id, changed_at AS "time", order_item_id,
               if(op = 'D', NULL, new_order_id) AS order_id, new_quantity AS quantity,
               new_price AS price
        FROM row_changes
        WHERE entity = 'order_item' AND order_item_id IS NOT NULL AND op IN ('I', 'U', 'D')
        UNION
        SELECT 'request', event_id, event_time, order_item_id, NULL, quantity, NULL
        FROM app_log WHERE action = 'set_quantity' AND quantity IS NOT NULL)),
settings AS (
    SELECT * EXCLUDE ("time") FROM entries WHERE source = 'change'
    UNION ALL BY NAME SELECT * EXCLUDE (product_id), 0 AS turn FROM shop_order_items),
states AS (
    SELECT *, coalesce({amount_sql()}, 0) AS worth FROM (
        FROM settings
        UNION ALL BY NAME
        SELECT r.source, r.entry_id, r.turn, r.order_item_id, s.order_id, r.quantity, s.price
        FROM (FROM entries WHERE source = 'request') r
        ASOF JOIN settings s ON r.order_item_id = s.order_item_id AND r.turn > s.turn
        WHERE s.order_id IN (SELECT order_id FROM shop_orders))),
moves AS (
    SELECT source, entry_id, turn, order_item_id, order_id, sum(worth) AS balance_change FROM (
        SELECT source, entry_id, turn, order_item_id, order_id, worth FROM states
        UNION ALL
        SELECT source, entry_id, turn, order_item_id, lag(order_id) OVER item, -lag(worth) OVER item
        FROM states WINDOW item AS (PARTITION BY order_item_id ORDER BY turn))
    GROUP BY ALL),
running AS (
    SELECT *, sum(balance_change) OVER (PARTITION BY order_id ORDER BY turn) AS new_total
    FROM moves)
SELECT source, entry_id, order_id, order_item_id, customer_id,
       new_total - balance_change AS previous_total, new_total, balance_change
FROM running JOIN shop_orders USING (order_id) WHERE turn > 0
"""


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the price audit trail, excluding the history of deleted products."""
    changes = Inputs(spark, data_dir).read("row_changes")
    return maintenance.record_price_history(changes, Store.scratch(spark))


PRICE_HISTORY_SQL = """
SELECT DISTINCT seq AS log_id, product_id, old_price, new_price, changed_at AS change_timestamp
FROM row_changes c
WHERE entity = 'product' AND op = 'U' AND product_id IS NOT NULL AND old_price <> new_price
  AND NOT EXISTS (
      SELECT 1 FROM row_changes d
      WHERE d.entity = 'product' AND d.op = 'D' AND d.product_id = c.product_id AND d.seq > c.seq)
"""


def patch_product_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply description edits to the products and flag the edited rows."""
    inputs = Inputs(spark, data_dir)
    store = Store.scratch(spark).adopt(inputs, "shop_products")
    app_log = inputs.read("app_log")
    maintenance.patch_descriptions(app_log, store)
    patched_ids = (
        extract_description_edits(app_log)
        .select("product_id", lit(True).alias("patched"))
        .distinct()
    )
    products = store.products.select(
        "product_id", "product_name", "product_description"
    )
    return products.join(patched_ids, "product_id", "left").fillna({"patched": False})


PATCH_PRODUCT_DESCRIPTIONS_SQL = """
SELECT product_id, product_name,
       if(event_id IS NULL, product_description, payload) AS product_description,
       event_id IS NOT NULL AS patched
FROM shop_products LEFT JOIN (
    SELECT * FROM app_log WHERE action = 'set_description'
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY event_id DESC) = 1
) USING (product_id)
"""


def replicate_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate four tables from the snapshot and the change stream; return the order items."""
    inputs = Inputs(spark, data_dir)
    replica = Store.scratch(spark)
    replicate(inputs.stream("row_changes"), inputs, replica).awaitTermination()
    return replica.items


REPLICATE_TABLES_SQL = apply_item_changes_sql()


def reconcile_replica(
    spark: SparkSession, data_dir: str, stopped_at: datetime = REPLICA_STOPPED_AT
) -> DataFrame:
    """Return the order items that differ between the primary and a stale replica."""
    inputs = Inputs(spark, data_dir)
    differences = reconcile.diff_stale_replica(
        inputs.items, inputs.read("row_changes"), ORDER_ITEM, stopped_at
    )
    return differences.select("order_item_id", "difference", "changed_columns")


RECONCILE_REPLICA_SQL = f"""
SELECT order_item_id,
       CASE WHEN r.order_item_id IS NULL THEN 'missing'
            WHEN p.order_item_id IS NULL THEN 'extra' ELSE 'changed' END AS difference,
       if(difference = 'changed', concat_ws(',',
           if(p.order_id IS DISTINCT FROM r.order_id, 'order_id', NULL),
           if(p.product_id IS DISTINCT FROM r.product_id, 'product_id', NULL),
           if(p.quantity IS DISTINCT FROM r.quantity, 'quantity', NULL),
           if(p.price IS DISTINCT FROM r.price, 'price', NULL)), NULL) AS changed_columns
FROM ({apply_item_changes_sql()}) p
FULL JOIN ({apply_item_changes_sql(f"changed_at < '{REPLICA_STOPPED_AT}'")}) r USING (order_item_id)
WHERE changed_columns IS DISTINCT FROM ''
"""
