"""Transformations over the change data capture (CDC) log and the application log.

Both may contain late or duplicate rows. Ordering depends only on ``seq`` or ``event_id``, never on
arrival order.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by

from cartlake.operators.merge import DELETED, latest_per_key, live_rows, upsert_rows
from cartlake.operators.skew import salted_join
from cartlake.operators.tables import union_by_name
from cartlake.schemas import PRODUCT, Entity

SEQ_COLUMN = "_seq"


def filter_entity_changes(changes: DataFrame, entity: Entity) -> DataFrame:
    """Return an entity's inserts, updates and deletes that have a non-null key."""
    return changes.filter(
        (col("entity") == entity.name)
        & col("op").isin("I", "U", "D")
        & col(entity.key).isNotNull()
    )


def to_row_versions(changes: DataFrame, entity: Entity) -> DataFrame:
    """Convert each change to its after-image, to be upserted with ``SEQ_COLUMN`` as the version."""
    return filter_entity_changes(changes, entity).select(
        entity.key,
        *(col(f"new_{name}").alias(name) for name in entity.logged),
        col("seq").alias(SEQ_COLUMN),
        (col("op") == "D").alias(DELETED),
    )


def apply_changes(target: DataFrame, changes: DataFrame, entity: Entity) -> DataFrame:
    """Apply the latest change per key to ``target``, preserving columns that are not logged."""
    latest = latest_per_key(
        to_row_versions(changes, entity).drop(
            *set(entity.logged) - set(target.columns)
        ),
        entity.key,
        SEQ_COLUMN,
    )
    if set(target.columns) <= set(latest.columns):
        return union_by_name(
            [target.join(latest, entity.key, "left_anti"), live_rows(latest)]
        )
    return live_rows(upsert_rows(target, latest, entity.key))


def get_deleted_keys(changes: DataFrame, entity: Entity) -> DataFrame:
    """Return the keys whose latest change is a delete."""
    latest_ops = (
        filter_entity_changes(changes, entity)
        .groupBy(entity.key)
        .agg(max_by("op", "seq").alias("op"))
    )
    return latest_ops.filter("op = 'D'").select(entity.key)


def filter_log_by_action(log: DataFrame, *actions: str) -> DataFrame:
    """Return the application log entries with any of the given actions, including duplicates."""
    return log.filter(col("action").isin(*actions))


def extract_description_edits(log: DataFrame) -> DataFrame:
    """Extract product description edits. A null payload clears the description."""
    return (
        filter_log_by_action(log, "set_description")
        .filter(col("product_id").isNotNull())
        .select(
            "product_id",
            col("payload").alias("product_description"),
            col("event_id").alias("_description_event_id"),
        )
    )


def extract_price_changes(changes: DataFrame) -> DataFrame:
    """Return one history row per product update whose old and new prices are non-null and differ."""
    return (
        filter_entity_changes(changes, PRODUCT)
        .filter("op = 'U' AND old_price <> new_price")
        .select(
            col("seq").alias("log_id"),
            "product_id",
            "old_price",
            "new_price",
            col("changed_at").alias("change_timestamp"),
        )
        .distinct()
    )


def extract_product_deletions(changes: DataFrame) -> DataFrame:
    """Return each product delete with its sequence number."""
    deletes = filter_entity_changes(changes, PRODUCT).filter("op = 'D'")
    return deletes.select("product_id", col("seq").alias("deleted_seq"))


def flag_cascade_deletes(history: DataFrame, last_deletions: DataFrame) -> DataFrame:
    """Flag price history rows that precede their product's latest delete as ``cascaded``."""
    joined = salted_join(history, last_deletions, "product_id", "log_id", "left")
    is_cascaded = (col("log_id") < col("deleted_seq")).eqNullSafe(True)
    return joined.select(*history.columns, is_cascaded.alias("cascaded"))
