"""Click events stored as activity logs nested in customer documents.

A single customer, such as a crawler, can generate too many events for one row. Each log is
therefore stored as nested chunks of bounded size and reassembled only on demand.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    collect_set,
    flatten,
    inline,
    lit,
    shiftright,
    sort_array,
    struct,
    transform,
)

from cartlake.operators.changes import filter_log_by_action
from cartlake.operators.skew import BlockedWindow, skew_aware_semi_join

CLICK_ACTIONS = ("view_product", "add_to_cart", "view_category")
ACTIVITY_LOG_COLUMN = "recent_activity_log"
# Event ids within a chunk differ only in this many low-order bits, which bounds the chunk size.
CHUNK_BITS = 16

PROFILE_KEY = "customer_id_sql"
EVENT_FIELDS = {
    "event_id": "bigint",
    "timestamp": "timestamp_ntz",
    "action": "string",
    "product_id": "bigint",
    "category": "string",
}
ARRIVAL_ORDER = ("event_id",)
EVENT_TIME_ORDER = ("timestamp", "event_id")


def empty_log() -> Column:
    """Return an empty activity log with the event schema."""
    fields = ", ".join(
        f"{name}: {data_type}" for name, data_type in EVENT_FIELDS.items()
    )
    return array().cast(f"array<struct<{fields}>>")


def extract_click_events(log: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the click events of customers who have a profile, including duplicates."""
    clicks = (
        filter_log_by_action(log, *CLICK_ACTIONS)
        .withColumnsRenamed({"customer_id": PROFILE_KEY, "event_time": "timestamp"})
        .select(PROFILE_KEY, *EVENT_FIELDS)
    )
    return skew_aware_semi_join(clicks, profiles, PROFILE_KEY)


def build_log_chunks(events: DataFrame) -> DataFrame:
    """Deduplicate events and group them into log chunks per customer."""
    chunk_id = shiftright("event_id", CHUNK_BITS).alias("stretch")
    chunk_events = collect_set(struct(*EVENT_FIELDS)).alias(ACTIVITY_LOG_COLUMN)
    last_event_id = F.max("event_id").alias("last_event_id")
    return (
        events.groupBy(PROFILE_KEY, chunk_id)
        .agg(last_event_id, chunk_events)
        .drop("stretch")
    )


def explode_events(df: DataFrame) -> DataFrame:
    """Explode documents or chunks into one row per event."""
    return df.select(PROFILE_KEY, inline(ACTIVITY_LOG_COLUMN))


def with_full_activity_logs(
    profiles: DataFrame, chunks: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Merge each profile's chunks into one log, sorted by the ``order_by`` fields, nulls first."""
    events = flatten(collect_list(ACTIVITY_LOG_COLUMN))
    keyed_events = transform(
        events, lambda e: struct(*(e[name] for name in order_by), e.alias("event"))
    )
    logs = chunks.groupBy(PROFILE_KEY).agg(
        sort_array(keyed_events)["event"].alias(ACTIVITY_LOG_COLUMN)
    )
    joined = profiles.join(logs, PROFILE_KEY, "left")
    return joined.withColumn(
        ACTIVITY_LOG_COLUMN, coalesce(ACTIVITY_LOG_COLUMN, empty_log())
    )


def with_log_positions(events: DataFrame) -> DataFrame:
    """Add ``log_position``, numbering each customer's events from 1 in ``event_id`` order."""
    window = BlockedWindow(events, "event_id")
    return window.running_sum(events, PROFILE_KEY, lit(1), "log_position")
