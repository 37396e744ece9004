"""Stream click events into the activity logs of customer profiles."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cartlake.operators import activity
from cartlake.operators.changes import filter_log_by_action
from cartlake.sources.store import Store
from cartlake.streaming.batches import for_each_batch

PROFILES_COLLECTION = "customer_profiles"


def push_activity(
    log: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Append click events to the nested logs of existing profiles, exactly once.

    Each batch writes only its new events. Logs are sorted on read, so late events appear in order.
    """
    profiles = store[PROFILES_COLLECTION]

    def process_batch(batch: DataFrame) -> None:
        profiles.push(activity.extract_click_events(batch, profiles.read()))

    clicks = filter_log_by_action(log, *activity.CLICK_ACTIONS)
    return for_each_batch(
        clicks, process_batch, store.checkpoint("push_activity"), every
    )


def read_activity_logs(store: Store) -> DataFrame:
    """Return the full activity logs as one row per event, with its position in the log."""
    events = activity.with_log_positions(store[PROFILES_COLLECTION].events())
    return events.select(activity.PROFILE_KEY, "log_position", *activity.EVENT_FIELDS)
