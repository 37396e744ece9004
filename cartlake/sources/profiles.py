"""Customer profile collections with unbounded activity logs."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cartlake.operators import activity
from cartlake.operators.activity import ACTIVITY_LOG_COLUMN, PROFILE_KEY
from cartlake.sources.table import Table


class ProfileTable(Table):
    """A profile table that stores activity logs in an append-only table of nested ``chunks``.

    ``read`` attaches the full log to each profile, so SQL queries and exports include it too.
    Queries that do not select the log column do not scan the chunks.
    """

    def __init__(self, spark: SparkSession, path: str, log_order: Sequence[str]):
        super().__init__(spark, path)
        self.chunks = Table(spark, f"{self.path}/{ACTIVITY_LOG_COLUMN}")
        self._log_order = log_order

    def read(self, *metadata_columns: str) -> DataFrame:
        profiles = super().read(*metadata_columns)
        if not self._has_chunks():
            return profiles.withColumn(ACTIVITY_LOG_COLUMN, activity.empty_log())
        return activity.with_full_activity_logs(
            profiles, self.chunks.read(), self._log_order
        )

    def events(self) -> DataFrame:
        """Return one row per logged event, without aggregating any full log into a single row."""
        return activity.explode_events(
            self.chunks.read() if self._has_chunks() else self.read()
        )

    def replace(
        self, rows: DataFrame, *args, origin: str | None = None, **kwargs
    ) -> Table:
        """Overwrite the profiles and their logs. Logs start empty if there is no log column."""
        origin = origin or uuid4().hex
        super().replace(rows.drop(ACTIVITY_LOG_COLUMN), *args, origin=origin, **kwargs)
        if ACTIVITY_LOG_COLUMN in rows.columns:
            self.push(activity.explode_events(rows))
        return self

    def push(self, events: DataFrame) -> None:
        """Append events not already in the logs. Deduplication reads only recent chunks."""
        events = events.select(PROFILE_KEY, *activity.EVENT_FIELDS)
        if not self._has_chunks():
            self.chunks.replace(activity.build_log_chunks(events), origin=self.origin())
            return
        min_event_id = events.agg(F.min("event_id")).first()[0]
        existing = activity.explode_events(
            self.chunks.read().filter(col("last_event_id") >= min_event_id)
        )
        self.chunks.append(
            activity.build_log_chunks(events.join(existing, "event_id", "left_anti"))
        )

    def _write(self, rows: DataFrame, partition_by: list[str] | None = None) -> str:
        if ACTIVITY_LOG_COLUMN in rows.columns:
            raise ValueError(
                f"Add to {ACTIVITY_LOG_COLUMN} with push; it cannot be set like a field."
            )
        return super()._write(rows, partition_by)

    def _has_chunks(self) -> bool:
        """Return whether chunks exist for the current profile snapshot. Older chunks are stale."""
        return self.chunks.origin() == self.origin()
