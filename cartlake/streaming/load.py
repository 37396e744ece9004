"""Streaming ingestion of feed lines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bitwise_not
from pyspark.sql.streaming import StreamingQuery

from cartlake.concurrency import run_concurrently
from cartlake.operators.feeds import LINE_COLUMNS, ORDER_ITEMS, Feed, convert
from cartlake.sources.store import Store
from cartlake.streaming.batches import for_each_batch


def load_feed_stream(
    lines: DataFrame, store: Store, feed: Feed = ORDER_ITEMS, every: str | None = None
) -> StreamingQuery:
    """Upsert valid lines into the feed's typed table and quarantine the rest in ``<feed>_rejects``.

    For each key, the valid line with the lowest ``line_id`` is kept, regardless of arrival order.
    """
    if feed.extra_field:
        raise ValueError(
            f"Load {feed.name} in batches: its lines depend on their file's header."
        )
    table = store[feed.table]
    rejects = store[f"{feed.name}_rejects"]

    def process_batch(batch: DataFrame) -> None:
        # Invert the ID so that the earliest line has the highest version.
        version = bitwise_not("line_id").alias("_earliness")
        valid = batch.filter("reason IS NULL").select(*feed.columns, "line_id", version)
        rejected = batch.filter("reason IS NOT NULL").select(*LINE_COLUMNS, "reason")
        run_concurrently(
            store.spark,
            lambda: table.upsert(valid, feed.key, "_earliness"),
            lambda: rejects.append_new(rejected, "line_id"),
        )

    return for_each_batch(
        convert(lines, feed),
        process_batch,
        store.checkpoint(f"load_{feed.name}"),
        every,
    )
