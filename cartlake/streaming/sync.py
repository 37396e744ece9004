"""Sync the change log to the document collections through the outbox queues."""

import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from cartlake.concurrency import map_concurrently, run_concurrently
from cartlake.operators import outbox
from cartlake.operators.outbox import ROUTES, Route
from cartlake.operators.tables import union_by_name
from cartlake.sources.store import Store
from cartlake.streaming.batches import for_each_batch

logger = logging.getLogger(__name__)

OUTCOMES_TABLE = "sync_outcomes"


def capture_changes(
    changes: DataFrame,
    store: Store,
    routes: Sequence[Route] = ROUTES,
    every: str | None = None,
) -> StreamingQuery:
    """Append a pending row to the entity's queue for each change that affects the documents."""

    def process_batch(batch: DataFrame) -> None:
        map_concurrently(
            store.spark, lambda route: _enqueue(batch, route, store), routes
        )

    outbox_rows = union_by_name(outbox.queue_rows(changes, route) for route in routes)
    return for_each_batch(
        outbox_rows, process_batch, store.checkpoint("capture"), every
    )


def queued_rows(store: Store, routes: Sequence[Route] = ROUTES) -> DataFrame:
    """Return the union of the stored queues."""
    return union_by_name(store.read(route.queue) for route in routes)


def drain_queue(
    queue: DataFrame,
    store: Store,
    run_time: datetime | None = None,
    only: Route | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Apply the queue's pending rows to the collections and record each row's outcome.

    If ``only`` is set, rows for other entities are left for another run. Documents are timestamped
    with ``run_time``, which defaults to the processing time of their batch.
    """
    if only:
        queue = queue.filter(col("entity") == only.entity.name)
    process_batch = _make_batch_handler([only] if only else ROUTES, store, run_time)
    checkpoint = store.checkpoint(f"drain_{only.entity.name}" if only else "drain")
    return for_each_batch(
        outbox.filter_pending(queue), process_batch, checkpoint, every
    )


def drain_stored_queues(
    store: Store, run_time: datetime | None = None, routes: Sequence[Route] = ROUTES
) -> None:
    """Apply the pending rows in the stored queues and update their sync status.

    Statuses are updated last, so an interrupted run leaves its rows pending for the next run.
    """
    pending = outbox.filter_pending(queued_rows(store, routes))
    _make_batch_handler(routes, store, run_time)(pending)

    def update_statuses(route: Route) -> None:
        outcomes = outbox.compute_sync_outcomes(
            pending.filter(col("entity") == route.entity.name), [route]
        )
        statuses = outcomes.select("queue_id", col("outcome").alias("sync_status"))
        store[route.queue].update(statuses, "queue_id")

    map_concurrently(store.spark, update_statuses, routes)


def sync_changes(
    changes: DataFrame,
    store: Store,
    run_time: datetime | None = None,
    routes: Sequence[Route] = ROUTES,
    every: str | None = None,
) -> StreamingQuery:
    """Enqueue each batch of changes, apply it to the documents and update the queue statuses."""
    _require_collections(routes, store)

    def process_batch(batch: DataFrame) -> None:
        map_concurrently(
            store.spark, lambda route: _enqueue(batch, route, store), routes
        )
        drain_stored_queues(store, run_time, routes)

    outbox_rows = union_by_name(outbox.queue_rows(changes, route) for route in routes)
    stream_name = "_".join(["sync", *(route.entity.name for route in routes)])
    return for_each_batch(
        outbox_rows, process_batch, store.checkpoint(stream_name), every
    )


def _enqueue(outbox_rows: DataFrame, route: Route, store: Store) -> None:
    entity_rows = outbox_rows.filter(col("entity") == route.entity.name).select(
        *route.queue_columns
    )
    store[route.queue].append_new(entity_rows.distinct(), "queue_id", recent=True)


def _require_collections(routes: Sequence[Route], store: Store) -> None:
    """Raise if a collection is missing, since patches alone would create incomplete documents."""
    if missing := [
        route.collection for route in routes if not store[route.collection].exists()
    ]:
        raise FileNotFoundError(
            f"Migrate these collections first: {', '.join(missing)}."
        )


def _make_batch_handler(
    routes: Sequence[Route], store: Store, run_time: datetime | None
) -> Callable[[DataFrame], None]:
    _require_collections(routes, store)
    return lambda queue: _apply_queue_batch(queue, routes, store, run_time)


def _apply_queue_batch(
    queue: DataFrame, routes: Sequence[Route], store: Store, run_time: datetime | None
) -> None:
    """Upsert the documents, then record outcomes, so no row is marked done before it is applied."""
    synced_at = run_time or datetime.now(UTC)

    def upsert_documents(route: Route) -> None:
        patches = outbox.build_document_patches(queue, route, synced_at)
        store[route.collection].upsert(
            patches, route.document_key, outbox.APPLIED_QUEUE_ID_COLUMN
        )

    map_concurrently(store.spark, upsert_documents, routes)
    outcomes = outbox.compute_sync_outcomes(queue, routes)
    _, failed_count = run_concurrently(
        store.spark,
        lambda: store[OUTCOMES_TABLE].append_new(outcomes, "queue_id", recent=True),
        outcomes.filter(col("outcome") == outbox.FAILED).count,
    )
    if failed_count:
        logger.warning(
            "%d queue rows failed; the table %s has the reasons.",
            failed_count,
            OUTCOMES_TABLE,
        )
