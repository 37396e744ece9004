"""Incrementally maintain order totals and product ratings from the change log."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull
from pyspark.sql.streaming import StreamingQuery

from cartlake.concurrency import run_concurrently
from cartlake.operators import ratings, totals
from cartlake.operators.changes import SEQ_COLUMN, to_row_versions
from cartlake.operators.merge import DELETED, latest_per_key, live_rows, upsert_rows
from cartlake.operators.tables import union_by_name
from cartlake.plans.ledger import Ledger
from cartlake.schemas import REVIEW
from cartlake.sources.scratch import materialize
from cartlake.sources.shop import Shop
from cartlake.sources.store import Store
from cartlake.streaming.batches import for_each_batch

PRODUCT_RATINGS_TABLE = "product_ratings"


def follow_order_totals(
    changes: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Update the stored order totals as order items change.

    Micro-batches post to the same ledger as the batch jobs, which prevents double counting.
    The stream itself is stateless.
    """
    ledger = Ledger(store).open()
    checkpoint = store.checkpoint("order_totals")
    return for_each_batch(
        totals.build_change_postings(changes), ledger.post, checkpoint, every
    )


def follow_product_ratings(
    changes: DataFrame, snapshot: Shop, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain each product's rating count, sum and mean in ``product_ratings``.

    The before image of a late or duplicate change may not match the row it replaces. The job
    therefore stores each review's product and rating, and updates the aggregates by each batch's
    delta against that state. Only the buckets of affected reviews and products are read.
    """
    review_state = store["review_ratings"]
    rating_stats = store[PRODUCT_RATINGS_TABLE]
    pending_updates = store["product_ratings_due"]
    state_columns = ("review_id", "product_id", "rating")
    if not (review_state.exists() and rating_stats.exists()):
        run_concurrently(
            store.spark,
            lambda: review_state.replace(snapshot.reviews.select(*state_columns)),
            lambda: rating_stats.replace(
                ratings.compute_rating_stats(snapshot.products, snapshot.reviews)
            ),
        )

    def apply_pending_updates() -> None:
        pending = pending_updates.read(SEQ_COLUMN)
        is_review = isnotnull("review_id")
        versions = pending.filter(is_review).select(
            *state_columns, SEQ_COLUMN, col("deleted").alias(DELETED)
        )
        new_stats = pending.filter(~is_review).select(*rating_stats.read().columns)
        run_concurrently(
            store.spark,
            lambda: review_state.upsert(versions, "review_id", SEQ_COLUMN),
            lambda: rating_stats.update(new_stats, "product_id"),
        )

    def process_batch(batch: DataFrame) -> None:
        versions = latest_per_key(batch, "review_id", SEQ_COLUMN)
        before = materialize(review_state.lookup(batch, "review_id", hidden=True))
        after = upsert_rows(before, versions, "review_id", SEQ_COLUMN)
        old_stats = rating_stats.lookup(union_by_name([before, batch]), "product_id")
        new_stats = ratings.update_rating_stats(
            old_stats, live_rows(before), live_rows(after)
        )
        pending_updates.replace(
            union_by_name([versions.withColumnRenamed(DELETED, "deleted"), new_stats])
        )
        apply_pending_updates()

    # Both updates are staged before either is applied, so a crash between them is recoverable.
    if pending_updates.exists():
        apply_pending_updates()
    stream = to_row_versions(changes, REVIEW).select(
        *state_columns, SEQ_COLUMN, DELETED
    )
    return for_each_batch(
        stream, process_batch, store.checkpoint("product_ratings"), every
    )
