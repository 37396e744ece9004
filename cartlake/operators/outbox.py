"""Outbox that queues table changes and applies them to the document collections."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, lit, struct, when

from cartlake.functions.dates import start_of_day, timestamp_literal
from cartlake.functions.money import coalesce_zero
from cartlake.functions.text import strip
from cartlake.operators.changes import filter_entity_changes
from cartlake.operators.merge import latest_per_key, upsert_rows
from cartlake.schemas import CUSTOMER, PRODUCT, REVIEW, Entity

PENDING = "PENDING"
COMPLETED = "COMPLETED"
FAILED = "FAILED"
APPLIED_QUEUE_ID_COLUMN = "applied_queue_id"


@dataclass(frozen=True)
class Route:
    """Configuration for syncing an entity to its document collection.

    A change to a ``watched`` column is queued, with the ``carried`` columns added to the payload.
    ``fields`` returns the document fields that a queued row sets.
    """

    entity: Entity
    collection: str
    watched: tuple[str, ...]
    fields: Callable[[], dict[str, Column]]
    carried: tuple[str, ...] = ()

    @property
    def document_key(self) -> str:
        return f"{self.entity.key}_sql"

    @property
    def payload(self) -> tuple[str, ...]:
        return (*self.carried, *self.watched)

    @property
    def queue_columns(self) -> tuple[str, ...]:
        return (
            "queue_id",
            "created_at",
            "entity",
            "sync_status",
            self.entity.key,
            *self.payload,
        )

    @property
    def queue(self) -> str:
        return f"{self.entity.name}_sync_queue"


def _product_document_fields() -> dict[str, Column]:
    return {
        "name": strip("product_name"),
        "price": coalesce_zero("price").cast("double"),
    }


def _customer_document_fields() -> dict[str, Column]:
    return {
        "full_name": strip(concat_ws(" ", strip("first_name"), strip("last_name"))),
        "email": strip("email"),
        "location": struct(
            strip("city").alias("city"),
            strip("state").alias("state"),
            strip("zipcode").alias("zip"),
        ),
    }


def _review_document_fields() -> dict[str, Column]:
    return {
        "product_id_sql": col("product_id"),
        "customer_id_sql": col("customer_id"),
        "rating": coalesce_zero("rating").cast("double"),
        "review_text": strip("review_text"),
        "review_date": start_of_day("review_date"),
    }


PRODUCT_ROUTE = Route(
    PRODUCT, "product_catalog", ("product_name", "price"), _product_document_fields
)
CUSTOMER_ROUTE = Route(
    CUSTOMER,
    "customer_profiles",
    ("first_name", "last_name", "email", "city", "state", "zipcode"),
    _customer_document_fields,
)
REVIEW_ROUTE = Route(
    REVIEW,
    "reviews",
    ("rating", "review_text", "review_date"),
    _review_document_fields,
    carried=("customer_id", "product_id"),
)
ROUTES = (CUSTOMER_ROUTE, PRODUCT_ROUTE, REVIEW_ROUTE)


def queue_rows(changes: DataFrame, route: Route) -> DataFrame:
    """Build a pending row per insert and per update of a watched column, including to or from null.

    This is stateless, so a redelivered change produces a duplicate row.
    """
    old_values, new_values = (
        struct(*(col(f"{prefix}_{name}").alias(name) for name in route.watched))
        for prefix in ("old", "new")
    )
    return (
        filter_entity_changes(changes, route.entity)
        .filter(
            (col("op") == "I")
            | ((col("op") == "U") & ~old_values.eqNullSafe(new_values))
        )
        .select(
            col("seq").alias("queue_id"),
            col("changed_at").alias("created_at"),
            "entity",
            lit(PENDING).alias("sync_status"),
            route.entity.key,
            *(col(f"new_{name}").alias(name) for name in route.payload),
        )
    )


def filter_pending(queue: DataFrame) -> DataFrame:
    """Return the pending queue rows, regardless of age."""
    return queue.filter(col("sync_status") == PENDING)


def _matches_route(route: Route) -> Column:
    return (col("entity") == route.entity.name) & col(route.entity.key).isNotNull()


def build_document_patches(
    queue: DataFrame, route: Route, run_time: datetime
) -> DataFrame:
    """Build a document patch per pending row, using its queue id as the document version."""
    return (
        filter_pending(queue)
        .filter(_matches_route(route))
        .select(
            col(route.entity.key).alias(route.document_key),
            *(value.alias(name) for name, value in route.fields().items()),
            timestamp_literal(run_time).alias("last_synced_at"),
            col("queue_id").alias(APPLIED_QUEUE_ID_COLUMN),
        )
    )


def apply_pending_patches(
    documents: DataFrame, queue: DataFrame, route: Route, run_time: datetime
) -> DataFrame:
    """Return the documents with the latest pending patch per key upserted. Nothing is written."""
    patches = latest_per_key(
        build_document_patches(queue, route, run_time),
        route.document_key,
        APPLIED_QUEUE_ID_COLUMN,
    )
    return upsert_rows(documents, patches, route.document_key, APPLIED_QUEUE_ID_COLUMN)


def compute_sync_outcomes(queue: DataFrame, routes: Sequence[Route]) -> DataFrame:
    """Return each pending row's outcome. It fails if its entity has no route or its key is null."""
    has_route = col("entity").isin([route.entity.name for route in routes])
    is_deliverable = coalesce(
        *(when(_matches_route(route), True) for route in routes), lit(False)
    )
    outcome = when(is_deliverable, COMPLETED).otherwise(FAILED).alias("outcome")
    reason = (
        when(~has_route, "unknown_entity")
        .when(~is_deliverable, "missing_key")
        .alias("reason")
    )
    return (
        filter_pending(queue).select("queue_id", "entity", outcome, reason).distinct()
    )


def resolve_queue_statuses(queue: DataFrame, stored_outcomes: DataFrame) -> DataFrame:
    """Return the original and current status of each queue row."""
    return queue.join(
        stored_outcomes.select("queue_id", "outcome"), "queue_id", "left"
    ).select(
        "queue_id",
        "entity",
        col("sync_status").alias("status_before"),
        coalesce("outcome", "sync_status").alias("status_after"),
    )
