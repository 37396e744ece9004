"""Change data capture (CDC) replication of the operational tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cartlake.concurrency import map_concurrently
from cartlake.plans.maintenance import apply_changes
from cartlake.schemas import ENTITIES, Entity
from cartlake.sources.shop import Shop
from cartlake.sources.store import Store
from cartlake.streaming.batches import for_each_batch


def replicate(
    changes: DataFrame,
    snapshot: Shop,
    replica: Store,
    entities: Sequence[Entity] = ENTITIES,
    every: str | None = None,
) -> StreamingQuery:
    """Bootstrap the replica from the snapshot on the first run, then merge subsequent changes.

    Each row stores the sequence number of its latest write or delete, so stale changes are ignored.
    """

    def bootstrap_table(entity: Entity) -> None:
        if not replica[entity.table].exists():
            replica[entity.table].replace(snapshot.read(entity.table))

    def process_batch(batch: DataFrame) -> None:
        map_concurrently(
            replica.spark,
            lambda entity: apply_changes(batch, entity, replica),
            entities,
        )

    map_concurrently(replica.spark, bootstrap_table, entities)
    after_images = changes.drop(
        *(name for name in changes.columns if name.startswith("old_"))
    )
    return for_each_batch(
        after_images, process_batch, replica.checkpoint("replicate"), every
    )
