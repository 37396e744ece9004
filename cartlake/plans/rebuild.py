"""End-to-end pipeline from CSV feeds to typed tables, partitions, the warehouse and documents."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame

from cartlake.operators.warehouse import yearly_category_sales
from cartlake.plans.documents import migrate_documents
from cartlake.plans.layout import derive_and_partition
from cartlake.plans.lineage import require_success
from cartlake.plans.load import load_feeds
from cartlake.plans.warehouse import build_warehouse
from cartlake.sources.store import Store

logger = logging.getLogger(__name__)

STAGES = ("load", "derive", "warehouse", "documents")


class StageFailed(RuntimeError):
    """Raised when a rebuild stage fails. All earlier stages have completed."""

    def __init__(self, stage: str):
        super().__init__(f"The rebuild stopped at the stage '{stage}'.")
        self.stage = stage


def rebuild(
    feeds: str | DataFrame, store: Store, run_time: datetime, start_at: str = "load"
) -> DataFrame:
    """Rebuild the store from CSV feeds and return yearly sales by category.

    ``feeds`` is a directory of CSV files or a DataFrame of their lines. Every stage overwrites its
    outputs, so a failed run can be retried in full or resumed from ``StageFailed.stage``.
    """
    stage_runners = {
        "load": lambda: load_feeds(feeds, store),
        "derive": lambda: derive_and_partition(store, store, run_time),
        "warehouse": lambda: build_warehouse(store, store),
        "documents": lambda: require_success(migrate_documents(store, store, run_time)),
    }
    for stage in STAGES[STAGES.index(start_at) :]:
        logger.info("Starting the stage '%s'.", stage)
        try:
            stage_runners[stage]()
        except Exception as error:
            raise StageFailed(stage) from error
    return yearly_category_sales(store.read("fact_sales"), store.read("dim_product"))
