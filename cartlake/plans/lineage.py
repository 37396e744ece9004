"""The lineage log, with one row per data transfer between systems."""

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cartlake.functions.dates import timestamp_literal
from cartlake.operators.tables import literal_rows
from cartlake.sources.store import Store

LINEAGE_TABLE = "lineage"
SUCCESS = "Success"
FAILURE = "Failure"

_LINEAGE_SCHEMA = {
    "target_system": "string",
    "source_system": "string",
    "batch_id": "bigint",
    "records_moved": "bigint",
    "status": "string",
}


class TransferResult(NamedTuple):
    """The outcome of a single data transfer."""

    source: str
    target: str
    records: int
    status: str


def record_lineage(
    transfers: Sequence[TransferResult], store: Store, run_time: datetime
) -> DataFrame:
    """Append the transfers to the log with sequential batch IDs and return the appended rows."""
    lineage_table = store[LINEAGE_TABLE]
    last_batch_id = (
        (lineage_table.read().agg(F.max("batch_id")).first()[0] or 0)
        if lineage_table.exists()
        else 0
    )
    rows = [
        (transfer.target, transfer.source, batch_id, transfer.records, transfer.status)
        for batch_id, transfer in enumerate(transfers, last_batch_id + 1)
    ]
    entries = literal_rows(store.spark, rows, _LINEAGE_SCHEMA)
    lineage_table.append(
        entries.withColumn("transfer_date", timestamp_literal(run_time))
    )
    return lineage_table.read().filter(col("batch_id") > last_batch_id)


def require_success(transfers: DataFrame) -> DataFrame:
    """Return a run's lineage rows unchanged, or raise ``RuntimeError`` if any transfer failed."""
    if (
        failed := transfers.filter(col("status") == FAILURE)
        .select("target_system")
        .collect()
    ):
        raise RuntimeError(f"Not transferred: {', '.join(row[0] for row in failed)}.")
    return transfers
