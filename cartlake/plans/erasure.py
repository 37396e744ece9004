"""Erase deleted customers from tables, documents, exported vectors and extracts."""

import logging
from collections import defaultdict
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from cartlake.concurrency import map_concurrently, run_concurrently
from cartlake.operators.activity import ACTIVITY_LOG_COLUMN
from cartlake.operators.changes import get_deleted_keys
from cartlake.operators.merge import delete_few_rows
from cartlake.operators.tables import count_rows, literal_rows, union_by_name
from cartlake.plans.embeddings import read_vector_export, write_vector_export
from cartlake.plans.governance import publish_role_extracts, read_extracts
from cartlake.plans.layout import ARCHIVE_TABLE
from cartlake.plans.ledger import POSTINGS_TABLE
from cartlake.plans.lineage import LINEAGE_TABLE
from cartlake.plans.maintenance import ORDER_ACTIVITY, UPDATE_LOG
from cartlake.plans.warehouse import FACTS, orphans_table
from cartlake.schemas import CUSTOMER
from cartlake.sources.files import FileSystemClient
from cartlake.sources.published import SUPERSEDED_DIR, get_superseded_folder
from cartlake.sources.scratch import materialize
from cartlake.sources.store import LOG_SORT_ORDERS, Store

logger = logging.getLogger(__name__)

# Location -> dataset -> key column that identifies the rows to erase.
ERASURE_KEYS = {
    "tables": {
        "shop_customers": "customer_id",
        "shop_orders": "customer_id",
        "shop_order_items": "order_id",
        "shop_reviews": "customer_id",
        "app_log": "customer_id",
        "sync_queue": "customer_id",
    },
    "documents": {
        "customer_profiles": "customer_id_sql",
        "customer_activity": "customer_id_sql",
        "reviews": "review_id_sql",
    },
}
# Key column -> tables in the same store where other jobs keep customer data. These are also
# erased, but are not included in the row counts.
EXTRA_ERASURE_KEYS = {
    "customer_id": (
        ARCHIVE_TABLE,
        UPDATE_LOG,
        ORDER_ACTIVITY,
        "order_update_batch",
        "customers_delivery",
        "orders_delivery",
        "reviews_delivery",
        "shop_reviews_refused",
        "review_states",
        "customer_sync_queue",
        "review_sync_queue",
        "customer_embedding_failures",
    ),
    "customer_id_sql": (
        "reviews",
        *(f"{name}/{ACTIVITY_LOG_COLUMN}" for name in LOG_SORT_ORDERS),
    ),
    "customer_key": ("dim_customer", *FACTS, *map(orphans_table, FACTS)),
    "order_id": (POSTINGS_TABLE, "order_items_delivery"),
    "review_id": ("review_embedding_failures",),
}
# These tables map orders and reviews to customers, so they are erased last.
_PARENT_TABLES = {
    "order": ("shop_orders", ARCHIVE_TABLE),
    "review": ("shop_reviews", "shop_reviews_refused"),
}
_ERASURE_REPORT_SCHEMA = {
    "location": "string",
    "dataset": "string",
    "rows_before": "bigint",
    "rows_after": "bigint",
}


@dataclass(frozen=True)
class DataLocations:
    """The locations of customer data: a store, the vector export directory and the extracts."""

    store: Store
    vector_export: str
    extracts: Store

    def ties(self) -> dict[str, list[str]]:
        """Map each existing table to its erasure key columns."""
        extra_keys = (
            (name, key) for key, names in EXTRA_ERASURE_KEYS.items() for name in names
        )
        keys_by_table = defaultdict(list)
        for name, key in (
            *ERASURE_KEYS["tables"].items(),
            *ERASURE_KEYS["documents"].items(),
            *extra_keys,
        ):
            if self.store[name].exists():
                keys_by_table[name].append(key)
        return dict(keys_by_table)

    def row_counts(self) -> dict[str, int]:
        """Return row counts keyed by ``location/dataset``."""
        vectors = read_vector_export(self.store.spark, self.vector_export)
        datasets = {
            f"{location}/{name}": self.store.read(name)
            for location, names in ERASURE_KEYS.items()
            for name in names
            if self.store[name].exists()
        }
        for entity in ("customer", "review"):
            datasets[f"vectors/{entity}"] = vectors.filter(col("entity") == entity)
        return dict(count_rows(datasets | read_extracts(self.extracts)).collect())

    def earlier_copies(self) -> list[str]:
        """List the stale directories that may still contain erased rows."""
        fs = FileSystemClient(self.store.spark)
        superseded_dirs = (
            get_superseded_folder(self.store.spark, self.vector_export),
            f"{self.extracts.folder}/{SUPERSEDED_DIR}",
        )
        published_paths = [
            f"{folder}/{name}"
            for folder in superseded_dirs
            for name in fs.list_names(folder)
        ]
        table_paths = [
            path for name in self.ties() for path in self.store[name].unused_folders()
        ]
        return published_paths + table_paths


def erase_customers(
    changes: DataFrame, locations: DataLocations, run_time: datetime
) -> DataFrame:
    """Erase every customer whose latest change is a delete, and return before/after row counts.

    The delete cascades to their live and archived orders, order items, reviews, log and queue
    rows, warehouse rows, documents and exported vectors, and the extracts are republished. An
    interrupted run is completed by the next one.

    Stale copies written by this application are deleted. The library does not own those written
    by earlier applications: they are logged, and ``earlier_copies`` lists them for their owner.
    """
    store = locations.store
    spark = locations.store.spark
    counts_before, customer_ids = run_concurrently(
        spark,
        locations.row_counts,
        lambda: materialize(get_deleted_keys(changes, CUSTOMER)),
    )
    keys_by_table = locations.ties()
    parent_tables = keys_by_table.keys() & {
        name for names in _PARENT_TABLES.values() for name in names
    }

    def find_related_ids(entity: str) -> DataFrame:
        tables = (
            store[name] for name in _PARENT_TABLES[entity] if name in parent_tables
        )
        matches = (
            table.lookup(customer_ids, "customer_id", hidden=True) for table in tables
        )
        return materialize(union_by_name(df.select(f"{entity}_id") for df in matches))

    ids_to_erase = {
        "customer": customer_ids,
        "order": find_related_ids("order"),
        "review": find_related_ids("review"),
    }

    def delete_by_key(df: DataFrame, key: str) -> DataFrame:
        return delete_few_rows(df, ids_to_erase[key.partition("_")[0]].toDF(key), key)

    def erase_from_table(name: str) -> None:
        store[name].rewrite(lambda df: reduce(delete_by_key, keys_by_table[name], df))

    map_concurrently(spark, erase_from_table, keys_by_table.keys() - parent_tables)
    erased_vector_keys = union_by_name(
        ids_to_erase[entity].toDF("entity_id").withColumn("entity", lit(entity))
        for entity in ("customer", "review")
    )
    vectors = read_vector_export(spark, locations.vector_export)
    retained_vectors = delete_few_rows(
        vectors, erased_vector_keys, "entity", "entity_id"
    )
    write_vector_export(retained_vectors, locations.vector_export)
    map_concurrently(spark, erase_from_table, parent_tables)
    lineage = store.read(LINEAGE_TABLE) if store[LINEAGE_TABLE].exists() else None
    publish_role_extracts(store, locations.extracts, run_time, lineage)

    if remaining_paths := [
        path
        for path in locations.earlier_copies()
        if not FileSystemClient(spark).discard(path)
    ]:
        logger.warning(
            "The erasure is complete once these are removed: %s",
            ", ".join(remaining_paths),
        )
    counts_after = locations.row_counts()
    report_rows = [
        (*name.split("/"), counts_before.get(name, 0), count)
        for name, count in counts_after.items()
    ]
    return literal_rows(spark, report_rows, _ERASURE_REPORT_SCHEMA)
