"""Command-line interface with one subcommand per schedulable job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc
from pyspark.sql.streaming import StreamingQuery

from cartlake.operators.encoders import Encoder
from cartlake.operators.tables import literal_rows
from cartlake.plans import (
    documents,
    embeddings,
    governance,
    layout,
    load,
    maintenance,
    warehouse,
)
from cartlake.plans.erasure import DataLocations, erase_customers
from cartlake.plans.lineage import LINEAGE_TABLE, require_success
from cartlake.plans.phrase_search import search_indexed, search_stored
from cartlake.plans.rebuild import STAGES, rebuild
from cartlake.plans.sql import register_store
from cartlake.plans.vector_index import VectorIndex, refresh_product_index
from cartlake.queries.catalog import QUERIES
from cartlake.schemas import SHOP_TABLES
from cartlake.session import build_session
from cartlake.sources.shop import Inputs
from cartlake.sources.store import Store
from cartlake.streaming import activity, derived, replica, sync
from cartlake.streaming.load import load_feed_stream
from cartlake.streaming.warehouse import follow_warehouse

WORD_VECTORS = "word_vectors"

OPTIONS = {
    "--store": {"required": True, "help": "folder of the stored tables"},
    "--inputs": {
        "required": True,
        "help": "folder with one <table>.parquet per input table",
    },
    "--feeds": {"required": True, "help": "folder of delivered CSV files"},
    "--target": {"required": True, "help": "folder to write to"},
    "--run-time": {
        "type": datetime.fromisoformat,
        "help": "the job's 'now'; default: the clock",
    },
    "--every": {
        "help": "keep running at an interval such as '1 minute'; default: drain and exit"
    },
    "--start-at": {
        "choices": STAGES,
        "default": STAGES[0],
        "help": "the stage to resume from",
    },
    "--days": {
        "type": int,
        "default": 365,
        "help": "the age beyond which orders are archived",
    },
    "--reset": {"action": "store_true", "help": "clear all vectors first"},
    "--instalments": {
        "type": int,
        "help": "store the vectors in so many parts; default: by rate",
    },
    "--vectors": {"required": True, "help": "folder of the vector export"},
    "--extracts": {"required": True, "help": "folder of the audiences' extracts"},
    "--learned": {
        "action": "store_true",
        "help": "use the encoder that 'train' stored",
    },
    "--index": {"help": "search approximately, through the indexes in this folder"},
    "--rows": {"type": int, "default": 40, "help": "how many rows to show"},
    "name": {
        "choices": QUERIES,
        "metavar": "name",
        "help": "see the command 'queries'",
    },
    "searchable": {"choices": embeddings.SEARCHABLES},
    "phrases": {"nargs": "+"},
    "statement": {},
    "table": {},
}


class CommandContext(argparse.Namespace):
    """Parsed command arguments, with accessors for the Spark session, store and inputs."""

    @cached_property
    def spark(self) -> SparkSession:
        return build_session()

    @property
    def tables(self) -> Store:
        return Store(self.spark, self.store)

    @property
    def source(self) -> Inputs:
        return Inputs(self.spark, self.inputs)

    @property
    def now(self) -> datetime:
        return self.run_time or datetime.now(UTC)

    @property
    def encoder(self) -> Encoder:
        if self.learned:
            return embeddings.load_encoder(self.tables[WORD_VECTORS])
        return embeddings.configured_encoder(self.spark) or embeddings.OFFLINE_ENCODER


Command = Callable[[CommandContext], DataFrame | StreamingQuery | None]
COMMANDS: dict[str, tuple[Command, tuple[str, ...]]] = {}


def command(name: str, *options: str) -> Callable[[Command], Command]:
    """Register a subcommand. A returned DataFrame is shown, and a streaming query is awaited."""

    def register(handler: Command) -> Command:
        COMMANDS[name] = (handler, options)
        return handler

    return register


@command("queries")
def list_queries(_run: CommandContext) -> None:
    """List the predefined queries."""
    for name, query in QUERIES.items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


@command("query", "name", "--inputs", "--rows")
def run_query(run: CommandContext) -> DataFrame:
    """Run a predefined query against a directory of input tables."""
    return QUERIES[run.name](run.spark, run.inputs)


@command("sql", "statement", "--store", "--rows")
def run_sql(run: CommandContext) -> DataFrame:
    """Run SQL against the stored tables, reports, rating functions and governance views."""
    register_store(run.tables)
    governance.register_governance_views(run.tables)
    return run.spark.sql(run.statement)


@command("adopt", "--inputs", "--store")
def adopt(run: CommandContext) -> None:
    """Initialize a store from a snapshot of the operational tables and logs, without copying it."""
    log_tables = (name for name in ("app_log", "sync_queue") if run.source.has(name))
    run.tables.adopt(run.source, *SHOP_TABLES, *log_tables)


@command("load", "--feeds", "--store")
def load_feeds(run: CommandContext) -> DataFrame:
    """Load CSV feeds into the seven typed tables."""
    load.load_feeds(run.feeds, run.tables)
    return load.summarize_load(run.tables)


@command("rebuild", "--feeds", "--store", "--run-time", "--start-at")
def rebuild_all(run: CommandContext) -> DataFrame:
    """Run the full pipeline: load, derive, partition, build the warehouse and migrate documents."""
    return rebuild(run.feeds, run.tables, run.now, run.start_at)


@command("derive", "--store", "--run-time")
def derive(run: CommandContext) -> DataFrame:
    """Recompute totals and ratings, and partition orders, customers and reviews."""
    layout.derive_and_partition(run.tables, run.tables, run.now)
    return layout.partition_report(run.tables)


@command("warehouse", "--store")
def build_warehouse(run: CommandContext) -> DataFrame:
    """Rebuild the star schema."""
    return warehouse.build_warehouse(run.tables, run.tables)


@command("refresh-sales", "--inputs", "--store")
def refresh_sales(run: CommandContext) -> None:
    """Merge order item changes into the sales fact table."""
    warehouse.refresh_fact_sales(run.source.read("row_changes"), run.tables, run.tables)


@command("refresh-reviews", "--inputs", "--store")
def refresh_reviews(run: CommandContext) -> None:
    """Merge review changes into the review fact table and the date dimension."""
    warehouse.refresh_fact_reviews(
        run.source.read("row_changes"), run.tables, run.tables
    )


@command("archive", "--store", "--run-time", "--days")
def archive(run: CommandContext) -> None:
    """Move old orders to the archive."""
    layout.archive_orders(run.tables, run.now, run.days)


@command("maintain", "--inputs", "--store")
def maintain(run: CommandContext) -> None:
    """Apply the change log to the tables and update totals, ratings and price history."""
    maintenance.maintain(run.source.read("row_changes"), run.tables)


@command("set-quantities", "--inputs", "--store")
def set_quantities(run: CommandContext) -> DataFrame:
    """Apply quantity update requests from the application log."""
    return maintenance.update_item_quantities(run.source.read("app_log"), run.tables)


@command("order-activity", "--inputs", "--store")
def order_activity(run: CommandContext) -> DataFrame:
    """Apply item changes and quantity requests to items and totals in chronological order."""
    log_dfs = run.source.read("row_changes"), run.source.read("app_log")
    return maintenance.apply_order_activity(*log_dfs, run.tables)


@command("edit-products", "--inputs", "--store")
def edit_products(run: CommandContext) -> None:
    """Update product descriptions, vectors and specifications from the application log."""
    app_log_df = run.source.read("app_log")
    maintenance.patch_descriptions(app_log_df, run.tables)
    embeddings.import_product_vectors(app_log_df, run.tables)
    documents.set_specifications(app_log_df, run.tables)


@command("migrate", "--store", "--run-time")
def migrate(run: CommandContext) -> DataFrame:
    """Rebuild and overwrite the three document collections."""
    return require_success(documents.migrate_documents(run.tables, run.tables, run.now))


@command("activity", "--inputs", "--store")
def build_activity(run: CommandContext) -> None:
    """Build an activity document for each customer from the full application log."""
    documents.build_activity_documents(
        run.tables.customers, run.source.read("app_log"), run.tables
    )


@command("export-documents", "table", "--store", "--target")
def export_documents(run: CommandContext) -> None:
    """Export a document collection as JSON Lines."""
    documents.export_collection(run.tables[run.table], run.target)


@command("train", "--store")
def train(run: CommandContext) -> None:
    """Train an encoder on the product catalog text."""
    embeddings.train_product_encoder(run.tables.products, run.tables[WORD_VECTORS])


@command("embed", "searchable", "--store", "--reset", "--learned", "--instalments")
def embed(run: CommandContext) -> None:
    """Generate missing embeddings for products, reviews or customers."""
    searchable = embeddings.SEARCHABLES[run.searchable]
    embeddings.embed_table(
        searchable,
        run.tables,
        run.encoder,
        reset=run.reset,
        instalments=run.instalments,
    )


@command("refresh-vectors", "--inputs", "--store", "--learned")
def refresh_vectors(run: CommandContext) -> DataFrame:
    """Recompute embeddings for rows whose search text has changed since the snapshot."""
    refreshed_df = embeddings.refresh_stale_embeddings(
        run.source, run.tables, run.encoder
    )
    return refreshed_df.groupBy("entity", "outcome").count()


@command("index", "--store", "--target", "--learned")
def index(run: CommandContext) -> None:
    """Build the product and review vector indexes, and list the directories they supersede."""
    dimension = run.encoder.dimension
    index_store = Store(run.spark, run.target)
    product_index, review_index = (
        VectorIndex(index_store.within(name)) for name in ("products", "reviews")
    )
    product_index.build_for_products(run.tables.products, dimension)
    review_index.build_for_reviews(run.tables.reviews, dimension)
    print(*product_index.unused_folders(), *review_index.unused_folders(), sep="\n")


@command("refresh-index", "--inputs", "--store", "--target")
def refresh_index(run: CommandContext) -> None:
    """Import incoming product vectors and update the product index without refitting it."""
    product_index = VectorIndex(Store(run.spark, run.target).within("products"))
    log_dfs = run.source.read("app_log"), run.source.read("row_changes")
    refresh_product_index(product_index, *log_dfs, run.tables)


@command("search", "searchable", "phrases", "--store", "--learned", "--index", "--rows")
def search(run: CommandContext) -> DataFrame:
    """Run a vector search for the phrases, using the encoder that produced the stored vectors."""
    schema = {"request_id": "bigint", "phrase": "string"}
    requests_df = literal_rows(run.spark, enumerate(run.phrases, 1), schema)
    if run.index:
        vector_index = VectorIndex(Store(run.spark, run.index).within(run.searchable))
        return search_indexed(
            run.searchable, requests_df, run.tables, run.encoder, vector_index
        )
    return search_stored(run.searchable, requests_df, run.tables, run.encoder)


@command("export-vectors", "--store", "--target")
def export_vectors(run: CommandContext) -> None:
    """Export all vectors as text."""
    embeddings.export_vectors(run.tables, run.target)


@command("quality", "--store", "--run-time")
def quality(run: CommandContext) -> DataFrame:
    """Run data quality checks and add new issues to the quality log."""
    issues_df = governance.log_quality_issues(run.tables, run.tables, run.now)
    return issues_df.groupBy("table_name", "issue_type").count().orderBy(desc("count"))


@command("publish", "--store", "--target", "--run-time")
def publish(run: CommandContext) -> DataFrame:
    """Publish the data extracts for each role."""
    store = run.tables
    lineage_df = store.read(LINEAGE_TABLE) if store[LINEAGE_TABLE].exists() else None
    return governance.publish_role_extracts(
        store, Store(run.spark, run.target), run.now, lineage_df
    )


@command("erase", "--inputs", "--store", "--vectors", "--extracts", "--run-time")
def erase(run: CommandContext) -> DataFrame:
    """Erase customers deleted in the change log, and list older copies that still need removal."""
    locations = DataLocations(run.tables, run.vectors, Store(run.spark, run.extracts))
    row_counts_df = erase_customers(run.source.read("row_changes"), locations, run.now)
    print(*locations.earlier_copies(), sep="\n")
    return row_counts_df.filter("rows_before <> rows_after")


@command("compact", "table", "--store")
def compact(run: CommandContext) -> None:
    """Compact a table into a single directory, and list the directories it no longer uses."""
    print(*run.tables[run.table].compact().unused_folders(), sep="\n")


@command("follow-items", "--inputs", "--store", "--every")
def follow_items(run: CommandContext) -> StreamingQuery:
    """Ingest order item feed lines as they arrive."""
    return load_feed_stream(
        run.source.stream("feed_lines"), run.tables, every=run.every
    )


@command("follow-totals", "--inputs", "--store", "--every")
def follow_totals(run: CommandContext) -> StreamingQuery:
    """Incrementally update order totals from the change log."""
    return derived.follow_order_totals(
        run.source.stream("row_changes"), run.tables, run.every
    )


@command("follow-ratings", "--inputs", "--store", "--every")
def follow_ratings(run: CommandContext) -> StreamingQuery:
    """Incrementally update product ratings from the change log."""
    changes_df = run.source.stream("row_changes")
    return derived.follow_product_ratings(changes_df, run.source, run.tables, run.every)


@command("follow-clicks", "--inputs", "--store", "--every")
def follow_clicks(run: CommandContext) -> StreamingQuery:
    """Stream click events into the customer profiles."""
    return activity.push_activity(
        run.source.stream("app_log"), run.tables, every=run.every
    )


@command("replicate", "--inputs", "--store", "--every")
def replicate(run: CommandContext) -> StreamingQuery:
    """Replicate the snapshot and its change log into the store."""
    changes_df = run.source.stream("row_changes")
    return replica.replicate(changes_df, run.source, run.tables, every=run.every)


@command("follow-warehouse", "--inputs", "--store", "--every")
def keep_warehouse_current(run: CommandContext) -> StreamingQuery:
    """Incrementally update the operational tables and the full star schema from the change log."""
    return follow_warehouse(run.source.stream("row_changes"), run.tables, run.every)


@command("sync", "--inputs", "--store", "--run-time", "--every")
def sync_documents(run: CommandContext) -> StreamingQuery:
    """Sync the change log to the document collections via the outbox tables."""
    changes_df = run.source.stream("row_changes")
    return sync.sync_changes(changes_df, run.tables, run.run_time, every=run.every)


@command("capture", "--inputs", "--store", "--every")
def capture(run: CommandContext) -> StreamingQuery:
    """Convert change log records into outbox rows."""
    return sync.capture_changes(
        run.source.stream("row_changes"), run.tables, every=run.every
    )


@command("drain", "--inputs", "--store", "--run-time", "--every")
def drain(run: CommandContext) -> StreamingQuery:
    """Apply pending rows from an input outbox to the document collections."""
    queue_df = run.source.stream("sync_queue")
    return sync.drain_queue(queue_df, run.tables, run.run_time, every=run.every)


@command("drain-captured", "--store", "--run-time")
def drain_captured(run: CommandContext) -> None:
    """Apply the outbox rows written by 'capture' to the document collections."""
    sync.drain_stored_queues(run.tables, run.run_time)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    parser = argparse.ArgumentParser(
        "cartlake", description="The data jobs of an online shop."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    run = parser.parse_args(argv, CommandContext(rows=OPTIONS["--rows"]["default"]))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cartlake").setLevel(logging.INFO)
    result = COMMANDS[run.command][0](run)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif result is not None:
        result.show(run.rows, truncate=60)
