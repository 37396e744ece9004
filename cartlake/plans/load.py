"""Ingest CSV feeds into typed tables and extract data from operational sources."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from cartlake.concurrency import map_concurrently, run_concurrently
from cartlake.operators.feeds import (
    FEEDS,
    LINE_COLUMNS,
    ORDERS,
    REJECTION_REASONS,
    Feed,
    normalize,
)
from cartlake.operators.tables import union_by_name, count_values_by_group
from cartlake.sources.csv_feeds import read_feed_lines
from cartlake.sources.external import Source, read_with_schema
from cartlake.sources.store import Store
from cartlake.sources.table import Table

REJECTS_TABLE = "feed_rejects"
REJECT_COLUMNS = (*LINE_COLUMNS, "reason", "kept_line_id")


def load_feeds(
    source: str | DataFrame, store: Store, feeds: Sequence[Feed] = FEEDS
) -> None:
    """Overwrite each feed's typed table and its rejected lines in the quarantine table.

    ``source`` is a directory of CSV files or a DataFrame of their lines in the ``feed_lines``
    schema. Orphan rows are loaded, since their parent may arrive in a later delivery.
    """
    lines = _read_source_lines(source, store, feeds)

    def load_feed(feed: Feed) -> DataFrame:
        return (
            store[feed.table]
            .replace_accepted(normalize(lines, feed))
            .select(*REJECT_COLUMNS)
        )

    rejects = map_concurrently(store.spark, load_feed, feeds)
    if store[REJECTS_TABLE].exists():
        is_reloaded = col("feed").isin([feed.name for feed in feeds])
        rejects.append(store.read(REJECTS_TABLE).filter(~is_reloaded))
    store[REJECTS_TABLE].replace(union_by_name(rejects))


def summarize_load(store: Store, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Count each feed's loaded data lines and its rejected lines by reason."""
    loaded_dfs = (
        store.read(feed.table).select(
            lit(feed.name).alias("feed"), lit("loaded").alias("fate")
        )
        for feed in feeds
    )
    lines = union_by_name(
        [
            *loaded_dfs,
            store.read(REJECTS_TABLE).select("feed", col("reason").alias("fate")),
        ]
    )
    outcomes = ("loaded", *REJECTION_REASONS)
    counts = count_values_by_group(
        lines, "feed", [feed.name for feed in feeds], "fate", outcomes
    )
    return counts.select("feed", sum(map(col, outcomes)).alias("data_lines"), *outcomes)


def append_delivery(source: str | DataFrame, store: Store, feed: Feed = ORDERS) -> None:
    """Append a delivery's rows to the feed's table, skipping keys that already exist."""
    lines = _read_source_lines(source, store, [feed])
    staging_table = store[f"{feed.name}_delivery"]
    rejects = staging_table.replace_accepted(normalize(lines, feed)).select(
        *REJECT_COLUMNS
    )
    run_concurrently(
        store.spark,
        lambda: store[REJECTS_TABLE].append_new(
            rejects, "file_name", "line_no", "line_text"
        ),
        lambda: store[feed.table].append_new(staging_table.read(), feed.key),
    )


def extract_table(
    source: Source,
    schema: Mapping[str, str],
    target: Table,
    columns: Sequence[str] | None = None,
    condition: Column | str = "true",
) -> DataFrame:
    """Overwrite the target with the selected rows and columns of a source, and return them."""
    df = read_with_schema(target.spark, source, schema).filter(condition)
    return target.replace(df.select(*(columns or schema))).read()


def _read_source_lines(
    source: str | DataFrame, store: Store, feeds: Sequence[Feed]
) -> DataFrame:
    if isinstance(source, DataFrame):
        return source
    return read_feed_lines(store.spark, source, [feed.name for feed in feeds])
