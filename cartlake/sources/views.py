"""Temporary SQL views that refresh when their underlying tables change.

A DataFrame is pinned to the files its table had at read time, so views registered here are
recreated whenever this application writes to one of their tables.
"""

from collections.abc import Callable, Collection
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

_registered_views: dict[
    tuple[SparkSession, str], tuple[Collection[str], Callable[[], DataFrame]]
] = {}
_lock = Lock()


def register_live_view(
    name: str, table_paths: Collection[str], build_df: Callable[[], DataFrame]
) -> None:
    """Create or replace a temporary view that refreshes on writes to any of ``table_paths``."""
    with _lock:
        df = build_df()
        df.createOrReplaceTempView(f"`{name}`")
        _registered_views[df.sparkSession, name] = (table_paths, build_df)


def refresh_views(written_path: str) -> None:
    """Recreate the views that depend on the table at this path or on a parent table."""
    with _lock:
        for (spark, name), (table_paths, build_df) in _registered_views.items():
            is_affected = any(
                f"{written_path}/".startswith(f"{path}/") for path in table_paths
            )
            if is_affected and spark.sparkContext._jsc is not None:
                build_df().createOrReplaceTempView(f"`{name}`")
