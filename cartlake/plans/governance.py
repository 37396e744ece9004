"""Maintain the data quality log, the governance summary and the role-based extracts."""

from collections import ChainMap
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, split_part

from cartlake.concurrency import map_concurrently
from cartlake.functions.dates import to_naive_utc
from cartlake.operators import governance, quality
from cartlake.operators.partitions import PARTITION_COLUMN
from cartlake.operators.tables import count_rows
from cartlake.plans.lineage import LINEAGE_TABLE, record_lineage
from cartlake.plans.sql import REPORT_VIEWS
from cartlake.schemas import SHOP_TABLES
from cartlake.sources.published import SUPERSEDED_DIR, publish
from cartlake.sources.shop import Shop
from cartlake.sources.store import Store
from cartlake.sources.table import COMPRESSION
from cartlake.sources.views import register_live_view

QUALITY_LOG = "quality_log"

# The datasets that each role is allowed to read.
_ROLE_DATASETS = {
    "public": ("product_catalog",),
    "finance": ("shop_orders", "shop_order_items", "shop_products"),
    "marketing": ("shop_products", "shop_orders", "shop_reviews", "mask_customers"),
    "customer_relations": (
        "shop_customers",
        "shop_reviews",
        "shop_orders",
        "sales_and_reviews_summary",
        "customer_order_history",
    ),
    "operations": (
        *SHOP_TABLES,
        "supplier_reviews",
        "order_dashboard",
        QUALITY_LOG,
        LINEAGE_TABLE,
    ),
}
READ_POLICY = {
    **_ROLE_DATASETS,
    "administrator": tuple(sorted(set().union(*_ROLE_DATASETS.values()))),
}

_UTC_NOW_SQL = "convert_timezone('UTC', localtimestamp())"
_ACCESS_AUDIT_SQL = """
CREATE OR REPLACE TEMPORARY VIEW access_audit AS
SELECT * FROM cartlake_accesses WHERE timestamp > {time} - INTERVAL 1 DAY
ORDER BY timestamp DESC, event_id DESC
"""


class PolicyViolation(RuntimeError):
    """Raised when a role's directory contains a dataset that the role is not allowed to read."""


def find_quality_issues(shop: Shop, run_time: datetime) -> DataFrame:
    """Return the current data quality issues in the operational tables."""
    return quality.quality_issues(
        {name: shop.read(name) for name in quality.QUALITY_RULES}, run_time
    )


def log_quality_issues(shop: Shop, store: Store, run_time: datetime) -> DataFrame:
    """Append new issues to the quality log and return the full log."""
    key_columns = ("table_name", "record_id", "column_name", "issue_type")
    return (
        store[QUALITY_LOG]
        .append_new(find_quality_issues(shop, run_time), *key_columns)
        .read()
    )


def governance_summary(shop: Shop, store: Store) -> DataFrame:
    """Summarize the stored lineage and quality logs."""
    return governance.governance_summary(
        store.read(LINEAGE_TABLE), store.read(QUALITY_LOG), shop.customers
    )


def register_governance_views(store: Store, audit_time: datetime | None = None) -> None:
    """Register ``mask_customers``, ``access_audit``, ``governance_summary`` and both logs as views.

    The views reflect this application's writes to the store; re-register them to pick up external
    writes. Missing logs are created empty. The audit view requires an ``app_log`` table and covers
    the 24 hours before ``audit_time``, which defaults to the time of each query.
    """
    spark, now = store.spark, datetime.now(UTC)
    if not store[LINEAGE_TABLE].exists():
        record_lineage([], store, now)
    if not store[QUALITY_LOG].exists():
        store[QUALITY_LOG].replace(find_quality_issues(store, now).limit(0))

    def register_view(
        name: str, tables: Sequence[str], build_df: Callable[[], DataFrame]
    ) -> None:
        register_live_view(name, [store[table].path for table in tables], build_df)

    log_tables = (LINEAGE_TABLE, QUALITY_LOG)
    for log_table in log_tables:
        register_view(log_table, [log_table], store[log_table].read)
    register_view(
        "mask_customers",
        ["shop_customers"],
        lambda: governance.mask_customers(store.customers),
    )
    register_view(
        "governance_summary",
        [*log_tables, "shop_customers"],
        lambda: governance_summary(store, store),
    )
    if store["app_log"].exists():
        register_view(
            "cartlake_accesses",
            ["app_log"],
            lambda: governance.extract_access_events(store.read("app_log")),
        )
        audit_time_sql = (
            f"TIMESTAMP_NTZ '{to_naive_utc(audit_time)}'"
            if audit_time
            else _UTC_NOW_SQL
        )
        spark.sql(_ACCESS_AUDIT_SQL.format(time=audit_time_sql))


def publish_role_extracts(
    shop: Shop,
    target: Store,
    run_time: datetime,
    lineage: DataFrame | None = None,
    policy: Mapping[str, Sequence[str]] = READ_POLICY,
) -> DataFrame:
    """Write each role's permitted datasets to its own directory and return per-extract row counts.

    Each extract is plain Parquet in ``<role>/<dataset>``, computed once and then copied. The
    previous version is moved out of the role's directory to ``_superseded``. This does not enforce
    access control: storage permissions must restrict each role to its own directory. If a directory
    still contains a dataset revoked by the policy, nothing is published until its owner removes it.
    """
    _validate_audience_folders(target, policy)
    builders = _get_dataset_builders(shop, run_time, lineage)
    granted = {name for names in policy.values() for name in names}
    if unknown := granted - builders.keys() - {LINEAGE_TABLE}:
        raise ValueError(
            f"The policy names unknown datasets: {', '.join(sorted(unknown))}."
        )
    extract_paths = {
        name: [f"{role}/{name}" for role in policy if name in policy[role]]
        for name in sorted(granted & builders.keys())
    }

    def write_extract(df: DataFrame, path: str) -> DataFrame:
        output_dir = f"{target.folder}/{path}"
        write_parquet = partial(df.write.parquet, compression=COMPRESSION)
        publish(
            target.spark, output_dir, write_parquet, f"{target.folder}/{SUPERSEDED_DIR}"
        )
        return target.spark.read.schema(df.schema).parquet(output_dir)

    def publish_dataset(name: str) -> dict[str, DataFrame]:
        first_path, *other_paths = extract_paths[name]
        df = write_extract(builders[name](), first_path)
        copies = map_concurrently(
            target.spark, lambda path: write_extract(df, path), other_paths
        )
        return (
            {}
            if name == LINEAGE_TABLE
            else dict(zip(extract_paths[name], [df, *copies], strict=True))
        )

    counts = count_rows(
        ChainMap(*map_concurrently(target.spark, publish_dataset, extract_paths))
    )
    role, dataset = (split_part("table_name", lit("/"), lit(part)) for part in (1, 2))
    return counts.select(role.alias("audience"), dataset.alias("dataset"), "row_count")


def read_extracts(target: Store) -> dict[str, DataFrame]:
    """Read the published extracts, keyed by ``role/dataset``, excluding the lineage log."""
    paths = [
        f"{role}/{name}"
        for role in target.names()
        for name in target.within(role).names()
        if name != LINEAGE_TABLE
    ]

    def read_extract(path: str) -> DataFrame:
        return target.spark.read.parquet(f"{target.folder}/{path}")

    return dict(
        zip(paths, map_concurrently(target.spark, read_extract, paths), strict=True)
    )


def _get_dataset_builders(
    shop: Shop, run_time: datetime, lineage: DataFrame | None
) -> dict[str, Callable[[], DataFrame]]:
    builders = {
        **{
            name: lambda name=name: shop.read(name).drop(PARTITION_COLUMN)
            for name in SHOP_TABLES
        },
        **{name: lambda view=view: view(shop) for name, view in REPORT_VIEWS.items()},
        "mask_customers": lambda: governance.mask_customers(shop.customers),
        QUALITY_LOG: lambda: find_quality_issues(shop, run_time),
    }
    return builders if lineage is None else {**builders, LINEAGE_TABLE: lambda: lineage}


def _validate_audience_folders(
    target: Store, policy: Mapping[str, Sequence[str]]
) -> None:
    for role in target.names():
        existing = target.within(role).names()
        if revoked := sorted(set(existing) - set(policy.get(role, ()))):
            raise PolicyViolation(f"{target.folder}/{role} holds {', '.join(revoked)}.")
