"""Comparing a table with a copy of it."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, struct, when

from cartlake.functions.dates import moment
from cartlake.operators.changes import apply_changes, changes_of
from cartlake.operators.outbox import Route
from cartlake.schemas import MONEY, Entity


def differences(
    source: DataFrame, copy: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """A row per key that is ``missing`` from the copy, ``extra`` in it or ``changed``.

    Values compare exactly, and null equals only null. The ``source`` and ``copy`` structs show
    both sides, and ``changed_columns`` names the differing columns of a changed row.
    """
    sides = source.select(key, struct(*columns).alias("source")).join(
        copy.select(key, struct(*columns).alias("copy")), key, "full"
    )
    left, right = col("source"), col("copy")
    differing = (when(~left[name].eqNullSafe(right[name]), name) for name in columns)
    changed_columns = when(
        left.isNotNull() & right.isNotNull(), concat_ws(",", *differing)
    )
    difference = (
        when(right.isNull(), "missing")
        .when(left.isNull(), "extra")
        .when(changed_columns != "", "changed")
    )
    return sides.select(
        key,
        difference.alias("difference"),
        changed_columns.alias("changed_columns"),
        left,
        right,
    ).filter(col("difference").isNotNull())


def replica_lag(
    snapshot: DataFrame, changes: DataFrame, entity: Entity, stopped_at: datetime
) -> DataFrame:
    """How a table differs from a replica that got only the changes before ``stopped_at``.

    Both started from the snapshot, so only rows that some change names need to be compared.
    """
    named = snapshot.join(
        changes_of(changes, entity).select(entity.key).distinct(), entity.key
    )
    received = changes.filter(col("changed_at") < moment(stopped_at))
    primary, replica = (
        apply_changes(named, log, entity) for log in (changes, received)
    )
    return differences(primary, replica, entity.key, entity.logged)


def document_drift(
    expected: DataFrame, documents: DataFrame, route: Route
) -> DataFrame:
    """Where a collection differs from a fresh migration, in the fields that the outbox syncs."""
    fields = list(route.fields())
    return differences(expected, documents, route.document_key, fields).drop(
        "source", "copy"
    )


def catalog_differences(products: DataFrame, catalog: DataFrame) -> DataFrame:
    """Where the catalog documents disagree with the product table on name or price, to the cent."""
    source = products.select("product_id", col("product_name").alias("name"), "price")
    copy = catalog.select(
        col("product_id_sql").alias("product_id"), "name", col("price").cast(MONEY)
    )
    return differences(source, copy, "product_id", ["name", "price"]).select(
        "product_id",
        "difference",
        *(
            col(f"{side}.{name}").alias(f"{side}_{name}")
            for name in ("name", "price")
            for side in ("source", "copy")
        ),
    )
