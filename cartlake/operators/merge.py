"""Keyed updates, upserts and deletes implemented as joins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, max_by, struct, when
from pyspark.sql.types import DataType, StructType

from cartlake.operators.skew import split_by_candidate_keys
from cartlake.operators.tables import union_by_name

DELETED = "_deleted"


def latest_per_key(rows: DataFrame, key: str, order: Column | str) -> DataFrame:
    """Return the row with the highest ``order`` for each key.

    Uses an aggregate instead of a window, so each task shuffles one row per key regardless of skew.
    """
    non_key_struct = struct(*(name for name in rows.columns if name != key))
    return (
        rows.groupBy(key)
        .agg(max_by(non_key_struct, order).alias("_row"))
        .select(key, "_row.*")
    )


def update_rows(
    rows: DataFrame, changes: DataFrame, key: str, version: str | None = None
) -> DataFrame:
    """Update matching rows with the columns of ``changes``, which must have one row per key.

    Nulls overwrite existing values. Columns and struct fields absent from ``changes`` are
    preserved, new columns are added, and unmatched keys are ignored. With a ``version`` column, a
    change applies only if the row's version is lower or null, so replayed and late-arriving
    changes have no effect.
    """
    new_types = {
        field.name: field.dataType for field in changes.schema if field.name != key
    }
    old_types = {field.name: field.dataType for field in rows.schema}
    added_columns = {
        name: lit(None).cast(new_types[name])
        for name in new_types
        if name not in old_types
    }
    joined = rows.withColumns(added_columns).join(
        changes.select(key, struct(*new_types).alias("_change")), key, "left"
    )

    change = col("_change")
    should_update = change.isNotNull()
    if version:
        should_update &= col(version).isNull() | (change[version] > col(version))
    updated_columns = {
        name: when(
            should_update,
            _merge_struct_fields(
                col(name), old_types.get(name), change[name], new_type
            ),
        ).otherwise(col(name))
        for name, new_type in new_types.items()
    }
    return joined.withColumns(updated_columns).select(*old_types, *added_columns)


def upsert_rows(
    rows: DataFrame, changes: DataFrame, key: str, version: str | None = None
) -> DataFrame:
    """Like ``update_rows``, but insert unmatched keys, with nulls for any missing columns.

    A full outer join would always shuffle the whole table. These joins can all broadcast a small
    change set and avoid that shuffle.
    """
    matched_keys = rows.select(key).join(changes, key, "left_semi")
    inserts = changes.join(matched_keys, key, "left_anti")
    return union_by_name([update_rows(rows, changes, key, version), inserts])


def delete_rows(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Remove rows whose key is in ``keys``. On a foreign key, this acts as a cascading delete."""
    return rows.join(keys, key, "left_anti").select(*rows.columns)


def delete_few_rows(rows: DataFrame, keys: DataFrame, *join_keys: str) -> DataFrame:
    """Like ``delete_rows``, for sparse deletes. Retained rows are scanned twice, not shuffled."""
    candidates, unaffected = split_by_candidate_keys(rows, keys, *join_keys)
    return union_by_name(
        [unaffected, candidates.join(keys, list(join_keys), "left_anti")]
    )


def live_rows(rows: DataFrame, *keep_columns: str) -> DataFrame:
    """Drop soft-deleted rows and any ``_``-prefixed metadata columns not in ``keep_columns``."""
    if DELETED in rows.columns:
        rows = rows.filter(~col(DELETED).eqNullSafe(True))
    metadata_columns = [
        name
        for name in rows.columns
        if name.startswith("_") and name not in keep_columns
    ]
    return rows.drop(*metadata_columns) if metadata_columns else rows


def _merge_struct_fields(
    old: Column, old_type: DataType | None, new: Column, new_type: DataType
) -> Column:
    """Return ``new``, recursively filling in struct fields that exist only in ``old``."""
    if not (isinstance(old_type, StructType) and isinstance(new_type, StructType)):
        return new
    fields = {name: old[name] for name in old_type.names}
    for name in new_type.names:
        old_field_type = old_type[name].dataType if name in old_type.names else None
        fields[name] = _merge_struct_fields(
            old[name], old_field_type, new[name], new_type[name].dataType
        )
    return when(
        new.isNotNull(), struct(*(value.alias(name) for name, value in fields.items()))
    )
