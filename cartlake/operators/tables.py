"""Generic DataFrame operations: unions, counts, lookups, schema changes and profiling."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct
from pyspark.sql.types import DecimalType

from cartlake.functions.money import total
from cartlake.operators.skew import reset_output_partitioning, skew_aware_semi_join
from cartlake.schemas import TOTAL_TYPE


def literal_rows(
    spark: SparkSession, rows: Iterable[Sequence], column_types: Mapping[str, str]
) -> DataFrame:
    """Create a small config or metadata DataFrame as a local relation, avoiding Python workers."""
    column_values = list(zip(*rows, strict=True)) or [() for _ in column_types]
    df = spark.createDataFrame(
        pa.table(dict(zip(column_types, map(list, column_values), strict=True)))
    )
    return df.select(
        *(col(name).cast(data_type) for name, data_type in column_types.items())
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    Prefer this to ``union``. Spark 4.1 plans a union of co-partitioned inputs as preserving their
    partitioning, but that may not hold at runtime once a shuffle is reused, breaking the next join.
    """
    result, *others = dfs
    for df in others:
        result = result.unionByName(
            reset_output_partitioning(df), allowMissingColumns=True
        )
    return result


def count_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows of each table, including empty tables, in a single aggregation."""
    tagged_rows = union_by_name(
        table.select(lit(name).alias("table_name"), lit("row_count").alias("kind"))
        for name, table in tables.items()
    )
    return count_values_by_group(
        tagged_rows, "table_name", list(tables), "kind", ["row_count"]
    )


def count_values_by_group(
    df: DataFrame,
    group_col: str,
    groups: Sequence[str],
    value_col: str,
    values: Sequence[str],
) -> DataFrame:
    """Return one row per listed group, including empty ones, with a count column per value."""
    groups_df = literal_rows(
        df.sparkSession, [(name,) for name in groups], {group_col: "string"}
    )
    count_exprs = (count_if(col(value_col) == value).alias(value) for value in values)
    return (
        union_by_name([groups_df, lookup(df, group_col, groups)])
        .groupBy(group_col)
        .agg(*count_exprs)
    )


def lookup(df: DataFrame, column: str, values: DataFrame | Sequence) -> DataFrame:
    """Filter to rows whose ``column`` is in ``values``. Repeated values do not duplicate rows.

    A short list becomes a filter that is pushed down to the scan. A DataFrame is semi-joined on
    its column of the same name and can be any size.
    """
    if isinstance(values, DataFrame):
        return skew_aware_semi_join(df, values.select(column).distinct(), column)
    return df.filter(col(column).isin(list(values)))


class NewColumn(NamedTuple):
    """A column's data type and the default value used to backfill existing rows."""

    data_type: str
    default: object = None

    def value(self) -> Column:
        return lit(self.default).cast(self.data_type)


@dataclass(frozen=True)
class SchemaChange:
    """A schema migration: columns to add if missing, reset unconditionally or drop if present."""

    add: Mapping[str, NewColumn] = field(default_factory=dict)
    reset: Mapping[str, NewColumn] = field(default_factory=dict)
    drop: Sequence[str] = ()

    def apply(self, df: DataFrame) -> DataFrame:
        """Apply the schema change to ``df``. This operation is idempotent."""
        missing_cols = {
            name: spec for name, spec in self.add.items() if name not in df.columns
        }
        defaults = {
            name: spec.value() for name, spec in {**self.reset, **missing_cols}.items()
        }
        return df.withColumns(defaults).drop(*self.drop)

    def effect_on(self, column: str, original_columns: Sequence[str]) -> str:
        """Return whether an output column was ``reset``, ``added`` or ``kept``."""
        if column in self.reset:
            return "reset"
        return "kept" if column in original_columns else "added"


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile every column in a single pass: row count, non-null count and sum (decimals only)."""
    profiles = (
        struct(
            lit(column.name).alias("column_name"),
            count("*").alias("row_count"),
            count(column.name).alias("filled_count"),
            (
                total(column.name)
                if isinstance(column.dataType, DecimalType)
                else lit(None)
            )
            .cast(TOTAL_TYPE)
            .alias("value_sum"),
        )
        for column in df.schema
    )
    return df.agg(array(*profiles).alias("profiles")).select(inline("profiles"))
