"""Helpers for flagging rejected rows so they can be quarantined instead of dropped."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, when

REJECTION_COLUMN = "refusal"


def with_rejection(df: DataFrame, reason: Column, *detail_cols: str) -> DataFrame:
    """Add a ``refusal`` struct column, which is null when ``reason`` is null.

    ``detail_cols`` are moved into the struct because they are only relevant to rejected rows.
    """
    rejection = when(reason.isNotNull(), struct(reason.alias("reason"), *detail_cols))
    return df.withColumn(REJECTION_COLUMN, rejection).drop(*detail_cols)


def filter_accepted(df: DataFrame) -> DataFrame:
    """Return the accepted rows, without the rejection column."""
    return df.filter(col(REJECTION_COLUMN).isNull()).drop(REJECTION_COLUMN)


def filter_rejected(df: DataFrame) -> DataFrame:
    """Return the rejected rows, with the reason and details flattened into columns."""
    return (
        df.filter(col(REJECTION_COLUMN).isNotNull())
        .select("*", f"{REJECTION_COLUMN}.*")
        .drop(REJECTION_COLUMN)
    )
