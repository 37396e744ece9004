"""Exact monetary amounts. Revenue is always quantity times the price paid, never the list price."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from cartlake.schemas import TOTAL_TYPE


def line_amount(prefix: str = "") -> Column:
    """Return an order line's quantity times price.

    ``prefix`` selects the before or after image of a change record.
    """
    return col(f"{prefix}quantity") * col(f"{prefix}price")


def total(amount: Column | str) -> Column:
    """Aggregate amounts into an exact sum, or null if there are none."""
    return F.sum(amount).cast(TOTAL_TYPE)


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with zero."""
    return coalesce(value, lit(0))
