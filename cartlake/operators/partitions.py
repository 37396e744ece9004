"""Named range and list partitioning, using a partition column with one directory per value."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, expr, lit

from cartlake.functions.dates import timestamp_literal
from cartlake.functions.money import coalesce_zero, total
from cartlake.operators.tables import literal_rows
from cartlake.schemas import TOTAL_TYPE

PARTITION_COLUMN = "partition_name"


@dataclass(frozen=True)
class Partitioning(ABC):
    """A scheme that assigns each row to a named partition by the SQL expression ``value``."""

    value: str

    @abstractmethod
    def rule(self) -> str:
        """Return a SQL expression for a row's partition name, which is null if none matches."""

    @abstractmethod
    def bounds(self) -> dict[str, str]:
        """Map each partition name to a description of its bound or listed values."""

    @abstractmethod
    def covering(self, low, high) -> list[str]:
        """Return the partitions that can contain values from ``low`` to ``high``, inclusive."""

    def between(self, low, high) -> Column:
        """Return a range predicate on ``value`` that also enables partition pruning."""
        partition_filter = col(PARTITION_COLUMN).isin(self.covering(low, high))
        return partition_filter & expr(self.value).between(low, high)


@dataclass(frozen=True)
class RangePartitioning(Partitioning):
    """Assigns a row to the first partition whose upper bound exceeds its value, else ``last``."""

    below: Mapping[str, int | str]
    last: str

    def rule(self) -> str:
        cases = (
            f"WHEN {self.value} < {bound!r} THEN {name!r}"
            for name, bound in self.below.items()
        )
        return f"CASE {' '.join(cases)} ELSE {self.last!r} END"

    def bounds(self) -> dict[str, str]:
        return {name: str(bound) for name, bound in self.below.items()} | {
            self.last: "MAXVALUE"
        }

    def covering(self, low, high) -> list[str]:
        first_idx, last_idx = (
            sum(bound <= endpoint for bound in self.below.values())
            for endpoint in (low, high)
        )
        return list(self.bounds())[first_idx : last_idx + 1]


@dataclass(frozen=True)
class ListPartitioning(Partitioning):
    """Assigns a row to the partition that lists its value."""

    groups: Mapping[str, Sequence[int | str]]

    def rule(self) -> str:
        cases = (
            f"WHEN {v!r} THEN {name!r}"
            for name, values in self.groups.items()
            for v in values
        )
        return f"CASE {self.value} {' '.join(cases)} END"

    def bounds(self) -> dict[str, str]:
        return {
            name: ",".join(map(str, values)) for name, values in self.groups.items()
        }

    def covering(self, low, high) -> list[str]:
        return [
            name
            for name, values in self.groups.items()
            if any(low <= v <= high for v in values)
        ]


# Partition schemes for the three large tables, with exclusive upper bounds or listed values.
ORDERS_BY_YEAR = RangePartitioning(
    "year(order_date)",
    below={
        "p_orders_2022": 2023,
        "p_orders_2023": 2024,
        "p_orders_2024": 2025,
        "p_orders_2025": 2026,
    },
    last="p_orders_future",
)
# Zip codes compare as strings: p_zip1 holds those starting with 0, and p_zip0 those with 9.
CUSTOMERS_BY_ZIP = RangePartitioning(
    "zipcode",
    below={
        "p_zip1": "10000",
        "p_zip2": "20000",
        "p_zip3": "30000",
        "p_zip4": "40000",
        "p_zip5": "50000",
        "p_zip6": "60000",
        "p_zip7": "70000",
        "p_zip8": "80000",
        "p_zip9": "90000",
    },
    last="p_zip0",
)
REVIEWS_BY_RATING = ListPartitioning(
    "coalesce(rating, 0)",
    groups={
        "p_poor_reviews": (1, 2),
        "p_average_reviews": (3,),
        "p_good_reviews": (4, 5),
        "p_unrated": (0,),
    },
)
PARTITIONINGS = {
    "shop_orders": ORDERS_BY_YEAR,
    "shop_customers": CUSTOMERS_BY_ZIP,
    "shop_reviews": REVIEWS_BY_RATING,
}


def fill_missing_order_dates(orders: DataFrame, run_time: datetime) -> DataFrame:
    """Fill null order dates with the run date, since every row needs a partition."""
    return orders.withColumn(
        "order_date", coalesce("order_date", timestamp_literal(run_time).cast("date"))
    )


def fill_missing_ratings(reviews: DataFrame) -> DataFrame:
    """Fill null ratings with 0, since every row needs a partition."""
    return reviews.withColumn("rating", coalesce_zero("rating"))


def partition_stats(
    df: DataFrame, partitioning: Partitioning, amount_column: str | None = None
) -> DataFrame:
    """Return the name, bound, row count and total amount of every partition, including empty ones."""
    declared_partitions = literal_rows(
        df.sparkSession,
        partitioning.bounds().items(),
        {PARTITION_COLUMN: "string", "bound": "string"},
    )
    stats = df.groupBy(PARTITION_COLUMN).agg(
        count("*").alias("row_count"),
        total(amount_column or lit(None).cast(TOTAL_TYPE)).alias("amount"),
    )
    zero_fill_columns = ["row_count", "amount"] if amount_column else ["row_count"]
    return declared_partitions.join(stats, PARTITION_COLUMN, "left").fillna(
        0, zero_fill_columns
    )
