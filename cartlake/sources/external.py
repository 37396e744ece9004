"""External sources for the operational tables: files and JDBC databases."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col


class Source(Protocol):
    """A data source that can be loaded as a DataFrame."""

    def load(self, spark: SparkSession) -> DataFrame:
        """Load the data with the source's own schema."""


@dataclass(frozen=True)
class FileSource:
    """A file or directory in a format with column names, such as Parquet or CSV with a header."""

    path: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def load(self, spark: SparkSession) -> DataFrame:
        return spark.read.load(str(self.path), self.format, **self.options)


@dataclass(frozen=True)
class DatabaseSource:
    """A JDBC table read in parallel as ``partitions`` ranges of a numeric or date column.

    The first and last ranges are unbounded and the first includes nulls, so no rows are dropped.
    Filters and column pruning are pushed down to the database.
    """

    url: str = field(repr=False)
    table: str
    split_column: str
    partitions: int = 32
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def load(self, spark: SparkSession) -> DataFrame:
        def read_jdbc(**options: object) -> DataFrame:
            return spark.read.load(
                format="jdbc", url=self.url, **{**self.options, **options}
            )

        column = self.split_column
        bounds_query = f"SELECT MIN({column}) AS lowest, MAX({column}) AS highest FROM {self.table}"
        lower_bound, upper_bound = read_jdbc(query=bounds_query).first()
        if lower_bound is None:
            return read_jdbc(dbtable=self.table)
        return read_jdbc(
            dbtable=self.table,
            partitionColumn=column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=self.partitions,
        )


def read_with_schema(
    spark: SparkSession, source: Source, schema: Mapping[str, str]
) -> DataFrame:
    """Load a source, select the columns in ``schema`` and cast them to the declared types.

    Raises ``ValueError`` if a column is missing. Passing the schema to a file reader instead
    would silently fill that column with nulls.
    """
    df = source.load(spark)
    source_cols = {name.lower() for name in df.columns}
    if missing_cols := [name for name in schema if name.lower() not in source_cols]:
        raise ValueError(f"{source} lacks the columns {', '.join(missing_cols)}.")
    return df.select(
        *(col(name).cast(data_type).alias(name) for name, data_type in schema.items())
    )
