"""An interface for reading the shop's tables, and an implementation for plain Parquet inputs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession

from cartlake.schemas import TABLES, to_ddl
from cartlake.sources.files import FileSystemClient

BYTES_PER_BATCH = 64 * 2**30


class Shop(ABC):
    """Base class for a directory of tables that can be read by name."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    @abstractmethod
    def read(self, name: str) -> DataFrame:
        """Return the current rows of a table."""

    @property
    def categories(self) -> DataFrame:
        return self.read("shop_categories")

    @property
    def suppliers(self) -> DataFrame:
        return self.read("shop_suppliers")

    @property
    def customers(self) -> DataFrame:
        return self.read("shop_customers")

    @property
    def products(self) -> DataFrame:
        return self.read("shop_products")

    @property
    def orders(self) -> DataFrame:
        return self.read("shop_orders")

    @property
    def items(self) -> DataFrame:
        return self.read("shop_order_items")

    @property
    def reviews(self) -> DataFrame:
        return self.read("shop_reviews")


class Inputs(Shop):
    """A read-only directory with one ``<table>.parquet`` file or directory per declared table."""

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{name}.parquet"

    def has(self, name: str) -> bool:
        """Return whether the table exists in the input directory."""
        return FileSystemClient(self.spark).exists(self.path(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(to_ddl(TABLES[name])).parquet(self.path(name))

    def stream(self, name: str, bytes_per_batch: int = BYTES_PER_BATCH) -> DataFrame:
        """Read a table's existing and newly arriving files as a stream.

        ``bytes_per_batch`` splits a backlog into micro-batches of at least one file each, so a
        restart reprocesses only the in-flight batch.
        """
        reader = self.spark.readStream.schema(to_ddl(TABLES[name]))
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
        if FileSystemClient(self.spark).is_file(self.path(name)):
            # The file source accepts only directories and globs, so match the file with a glob.
            return reader.parquet(f"{self.folder}/{{{name}.parquet}}")
        return reader.parquet(self.path(name))
