"""The directory of versioned tables that the jobs write their output to."""

from pyspark.sql import DataFrame, SparkSession

from cartlake.operators.activity import ARRIVAL_ORDER, EVENT_TIME_ORDER
from cartlake.operators.tables import NewColumn, SchemaChange
from cartlake.schemas import POST_LOAD_COLUMNS, SHOP_TABLES
from cartlake.sources.files import FileSystemClient
from cartlake.sources.profiles import ProfileTable
from cartlake.sources.scratch import new_scratch_path
from cartlake.sources.shop import Inputs, Shop
from cartlake.sources.table import Table

# Maps each profile collection to the sort order of its activity logs.
LOG_SORT_ORDERS = {
    "customer_profiles": ARRIVAL_ORDER,
    "customer_activity": EVENT_TIME_ORDER,
}


class Store(Shop):
    """A catalog of named tables and the checkpoints of the streams that write to them."""

    @classmethod
    def scratch(cls, spark: SparkSession, prefix: str = "store") -> "Store":
        """Create an empty store in the cluster's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, prefix))

    def __getitem__(self, name: str) -> Table:
        if name in LOG_SORT_ORDERS:
            return ProfileTable(
                self.spark, f"{self.folder}/{name}", LOG_SORT_ORDERS[name]
            )
        return Table(self.spark, f"{self.folder}/{name}")

    def read(self, name: str) -> DataFrame:
        """Return the current rows. Post-load columns are null until a downstream job fills them."""
        columns = SHOP_TABLES.get(name, {}).items()
        post_load = {
            column: NewColumn(dtype)
            for column, dtype in columns
            if column in POST_LOAD_COLUMNS
        }
        return (
            SchemaChange(add=post_load).apply(self[name].read())
            if post_load
            else self[name].read()
        )

    def names(self) -> list[str]:
        """List the table names, including tables whose first write has not been committed."""
        return [
            name
            for name in FileSystemClient(self.spark).list_names(self.folder)
            if name[0] not in "_."
        ]

    def within(self, name: str) -> "Store":
        """Return a nested store rooted at the named subdirectory."""
        return Store(self.spark, f"{self.folder}/{name}")

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream."""
        return f"{self.folder}/_checkpoints/{stream_name}"

    def adopt(self, inputs: Inputs, *names: str) -> "Store":
        """Initialize the named tables from the inputs if missing, without modifying the inputs."""
        for name in names:
            if not self[name].exists():
                self[name].start_from(inputs.path(name), inputs.read(name).schema)
        return self
