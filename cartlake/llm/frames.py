"""DataFrame utilities shared by the operators: text columns and intermediate tables."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    lit,
    lower,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from cartlake.sources.files import FileSystemClient
from cartlake.sources.scratch import new_scratch_path

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def utf8_bytes(text_column: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(text_column).cast("binary"), lit(b""))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def quoted_column(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def stage(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize a DataFrame as Parquet in the cluster's shared storage and read it back.

    Executor loss cannot drop the result or trigger a nondeterministic recomputation, so upstream
    shuffle files are released immediately. Adaptive query execution can also split skewed keys in
    a join of two staged tables, which it cannot do for a join directly on top of an aggregation.
    """
    spark = df.sparkSession
    path = path or new_scratch_path(spark, "staged")
    with _temporary_conf(spark, SHUFFLE_CLEANUP_KEY, "true"):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def materialize_once(
    spark: SparkSession, base_dir: str, compute: Callable[[], DataFrame]
) -> str:
    """Return the path of a completed result under ``base_dir``, computing it only if none exists.

    Each attempt writes to its own path, so partial output from an interrupted attempt is neither
    read nor deleted.
    """
    fs = FileSystemClient(spark)
    for attempt in fs.list_names(base_dir):
        if fs.exists(f"{base_dir}/{attempt}/_SUCCESS"):
            return f"{base_dir}/{attempt}"
    path = f"{base_dir}/{uuid4().hex}"
    stage(compute(), path)
    return path


def fingerprint_files(spark: SparkSession, path: str) -> str:
    """Fingerprint a Parquet table by hashing each file's path, size and modification time."""
    metadata_cols = (
        f"_metadata.file_{field}" for field in ("path", "size", "modification_time")
    )
    hashes = (
        spark.read.schema(StructType())
        .parquet(path)
        .select(xxhash64(*metadata_cols).alias("file"))
        .distinct()
    )
    return hashes.agg(lower(F.hex(zeroifnull(bit_xor("file"))))).first()[0]


class Workspace:
    """A temporary directory in shared storage for intermediate tables, deleted on context exit."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.folder = new_scratch_path(spark, purpose)
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.folder)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The directory's fully qualified URI, including the file system scheme tasks need."""
        return self._file_system.makeQualified(self._path).toUri().toString()

    def stage(self, df: DataFrame) -> DataFrame:
        """Stage a DataFrame in this workspace. The result is valid until the context exits."""
        return stage(df, f"{self.folder}/{uuid4().hex}")

    def __enter__(self) -> "Workspace":
        self._file_system.mkdirs(self._path)
        return self

    def __exit__(self, *_) -> None:
        self._file_system.delete(self._path, True)


@contextmanager
def _temporary_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)
