"""Shared scratch storage that is accessible to all executors and survives executor loss."""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new path under the shared folder that ``spark.checkpoint.dir`` names."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cartlake-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/cartlake/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write the DataFrame to scratch storage and read it back, so it is computed only once.

    Besides truncating the lineage, this gives the planner accurate size statistics, so it
    broadcasts the result only when it is actually small.
    """
    path = new_scratch_path(df.sparkSession, "rows")
    df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)
