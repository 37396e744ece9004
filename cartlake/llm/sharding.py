"""Split a corpus into equal-sized shards, stratified by source.

The rows of each source are randomly ordered and spaced evenly over the interval from 0 to 1. When
sorted by this fractional rank, any contiguous range of rows contains each source proportionally, so
shards are simply consecutive ranges. Both rankings are computed in bounded buckets with offsets
from cumulative counts, so no task sorts a whole source or shard. Only built-in Spark SQL is used.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    expr,
    floor,
    lit,
    row_number,
    sequence,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.types import AtomicType, VariantType

from cartlake.llm.frames import quoted_column, stage, unique_column_name

MIN_BUCKETS = 2048
ROWS_PER_BUCKET = 250_000


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    *,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Add a zero-based ``shard`` ID and ``slot``, the row's dense zero-based index in its shard.

    Shard row counts differ by at most one, and the result is independent of input partitioning.
    A null source forms its own stratum. Duplicate texts are distributed like any other rows.
    Every row gets a unique slot: ties on duplicate or null IDs are broken by the other columns.
    If there are fewer rows than shards, some shards are empty.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be positive.")
    n_rows = docs.count()
    n_buckets = max(MIN_BUCKETS, n_rows // ROWS_PER_BUCKET)
    base_names = (
        "stratum",
        "bucket",
        "first",
        "size",
        "fraction",
        "band",
        "before",
        "position",
    )
    temp_columns = [unique_column_name(docs, f"_{name}") for name in base_names]
    (
        stratum,
        bucket,
        bucket_offset,
        stratum_size,
        fraction,
        band,
        band_offset,
        position,
    ) = temp_columns

    def to_fractional_rank(rank: Column) -> Column:
        # Without a per-source random offset, all single-row sources would cluster at the midpoint.
        return (rank + _uniform_hash(seed, stratum)) / col(stratum_size)

    def bucketize(value: Column) -> Column:
        return floor(value * n_buckets)

    random_key = _uniform_hash(seed, id_column)
    source_key = concat(lit("="), col(source_column).cast("string"))
    bucketed_docs = docs.withColumns(
        {stratum: coalesce(source_key, lit("")), bucket: bucketize(random_key)}
    )
    stratum_window = Window.partitionBy(stratum)
    buckets = stage(
        bucketed_docs.groupBy(stratum, bucket)
        .count()
        .withColumn(
            bucket_offset,
            F.sum("count").over(stratum_window.orderBy(bucket)) - col("count"),
        )
        .withColumn(stratum_size, F.sum("count").over(stratum_window))
    )
    # The bucket counts determine all fractional ranks, so band offsets need no ranking of the rows.
    ranks = explode(sequence(bucket_offset, col(bucket_offset) + col("count") - 1))
    bands = stage(
        buckets.repartition(
            docs.sparkSession.sparkContext.defaultParallelism, stratum, bucket
        )
        .withColumn("rank", ranks)
        .groupBy(bucketize(to_fractional_rank(col("rank"))).alias(band))
        .count()
        .select(
            band,
            (F.sum("count").over(Window.orderBy(band)) - col("count")).alias(
                band_offset
            ),
        )
    )

    bucket_window = Window.partitionBy(stratum, bucket).orderBy(
        random_key, *_sortable_columns(docs)
    )
    band_window = Window.partitionBy(band).orderBy(fraction, stratum)
    shard = expr(f"{position} * {n_shards} DIV {max(n_rows, 1)}")
    shard_start = expr(f"(shard * {n_rows}L + {n_shards - 1}) DIV {n_shards}")
    return (
        bucketed_docs.join(buckets.drop("count"), [stratum, bucket])
        .withColumn(
            fraction,
            to_fractional_rank(
                col(bucket_offset) + row_number().over(bucket_window) - 1
            ),
        )
        .withColumn(band, bucketize(col(fraction)))
        .join(bands, band)
        .withColumn(position, col(band_offset) + row_number().over(band_window) - 1)
        .withColumn("shard", shard.cast("int"))
        .withColumn("slot", col(position) - shard_start)
        .drop(*temp_columns)
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard to a new path.

    A shard may span multiple files, each sorted by slot.
    """
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _uniform_hash(seed: int, column: str) -> Column:
    return shiftrightunsigned(xxhash64(lit(f"shard {seed}"), column), 11) / 2**53


def _sortable_columns(df: DataFrame) -> list[Column]:
    return [
        (
            quoted_column(field.name)
            if isinstance(field.dataType, AtomicType)
            and not isinstance(field.dataType, VariantType)
            else quoted_column(field.name).cast("string")
        )
        for field in df.schema
    ]
