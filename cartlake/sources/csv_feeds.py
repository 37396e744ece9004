"""Read a directory of CSV feed files as numbered lines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    regexp_extract,
)

from cartlake.sources.scratch import materialize


def read_feed_lines(
    spark: SparkSession, feed_dir: str, feeds: Sequence[str]
) -> DataFrame:
    """Read the lines of ``<feed>.csv`` and ``<feed>-<suffix>.csv`` files, which may be compressed.

    The result has the ``feed_lines`` schema, with file name order treated as arrival order.
    Deduplication on load keeps the first line per key, so line numbers must be exact even when
    large files are read in parallel. Lines are numbered within each file block, then offset by a
    cumulative sum of the per-block line counts. Raises ``FileNotFoundError`` if a feed has no
    files, because loading it would truncate its table.
    """
    file_name_pattern = rf"\A({'|'.join(feeds)})(-.*)?\.csv(\.\w+)?\z"
    raw_df = spark.read.text(str(feed_dir), lineSep="\n").select(
        regexp_extract("_metadata.file_name", file_name_pattern, 1).alias("feed"),
        col("_metadata.file_name").alias("file_name", metadata={}),
        col("_metadata.file_block_start").alias("block", metadata={}),
        col("value").alias("line_text"),
    )
    # Materialize before use, because a second scan could split the files into different blocks.
    numbered_df = raw_df.filter("feed <> ''").withColumn(
        "row", monotonically_increasing_id()
    )
    lines = materialize(numbered_df, partition_by="feed")

    def count_preceding_lines(window: WindowSpec) -> Column:
        return F.sum("lines").over(window.orderBy("file_name", "block")) - col("lines")

    block_offsets = materialize(
        lines.groupBy("feed", "file_name", "block")
        .agg(F.min("row").alias("first_row"), count("*").alias("lines"))
        .withColumn("in_file", count_preceding_lines(Window.partitionBy("file_name")))
        .withColumn("in_delivery", count_preceding_lines(Window.partitionBy()))
    )
    present_feeds = {
        row.feed for row in block_offsets.select("feed").distinct().collect()
    }
    if missing_feeds := [feed for feed in feeds if feed not in present_feeds]:
        raise FileNotFoundError(
            f"{feed_dir} has no file for: {', '.join(missing_feeds)}."
        )

    block_line_no = col("row") - col("first_row") + 1
    return lines.join(block_offsets, ["feed", "file_name", "block"]).select(
        (col("in_delivery") + block_line_no).alias("line_id"),
        "feed",
        "file_name",
        (col("in_file") + block_line_no).cast("int").alias("line_no"),
        "line_text",
    )
