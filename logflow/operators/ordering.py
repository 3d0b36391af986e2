"""Global positions over a sorted frame, without moving it into one partition."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logflow.session import checkpoint_root


def with_positions(df: DataFrame, order: list, pos_col: str = "pos") -> DataFrame:
    """Add the 1-based position of each row in ``order``.

    The frame is range-partitioned and sorted, then checkpointed so that every
    later pass sees the same partitions. Rows are numbered inside each
    partition, and a per-partition offset (one row per partition, so its size
    is bounded by the partition count) is broadcast to make the numbers global.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    ranked = df.orderBy(*order).withColumn("_part", F.spark_partition_id()) \
        .withColumn("_row", F.monotonically_increasing_id())
    ranked = ranked.checkpoint(eager=True)
    sizes = ranked.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_size").over(Window.orderBy("_part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)))
    local = F.col("_row") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    return ranked.join(F.broadcast(offsets.select("_part", "_offset")), "_part") \
        .withColumn(pos_col, (F.col("_offset") + local + 1).cast("bigint")) \
        .drop("_part", "_row", "_offset")


def sort_by_key(df: DataFrame, keys: list, single_file: bool = False) -> DataFrame:
    """Order rows by ``keys`` in ascending UTF-8 byte order (NULL first).

    The default is a global sort across range partitions, so a large result
    stays spread over the cluster and part files concatenate in order. With
    ``single_file`` all rows go to one sorted partition, for small results
    that must be written as one file.
    """
    columns = [F.col(k).asc_nulls_first() if isinstance(k, str) else k for k in keys]
    if single_file:
        return df.repartition(1).sortWithinPartitions(*columns)
    return df.orderBy(*columns)
