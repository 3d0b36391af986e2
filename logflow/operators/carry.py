"""Values handed on from row to row within a key, without sorting a whole key in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logflow.tables import stage


def with_previous(rows: DataFrame, keys: list[str], order: list[str], value: Column, name: str,
                  ranges: int | None = None) -> DataFrame:
    """Add ``name``: ``value`` of the nearest earlier row of the same key that has one, else NULL.

    ``order`` names columns that put the rows of a key in ascending order, without ties. The rows are dealt
    into sorted ranges of about equal size (``ranges`` of them, or as many as the session makes), so a
    key with very many rows spans several. Each range is scanned by itself. The last value in each
    range then goes to the next one that begins with the same key: a table of one row for each range.
    """
    own, part = "_own", "_range"
    columns = [F.col(c) for c in (*keys, *order)]
    known = stage(rows.withColumn(own, value), "rows-to-scan")  # choosing the ranges reads the rows once more
    dealt = known.repartitionByRange(ranges, *columns) if ranges else known.repartitionByRange(*columns)
    placed = stage(dealt.withColumn(part, F.spark_partition_id()), "sorted-ranges")

    key = F.struct(*keys)
    latest = F.max(F.when(F.col(own).isNotNull(), F.struct(key.alias("key"), *order, own)))
    edges = placed.groupBy(part).agg(F.min(key).alias("first"), F.max(key).alias("last"), latest.alias("latest"))
    given = F.when(F.col("latest.key") == F.col("last"), F.col(f"latest.{own}"))
    takes = edges.select(part, F.col("first").alias("key"), F.lit(0).alias("gives"))
    gives = edges.select(part, F.col("last").alias("key"), F.lit(1).alias("gives"), given.alias(own))
    up_to_here = Window.partitionBy("key").orderBy(part, "gives")
    handed = gives.unionByName(takes, allowMissingColumns=True).withColumn("handed", F.last(own, ignorenulls=True).over(up_to_here)) \
        .where((F.col("gives") == 0) & F.col("handed").isNotNull()) \
        .select(F.col(part).alias("_to"), F.col("key").alias("_key"), F.col("handed").alias("_handed"))

    earlier = Window.partitionBy(part, *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn(name, F.last(own, ignorenulls=True).over(earlier)) \
        .join(F.broadcast(handed), (F.col(part) == F.col("_to")) & key.eqNullSafe(F.col("_key")), "left") \
        .withColumn(name, F.coalesce(name, "_handed")).select(*rows.columns, name)


def with_running_max(rows: DataFrame, order: list[str], value: Column, name: str) -> DataFrame:
    """Add ``name``: the largest ``value`` up to each row in ``order``, over sorted ranges of all rows."""
    part = "_range"
    known = stage(rows.withColumn(name, value), "rows-to-scan")
    placed = stage(known.repartitionByRange(*order).withColumn(part, F.spark_partition_id()), "sorted-ranges")
    ahead = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    highs = placed.groupBy(part).agg(F.max(name).alias("_high")) \
        .select(part, F.max("_high").over(ahead).alias("_before"))
    so_far = Window.partitionBy(part).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return placed.withColumn(name, F.max(name).over(so_far)).join(F.broadcast(highs), part) \
        .withColumn(name, F.greatest(name, "_before")).drop(part, "_before")
