"""Sharding by jump consistent hashing."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def jump_shard(key: Column, n_shards: int) -> Column:
    """The shard, 0 to ``n_shards - 1``, of a stable key.

    Walks the shard counts at which the key would move: from shard b it next jumps
    to ``floor((b + 1) / r)``, with r drawn from (0, 1] by a hash of key and b. The last
    jump below ``n_shards`` is its shard. No table of shards is needed, and with one
    shard more a key either stays or moves into the new one.

    About ``ln(n_shards)`` jumps are expected. The few keys that need more than the first
    stretch of steps go on until they are done. A null key is hashed like any other value.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")

    def jump(state: Column, _: Column) -> Column:
        at = state["next"]
        draw = (F.shiftrightunsigned(F.xxhash64(key, at), 11) + 1) / F.lit(float(2**53))
        after = F.least(F.lit(n_shards).cast("double"), F.floor((at + 1) / draw).cast("double"))
        return F.when(at < n_shards, F.struct(at.alias("shard"), after.cast("long").alias("next"))) \
            .otherwise(state)

    def walk(state: Column, steps: int) -> Column:
        return F.aggregate(F.sequence(F.lit(1), F.lit(steps)), state, jump)

    first = min(n_shards, 4 * math.ceil(math.log(n_shards + 1)) + 4)
    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    # One-element arrays name the state, so that it is computed once.
    done = F.transform(F.array(walk(start, first)), lambda s: F.when(
        s["next"] < n_shards, walk(s, n_shards)).otherwise(s))
    return done[0]["shard"].cast("int")


def assign_shards(docs: DataFrame, n_shards: int, id_col: str = "doc_id", text_col: str = "text",
                  bucket_rows: int = 50_000) -> DataFrame:
    """Shard and slot of every row: ``(id, bytes, text_crc32, shard, slot, grown_shard)``.

    ``grown_shard`` is the shard with ``n_shards + 1`` shards. Slots count from 0 without a
    gap in each shard. They are numbered in buckets of about ``bucket_rows`` rows, each offset
    by the rows of the buckets before it, so no task sorts a whole shard. Rows that repeat an
    id differ in bucket unless the text is equal too. A null text counts as empty.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    buckets = max(16, math.ceil(docs.count() / (n_shards * bucket_rows)))
    rows = docs.select(
        F.col(id_col).alias("id"), F.octet_length(text).cast("long").alias("bytes"),
        F.crc32(text).alias("text_crc32"), jump_shard(F.col(id_col), n_shards).alias("shard"),
        jump_shard(F.col(id_col), n_shards + 1).alias("grown_shard")) \
        .withColumn("bucket", F.pmod(F.xxhash64("id", "text_crc32", "bytes"), F.lit(buckets)))
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("shard", "bucket").count() \
        .select("shard", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("shard", "bucket").orderBy("id", "text_crc32", "bytes")
    return rows.withColumn("place", F.row_number().over(within)) \
        .join(offsets, ["shard", "bucket"]) \
        .select("id", "bytes", "text_crc32", "shard",
                (F.col("offset") + F.col("place") - 1).alias("slot"), "grown_shard")
