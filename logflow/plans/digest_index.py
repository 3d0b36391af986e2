"""An index of all messages seen so far, so that a new batch is compared with few of them.

``<state_dir>/digests`` holds the SHA-256 of every message, dealt into buckets by hash. Each bucket has a Bloom
filter. A batch first asks the filters: a message that they do not know is new for certain. Only the
buckets of the others are read, to tell exactly which ones were there before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logflow.operators import messages as M
from logflow.plans.incremental import batch_keys, read_batch
from logflow.tables import dropping_staged, read_parquet_or_empty, stage

# Plan about ten filter bits for each message that a bucket will hold. Fuller filters let more
# buckets through; results stay exact. Both numbers are fixed once an index exists.
BUCKETS = 64
FILTER_BITS = 1 << 17
PROBES = 4
PAGE_BITS = 32_768  # what Spark keeps in one bitmap
FILTER = "bucket int, page int, bits binary"
COUNTS = "batch string, messages bigint, new_messages bigint"


def _probes(digests: DataFrame, filter_bits: int) -> DataFrame:
    """``digest, bucket, page, bit``: the places of each digest in its bucket's filter."""
    places = F.array(*(F.pmod(F.xxhash64("digest", F.lit(i)), F.lit(filter_bits)) for i in range(PROBES)))
    return digests.select("digest", "bucket", F.explode(F.array_distinct(places)).alias("place")) \
        .select("digest", "bucket", F.floor(F.col("place") / PAGE_BITS).cast("int").alias("page"),
                (F.col("place") % PAGE_BITS).alias("bit"))


def _is_set(bits: Column, bit: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bits, (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return F.floor(byte / F.pow(F.lit(2), bit % 8)) % 2 == 1


def maybe_known(digests: DataFrame, filters: DataFrame, filter_bits: int = FILTER_BITS) -> DataFrame:
    """``digest, bucket`` of the digests that the filters let through: all known ones, and few others."""
    found = _probes(digests, filter_bits).join(filters, ["bucket", "page"], "left")
    return found.groupBy("digest", "bucket").agg(F.bool_and(F.coalesce(_is_set(F.col("bits"), F.col("bit")), F.lit(False)))
                                                 .alias("passes")).where("passes").drop("passes")


def _stored(spark: SparkSession, state_dir: str, buckets: list[int], but_for: str) -> DataFrame:
    """The digests in ``buckets`` from other batches; no other bucket is even listed."""
    if not buckets:
        return spark.createDataFrame([], "digest binary")
    table = f"{state_dir}/digests"
    return spark.read.schema("digest binary, bucket int, batch string").option("basePath", table) \
        .parquet(*(f"{table}/bucket={bucket}" for bucket in buckets)).where(F.col("batch") != but_for).select("digest")


def _counts(spark: SparkSession, state_dir: str) -> DataFrame:
    return read_parquet_or_empty(spark, f"{state_dir}/counts", COUNTS)


def index_new_messages(spark: SparkSession, batches_dir: str, state_dir: str, buckets: int = BUCKETS,
                       filter_bits: int = FILTER_BITS) -> DataFrame:
    """``batch, messages, new_messages``: distinct messages of each batch, and those that no earlier one had.

    Batches are folders ``batch=<key>``, taken in the order of their keys. A batch that has its row is not
    run again; one that stopped half way is written anew.
    """
    done = {r.batch for r in _counts(spark, state_dir).collect()}
    for key in batch_keys(batches_dir):
        if key in done:
            continue
        with dropping_staged(spark):
            digest = F.unhex(F.sha2(M.MESSAGE, 256)).alias("digest")
            messages = M.message_fields(read_batch(spark, batches_dir, key)).select(digest).distinct()
            found = stage(messages.withColumn("bucket", F.pmod(F.xxhash64("digest"), F.lit(buckets)).cast("int")),
                          "batch-digests")
            filters = read_parquet_or_empty(spark, f"{state_dir}/filters/after={len(done)}", FILTER)
            maybe = stage(maybe_known(found, filters, filter_bits), "maybe-known")
            known = _stored(spark, state_dir, maybe.agg(F.collect_set("bucket")).first()[0], key)
            new = stage(found.join(known.join(maybe.select("digest"), "digest", "left_semi"), "digest", "left_anti")
                        .select("digest", "bucket"), "new-digests")
            # Only the folders of this batch are overwritten, should it come again.
            new.withColumn("batch", F.lit(key)).repartition("bucket").write.mode("overwrite") \
                .option("partitionOverwriteMode", "dynamic").partitionBy("bucket", "batch").parquet(f"{state_dir}/digests")
            fresh = _probes(new, filter_bits).groupBy("bucket", "page").agg(F.bitmap_construct_agg("bit").alias("bits"))
            filters.unionByName(fresh).groupBy("bucket", "page").agg(F.bitmap_or_agg("bits").alias("bits")) \
                .write.mode("overwrite").parquet(f"{state_dir}/filters/after={len(done) + 1}")
            counts = F.lit(key).alias("batch"), F.lit(found.count()).cast("bigint").alias("messages"), \
                F.lit(new.count()).cast("bigint").alias("new_messages")
        spark.range(0, 1, 1, 1).select(*counts).write.mode("append").parquet(f"{state_dir}/counts")
        done.add(key)
    return _counts(spark, state_dir)
