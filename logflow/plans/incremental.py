"""Batch-by-batch jobs that keep persistent tables current.

Input arrives as a folder of batches, ``<batches_dir>/batch=<key>/``, one
Parquet folder per daily drop or load, processed in ascending key order; each
run reads only its own batch. Each job owns a state folder. Data written for a
batch goes into its own partition folder, written in overwrite mode, so a batch
that failed half way is simply written again. A ledger of finished batches is
appended only after a batch's data is complete; a batch found in the ledger is
skipped, so running it again changes nothing. Only batch keys (folder names)
are listed on the driver; the data never leaves the executors.

What earlier batches held is remembered by SHA-256, so a new batch is compared with
a column of 32 bytes a message and never with stored texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logflow.operators import images as I
from logflow.operators import messages as M
from logflow.operators import weather as W
from logflow.plans import log_jobs as J
from logflow.sinks.binary import filesystem_for, read_binary_files, write_binary_files
from logflow.tables import dropping_staged, has_data, read_parquet_or_empty, spread, stage


DIGEST = "digest"


def _digest() -> Column:
    return F.unhex(F.sha2(M.MESSAGE, 256)).alias(DIGEST)


class BatchLedger:
    """The set of finished batch keys of one job, stored as Parquet rows."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.path = f"{state_dir}/ledger"

    def done(self) -> set[str]:
        ledger = read_parquet_or_empty(self.spark, self.path, "batch string")
        return {r.batch for r in ledger.collect()}

    def record(self, batch: str) -> None:
        self.spark.createDataFrame([(batch,)], "batch string").write.mode("append") \
            .parquet(self.path)


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return read_parquet_or_empty(spark, path, schema)


def batch_keys(batches_dir: str) -> list[str]:
    """Keys of the ``batch=<key>`` folders under ``batches_dir``, ascending."""
    from pyarrow import fs

    filesystem, root = filesystem_for(batches_dir)
    found = filesystem.get_file_info(fs.FileSelector(root, allow_not_found=True))
    keys = [info.base_name.split("=", 1)[1] for info in found
            if info.type == fs.FileType.Directory and info.base_name.startswith("batch=")]
    return sorted(keys)


def read_batch(spark: SparkSession, batches_dir: str, key: str) -> DataFrame:
    """One batch, spread evenly over the cores when it arrives in fewer pieces."""
    return spread(spark.read.parquet(f"{batches_dir}/batch={key}"))


def not_stored(new: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Rows of ``new`` whose ``key`` is not in ``stored``.

    Written as a semi-join of the stored table against the batch's keys, so
    that adaptive execution can broadcast the batch side when it is small and
    only scan the large stored table; the anti-join then runs between two
    frames of batch size. Large batches fall back to shuffle joins.
    """
    keys = new.select(key).distinct()
    already = stored.select(key).join(keys, key, "left_semi")
    return new.join(already, key, "left_anti")


def _store_partition(df: DataFrame, table: str, batch: str) -> None:
    df.write.mode("overwrite").parquet(f"{table}/batch={batch}")


def _stored(spark: SparkSession, table: str, schema: str, except_batch: str | None = None):
    stored = _read_or_empty(spark, table, schema + ", batch string")
    if except_batch is not None and "batch" in stored.columns:
        stored = stored.where(F.col("batch").cast("string") != except_batch)
    return stored


def extract_messages_incremental(spark: SparkSession, batches_dir: str,
                                 state_dir: str) -> DataFrame:
    """Merge each batch's new distinct messages into ``state_dir/messages``; return the table."""
    ledger = BatchLedger(spark, state_dir)
    table = f"{state_dir}/messages"
    finished = ledger.done()
    for day in batch_keys(batches_dir):
        if day in finished:
            continue
        stored = _stored(spark, table, "digest binary", except_batch=day)
        with dropping_staged(spark):
            new = stage(J.extract_messages(read_batch(spark, batches_dir, day)).select(M.MESSAGE, _digest()),
                        "batch-messages")
            _store_partition(not_stored(new, stored, DIGEST), table, day)
        ledger.record(day)
    return _read_or_empty(spark, table, "message string")


def message_id_counts_upsert(spark: SparkSession, batches_dir: str, state_dir: str) -> DataFrame:
    """Keep ``message_id, n`` current batch by batch; a text seen before is not counted again.

    Each day stores the digests of messages it saw first (``seen``) and its count deltas
    (``deltas``); the table is the sum of the deltas per id, merged on read, so
    a day costs work in proportion to that day only.
    """
    ledger = BatchLedger(spark, state_dir)
    seen_table, delta_table = f"{state_dir}/seen", f"{state_dir}/deltas"
    finished = ledger.done()
    for day in batch_keys(batches_dir):
        if day in finished:
            continue
        lines = read_batch(spark, batches_dir, day)
        seen = _stored(spark, seen_table, "digest binary", except_batch=day)
        with dropping_staged(spark):
            new = stage(M.message_fields(lines).select(_digest(), M.MESSAGE_ID).distinct(), "batch-digests")
            _store_partition(not_stored(new, seen, DIGEST), seen_table, day)
        fresh = spark.read.parquet(f"{seen_table}/batch={day}")
        _store_partition(M.count_message_ids(fresh), delta_table, day)
        ledger.record(day)
    deltas = _read_or_empty(spark, delta_table, "message_id string, n bigint, batch string")
    return deltas.groupBy(M.MESSAGE_ID).agg(F.sum("n").cast("bigint").alias("n"))


def max_temperature_upsert(spark: SparkSession, batches_dir: str, state_dir: str) -> DataFrame:
    """Keep yearly maxima of valid readings current batch by batch.

    Batches hold raw records (a ``line`` column). Each stores its own maxima, one row
    per year, and reading merges them, so a batch may arrive late or out of order.
    """
    from logflow.sources.weather import read_weather

    ledger = BatchLedger(spark, state_dir)
    finished = ledger.done()
    yearly = f"{state_dir}/yearly"
    for key in batch_keys(batches_dir):
        if key not in finished:
            part = read_weather(read_batch(spark, batches_dir, key))
            _store_partition(W.max_temperature(W.valid_readings(part)), yearly, key)
            ledger.record(key)
    return _read_or_empty(spark, yearly, "year string, max_temperature int") \
        .groupBy("year").agg(F.max("max_temperature").alias("max_temperature"))


def image_export_incremental(spark: SparkSession, batches_dir: str, state_dir: str) -> DataFrame:
    """Export images of each batch's new messages once; return ``message_sha256, n_bytes, sha256``.

    Digests of exported messages are remembered in ``state_dir/exported``; files go
    to ``state_dir/files/images`` named after the message digest. A batch is parsed once: its
    images are kept in the work folder until they are written and recorded.
    """
    ledger = BatchLedger(spark, state_dir)
    exported = f"{state_dir}/exported"
    finished = ledger.done()
    for day in batch_keys(batches_dir):
        if day in finished:
            continue
        before = _stored(spark, exported, "message_sha256 string", except_batch=day)
        fields = M.message_fields(read_batch(spark, batches_dir, day), extra={"encoded": I.encoded_image}) \
            .select(F.sha2(M.MESSAGE, 256).alias("message_sha256"), "encoded")
        with dropping_staged(spark):
            images = stage(I.drop_empty_images(I.decode_encoded(fields)).dropDuplicates(["message_sha256"]),
                           "batch-images")
            new = not_stored(images, before, "message_sha256") \
                .withColumn("name", F.concat(F.lit("image-"), F.col("message_sha256"), F.lit(".jpg")))
            write_binary_files(new.select("message_sha256", "name", I.CONTENT), f"{state_dir}/files",
                               subdir="images", mode="append")
            _store_partition(new.select("message_sha256"), exported, day)
        ledger.record(day)
    if not has_data(f"{state_dir}/files/images"):
        return spark.createDataFrame([], "message_sha256 string, n_bytes bigint, sha256 string")
    files = I.with_digest(read_binary_files(spark, f"{state_dir}/files/images"))
    digest = F.regexp_extract("name", r"^image-([0-9a-f]{64})\.jpg$", 1)
    return files.select(digest.alias("message_sha256"), "n_bytes", "sha256")
