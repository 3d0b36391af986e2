"""Reports that write files and read them back: messages, key/value text and binaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logflow.operators import images as I
from logflow.operators import messages as M
from logflow.plans import log_analytics as LA
from logflow.plans import log_jobs as J
from logflow.queries.logs import log_lines
from logflow.session import fresh_work_dir
from logflow.sinks import binary as B
from logflow.sinks import text as T
from logflow.sources.text import read_lines
from logflow.tables import BINARY_BLOBS, load_table, spread, stage


def write_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``message``: extracted messages saved as JSON lines and read back."""
    out = fresh_work_dir(spark, "messages")
    T.write_messages(J.extract_messages(log_lines(spark, tables_dir)), out)
    return read_lines(spark, out).select(F.col("line").alias(M.MESSAGE))


def write_key_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line``: per-id counts saved as ``id<TAB>n`` text and read back."""
    out = fresh_work_dir(spark, "id-counts")
    T.write_key_values(J.count_message_ids(log_lines(spark, tables_dir)), M.MESSAGE_ID, "n", out)
    return read_lines(spark, out)


def _blobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(load_table(spark, tables_dir, BINARY_BLOBS))


def _blob_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Names carry the row id, so equal names or equal bytes still give two files.
    name = F.concat(F.lit("blob-"), F.col("blob_id").cast("string"), F.lit(".jpg"))
    return _blobs(spark, tables_dir).select(name.alias("name"), "content")


def write_binary_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``bytes``: total size of the per-task concatenated files."""
    out = fresh_work_dir(spark, "binary-parts")
    B.write_binary_parts(_blobs(spark, tables_dir).select("content"), out)
    files = spark.read.format("binaryFile").load(out)
    return files.agg(F.coalesce(F.sum("length"), F.lit(0)).cast("bigint").alias("bytes"))


def write_binary_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``n_bytes, sha256`` of each written file, one per non-empty row."""
    out = fresh_work_dir(spark, "binary-files")
    B.write_binary_files(_blob_files(spark, tables_dir), out, subdir="images")
    return I.with_digest(B.read_binary_files(spark, f"{out}/images")).select("n_bytes", "sha256")


def write_binary_compressed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``n_bytes, sha256`` of each gzip file's decompressed bytes."""
    out = fresh_work_dir(spark, "binary-gzip")
    B.write_binary_files(_blob_files(spark, tables_dir), out, subdir="images", codec="gzip")
    files = B.read_binary_files(spark, f"{out}/images") \
        .where(F.col("name").endswith(".jpg.gz"))
    return I.with_digest(files.withColumn(I.CONTENT, B.gunzip(F.col(I.CONTENT)))) \
        .select("n_bytes", "sha256")


def export_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``message_id, name, n_bytes, sha256`` of one JPEG file per deduplicated image."""
    out = fresh_work_dir(spark, "images")
    deduped = stage(J.dedupe_messages(log_lines(spark, tables_dir)), "deduped-messages")
    return LA.export_images(deduped, out)


def distinct_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``sha256, n_bytes, messages``: exported images grouped by content."""
    files = export_images(spark, tables_dir)
    return files.groupBy("sha256").agg(F.max("n_bytes").alias("n_bytes"),
                                       F.count(F.lit(1)).alias("messages"))


def log_analytics_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``output, rows`` for the five outputs of one full log analysis run."""
    out = fresh_work_dir(spark, "log-analytics")
    return LA.run_log_analytics(log_lines(spark, tables_dir), out)
