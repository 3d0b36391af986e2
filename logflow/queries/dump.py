"""Reports over exported JSON message files (``rpc_message_dump``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logflow.functions.json_text import canonical_text_columns
from logflow.operators import dump as D
from logflow.operators import images as I
from logflow.operators import messages as M
from logflow.operators.profile import path_profile
from logflow.session import fresh_work_dir
from logflow.sinks.binary import read_binary_files, write_binary_files
from logflow.tables import MESSAGE_DUMP, load_table, spread


def dump_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(load_table(spark, tables_dir, MESSAGE_DUMP))


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.read_messages(dump_lines(spark, tables_dir))


def read_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``dump_id, message``: valid JSON lines without their trailing tab."""
    return _messages(spark, tables_dir).select("dump_id", M.MESSAGE)


def quarantine_bad_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``dump_id, line`` of lines that are not JSON, saved to their own folder."""
    bad = D.quarantine(dump_lines(spark, tables_dir)).select("dump_id", "line")
    out = fresh_work_dir(spark, "message-quarantine")
    bad.write.parquet(out)
    return spark.read.parquet(out)


def normalize_dump_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``dump_id, message``: valid object lines rewritten compactly, key order kept."""
    valid = _messages(spark, tables_dir).where(
        F.regexp_like(F.col(M.MESSAGE), F.lit(r"^[ \t\n\r]*\{")))
    staged = valid.withColumnRenamed(M.MESSAGE, "_loaded")
    return canonical_text_columns(staged, "_loaded", M.MESSAGE_JSON, M.MESSAGE) \
        .select("dump_id", M.MESSAGE)


def _fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.dump_fields(_messages(spark, tables_dir))


def dedupe_message_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``direction, message_id, message``: smallest loaded text per (direction, id)."""
    fields = _fields(spark, tables_dir).select(M.MESSAGE, M.MESSAGE_ID, M.DIRECTION)
    return M.dedupe_messages(fields)


def count_message_dump_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``message_id, n``: exported lines per call id, repeated lines included."""
    return M.count_message_ids(_fields(spark, tables_dir).select(M.MESSAGE_ID))


def dump_msisdn_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``msisdn, n``: request lines per phone number, without dedup."""
    requests = _fields(spark, tables_dir).where(F.col(M.DIRECTION) == "IN")
    return M.count_msisdn(requests.select(M.MSISDN))


def dump_subscriber_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``msisdn, n``: unique requests per phone number in exported messages."""
    fields = _fields(spark, tables_dir).select(M.MESSAGE, M.MESSAGE_ID, M.DIRECTION, M.MSISDN)
    deduped = M.dedupe_messages(fields, extra=(M.MSISDN,))
    return M.count_msisdn(deduped.where(F.col(M.DIRECTION) == "IN"))


def distinct_dump_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``message``: distinct loaded texts, byte for byte."""
    return M.distinct_messages(_messages(spark, tables_dir))


def export_dump_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``dump_id, name, n_bytes, sha256`` of one written file per non-empty image."""
    with_id = M.filter_with_id(_messages(spark, tables_dir))
    images = I.drop_empty_images(I.decode_images(with_id)) \
        .select("dump_id", F.concat(F.lit("image-"), F.col("dump_id").cast("string"),
                                    F.lit(".jpg")).alias("name"), I.CONTENT)
    out = fresh_work_dir(spark, "dump-images")
    write_binary_files(images, out, subdir="images")
    # The file name carries the row id, so the files need no join back to the rows.
    written = I.with_digest(read_binary_files(spark, f"{out}/images"))
    dump_id = F.regexp_extract("name", r"^image-([0-9]+)\.jpg$", 1).try_cast("bigint")
    return written.select(dump_id.alias("dump_id"), "name", "n_bytes", "sha256")


def message_path_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``path, json_type, messages``: JSON paths and value types across exported messages."""
    return path_profile(_messages(spark, tables_dir))
