"""Single jobs on folders of exported messages, each reading what an earlier job wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logflow.operators import dump as D
from logflow.operators import images as I
from logflow.operators import messages as M
from logflow.sinks.binary import write_binary_files
from logflow.sinks.text import write_key_values, write_messages
from logflow.sources.messages import read_message_files


def _fields(spark: SparkSession, source: str) -> DataFrame:
    return D.dump_fields(read_message_files(spark, source))


def _mode(overwrite: bool) -> str:
    return "overwrite" if overwrite else "errorifexists"


def dedupe_messages(spark: SparkSession, source: str, target: str, overwrite: bool = False) -> None:
    """Keep one request and one response per call id, as message lines."""
    kept = M.dedupe_messages(_fields(spark, source).select(M.MESSAGE, M.MESSAGE_ID, M.DIRECTION))
    write_messages(kept, target, _mode(overwrite))


def count_ids(spark: SparkSession, source: str, target: str, overwrite: bool = False) -> None:
    """Messages per call id, as ``id<TAB>n`` lines."""
    counts = M.count_message_ids(_fields(spark, source).select(M.MESSAGE_ID))
    write_key_values(counts, M.MESSAGE_ID, "n", target, _mode(overwrite))


def count_numbers(spark: SparkSession, source: str, target: str, overwrite: bool = False) -> None:
    """Requests per phone number, as ``number<TAB>n`` lines."""
    requests = _fields(spark, source).where(F.col(M.DIRECTION) == "IN")
    write_key_values(M.count_msisdn(requests.select(M.MSISDN)), M.MSISDN, "n", target, _mode(overwrite))


def export_images(spark: SparkSession, source: str, target: str, overwrite: bool = False) -> None:
    """Every non-empty image as its own file, named by the digest of its message."""
    images = I.drop_empty_images(I.decode_images(M.filter_with_id(read_message_files(spark, source))))
    name = F.concat(F.lit("image-"), F.sha2(F.col(M.MESSAGE), 256), F.lit(".jpg"))
    write_binary_files(images.select(name.alias("name"), I.CONTENT), target, mode=_mode(overwrite))


JOBS = {"dedupe-messages": dedupe_messages, "count-ids": count_ids, "count-numbers": count_numbers,
        "message-images": export_images}
