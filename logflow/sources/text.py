"""Text folders: one row per line of every data file.

Files whose names start with ``_`` or ``.`` (job markers, checksums) are
skipped, and compressed files are decompressed by their extension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Column ``line``, without its newline; blank lines are rows with empty text."""
    return spark.read.text(path).withColumnRenamed("value", "line")
