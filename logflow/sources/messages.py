"""Folders of exported JSON message lines, as an earlier extraction run wrote them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logflow.operators.dump import read_messages
from logflow.sources.text import read_lines


def read_message_files(spark: SparkSession, path: str, on_error: str = "drop") -> DataFrame:
    """``line, message``: valid JSON lines, minus one trailing tab.

    Lines that are not JSON are skipped, or stop the job when ``on_error='fail'``.
    The parsed variant stays in ``message_json`` for the operators that follow.
    """
    return read_messages(read_lines(spark, path), on_error=on_error)
