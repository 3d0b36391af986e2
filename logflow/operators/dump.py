"""Exported JSON message files: one message per line, some ending in a tab.

An earlier extraction run wrote these files; its dedup step left a tab (an
empty value) after each line. Lines are loaded as they are, minus that tab.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logflow.functions import json_fields as jf
from logflow.operators import messages as M


def without_trailing_tab(line):
    return F.when(F.endswith(line, F.lit("\t")),
                  F.substring(line, F.lit(1), F.length(line) - 1)).otherwise(line)


def with_validity(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``message`` (the line minus one trailing tab) and its variant ``message_json``."""
    text = without_trailing_tab(F.col(line_col))
    return lines.withColumn(M.MESSAGE, text).withColumn(M.MESSAGE_JSON, jf.parse(F.col(M.MESSAGE)))


def read_messages(lines: DataFrame, on_error: str = "drop", line_col: str = "line") -> DataFrame:
    """Valid JSON lines, as loaded; invalid ones are skipped or fail the job."""
    df = with_validity(lines, line_col)
    if on_error == "fail":
        df = df.withColumn(M.MESSAGE_JSON, F.when(
            F.col(M.MESSAGE_JSON).isNull(),
            F.raise_error(F.concat(F.lit("not a JSON line: "), F.left(F.col(line_col), F.lit(200))))
        ).otherwise(F.col(M.MESSAGE_JSON)))
    elif on_error != "drop":
        raise ValueError("on_error must be 'drop' or 'fail'")
    return df.where(F.col(M.MESSAGE_JSON).isNotNull())


def quarantine(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Lines that are not valid JSON, exactly as stored."""
    return with_validity(lines, line_col).where(F.col(M.MESSAGE_JSON).isNull()).drop(
        M.MESSAGE, M.MESSAGE_JSON)


def dump_fields(messages: DataFrame) -> DataFrame:
    """Messages with a payload id, with ``message_id``, ``direction`` and ``msisdn``."""
    value = F.col(M.MESSAGE_JSON)
    df = M.filter_with_id(messages)
    return df.withColumn(M.DIRECTION, jf.direction(value)) \
        .withColumn(M.MSISDN, jf.msisdn(value))
