"""Plain text outputs: one record per line, no header and no quoting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logflow.sources.text import read_lines


def write_messages(messages: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """One JSON document per line. Fails on an existing folder unless ``mode='overwrite'``."""
    messages.select("message").write.mode(mode).text(path)


def key_value_lines(df: DataFrame, key: str, value: str) -> DataFrame:
    """``key<TAB>value`` text, NULL keys written as ``null``, nothing escaped."""
    line = F.concat(F.coalesce(F.col(key).cast("string"), F.lit("null")), F.lit("\t"),
                    F.coalesce(F.col(value).cast("string"), F.lit("null")))
    return df.select(line.alias("value"))


def write_key_values(df: DataFrame, key: str, value: str, path: str,
                     mode: str = "errorifexists") -> None:
    """Write ``key<TAB>value`` lines as plain text (CSV would add quotes)."""
    key_value_lines(df, key, value).write.mode(mode).text(path)


def write_single_ordered_file(lines: DataFrame, order: list, path: str, text_col: str = "value",
                              mode: str = "overwrite") -> None:
    """Write ``text_col`` as one data file whose lines follow ``order``.

    Meant for small results such as yearly maxima: all rows pass through one task.
    """
    from logflow.operators.ordering import sort_by_key

    sort_by_key(lines, order, single_file=True).select(text_col).write.mode(mode).text(path)


def read_lines_in_order(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a single-file output with their 1-based line number ``pos``.

    Splits of one file are read in offset order, so increasing row ids follow
    the file; the numbering window only ever sees that one small file.
    """
    from pyspark.sql import Window

    lines = read_lines(spark, path).withColumn("_row", F.monotonically_increasing_id())
    pos = F.row_number().over(Window.orderBy("_row")).cast("bigint")
    return lines.select(pos.alias("pos"), "line")
