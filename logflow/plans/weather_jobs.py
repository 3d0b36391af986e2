"""The yearly maximum temperature job over fixed-width weather records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logflow.operators import weather as W
from logflow.sinks.text import key_value_lines, write_single_ordered_file


def yearly_maxima(readings: DataFrame) -> DataFrame:
    """``year, max_temperature`` over valid readings; years without one have no row."""
    return W.max_temperature(W.valid_readings(readings))


def export_yearly_maxima(report: DataFrame, target: str) -> None:
    """Replace ``target`` with one file of ``year<TAB>max`` lines in ascending year order."""
    lines = key_value_lines(report, "year", "max_temperature") \
        .withColumn("_year", F.split("value", "\t")[0])
    write_single_ordered_file(lines, ["_year"], target, mode="overwrite")
