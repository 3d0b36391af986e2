"""Fixed-width weather records.

Positions are 1-based characters of the record: year 16-19, air temperature
88-92 (a sign and four digits, tenths of a degree), its quality code 93, USAF
station code 5-10, WBAN code 11-15 and month 20-21. Fields past the end of a
short record come out empty or shortened.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

YEAR = (16, 4)
TEMPERATURE = (88, 5)
QUALITY = (93, 1)
USAF = (5, 6)
WBAN = (11, 5)
MONTH = (20, 2)


def field(line, position: tuple[int, int]):
    return F.substring(line, position[0], position[1])


def signed_integer(text):
    """``text`` as an integer when it is an optional sign and digits, else NULL."""
    return F.when(F.regexp_like(text, F.lit(r"^[+-]?[0-9]+$")),
                  F.regexp_replace(text, r"^\+", "").try_cast("int"))


def read_weather(records: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse every record into ``year, temperature_raw, temperature, quality``; nothing is dropped."""
    line = F.col(line_col)
    raw = field(line, TEMPERATURE)
    return records.select(
        *keep,
        field(line, YEAR).alias("year"),
        raw.alias("temperature_raw"),
        signed_integer(raw).alias("temperature"),
        field(line, QUALITY).alias("quality"),
    )


def station_key(line):
    """``<usaf>-<wban>`` of a record."""
    return F.concat(field(line, USAF), F.lit("-"), field(line, WBAN))


def read_weather_text(spark: SparkSession, path: str) -> DataFrame:
    """Records from text files (one per line, compressed files included), parsed."""
    return read_weather(spark.read.text(path).withColumnRenamed("value", "line"), keep=("line",))
