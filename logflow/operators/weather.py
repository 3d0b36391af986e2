"""Quality filters and aggregates over parsed weather readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logflow.functions.times import milliseconds_between
from logflow.operators.carry import with_previous
from logflow.sources.weather import station_key

MISSING = "+9999"
# Quality codes that pass; 2, 3, 6 and 7 mark suspect or erroneous values.
ACCEPTED_QUALITY = ("0", "1", "4", "5", "9")
WELL_FORMED = r"^[+-][0-9]{4}$"


def well_formed(raw=None):
    raw = F.col("temperature_raw") if raw is None else raw
    return F.coalesce(F.regexp_like(raw, F.lit(WELL_FORMED)), F.lit(False))


def missing():
    return F.col("temperature_raw") == MISSING


def accepted(quality: tuple[str, ...] = ACCEPTED_QUALITY):
    return F.coalesce(F.col("quality").isin(*quality), F.lit(False))


def drop_missing_readings(readings: DataFrame) -> DataFrame:
    """Drop readings whose raw temperature is the missing marker ``+9999``."""
    return readings.where(~F.coalesce(missing(), F.lit(False)))


def drop_suspect_readings(readings: DataFrame,
                          quality: tuple[str, ...] = ACCEPTED_QUALITY) -> DataFrame:
    """Keep readings whose quality code is one of ``quality``."""
    return readings.where(accepted(quality))


def drop_malformed_readings(readings: DataFrame) -> DataFrame:
    """Keep readings whose raw temperature is a sign and four digits."""
    return readings.where(well_formed())


def valid_readings(readings: DataFrame, quality: tuple[str, ...] = ACCEPTED_QUALITY) -> DataFrame:
    """Well-formed, not missing and with an accepted quality code."""
    return readings.where(well_formed() & (F.col("temperature_raw") != MISSING) & accepted(quality))


def count_malformed(readings: DataFrame) -> DataFrame:
    """One row: ``malformed``, readings whose temperature field is not well formed."""
    return readings.agg(F.count_if(~well_formed()).alias("malformed"))


def max_temperature(readings: DataFrame, keys=("year",)) -> DataFrame:
    """Largest ``temperature`` per key, combined partially before the shuffle."""
    return readings.groupBy(*keys).agg(F.max("temperature").alias("max_temperature"))


def quality_classes(readings: DataFrame) -> DataFrame:
    """Add ``class``: malformed, missing, suspect or valid, the first that applies."""
    return readings.withColumn(
        "class",
        F.when(~well_formed(), "malformed").when(missing(), "missing")
        .when(~accepted(), "suspect").otherwise("valid"))


def reading_quality_report(readings: DataFrame) -> DataFrame:
    """Per year: ``records`` and how many are valid, missing, suspect or malformed."""
    classed = quality_classes(readings)
    counts = [F.count_if(F.col("class") == c).alias(c)
              for c in ("valid", "missing", "suspect", "malformed")]
    return classed.groupBy("year").agg(F.count(F.lit(1)).alias("records"), *counts)


def max_temperature_by_country(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Per (country, year): largest valid temperature and matched stations contributing.

    Readings are first reduced to one row per (station, year), so the join to
    the station list sees at most stations x years rows whatever the data size.
    """
    per_station = max_temperature(readings, keys=("station", "year"))
    known = stations.where(F.col("country").isNotNull()) \
        .select(F.col("station_key").alias("station"), "country")
    matched = per_station.join(known, "station")
    return matched.groupBy("country", "year").agg(
        F.max("max_temperature").alias("max_temperature"),
        F.count(F.lit(1)).alias("stations"))


def archived_observations(records: DataFrame) -> DataFrame:
    """Typed observations, one per distinct record text, with the smallest ``record_id``.

    A number is NULL unless a sign and digits (for pressure, digits) fill its field, and where all
    digits are 9. ``observed_at`` is NULL for records without a possible date and time.
    """
    line = F.col("line")

    def number(start: int, length: int, sign: str = "[+-]") -> Column:
        text = F.substring(line, start, length)
        digits = length - bool(sign)
        return F.when(F.regexp_like(text, F.lit(f"^{sign}[0-9]{{{digits}}}$"))
                      & ~F.endswith(text, F.lit("9" * digits)), F.regexp_replace(text, r"^\+", "").cast("int"))

    time = F.substring(line, 16, 12)
    spelled = F.regexp_replace(time, "^(....)(..)(..)(..)(..)$", "$1-$2-$3 $4:$5:00")
    observed = F.when(F.regexp_like(time, F.lit("^[0-9]{12}$")), spelled.try_cast("timestamp_ntz"))
    return records.groupBy("line").agg(F.min("record_id").alias("record_id")).select(
        "record_id", station_key(line).alias("station"), observed.alias("observed_at"),
        (number(29, 6) / 1000).alias("latitude"), (number(35, 7) / 1000).alias("longitude"),
        number(47, 5).alias("elevation_m"), number(88, 5).alias("temperature"),
        F.substring(line, 93, 1).alias("quality"), number(94, 5).alias("dew_point"),
        number(100, 5, "").alias("pressure"))


def daily_means(observations: DataFrame) -> DataFrame:
    """``station, day, mean``: the mean of each day's valid temperatures."""
    valid = F.col("temperature").isNotNull() & accepted()
    return observations.where(valid).groupBy("station", F.to_date("observed_at").alias("day")) \
        .agg(F.avg("temperature").alias("mean"))


def monthly_means(daily: DataFrame) -> DataFrame:
    """``station, year, month, mean``: the mean of a month's daily means, each day weighing the same."""
    return daily.groupBy("station", F.year("day").alias("year"), F.month("day").alias("month")).agg(F.avg("mean").alias("mean"))


def climate_normals(monthly: DataFrame, period_start: int = 1991, period_years: int = 30) -> DataFrame:
    """``station, month, period_start, years, normal``: means of the monthly means of adjoining periods."""
    period = F.col("year") - F.pmod(F.col("year") - period_start, F.lit(period_years))
    return monthly.groupBy("station", "month", period.alias("period_start")) \
        .agg(F.count("*").alias("years"), F.avg("mean").alias("normal"))


def carry_forward(observations: DataFrame) -> DataFrame:
    """Each observation with the last valid temperature of its station up to then, and its age in minutes.

    A valid observation keeps its own. Before a station's first valid one there is none.
    """
    valid = F.col("temperature").isNotNull() & accepted()
    own = F.when(valid, F.struct("temperature", "observed_at"))
    last = F.coalesce(own, F.col("earlier"))
    rows = observations.select("record_id", "station", "observed_at", "temperature", "quality")
    return with_previous(rows, ["station"], ["observed_at", "record_id"], own, "earlier").select(
        "record_id", "station", "observed_at", last["temperature"].alias("temperature"),
        F.floor(milliseconds_between(last["observed_at"], F.col("observed_at")) / 60_000).alias("age_minutes"))


def station_coverage(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """First and last year with a valid reading beside each station's listed period of record.

    ``years_before`` and ``years_after`` are positive for readings outside the listed period.
    Stations found on one side only keep NULLs for the other.
    """
    years = readings.where(F.regexp_like("year", F.lit("^[0-9]{4}$"))).groupBy("station").agg(
        F.min("year").cast("int").alias("first_year"), F.max("year").cast("int").alias("last_year"))
    listed = stations.select(F.col("station_key").alias("station"), "begin_date", "end_date")
    return years.join(listed, "station", "full").select(
        "station", "first_year", "last_year", "begin_date", "end_date",
        (F.year("begin_date") - F.col("first_year")).alias("years_before"),
        (F.col("last_year") - F.year("end_date")).alias("years_after"))


def reading_anomalies(readings: DataFrame, min_readings: int = 30,
                      threshold: float = 4.0) -> DataFrame:
    """Readings more than ``threshold`` standard deviations from their (station, month) mean.

    The statistics have at most stations x 12 rows. They are computed in the
    same plan, so adaptive execution measures them at run time and broadcasts
    them when small, keeping a shuffle join (with skew splitting for a station
    that holds a large share of the records) when not.
    """
    stats = readings.groupBy("station", "month").agg(
        F.count(F.lit(1)).alias("_n"),
        F.avg("temperature").alias("_mean"),
        F.stddev_pop("temperature").alias("_sd"),
    ).where((F.col("_n") >= min_readings) & (F.col("_sd") > 0))
    joined = readings.join(stats, ["station", "month"])
    z = (F.col("temperature") - F.col("_mean")) / F.col("_sd")
    return joined.withColumn("z", z).where(F.abs(F.col("temperature") - F.col("_mean"))
                                           > F.lit(threshold) * F.col("_sd")) \
        .select("record_id", "station", "temperature", "z")


def temperature_trend(yearly: DataFrame, min_years: int = 20) -> DataFrame:
    """Least-squares slope of each station's yearly maximum and its fitted value at 2000."""
    year = F.col("year").cast("double")
    peak = F.col("max_temperature").cast("double")
    fitted = F.regr_intercept(peak, year) + F.regr_slope(peak, year) * F.lit(2000.0)
    return yearly.groupBy("station").agg(
        F.count(F.lit(1)).alias("years"),
        F.regr_slope(peak, year).alias("slope"),
        fitted.alias("fitted_2000"),
    ).where(F.col("years") >= min_years)


def temperature_quantiles(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per year: reading count and approximate median and 95th percentile."""
    q = F.percentile_approx("temperature", [0.5, 0.95], accuracy)
    return readings.groupBy("year").agg(F.count(F.lit(1)).alias("readings"), q.alias("_q")) \
        .select("year", "readings", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))
