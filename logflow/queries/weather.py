"""Reports over fixed-width weather records (``weather_records``, ``weather_stations``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logflow.operators import weather as W
from logflow.operators.change_points import change_points
from logflow.operators.stations import nearest_stations as find_nearest
from logflow.session import fresh_work_dir
from logflow.plans.weather_jobs import export_yearly_maxima
from logflow.sinks.text import read_lines_in_order
from logflow.sources.weather import MONTH, field, read_weather as parse_records, station_key
from logflow.tables import WEATHER_RECORDS, WEATHER_STATIONS, load_table, spread, stage


def records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(load_table(spark, tables_dir, WEATHER_RECORDS))


def read_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``record_id, year, temperature_raw, temperature, quality`` for every record."""
    return parse_records(records(spark, tables_dir), keep=("record_id",))


def drop_missing_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.drop_missing_readings(read_weather(spark, tables_dir))


def drop_suspect_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.drop_suspect_readings(read_weather(spark, tables_dir))


def drop_malformed_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.drop_malformed_readings(read_weather(spark, tables_dir))


def count_malformed_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``malformed``: records whose temperature field is not a sign and four digits."""
    return W.count_malformed(read_weather(spark, tables_dir))


def max_temperature_unfiltered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``year, max_temperature`` over every parsed temperature, markers included."""
    parsed = read_weather(spark, tables_dir).where(F.col("temperature").isNotNull())
    return W.max_temperature(parsed)


def _valid_with_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = records(spark, tables_dir)
    parsed = parse_records(raw, keep=("record_id", "line"))
    return W.valid_readings(parsed).withColumn("station", station_key(F.col("line")))


def valid_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``record_id, station, year, temperature, quality`` of valid readings."""
    return _valid_with_line(spark, tables_dir) \
        .select("record_id", "station", "year", "temperature", "quality")


def max_temperature_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``year, max_temperature`` over valid readings, ordered by year."""
    return W.max_temperature(valid_readings(spark, tables_dir)).orderBy("year")


def max_temperature_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``pos, line``: the yearly maxima written as one ordered tab-separated file, read back."""
    out = fresh_work_dir(spark, "max-temperature")
    export_yearly_maxima(W.max_temperature(valid_readings(spark, tables_dir)), out)
    return read_lines_in_order(spark, out)


def max_temperature_by_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``station, year, max_temperature, readings`` of valid readings."""
    valid = valid_readings(spark, tables_dir)
    return valid.groupBy("station", "year").agg(
        F.max("temperature").alias("max_temperature"),
        F.count(F.lit(1)).alias("readings"))


def max_temperature_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``country, year, max_temperature, stations`` using the station list."""
    stations = load_table(spark, tables_dir, WEATHER_STATIONS)
    return W.max_temperature_by_country(valid_readings(spark, tables_dir), stations)


def reading_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``year, records, valid, missing, suspect, malformed``."""
    return W.reading_quality_report(read_weather(spark, tables_dir))


def quarantine_weather_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``record_id, line`` of records with an unreadable temperature, saved to their own folder."""
    raw = records(spark, tables_dir)
    parsed = parse_records(raw, keep=("record_id", "line"))
    bad = parsed.where(~W.well_formed()).select("record_id", "line")
    out = fresh_work_dir(spark, "weather-quarantine")
    bad.write.parquet(out)
    return spark.read.parquet(out)


def approx_temperature_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``year, readings, p50, p95`` of valid temperatures."""
    return W.temperature_quantiles(valid_readings(spark, tables_dir))


def station_temperature_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``station, years, slope, fitted_2000`` for stations with at least 20 years."""
    return W.temperature_trend(max_temperature_by_station(spark, tables_dir))


def reading_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``record_id, station, temperature, z`` of readings far from their station-month mean."""
    valid = _valid_with_line(spark, tables_dir).withColumn("month", field(F.col("line"), MONTH))
    return W.reading_anomalies(valid)


def station_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Years with valid readings per station, compared with the station list."""
    return W.station_coverage(valid_readings(spark, tables_dir),
                              load_table(spark, tables_dir, WEATHER_STATIONS))


def observation_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed observations stored by year and read back; undated records go to their own folder."""
    out = fresh_work_dir(spark, "observations")
    found = stage(W.archived_observations(records(spark, tables_dir)), "parsed-observations")
    found.where(F.col("observed_at").isNull()).write.parquet(f"{out}/quarantine")
    # Rebalancing gathers each year in few files, and splits years that are large.
    found.where(F.col("observed_at").isNotNull()).withColumn("year", F.year("observed_at")).hint("rebalance", "year") \
        .write.partitionBy("year").parquet(f"{out}/observations")
    return spark.read.schema(found.schema).parquet(f"{out}/observations").select(found.columns)


def carry_forward(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``record_id, station, observed_at, temperature, age_minutes``: gaps filled with the last valid reading."""
    return W.carry_forward(observation_archive(spark, tables_dir))


def nearest_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``record_id, station, nearest_station, distance_km`` of observations by unlisted stations."""
    return find_nearest(observation_archive(spark, tables_dir), load_table(spark, tables_dir, WEATHER_STATIONS))


def temperature_change_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``station, year, level_before, level_after``: shifts in the level of the yearly maxima."""
    return change_points(max_temperature_by_station(spark, tables_dir))


def climate_normals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``station, month, period_start, years, normal``, with the daily and monthly means in tables of their own."""
    out = fresh_work_dir(spark, "climate")
    W.daily_means(observation_archive(spark, tables_dir)).write.parquet(f"{out}/daily")
    W.monthly_means(spark.read.parquet(f"{out}/daily")).write.parquet(f"{out}/monthly")
    W.climate_normals(spark.read.parquet(f"{out}/monthly")).write.parquet(f"{out}/normals")
    return spark.read.parquet(f"{out}/normals")
