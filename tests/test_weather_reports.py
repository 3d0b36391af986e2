"""Weather reports against their SQL statement on DuckDB, plus the fixed examples."""

import pytest

from logflow.operators import weather as W
from logflow.queries import weather, weather_sql
from logflow.sources.weather import read_weather
from tests.oracle import as_multiset, run_sql

CASES = {
    "read_weather": weather_sql.READ_WEATHER,
    "drop_missing_readings": weather_sql.DROP_MISSING_READINGS,
    "drop_suspect_readings": weather_sql.DROP_SUSPECT_READINGS,
    "drop_malformed_readings": weather_sql.DROP_MALFORMED_READINGS,
    "count_malformed_readings": weather_sql.COUNT_MALFORMED_READINGS,
    "max_temperature_unfiltered": weather_sql.MAX_TEMPERATURE_UNFILTERED,
    "valid_readings": weather_sql.VALID_READINGS,
    "max_temperature_report": weather_sql.MAX_TEMPERATURE_REPORT,
    "max_temperature_by_station": weather_sql.MAX_TEMPERATURE_BY_STATION,
    "max_temperature_by_country": weather_sql.MAX_TEMPERATURE_BY_COUNTRY,
    "reading_quality_report": weather_sql.READING_QUALITY_REPORT,
    "quarantine_weather_records": weather_sql.QUARANTINE_WEATHER_RECORDS,
    "reading_anomalies": weather_sql.READING_ANOMALIES,
    "station_temperature_trend": weather_sql.STATION_TEMPERATURE_TREND,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_dir, scale, name):
    folder = f"{data_dir}/{scale}"
    got = as_multiset(getattr(weather, name)(spark, folder).collect())
    assert got == as_multiset(run_sql(folder, CASES[name]))


def test_export_is_one_ordered_file(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    rows = sorted(weather.max_temperature_export(spark, folder).collect(), key=lambda r: r.pos)
    expected = run_sql(folder, weather_sql.MAX_TEMPERATURE_REPORT)
    assert [r.line for r in rows] == [f"{y}\t{t}" for y, t in expected]


# Sample fixed-width records with negative, positive, missing,
# suspect and unsigned temperatures.
SAMPLE_RECORDS = [
    "0043011990999991950051518004+68750+023550FM-12+038299999V0203201N00261220001CN9999999N9-00111+99999999999",
    "0043011990999991950051518004+68750+023550FM-12+038299999V0203201N00261220001CN9999999N9+00111+99999999999",
    "0043011990999991950051518004+68750+023550FM-12+038299999V0203201N00261220001CN9999999N9+99991+99999999999",
    "0043011990999991950051518004+68750+023550FM-12+038299999V0203201N00261220001CN9999999N9+00112+99999999999",
    "0335999999433181957042302005+37950+139117SAO  +0004RJSN V02011359003150070356999999433201957010100005+353",
]


def test_fixed_examples(spark):
    df = spark.createDataFrame([(i, line) for i, line in enumerate(SAMPLE_RECORDS)], "record_id long, line string")
    parsed = read_weather(df, keep=("record_id",))
    rows = {r.record_id: (r.year, r.temperature, r.quality) for r in parsed.collect()}
    assert rows == {0: ("1950", -11, "1"), 1: ("1950", 11, "1"), 2: ("1950", 9999, "1"),
                    3: ("1950", 11, "2"), 4: ("1957", 1957, "0")}
    assert [r.record_id for r in W.drop_missing_readings(parsed).collect()] == [0, 1, 3, 4]
    assert [r.record_id for r in W.drop_suspect_readings(parsed).collect()] == [0, 1, 2, 4]
    assert [r.record_id for r in W.drop_malformed_readings(parsed).collect()] == [0, 1, 2, 3]
    assert W.count_malformed(parsed).collect()[0].malformed == 1
    assert [(r.year, r.max_temperature) for r in
            W.max_temperature(W.valid_readings(parsed)).collect()] == [("1950", 11)]


def test_golden_yearly_maxima(spark):
    base = SAMPLE_RECORDS[0]

    def record(year, raw):
        return base[:15] + year + base[19:87] + raw + base[92:]

    lines = [record("1950", "+0022"), record("1950", "-0011"), record("1950", "+9999"),
             record("1949", "+0111"), record("1949", "+0050")]
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "record_id long, line string")
    report = W.max_temperature(W.valid_readings(read_weather(df, keep=("record_id",)))).orderBy("year")
    assert [f"{r.year}\t{r.max_temperature}" for r in report.collect()] == ["1949\t111", "1950\t22"]


def test_quantiles_within_rank_tolerance(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    temps = {}
    for year, t in run_sql(folder, f"SELECT year, temperature FROM ({weather_sql._VALID})"):
        temps.setdefault(year, []).append(t)
    rows = weather.approx_temperature_quantiles(spark, folder).collect()
    assert {r.year for r in rows} == set(temps)
    for r in rows:
        values = sorted(temps[r.year])
        n = len(values)
        assert r.readings == n
        for q, got in ((0.5, r.p50), (0.95, r.p95)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert any(abs(rank - q * n) <= 0.01 * n + 1 for rank in ranks), (r.year, q)
