"""The weather reports stated as SQL over the raw tables, for DuckDB.

Each constant computes the same rows as the function of the same name in
:mod:`logflow.queries.weather`, straight from ``weather_records.line``.
"""

_PARSED = """
    SELECT record_id, line,
           substring(line, 16, 4) AS year,
           substring(line, 88, 5) AS temperature_raw,
           CASE WHEN regexp_full_match(substring(line, 88, 5), '[+-]?[0-9]+')
                THEN TRY_CAST(substring(line, 88, 5) AS INTEGER) END AS temperature,
           substring(line, 93, 1) AS quality,
           substring(line, 5, 6) || '-' || substring(line, 11, 5) AS station,
           substring(line, 20, 2) AS month
    FROM weather_records
"""

_VALID = f"""
    SELECT * FROM ({_PARSED})
    WHERE regexp_full_match(temperature_raw, '[+-][0-9]{{4}}')
      AND temperature_raw <> '+9999' AND quality IN ('0', '1', '4', '5', '9')
"""

READ_WEATHER = f"SELECT record_id, year, temperature_raw, temperature, quality FROM ({_PARSED})"

DROP_MISSING_READINGS = f"""
    SELECT record_id, year, temperature_raw, temperature, quality FROM ({_PARSED})
    WHERE temperature_raw <> '+9999'
"""

DROP_SUSPECT_READINGS = f"""
    SELECT record_id, year, temperature_raw, temperature, quality FROM ({_PARSED})
    WHERE quality IN ('0', '1', '4', '5', '9')
"""

DROP_MALFORMED_READINGS = f"""
    SELECT record_id, year, temperature_raw, temperature, quality FROM ({_PARSED})
    WHERE regexp_full_match(temperature_raw, '[+-][0-9]{{4}}')
"""

COUNT_MALFORMED_READINGS = f"""
    SELECT count(*) FILTER (WHERE NOT regexp_full_match(temperature_raw, '[+-][0-9]{{4}}'))
           AS malformed
    FROM ({_PARSED})
"""

MAX_TEMPERATURE_UNFILTERED = f"""
    SELECT year, max(temperature) AS max_temperature FROM ({_PARSED})
    WHERE temperature IS NOT NULL GROUP BY year
"""

VALID_READINGS = f"SELECT record_id, station, year, temperature, quality FROM ({_VALID})"

MAX_TEMPERATURE_REPORT = f"""
    SELECT year, max(temperature) AS max_temperature FROM ({_VALID}) GROUP BY year ORDER BY year
"""

MAX_TEMPERATURE_BY_STATION = f"""
    SELECT station, year, max(temperature) AS max_temperature, count(*) AS readings
    FROM ({_VALID}) GROUP BY station, year
"""

MAX_TEMPERATURE_BY_COUNTRY = f"""
    SELECT s.country, v.year, max(v.temperature) AS max_temperature,
           count(DISTINCT v.station) AS stations
    FROM ({_VALID}) v JOIN weather_stations s ON v.station = s.station_key
    WHERE s.country IS NOT NULL
    GROUP BY s.country, v.year
"""

READING_QUALITY_REPORT = f"""
    WITH c AS (
        SELECT year,
               CASE WHEN NOT regexp_full_match(temperature_raw, '[+-][0-9]{{4}}') THEN 'malformed'
                    WHEN temperature_raw = '+9999' THEN 'missing'
                    WHEN quality NOT IN ('0', '1', '4', '5', '9') THEN 'suspect'
                    ELSE 'valid' END AS class
        FROM ({_PARSED}))
    SELECT year, count(*) AS records,
           count(*) FILTER (WHERE class = 'valid') AS valid,
           count(*) FILTER (WHERE class = 'missing') AS missing,
           count(*) FILTER (WHERE class = 'suspect') AS suspect,
           count(*) FILTER (WHERE class = 'malformed') AS malformed
    FROM c GROUP BY year
"""

QUARANTINE_WEATHER_RECORDS = f"""
    SELECT record_id, line FROM ({_PARSED})
    WHERE NOT regexp_full_match(temperature_raw, '[+-][0-9]{{4}}')
"""

READING_ANOMALIES = f"""
    WITH v AS ({_VALID}),
    s AS (SELECT station, month, count(*) AS n, avg(temperature) AS mean,
                 stddev_pop(temperature) AS sd
          FROM v GROUP BY station, month HAVING count(*) >= 30 AND stddev_pop(temperature) > 0)
    SELECT v.record_id, v.station, v.temperature, (v.temperature - s.mean) / s.sd AS z
    FROM v JOIN s USING (station, month)
    WHERE abs(v.temperature - s.mean) > 4 * s.sd
"""

STATION_TEMPERATURE_TREND = f"""
    WITH y AS (SELECT station, CAST(year AS DOUBLE) AS yr, max(temperature) AS peak
               FROM ({_VALID}) GROUP BY station, year)
    SELECT station, count(*) AS years, regr_slope(peak, yr) AS slope,
           regr_intercept(peak, yr) + regr_slope(peak, yr) * 2000 AS fitted_2000
    FROM y GROUP BY station HAVING count(*) >= 20
"""
