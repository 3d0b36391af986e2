"""Run the SQL statement of a report on DuckDB over the Parquet tables of a folder."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = ("rpc_log_lines", "rpc_message_dump", "weather_records", "weather_stations",
          "binary_blobs")


def run_sql(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con.execute(sql).fetchall()


def _norm(value):
    if isinstance(value, float):
        return round(value, 6) if math.isfinite(value) else value
    return value


def as_multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)
