"""Order-insensitive comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime
import math
from collections import Counter

import duckdb

RAW_TABLES = (
    "ridership_hourly",
    "day_calendar",
    "public_holidays",
    "station_coords",
    "export_lines",
    "export_column_maps",
    "station_service_periods",
    "export_row_counts",
)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "__float__") and not isinstance(v, (int, bool)):
        return round(float(v), 6)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_sql(con, sql: str) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(got: list[tuple], want: list[tuple], limit: int = 8) -> None:
    cg, cw = Counter(map(repr, got)), Counter(map(repr, want))
    if cg == cw:
        return
    only_got = list((cg - cw).elements())[:limit]
    only_want = list((cw - cg).elements())[:limit]
    raise AssertionError(
        f"rows differ: {len(got)} vs {len(want)}\nonly in Spark: {only_got}\nonly in SQL: {only_want}"
    )
