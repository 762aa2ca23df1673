"""Helpers for comparing Spark results with DuckDB statements."""

from __future__ import annotations

import math
import os
from datetime import date, datetime, timezone

import duckdb

LANDED_TABLES = ["water_results", "water_profiles", "feed_responses", "geo_municipalities",
                 "municipality_aliases"]


def data_dir(scale: str) -> str:
    """Folder of one scale of the landed tables, under ``$TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_rows(sql: str, landing_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LANDED_TABLES:
        path = os.path.join(landing_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value):
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        return ("ts", value.isoformat())
    if isinstance(value, date):
        return ("d", value.isoformat())
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("f", round(value, 9))
    if isinstance(value, bool):
        return ("b", value)
    if isinstance(value, int):
        return ("f", float(value))
    if value is None:
        return ("null",)
    return ("s", str(value))


def normalised(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=repr)


def spark_rows(df, drop: tuple[str, ...] = ()) -> tuple[list[str], list[tuple]]:
    cols = [c for c in df.columns if c not in drop]
    return cols, [tuple(r) for r in df.select(*cols).collect()]


def assert_same(df, sql: str, landing_dir: str, drop: tuple[str, ...] = ()) -> int:
    """Spark result equals the DuckDB statement as a multiset of rows."""
    s_cols, s_rows = spark_rows(df, drop)
    d_cols, d_rows = duck_rows(sql, landing_dir)
    assert s_cols == d_cols, (s_cols, d_cols)
    a, b = normalised(s_rows), normalised(d_rows)
    if a != b:
        only_s = [r for r in a if r not in b][:5]
        only_d = [r for r in b if r not in a][:5]
        raise AssertionError(f"{len(a)} vs {len(b)} rows; spark only {only_s}; duckdb only {only_d}")
    return len(a)
