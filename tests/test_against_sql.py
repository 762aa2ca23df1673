"""Every query equals its DuckDB restatement, on the small and the odd tables."""

from datetime import date

import pytest

from shoreline import duckdb_sql as sql
from shoreline import queries as q
from support import assert_same, data_dir


def test_kpi_summary_of_the_latest_year(spark):
    landing = data_dir("sf0.001")
    assert_same(q.kpi_summary(spark, landing, date(2026, 8, 31)), sql.KPI_SUMMARY_SQL, landing)


def test_profile_versions_as_of_an_instant(spark):
    landing = data_dir("sf0.001")
    from datetime import datetime, timezone
    instant = datetime(2026, 1, 15, 12, 0, tzinfo=timezone.utc)
    df = q.profile_versions_as_of(spark, landing, instant)
    assert_same(df, sql.PROFILE_VERSIONS_AS_OF_SQL.format(as_of="TIMESTAMPTZ '2026-01-15 12:00:00+00'"),
                landing)
