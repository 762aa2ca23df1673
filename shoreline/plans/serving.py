"""Dashboard data: headline figures, heat-map cells, map points, site pages."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, functions as F

from shoreline.functions.exprs import capitalize_label, rate_pct
from shoreline.functions.exprs import is_number

KPI_COLUMNS = [
    "total_locations", "total_samples", "algae_samples", "bloom_events", "bloom_rate_pct",
    "bacteria_samples", "bacteria_fails", "bacteria_fail_rate_pct",
]


def _kpi_aggregates() -> list[Column]:
    def total(col: str, name: str) -> Column:
        return F.coalesce(F.sum(col), F.lit(0)).cast("bigint").alias(name)
    return [
        F.count_distinct("id").alias("total_locations"),
        total("n_rows", "total_samples"),
        total("n_algae", "algae_samples"),
        total("n_blooms", "bloom_events"),
        total("n_bacteria", "bacteria_samples"),
        total("n_fails", "bacteria_fails"),
    ]


def _kpi_rates(df: DataFrame, *keys: str) -> DataFrame:
    return df.select(
        *keys, "total_locations", "total_samples", "algae_samples", "bloom_events",
        rate_pct(F.col("bloom_events"), F.col("algae_samples"), 1).alias("bloom_rate_pct"),
        "bacteria_samples", "bacteria_fails",
        rate_pct(F.col("bacteria_fails"), F.col("bacteria_samples"), 1).alias("bacteria_fail_rate_pct"))


def kpi_by_year(site_weeks: DataFrame) -> DataFrame:
    """Headline figures per calendar year (season bounds ignored)."""
    return _kpi_rates(site_weeks.groupBy("sample_year").agg(*_kpi_aggregates()), "sample_year")


def kpi_summary(site_weeks: DataFrame, as_of: date | Column | None = None) -> DataFrame:
    """Exactly one row of headline figures for the calendar year of ``as_of``.

    ``as_of`` defaults to today.
    """
    if as_of is None:
        as_of = F.current_date()
    elif not isinstance(as_of, Column):
        as_of = F.lit(as_of)
    year_rows = site_weeks.filter(F.col("sample_year") == F.year(as_of))
    return _kpi_rates(year_rows.agg(*_kpi_aggregates()))


def reliable_cells(mart: DataFrame, min_samples: int = 5,
                   tiers: tuple[str, ...] = ("medium", "high")) -> DataFrame:
    """Heat-map cells: confident tiers or enough samples; water type capitalised."""
    cols = [capitalize_label(F.col("water_type")).alias("water_type") if c == "water_type" else c
            for c in mart.columns]
    return mart.filter(F.col("confidence").isin(*tiers) | (F.col("n_samples") >= min_samples)).select(*cols)


def map_points(dim: DataFrame) -> DataFrame:
    """Sites with both coordinates present and numeric."""
    return dim.filter(is_number(F.col("latitude")) & is_number(F.col("longitude"))).select(
        "id", "name", "municipality", "county", F.col("nuts2_name").alias("region"),
        F.col("water_type_status_code").alias("water_type"), "latitude", "longitude")


def map_center(points: DataFrame) -> DataFrame:
    """Mean latitude and longitude of the map points, and their count."""
    return points.agg(F.avg("latitude").alias("center_latitude"),
                      F.avg("longitude").alias("center_longitude"),
                      F.count(F.lit(1)).alias("n_points"))


LATEST_SAMPLE_COLUMNS = [
    "taken_at", "algal_status_code", "ecoli_status_code", "enterococci_status_code",
    "is_bloom", "is_bacteria_fail", "is_bacteria_warning",
]


def latest_sample_per_site(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """The most recent sample of every current site that has samples.

    ``max_by`` has a partial phase, so even a site holding a large share of
    all samples is reduced map-side before the shuffle.
    """
    latest = fact.groupBy("id").agg(
        F.max_by(F.struct(*LATEST_SAMPLE_COLUMNS), F.col("taken_at")).alias("_s"))
    return latest.join(dim.select("id"), "id", "left_semi").select("id", *[F.col("_s")[c].alias(c) for c in LATEST_SAMPLE_COLUMNS])


def site_year_summary(site_weeks: DataFrame) -> DataFrame:
    """Per site and calendar year over every stored sample (orphans included)."""
    def total(col: str, name: str) -> Column:
        return F.sum(col).cast("bigint").alias(name)
    return site_weeks.groupBy("id", "sample_year").agg(
        total("n_rows", "n_samples"), total("n_algae", "algae_samples"),
        total("n_blooms", "n_blooms"), total("n_bacteria", "bacteria_samples"),
        total("n_fails", "n_bacteria_fails"), total("n_warnings", "n_bacteria_warnings"),
        F.min("first_taken_at").alias("first_taken_at"),
        F.max("last_taken_at").alias("last_taken_at"))
