"""Site-week statistics and each region's effective bathing season.

Everything downstream of the fact starts from ``site_week_stats``: one row
per site, calendar year and ISO week with the counts the marts need.  The
aggregate has a map-side partial phase, so a heavily sampled site is reduced
to at most 54 rows per year before any shuffle or join, and the join to the
dimension then moves sites x weeks rows instead of samples.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from shoreline.functions.exprs import count_where, round_to_int_half_even

REGION = "nuts2_name"
WATER_TYPE = "water_type_status_code"


def site_week_stats(fact: DataFrame) -> DataFrame:
    """Per (id, sample_year, sample_week): sample and event counts."""
    observed = F.col("has_algae_data") | F.col("has_bacteria_data")
    return fact.groupBy("id", "sample_year", "sample_week").agg(
        F.count(F.lit(1)).alias("n_rows"),
        count_where(observed).alias("n_observed"),
        count_where(F.col("has_algae_data")).alias("n_algae"),
        count_where(F.col("is_bloom")).alias("n_blooms"),
        count_where(F.col("has_bacteria_data")).alias("n_bacteria"),
        count_where(F.col("is_bacteria_fail")).alias("n_fails"),
        count_where(F.col("is_bacteria_warning")).alias("n_warnings"),
        F.min("taken_at").alias("first_taken_at"),
        F.max("taken_at").alias("last_taken_at"))


def attach_sites(stats: DataFrame, dim: DataFrame) -> DataFrame:
    """Inner join of site statistics to the dimension on id.

    Unknown sites drop out; a site with two dimension rows counts twice.
    """
    return stats.join(dim.select("id", REGION, WATER_TYPE), "id")


def week_histogram(site_weeks: DataFrame) -> DataFrame:
    """Per region, water type and week: observed samples and event counts."""
    return site_weeks.groupBy(REGION, WATER_TYPE, "sample_week").agg(
        F.sum("n_observed").alias("n_observed"),
        F.sum("n_blooms").alias("n_blooms"),
        F.sum("n_fails").alias("n_fails"))


def _bounds_from(per_group: DataFrame) -> DataFrame:
    keyed = F.col(REGION).isNotNull() & F.col(WATER_TYPE).isNotNull()
    extension = F.when(keyed, F.greatest(F.coalesce("last_bloom", F.lit(0)),
                                         F.coalesce("last_fail", F.lit(0)))).otherwise(F.lit(0))
    return per_group.select(
        REGION, WATER_TYPE,
        F.col("p10").alias("effective_start_week"),
        (F.greatest(F.col("p90"), extension) + 1).cast("int").alias("effective_end_week"),
        F.col("n_samples").cast("bigint").alias("n_samples"))


def effective_season_bounds(site_weeks: DataFrame, low: float = 0.1, high: float = 0.9) -> DataFrame:
    """Start and end ISO week per region and water type, all years pooled.

    Percentiles of ``sample_week`` over observed samples are exact and
    linearly interpolated, computed from the week histogram (at most 54
    distinct values per group) with ``percentile``'s frequency argument.
    The end is one week after the latest of the high percentile, the last
    bloom and the last bacteria failure; groups with a NULL key get no event
    extension.  Groups without observed samples have no row.
    """
    hist = week_histogram(site_weeks).filter(F.col("n_observed") > 0)
    per_group = hist.groupBy(REGION, WATER_TYPE).agg(
        F.sum("n_observed").alias("n_samples"),
        round_to_int_half_even(F.percentile("sample_week", low, F.col("n_observed"))).alias("p10"),
        round_to_int_half_even(F.percentile("sample_week", high, F.col("n_observed"))).alias("p90"),
        F.max(F.when(F.col("n_blooms") > 0, F.col("sample_week"))).alias("last_bloom"),
        F.max(F.when(F.col("n_fails") > 0, F.col("sample_week"))).alias("last_fail"))
    return _bounds_from(per_group)

