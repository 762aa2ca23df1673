"""Weekly risk marts and season review reports, from site-week statistics.

The season-bounds table has one row per region and water type (regions come
from the fixed geography master), so it is broadcast.  The rolling rates use
a window over the aggregated mart, at most 54 rows per region and water type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from shoreline.functions.exprs import confidence_tier, rate_pct
from shoreline.plans.seasons import REGION, WATER_TYPE

BACTERIA_MART_COLUMNS = [
    "region", "water_type", "week", "fail_rate_pct", "warning_rate_pct", "n_samples",
    "n_fails", "n_warnings", "fail_rate_week_pct", "warning_rate_week_pct", "n_locations",
    "confidence",
]

BLOOM_MART_COLUMNS = [
    "region", "water_type", "week", "bloom_rate_pct", "n_samples", "n_blooms",
    "bloom_rate_week_pct", "n_locations", "confidence",
]


def in_season(site_weeks: DataFrame, bounds: DataFrame) -> DataFrame:
    """Site-week rows whose week lies inside their group's season (inclusive).

    Equality on the keys never matches NULLs, so sites without a region or
    water type leave the marts.
    """
    b = F.broadcast(bounds.select(
        F.col(REGION).alias("_b_region"), F.col(WATER_TYPE).alias("_b_type"),
        "effective_start_week", "effective_end_week"))
    joined = site_weeks.join(b, (F.col(REGION) == F.col("_b_region"))
                             & (F.col(WATER_TYPE) == F.col("_b_type")))
    return joined.filter(F.col("sample_week").between(F.col("effective_start_week"),
                                                      F.col("effective_end_week")))


def weekly_mart(site_weeks: DataFrame, bounds: DataFrame, sample_col: str,
                events: dict[str, str], rolling_radius: int = 1,
                high: int = 50, medium: int = 20) -> DataFrame:
    """Per region, water type and week: samples, events, distinct sites.

    ``events`` maps an output count name to its site-week count column.
    Adds ``<event>_week`` rates and rolling rates over the previous, current
    and next existing row (rows, not calendar weeks).
    """
    kept = in_season(site_weeks.filter(F.col(sample_col) > 0), bounds)
    mart = kept.groupBy(F.col(REGION).alias("region"), F.col(WATER_TYPE).alias("water_type"),
                        F.col("sample_week").alias("week")).agg(
        F.sum(sample_col).cast("bigint").alias("n_samples"),
        *[F.sum(src).cast("bigint").alias(name) for name, src in events.items()],
        F.count_distinct("id").alias("n_locations"))
    frame = (Window.partitionBy("region", "water_type").orderBy("week")
             .rowsBetween(-rolling_radius, rolling_radius))
    mart = mart.withColumn("_roll_samples", F.sum("n_samples").over(frame))
    for name in events:
        mart = mart.withColumn(f"_roll_{name}", F.sum(name).over(frame))
    return mart.withColumn("confidence", confidence_tier(F.col("n_locations"), high, medium))


def weekly_bacteria_metrics(site_weeks: DataFrame, bounds: DataFrame) -> DataFrame:
    mart = weekly_mart(site_weeks, bounds, "n_bacteria",
                       {"n_fails": "n_fails", "n_warnings": "n_warnings"})
    return mart.select(
        "region", "water_type", "week",
        rate_pct(F.col("_roll_n_fails"), F.col("_roll_samples"), 2).alias("fail_rate_pct"),
        rate_pct(F.col("_roll_n_warnings"), F.col("_roll_samples"), 2).alias("warning_rate_pct"),
        "n_samples", "n_fails", "n_warnings",
        rate_pct(F.col("n_fails"), F.col("n_samples"), 2).alias("fail_rate_week_pct"),
        rate_pct(F.col("n_warnings"), F.col("n_samples"), 2).alias("warning_rate_week_pct"),
        "n_locations", "confidence").orderBy("region", "water_type", "week")


def weekly_bloom_metrics(site_weeks: DataFrame, bounds: DataFrame) -> DataFrame:
    mart = weekly_mart(site_weeks, bounds, "n_algae", {"n_blooms": "n_blooms"})
    return mart.select(
        "region", "water_type", "week",
        rate_pct(F.col("_roll_n_blooms"), F.col("_roll_samples"), 2).alias("bloom_rate_pct"),
        "n_samples", "n_blooms",
        rate_pct(F.col("n_blooms"), F.col("n_samples"), 2).alias("bloom_rate_week_pct"),
        "n_locations", "confidence").orderBy("region", "water_type", "week")


def weekly_counts_unfiltered(site_weeks: DataFrame) -> DataFrame:
    """Weekly counts per region and water type before any season filter."""
    observed = site_weeks.filter(F.col("n_observed") > 0)
    return observed.groupBy(REGION, WATER_TYPE, "sample_week").agg(
        F.sum("n_algae").cast("bigint").alias("algae_samples"),
        F.sum("n_blooms").cast("bigint").alias("n_blooms"),
        F.sum("n_bacteria").cast("bigint").alias("bacteria_samples"),
        F.sum("n_fails").cast("bigint").alias("n_fails"),
        F.count_distinct("id").alias("n_locations"))


def site_week_temperatures(fact: DataFrame) -> DataFrame:
    """Per (id, sample_year, sample_week): count, sum, minimum and maximum of
    the parsed water temperatures.

    All four aggregates have a map-side partial phase, so a heavily sampled
    site collapses before the shuffle, as in ``site_week_stats``.
    """
    temp = F.col("water_temp")
    return fact.filter(temp.isNotNull()).groupBy("id", "sample_year", "sample_week").agg(
        F.count(F.lit(1)).alias("n_temps"), F.sum(temp).alias("sum_temp"),
        F.min(temp).alias("min_temp"), F.max(temp).alias("max_temp"))


def water_temperature_by_week(site_weeks: DataFrame) -> DataFrame:
    """Per region, water type and ISO week (years pooled): temperature readings,
    sites with a reading, and the mean, minimum and maximum temperature.

    No season filter applies; sites without a region or water type form
    groups with a NULL key.
    """
    return site_weeks.groupBy(F.col(REGION).alias("region"), F.col(WATER_TYPE).alias("water_type"),
                              F.col("sample_week").alias("week")).agg(
        F.sum("n_temps").cast("bigint").alias("n_samples"),
        F.count_distinct("id").alias("n_locations"),
        (F.sum("sum_temp") / F.sum("n_temps")).alias("mean_water_temp"),
        F.min("min_temp").alias("min_water_temp"),
        F.max("max_temp").alias("max_water_temp"))


def approx_weekly_site_counts(site_weeks: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Weekly observed samples with a HyperLogLog estimate of distinct sites.

    ``approx_count_distinct`` merges fixed-size sketches in its partial
    phase, so no distinct-id set is ever shuffled; ``rsd`` 0.01 keeps the
    estimate well inside 5 % relative error.
    """
    observed = site_weeks.filter(F.col("n_observed") > 0)
    return observed.groupBy(REGION, WATER_TYPE, "sample_week").agg(
        F.sum("n_observed").cast("bigint").alias("n_samples"),
        F.approx_count_distinct("id", rsd).cast("double").alias("approx_locations"))


def in_season_share(site_weeks: DataFrame, bounds: DataFrame) -> DataFrame:
    """Share of observed samples inside the season, per keyed bounds row."""
    observed = site_weeks.filter(F.col("n_observed") > 0)
    b = F.broadcast(bounds.filter(F.col(REGION).isNotNull() & F.col(WATER_TYPE).isNotNull()))
    joined = observed.join(b, [REGION, WATER_TYPE])
    inside = F.col("sample_week").between(F.col("effective_start_week"), F.col("effective_end_week"))
    agg = joined.groupBy(REGION, WATER_TYPE).agg(
        F.sum("n_observed").cast("bigint").alias("n_observed"),
        F.sum(F.when(inside, F.col("n_observed")).otherwise(0)).cast("bigint").alias("n_in_season"))
    return agg.withColumn("share_pct", rate_pct(F.col("n_in_season"), F.col("n_observed"), 2))
