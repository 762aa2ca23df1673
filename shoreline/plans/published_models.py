"""All modelled tables published together, and what an edition revised."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, functions as F

from shoreline.operators import editions, versioning
from shoreline.operators.profiling import WriteProfile
from shoreline.operators.sizing import broadcast_if_bounded
from shoreline.plans import loads, marts, seasons, star
from shoreline.plans.jobs import Warehouse
from shoreline.session import checkpoint_root
from shoreline.sources import landed

MODELS = "models"
MART_RATES = {"weekly_bloom_metrics": "bloom_rate_pct", "weekly_bacteria_metrics": "fail_rate_pct"}


def landed_by(rows: DataFrame, until: datetime | None) -> DataFrame:
    """Rows of the loads whose earliest row was fetched by ``until``; all rows if that is None."""
    if until is None:
        return rows
    early = rows.groupBy("load_id").agg(F.min("fetched_at").alias("at")).filter(F.col("at") <= F.lit(until))
    checkpoint_root(rows.sparkSession)
    return rows.join(broadcast_if_bounded(early.checkpoint()), "load_id", "left_semi")


def publish_models(wh: Warehouse, landing_dir: str, until: datetime | None = None) -> list[WriteProfile]:
    """Build the site dimension, sample fact, season bounds and weekly marts, and publish them as one edition."""
    checkpoint_root(wh.spark)
    profiles = landed_by(landed.read_profiles(wh.spark, landing_dir), until)
    dim = star.dim_bathing_waters(versioning.open_versions(loads.profile_versions_nested(profiles)),
                                  landed.read_geography(wh.spark, landing_dir), landed.read_aliases(wh.spark, landing_dir)).checkpoint()
    fact = star.fact_water_samples(loads.ingest_results(landed_by(landed.read_results(wh.spark, landing_dir), until)))
    site_weeks = seasons.attach_sites(seasons.site_week_stats(fact), dim).checkpoint()
    bounds = seasons.effective_season_bounds(site_weeks).checkpoint()
    return editions.publish(wh.path(MODELS), {
        "dim_bathing_waters": dim, "fact_water_samples": fact, "effective_season_bounds": bounds,
        "weekly_bloom_metrics": marts.weekly_bloom_metrics(site_weeks, bounds), "weekly_bacteria_metrics": marts.weekly_bacteria_metrics(site_weeks, bounds)})


def revised_cells(wh: Warehouse) -> DataFrame:
    """Cells of the weekly marts that differ between the last two editions."""
    previous, new = editions.complete_editions(wh.spark, wh.path(MODELS))[-2:]
    key = ["region", "water_type", "week"]
    parts = []
    for mart, rate in MART_RATES.items():
        was, now = (wh.spark.read.parquet(f"{edition}/{mart}") for edition in (previous, new))
        cell = lambda table, name: table.select(*key, F.struct(*table.columns).alias(name))
        both = cell(was, "was").join(cell(now, "now"), key, "full").filter(~F.col("was").eqNullSafe(F.col("now")))
        change = F.when(F.col("was").isNull(), "added").when(F.col("now").isNull(), "removed").otherwise("revised")
        parts.append(both.select(F.lit(mart).alias("mart"), *key, change.alias("change"), F.col("was.n_samples").alias("previous_n_samples"),
                                 F.col("now.n_samples").alias("new_n_samples"), F.col(f"was.{rate}").alias("previous_rate_pct"), F.col(f"now.{rate}").alias("new_rate_pct")))
    return reduce(DataFrame.unionByName, parts)
