"""Named queries over a landing folder.

Each function takes a SparkSession and the landing folder holding the landed
tables (``water_results``, ``water_profiles``, ``feed_responses``,
``geo_municipalities``, ``municipality_aliases``; see
``shoreline.sources.landed``) and returns a DataFrame.  They compose the
building blocks of ``shoreline.plans`` from the raw layer up, so each result
reflects the whole landed history.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession, functions as F

from shoreline.operators import quality, versioning
from shoreline.plans import (audits, bloom_risk, feeds, jobs, loads, marts, published_models, reconcile, seasons, serving,
                             star, surveillance)
from shoreline.session import checkpoint_root, new_run_dir
from shoreline.sources import feeds as feeds_source
from shoreline.sources import landed
from shoreline.streaming import alerts


# ---------------------------------------------------------------- raw layer

def ingest_results(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Cursor load of every landed result batch, in fetch order."""
    return loads.ingest_results(landed.read_results(spark, landing_dir))


def _profile_versions(spark: SparkSession, landing_dir: str) -> DataFrame:
    return loads.profile_versions_nested(landed.read_profiles(spark, landing_dir))


def ingest_profiles(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Versioned load of every weekly profile snapshot."""
    return loads.flat_profile_versions(_profile_versions(spark, landing_dir))


def merge_profile_snapshots(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Merge all landed profile snapshots into a stored history and list what changed per load, site and field."""
    wh = jobs.Warehouse(spark, new_run_dir(spark, "merge_profile_snapshots"))
    jobs.merge_profiles(wh, landing_dir)
    return jobs.profile_changes(wh)


def reconcile_results(spark: SparkSession, landing_dir: str) -> DataFrame:
    """One row per sample from all deliveries, with the models rebuilt on it."""
    wh = jobs.Warehouse(spark, new_run_dir(spark, "reconcile_results"))
    return reconcile.rebuild_from_all_deliveries(wh, landing_dir)


def unnest_profile_classifications(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Child table of the classification lists of distinct profile contents."""
    return loads.profile_classifications(_profile_versions(spark, landing_dir))


# ---------------------------------------------------------------- star schema

def fact_water_samples(spark: SparkSession, landing_dir: str) -> DataFrame:
    return star.fact_water_samples(ingest_results(spark, landing_dir))


def _dim(spark: SparkSession, landing_dir: str, keep_resolution: bool = False) -> DataFrame:
    current = versioning.open_versions(_profile_versions(spark, landing_dir))
    return star.dim_bathing_waters(current, landed.read_geography(spark, landing_dir),
                                   landed.read_aliases(spark, landing_dir), keep_resolution)


def dim_bathing_waters(spark: SparkSession, landing_dir: str) -> DataFrame:
    return _dim(spark, landing_dir)


def _site_stats(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Site-week statistics of the whole fact, checkpointed.

    The table is small (sites x years x weeks) and feeds the season bounds,
    the marts and the headline figures; checkpointing it to the shared
    checkpoint folder runs the cursor load once per query and keeps the
    downstream plans short.
    """
    checkpoint_root(spark)
    return seasons.site_week_stats(fact_water_samples(spark, landing_dir)).checkpoint()


def _site_weeks(spark: SparkSession, landing_dir: str, stats: DataFrame | None = None) -> DataFrame:
    stats = stats if stats is not None else _site_stats(spark, landing_dir)
    return seasons.attach_sites(stats, dim_bathing_waters(spark, landing_dir))


# ---------------------------------------------------------------- seasons and marts

def effective_season_bounds(spark: SparkSession, landing_dir: str) -> DataFrame:
    return seasons.effective_season_bounds(_site_weeks(spark, landing_dir))


def approx_season_bounds(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Season bounds for very long histories.

    The exact percentiles come from a histogram of at most 54 weeks per group,
    whatever the number of samples, so no sketch is cheaper.
    """
    return effective_season_bounds(spark, landing_dir)


def weekly_bacteria_metrics(spark: SparkSession, landing_dir: str) -> DataFrame:
    site_weeks = _site_weeks(spark, landing_dir).checkpoint()  # read for the season bounds and for the mart
    return marts.weekly_bacteria_metrics(site_weeks, seasons.effective_season_bounds(site_weeks))


def weekly_bloom_metrics(spark: SparkSession, landing_dir: str) -> DataFrame:
    site_weeks = _site_weeks(spark, landing_dir).checkpoint()
    return marts.weekly_bloom_metrics(site_weeks, seasons.effective_season_bounds(site_weeks))


def weekly_counts_unfiltered(spark: SparkSession, landing_dir: str) -> DataFrame:
    return marts.weekly_counts_unfiltered(_site_weeks(spark, landing_dir))


def water_temperature_by_week(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Weekly water temperature per region and water type, all samples, years pooled."""
    temps = marts.site_week_temperatures(fact_water_samples(spark, landing_dir))
    return marts.water_temperature_by_week(
        seasons.attach_sites(temps, dim_bathing_waters(spark, landing_dir)))


def approx_weekly_site_counts(spark: SparkSession, landing_dir: str) -> DataFrame:
    return marts.approx_weekly_site_counts(_site_weeks(spark, landing_dir))


def in_season_share(spark: SparkSession, landing_dir: str) -> DataFrame:
    site_weeks = _site_weeks(spark, landing_dir)
    return marts.in_season_share(site_weeks, seasons.effective_season_bounds(site_weeks))


# ---------------------------------------------------------------- serving

def kpi_summary(spark: SparkSession, landing_dir: str, as_of: date | None = None) -> DataFrame:
    """Headline figures for the calendar year of ``as_of`` (default: today).

    Only that year's samples are aggregated.
    """
    as_of = as_of or date.today()
    fact = fact_water_samples(spark, landing_dir).filter(F.col("sample_year") == as_of.year)
    return serving.kpi_summary(_site_weeks(spark, landing_dir, seasons.site_week_stats(fact)), as_of)


def kpi_by_year(spark: SparkSession, landing_dir: str) -> DataFrame:
    return serving.kpi_by_year(_site_weeks(spark, landing_dir))


def bloom_heatmap_data(spark: SparkSession, landing_dir: str) -> DataFrame:
    return serving.reliable_cells(weekly_bloom_metrics(spark, landing_dir))


def bacteria_heatmap_data(spark: SparkSession, landing_dir: str) -> DataFrame:
    return serving.reliable_cells(weekly_bacteria_metrics(spark, landing_dir))


def map_points(spark: SparkSession, landing_dir: str) -> DataFrame:
    return serving.map_points(dim_bathing_waters(spark, landing_dir))


def map_center(spark: SparkSession, landing_dir: str) -> DataFrame:
    return serving.map_center(map_points(spark, landing_dir))


def latest_sample_per_site(spark: SparkSession, landing_dir: str) -> DataFrame:
    return serving.latest_sample_per_site(fact_water_samples(spark, landing_dir),
                                          dim_bathing_waters(spark, landing_dir))


def site_year_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    return serving.site_year_summary(_site_stats(spark, landing_dir))


# ---------------------------------------------------------------- surveillance

def samples_with_profile_at_sampling(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every sample with the site profile valid when it was taken."""
    versions = star.dim_bathing_waters(_profile_versions(spark, landing_dir), landed.read_geography(spark, landing_dir),
                                       landed.read_aliases(spark, landing_dir), keep=("_valid_from", "_valid_to"))
    return surveillance.samples_with_profile(fact_water_samples(spark, landing_dir), versions)


def advice_after_adverse_samples(spark: SparkSession, landing_dir: str) -> DataFrame:
    """After each bloom or bacteria failure, whether the next site list advised against bathing."""
    records, lists = feeds.accepted_site_list(landed.read_feed_responses(spark, landing_dir))
    return surveillance.advice_after_adverse_samples(fact_water_samples(spark, landing_dir), records, lists)


def adverse_episodes(spark: SparkSession, landing_dir: str) -> DataFrame:
    """How long blooms and bacteria failures lasted at each site."""
    return surveillance.adverse_episodes(fact_water_samples(spark, landing_dir))


def nearest_clean_sites(spark: SparkSession, landing_dir: str) -> DataFrame:
    """For each site whose latest sample is adverse, the three nearest clean ones."""
    checkpoint_root(spark)
    return surveillance.nearest_clean_sites(surveillance.site_states(fact_water_samples(spark, landing_dir)),
                                            surveillance.site_positions(map_points(spark, landing_dir)))


def trace_bloom_outbreaks(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Outbreaks of blooms near in space and time, and when each one reached which site."""
    checkpoint_root(spark)
    return surveillance.bloom_outbreaks(fact_water_samples(spark, landing_dir),
                                        surveillance.site_positions(map_points(spark, landing_dir)))


def assess_water_quality(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Bacterial quality class of each site and year, by the limits of the bathing-water directive."""
    return surveillance.assess_water_quality(fact_water_samples(spark, landing_dir), dim_bathing_waters(spark, landing_dir))


def detect_unusual_weeks(spark: SparkSession, landing_dir: str, as_of: date | None = None) -> DataFrame:
    """Regions and weeks of the year of ``as_of`` (default: today) with unusually many blooms or bacteria failures."""
    return surveillance.unusual_weeks(_site_weeks(spark, landing_dir), (as_of or date.today()).year)


def predict_bloom_risk(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Chance of a bloom for each sample of the latest year, from a model of the years before."""
    checkpoint_root(spark)
    fact, dim = fact_water_samples(spark, landing_dir), dim_bathing_waters(spark, landing_dir).checkpoint()
    cells = bloom_risk.site_weeks(fact, dim).checkpoint()
    latest = cells.agg(F.max("sample_year")).first()[0]
    samples = fact.filter(F.col("has_algae_data") & (F.col("sample_year") == latest)).select("id", "taken_at", "is_bloom", "sample_week").join(
        dim.select("id", seasons.WATER_TYPE), "id")
    model = f"{new_run_dir(spark, 'bloom_risk')}/model"
    if latest is None or not bloom_risk.train(cells, latest, model):
        return samples.limit(0).select("id", "taken_at", "is_bloom", F.lit(0.0).alias("bloom_probability"))
    return bloom_risk.predict_with_saved(samples, model).select("id", "taken_at", "is_bloom", "bloom_probability")


def publish_models(spark: SparkSession, landing_dir: str, previous_at: datetime) -> DataFrame:
    """Publish the models as of ``previous_at`` and as of now, and list the weekly figures that differ."""
    wh = jobs.Warehouse(spark, new_run_dir(spark, "publish_models"))
    for until in (previous_at, None):
        jobs.log_writes(wh, "publish_models", published_models.publish_models(wh, landing_dir, until))
    return published_models.revised_cells(wh)


def repair_site_geography(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Find the municipality of sites that lack one, and rebuild season bounds and marts with it."""
    wh = jobs.Warehouse(spark, new_run_dir(spark, "repair_site_geography"))
    return jobs.repair_geography(wh, landing_dir)


# ---------------------------------------------------------------- raw-layer audits

def late_results(spark: SparkSession, landing_dir: str) -> DataFrame:
    decisions, _ = loads.result_decisions(landed.read_results(spark, landing_dir))
    return loads.late_results(decisions)


def results_load_audit(spark: SparkSession, landing_dir: str) -> DataFrame:
    decisions, batches = loads.result_decisions(landed.read_results(spark, landing_dir))
    return loads.results_load_audit(decisions, batches)


def distinct_landed_results(spark: SparkSession, landing_dir: str) -> DataFrame:
    return audits.distinct_landed_results(landed.read_results(spark, landing_dir))


def profile_load_changes(spark: SparkSession, landing_dir: str) -> DataFrame:
    snapshots = landed.read_profiles(spark, landing_dir)
    numbered = loads.profile_loads(snapshots)
    versions = loads.profile_versions_nested(snapshots, numbered)
    return versioning.load_changes(snapshots, versions, numbered, "load_id", "waters_id")


def profile_versions_as_of(spark: SparkSession, landing_dir: str,
                           as_of: datetime | None = None) -> DataFrame:
    """Profile versions valid at ``as_of`` (default: now)."""
    instant = F.current_timestamp() if as_of is None else F.lit(as_of)
    versions = ingest_profiles(spark, landing_dir)
    return versioning.versions_as_of(versions, instant).drop("_row_id")


def site_change_log(spark: SparkSession, landing_dir: str) -> DataFrame:
    return audits.site_change_log(ingest_profiles(spark, landing_dir))


def unknown_status_codes(spark: SparkSession, landing_dir: str) -> DataFrame:
    current = versioning.open_versions(ingest_profiles(spark, landing_dir))
    return audits.unknown_status_codes(ingest_results(spark, landing_dir), current)


def unparsable_value_counts(spark: SparkSession, landing_dir: str) -> DataFrame:
    current = versioning.open_versions(ingest_profiles(spark, landing_dir))
    return audits.unparsable_value_counts(landed.read_results(spark, landing_dir), current)


def constraint_violations(spark: SparkSession, landing_dir: str) -> DataFrame:
    geo = quality.check_constraints(landed.read_geography(spark, landing_dir), "geo_municipalities",
                                    unique=["municipality"], not_null=["municipality"])
    aliases = quality.check_constraints(landed.read_aliases(spark, landing_dir), "municipality_aliases",
                                        unique=["source_name"], not_null=["source_name", "canonical_name"])
    return geo.unionByName(aliases)


def load_geography_seed(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Replace the stored geography master, keeping the six columns the models use."""
    warehouse = jobs.Warehouse(spark, new_run_dir(spark, "geography"))
    return jobs.write_geography(warehouse, landing_dir)


def load_municipality_aliases(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Replace the stored alias table, unless its key or not-null rules are broken."""
    warehouse = jobs.Warehouse(spark, new_run_dir(spark, "aliases"))
    return jobs.write_aliases(warehouse, landing_dir)


# ---------------------------------------------------------------- dimension reports

def municipality_coverage_check(spark: SparkSession, landing_dir: str) -> DataFrame:
    return quality.coverage_check(dim_bathing_waters(spark, landing_dir))


def site_counts_by_region(spark: SparkSession, landing_dir: str) -> DataFrame:
    return audits.site_counts_by_region(dim_bathing_waters(spark, landing_dir))


def quality_class_by_region(spark: SparkSession, landing_dir: str) -> DataFrame:
    return audits.quality_class_by_region(dim_bathing_waters(spark, landing_dir))


def municipality_resolution(spark: SparkSession, landing_dir: str) -> DataFrame:
    return audits.municipality_resolution(_dim(spark, landing_dir, keep_resolution=True))


def duplicate_open_profiles(spark: SparkSession, landing_dir: str) -> DataFrame:
    return audits.duplicate_open_profiles(dim_bathing_waters(spark, landing_dir))


def classification_history(spark: SparkSession, landing_dir: str) -> DataFrame:
    return audits.classification_history(
        versioning.open_versions(_profile_versions(spark, landing_dir)))


def orphan_result_sites(spark: SparkSession, landing_dir: str) -> DataFrame:
    stats = _site_stats(spark, landing_dir)
    return audits.orphan_result_sites(stats, dim_bathing_waters(spark, landing_dir),
                                      ingest_profiles(spark, landing_dir))


# ---------------------------------------------------------------- JSON feeds

def site_list_records(spark: SparkSession, landing_dir: str) -> DataFrame:
    records = feeds_source.site_list_records(landed.read_feed_responses(spark, landing_dir))
    return records.select(*feeds.SITE_RECORD_COLUMNS)


def failed_site_list_loads(spark: SparkSession, landing_dir: str) -> DataFrame:
    return feeds.failed_site_list_loads(
        feeds_source.site_list_records(landed.read_feed_responses(spark, landing_dir)))


def ingest_site_list(spark: SparkSession, landing_dir: str) -> DataFrame:
    return feeds.site_list_versions(landed.read_feed_responses(spark, landing_dir))


def current_site_list(spark: SparkSession, landing_dir: str) -> DataFrame:
    return feeds.current_site_list(ingest_site_list(spark, landing_dir))


def advisory_level_history(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per site, the periods during which each advisory level of the site list applied."""
    return feeds.advisory_level_periods(landed.read_feed_responses(spark, landing_dir))


def dissuasion_periods(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per site, the periods under a dissuasion (advice against bathing)."""
    return feeds.dissuasion_periods(landed.read_feed_responses(spark, landing_dir))


def site_list_field_drift(spark: SparkSession, landing_dir: str) -> DataFrame:
    return feeds.field_drift(landed.read_feed_responses(spark, landing_dir))


def feed_response_errors(spark: SparkSession, landing_dir: str) -> DataFrame:
    return feeds_source.response_errors(landed.read_feed_responses(spark, landing_dir))


def quarantine_rejected_input(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every rejected result and response with its reason, from the tables that keep them."""
    wh = jobs.Warehouse(spark, new_run_dir(spark, "quarantine_rejected_input"))
    return jobs.write_rejected_input(wh, landing_dir)


def forecast_history(spark: SparkSession, landing_dir: str) -> DataFrame:
    return feeds.forecast_history(landed.read_feed_responses(spark, landing_dir))


def ingest_forecasts(spark: SparkSession, landing_dir: str) -> DataFrame:
    return feeds.latest_forecasts(landed.read_feed_responses(spark, landing_dir))


def forecasts_for_listed_sites(spark: SparkSession, landing_dir: str) -> DataFrame:
    return feeds.forecasts_for_listed_sites(ingest_forecasts(spark, landing_dir),
                                            current_site_list(spark, landing_dir))


def forecast_vs_observed(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Forecast risk levels against the samples taken at the site on the forecast date."""
    return feeds.forecast_vs_observed(forecast_history(spark, landing_dir),
                                      feeds.site_day_outcomes(fact_water_samples(spark, landing_dir)))


def site_list_profile_mismatch(spark: SparkSession, landing_dir: str) -> DataFrame:
    current = versioning.open_versions(ingest_profiles(spark, landing_dir))
    return feeds.site_list_profile_mismatch(current_site_list(spark, landing_dir), current)


# ---------------------------------------------------------------- scheduled runs
# Each writes into a fresh run folder under the warehouse root
# (``shoreline.session.warehouse_root``) and returns its write report.

def daily_refresh(spark: SparkSession, landing_dir: str, run_time: datetime | None = None) -> DataFrame:
    return jobs.run_daily_refresh(spark, landing_dir, new_run_dir(spark, "daily_refresh"),
                                  run_time or datetime.now(timezone.utc))


def weekly_refresh(spark: SparkSession, landing_dir: str, run_time: datetime | None = None) -> DataFrame:
    return jobs.run_weekly_refresh(spark, landing_dir, new_run_dir(spark, "weekly_refresh"),
                                   run_time or datetime.now(timezone.utc))


def ingest_all_feeds(spark: SparkSession, landing_dir: str, run_time: datetime | None = None) -> DataFrame:
    return jobs.run_ingest_all_feeds(spark, landing_dir, new_run_dir(spark, "ingest_all_feeds"),
                                     run_time or datetime.now(timezone.utc))


def model_write_profiles(spark: SparkSession, landing_dir: str,
                         run_time: datetime | None = None) -> DataFrame:
    return jobs.run_model_writes(spark, landing_dir, new_run_dir(spark, "model_writes"),
                                 run_time or datetime.now(timezone.utc))


# ---------------------------------------------------------------- streams
# Each streams everything landed so far into a fresh run folder.  A restart
# with the same folders continues where the checkpoint ends.
