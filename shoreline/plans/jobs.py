"""The scheduled runs: ingestion, the daily refresh and the weekly refresh.

A warehouse is a folder (shared storage on a cluster) with three layers:

* ``raw/``: ``results`` (cursor-appended, one sub-folder per run),
  ``profile_history`` (every profile version, merged load by load), from it
  ``profiles`` and ``profiles__last_four_classifications`` (versioned),
  ``waters`` (versioned site list) and ``forecasts`` (replaced);
* ``core/``: ``dim_bathing_waters``, ``fact_water_samples``,
  ``effective_season_bounds``;
* ``mart/``: ``weekly_bloom_metrics``, ``weekly_bacteria_metrics``;

plus ``reference/`` with the geography and alias tables, ``quarantine/`` with
rejected input, ``meta/write_log`` with one row per table write,
``meta/checks`` with data-check results and ``meta/results_applied`` with
the loads each results append read and their landed rows by then.  Each layer is built from the stored layer below
it and replaced as a whole (:mod:`shoreline.operators.editions`), so every step reads Parquet with pruned columns and the lineage of a
run never spans more than one layer.  Every write records its row count
(observed during the write) and schema.
"""

from __future__ import annotations

import logging
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F, types as T

from shoreline.functions.exprs import parse_instant, trim_name
from shoreline.operators import cursor, editions, versioning
from shoreline.operators.profiling import WriteProfile, committed_folders, path_exists, profiles_frame, write_observed
from shoreline.operators.quality import check_constraints, coverage_check, require_no_violations
from shoreline.operators.sizing import broadcast_if_bounded
from shoreline.plans import feeds, loads, marts, profile_history, quarantine, seasons, star, surveillance
from shoreline.sources import feeds as feeds_source
from shoreline.sources import landed
from shoreline.session import checkpoint_root

log = logging.getLogger(__name__)

RAW_RESULTS = "raw/results"
RAW_PROFILES = "raw/profiles"
RAW_CLASSIFICATIONS = "raw/profiles__last_four_classifications"
PROFILE_HISTORY = "raw/profile_history"
RAW_WATERS = "raw/waters"
RAW_FORECASTS = "raw/forecasts"
CORE_DIM = "core/dim_bathing_waters"
CORE_FACT = "core/fact_water_samples"
CORE_BOUNDS = "core/effective_season_bounds"
MART_BLOOM = "mart/weekly_bloom_metrics"
MART_BACTERIA = "mart/weekly_bacteria_metrics"
META_WRITES = "meta/write_log"
META_CHECKS = "meta/checks"
META_RESULTS_APPLIED = "meta/results_applied"
QUARANTINE_RESULTS = "quarantine/results"
QUARANTINE_RULES = "quarantine/constraint_violations"
REJECTED_RESULTS = "quarantine/landed_results"
REJECTED_RESPONSES = "quarantine/feed_responses"
GEOGRAPHY = "reference/geo_municipalities"
ALIASES = "reference/municipality_aliases"

APPLIED_SCHEMA = "run_id string, load_id string, n_rows long"

REPORT_SCHEMA = T.StructType([T.StructField("table_name", T.StringType(), False),
                              T.StructField("row_count", T.LongType())])


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def exists(self, table: str) -> bool:
        return bool(editions.complete_editions(self.spark, self.path(table))) or path_exists(self.spark, f"{self.path(table)}/_SUCCESS")

    def read(self, table: str) -> DataFrame:
        """A replaced table's latest edition, or all rows of one that grows."""
        latest = editions.read_latest(self.spark, self.path(table), table.rpartition("/")[2])
        return self.spark.read.parquet(self.path(table)) if latest is None else latest

    def replace(self, rows: DataFrame, table: str) -> WriteProfile:
        """Replace a table as a whole; until that is done, readers see the previous one."""
        return editions.publish(self.path(table), {table.rpartition("/")[2]: rows})[0]

    def stored_results(self) -> DataFrame | None:
        """Rows of all committed appends; what a killed run left behind is ignored."""
        runs = committed_folders(self.spark, self.path(RAW_RESULTS), "_run")
        return self.spark.read.schema(loads.STORED_RESULTS_SCHEMA).parquet(*runs) if runs else None


def _run_id(run_time: datetime) -> str:
    return f"{run_time.astimezone(timezone.utc).strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}"


def _log_writes(wh: Warehouse, run_id: str, run_time: datetime, job: str,
                profiles: list[WriteProfile]) -> None:
    frame = profiles_frame(wh.spark, profiles).select(
        F.lit(run_id).alias("run_id"), F.lit(run_time).alias("run_time"), F.lit(job).alias("job"), "*")
    frame.write.mode("append").parquet(wh.path(META_WRITES))


def log_writes(wh: Warehouse, job: str, profiles: list[WriteProfile]) -> None:
    """Record the writes of a run that ends now."""
    now = datetime.now(timezone.utc)
    _log_writes(wh, _run_id(now), now, job, profiles)


def _report(spark: SparkSession, rows: list[tuple[str, int | None]]) -> DataFrame:
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def unread_loads(wh: Warehouse, results: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Loads with landed rows that no committed append read.

    Per load: ``n_rows`` landed, and ``n_read`` of them read before, NULL for a
    new load.  Loads are told apart by id, so one that lands late is still
    read, and one that lands in parts is read until its last.  An append that
    was committed but not recorded is recognised by its stored rows.
    """
    unread = results.groupBy("load_id").agg(F.count(F.lit(1)).alias("n_rows"))
    if stored is None:
        unread = unread.withColumn("n_read", F.lit(None).cast("long"))
    else:
        read = stored.groupBy("load_id").agg(F.count(F.lit(1)).alias("n_read"))
        if wh.exists(META_RESULTS_APPLIED):
            applied = wh.spark.read.schema(APPLIED_SCHEMA).parquet(wh.path(META_RESULTS_APPLIED))
            read = read.unionByName(applied.select("load_id", F.coalesce("n_rows", F.lit(0)).alias("n_read")))
        unread = unread.join(read.groupBy("load_id").agg(F.max("n_read").alias("n_read")), "load_id", "left")
        unread = unread.filter(F.col("n_read").isNull() | (F.col("n_rows") > F.col("n_read")))
    checkpoint_root(wh.spark)
    return unread.checkpoint()


def rows_of(results: DataFrame, some_loads: DataFrame) -> DataFrame:
    """Landed rows of some loads.  The range of their ids reaches the scan, which skips the history below it."""
    first, last = some_loads.agg(F.min("load_id"), F.max("load_id")).first()
    return results.filter(F.col("load_id").between(first, last)).join(broadcast_if_bounded(some_loads), "load_id", "left_semi")


def later_parts(landed_rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows to store of loads that were read before, when only a part of them had landed.

    The loads are decided anew as a whole, each with the cursor that earlier
    loads left.  Copies that are stored already, and records that another load
    has stored since, are left out.
    """
    decisions, _ = loads.result_decisions(landed_rows, stored, classify_dropped=False, by_load=True)
    elsewhere = stored.select(F.col("_row_id").alias("_record"), F.col("load_id").alias("_by"))
    rows = loads.stored_rows(decisions).join(
        elsewhere, (F.col("_row_id") == F.col("_record")) & (F.col("load_id") != F.col("_by")), "left_anti")
    return rows.exceptAll(stored.select(*rows.columns)).checkpoint()


def append_results(wh: Warehouse, landing_dir: str, run_id: str) -> tuple[WriteProfile, int]:
    """Cursor-append the landed results after the stored ones.

    The append goes to its own sub-folder and counts once that is committed as
    a whole.  The cursor is the greatest stored sampling time, read from the
    stored rows themselves; what has landed since of loads read before comes
    first.  A run that dies before its commit leaves nothing; one that dies
    after it has stored its loads, which the next run sees.

    Rows without a valid sampling time go to ``quarantine/results``.  Returns
    the write profile, whose ``extra`` counts landed, rejected and dropped
    rows, and the number of rows the table holds afterwards.
    """
    stored = wh.stored_results()
    before = stored.count() if stored is not None else 0
    results = landed.read_results(wh.spark, landing_dir)
    unread = unread_loads(wh, results, stored)
    begun = unread.filter(F.col("n_read").isNotNull())
    n_more = begun.agg(F.sum(F.col("n_rows") - F.col("n_read"))).first()[0]
    parts = later_parts(rows_of(results, begun), stored) if n_more else None

    decisions, _ = loads.result_decisions(rows_of(results, unread.filter(F.col("n_read").isNull())),
                                          stored.unionByName(parts) if n_more else stored, classify_dropped=False)
    seen = Observation(f"decisions_{run_id}")
    decisions = decisions.observe(seen, F.count(F.lit(1)).alias("landed"), *[
        F.count_if(F.col("_decision") == d).alias(d) for d in (cursor.REJECTED, cursor.DROPPED)])
    rejected = (rows_of(results, unread).filter(parse_instant(F.col("taken_at")).isNull())
                .select(*results.columns, F.lit("taken_at is no instant").alias("reason")))
    if known := committed_folders(wh.spark, wh.path(QUARANTINE_RESULTS), "_run"):
        rejected = rejected.exceptAll(wh.spark.read.schema(rejected.schema).parquet(*known))
    quarantined = f"{wh.path(QUARANTINE_RESULTS)}/_run={run_id}"
    rejected.write.parquet(quarantined)
    rows = loads.stored_rows(decisions)
    profile = write_observed(rows.unionByName(parts) if n_more else rows, "results", f"{wh.path(RAW_RESULTS)}/_run={run_id}")
    profile.extra = dict(seen.get)
    if n_more:
        n_rejected = wh.spark.read.schema(rejected.schema).parquet(quarantined).join(begun, "load_id", "left_semi").count()
        more = {"landed": n_more, cursor.REJECTED: n_rejected, cursor.DROPPED: n_more - n_rejected - parts.count()}
        profile.extra = {name: n + more[name] for name, n in profile.extra.items()}
    (unread.select(F.lit(run_id).alias("run_id"), "load_id", "n_rows")
     .write.mode("append").parquet(wh.path(META_RESULTS_APPLIED)))
    log.info("results append %s: %s", run_id, profile.extra)
    return profile, before + (profile.row_count or 0)


def write_rejected_input(wh: Warehouse, landing_dir: str) -> DataFrame:
    """Replace the tables of rejected input, every landed column kept; a rerun adds nothing."""
    tables = {REJECTED_RESULTS: quarantine.rejected_results(landed.read_results(wh.spark, landing_dir)),
              REJECTED_RESPONSES: quarantine.rejected_responses(landed.read_feed_responses(wh.spark, landing_dir))}
    for name, table in tables.items():
        wh.replace(table, name)
    return quarantine.rejected_input(*map(wh.read, tables))


def write_geography(wh: Warehouse, landing_dir: str) -> DataFrame:
    """Replace the geography table if municipalities are unique and present."""
    geography = landed.read_geography(wh.spark, landing_dir).select(*landed.GEOGRAPHY_COLUMNS)
    return _replace_checked(wh, geography, GEOGRAPHY, unique=["municipality"], not_null=["municipality"])


def write_aliases(wh: Warehouse, landing_dir: str) -> DataFrame:
    """Replace the alias table if its names are unique and present."""
    return _replace_checked(wh, landed.read_aliases(wh.spark, landing_dir), ALIASES,
                            unique=["source_name"], not_null=["source_name", "canonical_name"])


def _replace_checked(wh: Warehouse, table: DataFrame, name: str, **rules: list[str]) -> DataFrame:
    report = check_constraints(table, name.rpartition("/")[2], **rules)
    require_no_violations(report, f"{wh.path(QUARANTINE_RULES)}/{uuid.uuid4().hex}")
    wh.replace(table, name)
    return wh.read(name)


def merge_profiles(wh: Warehouse, landing_dir: str) -> DataFrame | None:
    """Merge landed profile snapshots into the stored version history; returns the history.

    Only loads that no earlier run merged are read, and of the history only the
    open versions take part, so older snapshots can be archived.  History, merged
    loads and what changed are published together: a run that dies changes
    nothing, and without new loads nothing is written.  A load must have landed
    as a whole before it is merged, and one that lands after a later one was merged
    can't be put in its place any more; it is logged and left.
    """
    snapshots = landed.read_profiles(wh.spark, landing_dir)
    stored = lambda name: editions.read_latest(wh.spark, wh.path(PROFILE_HISTORY), name)
    history, merged = stored("versions"), stored("loads")
    pending = loads.profile_loads(snapshots if merged is None else snapshots.join(merged, "load_id", "left_anti")).select("load_id", "_load_time")
    if merged is not None:
        last = F.lit(merged.agg(F.max("_load_time")).first()[0])
        if n_late := pending.filter(F.col("_load_time") <= last).count():
            log.warning("%s profile loads landed after later ones were merged", n_late)
        pending = pending.filter(F.col("_load_time") > last)
    checkpoint_root(wh.spark)
    pending = pending.checkpoint()
    if pending.isEmpty():
        return history
    new = rows_of(snapshots, pending)
    numbered = loads.profile_loads(new).checkpoint()
    before = None if history is None else versioning.open_versions(history)
    versions = loads.profile_versions_nested(new, numbered, before)
    if history is not None:
        versions = history.filter(F.col("_valid_to").isNotNull()).unionByName(versions)
    editions.publish(wh.path(PROFILE_HISTORY), {
        "versions": versions, "changes": profile_history.profile_changes(new, numbered, before),
        "loads": pending if merged is None else merged.unionByName(pending)})
    return stored("versions")


def profile_changes(wh: Warehouse) -> DataFrame:
    """What every merge so far found changed, per load, site and field."""
    return editions.read_all(wh.spark, wh.path(PROFILE_HISTORY), "changes").select(*profile_history.CHANGE_COLUMNS)


def write_profiles_layer(wh: Warehouse, landing_dir: str) -> list[WriteProfile]:
    """Versioned profiles and their classification child table, from the merged history."""
    nested = merge_profiles(wh, landing_dir)
    if nested is None:
        nested = loads.profile_versions_nested(landed.read_profiles(wh.spark, landing_dir))
    return [wh.replace(loads.flat_profile_versions(nested), RAW_PROFILES),
            wh.replace(loads.profile_classifications(nested), RAW_CLASSIFICATIONS)]


def write_site_list(wh: Warehouse, landing_dir: str) -> WriteProfile:
    """Versioned site list; loads rejected for a missing site id are logged and counted."""
    responses = landed.read_feed_responses(wh.spark, landing_dir)
    profile = wh.replace(feeds.site_list_versions(responses), RAW_WATERS)
    failed = feeds.failed_site_list_loads(feeds_source.site_list_records(responses)).orderBy("load_date").collect()
    profile.extra = {"rejected_loads": [str(r.load_date) for r in failed]}
    if failed:
        log.warning("site-list loads rejected for a missing site id: %s", profile.extra["rejected_loads"])
    return profile


def write_forecasts(wh: Warehouse, landing_dir: str) -> WriteProfile:
    """Replace the forecasts; rejected responses of all feeds are kept with their reasons."""
    rejected = quarantine.rejected_responses(landed.read_feed_responses(wh.spark, landing_dir))
    wh.replace(rejected, REJECTED_RESPONSES)
    latest = feeds.latest_forecasts(landed.read_feed_responses(wh.spark, landing_dir))
    return wh.replace(latest, RAW_FORECASTS)


def write_dimension(wh: Warehouse, landing_dir: str) -> tuple[WriteProfile, dict]:
    """Rebuild the site dimension from the raw layer and run its coverage check.

    A failed check is logged and recorded; it does not block the write.
    """
    dim = star.dim_from_raw_tables(wh.read(RAW_PROFILES), wh.read(RAW_CLASSIFICATIONS),
                                   landed.read_geography(wh.spark, landing_dir),
                                   landed.read_aliases(wh.spark, landing_dir))
    profile = wh.replace(dim, CORE_DIM)
    check = coverage_check(wh.read(CORE_DIM)).first().asDict()
    if not check["passed"]:
        log.warning("municipality coverage check failed: %s", check)
    wh.spark.createDataFrame([check]).withColumn("check", F.lit("municipality_coverage")) \
        .write.mode("append").parquet(wh.path(META_CHECKS))
    return profile, check


def _site_weeks(wh: Warehouse, fact: DataFrame) -> DataFrame:
    checkpoint_root(wh.spark)
    stats = seasons.site_week_stats(fact)
    return seasons.attach_sites(stats, wh.read(CORE_DIM)).checkpoint()


def write_seasons_and_marts(wh: Warehouse, fact: DataFrame, with_marts: bool) -> list[WriteProfile]:
    site_weeks = _site_weeks(wh, fact)
    out = [wh.replace(seasons.effective_season_bounds(site_weeks), CORE_BOUNDS)]
    if with_marts:
        bounds = wh.read(CORE_BOUNDS)
        out.append(wh.replace(marts.weekly_bloom_metrics(site_weeks, bounds), MART_BLOOM))
        out.append(wh.replace(marts.weekly_bacteria_metrics(site_weeks, bounds), MART_BACTERIA))
    return out


def repair_geography(wh: Warehouse, landing_dir: str) -> DataFrame:
    """Fill in missing municipalities of the site dimension, then rebuild season bounds and marts.

    Returns the rows that lacked one, with what was found and how.
    """
    checkpoint_root(wh.spark)
    geography, aliases = landed.read_geography(wh.spark, landing_dir), landed.read_aliases(wh.spark, landing_dir)
    if not wh.exists(CORE_DIM):
        write_profiles_layer(wh, landing_dir)
        write_dimension(wh, landing_dir)
    dim = wh.read(CORE_DIM)
    current = feeds.current_site_list(feeds.site_list_versions(landed.read_feed_responses(wh.spark, landing_dir)))
    listed = star.resolve_municipality(current.select("id", trim_name(F.col("municipality_name")).alias("listed_name")), "listed_name", geography, aliases)
    regions = geography.select(*landed.GEOGRAPHY_COLUMNS)
    found = surveillance.repaired_geography(dim, listed.select("id", "municipality")).join(regions, "municipality", "left").checkpoint()
    # All rows of a site get the same municipality.
    offers = found.filter(F.col("municipality").isNotNull()).groupBy("id").agg(F.min(F.struct(*landed.GEOGRAPHY_COLUMNS)).alias("found"))
    filled = dim.join(offers, "id", "left").withColumns({c: F.coalesce(c, f"found.{c}") for c in landed.GEOGRAPHY_COLUMNS}).select(*dim.columns)
    wh.replace(filled, CORE_DIM)
    if not wh.exists(CORE_FACT):
        wh.replace(star.fact_water_samples(loads.ingest_results(landed.read_results(wh.spark, landing_dir))), CORE_FACT)
    write_seasons_and_marts(wh, wh.read(CORE_FACT), with_marts=True)
    return found.select("id", "municipality_raw", "method", "municipality", "nuts2_name", "distance_km")


def run_weekly_refresh(spark: SparkSession, landing_dir: str, warehouse: str,
                       run_time: datetime) -> DataFrame:
    """Load site list and profile snapshots, rebuild the dimension (with its
    coverage check) and the season bounds.  Returns rows written per table."""
    wh, run_id = Warehouse(spark, warehouse), _run_id(run_time)
    written = [write_site_list(wh, landing_dir), *write_profiles_layer(wh, landing_dir)]
    dim_profile, _ = write_dimension(wh, landing_dir)
    written.append(dim_profile)
    if wh.exists(CORE_FACT):
        fact = wh.read(CORE_FACT)
    else:
        stored = wh.stored_results()
        if stored is None:
            stored = loads.ingest_results(landed.read_results(spark, landing_dir))
        fact = star.fact_water_samples(stored)
    written += write_seasons_and_marts(wh, fact, with_marts=False)
    _log_writes(wh, run_id, run_time, "weekly_refresh", written)
    return _report(spark, [(p.table_name, p.row_count) for p in written])


def run_daily_refresh(spark: SparkSession, landing_dir: str, warehouse: str,
                      run_time: datetime) -> DataFrame:
    """Append new results, then replace the fact, season bounds and marts.

    Uses the stored dimension; a warehouse without one gets it built first
    from the landed profiles.  A failing step raises and stops later steps.
    """
    wh, run_id = Warehouse(spark, warehouse), _run_id(run_time)
    if not wh.exists(CORE_DIM):
        write_profiles_layer(wh, landing_dir)
        write_dimension(wh, landing_dir)
    results_profile, results_total = append_results(wh, landing_dir, run_id)
    fact_profile = wh.replace(star.fact_water_samples(wh.stored_results()), CORE_FACT)
    written = [results_profile, fact_profile,
               *write_seasons_and_marts(wh, wh.read(CORE_FACT), with_marts=True)]
    _log_writes(wh, run_id, run_time, "daily_refresh", written)
    rows = [("results", results_total)] + [(p.table_name, p.row_count) for p in written[1:]]
    return _report(spark, rows)


def run_ingest_all_feeds(spark: SparkSession, landing_dir: str, warehouse: str,
                         run_time: datetime) -> DataFrame:
    """One ingestion run over every feed, each with its own load strategy.

    A failing feed is logged and reported with a NULL row count; the other
    feeds still load.  Row counts are what each raw table holds afterwards.
    """
    wh, run_id = Warehouse(spark, warehouse), _run_id(run_time)
    rows: list[tuple[str, int | None]] = []
    written: list[WriteProfile] = []

    def attempt(names: list[str], step):
        try:
            result = step()
        except Exception:
            log.exception("feed load failed: %s", names)
            rows.extend((n, None) for n in names)
            return
        for name, profile, total in result:
            written.append(profile)
            rows.append((name, total))

    attempt(["waters"], lambda: [("waters", p := write_site_list(wh, landing_dir), p.row_count)])
    attempt(["profiles", "profiles__last_four_classifications"],
            lambda: [(p.table_name, p, p.row_count) for p in write_profiles_layer(wh, landing_dir)])

    def results_step():
        profile, total = append_results(wh, landing_dir, run_id)
        return [("results", profile, total)]
    attempt(["results"], results_step)
    attempt(["forecasts"], lambda: [("forecasts", p := write_forecasts(wh, landing_dir), p.row_count)])
    _log_writes(wh, run_id, run_time, "ingest_all_feeds", written)
    return _report(spark, rows)


MODEL_TABLES = ["dim_bathing_waters", "fact_water_samples", "effective_season_bounds",
                "weekly_bacteria_metrics", "weekly_bloom_metrics"]


def run_model_writes(spark: SparkSession, landing_dir: str, warehouse: str,
                     run_time: datetime) -> DataFrame:
    """Write the five modelled tables and return each write's summary."""
    wh, run_id = Warehouse(spark, warehouse), _run_id(run_time)
    write_profiles_layer(wh, landing_dir)
    dim_profile, _ = write_dimension(wh, landing_dir)
    stored = loads.ingest_results(landed.read_results(spark, landing_dir))
    fact_profile = wh.replace(star.fact_water_samples(stored), CORE_FACT)
    written = [dim_profile, fact_profile, *write_seasons_and_marts(wh, wh.read(CORE_FACT), True)]
    _log_writes(wh, run_id, run_time, "model_writes", written)
    by_name = {p.table_name: p for p in written}
    rows = [(n, by_name[n].row_count, by_name[n].column_count, ",".join(by_name[n].column_names))
            for n in MODEL_TABLES]
    schema = T.StructType([T.StructField("table_name", T.StringType(), False),
                           T.StructField("row_count", T.LongType()),
                           T.StructField("column_count", T.IntegerType()),
                           T.StructField("column_names", T.StringType())])
    return spark.createDataFrame(rows, schema)
