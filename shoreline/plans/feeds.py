"""Raw-layer loads and reports of the site-list and forecasts feeds.

* Site list: weekly full snapshots (one per UTC fetch date), versioned like
  the profiles; a load holding a record without a site id is rejected as a
  whole and an empty load changes nothing.
* Forecasts: replace load, only the latest fetch date is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from shoreline.functions.exprs import count_where, rate_pct, utc_date
from shoreline.operators import versioning
from shoreline.sources import feeds

SITE_CONTENT_COLUMNS = ["id", "name", "municipality_name", "dissuasion_type",
                        "dissuasion_issued_at", "advisory_level"]

SITE_RECORD_COLUMNS = ["response_id", "list_idx", "load_date"] + SITE_CONTENT_COLUMNS

FORECAST_COLUMNS = ["waters_id", "list_idx", "forecast_date", "algae_risk", "bacteria_risk",
                    "water_temp"]


def _missing_id() -> Column:
    return F.col("id").isNull() | (F.col("id") == "")


def site_list_load_checks(records: DataFrame) -> DataFrame:
    """Per load date: all records and records without a site id."""
    return records.groupBy("load_date").agg(F.count(F.lit(1)).alias("n_records"),
                                            F.count_if(_missing_id()).alias("n_bad_records"))


def failed_site_list_loads(records: DataFrame) -> DataFrame:
    return site_list_load_checks(records).filter(F.col("n_bad_records") > 0)


def accepted_site_list(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Records of every accepted site-list load, and those loads numbered.

    A load is one UTC fetch date; it is accepted when none of its records
    lacks a site id.
    """
    records = feeds.site_list_records(responses)
    accepted = site_list_load_checks(records).filter(F.col("n_bad_records") == 0).select("load_date")
    ok = feeds.successful(responses, feeds.SITE_LIST_FEED).withColumn(
        "load_date", utc_date(F.col("fetched_at")))
    loads = versioning.number_loads(ok.join(accepted, "load_date", "left_semi"), "load_date", "fetched_at")
    return records.join(accepted, "load_date", "left_semi"), loads


def _periods(snapshots: DataFrame, loads: DataFrame, content_cols: list[str]) -> DataFrame:
    """Maximal runs of consecutive loads holding the same ``content_cols``."""
    periods = versioning.snapshot_versions(snapshots, load_col="load_date", time_col="fetched_at",
                                           content_cols=content_cols, loads=loads)
    return periods.select(*content_cols, F.col("_valid_from").alias("valid_from"),
                          F.col("_valid_to").alias("valid_to"))


def site_list_versions(responses: DataFrame) -> DataFrame:
    """Versions of the site list from every accepted load."""
    snapshots, loads = accepted_site_list(responses)
    versions = versioning.snapshot_versions(snapshots, load_col="load_date", time_col="fetched_at",
                                            content_cols=SITE_CONTENT_COLUMNS, loads=loads)
    return versions.select(*SITE_CONTENT_COLUMNS, "_valid_from", "_valid_to")


def advisory_level_periods(responses: DataFrame) -> DataFrame:
    """Per site, the periods during which the site list gave it one advisory level.

    A period is a maximal run of consecutive accepted loads listing the site
    at that level (a NULL level is a level of its own): it starts at the
    first load of the run and ends at the next load, NULL while it lasts.
    Changes of name or dissuasion do not split a period, and a load missing
    the site ends it.  The plan is the versioned load restricted to the site
    id and level, so it shuffles once by (site, level) hash.
    """
    snapshots, loads = accepted_site_list(responses)
    return _periods(snapshots, loads, ["id", "advisory_level"])


def dissuasion_periods(responses: DataFrame) -> DataFrame:
    """Per site, the periods during which the site list advised against bathing.

    Like ``advisory_level_periods`` over the listed dissuasions: a period is
    a maximal run of consecutive accepted loads listing the site with the
    same dissuasion type and issue time.
    """
    snapshots, loads = accepted_site_list(responses)
    advised = snapshots.filter(F.col("dissuasion_type").isNotNull())
    return _periods(advised, loads, ["id", "dissuasion_type", "dissuasion_issued_at"])


def current_site_list(versions: DataFrame) -> DataFrame:
    return versioning.open_versions(versions).select(
        "id", "name", "municipality_name", "advisory_level", "_valid_from")


def field_drift(responses: DataFrame) -> DataFrame:
    """Per JSON field path of site-list records: first and last load, records."""
    raw = feeds.site_list_raw_records(responses)
    paths = feeds.json_field_paths(raw, "record", ["response_id", "list_idx", "load_date"]).distinct()  # keys may repeat
    return paths.groupBy("field_path").agg(F.min("load_date").alias("first_load_date"),
                                           F.max("load_date").alias("last_load_date"),
                                           F.count(F.lit(1)).alias("n_records"))


def forecast_history(responses: DataFrame) -> DataFrame:
    return feeds.forecast_records(responses).select(
        "response_id", "waters_id", "fetched_at", "list_idx", "forecast_date", "algae_risk",
        "bacteria_risk", "water_temp")


def latest_forecasts(responses: DataFrame) -> DataFrame:
    """Forecast rows of the latest successful fetch date only."""
    ok = feeds.successful(responses, feeds.FORECAST_FEED)
    latest = ok.select(F.max(utc_date(F.col("fetched_at")))).scalar()
    records = feeds.forecast_records(responses)
    return records.filter(F.col("load_date") == latest).select(*FORECAST_COLUMNS)


def forecasts_for_listed_sites(forecasts: DataFrame, site_list: DataFrame) -> DataFrame:
    listed = site_list.select(F.col("id").alias("waters_id")).distinct()
    return forecasts.join(listed, "waters_id", "left_semi")


def site_day_outcomes(fact: DataFrame) -> DataFrame:
    """Per site and sampling date: samples with algae and bacteria data, blooms
    and bacteria failures (partial aggregation before the shuffle)."""
    return fact.groupBy(F.col("id").alias("waters_id"), F.col("sample_date").alias("forecast_date")).agg(
        count_where(F.col("has_algae_data")).alias("n_algae"),
        count_where(F.col("is_bloom")).alias("n_blooms"),
        count_where(F.col("has_bacteria_data")).alias("n_bacteria"),
        count_where(F.col("is_bacteria_fail")).alias("n_fails"))


def forecast_vs_observed(forecasts: DataFrame, outcomes: DataFrame) -> DataFrame:
    """How forecast risk levels turned out, per indicator and risk level.

    Every forecast record (each issue counts) is matched with the samples of
    its site taken on the forecast date (UTC), by an equi-join on site and
    date with ``site_day_outcomes``.  Per indicator ('algae': blooms among
    samples with algae data; 'bacteria': failures among samples with bacteria
    data) and risk level (NULL is a level): forecasts, forecasts with at
    least one such sample, the samples, the events and the event rate in
    percent (2 decimals, NULL without samples).
    """
    joined = forecasts.select("waters_id", "forecast_date", "algae_risk", "bacteria_risk").join(
        outcomes, ["waters_id", "forecast_date"], "left")

    def count(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0))

    long = joined.select(F.explode(F.array(
        F.struct(F.lit("algae").alias("indicator"), F.col("algae_risk").alias("risk_level"),
                 count("n_algae").alias("n_samples"), count("n_blooms").alias("n_events")),
        F.struct(F.lit("bacteria").alias("indicator"), F.col("bacteria_risk").alias("risk_level"),
                 count("n_bacteria").alias("n_samples"), count("n_fails").alias("n_events")))).alias("f")
    ).select("f.*")
    return long.groupBy("indicator", "risk_level").agg(
        F.count(F.lit(1)).alias("n_forecasts"),
        F.count_if(F.col("n_samples") > 0).alias("n_forecasts_observed"),
        F.sum("n_samples").cast("bigint").alias("n_samples"),
        F.sum("n_events").cast("bigint").alias("n_events"),
        rate_pct(F.sum("n_events"), F.sum("n_samples"), 2).alias("event_rate_pct"))


def site_list_profile_mismatch(site_list: DataFrame, open_profiles: DataFrame) -> DataFrame:
    """Ids on exactly one of the current site list and the current profiles."""
    listed = site_list.select("id").distinct().withColumn("_listed", F.lit(True))
    profiled = open_profiles.select(F.col("waters_id").alias("id")).distinct().withColumn(
        "_profiled", F.lit(True))
    both = listed.join(profiled, "id", "full_outer")
    return both.filter(F.col("_listed").isNull() | F.col("_profiled").isNull()).select(
        "id", F.when(F.col("_listed").isNull(), F.lit("profile_only")).otherwise(F.lit("list_only"))
        .alias("side"))
