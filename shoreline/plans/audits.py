"""Steward and audit reports over the raw layer and the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from shoreline.functions import codes
from shoreline.functions.exprs import count_where, parse_decimal, parse_instant
from shoreline.plans.star import latest_eligible_class
from shoreline.functions.exprs import is_number
from shoreline.operators.sizing import tasks_for
from shoreline.sources.landed import RESULT_RECORD_COLUMNS


def site_change_log(versions: DataFrame) -> DataFrame:
    """Per site: versions, distinct contents, first and last validity, listed now."""
    is_open = F.col("_valid_to").isNull()
    return versions.groupBy("waters_id").agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.count_distinct("_row_id").alias("n_distinct_contents"),
        F.min("_valid_from").alias("first_valid_from"),
        F.when(~F.bool_or(is_open), F.max("_valid_to")).alias("last_valid_to"),
        F.bool_or(is_open).alias("is_current"))


def duplicate_open_profiles(dim: DataFrame) -> DataFrame:
    """Sites with two or more dimension rows."""
    return dim.groupBy("id").agg(F.count(F.lit(1)).alias("n_rows")).filter(F.col("n_rows") >= 2)


def orphan_result_sites(site_stats: DataFrame, dim: DataFrame, versions: DataFrame) -> DataFrame:
    """Sites with stored samples but no dimension row, and whether they were
    ever profiled (a retired site)."""
    per_site = site_stats.groupBy("id").agg(
        F.sum("n_rows").cast("bigint").alias("n_samples"),
        F.min("first_taken_at").alias("first_taken_at"),
        F.max("last_taken_at").alias("last_taken_at"))
    orphans = per_site.join(dim.select("id"), "id", "left_anti")
    profiled = versions.select(F.col("waters_id").alias("id")).distinct().withColumn(
        "ever_profiled", F.lit(True))
    return orphans.join(profiled, "id", "left").select(
        "id", "n_samples", "first_taken_at", "last_taken_at",
        F.coalesce("ever_profiled", F.lit(False)).alias("ever_profiled"))


def unknown_status_codes(stored_results: DataFrame, open_versions: DataFrame) -> DataFrame:
    """Non-NULL codes outside the known code lists, per field and code."""
    checks = [
        ("algal_id", codes.ALGAL_STATUS),
        ("escherichia_coli_assess_id", codes.ASSESSMENT_STATUS),
        ("intestinal_enterococci_assess_id", codes.ASSESSMENT_STATUS),
    ]
    entries = F.array(*[F.struct(F.lit(name).alias("field"), F.col(name).cast("bigint").alias("code"),
                                 F.col(name).isin([r[0] for r in rows]).alias("known"))
                        for name, rows in checks])
    results = stored_results.select(F.explode(entries).alias("e")).select("e.*")
    wt = F.col("bathing_water__water_type_id")
    profiles = open_versions.select(F.lit("bathing_water__water_type_id").alias("field"),
                                    wt.cast("bigint").alias("code"),
                                    wt.isin([r[0] for r in codes.WATER_TYPE_STATUS]).alias("known"))
    unknown = results.unionByName(profiles).filter(F.col("code").isNotNull() & ~F.col("known"))
    return unknown.groupBy("field", "code").agg(F.count(F.lit(1)).alias("n_rows"))


def _parse_counts(df: DataFrame, field: str, text: str, parsed) -> DataFrame:
    value = parsed(F.col(text))
    return df.agg(
        count_where(F.col(text).isNull()).alias("n_null"),
        count_where(F.col(text).isNotNull() & value.isNull()).alias("n_unparsable"),
        count_where(F.isnan(value) if value is not None else F.lit(False)).alias("n_nan"),
    ).select(F.lit(field).alias("field"), "*")


def unparsable_value_counts(landed_results: DataFrame, open_versions: DataFrame) -> DataFrame:
    """NULL, unparsable and NaN counts of the text fields that are parsed."""
    taken = landed_results.agg(
        count_where(F.col("taken_at").isNull()).alias("n_null"),
        count_where(F.col("taken_at").isNotNull() & parse_instant(F.col("taken_at")).isNull())
        .alias("n_unparsable"),
        F.lit(0).cast("bigint").alias("n_nan")).select(F.lit("taken_at").alias("field"), "*")
    temp = _parse_counts(landed_results, "water_temp", "water_temp", parse_decimal)
    coord = lambda c: parse_decimal(c, allow_nan=True)
    lon = _parse_counts(open_versions, "longitude",
                        "bathing_water__sampling_point_position__longitude", coord)
    lat = _parse_counts(open_versions, "latitude",
                        "bathing_water__sampling_point_position__latitude", coord)
    return taken.unionByName(temp).unionByName(lon).unionByName(lat)


def municipality_resolution(dim_with_resolution: DataFrame) -> DataFrame:
    """Per distinct trimmed municipality spelling: resolved name, alias use, sites."""
    return dim_with_resolution.groupBy("municipality_raw").agg(
        F.any_value("municipality").alias("municipality"),
        F.bool_or("_via_alias").alias("via_alias"),
        F.count(F.lit(1)).alias("n_sites"))


def classification_history(open_versions_nested: DataFrame) -> DataFrame:
    """Every classification entry of the current profiles, chosen one marked."""
    picked = open_versions_nested.select(
        "waters_id", "last_four_classifications",
        latest_eligible_class(F.col("last_four_classifications"))["idx"].alias("_pick"))
    entries = picked.select("waters_id", "_pick",
                            F.posexplode("last_four_classifications").alias("list_idx", "e"))
    return entries.select(
        "waters_id", F.col("list_idx").cast("int").alias("list_idx"),
        F.col("e")["year"].alias("year"), F.col("e")["quality_class_id"].alias("quality_class_id"),
        codes.decode(F.col("e")["quality_class_id"], codes.QUALITY_CLASS_STATUS).alias("quality_status_code"),
        F.coalesce(F.col("_pick") == F.col("list_idx"), F.lit(False)).alias("is_selected"))


def distinct_landed_results(landed_results: DataFrame) -> DataFrame:
    """Every distinct landed record with its delivery count and first delivery."""
    return landed_results.repartition(tasks_for(landed_results), *RESULT_RECORD_COLUMNS).groupBy(*RESULT_RECORD_COLUMNS).agg(
        F.count(F.lit(1)).alias("n_deliveries"),
        F.min(F.struct("fetched_at", "load_id")).alias("_first")).select(
        "waters_id", "taken_at", parse_instant(F.col("taken_at")).alias("taken_at_utc"),
        *RESULT_RECORD_COLUMNS[2:], "n_deliveries",
        F.col("_first")["load_id"].alias("first_load_id"),
        F.col("_first")["fetched_at"].alias("first_fetched_at"))


def site_counts_by_region(dim: DataFrame) -> DataFrame:
    geocoded = is_number(F.col("latitude")) & is_number(F.col("longitude"))
    return dim.groupBy("nuts2_name", "water_type_status_code").agg(
        F.count(F.lit(1)).alias("n_sites"),
        count_where(F.col("is_eu_designated")).alias("n_eu_designated"),
        count_where(geocoded).alias("n_geocoded"),
        count_where(F.col("municipality").isNull()).alias("n_orphaned"))


def quality_class_by_region(dim: DataFrame) -> DataFrame:
    return dim.groupBy("nuts2_name", "quality_status_code").agg(
        F.count(F.lit(1)).alias("n_sites"), F.max("classification_year").alias("latest_year"))
