"""The star schema: site dimension and sample fact.

Both are projections of raw-layer tables.  Code lists are decoded with
literal maps, the classification choice is an array expression on the row,
and only the two reference tables (geography, aliases; fixed size) are
joined, by broadcast.  Neither model shuffles its large input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from shoreline.functions import codes
from shoreline.functions.exprs import calendar_parts, parse_decimal, trim_name
from shoreline.operators.sizing import broadcast_if_bounded
from shoreline.sources.landed import GEOGRAPHY_COLUMNS

DIM_COLUMNS = [
    "id", "name", "water_type_id", "water_type_status_code", "is_eu_designated",
    "classification_year", "quality_status_code", "algae_bloom_risk", "cyanobacteria_risk",
    "municipality_raw", "municipality", "county", "county_name", "land", "nuts1_name",
    "nuts2_name", "longitude", "latitude", "_load_id", "_row_id",
]

FACT_COLUMNS = [
    "id", "taken_at", "sample_date", "sample_year", "sample_month", "sample_week",
    "algal_id", "algal_status_code", "has_algae_data", "is_bloom",
    "ecoli_assess_id", "ecoli_status_code", "ecoli_count", "ecoli_count_prefix",
    "has_ecoli_data", "is_ecoli_fail", "is_ecoli_warning",
    "enterococci_assess_id", "enterococci_status_code", "enterococci_count",
    "enterococci_count_prefix", "has_enterococci_data", "is_enterococci_fail",
    "is_enterococci_warning", "has_bacteria_data", "is_bacteria_fail", "is_bacteria_warning",
    "water_temp", "_load_id", "_row_id",
]


def latest_eligible_class(classifications: Column) -> Column:
    """The chosen entry of a classification list, as a struct with
    ``year``, ``cls`` and ``idx``; NULL when no entry is eligible.

    Eligible entries have a class that is neither NULL nor pending.  The
    highest year wins, NULL years last, ties to the lowest list position.
    The choice is ``array_max`` over sort keys, evaluated on the row.
    """
    keyed = F.transform(classifications, lambda e, i: F.struct(
        e["year"].isNotNull().alias("has_year"),
        F.coalesce(e["year"], F.lit(0).cast("bigint")).alias("year_key"),
        (-i).alias("neg_idx"),
        e["quality_class_id"].alias("cls"),
        e["year"].alias("year"),
        i.alias("idx")))
    eligible = F.filter(keyed, lambda s: s["cls"].isNotNull()
                        & (s["cls"] != F.lit(codes.PENDING_QUALITY_CLASS)))
    return F.array_max(eligible)


def resolve_municipality(df: DataFrame, raw_col: str, geography: DataFrame,
                         aliases: DataFrame) -> DataFrame:
    """Swap a listed alias for its canonical name, then attach the geography.

    Matching is exact (case and accents matter); unmatched names get NULL
    geography.  Both reference tables are broadcast after a size check.
    """
    alias = broadcast_if_bounded(aliases.select(
        F.col("source_name").alias("_alias_source"), F.col("canonical_name").alias("_alias_target")))
    geo = broadcast_if_bounded(geography.select(*GEOGRAPHY_COLUMNS).withColumnRenamed(
        "municipality", "_geo_municipality"))
    with_alias = df.join(alias, F.col(raw_col) == F.col("_alias_source"), "left").withColumn(
        "_resolved", F.coalesce(F.col("_alias_target"), F.col(raw_col)))
    return (with_alias.join(geo, F.col("_resolved") == F.col("_geo_municipality"), "left")
            .withColumn("municipality", F.col("_geo_municipality"))
            .withColumn("_via_alias", F.col("_alias_target").isNotNull())
            .drop("_alias_source", "_alias_target", "_resolved", "_geo_municipality"))


def _dimension(sites: DataFrame, geography: DataFrame, aliases: DataFrame,
               keep_resolution: bool, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode, parse and resolve a site table with canonical raw columns."""
    wt = F.col("_water_type")
    decoded = sites.select(
        "id", "name",
        codes.known_code(wt, codes.WATER_TYPE_STATUS).alias("water_type_id"),
        codes.decode(wt, codes.WATER_TYPE_STATUS).alias("water_type_status_code"),
        "is_eu_designated",
        F.col("_class_year").alias("classification_year"),
        codes.decode(F.col("_class_id"), codes.QUALITY_CLASS_STATUS).alias("quality_status_code"),
        "algae_bloom_risk", "cyanobacteria_risk",
        trim_name(F.col("_municipality")).alias("municipality_raw"),
        parse_decimal(F.col("_longitude"), allow_nan=True).alias("longitude"),
        parse_decimal(F.col("_latitude"), allow_nan=True).alias("latitude"),
        "_load_id", "_row_id", *keep)
    resolved = resolve_municipality(decoded, "municipality_raw", geography, aliases)
    return resolved.select(*DIM_COLUMNS, *keep, *(["_via_alias"] if keep_resolution else []))


def dim_bathing_waters(open_versions: DataFrame, geography: DataFrame, aliases: DataFrame,
                       keep_resolution: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Site dimension from open profile versions with the payload nested.

    Columns named in ``keep`` are carried along.
    """
    bw = F.col("bathing_water")
    pick = latest_eligible_class(F.col("last_four_classifications"))
    sites = open_versions.select(
        F.col("waters_id").alias("id"), bw["name"].alias("name"),
        bw["water_type_id"].alias("_water_type"), bw["eu_type"].alias("is_eu_designated"),
        pick["year"].alias("_class_year"), pick["cls"].alias("_class_id"),
        F.col("algae").alias("algae_bloom_risk"), F.col("cyano").alias("cyanobacteria_risk"),
        bw["municipality"]["name"].alias("_municipality"),
        bw["sampling_point_position"]["longitude"].alias("_longitude"),
        bw["sampling_point_position"]["latitude"].alias("_latitude"),
        "_load_id", "_row_id", *keep)
    return _dimension(sites, geography, aliases, keep_resolution, keep)


def dim_from_raw_tables(profiles: DataFrame, classifications: DataFrame, geography: DataFrame,
                        aliases: DataFrame) -> DataFrame:
    """Site dimension from the stored raw layer: the flat versioned profiles
    table and its classification child table.

    The child rows of open versions are reduced to the chosen entry per
    parent with ``max_by`` (partial aggregation, at most four rows per
    parent), then left-joined to the parent version on its row id.
    """
    current = profiles.filter(F.col("_valid_to").isNull())
    eligible = classifications.filter(F.col("quality_class_id").isNotNull()
                                      & (F.col("quality_class_id") != codes.PENDING_QUALITY_CLASS))
    rank = F.struct(F.col("year").isNotNull(), F.coalesce("year", F.lit(0).cast("bigint")),
                    -F.col("list_idx"))
    picks = eligible.join(current.select(F.col("_row_id").alias("_parent_id")).distinct(),
                          "_parent_id", "left_semi").groupBy("_parent_id").agg(
        F.max_by(F.struct("year", "quality_class_id"), rank).alias("_pick"))
    sites = current.join(picks, current["_row_id"] == picks["_parent_id"], "left").select(
        F.col("waters_id").alias("id"), F.col("bathing_water__name").alias("name"),
        F.col("bathing_water__water_type_id").alias("_water_type"),
        F.col("bathing_water__eu_type").alias("is_eu_designated"),
        F.col("_pick")["year"].alias("_class_year"),
        F.col("_pick")["quality_class_id"].alias("_class_id"),
        F.col("algae").alias("algae_bloom_risk"), F.col("cyano").alias("cyanobacteria_risk"),
        F.col("bathing_water__municipality__name").alias("_municipality"),
        F.col("bathing_water__sampling_point_position__longitude").alias("_longitude"),
        F.col("bathing_water__sampling_point_position__latitude").alias("_latitude"),
        "_load_id", "_row_id")
    return _dimension(sites, geography, aliases, keep_resolution=False)


def _indicator(prefix: str, assess_col: str, count_col: str, prefix_col: str) -> dict[str, Column]:
    status = codes.decode(F.col(assess_col), codes.ASSESSMENT_STATUS)
    return {
        f"{prefix}_assess_id": F.col(assess_col),
        f"{prefix}_status_code": status,
        f"{prefix}_count": F.col(count_col),
        f"{prefix}_count_prefix": F.col(prefix_col),
        f"has_{prefix}_data": status.isin("pass", "warning", "fail"),
        f"is_{prefix}_fail": status == "fail",
        f"is_{prefix}_warning": status == "warning",
    }


def fact_water_samples(stored_results: DataFrame) -> DataFrame:
    """Sample fact: one row per stored result, flags three-valued.

    The combined bacteria flags follow SQL three-valued logic: data or a
    failure in either indicator; a warning when either warns and neither
    fails, a missing status counting as not failed.
    """
    algal_status = codes.decode(F.col("algal_id"), codes.ALGAL_STATUS)
    cols: dict[str, Column] = {"id": F.col("waters_id"), "taken_at": F.col("taken_at")}
    cols.update(calendar_parts(F.col("taken_at")))
    cols.update({
        "algal_id": codes.known_code(F.col("algal_id"), codes.ALGAL_STATUS),
        "algal_status_code": algal_status,
        "has_algae_data": algal_status.isin("bloom", "no_bloom"),
        "is_bloom": algal_status == "bloom",
    })
    cols.update(_indicator("ecoli", "escherichia_coli_assess_id", "escherichia_coli_count",
                           "escherichia_coli_prefix"))
    cols.update(_indicator("enterococci", "intestinal_enterococci_assess_id",
                           "intestinal_enterococci_count", "intestinal_enterococci_prefix"))
    fact = stored_results.select(*[c.alias(n) for n, c in cols.items()],
                                 "water_temp", "load_id", "_row_id")
    not_failed = ~(F.coalesce(F.col("is_ecoli_fail"), F.lit(False))
                   | F.coalesce(F.col("is_enterococci_fail"), F.lit(False)))
    return fact.select(
        *FACT_COLUMNS[:24],
        (F.col("has_ecoli_data") | F.col("has_enterococci_data")).alias("has_bacteria_data"),
        (F.col("is_ecoli_fail") | F.col("is_enterococci_fail")).alias("is_bacteria_fail"),
        ((F.col("is_ecoli_warning") | F.col("is_enterococci_warning")) & not_failed)
        .alias("is_bacteria_warning"),
        parse_decimal(F.col("water_temp")).alias("water_temp"),
        F.col("load_id").alias("_load_id"),
        "_row_id")
