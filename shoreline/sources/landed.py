"""Readers for landed feed data and reference tables, with declared schemas.

A landing folder holds one Parquet dataset per table
(``<landing>/<table>.parquet``): result records and profile snapshots as
fetched, raw JSON responses of the site-list and forecasts feeds, and the
geography master with its alias list.  Reading with a declared schema keeps
jobs independent of what a single file happens to contain and lets Spark
prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, types as T

RESULTS_SCHEMA = T.StructType([
    T.StructField("load_id", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("waters_id", T.StringType()),
    T.StructField("taken_at", T.StringType()),
    T.StructField("algal_id", T.LongType()),
    T.StructField("escherichia_coli_assess_id", T.LongType()),
    T.StructField("escherichia_coli_count", T.LongType()),
    T.StructField("escherichia_coli_prefix", T.StringType()),
    T.StructField("intestinal_enterococci_assess_id", T.LongType()),
    T.StructField("intestinal_enterococci_count", T.LongType()),
    T.StructField("intestinal_enterococci_prefix", T.StringType()),
    T.StructField("water_temp", T.StringType()),
    T.StructField("comment", T.StringType()),
])

# Columns that identify a result record: the site and every payload field,
# text as landed.
RESULT_RECORD_COLUMNS = [f.name for f in RESULTS_SCHEMA.fields[2:]]

BATHING_WATER_TYPE = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("water_type_id", T.LongType()),
    T.StructField("eu_type", T.BooleanType()),
    T.StructField("municipality", T.StructType([T.StructField("name", T.StringType())])),
    T.StructField("sampling_point_position", T.StructType([
        T.StructField("longitude", T.StringType()),
        T.StructField("latitude", T.StringType()),
    ])),
])

CLASSIFICATION_TYPE = T.StructType([
    T.StructField("quality_class_id", T.LongType()),
    T.StructField("year", T.LongType()),
])

PROFILES_SCHEMA = T.StructType([
    T.StructField("load_id", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("waters_id", T.StringType()),
    T.StructField("bathing_water", BATHING_WATER_TYPE),
    T.StructField("algae", T.BooleanType()),
    T.StructField("cyano", T.BooleanType()),
    T.StructField("last_four_classifications", T.ArrayType(CLASSIFICATION_TYPE)),
])

# Profile content: everything but the load bookkeeping.
PROFILE_CONTENT_COLUMNS = [f.name for f in PROFILES_SCHEMA.fields[2:]]

FEED_RESPONSES_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("waters_id", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

GEOGRAPHY_SCHEMA = T.StructType([
    T.StructField("municipality", T.StringType()),
    T.StructField("municipality_code", T.IntegerType()),
    T.StructField("county", T.StringType()),
    T.StructField("county_name", T.StringType()),
    T.StructField("county_code", T.IntegerType()),
    T.StructField("land", T.StringType()),
    T.StructField("nuts1_code", T.StringType()),
    T.StructField("nuts1_name", T.StringType()),
    T.StructField("nuts2_code", T.StringType()),
    T.StructField("nuts2_name", T.StringType()),
    T.StructField("nuts3_code", T.StringType()),
])

# The geography columns the models use.
GEOGRAPHY_COLUMNS = ["municipality", "county", "county_name", "land", "nuts1_name", "nuts2_name"]

ALIASES_SCHEMA = T.StructType([
    T.StructField("source_name", T.StringType()),
    T.StructField("canonical_name", T.StringType()),
])


def table_path(landing_dir: str, name: str) -> str:
    return f"{landing_dir.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a stored Parquet table, with a declared schema when given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_results(spark: SparkSession, landing_dir: str) -> DataFrame:
    return scan_table(spark, table_path(landing_dir, "water_results"), RESULTS_SCHEMA)


def read_profiles(spark: SparkSession, landing_dir: str) -> DataFrame:
    return scan_table(spark, table_path(landing_dir, "water_profiles"), PROFILES_SCHEMA)


def read_feed_responses(spark: SparkSession, landing_dir: str) -> DataFrame:
    return scan_table(spark, table_path(landing_dir, "feed_responses"), FEED_RESPONSES_SCHEMA)


def read_geography(spark: SparkSession, landing_dir: str) -> DataFrame:
    return scan_table(spark, table_path(landing_dir, "geo_municipalities"), GEOGRAPHY_SCHEMA)


def read_aliases(spark: SparkSession, landing_dir: str) -> DataFrame:
    return scan_table(spark, table_path(landing_dir, "municipality_aliases"), ALIASES_SCHEMA)

