"""Parsing raw JSON responses of the site-list and forecasts feeds.

Responses are landed as text, one row per HTTP response.  Bodies are parsed
with declared schemas by ``from_json`` inside the scan stage; validity is
checked separately, so a truncated body is reported instead of failing the
job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F, types as T

from shoreline.functions.exprs import parse_instant, utc_date

SITE_LIST_FEED = "waters"
FORECAST_FEED = "forecasts"
HTTP_OK = 200

SITE_RECORD_TYPE = T.StructType([
    T.StructField("bathingWater", T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("municipality", T.StructType([T.StructField("name", T.StringType())])),
    ])),
    T.StructField("dissuasion", T.StructType([
        T.StructField("type", T.StringType()),
        T.StructField("issuedAt", T.StringType()),
    ])),
    T.StructField("advisoryLevel", T.LongType()),
])

FORECAST_BODY_TYPE = T.StructType([
    T.StructField("forecasts", T.ArrayType(T.StructType([
        T.StructField("bathingWaterId", T.StringType()),
        T.StructField("forecastDate", T.StringType()),
        T.StructField("algaeRisk", T.StringType()),
        T.StructField("bacteriaRisk", T.StringType()),
        T.StructField("waterTemp", T.DoubleType()),
    ]))),
])


def is_valid_json(body: Column) -> Column:
    """True when the text is exactly one JSON value; repeated keys are allowed.

    Spark's parsers stop after the first complete value.  Inside a list the
    text must therefore be the only element, and inside an object the only
    member: no text that ends its value early passes both.
    """
    in_list = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    in_object = F.json_object_keys(F.concat(F.lit('{"v":'), body, F.lit("}"))) == F.array(F.lit("v"))
    return F.coalesce(in_list & in_object, F.lit(False))


def is_json_array(body: Column) -> Column:
    return is_valid_json(body) & F.json_array_length(body).isNotNull()


def successful(responses: DataFrame, feed: str) -> DataFrame:
    """Responses of ``feed`` with HTTP status 200."""
    return responses.filter((F.col("feed") == feed) & (F.col("http_status") == HTTP_OK))


def site_list_records(responses: DataFrame) -> DataFrame:
    """One typed row per record of every successful site-list response; a body that is no array has none."""
    parsed = successful(responses, SITE_LIST_FEED).filter(is_json_array(F.col("body"))).select(
        "response_id", "fetched_at", utc_date(F.col("fetched_at")).alias("load_date"),
        F.posexplode(F.from_json("body", T.ArrayType(SITE_RECORD_TYPE))).alias("list_idx", "r"))
    return parsed.select(
        "response_id", F.col("list_idx").cast("int").alias("list_idx"), "load_date", "fetched_at",
        F.col("r.bathingWater.id").alias("id"),
        F.col("r.bathingWater.name").alias("name"),
        F.col("r.bathingWater.municipality.name").alias("municipality_name"),
        F.col("r.dissuasion.type").alias("dissuasion_type"),
        parse_instant(F.col("r.dissuasion.issuedAt")).alias("dissuasion_issued_at"),
        F.col("r.advisoryLevel").alias("advisory_level"),
        F.col("r.dissuasion").isNotNull().alias("has_dissuasion"))


def site_list_raw_records(responses: DataFrame) -> DataFrame:
    """Records of successful site-list responses as JSON text, with load date."""
    return successful(responses, SITE_LIST_FEED).filter(is_json_array(F.col("body"))).select(
        "response_id", "fetched_at", utc_date(F.col("fetched_at")).alias("load_date"),
        F.posexplode(F.from_json("body", T.ArrayType(T.StringType()))).alias("list_idx", "record"))


def json_field_paths(records: DataFrame, json_col: str, keep: list[str]) -> DataFrame:
    """One row per field path present in each JSON object of ``json_col``.

    Paths join keys with dots; a key whose value is null is present, and an
    object counts as well as its members, at any depth.  Each level is a
    ``from_json`` into a string map and an ``explode``, so the walk is
    row-local; it ends at the first level without members.
    """
    as_map = T.MapType(T.StringType(), T.StringType())
    level = records.select(*keep, F.explode(F.from_json(json_col, as_map)).alias("field_path", "_v"))
    out = level
    while True:
        level = level.filter(F.ltrim("_v").startswith("{"))
        if level.isEmpty():
            return out.drop("_v")
        level = level.select(
            *keep, "field_path", F.explode(F.from_json("_v", as_map)).alias("_k", "_v2")).select(
            *keep, F.concat_ws(".", "field_path", "_k").alias("field_path"), F.col("_v2").alias("_v"))
        out = out.unionByName(level)


def forecast_records(responses: DataFrame) -> DataFrame:
    """One row per forecast element of every successful, valid forecasts body."""
    ok = successful(responses, FORECAST_FEED).filter(is_valid_json(F.col("body")))
    parsed = ok.select("response_id", "waters_id", "fetched_at",
                       utc_date(F.col("fetched_at")).alias("load_date"),
                       F.posexplode(F.from_json("body", FORECAST_BODY_TYPE)["forecasts"]).alias("list_idx", "f"))
    return parsed.select(
        "response_id", "waters_id", "fetched_at", "load_date",
        F.col("list_idx").cast("int").alias("list_idx"),
        F.try_to_timestamp(F.col("f.forecastDate"), F.lit("yyyy-MM-dd")).cast("date").alias("forecast_date"),
        F.col("f.algaeRisk").alias("algae_risk"),
        F.col("f.bacteriaRisk").alias("bacteria_risk"),
        F.col("f.waterTemp").alias("water_temp"))


def response_errors(responses: DataFrame) -> DataFrame:
    """Per feed and UTC fetch date with a problem: failed calls, invalid bodies."""
    failed = F.col("http_status") != HTTP_OK
    invalid = ~failed & ~is_valid_json(F.col("body"))
    report = responses.groupBy("feed", utc_date(F.col("fetched_at")).alias("fetch_date")).agg(
        F.count(F.lit(1)).alias("n_responses"),
        F.count_if(failed).alias("n_http_errors"),
        F.count_if(invalid).alias("n_invalid_json"))
    return report.filter((F.col("n_http_errors") > 0) | (F.col("n_invalid_json") > 0))
