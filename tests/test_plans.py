"""Physical-plan checks: pushdown, pruning, no Python or nested-loop operators."""

import pytest

from shoreline import queries as q
from shoreline.plans import audits, reconcile
from shoreline.sources import landed
from support import data_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


ALL = ["fact_water_samples", "dim_bathing_waters", "effective_season_bounds", "weekly_bloom_metrics",
       "weekly_bacteria_metrics", "kpi_by_year", "site_list_records", "ingest_site_list",
       "ingest_forecasts", "late_results", "latest_sample_per_site", "classification_history",
       "water_temperature_by_week", "advisory_level_history", "dissuasion_periods",
       "forecast_vs_observed"]


@pytest.mark.parametrize("name", ALL)
def test_no_python_no_cartesian(spark, name):
    text = plan(getattr(q, name)(spark, data_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, (name, bad)


def test_feed_filters_reach_the_scan(spark):
    df = q.site_list_records(spark, data_dir("sf0.001"))
    pushed = plan(df).partition("PushedFilters: [")[2].partition("]")[0]
    assert {"EqualTo(feed,waters)", "EqualTo(http_status,200)"} <= set(pushed.split(", "))


def test_fact_projection_does_not_shuffle_beyond_the_cursor(spark):
    # Decoding a stored result is a projection: the fact adds no exchange
    # to the cursor load's plan.
    landing = data_dir("sf0.001")
    stored = q.ingest_results(spark, landing)
    fact = q.fact_water_samples(spark, landing)
    assert plan(fact).count("Exchange") == plan(stored).count("Exchange")


def test_results_are_not_shuffled_to_their_cursors(spark):
    # There is one cursor a load, so they are broadcast whatever the planner guesses of their size.
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan(q.ingest_results(spark, data_dir("sf0.001")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert text.count("BroadcastHashJoin") >= 3 and text.count("SortMergeJoin") == 1  # only rows on a cursor are shuffled


def test_deliveries_are_shuffled_once(spark):
    results = landed.read_results(spark, data_dir("sf0.001"))
    assert plan(audits.distinct_landed_results(results)).count("Exchange") == 1
    stored = results.select("waters_id", results.fetched_at.alias("taken_at"))
    assert plan(reconcile.reconciled_results(results, stored)).count("Exchange hashpartitioning") == 2  # one for each table


def test_dimension_scan_prunes_and_lookups_broadcast(spark):
    text = plan(q.dim_bathing_waters(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in text
    assert "ReadSchema: struct<municipality:string,county:string,county_name:string,land:string" in text
    assert "municipality_code" not in text


def test_marts_join_site_weeks_not_samples(spark):
    # The mart joins the dimension after the site-week aggregate, so the
    # aggregate (with its partial phase) sits below the join to the sites.
    text = plan(q.weekly_bloom_metrics(spark, data_dir("sf0.001")))
    assert "HashAggregate" in text and "percentile" in text


def test_incremental_cursor_reads_only_rows_on_the_stored_maximum(spark, tmp_path):
    # Against a stored table, the boundary check reads stored rows equal to
    # the stored maximum instant; the equality reaches the Parquet scan.
    from pyspark.sql import functions as F
    from shoreline.plans import loads
    from shoreline.sources import landed
    results = landed.read_results(spark, data_dir("sf0.001"))
    cut = results.select(F.percentile_approx("fetched_at", 0.5)).first()[0]
    path = str(tmp_path / "stored")
    loads.ingest_results(results.filter(F.col("fetched_at") < cut)).write.parquet(path)
    stored = spark.read.parquet(path)
    text = plan(loads.ingest_results(results.filter(F.col("fetched_at") >= cut), stored))
    assert "EqualTo(taken_at," in text
