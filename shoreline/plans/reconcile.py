"""One row per sample from everything that was ever delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from shoreline.functions.exprs import parse_instant
from shoreline.operators.hashing import content_hash
from shoreline.operators.sizing import tasks_for
from shoreline.plans import jobs, loads, star
from shoreline.sources import landed

MEASURED_COLUMNS = landed.RESULT_RECORD_COLUMNS[2:]
RECONCILED = "raw/results_reconciled"


def reconciled_results(results: DataFrame, stored: DataFrame) -> DataFrame:
    """The latest delivery of each sample, a site and an instant, whatever the cursor.

    Of deliveries at the same time the greatest wins, column by column, NULL
    lowest, so the order of the input doesn't matter.  Deliveries are counted,
    and so are their different contents.  ``is_restored`` marks samples that
    ``stored``, the cursor load's table, lacks.

    Deliveries are shuffled once, by site and instant, so a site's samples are
    spread over tasks.
    """
    key = ["waters_id", "taken_at"]
    tasks = tasks_for(results)
    contents = (results.withColumn("taken_at", parse_instant(F.col("taken_at"))).filter(F.col("taken_at").isNotNull()).repartition(tasks, *key)
                .groupBy(*key, *MEASURED_COLUMNS).agg(
                    F.count("*").alias("n"), F.min("fetched_at").alias("first"), F.max(F.struct("fetched_at", "load_id")).alias("last")))
    samples = contents.groupBy(*key).agg(
        F.max(F.struct(F.col("last.fetched_at").alias("at"), *MEASURED_COLUMNS, F.col("last.load_id").alias("load_id"))).alias("latest"),
        F.sum("n").alias("n_deliveries"), F.count("*").alias("n_contents"), F.min("first").alias("first_fetched_at"), F.max("last.fetched_at").alias("last_fetched_at"))
    known = stored.select(*key).repartition(tasks, *key).distinct().withColumn("known", F.lit(True))
    return samples.join(known, key, "left").select(
        *key, *[f"latest.{c}" for c in MEASURED_COLUMNS], "n_deliveries", "n_contents", "first_fetched_at", "last_fetched_at",
        F.col("known").isNull().alias("is_restored"), "latest.load_id")


def rebuild_from_all_deliveries(wh: jobs.Warehouse, landing_dir: str) -> DataFrame:
    """Replace the reconciled results, and on them the sample fact, season bounds and weekly marts."""
    results = landed.read_results(wh.spark, landing_dir)
    stored = wh.stored_results()
    wh.replace(reconciled_results(results, loads.ingest_results(results) if stored is None else stored), RECONCILED)
    if not wh.exists(jobs.CORE_DIM):
        jobs.write_profiles_layer(wh, landing_dir)
        jobs.write_dimension(wh, landing_dir)
    wh.replace(star.fact_water_samples(wh.read(RECONCILED).withColumn("_row_id", content_hash("waters_id", "taken_at"))), jobs.CORE_FACT)
    jobs.write_seasons_and_marts(wh, wh.read(jobs.CORE_FACT), with_marts=True)
    return wh.read(RECONCILED).drop("load_id")
