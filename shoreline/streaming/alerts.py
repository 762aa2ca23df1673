"""Alerts for the public when a site turns adverse, and when it is clean again.

A site is adverse if its latest sampling with any data shows a bloom or a
bacteria failure, and clean otherwise, also before its first sampling.  Each
micro-batch of landed results is stored by the cursor load, then compared with
the site states that the batch before left.  Stored rows, states and alerts all
lie in folders named after the micro-batch, so a replayed batch neither loses
nor repeats an alert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.streaming import StreamingQuery

from shoreline.operators.profiling import committed_folders
from shoreline.plans.surveillance import any_true
from shoreline.streaming.results import BATCH_COLUMN, CursorAppend, landed_results_stream, write_once

STATES_SCHEMA = "id string, latest struct<taken_at: timestamp, is_adverse: boolean>"


def states_by_load(facts: DataFrame, states: DataFrame) -> DataFrame:
    """Each site's latest sampling after each load that brought data for it, and whether it was adverse before.

    ``states`` holds the latest samplings before these loads and comes back with
    a NULL ``load_id``.  Rows with the same sampling time are one sampling,
    adverse if any of them is.  A site has at most one row a load, however often
    it was sampled.
    """
    sampling = F.struct("taken_at", any_true("is_bloom", "is_bacteria_fail").alias("is_adverse"))
    by_load = facts.filter(any_true("has_algae_data", "has_bacteria_data")).groupBy(F.col("_load_id").alias("load_id"), "id").agg(
        F.max(sampling).alias("latest"))
    so_far = Window.partitionBy("id").orderBy(F.asc_nulls_first("load_id"))
    return (by_load.unionByName(states, allowMissingColumns=True)
            .withColumn("latest", F.max("latest").over(so_far))
            .withColumn("was_adverse", F.coalesce(F.lag("latest.is_adverse").over(so_far), F.lit(False))))


def alerts(steps: DataFrame) -> DataFrame:
    """The loads that changed a site's status, with the sampling that did."""
    changed = steps.filter(F.col("load_id").isNotNull() & (F.col("latest.is_adverse") != F.col("was_adverse")))
    return changed.select("load_id", "id", F.when(F.col("latest.is_adverse"), "adverse").otherwise("clean").alias("status"), "latest.taken_at")


class SiteAlerts:
    """``foreachBatch`` sink: store a micro-batch of landed results and append its alerts."""

    def __init__(self, target_dir: str):
        self.target_dir = target_dir.rstrip("/")
        self.append = CursorAppend(f"{self.target_dir}/results", f"{self.target_dir}/fact")

    def states_before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        number = lambda folder: int(folder.rpartition("=")[2])
        earlier = [f for f in committed_folders(spark, f"{self.target_dir}/states", BATCH_COLUMN) if number(f) < batch_id]
        return spark.read.schema(STATES_SCHEMA).parquet(max(earlier, key=number)) if earlier else spark.createDataFrame([], STATES_SCHEMA)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        self.append(batch, batch_id)
        facts = spark.read.parquet(f"{self.target_dir}/fact/{BATCH_COLUMN}={batch_id}")
        steps = states_by_load(facts, self.states_before(spark, batch_id))
        write_once(alerts(steps), f"{self.target_dir}/alerts", batch_id)
        write_once(steps.groupBy("id").agg(F.max("latest").alias("latest")), f"{self.target_dir}/states", batch_id)


def start_site_alerts(spark: SparkSession, source: str, target_dir: str, checkpoint_dir: str,
                      files_per_batch: int = 1_000_000) -> StreamingQuery:
    """Start the alert stream over everything landed so far; ``target_dir/alerts`` gets the alerts.

    A load should reach the stream whole, so by default one micro-batch takes all
    files that wait.  A load cut by a smaller limit is judged part by part.
    """
    return (landed_results_stream(spark, source, files_per_batch).writeStream
            .foreachBatch(SiteAlerts(target_dir))
            .option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True)
            .start())
