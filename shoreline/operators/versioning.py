"""Versioned (type 2 slowly changing) tables from full snapshots.

Each load is a full snapshot of a feed.  A *version* is a maximal run of
consecutive loads in which one content is present: it opens at the first
load of the run and closes at the next load, the first one lacking it.  The
row id is the content hash, so content that returns after a change opens a
new version with the same id.

The computation is declarative over all loads at once: loads are numbered,
each content's load numbers are split into runs of consecutive numbers
(gaps and islands), and every run becomes a version.  Copies of a content
within a load are combined before any shuffle; each hash group then holds at
most one row per load, so no group grows with the data, and a snapshot with
no rows is simply not a load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from shoreline.operators.hashing import nested_content_hash


def number_loads(snapshots: DataFrame, load_col: str, time_col: str) -> DataFrame:
    """One row per load: its key, load time (earliest ``time_col``), 1-based
    sequence number in load-time order and the next load's time.

    The window has no partition key but runs over one row per load, a table
    sized by the load schedule rather than by the data.
    """
    order = Window.orderBy("_load_time", load_col)
    return (snapshots.groupBy(load_col).agg(F.min(time_col).alias("_load_time"))
            .withColumn("_seq", F.row_number().over(order))
            .withColumn("_next_time", F.lead("_load_time").over(order)))


def snapshot_versions(snapshots: DataFrame, *, load_col: str, time_col: str,
                      content_cols: list[str], loads: DataFrame | None = None,
                      before: DataFrame | None = None) -> DataFrame:
    """Versions of the content in ``snapshots``.

    ``before`` holds the versions that earlier loads left open.  They count as
    the content of the load ahead of the first one here: each stays open, or
    is closed, or continues as it was.

    Returns the content columns plus ``_row_id`` (content hash), ``_load_id``
    (the opening load's key), ``_valid_from`` (its load time) and
    ``_valid_to`` (the closing load's time, NULL while open).
    """
    loads = loads if loads is not None else number_loads(snapshots, load_col, time_col)
    keyed = (snapshots.select(load_col, *content_cols)
             .withColumn("_row_id", nested_content_hash(*content_cols))
             .join(loads.select(load_col, "_seq"), load_col))
    # Copies of one content in one load collapse in the aggregate's map-side
    # phase, so the shuffles move at most one row per content and load.
    present = keyed.groupBy("_row_id", "_seq").agg(
        F.any_value(F.struct(*content_cols)).alias("_content"))
    since = F.struct("_load_id", "_valid_from")
    if before is None:
        present = present.withColumn("_since", F.lit(None).cast("struct<_load_id: string, _valid_from: timestamp>"))
    else:
        present = present.withColumn("_since", F.lit(None)).unionByName(before.select(
            "_row_id", F.lit(0).alias("_seq"), F.struct(*content_cols).alias("_content"), since.alias("_since")))
    runs = present.withColumn(
        "_run", F.col("_seq") - F.row_number().over(Window.partitionBy("_row_id").orderBy("_seq")))
    versions = runs.groupBy("_row_id", "_run").agg(
        F.min("_seq").alias("_open_seq"), F.max("_seq").alias("_last_seq"),
        F.any_value("_content").alias("_content"), F.max("_since").alias("_since"))
    opened = loads.select(F.col("_seq").alias("_open_seq"), F.struct(
        F.col(load_col).cast("string").alias("_load_id"), F.col("_load_time").alias("_valid_from")).alias("_opened"))
    closed = loads.select((F.col("_seq") - 1).alias("_last_seq"), F.col("_load_time").alias("_valid_to"))
    return (versions.join(opened, "_open_seq", "left").join(closed, "_last_seq", "left")
            .withColumn("_opened", F.coalesce("_since", "_opened"))
            .select("_content.*", "_opened.*", "_valid_to", "_row_id"))


def open_versions(versions: DataFrame) -> DataFrame:
    """Versions still valid after the last load."""
    return versions.filter(F.col("_valid_to").isNull())


def versions_as_of(versions: DataFrame, as_of: Column) -> DataFrame:
    """Versions valid at the instant ``as_of``: from inclusive, to exclusive."""
    return versions.filter((F.col("_valid_from") <= as_of)
                           & (F.col("_valid_to").isNull() | (as_of < F.col("_valid_to"))))


def load_changes(snapshots: DataFrame, versions: DataFrame, loads: DataFrame,
                 load_col: str, site_col: str) -> DataFrame:
    """Per load: rows and distinct sites landed, versions opened and closed."""
    landed = snapshots.groupBy(load_col).agg(F.count(F.lit(1)).alias("n_rows"),
                                             F.count_distinct(site_col).alias("n_sites"))
    opened = versions.groupBy(F.col("_valid_from").alias("_load_time")).agg(
        F.count(F.lit(1)).alias("n_opened"))
    closed = versions.filter(F.col("_valid_to").isNotNull()).groupBy(
        F.col("_valid_to").alias("_load_time")).agg(F.count(F.lit(1)).alias("n_closed"))
    return (loads.join(landed, load_col)
            .join(opened, "_load_time", "left").join(closed, "_load_time", "left")
            .select(load_col, F.col("_load_time").alias("load_time"), "n_rows", "n_sites",
                    F.coalesce("n_opened", F.lit(0)).cast("bigint").alias("n_opened"),
                    F.coalesce("n_closed", F.lit(0)).cast("bigint").alias("n_closed")))
