"""Cursor-based incremental loads.

A feed is landed in batches (one per fetch run).  Batches are applied in
order of their earliest fetch time.  Before each batch the cursor is the
greatest instant stored so far (or an initial instant); the batch stores
every valid row at or after the cursor, except a row exactly on the cursor
whose identical record an earlier batch already stored.  Older rows are
dropped: as *redelivered* when an identical record was stored earlier,
otherwise as *late*.

Because a batch stores its own maximum whenever that maximum reaches the
cursor, the cursor after batch k is simply the running maximum of the batch
maxima (and the initial instant).  That turns a sequential loop over batches
into one declarative plan:

* a per-batch summary (one row per batch, sized by the load schedule) gives
  each batch its sequence number and cursor with a running-max window, and
  is broadcast to the rows;
* rows strictly after their batch's cursor are stored with no further work;
* only rows on or before the cursor are joined to the first batch in which
  their record was a candidate, computed by an aggregate whose map-side
  partial phase collapses repeated copies before the shuffle.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window, functions as F

from shoreline.operators.hashing import content_hash
from shoreline.operators.sizing import broadcast_if_bounded
from shoreline.session import checkpoint_root

INITIAL_CURSOR = datetime(2000, 1, 1, tzinfo=timezone.utc)

STORED = "stored"
REJECTED = "rejected"
REDELIVERED = "redelivered"
LATE = "late"
DROPPED = "dropped"


def batch_cursors(rows: DataFrame, batch_col: str, order_col: str, instant_col: str,
                  start: Column) -> DataFrame:
    """One row per batch: ``_seq``, ``_batch_time``, ``_cursor`` (in force
    before the batch) and ``_cursor_after``."""
    order = Window.orderBy("_batch_time", batch_col)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    return (rows.groupBy(batch_col).agg(F.min(order_col).alias("_batch_time"),
                                        F.max(instant_col).alias("_batch_max"))
            .withColumn("_seq", F.row_number().over(order))
            .withColumn("_cursor", F.greatest(start, F.max("_batch_max").over(before)))
            .withColumn("_cursor_after", F.greatest(F.col("_cursor"), F.col("_batch_max"))))


def cursor_decisions(landed: DataFrame, *, batch_col: str, order_col: str, instant: Column,
                     record_cols: list[str], stored: DataFrame | None = None,
                     stored_instant_col: str | None = None, stored_hash_col: str = "_row_id",
                     initial: datetime = INITIAL_CURSOR,
                     classify_dropped: bool = True,
                     stored_batch_col: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Decide the fate of every landed row.

    ``instant`` parses the cursor column; NULL means unparsable.  ``stored``
    is the already stored table (or None), whose ``stored_hash_col`` holds the
    record hash and ``stored_instant_col`` the parsed instant.

    Returns ``(rows, batches)``: the landed rows with ``_instant``,
    ``_record_hash``, ``_seq``, ``_cursor`` and ``_decision`` ('stored',
    'rejected', 'redelivered', 'late'; or 'dropped' for both of the latter
    when ``classify_dropped`` is False, which avoids joining every old row to
    the stored history), and the per-batch summary of ``batch_cursors``.

    Normally the stored rows count as earlier than every landed batch.  With
    ``stored_batch_col``, which names their batch, and ``order_col`` equal to
    ``batch_col``, each batch instead gets the cursor that the batches before
    it left, wherever they are.  A batch may then arrive in parts, or after
    later ones, with the same result as if all had been there at once.
    """
    rows = (landed.withColumn("_instant", instant)
            .withColumn("_record_hash", content_hash(*record_cols)))
    start = F.lit(initial)
    stored_max = None
    seen = rows.select(batch_col, F.col(order_col).alias("_order"), "_instant")
    if stored is not None and stored_batch_col:
        seen = seen.unionByName(stored.select(F.col(stored_batch_col).alias(batch_col), F.col(stored_batch_col).alias("_order"),
                                              F.col(stored_instant_col).alias("_instant")))
    elif stored is not None:
        # One number fetched to the driver, as epoch microseconds (exact and
        # free of the driver's zone), so that it becomes a literal that the
        # Parquet scans below can filter on.
        micros = stored.select(F.unix_micros(F.max(stored_instant_col))).first()[0]
        stored_max = F.timestamp_micros(F.lit(micros).cast("bigint"))
        start = F.greatest(start, stored_max)
    # Computed once and broadcast, so no landed row is shuffled to meet its cursor.
    checkpoint_root(landed.sparkSession)
    batches = broadcast_if_bounded(batch_cursors(seen, batch_col, "_order", "_instant", start).checkpoint())
    rows = rows.join(batches.select(batch_col, "_seq", "_cursor"), batch_col)

    valid = F.col("_instant").isNotNull()
    after = F.col("_instant") > F.col("_cursor")
    on_cursor = F.col("_instant") == F.col("_cursor")
    candidate = valid & (F.col("_instant") >= F.col("_cursor"))
    if classify_dropped:
        # Rows after the cursor and unparsable rows are decided without a join.
        direct = rows.filter(~valid | after).withColumn(
            "_decision", F.when(valid, F.lit(STORED)).otherwise(F.lit(REJECTED)))
        doubtful = rows.filter(valid & ~after)
        earlier = rows.filter(candidate)
        history = stored
    else:
        # Only rows exactly on a cursor can still be stored; their identical
        # records also sit exactly on that cursor.
        direct = rows.filter(~valid | ~on_cursor).withColumn(
            "_decision", F.when(~valid, F.lit(REJECTED)).when(after, F.lit(STORED))
            .otherwise(F.lit(DROPPED)))
        cursors = batches.select(F.col("_cursor").alias("_c")).distinct()
        doubtful = rows.filter(valid & on_cursor)
        earlier = rows.filter(candidate).join(cursors, F.col("_instant") == F.col("_c"), "left_semi")
        # Every cursor is at or after the stored maximum, so only stored rows
        # exactly on that maximum can match; the literal filter reaches the
        # Parquet scan and skips row groups by their statistics.
        history = stored if stored_max is None else stored.filter(F.col(stored_instant_col) == stored_max)
        if history is not None:
            history = history.join(cursors, F.col(stored_instant_col) == F.col("_c"), "left_semi")
    keys = earlier.select("_record_hash", "_seq")
    if history is not None and stored_batch_col:
        history = history.withColumnRenamed(stored_batch_col, batch_col).join(batches.select(batch_col, "_seq"), batch_col)
        keys = keys.unionByName(history.select(F.col(stored_hash_col).alias("_record_hash"), "_seq"))
    elif history is not None:
        keys = keys.unionByName(history.select(F.col(stored_hash_col).alias("_record_hash"),
                                               F.lit(0).alias("_seq")))
    firsts = keys.groupBy("_record_hash").agg(F.min("_seq").alias("_first_seq"))
    decided = doubtful.join(firsts, "_record_hash", "left").withColumn(
        "_decision",
        F.when(F.col("_first_seq") < F.col("_seq"), F.lit(REDELIVERED if classify_dropped else DROPPED))
        .when(on_cursor, F.lit(STORED))
        .otherwise(F.lit(LATE))).drop("_first_seq")
    return direct.unionByName(decided), batches
