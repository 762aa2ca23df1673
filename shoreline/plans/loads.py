"""Raw-layer loads of the landed feeds.

* Results: cursor-based append (``shoreline.operators.cursor``), batches are
  fetch runs (``load_id``), the cursor is the sampling time ``taken_at``.
* Profiles: versioned load of weekly full snapshots
  (``shoreline.operators.versioning``), with the classification list split off
  into a child table keyed by the parent version's row id and list position.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, functions as F, types as T

from shoreline.functions.exprs import parse_instant
from shoreline.operators import cursor, versioning
from shoreline.operators.nested import flatten_structs, unnest_child
from shoreline.sources.landed import PROFILE_CONTENT_COLUMNS, RESULT_RECORD_COLUMNS, RESULTS_SCHEMA

STORED_RESULT_COLUMNS = [
    "load_id", "waters_id", "taken_at", "algal_id", "escherichia_coli_assess_id",
    "escherichia_coli_count", "escherichia_coli_prefix", "intestinal_enterococci_assess_id",
    "intestinal_enterococci_count", "intestinal_enterococci_prefix", "water_temp", "comment",
    "_row_id",
]

_LANDED_TYPES = {f.name: f.dataType for f in RESULTS_SCHEMA.fields}
STORED_RESULTS_SCHEMA = T.StructType([
    T.StructField(c, {**_LANDED_TYPES, "taken_at": T.TimestampType(), "_row_id": T.StringType()}[c])
    for c in STORED_RESULT_COLUMNS])


def result_decisions(landed: DataFrame, stored: DataFrame | None = None,
                     initial: datetime = cursor.INITIAL_CURSOR,
                     classify_dropped: bool = True,
                     by_load: bool = False) -> tuple[DataFrame, DataFrame]:
    """Per landed result row: parsed ``_instant``, batch ``_seq``, ``_cursor``
    and ``_decision``; plus the per-batch cursor summary.

    With ``by_load`` the stored rows keep their place among the loads, whose
    ids sort by time, so loads may arrive in parts or out of order.
    """
    return cursor.cursor_decisions(
        landed, batch_col="load_id", order_col="load_id" if by_load else "fetched_at",
        instant=parse_instant(F.col("taken_at")), record_cols=RESULT_RECORD_COLUMNS,
        stored=stored, stored_instant_col="taken_at", stored_hash_col="_row_id",
        initial=initial, classify_dropped=classify_dropped, stored_batch_col="load_id" if by_load else None)


def stored_rows(decisions: DataFrame) -> DataFrame:
    """Rows the cursor load stores, in the stored results layout.

    ``_row_id`` is the record hash: identical copies landed in one batch
    share it, and it lets later loads recognise redelivered records.
    """
    return (decisions.filter(F.col("_decision") == cursor.STORED)
            .withColumn("taken_at", F.col("_instant"))
            .withColumn("_row_id", F.col("_record_hash"))
            .select(*STORED_RESULT_COLUMNS))


def ingest_results(landed: DataFrame, stored: DataFrame | None = None,
                   initial: datetime = cursor.INITIAL_CURSOR) -> DataFrame:
    """Result rows a cursor load of ``landed`` appends after ``stored``."""
    decisions, _ = result_decisions(landed, stored, initial, classify_dropped=False)
    return stored_rows(decisions)


def late_results(decisions: DataFrame) -> DataFrame:
    """Valid landed rows the cursor load drops, with the cursor and reason."""
    return (decisions.filter(F.col("_decision").isin(cursor.REDELIVERED, cursor.LATE))
            .select("load_id", "waters_id", F.col("_instant").alias("taken_at"),
                    F.col("_cursor").alias("cursor"), F.col("_decision").alias("reason")))


def results_load_audit(decisions: DataFrame, batches: DataFrame) -> DataFrame:
    """Per load: landed, rejected, stored, redelivered and late rows, and the
    cursor after the load."""
    def n(decision: str):
        return F.count_if(F.col("_decision") == decision).alias(f"n_{decision}")
    counts = decisions.groupBy("load_id").agg(
        F.count(F.lit(1)).alias("n_landed"), n(cursor.REJECTED), n(cursor.STORED),
        n(cursor.REDELIVERED), n(cursor.LATE))
    return counts.join(batches.select("load_id", F.col("_cursor_after").alias("cursor_after")),
                       "load_id")


PROFILE_VERSION_COLUMNS = [
    "waters_id", "bathing_water__id", "bathing_water__name", "bathing_water__water_type_id",
    "bathing_water__eu_type", "bathing_water__municipality__name",
    "bathing_water__sampling_point_position__longitude",
    "bathing_water__sampling_point_position__latitude", "algae", "cyano",
    "_load_id", "_valid_from", "_valid_to", "_row_id",
]


def profile_loads(landed_profiles: DataFrame) -> DataFrame:
    return versioning.number_loads(landed_profiles, "load_id", "fetched_at")


def profile_versions_nested(landed_profiles: DataFrame, loads: DataFrame | None = None,
                            before: DataFrame | None = None) -> DataFrame:
    """Versions of profile content with the payload still nested, after those left open ``before``."""
    return versioning.snapshot_versions(
        landed_profiles, load_col="load_id", time_col="fetched_at",
        content_cols=PROFILE_CONTENT_COLUMNS, loads=loads, before=before)


def flat_profile_versions(versions_nested: DataFrame) -> DataFrame:
    """The stored versioned profiles table: payload flattened to ``a__b``
    columns, the classification list moved to its child table."""
    return flatten_structs(versions_nested, exclude=["last_four_classifications"]).select(
        *PROFILE_VERSION_COLUMNS)


def profile_classifications(versions_nested: DataFrame) -> DataFrame:
    """Child table: one row per classification of each distinct content."""
    distinct = versions_nested.dropDuplicates(["_row_id"]).select(
        "waters_id", F.col("_row_id").alias("_parent_id"), "last_four_classifications")
    return unnest_child(distinct, "last_four_classifications", ["waters_id", "_parent_id"])
