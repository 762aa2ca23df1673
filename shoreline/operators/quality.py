"""Data-quality checks as ordinary aggregates.

Checks return small report DataFrames; writers decide whether a report
blocks a write (``require_no_violations``) or only warns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from shoreline.functions.exprs import count_where

VIOLATION_COLUMNS = ["table_name", "column_name", "rule", "value", "n_rows"]


def check_constraints(df: DataFrame, table_name: str, unique: list[str] = (),
                      not_null: list[str] = ()) -> DataFrame:
    """One row per violated rule and offending value.

    ``unique``: each repeated non-NULL value with its row count.
    ``not_null``: one row (value NULL) with the number of NULL rows.
    A primary key is both.  Clean tables give no rows.
    """
    parts: list[DataFrame] = []
    for col in not_null:
        parts.append(df.agg(count_where(F.col(col).isNull()).alias("n_rows"))
                     .filter(F.col("n_rows") > 0)
                     .select(F.lit(table_name).alias("table_name"), F.lit(col).alias("column_name"),
                             F.lit("not_null").alias("rule"), F.lit(None).cast("string").alias("value"),
                             "n_rows"))
    for col in unique:
        parts.append(df.filter(F.col(col).isNotNull()).groupBy(col)
                     .agg(F.count(F.lit(1)).alias("n_rows")).filter(F.col("n_rows") > 1)
                     .select(F.lit(table_name).alias("table_name"), F.lit(col).alias("column_name"),
                             F.lit("unique").alias("rule"), F.col(col).cast("string").alias("value"),
                             "n_rows"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


class ConstraintViolation(ValueError):
    """Raised when a table breaks its declared constraints."""


def require_no_violations(report: DataFrame, path: str) -> None:
    """Write the whole report to ``path`` and raise ``ConstraintViolation`` unless it is empty."""
    if not report.isEmpty():
        report.write.parquet(path)
        raise ConstraintViolation(f"constraint violations, listed in {path}")


def coverage_check(dim: DataFrame, column: str = "municipality") -> DataFrame:
    """Share of dimension rows whose ``column`` resolved; passes with none missing.

    Severity is always WARN: a failure is reported, it does not block.
    An empty table passes with coverage 0.0.
    """
    counts = dim.agg(F.count(F.lit(1)).alias("total_locations"),
                     count_where(F.col(column).isNull()).alias("orphaned_locations"))
    total, orphaned = F.col("total_locations"), F.col("orphaned_locations")
    pct = F.when(total == 0, F.lit(0.0)).otherwise(
        F.bround(F.lit(100.0) * (total - orphaned).cast("double") / total.cast("double"), 2))
    return counts.select("total_locations", "orphaned_locations", pct.alias("coverage_pct"),
                         (orphaned == 0).alias("passed"), F.lit("WARN").alias("severity"))
