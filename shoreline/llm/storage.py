"""Intermediate tables in the folder that every executor can read."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from shoreline.session import checkpoint_root


def new_folder(spark: SparkSession, name: str) -> str:
    """A path that no other run uses, under ``spark.checkpoint.dir``."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def stored(table: DataFrame, name: str) -> DataFrame:
    """``table`` written as Parquet and read back.

    What follows starts from the files, so a lost executor costs no
    recomputation, and the planner knows the table's size.
    """
    path = new_folder(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
