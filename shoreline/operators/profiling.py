"""Per-write summaries: rows counted while writing, plus the written schema."""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F, types as T


@dataclass
class WriteProfile:
    table_name: str
    path: str
    row_count: int | None
    column_names: list[str] = field(default_factory=list)
    column_types: list[str] = field(default_factory=list)
    extra: dict = field(default_factory=dict)

    @property
    def column_count(self) -> int:
        return len(self.column_names)


def write_observed(df: DataFrame, table_name: str, path: str, mode: str = "overwrite",
                   partition_by: list[str] | None = None) -> WriteProfile:
    """Write ``df`` as Parquet and count its rows during the write.

    The count is an ``Observation`` metric collected by the write job itself,
    so the table is not scanned a second time.  Row ids are random text, which
    zstd stores in about half the space that the default codec needs.
    """
    obs = Observation(f"write_{table_name}_{uuid.uuid4().hex[:8]}")
    observed = df.observe(obs, F.count(F.lit(1)).alias("row_count"))
    writer = observed.write.mode(mode).option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    rows = obs.get.get("row_count")
    return WriteProfile(table_name, path, rows, [f.name for f in df.schema.fields],
                        [f.dataType.simpleString() for f in df.schema.fields])


PROFILE_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("row_count", T.LongType()),
    T.StructField("column_count", T.IntegerType()),
    T.StructField("column_names", T.StringType()),
    T.StructField("column_types", T.StringType()),
    T.StructField("extra", T.StringType()),
])


def profiles_frame(spark: SparkSession, profiles: list[WriteProfile]) -> DataFrame:
    """The write summaries of one run as a small table (one row per write); the caller's extras are JSON."""
    rows = [(p.table_name, p.row_count, p.column_count, ",".join(p.column_names),
             ",".join(p.column_types), json.dumps(p.extra)) for p in profiles]
    return spark.createDataFrame(rows, PROFILE_SCHEMA)


def committed_folders(spark: SparkSession, path: str, name: str) -> list[str]:
    """Sub-folders ``name=...`` of ``path`` whose write was committed as a whole."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/{name}=*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return sorted(status.getPath().getParent().toString() for status in found or [])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, through the Hadoop file system of the path."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)
