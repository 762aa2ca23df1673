"""From raw documents to packed training sequences.

Each stage works on all documents that the previous one kept and, but for the
last, returns the columns of ``documents``.  Extra columns pass through the
filtering stages; empty tables give empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from shoreline.llm import mixing, packing, quality_rules, ranking
from shoreline.llm.near_duplicates import near_duplicates
from shoreline.llm.queries import tokenizer_file
from shoreline.llm.storage import stored


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a ranking learned from the labels accepts."""
    learned = ranking.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.filter(ranking.score(F.col("text"), learned) >= 0.3)


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose characters, words and repetition are those of running text."""
    references = quality_rules.language_references(docs)
    return quality_rules.judge(docs, references, *docs.columns).filter("verdict.kept").select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id."""
    others = near_duplicates(docs).filter(F.col("doc_id") != F.col("component_id")).select("doc_id")
    return docs.join(others, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of all sources in the proportions of their weights, repeated where needed."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents and their places in sequences of 4096."""
    return packing.pack(docs, tokenizer_file())


STAGES = [
    ("quality classifier", drop_low_quality),
    ("quality rules", drop_junk),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
