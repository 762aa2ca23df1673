"""Token counts of texts, remembered by content."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from importlib.metadata import version
from operator import or_

import pandas as pd
from pyspark.sql import DataFrame, functions as F

from shoreline.llm.encoding import encoder
from shoreline.llm.words import SPACE, lower_ascii
from shoreline.operators.profiling import path_exists

CACHE_SCHEMA = "digest binary, n_tokens long, tokenizer string"


def tokenizer_digest(path: str) -> str:
    """Names the tokenizer file's content and the library that runs it."""
    library = "sentencepiece" if path.endswith(".model") else "tokenizers"
    with open(path, "rb") as file:
        return hashlib.sha256(f"{library} {version(library)}\n".encode() + file.read()).hexdigest()


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_dir: str, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Count each text's tokens, encoding only contents never seen before.

    ``cache_dir`` holds one row per content digest and tokenizer.  Contents
    without a stored count are encoded once each, however many documents share
    them, and appended.  For a tokenizer that drops white space, contents that
    differ only in the case of A-Z or in white space share a count if the
    tokenizer also drops case.  Case counts in texts that hold a special string
    of the tokenizer in any case.

    NULL texts count as empty.  Repeated rows give repeated results.  Only
    ``key`` and ``text`` are read, so other columns may have any name.
    Returns ``key``, ``n_bytes`` (UTF-8) and ``n_tokens``.
    """
    spark = docs.sparkSession
    tokenizer = tokenizer_digest(tokenizer_path)
    encode = encoder(tokenizer_path)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids = encoder(tokenizer_path).ids
        for batch in batches:
            yield pd.DataFrame({"digest": batch["digest"], "n_tokens": [len(ids(t)) // 4 for t in batch["content"]]})

    def known() -> DataFrame:
        found = spark.read.schema(CACHE_SCHEMA).parquet(cache_dir) if path_exists(spark, cache_dir) else spark.createDataFrame([], CACHE_SCHEMA)
        # Runs at the same time may have stored a content twice.
        return found.filter(F.col("tokenizer") == tokenizer).dropDuplicates(["digest"]).drop("tokenizer")

    texts = docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    content = F.col("text")
    if encode.by_word and encode.folds_case:
        texts = texts.withColumn("lower", lower_ascii(content))
        special = reduce(or_, [F.contains("lower", F.lit(s)) for s in encode.special], F.lit(False))
        content = F.trim(F.regexp_replace(F.when(special, content).otherwise(F.col("lower")), SPACE, " "))
    content = texts.select("key", F.octet_length("text").cast("long").alias("n_bytes"), content.alias("content"))
    content = content.withColumn("digest", F.unhex(F.sha2("content", 256)))
    missing = content.select("digest", "content").join(known(), "digest", "left_anti").dropDuplicates(["digest"])
    (missing.mapInPandas(count, "digest binary, n_tokens long").withColumn("tokenizer", F.lit(tokenizer))
     .write.mode("append").partitionBy("tokenizer").parquet(cache_dir))
    return content.drop("content").join(known(), "digest").select(F.col("key").alias(key), "n_bytes", "n_tokens")
