"""Named queries over a folder of corpus tables.

Each takes a SparkSession and the folder that holds ``documents``, ``labels``,
``pages``, ``conversations`` and ``embeddings`` as Parquet, and returns one
operator's result over the whole table, with digests in place of long values.
Tokenizer files are looked up in ``$TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from shoreline.llm import bpe, collocations, mixing, near_duplicates, ngram_trie, packing, ranking, token_counts, top_k, url_filter
from shoreline.llm.storage import new_folder

URL_RULES = [
    url_filter.Rule("org", "/", "allow"),
    url_filter.Rule("example.org", "/es/", "block"),
    url_filter.Rule("example.org", "/en/1", "block"),
    url_filter.Rule("com", "/fr/", "allow"),
    url_filter.Rule("com", "/de/", "block"),
]


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _remainder(key: str, by: int) -> Column:
    """Splits documents by id, the same way everywhere."""
    return F.crc32(F.col(key).cast("string")) % by


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of at most 4096 tokens."""
    packed = packing.pack(_table(spark, folder, "documents"), tokenizer_file())
    return packed.select("doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "sequence_id", "offset")


def document_language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is under a model of nine tenths of them."""
    documents, held_out = _table(spark, folder, "documents"), _remainder("doc_id", 10) == 0
    model = ngram_trie.train(documents.filter(~held_out), order=3)
    scored = ngram_trie.score(documents, model)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                         F.lit(model.train_tokens).cast("long").alias("train_tokens"), "base_score", "score")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, and whether it exceeds a context of 2048."""
    counts = token_counts.count_tokens(_table(spark, folder, "documents"), tokenizer_file(), new_folder(spark, "token-counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 2048)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken from each document for a mix of one and a half times the corpus."""
    return mixing.mix(_table(spark, folder, "documents"))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Component of every document under links of two-word shingle sets."""
    found = near_duplicates.near_duplicates(_table(spark, folder, "documents"), words=2)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a fifth of the labels is held out."""
    documents, held_out = _table(spark, folder, "documents"), _remainder("doc_id", 5) == 0
    learned = ranking.train(documents, _table(spark, folder, "labels").filter(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), ranking.score(F.col("text"), learned).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, by rules first and by trees elsewhere."""
    return url_filter.judge(_table(spark, folder, "pages"), URL_RULES)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return top_k.top_k(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def frequent_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of two or three words in each language."""
    return collocations.phrases(_table(spark, folder, "documents"))


def document_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    ids = bpe.encode_texts(_table(spark, folder, "documents"), tokenizer_file(), decode=True)
    return ids.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), F.sha2("token_ids", 256).alias("ids_sha256"),
                      F.sha2("decoded", 256).alias("decoded_sha256"))
