"""Judging pages by their URLs."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, functions as F

from shoreline.llm.storage import stored
from shoreline.llm.words import lower_ascii

PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
FEATURES = ["length", "depth", "digit_ratio", "host_labels", "entropy", "parameters", "hyphens", "suffix_length", "suffix_blocked"]


class Rule(NamedTuple):
    host: str  # the host and all its subdomains
    path: str  # what the path starts with
    verdict: str  # "allow" or "block"


def host_of(url: Column) -> Column:
    """Between the first ``://`` and ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty if there is none."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, PARTS, 1), F.lit("")))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; NULL if none does."""
    fitting = []
    for rule in sorted(rules, key=lambda r: (-len(r.host + r.path), r)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        fitting.append(F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))))
    return F.coalesce(*fitting) if fitting else F.lit(None).cast("struct<rule: string, verdict: string>")


def suffix_of(host: Column) -> Column:
    return F.substring_index(host, ".", -1)


def _entropy(text: Column) -> Column:
    """Bits per character."""
    characters = F.filter(F.split(text, ""), lambda c: c != "")
    n = F.size(characters)
    runs = F.array_distinct(characters)
    share = lambda c: F.size(F.filter(characters, lambda x: x == c)) / n
    return F.aggregate(runs, F.lit(0.0), lambda total, c: total - share(c) * F.log2(share(c)))


def lexical_features(urls: DataFrame, suffixes: DataFrame, blocked: float) -> DataFrame:
    """``urls`` (``url``, ``host``, ``path``) with a column for each of :data:`FEATURES`.

    ``suffixes`` has the blocked share of each known suffix; others get ``blocked``.
    """
    url = F.coalesce("url", F.lit(""))
    length = F.char_length(url)
    times = lambda text, character: F.char_length(text) - F.char_length(F.replace(text, F.lit(character)))
    digits = length - F.char_length(F.translate(url, "0123456789", ""))
    columns = {
        "length": length, "depth": times(F.col("path"), "/"), "digit_ratio": digits / F.greatest(length, F.lit(1)),
        "host_labels": times(F.col("host"), "."), "entropy": _entropy(url),
        "parameters": F.size(F.filter(F.split(F.regexp_extract(url, r"(?s)\?([^#]*)", 1), "&"), lambda p: p != "")),
        "hyphens": times(F.col("host"), "-"), "suffix_length": F.char_length(suffix_of(F.col("host"))),
    }
    known = urls.withColumn("suffix", suffix_of(F.col("host"))).join(suffixes, "suffix", "left").drop("suffix")
    return known.withColumns({k: v.cast("double") for k, v in columns.items()}).withColumn(
        "suffix_blocked", F.coalesce("suffix_blocked", F.lit(blocked)))


class UrlFilter(NamedTuple):
    model: PipelineModel | None  # None if all labels were the same
    suffixes: DataFrame
    blocked: float  # share of the labelled URLs


def train(labelled: DataFrame, max_labelled: int = 20_000, trees: int = 20, depth: int = 4) -> UrlFilter:
    """Boosted trees on lexical features of labelled URLs.

    ``labelled`` has ``url`` and ``verdict``; other verdicts than ``allow`` and
    ``block`` are ignored.  Trees are fitted on at most ``max_labelled`` rows,
    those with the smallest hashes; suffix statistics (how many of a suffix's
    labelled URLs are blocked, smoothed towards the share of all) cover all.
    With labels of one kind every URL gets that verdict, without labels
    ``allow``.
    """
    rows = labelled.filter(F.col("verdict").isin("allow", "block")).select(
        "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"),
        (F.col("verdict") == "block").cast("double").alias("label"))
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    blocked = counts.get(1.0, 0) / max(sum(counts.values()), 1)
    suffixes = rows.groupBy(suffix_of(F.col("host")).alias("suffix")).agg(
        ((F.sum("label") + 10 * blocked) / (F.count("*") + 10)).alias("suffix_blocked"))
    if len(counts) < 2:
        return UrlFilter(None, suffixes, blocked)
    suffixes = stored(suffixes, "suffixes")
    sample = lexical_features(rows.orderBy(F.xxhash64("url"), "url").limit(max_labelled), suffixes, blocked)
    sample = stored(sample.select(*FEATURES, "label").coalesce(1), "labelled-urls")
    steps = [VectorAssembler(inputCols=FEATURES, outputCol="x"),
             GBTClassifier(featuresCol="x", labelCol="label", maxIter=trees, maxDepth=depth, seed=0)]
    return UrlFilter(Pipeline(stages=steps).fit(sample), suffixes, blocked)


def judge(pages: DataFrame, rules: Sequence[Rule], key: str = "page_id", url: str = "url", **options) -> DataFrame:
    """Allow or block every page by its URL.

    The longest fitting rule decides.  Pages that no rule fits are judged by
    trees trained on those that rules decided.  NULL URLs and URLs without
    ``://`` have an empty host and path, so only the trees judge them.
    Repeated rows get the same verdict; only ``key`` and ``url`` are read, so
    other columns may have any name.

    Returns ``key``, ``host``, ``path``, ``rule`` (NULL if none fits),
    ``verdict`` and ``block_chance`` (by the trees).
    """
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    rows = rows.withColumn("fits", matching_rule(F.col("host"), F.col("path"), rules))
    filter_ = train(rows.select("url", F.col("fits.verdict").alias("verdict")), **options)
    if filter_.model:
        judged = filter_.model.transform(lexical_features(rows, filter_.suffixes, filter_.blocked))
        judged = judged.withColumn("block_chance", vector_to_array("probability")[1])
    else:
        judged = rows.withColumn("block_chance", F.lit(filter_.blocked))
    by_trees = F.when(F.col("block_chance") > 0.5, "block").otherwise("allow")
    return judged.select(F.col("key").alias(key), "host", "path", F.col("fits.rule").alias("rule"),
                         F.coalesce("fits.verdict", by_trees).alias("verdict"), "block_chance")
