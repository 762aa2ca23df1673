"""Document quality learned from preferences."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add, eq
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, functions as F

from shoreline.llm.storage import stored
from shoreline.llm.text_statistics import CLASSES, class_counts
from shoreline.llm.words import each_text


def features(text: str | None) -> list[float]:
    """Square roots of class shares, word length, length, and how far words repeat."""
    text = text or ""
    words = text.split()
    n = max(len(words), 1)
    return [*np.sqrt(class_counts(text) / max(len(text.encode()), 1)), np.log1p(len(text) / n), np.log1p(len(words)) / 10,
            len(set(words)) / n, sum(map(eq, words, words[1:])) / n]


N_FEATURES = len(CLASSES) + 4


class Ranking(NamedTuple):
    """Strength of a text is ``weights`` times its features."""

    weights: np.ndarray
    threshold: float  # the strength that separates the accepted from the rejected
    spread: float  # of strengths, the unit of the score


def pairs(good: np.ndarray, bad: np.ndarray, partners: int = 8, seed: int = 0) -> np.ndarray:
    """Differences of random pairs of a preferred and a rejected row.

    Each row of the rarer kind has ``partners`` pairs at least, and each of the
    other kind one.
    """
    if not len(good) or not len(bad):
        return np.zeros((0, N_FEATURES))
    random = np.random.default_rng(seed)
    n = max(partners * min(len(good), len(bad)), len(good), len(bad))
    pick = lambda rows: rows[np.concatenate([random.permutation(len(rows)) for _ in range(-(-n // len(rows)))])[:n]]
    return pick(good) - pick(bad)


def in_groups(rows: DataFrame, counts: dict[int, int], size: int = 10_000, least: int = 100) -> DataFrame:
    """Labelled rows dealt by key into groups of about ``size``, as ``part``.

    Where a label is so rare that groups would lack it, its rows go to several
    groups, so that each has about ``least`` of them or all there are.
    """
    groups, rare = -(-sum(counts.values()) // size), min(counts, key=counts.get)
    copies = min(groups, -(-least * groups // counts[rare]))
    first = F.xxhash64("key")
    return rows.withColumn("part", F.explode(F.transform(
        F.sequence(F.lit(0), F.when(F.col("label") == rare, copies - 1).otherwise(0)), lambda i: F.pmod(F.pmod(first, F.lit(groups)) + i, F.lit(groups)))))


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
          penalty: float = 1e-3) -> Ranking:
    """Bradley-Terry strengths from pairs of a preferred and a rejected document, learned from all labels.

    The loss is logistic in the difference of the two documents' features.  The
    threshold is the quantile of all strengths at the share of rejected rows.
    Rows with a NULL key or a label other than 0 and 1 are left out; repeated
    keys count once per pair of rows.
    """
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = pa.array([features(t) for t in each_text(batch["text"])], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch["key"], x], ["key", "x"])

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["key", "label"], kind="stable")  # the same pairs whatever order the rows come in
        x, preferred = np.stack(group["x"]), group["label"].to_numpy() == 1
        found = pairs(x[preferred], x[~preferred])
        outcome = np.arange(len(found)) % 2  # the second of a pair wins as often as the first
        return pd.DataFrame({"difference": list(found * (2 * outcome - 1)[:, None]), "outcome": outcome.astype(float)})

    known = labels.filter(F.col(label).isin(0, 1) & F.col(key).isNotNull()).select(F.col(key).alias("key"), F.col(label).cast("int").alias("label"))
    # Features are far smaller than texts, so they are what is joined.
    described = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        describe, f"key {docs.schema[key].dataType.simpleString()}, x array<double>")
    rows = stored(described.join(known, "key"), "labelled-features")
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(counts) < 2:  # nothing to prefer: all texts are as good as the label seen
        return Ranking(np.zeros(N_FEATURES), 1.0 if 0 in counts else -1.0, 1.0)

    compared = in_groups(rows, counts).groupBy("part").applyInPandas(compare, "difference array<double>, outcome double")
    compared = stored(compared, "compared-features").select(array_to_vector("difference").alias("difference"), "outcome")
    weights = LogisticRegression(featuresCol="difference", labelCol="outcome", fitIntercept=False, standardization=False,
                                 regParam=penalty, tol=1e-9).fit(compared).coefficients.toArray()
    strengths = rows.select(reduce(add, [F.col("x")[i] * float(w) for i, w in enumerate(weights)]).alias("strength"))
    spread = strengths.agg(F.stddev_pop("strength")).first()[0] or 1.0
    # Strengths are counted by ten-thousandths of their spread, so their quantile needs few rows.
    steps = strengths.groupBy(F.round(F.col("strength") / spread * 10_000).alias("step")).count()
    threshold = steps.agg(F.percentile("step", counts[0] / sum(counts.values()), F.col("count"))).first()[0] * spread / 10_000
    return Ranking(weights, float(threshold), float(spread))


def score(text: Column, ranking: Ranking, at_threshold: float = 0.3) -> Column:
    """Quality from 0 to 1, ``at_threshold`` at the ranking's threshold.

    NULL texts count as empty; they get a score like any other text.
    """
    shift = np.log(at_threshold / (1 - at_threshold))

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        x = np.array([features(t) for t in each_text(texts)]).reshape(-1, N_FEATURES)
        strength = (x @ ranking.weights - ranking.threshold) / ranking.spread
        return pa.array(1 / (1 + np.exp(-np.clip(4 * strength + shift, -500, 500))), pa.float64())

    return scored(text)
