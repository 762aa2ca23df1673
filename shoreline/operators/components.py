"""Groups of things that are connected by links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def smallest_connected(links: DataFrame) -> DataFrame:
    """The smallest ``node`` that each linked one is connected with, as ``smallest``.

    ``links`` holds pairs ``a`` and ``b`` of any type that can be ordered; their
    direction, repeats and links of a node with itself change nothing.  Each
    round joins every node's larger neighbours, then its smaller ones, to the
    smallest of them, so the rounds grow with the logarithm of the longest
    chain.  No node's links are gathered in one place.
    """
    def smallest(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("a").agg(F.min("b").alias("least"))

    links, before = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint(), None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = both.join(smallest(both), "a").filter("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        least = smallest(larger)
        smaller = larger.join(least, "a").filter("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = smaller.unionByName(least.withColumnRenamed("least", "b")).distinct().checkpoint()
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("smallest"))
        before = state
