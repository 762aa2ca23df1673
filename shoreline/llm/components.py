"""Connected components of a graph whose links fill many machines."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from shoreline.llm.storage import stored


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Move each node's neighbours (those above it, or those up to it) to its smallest one."""
    around = links.union(links.select("b", "a")) if larger else links.select(F.greatest("a", "b"), F.least("a", "b"))
    around = around.toDF("node", "near")
    least = around.groupBy("node").agg(F.min("near").alias("least")).select("node", F.least("node", "least").alias("least"))
    moved = around.join(least, "node")
    moved = moved.filter(F.col("near") > F.col("node")).select("near", "least") if larger else (
        moved.select("near", "least").union(least.select("node", "least")))
    moved = moved.toDF("a", "b")
    return moved.filter(F.col("a") != F.col("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest member) of every linked node.

    ``links`` has the columns ``a`` and ``b``; direction, repeats and links of
    a node to itself don't matter, and rows with a NULL are left out.  Two kinds of
    steps in turn shorten all paths until each node points at its component's
    smallest member, which takes a number of steps that grows with the
    logarithm of the longest path.  A well-connected node costs no more than
    its links, and links stay in tables all along.
    """
    state = None
    links = stored(links.select("a", "b").filter(F.col("a") != F.col("b")).distinct(), "links")
    while True:
        links = stored(_star(_star(links, larger=True), larger=False), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.toDF("node", "component")
        state = now
