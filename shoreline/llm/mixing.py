"""Mixing sources to target weights."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from shoreline.llm.words import word_count


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_repeats: float) -> DataFrame:
    """How many words to take from each source.

    ``sizes`` has one row per source (``source``, ``source_size``).  Sources in
    code-point order, NULL last, have the weights in turn, repeating.  Together
    they give ``share`` times all words.  No source gives more than
    ``max_repeats`` times its own; what it can't give, the others share by
    weight.  That level is found in one pass: with sources in the order in
    which they reach their limit, ``level`` is the words per unit of weight if
    exactly the sources before reach it.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    limited = (sizes.withColumn("weight", weight)
               .withColumn("limit", max_repeats * F.col("source_size"))
               .withColumn("reached_at", F.col("limit") / F.col("weight")))
    reached = Window.orderBy("reached_at", F.col("source").asc_nulls_last())
    before = reached.rowsBetween(Window.unboundedPreceding, -1)
    left = lambda total, column: total - F.coalesce(F.sum(column).over(before), F.lit(0.0))
    limited = limited.withColumn("level", left(share * F.sum("source_size").over(every), "limit")
                                 / left(F.sum("weight").over(every), "weight"))
    level = F.max(F.when(F.col("reached_at") >= F.col("level"), F.col("level"))).over(every)
    return limited.select("source", "source_size",
                          F.least("limit", F.coalesce(level * F.col("weight"), F.col("limit"))).alias("target"))


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, max_repeats: float = 2,
        key: str = "doc_id", source: str = "source", text: str = "text", carry: Column | None = None,
        seed: int = 0, ranges: int = 4096) -> DataFrame:
    """Decide how many words of each document enter the mix.

    Each document gets a random key from its id and ``seed``; a source's
    documents are taken in the order of their keys, again from the start when
    the budget exceeds the source, and the last document is cut where the
    budget ends.  The same input gives the same mix.

    Positions come from prefix sums: words per source and key range first, then
    within each range, so a source of any size is spread over ``ranges``
    tasks.

    NULL sources form a source of their own; NULL and empty texts have size 0
    and take nothing.  Repeated rows count separately.  Columns other than
    those named may have any name.

    Returns ``key``, ``size``, ``source_size``, ``target`` (of its source) and
    ``taken`` (words, repeats included); also ``carried`` if ``carry`` is given.
    """
    sized = docs.select(F.col(key).alias("key"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"),
                        F.xxhash64(F.lit(seed), F.col(key)).alias("order"),
                        *([] if carry is None else [carry.alias("carried")]))
    sized = sized.withColumn("range", (F.shiftrightunsigned("order", 33) * ranges / 2**31).cast("int"))
    by_range = sized.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    starts = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    by_range = by_range.withColumn("range_start", F.coalesce(F.sum("range_size").over(starts), F.lit(0))).alias("r")
    sizes = by_range.groupBy("source").agg(F.sum("range_size").alias("source_size"))
    targets = source_targets(sizes, weights, share, max_repeats).alias("t")
    plan = by_range.join(targets, F.col("r.source").eqNullSafe(F.col("t.source"))).select(
        F.col("r.source").alias("of_source"), F.col("range").alias("of_range"), "range_start", "source_size", "target")
    placed = sized.join(plan, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("range") == F.col("of_range")))
    earlier = Window.partitionBy("source", "range").orderBy("order", "key", "size").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("range_start") + F.coalesce(F.sum("size").over(earlier), F.lit(0))
    budget = F.round("target").cast("long")
    rounds = F.coalesce(F.expr("try_divide(round(target), source_size)"), F.lit(0)).cast("long")
    rest = budget - rounds * F.col("source_size")
    taken = rounds * F.col("size") + F.least("size", F.greatest(F.lit(0), rest - start))
    return placed.select(F.col("key").alias(key), "size", "source_size", "target", taken.cast("long").alias("taken"),
                         *([] if carry is None else ["carried"]))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each document as often as :func:`mix` takes from it.

    A document that the mix takes in part is there whole.  Keeps the columns
    of ``docs``.
    """
    taken = mix(docs, carry=F.struct(*[docs[c] for c in docs.columns]), **options)
    copies = F.ceil(F.col("taken") / F.col("size")).cast("int")
    return (taken.filter("taken > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), copies)))
            .select("carried.*"))
