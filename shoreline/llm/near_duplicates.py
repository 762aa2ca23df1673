"""Groups of documents with nearly the same words."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from shoreline.llm.components import connected_components
from shoreline.llm.storage import stored
from shoreline.llm.words import each_text, word_hashes


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit moves every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(hashes: np.ndarray, words: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words`` words; of the whole sequence if it is shorter."""
    h = np.asarray(hashes, np.int64).view(np.uint64)
    if not len(h):
        return h
    words = min(words, len(h))
    total = np.zeros(len(h) - words + 1, np.uint64)
    for i in range(words):
        total = _mixed(total + h[i:len(h) - words + 1 + i])
    return np.unique(total)


def signature(shingles: np.ndarray, coordinates: int, seed: int = 0) -> np.ndarray:
    """MinHash coordinates, each as coordinate number and 32-bit minimum in one integer."""
    salts = np.random.default_rng(seed).integers(1, 2**63, coordinates, np.uint64)[:, None]
    least = np.full(coordinates, 2**32 - 1, np.uint64)
    for at in range(0, len(shingles), 4096):  # bounded memory for texts of any length
        values = ((shingles[at:at + 4096] ^ salts) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)
        least = np.minimum(least, values.min(axis=1))
    return (np.arange(coordinates, dtype=np.int64) << 32) | least.astype(np.int64)


SKETCH_LONGS = 16


def odd_sketch(shingles: np.ndarray) -> np.ndarray:
    """Bits that tell which of 1024 buckets hold an odd number of shingles.

    Two sketches differ in at most as many bits as their sets differ in shingles.
    """
    odd = np.bincount((shingles >> np.uint64(54)).astype(np.int64), minlength=64 * SKETCH_LONGS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    side = lambda name: sets.select(F.col("key").alias(name), F.col("shingles").alias(f"{name}_set"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    shared = F.size(F.array_intersect("a_set", "b_set"))
    union = F.size("a_set") + F.size("b_set") - shared
    return both.filter(100 * shared.cast("long") >= percent * union.cast("long")).select("a", "b")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80,
                    coordinates: int = 48, matches: int = 26, leaders: int = 3) -> DataFrame:
    """Component of every document under links of similar shingle sets.

    Two documents are linked if their sets of distinct ``words``-word shingles
    (words as in :mod:`shoreline.llm.words`, A-Z lower-cased) share at least
    ``percent`` per cent of their union.  Texts with fewer words are one
    shingle; NULL texts and texts without words have an empty set and are
    linked with nothing.  Rows with the same ``key`` are one document to links
    but keep a row each; NULL keys get no component of their own beyond NULL.
    Other columns may have any name.

    Documents with equal sets collapse first, so copies cost one row each.
    The others are posted under their signature's coordinate-value pairs.
    Similar sets agree in ``matches`` of the coordinates except with a chance
    of about 1 in 30,000 at the limit itself, so of each signature only the
    rarest ``coordinates - matches + 1`` pairs are posted: two signatures with
    enough in common must meet there.  Frequent pairs are skipped.

    Within a posting, members are first compared with a leader: the one whose
    signature is the most widely shared, as that of the text that others were
    edited from.  It joins most of a large group without pairing its members.
    What a posting still holds outside its main component is then compared
    with all its members; a sketch of each set rules out most of these pairs
    where they meet, and never one that is a link.  Every link is confirmed on
    the full sets.

    Returns ``key``, ``n_shingles`` and ``component_id`` (smallest key
    reachable over links, its own included).
    """
    key_type = docs.schema[key].dataType.simpleString()

    longs = pa.list_(pa.int64())

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.struct({"n_shingles": pa.int64(), "content": pa.binary(), "signature": longs, "sketch": longs})
        for batch in batches:
            rows = []
            for content in each_text(batch["text"]):
                shingles = shingle_set(word_hashes(content), words)
                rows.append((len(shingles), blake2b(shingles.tobytes(), digest_size=16).digest(),
                             signature(shingles, coordinates), odd_sketch(shingles)))
            yield pa.RecordBatch.from_arrays([batch["key"], *pa.array(rows, kind).flatten()], ["key", *(f.name for f in kind)])

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(word_hashes(t), words).view(np.int64) for t in each_text(batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(sets, longs)], ["key", "shingles"])

    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    described = stored(texts.mapInArrow(describe, f"key {key_type}, n_shingles long, content binary, signature array<long>, sketch array<long>"), "signatures")
    contents = stored(described.filter("n_shingles > 0 and key is not null").groupBy("content").agg(
        F.min("key").alias("key"), F.any_value("n_shingles").alias("size"), F.count("*").alias("copies"),
        F.any_value("signature").alias("signature"), F.any_value("sketch").alias("sketch")), "contents")

    posted = contents.select("key", "size", F.explode("signature").alias("pair"))
    frequency = posted.groupBy("pair").agg(F.count("*").alias("n")).filter("n > 1")
    rarest = Window.partitionBy("key").orderBy("n", "pair")
    every = Window.partitionBy("key")
    alone = coordinates - F.count("*").over(every)  # pairs that no other document has come first
    postings = stored(posted.join(frequency, "pair").withColumn("place", F.row_number().over(rarest) + alone)
                      .withColumn("company", F.sum("n").over(every))
                      .filter(F.col("place") <= coordinates - matches + 1).select("pair", "key", "size", "company"), "postings")

    signatures = lambda name: contents.select(F.col("key").alias(name), F.col("signature").alias(f"{name}_signature"))

    def alike(pairs: DataFrame) -> DataFrame:
        """Pairs whose signatures match often enough."""
        both = pairs.join(signatures("a"), "a").join(signatures("b"), "b")
        return (both.withColumn("matches", F.size(F.array_intersect("a_signature", "b_signature")))
                .filter(F.col("matches") >= matches).select("a", "b", "matches"))

    def confirmed(pairs: DataFrame) -> DataFrame:
        pairs = stored(pairs.select("a", "b"), "pairs")
        members = stored(pairs.select(F.col("a").alias("key")).union(pairs.select("b")).distinct(), "members")
        sets = texts.join(members, "key", "left_semi").dropDuplicates(["key"])
        return stored(_linked(pairs, stored(sets.mapInArrow(shingle, f"key {key_type}, shingles array<long>"), "sets"), percent), "links")

    def sizes_fit(one: str, other: str) -> Column:
        """Sets of too different sizes can't share enough of their union."""
        return 100 * F.least(one, other) >= percent * F.greatest(one, other)

    def may_link() -> Column:
        """Sets differ in at least as many shingles as their sketches do in bits, which may be too many for a link."""
        differing = sum((F.bit_count(F.col("a_sketch")[i].bitwiseXOR(F.col("b_sketch")[i])) for i in range(SKETCH_LONGS)), F.lit(0))
        return (100 + percent) * differing <= (100 - percent) * (F.col("a_size") + F.col("b_size"))

    leader = postings.groupBy("pair").agg(F.max_by(F.struct("key", "size"), F.struct("company", "key")).alias("leader"), F.count("*").alias("n"))
    led = (postings.join(leader.filter("n > 1"), "pair").filter(sizes_fit("size", "leader.size"))
           .select(F.col("key").alias("a"), F.col("leader.key").alias("b")).filter("a != b").distinct())
    best = Window.partitionBy("a").orderBy(F.desc("matches"), "b")
    links = confirmed(alike(led).withColumn("place", F.row_number().over(best)).filter(F.col("place") <= leaders))
    grouped = connected_components(links)

    labelled = postings.join(grouped.withColumnRenamed("node", "key"), "key", "left").select("pair", "key", "size", F.coalesce("component", "key").alias("component"))
    mixed = labelled.groupBy("pair").agg(F.mode("component", True).alias("main"), F.min("component").alias("low"), F.max("component").alias("high"))
    labelled = (labelled.join(mixed.filter("low != high").select("pair", "main"), "pair")
                .join(contents.select("key", "sketch"), "key"))
    outside = labelled.filter("component != main").select("pair", F.col("key").alias("a"), F.col("size").alias("a_size"), F.col("component").alias("a_component"),
                                                         F.col("sketch").alias("a_sketch"))
    others = labelled.select("pair", F.col("key").alias("b"), F.col("size").alias("b_size"), F.col("component").alias("b_component"),
                             F.col("sketch").alias("b_sketch"), "main")
    rest = (outside.join(others, "pair").filter("a_component != b_component and (b_component = main or a < b)")
            .filter(sizes_fit("a_size", "b_size")).filter(may_link()).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    links = links.union(confirmed(alike(rest)))
    grouped = connected_components(links)

    groups = (contents.join(grouped.withColumnRenamed("node", "key"), "key", "left")
              .select("content", F.coalesce("component", "key").alias("component_id"), "copies", "key")
              .filter("copies > 1 or component_id != key").select("content", "component_id"))
    return described.join(groups, "content", "left").select(
        F.col("key").alias(key), "n_shingles", F.coalesce("component_id", "key").alias("component_id"))
