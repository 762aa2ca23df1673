"""Phrases whose words occur together more often than their parts let expect.

Phrases are counted by parsing.  A text is cut where a short window of its words
hashes to a trigger value, so a passage is cut at the same places wherever it
occurs, and equal chunks are stored once with their number.  Each chunk repeats the
window with which the next one begins: a run of words that starts before the
window then lies whole in one chunk, and is counted there and nowhere else.

Only phrases above a least number matter, and a phrase is no more frequent than
the runs inside it.  Longer runs are therefore counted only where both shorter runs
inside them may be frequent, looked up in a bitmap of fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from string import ascii_lowercase, ascii_uppercase
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, functions as F

from shoreline.llm.storage import stored

BREAKS = b".,;:!?\n\v\f\r"
BREAK = b"\xff"  # stands for them in chunks; no UTF-8 text has this byte
_TABLE = bytes.maketrans((ascii_uppercase + "\t").encode() + BREAKS, (ascii_lowercase + " ").encode() + BREAK * len(BREAKS))

SPACING = 32  # words from one cut to the next, on average
FILTER_BITS = 1 << 26  # of the bitmap of frequent runs: 8 MB, whatever the corpus
PRIME = 1_000_003
GATHERED = 12_000_000  # bytes of chunks whose runs are added up before they are shuffled
SALTS = 64  # parts of a language that are ranked by themselves first


def chunks_of(text: str | None, window: int) -> list[bytes]:
    """Chunks of a text, separated by single spaces inside.

    Each ends with the ``window`` words that follow it, breaks where the text ends.
    """
    words = (text or "").encode().translate(_TABLE).replace(BREAK, b" \xff ").split() + [BREAK] * window
    sums = np.fromiter(map(crc32, words), np.int64, len(words)) ^ crc32(BREAK)  # breaks are 0, so a cut parts two in a row
    key = reduce(lambda a, b: (a * PRIME + b) & 0xFFFFFFFF, [sums[i:len(sums) - window + i] for i in range(window)])
    cuts = np.flatnonzero(key % SPACING == 0).tolist()
    starts = [0, *(i for i in cuts if i)]
    return [b" ".join(words[a:b + window]) for a, b in zip(starts, [*starts[1:], len(words) - window]) if a < b]


def _bit(phrase: Column) -> Column:
    """Place of a phrase in the bitmap; see ``_run_bits``."""
    mixed = F.aggregate(F.split(phrase, " "), F.lit(0).cast("long"), lambda sum_, word: (sum_ * PRIME + F.crc32(word)) % (1 << 31))
    return mixed % FILTER_BITS


def _bitmap(frequent: DataFrame) -> np.ndarray:
    """Bitmap of the phrases in ``frequent``: at most ``FILTER_BITS / 8`` bytes, whatever their number."""
    bit = _bit(F.col("phrase")) + 1  # these functions count from one
    parts = frequent.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    bits = np.zeros((FILTER_BITS // 32768, 4096), np.uint8)
    for part in parts.collect():
        bits[part.bucket - 1] = np.frombuffer(part.bits, np.uint8)
    return bits.reshape(-1)


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of small batches in larger ones."""
    waiting, size = [], 0
    for batch in batches:
        waiting.append(batch)
        size += batch.nbytes
        if size > GATHERED:
            yield pa.concat_batches(waiting)
            waiting, size = [], 0
    if waiting:
        yield pa.concat_batches(waiting)


def _count_runs(chunks: DataFrame, n: int, window: int, frequent: np.ndarray | None) -> DataFrame:
    """Number of each run of ``n`` words per language, leaving out those that hold a rare shorter run."""
    shared = None if frequent is None else chunks.sparkSession.sparkContext.broadcast(frequent)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _gathered(batches):
            split = pc.split_pattern(batch["chunk"], b" ")
            lengths = pc.list_value_length(split).to_numpy()
            words = split.flatten().dictionary_encode()
            numbers, texts = words.indices.to_numpy(), words.dictionary
            is_word = numbers != pc.index(texts, BREAK).as_py()
            first = np.repeat(np.cumsum(lengths) - window, lengths)  # word of each chunk that the next one counts
            at = np.flatnonzero(is_word & (np.arange(len(numbers)) < first))
            for i in range(1, n):
                at = at[is_word[at + i]]
            if shared is not None:
                sums = np.fromiter(map(crc32, texts.to_numpy(zero_copy_only=False)), np.int64, len(texts))
                for i in (0, 1):
                    mixed = reduce(lambda a, b: (a * PRIME + b) % (1 << 31), [sums[numbers[at + i + j]] for j in range(n - 1)], np.zeros(len(at), np.int64))
                    bit = mixed % FILTER_BITS
                    at = at[shared.value[bit >> 3] >> (bit & 7).astype(np.uint8) & 1 > 0]
            if not len(at):
                continue
            row = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)[at]
            lang = batch["lang"].dictionary_encode()
            key, values = lang.indices.to_numpy()[row].astype(np.int64), len(lang.dictionary)
            for i in range(n):
                if values * len(texts) >= 1 << 63:
                    different, key = np.unique(key, return_inverse=True)
                    values = len(different)
                key, values = key * len(texts) + numbers[at + i], values * len(texts)
            order = np.argsort(key)
            key = key[order]
            starts = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
            times = np.add.reduceat(batch["n"].to_numpy()[row[order]], starts)
            one = order[starts]
            for i in range(0, len(one), 50_000):
                part = one[i:i + 50_000]
                phrase = pc.binary_join_element_wise(*[texts.take(pa.array(numbers[at[part] + j])) for j in range(n)], b" ").cast(pa.string())
                yield pa.RecordBatch.from_arrays([batch["lang"].take(pa.array(row[part])), phrase, pa.array(times[i:i + 50_000])], ["lang", "phrase", "n"])

    return chunks.mapInArrow(count, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def phrases(docs: DataFrame, text: str = "text", lang: str = "lang", max_words: int = 3, min_count: int = 10,
            top: int = 2000, inside_percent: int = 50) -> DataFrame:
    """The strongest phrases of two to ``max_words`` words in each language.

    Texts are cut at ``.,;:!?`` and line ends, A-Z are lower-cased, and words are
    separated by spaces and tabs.  A phrase's score compares its number ``a``,
    at least ``min_count``, with those of the two parts ``l`` and ``r`` that a
    cut makes of it: ``a * a / (l * r)`` in millionths, for the cut where that is
    least.  A phrase that mostly occurs inside one longer phrase, in
    ``inside_percent`` of cases or more, is left out.

    NULL languages count as ``und``, NULL texts as empty; repeated rows count
    each time.  Texts of any length are read whole, other columns may have any
    name, and an empty table gives an empty table.

    Returns the ``top`` phrases by score, number and text: ``lang``, ``rank``,
    ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the language) and ``score``.
    """
    window = max_words - 1

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                chunks = [chunks_of(t, window) for t in part["text"].to_pylist()]
                row = np.repeat(np.arange(len(chunks)), [len(c) for c in chunks])
                yield pa.RecordBatch.from_arrays([part["lang"].take(pa.array(row)), pa.array([c for of in chunks for c in of], pa.binary())], ["lang", "chunk"])

    table = docs.select(F.coalesce(lang, F.lit("und")).alias("lang"), F.col(text).alias("text"))
    chunks = table.mapInArrow(parse, "lang string, chunk binary").groupBy("lang", "chunk").agg(F.count("*").alias("n"))
    chunks = stored(chunks, "chunks")

    words = stored(_count_runs(chunks, 1, window, None), "words")
    runs = [words.filter(F.col("n") >= min_count)]
    for n in range(2, max_words + 1):
        runs.append(stored(_count_runs(chunks, n, window, _bitmap(runs[-1])).filter(F.col("n") >= min_count), "runs"))
    return _ranked(runs, words.groupBy("lang").agg(F.sum("n").alias("n")), top, inside_percent)


def _ranked(runs: list[DataFrame], totals: DataFrame, top: int, inside_percent: int) -> DataFrame:
    """Score frequent ``runs``, a table for each number of words, and rank them per language."""
    known = reduce(DataFrame.unionByName, runs)
    candidates = [run.select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("words")) for run in runs[1:]]
    joined = lambda words: F.array_join(words, " ")
    size = F.size("words")
    cut = reduce(DataFrame.unionByName, candidates).select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cut = cut.select("lang", "phrase", "a", "k", joined(F.slice("words", F.lit(1), F.col("k"))).alias("first"),
                     joined(F.slice("words", F.col("k") + 1, size)).alias("rest"))
    for part, name in (("first", "l"), ("rest", "r")):
        cut = cut.join(known.select("lang", F.col("phrase").alias(part), F.col("n").alias(name)), ["lang", part])
    wide = lambda name: F.col(name).cast("decimal(19,0)")  # a decimal product holds 38 digits
    score = F.expr("cast(1000000 as decimal(7,0))") * wide("a") * wide("a")
    cut = cut.withColumn("above", score).withColumn("below", wide("l") * wide("r")).withColumn("score", F.expr("above div below"))
    least = cut.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("least"))
    scored = least.select("lang", "phrase", "a", "least.l", "least.r", "least.score")

    if len(candidates) > 1:
        longer = reduce(DataFrame.unionByName, candidates[1:])
        starts = F.explode(F.sequence(F.lit(1), size))
        inner = longer.select("lang", "a", "words", starts.alias("i")).select("lang", "a", "words", "i", F.explode(F.sequence(F.lit(2), F.greatest(size - 1, F.lit(2)))).alias("k"))
        inner = inner.filter(F.col("i") + F.col("k") <= size + 1).select("lang", "a", joined(F.slice("words", F.col("i"), F.col("k"))).alias("phrase"))
        inner = inner.groupBy("lang", "phrase").agg(F.max("a").alias("within"))
        scored = scored.join(inner, ["lang", "phrase"], "left")
        scored = scored.filter(F.col("within").isNull() | (100 * F.col("within") < inside_percent * F.col("a")))

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    for parts in (["lang", F.crc32("phrase") % SALTS], ["lang"]):
        scored = scored.withColumn("rank", F.row_number().over(Window.partitionBy(*parts).orderBy(*order))).filter(F.col("rank") <= top)
    return scored.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", F.col("score").cast("long").alias("score"))
