"""Scoring texts with an n-gram model in a compact trie.

The vocabulary numbers all words in the order of their hashes.  The trie holds
all runs of up to ``order`` words.  A run's successors lie together, sorted by
word, and a monotone pointer in :mod:`shoreline.llm.elias_fano` form leads from
the run to them, so that the next word is searched among them alone.  With each
run lies its quantised smoothed probability after its context.

The trie is cut into segments of about as many tokens each.  A run's place
between 0 and the number of tokens follows from word counts, as in arithmetic
coding, so everyone knows its segment without being told.  A frequent word or
pair spans several segments, each with some of its successors.  Workers map the
files into memory and share them.
"""

from __future__ import annotations

import os
import uuid
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from shoreline.llm import elias_fano
from shoreline.llm.storage import new_folder
from shoreline.llm.words import word_hashes
from shoreline.session import to_local_path

END = 1  # stands among the word hashes for the end of a text, and for its start as a context
SMOOTHING = 0.1  # added to each word's count, and to that of one unknown word
DISCOUNT = 0.75  # taken from each run's count for words not seen after its context
SLICE = 1 << 20  # words worked on at a time, which bounds a worker's memory
STEPS = 32  # codes per power of ten of a quantised probability


@lru_cache(maxsize=4096)
def _segment(path: str) -> dict[str, np.ndarray]:
    return {name[:-4]: np.load(os.path.join(path, name), mmap_mode="r") for name in os.listdir(path)}


def _save(folder: str, arrays: dict[str, np.ndarray]) -> str:
    """Write ``arrays`` to a new folder.  Only folders of tasks that succeed are listed, so a repeated task does no harm."""
    os.makedirs(path := os.path.join(folder, uuid.uuid4().hex))
    for name, data in arrays.items():
        np.save(os.path.join(path, name), data)
    return path


def _under(prefix: str, arrays: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    return {f"{prefix}-{name}": data for name, data in arrays.items()}


def _pack(values: np.ndarray) -> np.ndarray:
    """Whole numbers from 0 on in as many bytes each as the greatest needs; that number comes first."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    data = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]
    return np.concatenate([[width], data.ravel(), np.zeros(8 - width, np.uint8)]).astype(np.uint8)


class _Packed:
    """Reads what ``_pack`` made, at any places."""

    def __init__(self, data: np.ndarray):
        width = int(data[0])
        self.words = np.ndarray((len(data) - 9 + width) // width, "<u8", data, offset=1, strides=(width,))
        self.mask = np.uint64((1 << 8 * width) - 1)

    def __getitem__(self, places: np.ndarray | slice) -> np.ndarray:
        return (self.words[places] & self.mask).astype(np.int64)


def _unsigned(keys: np.ndarray) -> np.ndarray:
    """Signed 64-bit keys as unsigned ones in the same order."""
    return keys.astype(np.int64).view(np.uint64) ^ np.uint64(1 << 63)


class Vocabulary(NamedTuple):
    """All words by hash, in segments, with the tokens of the corpus summed up to each."""

    first: np.ndarray  # least hash per segment
    start: np.ndarray  # words before each segment, and all words
    tokens: np.ndarray  # tokens before each segment, and all tokens
    paths: list[str]

    @property
    def size(self) -> int:
        return int(self.start[-1])

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Numbers of the words with these sorted hashes, -1 for unknown ones."""
        places = np.full(len(hashes), -1, np.int64)
        bounds = [*np.searchsorted(hashes, self.first), len(hashes)]
        for path, start, at, to in zip(self.paths, self.start, bounds, bounds[1:]):
            if at < to:
                found = elias_fano.find(_segment(path), hashes[at:to])
                places[at:to] = np.where(found >= 0, found + start, -1)
        return places

    def spans(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per word number, the tokens of all words before it, and with its own."""
        before, through = np.zeros((2, len(words)))
        segment = np.searchsorted(self.start, words, side="right") - 1
        for i in np.flatnonzero(np.bincount(segment)):
            here = np.flatnonzero(segment == i)
            at, ends = words[here] - self.start[i], _segment(self.paths[i])["ends"]
            before[here], through[here] = self.tokens[i] + ends[at], self.tokens[i] + ends[at + 1]
        return before, through


def _vocabulary(counts: DataFrame, folder: str) -> Vocabulary:
    """Store ``counts``, a row per word with its hash as ``key`` and its count as ``n``."""
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if parts := [b for b in batches if len(b)]:
            key, n = (np.concatenate([b[name].to_numpy() for b in parts]) for name in ("key", "n"))
            ends = np.concatenate([[0], np.cumsum(n)])
            path = _save(folder, {**elias_fano.encode(_unsigned(key)), "ends": ends})
            yield pd.DataFrame({"path": [path], "first": [key[0]], "n": [len(key)], "tokens": [ends[-1]]})

    ordered = counts.repartitionByRange("key").sortWithinPartitions("key")
    parts = ordered.mapInPandas(write, "path string, first long, n long, tokens long").toPandas().sort_values("first")
    start, tokens = (np.concatenate([[0], parts[name].cumsum()]).astype(np.int64) for name in ("n", "tokens"))
    return Vocabulary(_unsigned(parts["first"].to_numpy(np.int64)), start, tokens, list(parts["path"]))


class Tokens(NamedTuple):
    """Texts one after the other, each with an END before and after it."""

    hashes: np.ndarray
    position: np.ndarray  # in its text; 0 is the END before it

    @classmethod
    def of(cls, texts: list[np.ndarray]) -> Tokens:
        lengths = np.array([len(h) + 2 for h in texts])
        position = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        return cls(np.concatenate([x for h in texts for x in ([END], h, [END])]).astype(np.int64), position)


def _slices(texts: pd.Series) -> Iterator[list[np.ndarray]]:
    """Word hashes of each text, in lists that reach SLICE words with their last text."""
    part, n = [], 0
    for text in texts:
        part.append(word_hashes(text))
        n += len(part[-1]) + 2
        if n >= SLICE:
            yield part
            part, n = [], 0
    if part:
        yield part


class Runs(NamedTuple):
    """Distinct runs of some length, sorted."""

    parent: np.ndarray  # place of the run without its last word, among those
    word: np.ndarray  # number of the last word
    n: np.ndarray  # how often the run occurs


def _runs(parent: np.ndarray, word: np.ndarray, n: np.ndarray | None, size: int) -> tuple[Runs, np.ndarray]:
    """Distinct pairs of a parent and a word, of ``size`` words, and the place of each given pair among them."""
    key, where = np.unique(parent * size + word, return_inverse=True)
    return Runs(*np.divmod(key, max(size, 1)), np.bincount(where, n, len(key)).astype(np.int64)), where


class Frame(NamedTuple):
    """How runs are dealt to segments."""

    vocabulary: Vocabulary
    order: int
    segments: int

    def runs(self, tokens: Tokens) -> tuple[list[Runs], list[tuple[np.ndarray, np.ndarray]]]:
        """Per length, the distinct runs of known words, and the tokens where they start with the run at each.

        A single word counts where another token of its text follows.
        """
        distinct, where = _distinct(tokens.hashes)
        words = self.vocabulary.find(_unsigned(distinct))[where]
        follows = tokens.position[1:] > 0
        later = np.concatenate([np.where(tokens.position > 0, words, -1), np.full(self.order, -1)])
        at = np.flatnonzero(follows & (words[:-1] >= 0))
        levels, places, parent = [], [], np.zeros(len(at), np.int64)
        for n in range(self.order):
            if n:
                longer = later[at + n] >= 0
                at, parent = at[longer], parent[longer]
            runs, parent = _runs(parent, later[at + n] if n else words[at], None, self.vocabulary.size)
            levels.append(runs)
            places.append((at, parent))
        return levels, places

    def spans(self, levels: list[Runs]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per length, the first and last segment of each run.

        Successors share their context's range in proportion to word counts.
        Rounding never puts a run before an earlier one or outside its context.
        """
        total, result = max(1.0, float(self.vocabulary.tokens[-1])), []
        for n, runs in enumerate(levels):
            before, through = self.vocabulary.spans(runs.word)
            if n:
                base, top = low[runs.parent], high[runs.parent]
                share = (top - base) / total
                before, through = np.minimum(base + share * before, top), np.minimum(base + share * through, top)
            low, high = before, through
            first, last = (np.minimum(x * (self.segments / total), self.segments - 1).astype(np.int64) for x in (low, high))
            result.append((first, first if n == self.order - 1 else last))
        return result

    def cut(self, levels: list[Runs]) -> Iterator[tuple[int, list[slice]]]:
        """Per segment that holds any of these runs, where its runs of each length are."""
        every = np.arange(self.segments)
        bounds = [(np.searchsorted(last, every), np.searchsorted(first, every, side="right")) for first, last in self.spans(levels)]
        for i in np.flatnonzero(bounds[0][0] < bounds[0][1]):
            yield int(i), [slice(start[i], end[i]) for start, end in bounds]


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys, and where each key is among them."""
    codes, values = pd.factorize(keys)
    order = np.argsort(values)
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    return values[order], rank[codes]


def _search(words: _Packed, start: np.ndarray, end: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Place of each wanted word among the sorted ones from ``start`` to ``end``, -1 where it isn't there."""
    low, high = start.copy(), end.copy()
    left = np.flatnonzero(low < high)
    while len(left):
        middle = (low[left] + high[left]) // 2
        less = words[middle] < wanted[left]
        low[left[less]] = middle[less] + 1
        high[left[~less]] = middle[~less]
        left = left[low[left] < high[left]]
    hit = low < end
    hit[hit] = words[low[hit]] == wanted[hit]
    return np.where(hit, low, -1)


class Model(NamedTuple):
    frame: Frame
    paths: dict[int, str]  # per segment
    shared: dict[int, list[tuple[int, int, float]]]  # per segment, the length less one, place and remainder of contexts that span several
    sizes: list[int]  # distinct runs per length

    @property
    def train_tokens(self) -> int:
        return int(self.frame.vocabulary.tokens[-1])

    def look_up(self, levels: list[Runs]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per length, each run's discounted chance after its context, and what it leaves for shorter contexts."""
        result = [(np.zeros(len(runs.word)), np.ones(len(runs.word))) for runs in levels]
        for i, parts in self.frame.cut(levels):
            if i not in self.paths:
                continue
            segment, found = _segment(self.paths[i]), None
            for n, (runs, part, (chance, left)) in enumerate(zip(levels, parts, result)):
                wanted, words = runs.word[part], _Packed(segment[f"word-{n}"])
                if n:
                    parent = runs.parent[part] - parts[n - 1].start
                    start, end = start[parent], end[parent]
                else:
                    start, end = np.zeros(len(wanted), np.int64), np.full(len(wanted), len(segment["left-0"]))
                found = _search(words, start, end, wanted)
                known = np.flatnonzero(found >= 0)
                if n:
                    chance[part.start + known] = 10 ** (-segment[f"code-{n}"][found[known]] / STEPS)
                if n < len(levels) - 1:
                    rest = segment[f"left-{n}"][found[known]].astype(float)
                    for length, place, value in self.shared.get(i, ()):
                        if length == n:
                            rest[found[known] == place] = value
                    left[part.start + known] = rest
                    pointers = {name: segment[f"next-{n}-{name}"] for name in ("head", "steps", "zeros", "low")}
                    start, end = np.zeros((2, len(wanted)), np.int64)
                    start[known], end[known] = (elias_fano.at(pointers, found[known] + by) for by in (0, 1))
        return result

    def chances(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per token: its count, and its chance by words alone and after its context."""
        vocabulary = self.frame.vocabulary
        distinct, where = _distinct(tokens.hashes)
        words = vocabulary.find(_unsigned(distinct))
        count = np.zeros(len(words))
        before, through = vocabulary.spans(words[words >= 0])
        count[words >= 0] = through - before
        count = count[where]
        chance = alone = (count + SMOOTHING) / (self.train_tokens + SMOOTHING * (vocabulary.size + 1))
        levels, places = self.frame.runs(tokens)
        for n, ((at, run), (found, rest)) in enumerate(zip(places, self.look_up(levels))):
            if n:
                seen = np.zeros(len(chance))
                seen[at + n] = found[run]
                chance = seen + left[:-1] * chance
            left = np.ones(len(chance) + 1)
            left[at + n + 1] = rest[run]
        return count, alone, chance

    def score(self, texts: list[np.ndarray]) -> dict[str, np.ndarray]:
        """Per text: tokens, known tokens, and log10 probability by words alone and by the model."""
        tokens = Tokens.of(texts)
        count, alone, chance = self.chances(tokens)
        counted = tokens.position > 0
        total = lambda x: np.add.reduceat(np.where(counted, x, 0), np.flatnonzero(~counted))
        return {"n_tokens": total(1), "n_known": total(count > 0).astype(np.int64),
                "base_score": total(np.log10(alone)), "score": total(np.log10(chance))}


def _write_segment(frame: Frame, i: int, parts: pd.Series, folder: str) -> dict[str, list]:
    """Merge the runs that slices of the corpus sent to segment ``i``, and store them with their chances."""
    column = lambda at: np.concatenate([_Packed(np.frombuffer(part[at], np.uint8))[:] for part in parts])
    levels, where = [], None
    for n in range(frame.order):
        word = column(max(0, 3 * n - 1))
        parent = np.repeat(where, column(3 * n + 1)) if n else np.zeros(len(word), np.int64)
        runs, where = _runs(parent, word, column(3 * n if n else 1), frame.vocabulary.size)
        levels.append(runs)
    spans, arrays, shared = frame.spans(levels), {}, []
    for n, runs in enumerate(levels):
        arrays[f"word-{n}"] = _pack(runs.word)
        if n:
            above = levels[n - 1]
            code = np.ceil(-np.log10((runs.n - DISCOUNT) / above.n[runs.parent]) * STEPS).astype(np.int16)
            own = spans[n][0] == i  # a run that spans several segments counts in its first
            used = np.bincount(runs.parent, np.where(own, 10 ** (-code / STEPS), 0), len(above.word))
            ends = np.concatenate([[0], np.cumsum(np.bincount(runs.parent, minlength=len(above.word)))])
            arrays |= {f"code-{n}": code, f"left-{n - 1}": (1 - used).astype(np.float32),
                       **_under(f"next-{n - 1}", elias_fano.encode(ends.astype(np.uint64)))}
            first, last = spans[n - 1]
            for place in np.flatnonzero(first < last):
                context, at = [], place
                for level in levels[n - 1::-1]:
                    context.append(int(level.word[at]))
                    at = level.parent[at]
                shared.append((context, int(place), float(used[place])))
    contexts, places, used = zip(*shared) if shared else ((), (), ())
    return {"segment": [i], "path": [_save(folder, arrays)], "sizes": [[int((first == i).sum()) for first, _ in spans]],
            "contexts": [list(contexts)], "places": [list(places)], "used": [list(used)]}


def train(docs: DataFrame, text: str = "text", order: int = 2, segment: int = 1 << 21) -> Model:
    """Count all runs of up to ``order`` (2 or more) words and store them as a trie.

    Word counts are smoothed by addition.  Longer runs are discounted, and what
    the discounts free goes to the model with one word less of context, so the
    chances of all words after a context add up to one.  All runs are kept, as
    one seen once still tells what follows.

    A token is a word (A-Z lower-cased) or the end of a text; NULL texts count as
    empty, and an empty table gives a model without words.  Each slice of texts is
    counted before anything is shuffled, and its runs travel as small tries.
    The trie gets a segment for every ``segment`` tokens of the corpus, each merged by one task.
    It lies in the shared folder, which every node must have mounted
    (``spark.checkpoint.dir`` as a ``file:`` path), and grows with the corpus.
    """
    folder = to_local_path(new_folder(docs.sparkSession, "ngrams"))
    if ":/" in folder:
        raise ValueError(f"the trie needs a folder that every node has mounted, not {folder}")
    texts = docs.select(F.col(text).alias("text"))

    def count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in _slices(batch["text"]):
                tokens = Tokens.of(part)
                key, n = np.unique(tokens.hashes[tokens.position > 0], return_counts=True)
                yield pd.DataFrame({"key": key, "n": n})

    counts = texts.mapInPandas(count_words, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    vocabulary = _vocabulary(counts, os.path.join(folder, "words"))
    frame = Frame(vocabulary, order, int(vocabulary.tokens[-1]) // segment + 1)

    def count_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in _slices(batch["text"]):
                levels, _ = frame.runs(Tokens.of(part))
                rows = []
                for i, parts in frame.cut(levels):
                    columns = []
                    for n, (runs, here) in enumerate(zip(levels, parts)):
                        columns += [runs.word[here], runs.n[here]]
                        if n:  # successors of each context
                            above = parts[n - 1]
                            columns.append(np.bincount(runs.parent[here] - above.start, minlength=above.stop - above.start))
                    rows.append((i, [_pack(c).tobytes() for c in columns]))
                yield pd.DataFrame(rows, columns=["segment", "runs"])

    def write(key: tuple[int], rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(_write_segment(frame, int(key[0]), rows["runs"], os.path.join(folder, "runs")))

    result = "segment long, path string, sizes array<long>, contexts array<array<long>>, places array<long>, used array<double>"
    segments = (texts.mapInPandas(count_runs, "segment long, runs array<binary>")
                .groupBy("segment").applyInPandas(write, result).collect())
    used = Counter()
    for s in segments:
        for context, part in zip(s.contexts, s.used):
            used[tuple(context)] += part
    shared = {s.segment: [(len(c) - 1, place, 1 - used[tuple(c)]) for c, place in zip(s.contexts, s.places)] for s in segments}
    sizes = [vocabulary.size, *(sum(s.sizes[n] for s in segments) for n in range(1, order))]
    return Model(frame, {s.segment: s.path for s in segments}, shared, sizes)


def score(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probability of every text under ``model``, ends included.

    NULL texts count as empty: just an end.  Long texts are scored whole, and an
    empty table gives an empty result.  Repeated rows get the same score; other
    columns than ``key`` and ``text`` may have any name.

    Returns ``key``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``base_score`` (by word counts alone) and ``score``.
    """
    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at = 0
            for part in _slices(batch["text"]):
                yield pd.DataFrame({"key": batch["key"].iloc[at:at + len(part)], **model.score(part)})
                at += len(part)

    result = f"key {docs.schema[key].dataType.simpleString()}, n_tokens long, n_known long, base_score double, score double"
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInPandas(scored, result).withColumnRenamed("key", key)
