"""Byte-pair encoding by proposal and check.

A piece of text is encoded as its merges, applied by rank, would leave it.
Most pieces need no merging: the longest tokens from left to right are a good
guess, and a sequence of tokens is the right one exactly if each token comes out
of its own text and no merge would ever join two neighbours.  Both are looked up
in arrays for many pieces at once; only pieces that fail are merged step by step.
"""

from __future__ import annotations

import heapq
import json
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from shoreline.llm.encoding import encoder
from shoreline.llm.words import remember_only

MAX_WORDS = 400_000  # remembered per worker, at about 200 bytes each
SLICE = 1 << 20  # characters encoded at a time, which bounds a worker's memory
SHORT = 100  # symbols of a piece that is merged along with others
NEVER = np.iinfo(np.int64).max


class Merges:
    """The merge rules of a byte-level BPE vocabulary."""

    def __init__(self, model: dict):
        if model["type"] != "BPE" or model.get("continuing_subword_prefix") or model.get("dropout") or model.get("ignore_merges"):
            raise ValueError("not a plain BPE vocabulary")
        suffix = model.get("end_of_word_suffix") or ""
        vocabulary = model["vocab"]
        # Tokens that hold the end of a piece stand at its end only.
        self.last = {t.removesuffix(suffix): i for t, i in vocabulary.items() if t.endswith(suffix)}
        self.inner = {t: i for t, i in vocabulary.items() if not suffix or not t.endswith(suffix)}
        self.reach: dict[str, int] = {}  # the longest token with the same first two symbols
        for token in self.inner:
            self.reach[token[:2]] = max(self.reach.get(token[:2], 1), len(token))
        size = max(vocabulary.values(), default=0) + 1
        self.rank = np.full(size, -1)  # of the merge that makes a token; single symbols have none
        self.left, self.right = np.zeros((2, size), np.int64)
        self.rules: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            left, right, made = vocabulary[a], vocabulary[b], vocabulary[a + b]
            self.rules[left, right] = rank, made
            if self.rank[made] < 0:
                self.rank[made], self.left[made], self.right[made] = rank, left, right
        keys = np.array([a * size + b for a, b in self.rules], np.int64)
        order = np.argsort(keys)
        self.keys = np.append(keys[order], NEVER)
        self.key_rank, self.key_made = np.append(np.array([*self.rules.values()], np.int64).reshape(-1, 2)[order], [[NEVER, 0]], axis=0).T
        self.sound = self._sound()

    def _sound(self) -> np.ndarray:
        """Whether each token's text is encoded as that token, made from its parts in the order of their ranks."""
        made = self.rank >= 0
        left, right = np.where(made, self.left, 0), np.where(made, self.right, 0)
        sound = ~made | (self.apart(left, right, self.rank) & (self.rank > self.rank[left]) & (self.rank > self.rank[right]))
        while True:
            parts = sound & (~made | (sound[left] & sound[right]))
            if (parts == sound).all():
                return sound
            sound = parts

    def rule(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of the merge that joins two tokens, NEVER if there is none, and what it makes."""
        key = left * len(self.rank) + right
        place = np.searchsorted(self.keys, key)
        return np.where(self.keys[place] == key, self.key_rank[place], NEVER), self.key_made[place]

    def apart(self, left: np.ndarray, right: np.ndarray, until: np.ndarray | int = NEVER) -> np.ndarray:
        """Whether neighbours stay two tokens while merges ranked below ``until`` apply.

        The last merges of both are undone one after the other.  At each step
        the two symbols at the border could have been joined before either was
        used up by a merge of its own; of equal merges the left one comes first.
        """
        left_used, right_used = (np.broadcast_to(np.int64(until), left.shape).copy() for _ in range(2))
        apart, at = np.ones(len(left), bool), np.arange(len(left))
        while len(at):
            rank, _ = self.rule(left, right)
            joined = (rank < left_used) & (rank <= right_used)
            apart[at[joined]] = False
            a, b = self.rank[left], self.rank[right]
            undo_right = b >= a
            left_used, right_used = np.where(undo_right, left_used, a), np.where(undo_right, b, right_used)
            left, right = np.where(undo_right, left, self.right[left]), np.where(undo_right, self.left[right], right)
            more = ~joined & (np.maximum(a, b) >= 0)
            at, left, right, left_used, right_used = (x[more] for x in (at, left, right, left_used, right_used))
        return apart

    def propose(self, piece: str) -> list[int]:
        """The longest tokens from left to right."""
        at, end, ids = 0, len(piece), []
        while (token := self.last.get(piece[at:])) is None:
            to = min(end - 1, at + self.reach.get(piece[at:at + 2], 1))
            while (token := self.inner.get(piece[at:to])) is None:
                to -= 1
            ids.append(token)
            at = to
        ids.append(token)
        return ids

    def symbols(self, piece: str) -> list[int]:
        return [*map(self.inner.__getitem__, piece[:-1]), self.last[piece[-1]]]

    def merge_long(self, piece: str) -> list[int]:
        """The piece's tokens by applying every merge in the order of ranks, leftmost first."""
        ids = self.symbols(piece)
        before, after = list(range(-1, len(ids) - 1)), list(range(1, len(ids) + 1))
        heap = [(self.rules[pair][0], i, pair) for i, pair in enumerate(zip(ids, ids[1:])) if pair in self.rules]
        heapq.heapify(heap)
        while heap:
            _, i, pair = heapq.heappop(heap)
            j = after[i]
            if j >= len(ids) or (ids[i], ids[j]) != pair:
                continue
            ids[i], ids[j], after[i] = self.rules[pair][1], -1, after[j]
            if after[j] < len(ids):
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < len(ids) and (ids[a], ids[b]) in self.rules:
                    heapq.heappush(heap, (self.rules[ids[a], ids[b]][0], a, (ids[a], ids[b])))
        return [i for i in ids if i >= 0]

    def merge(self, pieces: list[str]) -> list[list[int]]:
        """Like ``merge_long`` for many short pieces, one merge of each at a time."""
        symbols = [self.symbols(piece) for piece in pieces]
        done: list[list[int]] = [[]] * len(pieces)
        owner = np.repeat(np.arange(len(pieces)), [len(ids) for ids in symbols])
        tokens = np.fromiter((i for ids in symbols for i in ids), np.int64, len(owner))
        while len(owner):
            rank, made = self.rule(tokens, np.append(tokens[1:], 0))
            rank[np.append(owner[1:], -1) != owner] = NEVER  # the last token of each piece
            starts = np.flatnonzero(np.append(-1, owner[:-1]) != owner)
            lengths = np.diff(np.append(starts, len(owner)))
            least = np.minimum.reduceat(rank, starts)
            next_ = np.flatnonzero((rank == np.repeat(least, lengths)) & (rank < NEVER))
            next_ = next_[np.append(-1, owner[next_][:-1]) != owner[next_]]
            tokens[next_] = made[next_]
            for i in np.flatnonzero(least == NEVER).tolist():
                done[owner[starts[i]]] = tokens[starts[i]:starts[i] + lengths[i]].tolist()
            stay = np.repeat(least < NEVER, lengths)
            stay[next_ + 1] = False
            tokens, owner = tokens[stay], owner[stay]
        return done

    def encode(self, pieces: list[str]) -> tuple[list[list[int]], int]:
        """Tokens of each piece, and how many pieces had to be merged."""
        ids = [self.propose(piece) for piece in pieces]
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        tokens = np.fromiter((i for piece in ids for i in piece), np.int64, lengths.sum())
        owner = np.repeat(np.arange(len(ids)), lengths)
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        pairs, where = np.unique(tokens[inside] * len(self.rank) + tokens[inside + 1], return_inverse=True)
        apart = self.apart(pairs // len(self.rank), pairs % len(self.rank))[where]
        failed = np.union1d(owner[~self.sound[tokens]], owner[inside[~apart]]).tolist()
        short = [i for i in failed if len(pieces[i]) <= SHORT]
        for i, merged in zip(short, self.merge([pieces[i] for i in short])):
            ids[i] = merged
        for i in failed:
            if len(pieces[i]) > SHORT:
                ids[i] = self.merge_long(pieces[i])
        return ids, len(failed)


class Codec(dict):
    """Encodes and decodes with a tokenizer file; also a cache of words and their ids.

    Splitting, normalising and special strings follow the file.  Where white
    space gets no ids, a word is a run between ASCII white space, otherwise a
    whole text.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        self.merges = Merges(content["model"])
        tokenizer = Tokenizer.from_file(path)
        self.normalise = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str
        added = content["added_tokens"]
        if any(t["normalized"] or t["single_word"] or t["lstrip"] or t["rstrip"] for t in added):
            raise ValueError("added tokens must match texts as they are")
        self.special = {t["content"]: t["id"] for t in added}
        traits = encoder(path)
        self.by_word, self.folds_case = traits.by_word, traits.folds_case
        self.tokens = {i: t for t, i in [*content["model"]["vocab"].items(), *self.special.items()]}
        kind = (content.get("decoder") or {}).get("type")
        if kind not in (None, "ByteLevel"):
            raise ValueError(f"unknown decoder {kind}")
        self.bytes_of = kind and {i: _token_bytes(t) for i, t in self.tokens.items()}

    def _parts(self, word: str) -> Iterator[str | int]:
        """Pieces to encode, and ids of special strings, in order."""
        found = [(word.find(s), -len(s), s) for s in self.special if s in word]
        if found:
            at, _, special = min(found)
            yield from self._parts(word[:at])
            yield self.special[special]
            yield from self._parts(word[at + len(special):])
        elif word:
            yield from (piece for piece, _ in self.split(self.normalise(word)))

    def _parts_of_all(self, words: list[str]) -> list[list[str | int]]:
        """``_parts`` of each word.  Words without white space or special strings are split in one go."""
        parts: list[list[str | int]] = [[] for _ in words]
        plain = [i for i, w in enumerate(words) if self.by_word and w.split() == [w] and not any(s in w for s in self.special)]
        line = self.normalise(" ".join([words[i] for i in plain]))
        ends = np.cumsum([len(w) + 1 for w in line.split(" ")])
        if len(ends) != len(plain):
            plain = []
        elif plain:
            pieces = self.split(line)
            owner = np.searchsorted(ends, np.fromiter((at for _, (at, _) in pieces), np.int64, len(pieces)), side="right")
            for i, (piece, _) in zip(owner.tolist(), pieces):
                parts[plain[i]].append(piece)
        for i in set(range(len(words))).difference(plain):
            parts[i] = list(self._parts(words[i]))
        return parts

    def learn(self, words: set[bytes]) -> None:
        """Encode words that the cache lacks, all at once."""
        new = list(words.difference(self))
        if len(self) + len(new) > MAX_WORDS:
            self.clear()
            new = list(words)
        parts = self._parts_of_all([word.decode() for word in new])
        pieces = list({p for word in parts for p in word if isinstance(p, str)})
        ids = {p: array("I", i).tobytes() for p, i in zip(pieces, self.merges.encode(pieces)[0])}
        ids.update({i: array("I", [i]).tobytes() for i in self.special.values()})
        self.update(zip(new, [b"".join([ids[p] for p in word]) for word in parts]))

    def words(self, text: str | None) -> list[bytes]:
        content = (text or "").encode()
        if not self.by_word:
            return [content] if content else []
        if self.folds_case:
            lower = content.lower()  # of bytes, changes A-Z only
            if not any(s.encode() in lower for s in self.special):
                content = lower
        return content.split()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        remember_only(self)
        words = list(map(self.words, texts))
        self.learn(set().union(*words))
        ids = [b"".join(map(self.__getitem__, text)) for text in words]
        if not self.by_word:
            self.clear()  # whole texts seldom return
        return ids

    def decode(self, ids: bytes | None) -> str:
        ids = np.frombuffer(ids or b"", "<u4").tolist()
        if self.bytes_of:
            return b"".join(map(self.bytes_of.__getitem__, ids)).decode(errors="replace")
        return " ".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=1)
def _byte_of() -> dict[str, int]:
    """The byte that each character of a byte-level token stands for.

    Printable characters of Latin-1 stand for themselves, the other bytes for
    the characters from U+0100 on, in order.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def _token_bytes(token: str) -> bytes:
    byte = _byte_of()
    return bytes(byte[c] for c in token) if all(c in byte for c in token) else token.encode()


@lru_cache(maxsize=4)
def codec(path: str) -> Codec:
    """The worker's codec for ``path``, kept between tasks."""
    return Codec(path)


def _slices(texts: pd.Series) -> Iterator[list[str | None]]:
    part, n = [], 0
    for text in texts:
        part.append(text)
        n += len(text or "")
        if n >= SLICE:
            yield part
            part, n = [], 0
    if part:
        yield part


def encode_texts(docs: DataFrame, tokenizer_path: str, key: str = "doc_id", text: str = "text", decode: bool = False) -> DataFrame:
    """Token ids of every whole text, as the ``tokenizers`` library gives them.

    No special tokens are added; special strings inside texts get their ids.
    NULL and empty texts have no ids, whatever their number of rows; a very long
    text is encoded whole.  Only ``key`` and ``text`` are read, so other columns
    may have any name; an empty table gives an empty table.

    Returns ``key`` and ``token_ids`` (little-endian unsigned 32-bit integers);
    with ``decode`` also ``decoded``, the text that the ids stand for.
    """
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at = 0
            for part in _slices(batch["text"]):
                ids = codec(tokenizer_path).encode(part)
                texts = {"decoded": list(map(codec(tokenizer_path).decode, ids))} if decode else {}
                yield pd.DataFrame({"key": batch["key"].iloc[at:at + len(part)].to_numpy(), "token_ids": ids, **texts})
                at += len(part)

    result = f"key {docs.schema[key].dataType.simpleString()}, token_ids binary" + ", decoded string" * decode
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInPandas(encode, result).withColumnRenamed("key", key)


def decoded(token_ids: Column, tokenizer_path: str) -> Column:
    """The text of stored ``token_ids``, special tokens included; NULL counts as no ids."""
    @F.pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        return ids.map(codec(tokenizer_path).decode)

    return decode(token_ids)
