"""Words of a text, as the corpus operators define them.

A word is a run of characters other than the six ASCII white-space characters
(U+0020 and U+0009 to U+000D).  NULL texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, functions as F

WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"
MAX_WORDS = 500_000  # remembered per worker, at about 200 bytes each


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def each_text(column: pa.Array, rows: int = 256) -> Iterator[str | None]:
    """The texts of an Arrow column, of which few at a time are held as Python strings."""
    for at in range(0, len(column), rows):
        yield from column.slice(at, rows).to_pylist()


_in_use: dict | None = None


def remember_only(cache: dict) -> None:
    """Empty the cache of words that this worker used before, if it was another one.

    Workers outlive the jobs they serve, so the caches of all operators would
    add up in their memory.
    """
    global _in_use
    if _in_use is not None and _in_use is not cache:
        _in_use.clear()
    _in_use = cache


class _Hashes(dict):
    """Hashes of the words that this worker has met."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= MAX_WORDS:
            self.clear()
        value = self[word] = int.from_bytes(blake2b(word, digest_size=8).digest(), "little", signed=True)
        return value


_hashes = _Hashes()


def word_hashes(text: str | None) -> np.ndarray:
    """64-bit hashes of the lower-cased words, in order, inside a Python worker."""
    remember_only(_hashes)
    words = (text or "").encode().lower().split()  # of bytes, both know ASCII only
    return np.fromiter(map(_hashes.__getitem__, words), np.int64, len(words))
