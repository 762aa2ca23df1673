"""Sorted integers in little more than the bits that tell them apart.

Each value is split: its low bits are stored as they are, its high bits as
steps in a bit vector with a one per value and a zero per step.  A value's
neighbours are found from the zeros around its step, without unpacking.  All
arrays can stay in memory-mapped files.
"""

from __future__ import annotations

import numpy as np

WORD = 64
CHUNK = 1 << 16  # values unpacked to bits at a time; their bits fill whole bytes


def encode(values: np.ndarray) -> dict[str, np.ndarray]:
    """Arrays that represent ``values``: sorted and unsigned 64-bit, at least one; ``find`` needs distinct ones."""
    first, n = values[0], len(values)
    offsets = values - first
    width = min(max(0, int(offsets[-1] // np.uint64(n)).bit_length() - 1), 56)  # any eight bytes hold a whole one
    places = np.arange(width, dtype=np.uint64)
    low = [np.packbits((part[:, None] >> places & np.uint64(1)).astype(np.uint8), bitorder="little")
           for part in np.split(offsets, range(CHUNK, n, CHUNK))]
    ones = (offsets >> np.uint64(width)).astype(np.int64) + np.arange(n)
    steps = np.zeros((int(ones[-1]) // WORD + 2) * WORD, np.uint8)  # ends in a zero for every search
    steps[ones] = 1
    steps = np.packbits(steps, bitorder="little").view("<u8")
    zeros = np.concatenate([[0], np.cumsum(WORD - np.bitwise_count(steps).astype(np.int64))])
    return {"head": np.array([first, values[-1], n, width], np.uint64), "steps": steps, "zeros": zeros,
            "low": np.concatenate([*low, np.zeros(8, np.uint8)])}


def _zero(steps: np.ndarray, zeros: np.ndarray, which: np.ndarray) -> np.ndarray:
    """Positions of the ``which``-th zeros (from 0)."""
    word = np.searchsorted(zeros, which, side="right") - 1
    left = which - zeros[word]
    rest = ~steps[word]
    at = np.zeros(len(which), np.int64)
    for half in (32, 16, 8, 4, 2, 1):  # halve the word until one bit is left
        lower = np.bitwise_count(rest & np.uint64((1 << half) - 1)).astype(np.int64)
        beyond = left >= lower
        left -= np.where(beyond, lower, 0)
        at += np.where(beyond, half, 0)
        rest = np.where(beyond, rest >> np.uint64(half), rest)
    return word * WORD + at


def _next_zero(steps: np.ndarray, zeros: np.ndarray, at: np.ndarray, which: np.ndarray) -> np.ndarray:
    """Positions of the ``which``-th zeros, each the first one from ``at`` on."""
    rest = ~steps[at // WORD] >> (at % WORD).astype(np.uint64)
    found = at + np.bitwise_count((rest & (~rest + np.uint64(1))) - np.uint64(1))
    further = np.flatnonzero(rest == 0)  # beyond the word that holds ``at``
    found[further] = _zero(steps, zeros, which[further])
    return found


def _low(packed: dict[str, np.ndarray], places: np.ndarray) -> np.ndarray:
    """The low bits of the values at ``places``."""
    data, width = packed["low"], int(packed["head"][3])
    words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))  # eight bytes from any byte on
    bit = places * width
    return words[bit >> 3] >> (bit & 7).astype(np.uint64) & np.uint64((1 << width) - 1)


def at(packed: dict[str, np.ndarray], places: np.ndarray) -> np.ndarray:
    """The values at ``places`` (from 0)."""
    steps, zeros = packed["steps"], packed["zeros"]
    ones = np.arange(len(zeros)) * WORD - zeros
    high = _zero(~steps, ones, places) - places
    return packed["head"][0] + (high.astype(np.uint64) << packed["head"][3] | _low(packed, places))


def find(packed: dict[str, np.ndarray], wanted: np.ndarray) -> np.ndarray:
    """Places (from 0) of the ``wanted`` values, -1 for those that aren't there."""
    first, last, _, width = packed["head"]
    inside = (wanted >= first) & (wanted <= last)
    found = np.full(len(wanted), -1, np.int64)
    offset = wanted[inside] - first
    step = (offset >> width).astype(np.int64)
    opening = np.where(step > 0, _zero(packed["steps"], packed["zeros"], np.maximum(step - 1, 0)), -1)
    before, after = opening - step + 1, _next_zero(packed["steps"], packed["zeros"], opening + 1, step) - step
    target = offset & np.uint64((1 << int(width)) - 1)
    start, end = before.copy(), after.copy()
    while (open_ := start < end).any():
        middle = (start + end) // 2
        less = open_ & (_low(packed, np.where(open_, middle, 0)) < target)
        start = np.where(less, middle + 1, start)
        end = np.where(open_ & ~less, middle, end)
    hit = start < after
    hit[hit] = _low(packed, start[hit]) == target[hit]
    found[inside] = np.where(hit, start, -1)
    return found
