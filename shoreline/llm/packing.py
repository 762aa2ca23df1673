"""Packing documents into fixed-length training sequences."""

from __future__ import annotations

from array import array
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from shoreline.llm.encoding import encoder
from shoreline.llm.words import each_text


ROWS = 1000  # returned at a time, which bounds a worker's memory


class OpenBins:
    """Online best fit over at most ``max_open`` open sequences.

    Bit ``f`` of ``free`` is set while an open sequence has ``f`` tokens of
    free space, so the tightest fit for a piece is the lowest set bit at or
    above its length.  When no open sequence fits and all places are taken,
    the fullest one, which has the least left to offer, closes first.
    """

    def __init__(self, capacity: int, max_open: int, first_id: int = 0):
        self.capacity, self.max_open, self.next_id = capacity, max_open, first_id
        self.free, self.open = 0, 0
        self.by_free: dict[int, list[int]] = defaultdict(list)

    def _take(self, at_least: int) -> tuple[int, int]:
        fitting = self.free >> at_least
        space = at_least + (fitting & -fitting).bit_length() - 1
        sequence = self.by_free[space].pop()
        if not self.by_free[space]:
            self.free ^= 1 << space
        self.open -= 1
        return sequence, space

    def place(self, length: int) -> tuple[int, int]:
        """The sequence and the offset in it where a piece of ``length`` goes."""
        if self.free >> length:
            sequence, space = self._take(length)
        else:
            if self.open == self.max_open:
                self._take(0)
            sequence, space = self.next_id, self.capacity
            self.next_id += 1
        left = space - length
        if left:
            self.by_free[left].append(sequence)
            self.free |= 1 << left
            self.open += 1
        return sequence, self.capacity - space


def pack(docs: DataFrame, tokenizer_path: str, key: str = "doc_id", text: str = "text",
         capacity: int = 4096, end_id: int = 1, max_open: int = 1024) -> DataFrame:
    """Place every document's tokens in sequences of at most ``capacity``.

    A document is its text's ids followed by ``end_id``; NULL and empty texts
    are just ``end_id``.  Documents longer than ``capacity`` are cut into full
    pieces and a last, shorter one; no other document is cut.  Each row is a
    document of its own, repeated rows included, and only ``key`` and ``text``
    are read, so other columns may have any name.  No rows give no rows.

    Each task packs what it reads, so nothing is shuffled.  Within an Arrow
    batch longer pieces are placed first, which fills sequences better.

    Returns per piece: ``key``, ``piece`` (from 0), ``start`` (ids of the
    document before it), ``length``, ``token_ids`` (little-endian unsigned
    32-bit integers), ``sequence_id`` and ``offset`` in the sequence.
    """
    size = array("I").itemsize
    end = array("I", [end_id]).tobytes()

    def pack_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = OpenBins(capacity, max_open, TaskContext.get().partitionId() << 33)
        encode = encoder(tokenizer_path).ids
        for batch in batches:
            pieces = []
            for row, content in enumerate(each_text(batch["text"])):
                ids = encode(content) + end
                for i, at in enumerate(range(0, len(ids), capacity * size)):
                    part = ids[at:at + capacity * size]
                    pieces.append((row, i, at // size, len(part) // size, part))
            pieces.sort(key=lambda p: -p[3])
            for at in range(0, len(pieces), ROWS):
                row, *columns = pa.array([p + bins.place(p[3]) for p in pieces[at:at + ROWS]], kind).flatten()
                yield pa.RecordBatch.from_arrays([batch["key"].take(row), *columns], schema.names)

    kind = pa.struct({"row": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "token_ids": pa.binary(),
                      "sequence_id": pa.int64(), "offset": pa.int64()})
    schema = StructType([
        StructField(key, docs.schema[key].dataType), StructField("piece", IntegerType()),
        StructField("start", LongType()), StructField("length", LongType()),
        StructField("token_ids", BinaryType()), StructField("sequence_id", LongType()),
        StructField("offset", LongType())])
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(pack_task, schema)
