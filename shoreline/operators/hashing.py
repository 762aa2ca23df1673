"""Content hashes used as record identity and opaque row ids."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, functions as F


def content_hash(*cols: str | Column) -> Column:
    """A 128-bit hash of the given columns, as text.

    Two independent 64-bit xxHash values (the second over a salted, reversed
    column order) make accidental collisions negligible even over trillions
    of rows.  Spark's hash skips NULL inputs, so a bit mask of the NULL
    columns is hashed too: (a, NULL) and (NULL, a) get different ids.  The
    mask covers the columns themselves; use :func:`nested_content_hash` for
    structs and lists.  The hash is computed row by row inside the scan stage.
    """
    columns = [F.col(c) if isinstance(c, str) else c for c in cols]
    bits = [F.when(c.isNull(), F.lit(1 << i)).otherwise(F.lit(0)) for i, c in enumerate(columns)]
    mask = reduce(lambda a, b: a + b, bits)
    first = F.xxhash64(mask, *columns)
    second = F.xxhash64(F.lit("shoreline"), *reversed(columns), mask)
    return F.concat_ws("-", F.hex(first), F.hex(second))


def nested_content_hash(*cols: str) -> Column:
    """A 128-bit hash of columns that hold structs or lists, as text.

    NULLs count at every level, as do list order and the microseconds of
    instants: the columns are hashed as JSON that spells them out.
    """
    text = F.to_json(F.struct(*cols), {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})
    return F.concat_ws("-", F.hex(F.xxhash64(text)), F.hex(F.xxhash64(F.lit("shoreline"), F.reverse(text))))
