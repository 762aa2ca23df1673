"""Code lists of the monitoring data: the service's ids and what they mean."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Algae status codes.
ALGAL_STATUS = [
    (3, "bloom"),
    (4, "no_bloom"),
    (5, "no_data"),
]

# Bacteria assessment codes (E. coli and intestinal enterococci share them).
ASSESSMENT_STATUS = [
    (1, "pass"),
    (2, "warning"),
    (3, "fail"),
    (0, "no_data"),
]

# Water type codes.
WATER_TYPE_STATUS = [
    (1, "sea"),
    (2, "river"),
    (3, "lake"),
    (4, "delta"),
]

# EU bathing-water quality classes; 7 (pending) is never a site's class.
QUALITY_CLASS_STATUS = [
    (1, "excellent"),
    (2, "good"),
    (3, "satisfactory"),
    (4, "poor"),
    (6, "new"),
    (5, "insufficient_data"),
    (7, "pending"),
    (0, "not_classified"),
]

PENDING_QUALITY_CLASS = 7


def decode(code: Column, rows: list[tuple]) -> Column:
    """Status code of ``code`` from a code list; NULL for unknown or NULL codes.

    The list is tiny and fixed, so it is inlined as a literal map rather than
    joined: the lookup stays inside the generated code of the projection.
    """
    pairs = []
    for key, status in rows:
        pairs += [F.lit(key).cast("bigint"), F.lit(status)]
    return F.create_map(*pairs)[code.cast("bigint")]


def known_code(code: Column, rows: list[tuple], as_type: str = "int") -> Column:
    """``code`` itself when it is in the list, else NULL."""
    keys = [r[0] for r in rows]
    return F.when(code.isin(keys), code.cast(as_type))
