"""Column expressions shared by the models: text clean-up, parsing, rates."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# White space stripped around names: the ASCII space and the Unicode space
# separators U+00A0, U+1680, U+2000-U+200A, U+202F, U+205F and U+3000.
# Tabs and line breaks are kept.
NAME_SPACES = (
    "\u0020\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u202f\u205f\u3000"
)

# Plain decimal text: optional sign, digits with an optional fraction.
PLAIN_DECIMAL = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

# ISO-8601 date-time with optional fraction and a Z or +-HH:MM offset.
ISO_INSTANT_SHAPE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})\z"

MICROS_PER_DAY = 86_400_000_000


def trim_name(col: Column) -> Column:
    """Strip the space characters of ``NAME_SPACES`` from both ends."""
    return F.btrim(col, F.lit(NAME_SPACES))


def capitalize_label(col: Column) -> Column:
    """First character upper case, the rest lower case ('lake' -> 'Lake')."""
    return F.concat(F.upper(F.substring(col, 1, 1)), F.lower(F.substring(col, 2, 1 << 30)))


def parse_decimal(col: Column, allow_nan: bool = False) -> Column:
    """Plain decimal text to double; 'NaN' to NaN when allowed; else NULL."""
    parsed = F.when(col.rlike(PLAIN_DECIMAL), col.try_cast("double"))
    if allow_nan:
        parsed = F.when(col == "NaN", F.lit(float("nan"))).otherwise(parsed)
    return parsed


def parse_instant(col: Column) -> Column:
    """ISO-8601 text with a zone offset to a UTC instant; NULL if unparsable.

    The shape check admits only date-time text with an explicit offset; the
    cast then rejects impossible dates and times.
    """
    return F.when(col.rlike(ISO_INSTANT_SHAPE), col.try_cast("timestamp"))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def calendar_parts(ts: Column) -> dict[str, Column]:
    """UTC date, calendar year, month and ISO-8601 week of an instant.

    Year is the calendar year while week is the ISO week, so 2021-01-01 is
    year 2021, week 53.
    """
    day = utc_date(ts)
    return {
        "sample_date": day,
        "sample_year": F.year(day),
        "sample_month": F.month(day),
        "sample_week": F.weekofyear(day),
    }


def round_half_away(value: Column, digits: int) -> Column:
    """round(value x 10^d) / 10^d with halves away from zero, in doubles."""
    scale = float(10 ** digits)
    return F.round(value * F.lit(scale), 0) / F.lit(scale)


def rate_pct(numerator: Column, denominator: Column, digits: int) -> Column:
    """100 x numerator / denominator as a rounded double; NULL for a zero denominator."""
    ratio = F.try_divide(F.lit(100.0) * numerator.cast("double"), denominator.cast("double"))
    return F.when(denominator != 0, round_half_away(ratio, digits))


def confidence_tier(n_locations: Column, high: int = 50, medium: int = 20) -> Column:
    """'high', 'medium' or 'low' from the number of distinct sites."""
    return (F.when(n_locations >= high, F.lit("high"))
            .when(n_locations >= medium, F.lit("medium"))
            .otherwise(F.lit("low")))


def round_to_int_half_even(value: Column, noise_digits: int = 6) -> Column:
    """Round to ``noise_digits`` decimals, then to an integer with halves to even.

    The first step removes floating-point noise of interpolated percentiles
    (10.500000000000002 is a tie), so ties round the same in every engine.
    """
    return F.bround(F.bround(value, noise_digits), 0).cast("int")


def count_where(flag: Column) -> Column:
    """Rows where ``flag`` is true; NULL flags are not counted."""
    return F.count_if(F.coalesce(flag, F.lit(False)))


def is_number(col: Column) -> Column:
    """Present and not NaN."""
    return col.isNotNull() & ~F.isnan(col)
