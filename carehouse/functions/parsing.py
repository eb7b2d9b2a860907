"""Column expressions that read the feed's text values.

All are built-in Spark expressions, so they run inside whole-stage code generation
with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from carehouse.schemas import MAX_TEXT_LENGTH, MISSING_TOKENS

# Accepted date layouts, tried in this order: ISO first, then day-first. Each pairs a
# shape check (exact digit counts and separators) with the parse pattern.
DATE_LAYOUTS = [
    (r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"),
    (r"^[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4}$", "dd/MM/yyyy"),
]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: Column | str) -> Column:
    """True when the value is null or one of the feed's missing-value tokens."""
    c = _col(c)
    return c.isNull() | c.isin(*MISSING_TOKENS)


def is_present(c: Column | str) -> Column:
    return ~is_missing(c)


def null_if_missing(c: Column | str) -> Column:
    """The value, or null when it is a missing-value token."""
    c = _col(c)
    return F.when(is_present(c), c)


def fill_missing(c: Column | str, fill: str = "0") -> Column:
    """Replace null or a missing token by ``fill``; any other text is kept as it is."""
    c = _col(c)
    return F.when(is_missing(c), F.lit(fill)).otherwise(c)


def parse_int32(c: Column | str) -> Column:
    """An optionally signed decimal integer that fits 32 bits, after trimming; else null.

    '12.0', '1,5', 'abc' and out-of-range values give null, never 0. Spark's
    ``try_cast`` to int states exactly this rule (it trims surrounding white space and
    accepts only a signed run of decimal digits in range), with no regular expression
    on the hot path.
    """
    return _col(c).try_cast("int")


def is_bad_int32(c: Column | str) -> Column:
    """Present (not null, not a missing token) yet not a 32-bit integer."""
    return is_present(c) & parse_int32(c).isNull()


def parse_date(c: Column | str, layouts: list[tuple[str, str]] | None = None) -> Column:
    """Parse a visit date by the first matching layout; impossible dates give null."""
    c = _col(c)
    result = None
    for shape, pattern in layouts or DATE_LAYOUTS:
        parsed = F.when(c.rlike(shape), F.try_to_date(c, pattern))
        result = parsed if result is None else F.coalesce(result, parsed)
    return result


def is_bad_date(c: Column | str, layouts: list[tuple[str, str]] | None = None) -> Column:
    """Present yet not a real date in an accepted layout."""
    return is_present(c) & parse_date(c, layouts).isNull()


def pad_code(c: Column | str) -> Column:
    """Department code as comparable text: one character gets a leading '0'.

    Longer codes ('971', '2A', '4a', '00') are left unchanged; missing tokens give null.
    """
    c = null_if_missing(c)
    return F.when(F.length(c) == 1, F.concat(F.lit("0"), c)).otherwise(c)


def too_long(c: Column | str, limit: int = MAX_TEXT_LENGTH) -> Column:
    """Text longer than the warehouse's VARCHAR limit, in characters."""
    return F.coalesce(F.length(_col(c)) > limit, F.lit(False))
