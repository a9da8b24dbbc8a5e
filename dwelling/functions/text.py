"""Text helpers for scraped fields: Unicode trimming, full-width digits, numbers.

Helpers that need their input more than once (number parsing, for one) take a
column that is already projected, so Spark evaluates the expensive part once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.strip() treats as white space.
UNICODE_SPACES = (
    " \t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

FULL_WIDTH_DIGITS = "０１２３４５６７８９"
ASCII_DIGITS = "0123456789"

# A plain decimal number, optionally signed, with an optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utrim(c: Column | str) -> Column:
    """Strip leading and trailing Unicode white space (ideographic space included)."""
    return F.btrim(col_of(c), F.lit(UNICODE_SPACES))


def ascii_digits(c: Column | str) -> Column:
    """Rewrite full-width digits as ASCII digits."""
    return F.translate(col_of(c), FULL_WIDTH_DIGITS, ASCII_DIGITS)


def number_or_null(trimmed: Column | str) -> Column:
    """A trimmed text parsed as a double when it is a plain decimal number, else NULL."""
    t = col_of(trimmed)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def finite_or_null(v: Column | str) -> Column:
    """NULL for NaN, which Spark orders last, and infinities (overflowing numbers parse as infinity)."""
    x = col_of(v)
    return F.when(F.abs(x) < F.lit(float("inf")), x)


def to_finite_double(c: Column | str) -> Column:
    """Parse text as a finite number ignoring surrounding white space; anything else is NULL.

    Convenience form for small inputs; staged plans should project
    ``utrim`` → ``number_or_null`` → ``finite_or_null`` one step at a time.
    """
    return finite_or_null(number_or_null(utrim(c)))


def to_long_id(c: Column | str) -> Column:
    """Parse an id written as an integer or a float such as ``7100000021268.0``."""
    return to_finite_double(c).try_cast("bigint")


def blank_to_null(c: Column) -> Column:
    return F.when(c != "", c)
