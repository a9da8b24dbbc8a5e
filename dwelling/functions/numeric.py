"""Rounding and safe arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(c: Column, digits: int = 0) -> Column:
    """Round half away from zero on the decimal value (Spark's HALF_UP ``round``).

    Results are doubles; one rule is used by every report.
    """
    return F.round(c, digits).cast("double")


def pct_change(new: Column, old: Column) -> Column:
    """(new − old) × 100 / old; NULL when old is NULL or 0."""
    return F.try_divide((new - old) * F.lit(100.0), old)
