"""The quarterly backtest knows only the past."""

from __future__ import annotations

import math
import tempfile

from pyspark.sql import functions as F

from dwelling.plans import backtest


def test_sides_of_a_quarter(spark):
    """Listing 1 is repriced and crawled twice on a date, 2 is new in April, 3 comes later."""
    rows = [(1, "2023-01-05", "a", 10.0), (1, "2023-03-05", "a", 11.0), (1, "2023-03-05", "b", 12.0), (1, "2023-04-09", "a", 13.0),
            (2, "2023-04-02", "a", 20.0), (2, "2023-05-02", "a", 21.0), (3, "2023-07-01", "a", 30.0), (4, "2023-04-02", "a", None)]
    history = spark.createDataFrame(rows, "hhid long, date string, source_file string, unit_price double").selectExpr(
        "hhid", "date(date) as snapshot_date", "source_file", "unit_price", "'bj' as city", "cast(null as string) as bizcircle")
    sides = backtest.quarter_sides(backtest.listing_states(history), F.lit("2023-04-01").cast("date"))
    assert sorted((r.hhid, r.unit_price, r.is_test) for r in sides.collect()) == [(1, 12.0, False), (2, 20.0, True)]
