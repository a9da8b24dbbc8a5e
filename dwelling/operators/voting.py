"""Majority votes: for each key, the value it is seen with most often."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_votes(df: DataFrame, key: str, value: str) -> DataFrame:
    """(``key``, ``value``, n): how often each non-NULL key is seen with each non-NULL value.

    Counting is a partial aggregation, so a hot key is pre-combined on every partition before the shuffle.
    """
    return df.where(F.col(key).isNotNull() & F.col(value).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("n"))


def vote_winners(votes: DataFrame, key: str, value: str, out_col: str = "winner") -> DataFrame:
    """One row per key with the value that has most votes; ties take the smallest value."""
    return votes.groupBy(key).agg(F.min_by(F.col(value), F.struct((-F.col("n")).alias("n"), F.col(value).alias("v"))).alias(out_col))


def majority_vote(df: DataFrame, key: str, value: str, out_col: str = "winner") -> DataFrame:
    """One row per non-NULL key with the value seen most often; ties take the smallest value."""
    return vote_winners(count_votes(df, key, value), key, value, out_col)
