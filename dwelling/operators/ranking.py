"""Exact ordering statistics that scale past one partition.

Spark plans ``row_number() OVER (ORDER BY …)`` with no partition key as a single
partition, and exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer. Both break when one group (a hot district, say) holds a large
share of the rows. The operators here instead:

1. range-partition the rows on the full sort key (group columns, value, a unique
   tie breaker), so a hot group or value is spread over many partitions;
2. number rows inside each partition after a local sort;
3. add the row counts of all earlier partitions, a table with one row per partition,
   broadcast back (its size is bounded by the partition count).

The range-partitioned, sorted rows are checkpointed to the session's shared
checkpoint folder before counting and numbering: range bounds come from a sample,
so recomputing the exchange (a second branch, or a lost executor) could place rows
differently. Reading one materialised copy keeps counts and positions consistent.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dwelling.session import checkpoint_dir

_LOCAL_BITS = 33


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_global_position(
    df: DataFrame,
    order: Sequence[Column],
    pos_col: str = "pos",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add the exact 0-based position of every row in ``order``.

    ``order`` should be a total order (end it with a unique key) so positions are
    repeatable.
    """
    n = _partitions(df, num_partitions)
    checkpoint_dir(df.sparkSession)
    sorted_parts = df.repartitionByRange(n, *order).sortWithinPartitions(*order).persist(StorageLevel.MEMORY_AND_DISK)
    ordered = sorted_parts.checkpoint(eager=True)
    sorted_parts.unpersist()
    mono = F.monotonically_increasing_id()
    tagged = ordered.withColumn("__mono", mono).select(
        "*",
        F.shiftright("__mono", _LOCAL_BITS).alias("__part"),
        F.col("__mono").bitwiseAND((1 << _LOCAL_BITS) - 1).alias("__local"),
    )
    sizes = tagged.groupBy("__part").agg(F.count(F.lit(1)).alias("__cnt"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__part", F.coalesce(F.sum("__cnt").over(before), F.lit(0)).alias("__off"))
    return (
        tagged.join(F.broadcast(offsets), "__part")
        .withColumn(pos_col, F.col("__off") + F.col("__local"))
        .drop("__mono", "__part", "__local", "__off")
    )


def with_group_position(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    pos_col: str = "pos",
    size_col: str = "group_n",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add each row's exact 0-based position inside its group and the group's size.

    Groups are contiguous in the global order (group columns first), so a group's
    first position is the minimum global position of its rows.
    """
    full = [F.col(c).asc_nulls_first() for c in group_cols] + list(order)
    ranked = with_global_position(df, full, "__gpos", num_partitions)
    starts = ranked.groupBy(*group_cols).agg(
        F.min("__gpos").alias("__start"), F.count(F.lit(1)).alias(size_col)
    )
    return (
        ranked.join(starts, [ranked[c].eqNullSafe(starts[c]) for c in group_cols])
        .select(ranked["*"], starts["__start"], starts[size_col])
        .withColumn(pos_col, F.col("__gpos") - F.col("__start"))
        .drop("__gpos", "__start")
    )


def ntile_of(pos: Column, n: Column, tiles: int) -> Column:
    """NTILE(tiles) of 0-based position ``pos`` among ``n`` rows.

    The first n mod tiles tiles get one row more than the others.
    """
    q = F.floor(n / tiles)
    r = n - q * tiles
    big = r * (q + 1)
    return F.when(pos < big, F.floor(pos / (q + 1)) + 1).otherwise(
        r + F.floor((pos - big) / q) + 1
    ).cast("int")


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probs: dict[str, float],
    tie_cols: Sequence[str] = (),
    method: str = "linear",
    num_partitions: int | None = None,
) -> DataFrame:
    """Exact quantiles of ``value_col`` per group over its non-NULL values.

    ``probs`` maps an output column name to a probability. ``method`` is
    ``linear`` (interpolate between the values at ranks floor and ceil of
    (k − 1)·p, as ``percentile`` does) or ``upper`` (the value at rank floor(k·p)).
    Returns one row per group having at least one value, with ``n_values``.
    """
    no_groups = not group_cols
    if no_groups:
        df = df.withColumn("__all", F.lit(0))
        group_cols = ["__all"]
    vals = df.select(*group_cols, value_col, *tie_cols).where(F.col(value_col).isNotNull())
    order = [F.col(value_col).asc()] + [F.col(c).asc_nulls_first() for c in tie_cols]
    ranked = with_group_position(vals, group_cols, order, "__p", "n_values", num_partitions)
    wanted = []
    for name, p in probs.items():
        if method == "linear":
            h = (F.col("n_values") - 1) * F.lit(p)
            lo, hi, frac = F.floor(h), F.ceil(h), h - F.floor(h)
        elif method == "upper":
            lo = hi = F.least(F.floor(F.col("n_values") * F.lit(p)), F.col("n_values") - 1)
            frac = F.lit(0.0)
        else:
            raise ValueError(f"unknown quantile method {method!r}")
        wanted.append((name, lo, hi, frac))
    pick = ranked.where(reduce(or_, [(F.col("__p") == at) for _, lo, hi, _ in wanted for at in (lo, hi)]))
    aggs = [F.first("n_values").alias("n_values")]
    for name, lo, hi, frac in wanted:
        v_lo = F.max(F.when(F.col("__p") == lo, F.col(value_col)))
        v_hi = F.max(F.when(F.col("__p") == hi, F.col(value_col)))
        f = F.max(frac)
        aggs.append((v_lo + (v_hi - v_lo) * f).alias(name))
    out = pick.groupBy(*group_cols).agg(*aggs)
    return out.drop("__all") if no_groups else out
