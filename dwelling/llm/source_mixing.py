"""Mixing document sources to target weights by Poisson replication.

Each source has a mean repetition rate: the characters it should have over those it has.
A document is repeated as often as a Poisson variable with that mean says, which is found
by inverting its distribution at a number between 0 and 1 hashed from the document's id.
The copies are then shuffled over all partitions. The draws need no coordination, and a
rerun with the same seed gives the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dwelling.session import materialize

_UNIT = float(1 << 53)


def _uniform(*parts: Column | str) -> Column:
    """A number in [0, 1) from a hash."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(_UNIT)


def repetition_rates(docs: DataFrame, weights: DataFrame | None = None, temperature: float = 0.7, epochs: float = 1.0,
                     source_col: str = "source", text_col: str = "text") -> DataFrame:
    """(source, rate): how often on average a source's documents should stand in the mix.

    ``weights`` (source, weight) gives the shares; a source it doesn't list gets none. Without it a source's
    share is its size to the power ``temperature``, which lifts small sources. The mix has ``epochs`` times the
    corpus' characters. A null source is a source of its own; one without characters gets rate ``epochs``.
    """
    sizes = docs.groupBy(docs[f"`{source_col}`"].alias("source")).agg(
        F.sum(F.coalesce(F.length(docs[f"`{text_col}`"]), F.lit(0))).cast("double").alias("size"))
    sizes = materialize(sizes, "source-sizes")
    if weights is None:
        shares = sizes.withColumn("weight", F.pow("size", F.lit(temperature)))
    else:
        given = weights.select(F.col("source").alias("name"), F.col("weight").cast("double"))
        shares = sizes.join(given, sizes["source"].eqNullSafe(given["name"]), "left").drop("name").fillna(0.0, ["weight"])
    totals = shares.agg(F.sum("weight").alias("weights"), F.sum("size").alias("sizes"))
    rate = F.when(F.col("size") > 0, F.lit(epochs) * F.col("sizes") * F.col("weight") / F.col("weights") / F.col("size"))
    return shares.crossJoin(F.broadcast(totals)).select("source", F.coalesce(rate, F.lit(epochs)).alias("rate"))


def _distributions(rates: DataFrame) -> DataFrame:
    """For each source, P(X <= k) of its Poisson variable for k = ``low``, ``low`` + 1, ... as the array ``upto``.

    The array covers all but some 1e-30 of the distribution, so it grows with the root of the rate only.
    """
    rate = F.greatest(F.coalesce(F.col("rate").cast("double"), F.lit(0.0)), F.lit(0.0))
    spread = F.when(rate > 0, 12 * F.sqrt(rate) + 24).otherwise(0)
    low = F.greatest(F.floor(rate - spread), F.lit(0))
    counts = rates.select("source", rate.alias("rate"), low.alias("low"), F.explode(F.sequence(low, F.ceil(rate + spread))).alias("k"))
    whole = Window.partitionBy("source", "rate")
    upto = whole.orderBy("k")
    counts = counts.withColumn("log", F.sum(F.when(F.col("k") > F.col("low"), F.log(F.col("rate") / F.col("k"))).otherwise(0.0)).over(upto))
    counts = counts.withColumn("part", F.exp(F.col("log") - F.max("log").over(whole)))
    counts = counts.withColumn("upto", F.sum("part").over(upto) / F.sum("part").over(whole))
    return counts.groupBy(F.col("source").alias("of"), "rate").agg(
        F.min("low").alias("low"), F.array_sort(F.collect_list("upto")).alias("upto")).drop("rate")


def mix_sources(docs: DataFrame, rates: DataFrame, seed: int = 0, id_col: str = "doc_id", source_col: str = "source",
                copy_col: str = "copy") -> DataFrame:
    """Repeat each document by its draw and shuffle the result.

    All columns stay and ``copy_col`` (int, from 1) numbers the copies of a row, replacing a column of that name.
    Documents whose draw is 0 are left out, as the rates ask. Rows with the same id get the same draw; those without an
    id are drawn by their content. Null and empty texts are documents like any other. ``rates`` (source, rate) has one row
    for each source; others are left out. With no documents the mix is empty.
    """
    row = F.struct(*[docs[f"`{c}`"] for c in docs.columns if c != copy_col])
    by_id = docs[f"`{id_col}`"].cast("string")
    key = F.when(by_id.isNotNull(), F.xxhash64(by_id)).otherwise(F.xxhash64(F.to_json(row)))
    table = materialize(_distributions(rates), "repetitions")
    drawn = docs.select(row.alias("row"), docs[f"`{source_col}`"].alias("source"), key.alias("key")).withColumn("draw", _uniform(F.lit(seed), "key"))
    times = F.col("low").cast("int") + F.size(F.filter("upto", lambda upto: upto <= F.col("draw")))
    copies = (drawn.join(table, drawn["source"].eqNullSafe(table["of"])).withColumn("times", times).where("times > 0")
              .select("row", "key", F.explode(F.sequence(F.lit(1), F.col("times"))).alias("copy")))
    placed = copies.withColumn("place", F.xxhash64(F.lit(seed + 1), "key", "copy"))
    return placed.repartition("place").sortWithinPartitions("place").select("row.*", F.col("copy").alias(copy_col))
