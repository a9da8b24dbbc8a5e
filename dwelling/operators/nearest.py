"""Exact k nearest neighbours on one numeric key within an equi-join group.

A plain join on the group key pairs every query with every point of its group,
which explodes when one group (a hot district) holds a large share of the points.
Instead, for ``k`` neighbours ranked by (|distance|, point id):

1. keep at most ``k`` points per (group, value), the smallest ids: larger ids at an
   equal value can never be among the ``k`` nearest;
2. number the kept points within their group by (value, id) with the distributed
   ranking operator;
3. find each query's insertion point: the number of kept points with value ≤ the
   query's value, from the position of the query in the union of points and
   queries minus the number of queries before it;
4. explode each query into the ``2k`` positions on each side of its insertion point
   (enough to hold every tie group that can reach the top ``k``) and equi-join on
   (group, position);
5. rank the at most ``4k`` candidates per query and keep ``k``.

Every join is an equi-join with a bounded fan-out per query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dwelling.operators.ranking import with_group_position


def nearest_by_value(
    queries: DataFrame,
    points: DataFrame,
    group_col: str,
    value_col: str,
    query_id: str,
    point_id: str,
    k: int = 5,
    query_value_col: str | None = None,
) -> DataFrame:
    """For each query, the ``k`` points of its group nearest in ``value_col`` (ties by point id).

    Returns the query id, ``rk`` (1..k) and all point columns.
    """
    qv = query_value_col or value_col
    w_dup = Window.partitionBy(group_col, value_col).orderBy(point_id)
    kept = points.where(F.col(group_col).isNotNull() & F.col(value_col).isNotNull()).withColumn(
        "__r", F.row_number().over(w_dup)
    ).where(F.col("__r") <= k).drop("__r")
    numbered = with_group_position(kept, [group_col], [F.col(value_col).asc(), F.col(point_id).asc()],
                                   "__idx", "__n_pts")

    q = queries.where(F.col(group_col).isNotNull() & F.col(qv).isNotNull()).select(
        F.col(query_id).alias("__qid"), F.col(group_col).alias("__g"), F.col(qv).alias("__a")
    )
    union = kept.select(
        F.col(group_col).alias("__g"), F.col(value_col).alias("__a"), F.lit(0).alias("__type"),
        F.col(point_id).cast("long").alias("__tie"), F.lit(None).cast(q.schema["__qid"].dataType).alias("__qid"),
    ).unionByName(q.select("__g", "__a", F.lit(1).alias("__type"), F.col("__qid").cast("long").alias("__tie"), "__qid"))
    in_union = with_group_position(
        union, ["__g"], [F.col("__a").asc(), F.col("__type").asc(), F.col("__tie").asc()], "__pu", "__nu"
    ).where(F.col("__type") == 1)
    in_queries = with_group_position(
        q.withColumn("__tie", F.col("__qid").cast("long")), ["__g"],
        [F.col("__a").asc(), F.col("__tie").asc()], "__pq", "__nq",
    ).select("__qid", "__pq")
    ins = in_union.join(in_queries, "__qid").select("__qid", "__g", "__a", (F.col("__pu") - F.col("__pq")).alias("__ins"))

    offsets = F.sequence(F.lit(-2 * k), F.lit(2 * k - 1))
    cand = ins.select("__qid", "__g", "__a", "__ins", F.explode(offsets).alias("__off")).withColumn(
        "__idx", F.col("__ins") + F.col("__off")
    ).where(F.col("__idx") >= 0)
    numbered = numbered.withColumnRenamed("__idx", "__pidx")
    joined = cand.join(numbered, (cand["__g"] == numbered[group_col]) & (cand["__idx"] == numbered["__pidx"]))
    w = Window.partitionBy("__qid").orderBy(F.abs(F.col(value_col) - F.col("__a")), F.col(point_id))
    ranked = joined.withColumn("rk", F.row_number().over(w).cast("int")).where(F.col("rk") <= k)
    point_cols = [c for c in points.columns]
    return ranked.select(F.col("__qid").alias(query_id), "rk", *[numbered[c] for c in point_cols])
