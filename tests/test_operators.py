"""Distributed ranking and nearest-neighbour operators against brute force on built rows."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from dwelling.operators.nearest import nearest_by_value
from dwelling.operators.ranking import exact_quantiles, ntile_of, with_global_position


def _rows(seed=3, n=997):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        g = "hot" if rnd.random() < 0.34 else f"g{rnd.randint(0, 6)}"
        out.append((i, g, float(rnd.choice([10, 20, 20, 30, rnd.randint(0, 100)]))))
    return out


def test_global_position_and_ntile(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "id long, g string, v double")
    ranked = with_global_position(df, [F.col("v").asc(), F.col("id").asc()], num_partitions=5)
    got = {r.id: r.pos for r in ranked.collect()}
    expected = {r[0]: i for i, r in enumerate(sorted(rows, key=lambda r: (r[2], r[0])))}
    assert got == expected
    n = len(rows)
    tiles = ranked.select(ntile_of(F.col("pos"), F.lit(n), 10).alias("t")).groupBy("t").count().orderBy("t").collect()
    sizes = [r["count"] for r in tiles]
    assert sizes == [100] * 7 + [99] * 3


def test_exact_quantiles_match_numpy(spark):
    rows = _rows(seed=11)
    df = spark.createDataFrame(rows, "id long, g string, v double")
    got = {r.g: (r.med, r.p95, r.n_values) for r in
           exact_quantiles(df, ["g"], "v", {"med": 0.5, "p95": 0.95}, tie_cols=["id"], num_partitions=4).collect()}
    for g in {r[1] for r in rows}:
        vals = np.array([r[2] for r in rows if r[1] == g])
        assert abs(got[g][0] - np.quantile(vals, 0.5)) < 1e-9
        assert abs(got[g][1] - np.quantile(vals, 0.95)) < 1e-9
        assert got[g][2] == len(vals)
    upper = exact_quantiles(spark.createDataFrame([(1, 10.0), (2, 20.0)], "id long, v double"), [], "v",
                            {"m": 0.5}, method="upper").first()
    assert upper.m == 20.0


def test_nearest_by_value_matches_brute_force(spark):
    rnd = random.Random(5)
    pts = [(i, rnd.choice(["hot", "hot", "a", "b"]), float(rnd.choice([50, 60, 60, 70, rnd.randint(30, 150)])))
           for i in range(400)]
    qs = [(1000 + j, rnd.choice(["hot", "a", "b", "zz"]), float(rnd.randint(25, 160))) for j in range(60)]
    p = spark.createDataFrame(pts, "hhid long, district string, area_sqm double")
    q = spark.createDataFrame(qs, "request_id long, district string, req_area double")
    got = nearest_by_value(q, p, "district", "area_sqm", "request_id", "hhid", 5, query_value_col="req_area")
    w = Window.partitionBy("request_id").orderBy(F.abs(F.col("area_sqm") - F.col("req_area")), "hhid")
    brute = q.join(p, "district").withColumn("rk", F.row_number().over(w)).where("rk <= 5")
    a = got.select("request_id", "rk", "hhid")
    b = brute.select("request_id", F.col("rk").cast("int"), "hhid")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_checkpoint_folder_stays_the_same(spark):
    from dwelling.session import checkpoint_dir

    assert len({checkpoint_dir(spark) for _ in range(5)}) == 1
    assert spark.sparkContext.getCheckpointDir() is not None
