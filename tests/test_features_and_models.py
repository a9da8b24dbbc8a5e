"""Encodings, vocabularies, request validation and quantile clamps on rows built by the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from dwelling.plans.features import base_features, fit_category_vocab, fit_target_encoding, with_fold_encodings, without_fold
from dwelling.plans.models import clamp_quantiles


def test_target_encoding_example(spark):
    df = spark.createDataFrame([(1, "a", "x", 10.0), (2, "a", "x", 20.0), (3, "b", "x", 60.0)],
                               "hhid long, community string, bizcircle string, unit_price double")
    enc = {(r.column_name, r.value): r.encoding for r in fit_target_encoding(df).collect()}
    assert abs(enc[("community", "a")] - 28.636364) < 1e-6
    assert abs(enc[("community", "b")] - 31.428571) < 1e-6
    assert enc[("community", None)] == 30.0


def test_vocabulary_keeps_frequent_values_in_order(spark):
    seen = {"青云": 4, "松晴": 2, "岫璟": 3, None: 5, "__other__": 1}
    rows = [(value, "b", None) for value, n in seen.items() for _ in range(n)]
    df = spark.createDataFrame(rows, "district string, bizcircle string, renovation string")
    found = fit_category_vocab(df, min_count=3).where("column_name = 'district'").orderBy("position").collect()
    assert [(r.value, r.position, r.n) for r in found] == [("岫璟", 0, 3), ("青云", 1, 4), ("__other__", 2, 8)]
    alone = fit_category_vocab(df, min_count=3).where("column_name = 'renovation'").collect()
    assert [(r.value, r.position, r.n) for r in alone] == [("__other__", 0, 15)]


def test_derived_features(spark):
    df = spark.createDataFrame([(2, 1, 2005)], "rooms int, halls int, build_year int")
    r = base_features(df).first()
    assert (r.halls_per_room, r.age_missing, r.building_age) == (0.5, 0, 19)


def test_cross_fitted_encoding_ignores_own_target(spark):
    rows = [(i, f"e{i % 7}", "b", float(1000 + 37 * i)) for i in range(200)]
    schema = "hhid long, community string, bizcircle string, unit_price double"
    df = spark.createDataFrame(rows, schema)
    changed = spark.createDataFrame([(h, c, b, (y * 10 if h == 5 else y)) for h, c, b, y in rows], schema)
    a, b = (without_fold(with_fold_encodings(x)).where("hhid = 5").first() for x in (df, changed))
    assert a.te_community == b.te_community and a.te_bizcircle == b.te_bizcircle


def test_quantile_clamps_hold_for_any_offsets(spark):
    df = spark.createDataFrame([(40000.0, 50000.0, 60000.0), (55000.0, 50000.0, 45000.0), (-5.0, -1.0, 3.0)],
                               "s10 double, s50 double, s90 double")
    for lo, hi in ((1_000_000.0, 2_000.0), (-3_000.0, -20_000.0), (0.0, 0.0)):
        p10, p50, p90 = clamp_quantiles(F.col("s10"), F.col("s50"), F.col("s90"), lo, hi)
        for r in df.select(p10.alias("a"), p50.alias("b"), p90.alias("c")).collect():
            assert 0 <= r.a <= r.b <= r.c
