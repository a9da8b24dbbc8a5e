"""A/B statistics, valuation-log statistics, ledger history and gates on literal cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dwelling.functions.stats import md5_is_odd
from dwelling.plans.experiments import ab_srm_check, ab_z_test, chi_square_gof, sample_size_column


def test_assignment_balance(spark):
    df = spark.range(10000).select(F.concat(F.lit("interval-vs-point-v1:visitor-"), F.col("id")).alias("k"))
    assert df.where(md5_is_odd(F.col("k"))).count() == 4986


def test_sample_size(spark):
    r = spark.range(1).select(sample_size_column(F.lit(0.10), 0.02, 0.05, 0.8).alias("n")).first()
    assert r.n == 3841


def _clean_events(spark, arms):
    rows = []
    eid = 0
    for variant, n, conv in arms:
        for i in range(n):
            eid += 1
            rows.append((eid, "exp", f"{variant}-{i}", variant, 1 if i < conv else 0, "valid"))
    return spark.createDataFrame(rows, "event_id long, experiment string, visitor_id string, variant string, "
                                       "converted int, status string")


def test_z_test(spark):
    r = ab_z_test(_clean_events(spark, [("control", 1000, 100), ("treatment", 1000, 130)])).first()
    assert abs(r.z - 2.10) < 0.01 and r.significant


def test_sample_ratio_mismatch(spark):
    def check(nc, nt):
        return ab_srm_check(_clean_events(spark, [("control", nc, 0), ("treatment", nt, 0)])).first()

    r = check(500, 500)
    assert r.chi2 == 0 and abs(r.p_value - 1.0) < 1e-12 and not r.mismatched
    assert check(450, 550).mismatched
    assert not check(5097, 4903).mismatched
    assert check(5100, 4900).mismatched


def test_chi_square_goodness_of_fit(spark):
    obs = spark.createDataFrame([("a", i, float(v), 1.0) for i, v in enumerate([12, 8, 10, 10, 14, 6])],
                                "g string, c int, o double, e double")
    r = chi_square_gof(obs, ["g"], "o", "e").first()
    assert abs(r.chi2 - 4.0) < 1e-9 and r.dof == 5 and 0.5 < r.p_value < 0.6
    obs2 = spark.createDataFrame([("a", 0, 90.0, 1.0), ("a", 1, 10.0, 1.0)], "g string, c int, o double, e double")
    r2 = chi_square_gof(obs2, ["g"], "o", "e").first()
    assert abs(r2.chi2 - 64.0) < 1e-9 and r2.p_value < 1e-10


LOG = "seq long, ts string, district string, p50 double, interval_width_pct double"
