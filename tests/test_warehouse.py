"""Cleaning, district repair and price changes on rows built by the tests (made up for the tests)."""

from __future__ import annotations

import datetime as dt

from dwelling.plans.cleaning import clean_snapshots, snapshot_audit
from dwelling.plans.warehouse import latest_listings, price_change, repair_districts

RAW = ("source_file string, line_no bigint, area string, title string, community string, position string, "
       "tax string, total_price string, unit_price string, hhid string, link string, hourseType string, "
       "hourseSize string, direction string, fitment string, level string, buildTime string")


def raw_row(file, line, hhid, unit="60000.0", total="500", size="80", area="泓鸿区", position="B1",
            community="C1"):
    return (file, line, area, "t", community, position, None, total, unit, hhid, "", "2室1厅", size, "南",
            "精装", "中楼层(共6层)", "2005年建")


def test_invalid_duplicates_and_first_line_rule(spark):
    f = "bj__crawl__20240301__r000a000.csv"
    rows = spark.createDataFrame([
        raw_row(f, 1, "1"),
        raw_row(f, 2, "2", total="0"),
        raw_row(f, 3, "2.0", unit="999999"),
        raw_row(f, 4, " 3 ", unit="bad"),
        raw_row(f, 5, "3"),
        raw_row(f, 6, None),
    ], RAW)
    clean = clean_snapshots(rows).collect()
    assert [r.hhid for r in clean] == [1]
    assert clean[0].city == "bj" and clean[0].snapshot_date == dt.date(2024, 3, 1) and clean[0].tax == ""
    audit = snapshot_audit(rows).first()
    assert (audit.rows_raw, audit.n_null_id, audit.n_duplicates, audit.rows_clean) == (6, 1, 2, 1)
    assert audit.dropped_ratio == round(1 - 1 / 3, 4)


def _clean(spark, rows):
    cols = ("city string, source_file string, snapshot_date date, hhid bigint, district string, "
            "bizcircle string, community string")
    df = spark.createDataFrame(rows, cols)
    from pyspark.sql import functions as F

    from dwelling.plans.cleaning import CLEAN_COLUMNS

    extra = {c: F.lit(None) for c in CLEAN_COLUMNS if c not in df.columns}
    return df.withColumns(extra).withColumn("unit_price", F.lit(1.0)).select(*CLEAN_COLUMNS)


def test_repair_by_business_area_estate_tie_and_other(spark):
    d = dt.date(2024, 3, 1)
    f = "bj__x__20240301__a.csv"
    rows = [
        ("bj", f, d, 1, "泓鸿", "B1", "E1"), ("bj", f, d, 2, "泓鸿", "B1", "E1"), ("bj", f, d, 3, "岫璟", "B1", "E2"),
        ("bj", f, d, 4, "B1", "B1", "E9"),            # repaired by business area -> 泓鸿
        ("bj", f, d, 5, "岫璟", "B2", "E3"), ("bj", f, d, 6, "泓珑", "B2", "E4"),
        ("bj", f, d, 7, "bad", "B2", None),           # tie 岫璟/泓珑 -> smaller name
        ("bj", f, d, 8, "bad", "B9", "E1"),           # repaired by estate E1 -> 泓鸿
        ("bj", f, d, 9, "bad", None, None),           # NULL keys -> 其他
        ("sh", "sh__x__20240301__a.csv", d, 10, "bad", "B1", "E1"),  # other city untouched
    ]
    listings_all, counts = repair_districts(_clean(spark, rows))
    got = {r.hhid: r.district for r in listings_all.collect()}
    tie = min("岫璟", "泓珑")
    assert got[4] == "泓鸿" and got[7] == tie and got[8] == "泓鸿" and got[9] == "其他" and got[10] == "bad"
    assert {r.stage: r.n_rows for r in counts.collect()} == {"by_bizcircle": 2, "by_community": 1, "other": 1}


def test_price_change_compares_last_two_dates(spark):
    def hist(hhid, prices):
        out = []
        for i, p in enumerate(prices):
            d = dt.date(2024, 1 + i, 1)
            out.append(("bj", f"bj__x__{d:%Y%m%d}__a.csv", d, hhid, "泓鸿", "B1", "E1", p))
        return out

    from pyspark.sql import functions as F

    rows = hist(1, [100.0, 90.0, 90.0]) + hist(2, [100.0, 100.0, 90.0])
    df = _clean(spark, [r[:7] for r in rows]).drop("unit_price").join(
        spark.createDataFrame([(r[3], r[2], r[7]) for r in rows], "hhid bigint, snapshot_date date, unit_price double"),
        ["hhid", "snapshot_date"])
    out = price_change(df).collect()
    assert [(r.hhid, r.pct_change) for r in out] == [(2, -10.0)]
    latest = {r.hhid: r for r in latest_listings(df.withColumn("link", F.lit(None).cast("string"))).collect()}
    assert latest[1].n_snapshots == 3 and latest[1].first_seen == dt.date(2024, 1, 1)


def test_history_is_read_without_joining_every_row_again(spark):
    rows = [("bj", "bj__1", dt.date(2024, 1, 1), 1, "泓鸿", "B1", "C1"), ("bj", "bj__1", dt.date(2024, 1, 1), 2, "bad", "B1", "C2"),
            (None, "x__1", dt.date(2024, 1, 1), 3, "bad", "B1", None), ("bj", "bj__1", dt.date(2024, 1, 1), 4, None, None, "C2")]
    history, counts = repair_districts(_clean(spark, rows))
    assert {r.hhid: r.district for r in history.collect()} == {1: "泓鸿", 2: "泓鸿", 3: "bad", 4: "泓鸿"}
    assert {r.stage: r.n_rows for r in counts.collect()} == {"by_bizcircle": 1, "by_community": 1, "other": 0}
    plan = history._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Exchange" not in plan
