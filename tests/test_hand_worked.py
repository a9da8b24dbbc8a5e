"""Error reports, valuation totals, time split and price history on rows worked out by hand (made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest

from dwelling.plans import experiments, features, history


def test_time_split_leaves_out_the_gap_and_excluded_dates(spark):
    seen = spark.createDataFrame([(i, dt.date(2024, 1, i)) for i in range(1, 7)], "hhid bigint, last_seen date")
    split = features.time_split(seen, "2024-01-02", "2024-01-04", ("2024-01-05",), 2)
    assert {r.hhid: r.side for r in split.collect()} == {1: "train", 2: "train", 4: "test", 6: "test"}
    with pytest.raises(ValueError):
        features.time_split(seen, "2024-01-02", "2024-01-04", ("2024-01-05",), 3)


@pytest.fixture(scope="module")
def listings_all(spark):
    prices = {1: [100.0, 100.0, 90.0, 100.0], 2: [200.0, None, 200.0, 100.0], 3: [None, 50.0, None, None]}
    rows = [("bj", f"bj__x__2024010{i}__a.csv", dt.date(2024, 1, i), hhid, price)
            for hhid, series in prices.items() for i, price in enumerate(series, 1) if price]
    rows.append(("bj", "bj__x__20240103__b.csv", dt.date(2024, 1, 3), 1, 80.0))  # a second crawl of that date wins
    return spark.createDataFrame(rows, "city string, source_file string, snapshot_date date, hhid bigint, unit_price double")


def test_price_periods(listings_all):
    found = [(r.hhid, r.period_no, r.from_date.day, r.to_date.day, r.n_dates, r.unit_price, r.change_pct)
             for r in history.listing_price_history(listings_all).orderBy("hhid", "period_no").collect()]
    assert found == [(1, 1, 1, 2, 2, 100.0, None), (1, 2, 3, 3, 1, 80.0, -20.0), (1, 3, 4, 4, 1, 100.0, 25.0),
                     (2, 1, 1, 3, 2, 200.0, None), (2, 2, 4, 4, 1, 100.0, -50.0), (3, 1, 2, 2, 1, 50.0, None)]


def test_index_ignores_homes_seen_on_one_of_two_dates(listings_all):
    found = history.constant_quality_index(listings_all).orderBy("snapshot_date").collect()
    assert [r.n_matched for r in found] == [0, 1, 1, 2]
    assert found[0].change_pct is None
    last = 80 * (1.25 * 0.5) ** 0.5
    assert [r.price_index for r in found] == pytest.approx([100.0, 100.0, 80.0, last])


def test_engagement_counts_visitors_who_return_within_a_day(spark):
    start = dt.datetime(2024, 1, 1)
    events = []
    for visitor in range(40):
        gap = dt.timedelta(hours=24, seconds=visitor % 2)  # even visitors return just in time
        events += [(2 * visitor, "x", f"v{visitor}", start, "control", 0), (2 * visitor + 1, "x", f"v{visitor}", start + gap, "control", 0)]
    events.append(events[1])  # delivered twice
    frame = spark.createDataFrame(events, "event_id bigint, experiment string, visitor_id string, ts timestamp, variant string, converted int")
    row = experiments.ab_engagement_decision(frame).first()
    assert row.n_control + row.n_treatment == 40 and row.engaged_control + row.engaged_treatment == 20
    assert row.decision == "wait"
    assert row.ci_low < row.abs_lift < row.ci_high
