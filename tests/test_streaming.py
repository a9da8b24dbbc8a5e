"""Streaming jobs over a landing folder built by the test: equal to the batch jobs, and restart-safe."""

from __future__ import annotations

import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from dwelling.plans.cleaning import clean_snapshots
from dwelling.plans.experiments import ab_clean_events
from dwelling.plans.warehouse import latest_listings, repair_districts
from dwelling.streaming.ab_monitor import stream_ab_monitor
from dwelling.streaming.snapshots import stream_clean_snapshots
from dwelling.streaming.warehouse_refresh import IncrementalWarehouse
from tests.test_warehouse import RAW, raw_row


def test_snapshot_stream_matches_batch_and_survives_restart(spark, sf_tiny):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = spark.read.parquet(os.path.join(sf_tiny, "snapshot_rows.parquet"))
    files = sorted(r[0] for r in rows.select("source_file").distinct().collect())
    for i in range(0, len(files), 10):
        rows.where(F.col("source_file").isin(files[i:i + 10])).coalesce(1).write.parquet(f"{base}/landing/part={i}")
    args = (spark, f"{base}/landing/*", f"{base}/out", f"{base}/ck")
    first = stream_clean_snapshots(*args, files_per_batch=2)
    again = stream_clean_snapshots(*args, files_per_batch=2)
    expected = clean_snapshots(rows)
    assert first.count() == again.count() == expected.count()
    assert again.exceptAll(expected).count() == 0 and expected.exceptAll(again).count() == 0


def test_ab_monitor_counts_replays_once(spark, sf_tiny):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    events = spark.read.parquet(os.path.join(sf_tiny, "ab_exposures.parquet"))
    events.write.parquet(f"{base}/landing/a")
    events.limit(50).write.parquet(f"{base}/landing/b")   # replayed events arriving in a later file
    got = stream_ab_monitor(spark, f"{base}/landing/*", f"{base}/out", f"{base}/ck", files_per_batch=1)
    valid = ab_clean_events(events).where(F.col("status") == "valid")
    expected = valid.groupBy("experiment", "variant").agg(
        F.count(F.lit(1)).alias("n_events"), F.sum("converted").cast("bigint").alias("conversions"))
    cols = ["experiment", "variant", "n_events", "conversions"]
    assert sorted(tuple(r) for r in got.select(cols).collect()) == sorted(
        tuple(r) for r in expected.select(cols).collect())


def _land(rows, names, folder):
    rows.where(F.col("source_file").isin(names)).coalesce(1).write.parquet(folder)


def _same(a, b):
    columns = sorted(a.columns)
    assert sorted(b.columns) == columns
    a, b = a.select(columns), b.select(columns)
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.mark.parametrize("seed", [1])
def test_merged_warehouse_equals_a_rebuild_for_any_order_of_files(spark, sf_tiny, seed):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = spark.read.parquet(os.path.join(sf_tiny, "snapshot_rows.parquet"))
    files = sorted(r[0] for r in rows.select("source_file").distinct().collect())
    random.Random(seed).shuffle(files)
    warehouse = IncrementalWarehouse(spark, f"{base}/warehouse")
    cuts = [0, len(files) // 3, len(files) - 2, len(files)]
    for k, (low, high) in enumerate(zip(cuts, cuts[1:])):
        _land(rows, files[low:high], f"{base}/landing/part={k}")
        warehouse.ingest(f"{base}/landing/*")
        found = warehouse.publish()
        history, _ = repair_districts(clean_snapshots(rows.where(F.col("source_file").isin(files[:high]))))
        assert _same(warehouse.listings_all(), history) and _same(found, latest_listings(history))
    layers = warehouse._layers()
    written = spark.read.parquet(f"{base}/warehouse/layers/{layers[-1]}/listings").count()
    assert len(layers) == 3 and 0 < written < found.count()
    warehouse.ingest(f"{base}/landing/*")
    warehouse.publish()
    assert warehouse._layers() == layers  # nothing new, nothing written
    assert _same(warehouse.compact(), latest_listings(history)) and len(warehouse._layers()) == 1


def test_a_changed_vote_moves_older_listings(spark):
    """A later file turns the majority of a business area, made up for the test."""
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first, second = "bj__crawl__20240301__a.csv", "bj__crawl__20240201__b.csv"
    early = [raw_row(first, 1, "1", area="泓鸿", community="E1"), raw_row(first, 2, "2", area="unknown", community="E2"),
             raw_row(first, 3, "3", area="青云", position="B2", community="E3"), raw_row(first, 4, "4", area="unknown", position="B9", community="E2")]
    late = [raw_row(second, k, str(10 + k), area="岫璟", community="E4") for k in range(3)]
    warehouse = IncrementalWarehouse(spark, f"{base}/warehouse")
    districts = []
    for k, part in enumerate((early, late)):
        spark.createDataFrame(part, RAW).coalesce(1).write.parquet(f"{base}/landing/part={k}")
        warehouse.ingest(f"{base}/landing/*")
        districts.append({r.hhid: r.district for r in warehouse.publish().collect()})
    assert districts[0] == {1: "泓鸿", 2: "泓鸿", 3: "青云", 4: "泓鸿"}
    assert {k: districts[1][k] for k in (1, 2, 3, 4)} == {1: "泓鸿", 2: "岫璟", 3: "青云", 4: "岫璟"}
    layer = spark.read.parquet(f"{base}/warehouse/layers/{warehouse._layers()[-1]}/listings")
    assert {r.hhid for r in layer.collect()} == {2, 4, 10, 11, 12}
