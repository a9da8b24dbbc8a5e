"""Reading CSV snapshots with odd headers (files made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest

from dwelling.plans.cleaning import clean_snapshots
from dwelling.sources.csv_snapshots import load_csv_snapshots
from dwelling.streaming.snapshots import stream_csv_snapshots


def test_columns_are_matched_by_name_and_text_is_unchanged(spark, tmp_path):
    (tmp_path / "bj__crawl__20240301__a.csv").write_text(
        '\ufeffhhid,unit_price,total_price,hourseSize,title\n'
        '1, 60000.0 ,500,80,"two ""big""\nrooms, NaN"\n'
        ',,,,\n'
        '2,NaN,"",70,NULL\n', encoding="utf-8")
    (tmp_path / "sh__crawl__20240401__a.csv").write_text(
        ",hourseSize,total_price,other,unit_price,hhid\n0,90,300,x,50000,3\n", encoding="utf-8")
    (tmp_path / "notes.txt").write_text("not a snapshot")
    rows = {(r.source_file[:2], r.line_no): r for r in load_csv_snapshots(spark, str(tmp_path)).collect()}
    assert sorted(rows) == [("bj", 1), ("bj", 2), ("bj", 3), ("sh", 1)]
    first, empty, third, other = (rows[k] for k in sorted(rows))
    assert (first.hhid, first.unit_price, first.title) == ("1", " 60000.0 ", 'two "big"\nrooms, NaN')
    assert first.city == "bj" and first.snapshot_date == dt.date(2024, 3, 1) and first.link is None
    assert empty.hhid is None and empty.title is None
    assert (third.unit_price, third.total_price, third.title) == ("NaN", None, "NULL")
    assert (other.hhid, other.hourseSize, other.unit_price, other.title) == ("3", "90", "50000", None)


def test_unusable_folders_are_refused(spark, tmp_path):
    for name, text, why in (("empty", None, "no CSV file"), ("bj__crawl.csv", "hhid\n", "without a date"),
                            ("bj__20240301.csv", "hhid,unit_price,total_price\n1,2,3\n", "hourseSize"),
                            ("sh__20240301.csv", "", "empty")):
        folder = tmp_path / f"for-{name}"
        folder.mkdir()
        if text is not None:
            (folder / name).write_text(text)
        with pytest.raises(ValueError, match=why):
            load_csv_snapshots(spark, str(folder))


def test_csv_and_table_input_give_the_same_listings(spark, tmp_path, sf_tiny):
    rows = spark.read.parquet(f"{sf_tiny}/snapshot_rows.parquet")
    table = rows.toPandas().sort_values(["source_file", "line_no"])
    for name, part in table.groupby("source_file"):
        part.drop(columns=["source_file", "line_no"]).to_csv(tmp_path / name, index=True, encoding="utf-8-sig")
    wanted = clean_snapshots(rows).drop("tax", "link")
    found = clean_snapshots(load_csv_snapshots(spark, str(tmp_path)).drop("city", "snapshot_date")).drop("tax", "link")
    assert wanted.count() == found.count() > 0
    assert wanted.exceptAll(found).isEmpty()


def test_arriving_csv_files_are_cleaned_once_and_unusable_ones_set_aside(spark, tmp_path, sf_tiny):
    rows = spark.read.parquet(f"{sf_tiny}/snapshot_rows.parquet")
    landing, whole = tmp_path / "landing", tmp_path / "whole"
    landing.mkdir()
    whole.mkdir()
    table = rows.toPandas().sort_values(["source_file", "line_no"])
    parts = [(name, part.drop(columns=["source_file", "line_no"])) for name, part in table.groupby("source_file")]
    for k, (name, part) in enumerate(parts):
        part = part[part.columns[::-1]] if k % 2 else part.assign(**{f"more{n}": "x" for n in range(70)})
        part.to_csv(whole / name, index=False)
    (landing / "sh__crawl__20240101__empty.csv").write_text("")
    (landing / "undated.csv").write_text("hhid,unit_price,total_price,hourseSize\n1,2,3,4\n")
    (landing / "bj__crawl__20240101__c.csv.tmp").write_text("not yet complete")
    for half in (parts[1::2], parts[::2]):
        for name, _ in half:
            (landing / name).write_bytes((whole / name).read_bytes())
        found, unusable = stream_csv_snapshots(spark, str(landing), str(tmp_path / "out"), str(tmp_path / "progress"), files_per_batch=40)
    wanted = clean_snapshots(load_csv_snapshots(spark, str(whole)))
    assert found.count() == wanted.count() > 0 and wanted.exceptAll(found).isEmpty()
    assert {r.source_file: r.reason for r in unusable.collect()} == {
        "sh__crawl__20240101__empty.csv": "empty", "undated.csv": "name without a date"}
