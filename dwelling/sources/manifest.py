"""Crawl manifests: which snapshot files to load and which required dates have none.

A manifest row is ``file_name, size_bytes, fetched_at`` for every file found. A
file name ``city__crawl__YYYYMMDD__tag.csv`` carries the city (text before the
first ``__``) and the snapshot date (first run of 8 digits).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwelling.plans.cleaning import file_city, file_date


def with_name_meta(manifest: DataFrame) -> DataFrame:
    return manifest.withColumn("city", file_city("file_name")).withColumn("snapshot_date", file_date("file_name"))


def qualifying_files(manifest: DataFrame) -> DataFrame:
    """Files named ``*.csv`` whose name holds a date."""
    return with_name_meta(manifest).where(F.col("file_name").endswith(".csv") & F.col("snapshot_date").isNotNull())


def select_snapshot_files(manifest: DataFrame, mode: str = "all", dates: DataFrame | None = None,
                          min_bytes: int = 1_000_000) -> DataFrame:
    """Mode ``dates``: the largest file (ties: smallest name) of each requested (city, date).
    Mode ``all``: every qualifying file larger than ``min_bytes``."""
    files = qualifying_files(manifest)
    if mode == "all":
        return files.where(F.col("size_bytes") > min_bytes).select("city", "snapshot_date", "file_name", "size_bytes")
    if mode != "dates" or dates is None:
        raise ValueError("mode must be 'all', or 'dates' with a table of (city, snapshot_date)")
    wanted = dates.select("city", "snapshot_date").distinct()
    best = files.join(wanted, ["city", "snapshot_date"], "left_semi").groupBy("city", "snapshot_date").agg(
        F.min_by(F.struct("file_name", "size_bytes"),
                 F.struct((-F.col("size_bytes")).alias("a"), F.col("file_name").alias("b"))).alias("f")
    )
    return best.select("city", "snapshot_date", "f.file_name", "f.size_bytes")


def missing_snapshots(plan: DataFrame, manifest: DataFrame) -> DataFrame:
    """Required (city, date) pairs with no non-empty ``.csv`` file; ``n_files_any`` counts all files."""
    named = with_name_meta(manifest).where(F.col("snapshot_date").isNotNull())
    usable = named.where(F.col("file_name").endswith(".csv") & (F.col("size_bytes") > 0)).select(
        "city", "snapshot_date").distinct()
    any_files = named.groupBy("city", "snapshot_date").agg(F.count(F.lit(1)).alias("n_files_any"))
    return (
        plan.select("city", "snapshot_date").distinct()
        .join(usable, ["city", "snapshot_date"], "left_anti")
        .join(any_files, ["city", "snapshot_date"], "left")
        .select("city", "snapshot_date", F.coalesce("n_files_any", F.lit(0)).alias("n_files_any"))
    )


def run_select_snapshot_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both selections, told apart by ``mode``: the file of every required date, and all files that aren't empty."""
    from dwelling.sources.tables import read_table

    files = read_table(spark, tables_dir, "crawl_files")
    by_date = select_snapshot_files(files, "dates", read_table(spark, tables_dir, "snapshot_plan"))
    every = select_snapshot_files(files, "all", min_bytes=0)
    return by_date.select(F.lit("dates").alias("mode"), "*").unionByName(every.select(F.lit("all").alias("mode"), "*"))


def run_missing_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    from dwelling.sources.tables import read_table

    return missing_snapshots(read_table(spark, tables_dir, "snapshot_plan"), read_table(spark, tables_dir, "crawl_files"))
