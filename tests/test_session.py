"""Recommended session settings."""

from __future__ import annotations

from pyspark.sql import functions as F


def test_more_rows_make_more_tasks_than_the_usual_number(spark):
    prefix = "spark.sql.adaptive"
    small = {f"{prefix}.advisoryPartitionSizeInBytes": "4k", f"{prefix}.coalescePartitions.minPartitionSize": "1"}
    before = {name: spark.conf.get(name) for name in small}
    for name, value in small.items():
        spark.conf.set(name, value)
    try:
        tasks = spark.range(40_000).groupBy(F.hash("id").alias("key")).count().select(F.spark_partition_id().alias("task")).distinct().count()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert tasks > int(spark.conf.get("spark.sql.shuffle.partitions"))
