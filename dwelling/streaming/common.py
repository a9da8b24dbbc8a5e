"""Helpers shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

RAW_SNAPSHOT_SCHEMA = (
    "source_file string, line_no bigint, area string, title string, community string, position string, "
    "tax string, total_price string, unit_price string, hhid string, link string, hourseType string, "
    "hourseSize string, direction string, fitment string, level string, buildTime string"
)
AB_EVENT_SCHEMA = (
    "event_id bigint, experiment string, visitor_id string, ts timestamp, variant string, converted int, "
    "district string"
)


def read_folder(spark: SparkSession, landing: str, schema: str, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def run_to_end(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
               output_mode: str = "append") -> None:
    """Process every file available now through ``handler`` and stop."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
