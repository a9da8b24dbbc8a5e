"""Per-experiment conversion counts maintained from the exposure stream.

Replayed events are dropped by a streaming deduplication on ``event_id`` whose
state holds every id seen (no watermark, so late events still count; on a cluster
use the RocksDB state store provider to keep that state on disk). Counts are a
stateful aggregation in complete mode; each micro-batch writes the full result as a new attempt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwelling.plans.experiments import classify_events
from dwelling.sources.versions import BatchOutput
from dwelling.streaming.common import AB_EVENT_SCHEMA, read_folder, run_to_end


def stream_ab_monitor(spark: SparkSession, landing: str, out_dir: str, checkpoint: str,
                      files_per_batch: int | None = None) -> DataFrame:
    src = read_folder(spark, landing, AB_EVENT_SCHEMA, files_per_batch)
    valid = classify_events(src.dropDuplicates(["event_id"])).where(F.col("status") == "valid")
    counts = valid.groupBy("experiment", "variant").agg(
        F.count(F.lit(1)).alias("n_events"), F.sum("converted").cast("bigint").alias("conversions")
    )

    out = BatchOutput(spark, out_dir)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        out.write(batch.withColumn("rate", F.col("conversions") / F.col("n_events")), batch_id)

    run_to_end(counts, write_batch, checkpoint, output_mode="complete")
    return out.read_latest()
