"""Daily valuation volume and mean estimate maintained from the valuation log stream.

The day is the first 10 characters of ``ts`` as written; late rows update their
own day. State holds sums and counts per day, so averages are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwelling.functions.numeric import round_half_away
from dwelling.sources.prediction_log import LOG_SCHEMA
from dwelling.sources.versions import BatchOutput
from dwelling.streaming.common import read_folder, run_to_end


def stream_prediction_monitor(spark: SparkSession, landing: str, out_dir: str, checkpoint: str,
                              files_per_batch: int | None = None) -> DataFrame:
    src = read_folder(spark, landing, LOG_SCHEMA, files_per_batch)
    daily = (
        src.withColumn("day", F.substring("ts", 1, 10))
        .where(F.col("day").isNotNull() & (F.col("day") != ""))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("p50").alias("__p50_sum"), F.count("p50").alias("__p50_n"),
            F.sum("interval_width_pct").alias("__w_sum"), F.count("interval_width_pct").alias("__w_n"),
        )
    )

    out = BatchOutput(spark, out_dir)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        out.write(batch.select(
            "day", "n",
            round_half_away(F.try_divide(F.col("__p50_sum"), F.col("__p50_n")), 0).alias("avg_p50"),
            round_half_away(F.try_divide(F.col("__w_sum"), F.col("__w_n")), 1).alias("avg_width"),
        ), batch_id)

    run_to_end(daily, write_batch, checkpoint, output_mode="complete")
    return out.read_latest()
