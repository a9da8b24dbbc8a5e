"""Session settings and shared folders.

Jobs never invent a machine-local folder: checkpoints and written tables go under
the folder the cluster names in ``spark.checkpoint.dir`` (or ``dwelling.work.dir``
when set), which must be visible to every executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "512",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "16m",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime options the jobs rely on (UTC session zone, AQE with skew joins).

    Exchanges start with many partitions, which AQE joins to even sizes. So a large table makes more tasks, not larger ones.
    Files are read in small parts for the same reason: a part that is sorted before an exchange then fits in memory.
    """
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; fail if the cluster names none.

    The context's folder is set only where it has none yet, so repeated calls return
    the same path.
    """
    context = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    if not context.getCheckpointDir():
        context.setCheckpointDir(path)
    return path.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for the tables one run writes.

    The base is ``dwelling.work.dir`` if set, else the shared checkpoint folder.
    """
    base = spark.conf.get("dwelling.work.dir", None) or checkpoint_dir(spark)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df, name: str):
    """Write ``df`` as Parquet to a new folder under the shared work folder and read it back.

    Cuts lineage for plans that read the same intermediate table several times, so it
    is computed once; a lost executor then re-reads files instead of recomputing.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
