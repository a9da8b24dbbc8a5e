"""Append-only publishing of table versions and of micro-batch outputs.

Writers never delete or overwrite earlier output. A published set of tables lives
in ``<root>/versions/<id>/<table>``; publishing appends a marker file under
``<root>/_published`` after every table is written, and readers take the newest
marker, so they see the old version or the new one, never a mix. Streaming
micro-batches are written to ``<root>/batch=<id>/attempt=<uuid>`` with a commit
marker; a replayed batch writes a new attempt, and readers take one committed
attempt per batch.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def new_version_id() -> str:
    return f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:12]}"


def publish(spark: SparkSession, root: str, version: str) -> None:
    """Make ``version`` the current one (appends a marker; nothing is removed)."""
    spark.createDataFrame([(version,)], "value string").coalesce(1).write.mode("append").text(
        f"{root.rstrip('/')}/_published")


def published_versions(spark: SparkSession, root: str) -> list[str]:
    """All published versions, oldest first; none before the first publish."""
    try:
        return sorted(row.value.strip() for row in spark.read.text(f"{root.rstrip('/')}/_published").collect())
    except AnalysisException:
        return []


def current_version(spark: SparkSession, root: str) -> str:
    marks = spark.read.text(f"{root.rstrip('/')}/_published")
    latest = marks.agg(F.max("value")).first()[0]
    if latest is None:
        raise FileNotFoundError(f"nothing published under {root}")
    return latest.strip()


def version_path(spark: SparkSession, root: str, table: str) -> str:
    return f"{root.rstrip('/')}/versions/{current_version(spark, root)}/{table}"


class BatchOutput:
    """Micro-batch results under ``root``: each replay writes a new attempt; reads take one per batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def write(self, df: DataFrame, batch_id: int) -> None:
        attempt = uuid.uuid4().hex
        df.write.parquet(f"{self.root}/batch={batch_id}/attempt={attempt}")
        self.spark.createDataFrame([(int(batch_id), attempt, int(time.time() * 1000))],
                                   "batch_id bigint, attempt string, at bigint").coalesce(1).write.mode(
            "append").parquet(f"{self.root}/_commits")

    def read_new(self, done: DataFrame | None) -> tuple[DataFrame, DataFrame] | None:
        """The rows and ids (batch_id) of committed batches that ``done`` (batch_id) doesn't list; None if there are none."""
        try:
            commits = self.spark.read.parquet(f"{self.root}/_commits")
        except AnalysisException:  # nothing arrived yet
            return None
        if done is not None:
            commits = commits.join(done, "batch_id", "left_anti")
        ids = commits.select("batch_id").distinct()
        paths = self._chosen(latest_only=False, commits=commits)
        return (self.spark.read.option("basePath", self.root).parquet(*paths).drop("batch", "attempt"), ids) if paths else None

    def _chosen(self, latest_only: bool, commits: DataFrame | None = None) -> list[str]:
        commits = self.spark.read.parquet(f"{self.root}/_commits") if commits is None else commits
        firsts = commits.groupBy("batch_id").agg(F.min_by("attempt", F.struct("at", "attempt")).alias("attempt"))
        if latest_only:
            firsts = firsts.orderBy(F.desc("batch_id")).limit(1)
        return [f"{self.root}/batch={r.batch_id}/attempt={r.attempt}" for r in firsts.collect()]

    def read_all(self, schema=None) -> DataFrame:
        """Union of one committed attempt per batch (append-mode outputs)."""
        paths = self._chosen(latest_only=False)
        reader = self.spark.read.option("basePath", self.root)
        return (reader.schema(schema) if schema else reader).parquet(*paths).drop("batch", "attempt")

    def read_latest(self) -> DataFrame:
        """The newest committed batch (complete-mode outputs hold the full result in every batch)."""
        paths = self._chosen(latest_only=True)
        return self.spark.read.option("basePath", self.root).parquet(*paths).drop("batch", "attempt")
