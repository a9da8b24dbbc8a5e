"""Holdout prediction tables: written once per training run, read back with fixed types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

HOLDOUT_SCHEMA = "hhid bigint, y_true double, y_pred double, p10 double, p90 double"


def write_holdout(pred: DataFrame, path: str) -> None:
    """Write ``hhid, y_true, y_pred, p10, p90`` as Parquet to a new folder ``path``."""
    cols = [F.col(c.split()[0]).cast(c.split()[1]) for c in HOLDOUT_SCHEMA.split(", ")]
    pred.select(*cols).write.parquet(path)


def read_holdout(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(HOLDOUT_SCHEMA).parquet(path)
