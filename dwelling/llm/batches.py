"""Rows and texts as Arrow tasks read them."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of a string column as UTF-8 bytes; a null is an empty text."""
    return [b"" if x is None else x for x in column.cast(pa.binary()).to_pylist()]


def extended(schema: StructType, columns: str) -> StructType:
    """``schema`` with more columns, written as "name type, name type"."""
    return StructType([*schema.fields, *StructType.fromDDL(columns).fields])


def together(rows: DataFrame, key: str, *order: str) -> DataFrame:
    """All rows of a ``key`` in one partition, one after another, sorted by ``order``.

    They are dealt by the key's hash and not by the key. Where ``rows`` is already dealt by the key, as after a union of grouped tables,
    Spark would leave out the exchange, and adaptive execution may then split a key between partitions.
    """
    return rows.repartition(F.hash(key)).sortWithinPartitions(key, *order)


def slices(batches: Iterator[pa.RecordBatch], max_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches into slices of about ``max_bytes``, at least one row each.

    Keeps a task's memory level when texts are long; a single longer text stays whole.
    """
    for batch in batches:
        rows = max(1, int(batch.num_rows * max_bytes / max(max_bytes, batch.nbytes)))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
