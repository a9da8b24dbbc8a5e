"""Scraped CSV snapshots with differing headers, read into one table of raw text.

Files may have a byte-order mark, index columns without a name, columns in any order, and
lack some of the optional ones. Fields may hold line breaks, so each file is parsed from
start to end by one task; a folder of many files still spreads over all cores.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwelling.plans.cleaning import RAW_COLUMNS, file_city, file_date
from dwelling.session import materialize

REQUIRED = ("hhid", "unit_price", "total_price", "hourseSize")


def read_csv_files(spark: SparkSession, paths: list[str]) -> tuple[DataFrame, DataFrame]:
    """The data rows of the given files, and the unusable files (source_file, reason), which give no rows.

    Columns are matched by each file's own header. A file is unusable if its name has no date, it is empty, or it lacks one of ``REQUIRED``.
    """
    files = spark.createDataFrame([(unquote(path.rsplit("/", 1)[-1]),) for path in paths], "source_file string")
    separators = F.length("value") - F.length(F.replace("value", F.lit(",")))
    wide = spark.read.text(paths).where(F.col("value").contains(REQUIRED[0])).agg(F.max(separators)).first()[0] or 0
    fields = [f"c{i}" for i in range(wide + 1)]
    parsed = (
        spark.read.schema(", ".join(f"{f} string" for f in fields)).option("multiLine", True).option("escape", '"').csv(paths)
        .select(F.col("_metadata.file_name").alias("source_file"), F.monotonically_increasing_id().alias("place"),
                F.array(*[F.nullif(F.col(f), F.lit("")) for f in fields]).alias("fields"))
    )
    parsed = materialize(parsed, "csv-snapshots")  # numbered once: a file's rows follow each other
    header = parsed.groupBy("source_file").agg(F.min("place").alias("top"), F.min_by("fields", "place").alias("names"))
    header = header.withColumn("names", F.transform("names", lambda name: F.ltrim(name, F.lit("\ufeff"))))
    complete = F.forall(F.array(*map(F.lit, REQUIRED)), lambda name: F.array_contains("names", name))
    reason = (F.when(file_date("source_file").isNull(), "name without a date").when(F.col("names").isNull(), "empty")
              .when(~F.coalesce(complete, F.lit(False)), f"lacks one of {', '.join(REQUIRED)}"))
    judged = files.join(header, "source_file", "left").withColumn("reason", reason)

    at = {c: F.array_position("names", F.lit(c)).cast("int") for c in RAW_COLUMNS}
    columns = [F.when(at[c] > 0, F.get("fields", at[c] - 1)).alias(c) for c in RAW_COLUMNS]
    rows = parsed.join(judged.where("reason is null"), "source_file").where("place > top").select(
        "source_file", (F.col("place") - F.col("top")).alias("line_no"),
        file_city("source_file").alias("city"), file_date("source_file").alias("snapshot_date"), *columns)
    return rows, judged.where("reason is not null").select("source_file", "reason")


def load_csv_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """One row per data row of the folder's ``*.csv`` files, columns matched by header name.

    ``line_no`` counts a file's data rows from 1. Text is unchanged; empty fields and absent columns are NULL,
    columns with other names are left out. Fails if the folder has no CSV file or one of them is unusable.
    """
    paths = spark.read.option("pathGlobFilter", "*.csv").format("binaryFile").load(folder).inputFiles()
    if not paths:
        raise ValueError(f"no CSV file in {folder}")
    rows, unusable = read_csv_files(spark, [unquote(path) for path in paths])
    refused = unusable.orderBy("source_file").limit(5).collect()
    if refused:
        raise ValueError("unusable snapshot files: " + "; ".join(f"{r.source_file}: {r.reason}" for r in refused))
    return rows
