"""Parse and validate scraped rows as snapshot files arrive.

Deduplication keeps the first line of a listing within a file; since the file
source never splits a file across micro-batches, cleaning each batch on its own
gives exactly the rows of the batch job.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwelling.plans.cleaning import clean_snapshots
from dwelling.sources.csv_snapshots import read_csv_files
from dwelling.sources.versions import BatchOutput
from dwelling.streaming.common import RAW_SNAPSHOT_SCHEMA, read_folder, run_to_end


def stream_clean_snapshots(spark: SparkSession, landing: str, out_dir: str, checkpoint: str,
                           files_per_batch: int | None = None) -> DataFrame:
    """Clean every snapshot file in ``landing`` once; returns all clean rows written so far."""
    src = read_folder(spark, landing, RAW_SNAPSHOT_SCHEMA, files_per_batch)

    out = BatchOutput(spark, out_dir)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        out.write(clean_snapshots(batch), batch_id)

    run_to_end(src, write_batch, checkpoint)
    return out.read_all()


def _empty_files(spark: SparkSession, folder: str) -> DataFrame:
    """Names (source_file) of the folder's CSV files without a byte, which Spark's readers pass over."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/*.csv")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return spark.createDataFrame([(f.getPath().getName(),) for f in found or [] if f.getLen() == 0], "source_file string")


def stream_csv_snapshots(spark: SparkSession, landing: str, out_dir: str, checkpoint: str,
                         files_per_batch: int = 500) -> tuple[DataFrame, DataFrame]:
    """Clean every CSV file in ``landing`` once; returns all clean rows and all unusable files (source_file, reason) so far.

    The stream carries only the paths of new files. Each micro-batch reads its files by their own headers, so files that arrive together
    may differ. Unusable ones are set aside and stop nothing. Names that don't end in .csv are ignored.
    """
    src = (spark.readStream.format("binaryFile").schema("path string, modificationTime timestamp, length long, content binary")
           .option("pathGlobFilter", "*.csv").option("maxFilesPerTrigger", files_per_batch).load(landing).select("path"))
    clean, unusable = BatchOutput(spark, f"{out_dir}/clean"), BatchOutput(spark, f"{out_dir}/unusable")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        paths = [row.path for row in batch.collect()]  # at most files_per_batch
        if paths:
            rows, refused = read_csv_files(spark, paths)
            clean.write(clean_snapshots(rows.drop("city", "snapshot_date")), batch_id)
            unusable.write(refused, batch_id)

    run_to_end(src, write_batch, checkpoint)
    kind = "source_file string, reason string"
    empty = _empty_files(spark, landing)
    try:
        empty = empty.join(spark.read.schema(kind).parquet(f"{out_dir}/empty"), "source_file", "left_anti")
    except AnalysisException:  # none recorded yet
        pass
    empty.withColumn("reason", F.lit("empty")).write.mode("append").parquet(f"{out_dir}/empty")
    return clean.read_all(), unusable.read_all(kind).unionByName(spark.read.schema(kind).parquet(f"{out_dir}/empty"))
