"""The warehouse layers: repaired listing history, latest state and price changes.

* ``listings_all``: clean rows with invalid districts of the modelled city repaired
  by majority votes of business areas, then estates; the rest become 其他.
* ``listings``: one row per listing id, the newest row plus its history span.
* ``price_change``: the latest price of a listing against its previous snapshot date.

Votes are grouped counts with one row per key, joined back to the rows in need of
repair. All other rows stay where they were written, so the hot estate holding a
tenth of them never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dwelling import config
from dwelling.functions.numeric import round_half_away
from dwelling.operators.voting import majority_vote
from dwelling.plans.cleaning import CLEAN_COLUMNS
from dwelling.session import materialize

LISTING_COLUMNS = tuple(c for c in CLEAN_COLUMNS if c not in ("source_file", "snapshot_date", "hhid"))
REPAIR_STAGES = ("by_bizcircle", "by_community", "other")


def repaired_by_bizcircle(clean: DataFrame, winners: DataFrame, city: str = config.MODEL_CITY,
                          whitelist: tuple[str, ...] = config.DISTRICT_WHITELIST) -> DataFrame:
    """Add ``__first``, the district after the first repair: invalid ones take that of their business area (bizcircle, winner)."""
    invalid = (F.col("city") == F.lit(city)) & ~F.coalesce(F.col("district").isin(list(whitelist)), F.lit(False))
    return clean.join(winners.withColumnRenamed("winner", "__won"), "bizcircle", "left").withColumn(
        "__first", F.when(invalid & F.col("__won").isNotNull(), F.col("__won")).otherwise(F.col("district"))).drop("__won")


def repaired_by_community(rows: DataFrame, winners: DataFrame, city: str = config.MODEL_CITY,
                          whitelist: tuple[str, ...] = config.DISTRICT_WHITELIST) -> DataFrame:
    """The second repair, by estate (community, winner): clean rows with their final district and ``repair_stage``."""
    in_city = F.col("city") == F.lit(city)
    invalid = in_city & ~F.coalesce(F.col("__first").isin(list(whitelist)), F.lit(False))
    joined = rows.join(winners.withColumnRenamed("winner", "__won"), "community", "left")
    district = F.when(invalid, F.coalesce("__won", F.lit(config.OTHER))).otherwise(F.col("__first"))
    stage = (F.when(invalid & F.col("__won").isNotNull(), "by_community").when(invalid, "other")
             .when(in_city & ~F.col("__first").eqNullSafe(F.col("district")), "by_bizcircle"))
    cols = [district.alias("district") if c == "district" else F.col(c) for c in rows.columns if c != "__first"]
    return joined.select(*cols, stage.alias("repair_stage"))


def valid_in(city: str, whitelist: tuple[str, ...], column: str = "district"):
    return (F.col("city") == F.lit(city)) & F.col(column).isin(list(whitelist))


def repair_districts_tagged(
    clean: DataFrame,
    city: str = config.MODEL_CITY,
    whitelist: tuple[str, ...] = config.DISTRICT_WHITELIST,
) -> DataFrame:
    """Clean rows with the repaired district and a ``repair_stage`` tag (NULL if untouched).

    Clean rows are written once. Only those with an invalid district are joined with the votes; the others are read as they are.
    """
    clean = materialize(clean.select(*CLEAN_COLUMNS), "clean")
    invalid = F.coalesce((F.col("city") == F.lit(city)) & ~F.coalesce(F.col("district").isin(list(whitelist)), F.lit(False)), F.lit(False))
    kept, open_rows = clean.where(~invalid), clean.where(invalid)
    valid = kept.where(valid_in(city, whitelist))
    first = repaired_by_bizcircle(open_rows, majority_vote(valid, "bizcircle", "district"), city, whitelist)
    voters = valid.select("community", F.col("district").alias("__first")).unionByName(
        first.where(valid_in(city, whitelist, "__first")).select("community", "__first"))
    repaired = materialize(repaired_by_community(first, majority_vote(voters, "community", "__first"), city, whitelist), "repaired")
    return kept.withColumn("repair_stage", F.lit(None).cast("string")).unionByName(repaired)


def repair_counts(tagged: DataFrame) -> DataFrame:
    """Rows repaired by business area, by estate and set to 其他: one row per stage."""
    counts = tagged.agg(*[F.count_if(F.col("repair_stage") == s).alias(s) for s in REPAIR_STAGES])
    pairs = ", ".join(f"'{s}', `{s}`" for s in REPAIR_STAGES)
    return counts.selectExpr(f"stack({len(REPAIR_STAGES)}, {pairs}) as (stage, n_rows)").select(
        "stage", F.col("n_rows").cast("bigint")
    )


def repair_districts(
    clean: DataFrame,
    city: str = config.MODEL_CITY,
    whitelist: tuple[str, ...] = config.DISTRICT_WHITELIST,
) -> tuple[DataFrame, DataFrame]:
    """(listings_all, stage counts) after repairing the modelled city's districts."""
    tagged = repair_districts_tagged(clean, city, whitelist)
    return tagged.drop("repair_stage"), repair_counts(tagged)


def latest_listings(listings_all: DataFrame) -> DataFrame:
    """One row per id: the newest row (greater file name on a shared date) plus history.

    One grouped aggregation: ``max_by`` picks the newest row, and the history span
    and count are computed over every row of the id in the same pass.
    """
    payload = F.struct(*LISTING_COLUMNS)
    newest = F.max_by(payload, F.struct("snapshot_date", "source_file"))
    return listings_all.groupBy("hhid").agg(
        newest.alias("r"),
        F.min("snapshot_date").alias("first_seen"),
        F.max("snapshot_date").alias("last_seen"),
        F.count(F.lit(1)).alias("n_snapshots"),
    ).select("hhid", "r.*", "first_seen", "last_seen", "n_snapshots")


def price_change(listings_all: DataFrame) -> DataFrame:
    """Listings whose latest snapshot price differs from the previous snapshot date's.

    Both windows partition by the id, so the rows are shuffled once; the top-two
    date filter is planned as a per-partition group limit.
    """
    by_date = Window.partitionBy("hhid").orderBy(F.desc("snapshot_date"))
    by_file = Window.partitionBy("hhid", "snapshot_date").orderBy(F.desc("source_file"))
    last_two = (
        listings_all.select("hhid", "snapshot_date", "source_file", "unit_price", "city",
                            "district", "bizcircle", "community")
        .withColumn("__dr", F.dense_rank().over(by_date))
        .where(F.col("__dr") <= 2)
        .withColumn("__rn", F.row_number().over(by_file))
        .where(F.col("__rn") == 1)
    )
    row = F.struct("snapshot_date", "unit_price", "city", "district", "bizcircle", "community")
    pair = last_two.groupBy("hhid").agg(
        F.max(F.when(F.col("__dr") == 1, row)).alias("last"),
        F.max(F.when(F.col("__dr") == 2, row)).alias("prev"),
    )
    changed = pair.where(F.col("prev").isNotNull() & (F.col("last.unit_price") != F.col("prev.unit_price")))
    return changed.select(
        "hhid",
        F.col("last.city").alias("city"),
        F.col("last.district").alias("district"),
        F.col("last.bizcircle").alias("bizcircle"),
        F.col("last.community").alias("community"),
        F.col("prev.snapshot_date").alias("prev_date"),
        F.col("prev.unit_price").alias("prev_price"),
        F.col("last.snapshot_date").alias("last_date"),
        F.col("last.unit_price").alias("last_price"),
        round_half_away(
            (F.col("last.unit_price") - F.col("prev.unit_price")) * 100.0 / F.col("prev.unit_price"), 2
        ).alias("pct_change"),
    )


def _tables(spark: SparkSession, tables_dir: str):
    from dwelling.sources.tables import TableSet

    return TableSet(spark, tables_dir)


def run_repair_districts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the repaired history and return the repair counts, read from what was written."""
    return repair_counts(materialize(repair_districts_tagged(_tables(spark, tables_dir).clean), "listings-all"))


def run_latest_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _tables(spark, tables_dir).listings


def run_price_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _tables(spark, tables_dir).price_changes


WAREHOUSE_TABLES = ("listings_raw", "listings_all", "snapshots_meta", "listings")


def warehouse_path(spark: SparkSession, out_dir: str, table: str) -> str:
    """Folder of ``table`` in the current version of a warehouse written by ``build_warehouse``."""
    from dwelling.sources.versions import version_path

    return version_path(spark, out_dir, table)


def read_warehouse(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(warehouse_path(spark, out_dir, table))


def build_warehouse(spark: SparkSession, rows: DataFrame, out_dir: str,
                    city: str = config.MODEL_CITY,
                    whitelist: tuple[str, ...] = config.DISTRICT_WHITELIST) -> DataFrame:
    """Full refresh of the four warehouse tables; returns one row per table with its row count.

    File names are checked before anything is written. Tables go to a new version
    folder, which is published only after all four are written, so readers see
    either the old or the new warehouse, never a mix; nothing earlier is deleted.
    The repaired history is written once and read back for the latest state.
    """
    from dwelling.plans.cleaning import clean_snapshots, file_date, snapshot_audit, with_file_meta
    from dwelling.sources.versions import new_version_id, publish

    files = rows.select("source_file").distinct()
    bad = files.where(file_date("source_file").isNull()).limit(5).collect()
    if bad:
        raise ValueError(f"snapshot file names without a date: {[r[0] for r in bad]}")
    if rows.limit(1).count() == 0:
        raise ValueError("no snapshot rows to load")
    version = new_version_id()
    base = f"{out_dir}/versions/{version}"
    with_file_meta(rows).write.partitionBy("city", "snapshot_date").parquet(f"{base}/listings_raw")
    listings_all, _ = repair_districts(clean_snapshots(rows), city, whitelist)
    listings_all.write.partitionBy("city", "snapshot_date").parquet(f"{base}/listings_all")
    history = spark.read.parquet(f"{base}/listings_all")
    snapshot_audit(rows).write.parquet(f"{base}/snapshots_meta")
    latest_listings(history).write.partitionBy("city").parquet(f"{base}/listings")
    publish(spark, out_dir, version)
    counts = [(t, spark.read.parquet(f"{base}/{t}").count()) for t in WAREHOUSE_TABLES]
    return spark.createDataFrame(counts, "table_name string, n_rows bigint")


def run_build_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    from dwelling.session import work_dir
    from dwelling.sources.tables import read_table

    return build_warehouse(spark, read_table(spark, tables_dir, "snapshot_rows"), work_dir(spark, "warehouse"))
