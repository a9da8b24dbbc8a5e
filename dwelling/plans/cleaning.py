"""From scraped snapshot rows to typed, deduplicated, validated listing rows.

Raw rows hold the 15 scraped columns as text plus ``source_file`` and ``line_no``.
City and snapshot date exist only in the file name
(``city__crawl__YYYYMMDD__tag.csv``).

Deduplication keeps the first line of each listing in a file **before** validation,
so an invalid first line removes the listing from that file even when a later copy
is valid. It is a grouped ``min_by`` on (file, id), which Spark pre-aggregates on
each partition, so repeated lines are collapsed before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwelling import config
from dwelling.functions.numeric import round_half_away
from dwelling.functions.parsing import derived_fields, with_numbers, with_parsed_fields
from dwelling.functions.text import utrim

RAW_COLUMNS = (
    "area", "title", "community", "position", "tax", "total_price", "unit_price", "hhid",
    "link", "hourseType", "hourseSize", "direction", "fitment", "level", "buildTime",
)

CLEAN_COLUMNS = (
    "source_file", "city", "snapshot_date", "hhid", "district", "bizcircle", "community",
    "title", "total_price_wan", "unit_price", "rooms", "halls", "area_sqm", "floor_pos",
    "floor_ordinal", "total_floors", "dir_main", "dir_south", "dir_north", "dir_east",
    "dir_west", "dir_count", "renovation", "build_year", "tax", "link",
)

# Columns that are made after deduplication, from the file name and from other columns.
LATE_COLUMNS = ("city", "snapshot_date", "dir_count", "floor_ordinal")

VALIDATED_COLUMNS = ("unit_price", "area_sqm", "rooms", "district", "total_price_wan")

DATE_RUN = r"([0-9]{8})"


def file_city(name: Column | str) -> Column:
    """City of a snapshot file: the text before the first ``__``."""
    c = F.col(name) if isinstance(name, str) else name
    return F.substring_index(c, "__", 1)


def file_date(name: Column | str) -> Column:
    """Snapshot date of a file: its first run of 8 digits read as yyyyMMdd (NULL if none)."""
    c = F.col(name) if isinstance(name, str) else name
    return F.try_to_date(F.regexp_extract(c, DATE_RUN, 1), "yyyyMMdd")


def with_file_meta(df: DataFrame, name_col: str = "source_file") -> DataFrame:
    return df.withColumn("city", file_city(name_col)).withColumn("snapshot_date", file_date(name_col))


def typed_lines(rows: DataFrame) -> DataFrame:
    """Every raw line with its parsed id and typed listing columns, names and other free text untrimmed (before deduplication)."""
    nums = with_numbers(rows, {"__id": "hhid", "__up": "unit_price", "__tp": "total_price", "__hs": "hourseSize"})
    parsed = with_parsed_fields(nums)
    return parsed.select(
        "source_file",
        "line_no",
        F.col("__id").try_cast("bigint").alias("hhid"),
        "district",
        F.col("position").alias("bizcircle"),
        "community",
        "title",
        F.col("__tp").alias("total_price_wan"),
        F.col("__up").alias("unit_price"),
        "rooms", "halls",
        F.col("__hs").alias("area_sqm"),
        "floor_pos", "total_floors", "dir_main", "dir_south", "dir_north",
        "dir_east", "dir_west", "renovation", "build_year", "tax", "link",
    )


def parse_listing_fields(rows: DataFrame) -> DataFrame:
    """One row per raw row: layout, floor, aspects, year, district and renovation."""
    order = ["rooms", "halls", "floor_pos", "total_floors", "floor_ordinal", "dir_main",
             "dir_south", "dir_north", "dir_east", "dir_west", "dir_count", "build_year",
             "district", "renovation"]
    return with_parsed_fields(rows).select("source_file", "line_no", *order)


def valid_listing() -> Column:
    """The validity rule of a clean row: ranges inclusive, rooms and district known, price > 0."""
    return (
        F.col("unit_price").between(config.UNIT_PRICE_MIN, config.UNIT_PRICE_MAX)
        & F.col("area_sqm").between(config.AREA_MIN, config.AREA_MAX)
        & F.col("rooms").isNotNull()
        & (F.col("rooms") <= config.ROOMS_MAX)
        & F.col("district").isNotNull()
        & (F.col("total_price_wan") > 0)
    )


def line_groups(rows: DataFrame, columns: tuple[str, ...] = CLEAN_COLUMNS) -> DataFrame:
    """One row per (file, parsed id): its first line's ``columns`` as in ``typed_lines`` and its number of lines.

    ``columns`` include those of ``VALIDATED_COLUMNS``; fewer columns make a smaller shuffle.
    Lines whose id does not parse form one group per file with a NULL ``hhid``.
    The grouped ``min_by`` combines repeated lines on each partition before the shuffle.
    What can be made from fewer or shorter columns (``LATE_COLUMNS``) is left for after it.
    """
    payload = [c for c in columns if c not in ("source_file", "hhid", *LATE_COLUMNS)]
    return (
        typed_lines(rows)
        .groupBy("source_file", "hhid")
        .agg(F.min_by(F.struct(*payload), F.col("line_no")).alias("r"), F.count(F.lit(1)).alias("n_lines"))
        .select("source_file", "hhid", "n_lines", "r.*")
        .withColumn("is_valid", F.coalesce(valid_listing(), F.lit(False)))
    )


def clean_snapshots(rows: DataFrame) -> DataFrame:
    """Typed, deduplicated, validated listing rows: one per (source_file, hhid)."""
    found = line_groups(rows).where(F.col("hhid").isNotNull() & F.col("is_valid"))
    trimmed = {c: utrim(c) for c in ("bizcircle", "community", "title", "link")}
    finished = found.withColumns(trimmed | derived_fields() | {"tax": F.coalesce(utrim("tax"), F.lit(""))})
    return with_file_meta(finished).select(*CLEAN_COLUMNS)


def snapshot_audit(rows: DataFrame) -> DataFrame:
    """Per file: raw rows, NULL ids, duplicates, clean rows and the share dropped by validation.

    One aggregation over (file, id) yields every count, so the rows are read once. It carries only what validation reads.
    """
    groups = line_groups(rows, VALIDATED_COLUMNS)
    per_file = groups.groupBy("source_file").agg(
        F.sum("n_lines").alias("rows_raw"),
        F.coalesce(F.sum(F.when(F.col("hhid").isNull(), F.col("n_lines"))), F.lit(0)).alias("n_null_id"),
        F.sum(F.when(F.col("hhid").isNotNull(), F.col("n_lines") - 1)).alias("n_dup"),
        F.count_if(F.col("hhid").isNotNull() & F.col("is_valid")).alias("rows_clean"),
    )
    out = per_file.select(
        "source_file",
        file_city("source_file").alias("city"),
        file_date("source_file").alias("snapshot_date"),
        F.col("rows_raw").cast("bigint").alias("rows_raw"),
        F.col("n_null_id").cast("bigint").alias("n_null_id"),
        F.coalesce("n_dup", F.lit(0)).cast("bigint").alias("n_duplicates"),
        F.coalesce("rows_clean", F.lit(0)).cast("bigint").alias("rows_clean"),
    )
    denom = F.greatest(F.col("rows_raw") - F.col("n_null_id") - F.col("n_duplicates"), F.lit(1))
    return out.withColumn("dropped_ratio", round_half_away(F.lit(1.0) - F.col("rows_clean") / denom, 4))


def run_parse_listing_fields(spark, tables_dir: str) -> DataFrame:
    from dwelling.sources.tables import TableSet

    return parse_listing_fields(TableSet(spark, tables_dir).snapshot_rows)


def run_clean_snapshots(spark, tables_dir: str) -> DataFrame:
    from dwelling.sources.tables import TableSet

    return TableSet(spark, tables_dir).clean


def run_snapshot_audit(spark, tables_dir: str) -> DataFrame:
    from dwelling.sources.tables import TableSet

    return snapshot_audit(TableSet(spark, tables_dir).snapshot_rows)
