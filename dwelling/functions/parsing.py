"""Parsers of the scraped listing fields.

``with_parsed_fields`` adds every parsed column to a frame of raw rows in several
projections, so that each uses the results of the one before. Whatever is needed
twice is a column of its own: a repeated expression would be copied into the generated
code, and Java runs methods that are too long many times slower. The same transform
serves batch and streaming frames.

Full-width digits count as digits except in the building year, which accepts
ASCII years only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwelling import config
from dwelling.functions.text import ascii_digits, col_of, finite_or_null, number_or_null, utrim

# The storeys that end a floor text, as in 低楼层(共6层).
STOREYS = r"[0-9]+层[)）]?$"
# A year from 1800 to 2029, the first found.
YEAR_PATTERN = r"(1[89][0-9]{2}|20[0-2][0-9])"

PARSED_COLUMNS = (
    "rooms", "halls", "floor_pos", "total_floors", "floor_ordinal", "dir_main", "dir_south",
    "dir_north", "dir_east", "dir_west", "dir_count", "build_year", "district", "renovation",
)


def floor_ordinal(pos: Column | str) -> Column:
    """Position of a floor band in the floor order divided by 5; unknown bands are 0.5."""
    pairs = []
    for i, name in enumerate(config.FLOOR_ORDER):
        pairs += [F.lit(name), F.lit(i / (len(config.FLOOR_ORDER) - 1))]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), col_of(pos)), F.lit(0.5))


def district_of(trimmed: Column | str) -> Column:
    """Remove the first of 新区, 区, 县, 市 that ends a trimmed name and leaves text; empty is NULL."""
    t = col_of(trimmed)
    out = F.when(t == "", F.lit(None).cast("string"))
    for suffix in config.DISTRICT_SUFFIXES:
        out = out.when(t.endswith(suffix) & (F.length(t) > len(suffix)), F.substring(t, F.lit(1), F.length(t) - len(suffix)))
    return out.otherwise(t)


def without_end(text: Column, *endings: str) -> Column:
    """``text`` without the one of ``endings`` (single characters) that it ends with, if any."""
    ends = text.endswith(endings[0])
    for other in endings[1:]:
        ends = ends | text.endswith(other)
    return F.when(ends, F.substring(text, F.lit(1), F.length(text) - 1)).otherwise(text)


def renovation_of(trimmed: Column | str) -> Column:
    """精装, 简装 or 毛坯; anything else, NULL included, is 其他."""
    t = col_of(trimmed)
    return F.when(t.isin(list(config.RENOVATIONS)), t).otherwise(F.lit(config.OTHER))


def derived_fields() -> dict[str, Column]:
    """Columns that follow from other parsed ones."""
    return {"dir_count": F.col("dir_south") + F.col("dir_north") + F.col("dir_east") + F.col("dir_west"),
            "floor_ordinal": floor_ordinal("floor_pos")}


def with_parsed_fields(df: DataFrame, prefix: str = "__") -> DataFrame:
    """Add rooms, halls, floor, aspects, year, district and renovation parsed from raw text.

    Reads ``hourseType``, ``level``, ``direction``, ``buildTime``, ``area`` and
    ``fitment``; adds the columns of ``PARSED_COLUMNS`` and keeps all others.
    """
    p = prefix
    known = list(config.FLOOR_ORDER)
    norm = df.select(
        "*",
        ascii_digits("hourseType").alias(f"{p}ht"),
        utrim(ascii_digits("level")).alias(f"{p}lv"),
        F.coalesce(F.col("direction"), F.lit("")).alias(f"{p}dr"),
        utrim("area").alias(f"{p}ar"),
        utrim("fitment").alias(f"{p}fit"),
    )
    lv = F.col(f"{p}lv")
    pieces = norm.select(
        "*",
        F.regexp_extract(f"{p}ht", r"([0-9]+)室", 1).try_cast("int").alias(f"{p}rooms"),
        F.regexp_extract(f"{p}ht", r"([0-9]+)厅", 1).try_cast("int").alias(f"{p}halls"),
        F.regexp_extract(lv, STOREYS, 0).alias(f"{p}lv_storeys"),
        F.regexp_extract(lv, r"([0-9]+)", 1).try_cast("int").alias(f"{p}lv_digits"),
        F.regexp_replace(f"{p}dr", "[^东南西北]", "").alias(f"{p}dr_kept"),
    )
    rooms = F.col(f"{p}rooms")
    storeys = F.col(f"{p}lv_storeys")
    before = F.col(f"{p}lv_before")
    pieces = pieces.withColumn(f"{p}lv_start", F.substring(lv, F.lit(1), F.length(lv) - F.length(storeys)))
    pieces = pieces.withColumn(f"{p}lv_band", without_end(F.col(f"{p}lv_start"), "共"))
    pieces = pieces.withColumn(f"{p}lv_before", without_end(F.col(f"{p}lv_band"), "(", "（"))
    with_storeys = (storeys != "") & ~before.contains("(") & ~before.contains("（")
    pieces = pieces.withColumn(f"{p}lv_label", F.when(with_storeys, utrim(before)))
    label = F.col(f"{p}lv_label")
    pieces = pieces.withColumn(f"{p}lv_pos", F.coalesce(label, lv))
    floor_pos = F.when(F.col(f"{p}lv_pos").isin(known), F.col(f"{p}lv_pos")).otherwise(F.lit(config.UNKNOWN))
    total_floors = F.when(label.isNotNull(), F.regexp_extract(storeys, "[0-9]+", 0).try_cast("int")).otherwise(F.col(f"{p}lv_digits"))
    dr = F.col(f"{p}dr")
    kept = F.col(f"{p}dr_kept")
    flags = {
        "dir_south": dr.contains("南").cast("int"),
        "dir_north": dr.contains("北").cast("int"),
        "dir_east": dr.contains("东").cast("int"),
        "dir_west": dr.contains("西").cast("int"),
    }
    parsed = pieces.select(
        "*",
        rooms.alias("rooms"),
        F.when(rooms.isNotNull(), F.coalesce(F.col(f"{p}halls"), F.lit(0))).alias("halls"),
        floor_pos.alias("floor_pos"),
        total_floors.alias("total_floors"),
        F.when(kept != "", F.substring(kept, 1, 1)).otherwise(F.lit(config.UNKNOWN)).alias("dir_main"),
        *[v.alias(k) for k, v in flags.items()],
        F.regexp_extract("buildTime", YEAR_PATTERN, 1).try_cast("int").alias("build_year"),
        district_of(f"{p}ar").alias("district"),
        renovation_of(f"{p}fit").alias("renovation"),
    )
    helpers = [c for c in parsed.columns if c not in df.columns and c not in PARSED_COLUMNS]
    return parsed.drop(*helpers).withColumns(derived_fields())


def with_numbers(df: DataFrame, columns: dict[str, str], prefix: str = "__") -> DataFrame:
    """Add finite doubles parsed from text columns (``{new_name: text_column}``)."""
    trimmed = df.select("*", *[utrim(src).alias(f"{prefix}t_{dst}") for dst, src in columns.items()])
    parsed = trimmed.select(
        "*", *[number_or_null(f"{prefix}t_{dst}").alias(f"{prefix}n_{dst}") for dst in columns]
    )
    out = parsed.select("*", *[finite_or_null(f"{prefix}n_{dst}").alias(dst) for dst in columns])
    return out.drop(*[f"{prefix}{k}_{dst}" for dst in columns for k in ("t", "n")])
