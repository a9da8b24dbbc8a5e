"""How asking prices moved: repricing periods of each listing and an index of unchanged homes.

Both reports read the repaired history. A listing's price on a date is that of the
greatest file name, picked in a grouped aggregation; windows then run per listing or over
one row per city and date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dwelling.functions.numeric import pct_change, round_half_away


def daily_prices(listings_all: DataFrame, *keys: str) -> DataFrame:
    """One price per listing (``keys``) and snapshot date."""
    return listings_all.groupBy(*keys, "snapshot_date").agg(F.max_by("unit_price", "source_file").alias("unit_price"))


def listing_price_history(listings_all: DataFrame) -> DataFrame:
    """Every period in which a listing kept one price, with the change from the period before.

    Dates on which a listing is absent don't end a period; a price that returns starts a new one.
    """
    by_date = Window.partitionBy("hhid").orderBy("snapshot_date")
    changed = ~F.col("unit_price").eqNullSafe(F.lag("unit_price").over(by_date))
    first = F.row_number().over(by_date) == 1
    periods = (
        daily_prices(listings_all, "hhid")
        .withColumn("starts", (first | changed).cast("int"))
        .withColumn("period_no", F.sum("starts").over(by_date).cast("int"))
        .groupBy("hhid", "period_no").agg(
            F.min("snapshot_date").alias("from_date"), F.max("snapshot_date").alias("to_date"),
            F.count(F.lit(1)).alias("n_dates"), F.min("unit_price").alias("unit_price"))
    )
    before = F.lag("unit_price").over(Window.partitionBy("hhid").orderBy("period_no"))
    return periods.withColumn("change_pct", round_half_away(pct_change(F.col("unit_price"), before), 2))


def constant_quality_index(listings_all: DataFrame) -> DataFrame:
    """Price index per city from listings present on both of two neighbouring snapshot dates.

    The change is the geometric mean of their price ratios, so homes that come or go don't move it.
    """
    dates = listings_all.select("city", "snapshot_date").distinct().withColumn(
        "city_before", F.lag("snapshot_date").over(Window.partitionBy("city").orderBy("snapshot_date")))
    own = Window.partitionBy("city", "hhid").orderBy("snapshot_date")
    prices = daily_prices(listings_all, "city", "hhid").select(
        "city", "snapshot_date", F.lag("snapshot_date").over(own).alias("own_before"),
        F.log(F.col("unit_price") / F.lag("unit_price").over(own)).alias("log_ratio"))
    matched = F.col("own_before") == F.col("city_before")
    steps = prices.join(dates, ["city", "snapshot_date"]).groupBy("city", "snapshot_date").agg(
        F.count_if(matched).alias("n_matched"), F.avg(F.when(matched, F.col("log_ratio"))).alias("step"))
    upto = F.sum(F.coalesce("step", F.lit(0.0))).over(Window.partitionBy("city").orderBy("snapshot_date"))
    return steps.select("city", "snapshot_date", "n_matched", (F.expm1("step") * 100.0).alias("change_pct"),
                        (F.exp(upto) * 100.0).alias("price_index"))


def time_on_market(listings: DataFrame, listings_all: DataFrame) -> DataFrame:
    """How long homes stay listed in each city and district, by the Kaplan-Meier estimate.

    A listing has left once its city has a snapshot date without it after its last one. Homes still listed count for as long as they have
    been seen. Homes on their city's first date are left out, as nobody knows since when they were listed. Rows are first counted per
    number of days, so the windows run over at most one row per district and day.
    """
    by_date = Window.partitionBy("city").orderBy("snapshot_date")
    dates = listings_all.select("city", "snapshot_date").distinct().select(
        "city", F.col("snapshot_date").alias("last_seen"), F.lead("snapshot_date").over(by_date).alias("gone"),
        F.min("snapshot_date").over(Window.partitionBy("city")).alias("city_first"))
    known = F.col("first_seen") > F.col("city_first")
    days = F.when(known, F.date_diff(F.coalesce("gone", "last_seen"), F.col("first_seen")))
    counts = listings.join(F.broadcast(dates), ["city", "last_seen"]).groupBy("city", "district", days.alias("days")).agg(
        F.count("*").alias("n"), F.count("gone").alias("left"))
    longer = Window.partitionBy("city", "district").orderBy(F.desc("days"))
    upto = Window.partitionBy("city", "district").orderBy("days")
    staying = 1 - F.col("left") / F.sum("n").over(longer)
    curve = counts.where("days is not null").withColumn("log", F.when(staying > 0, F.log(staying)).otherwise(-1e9))  # all of them left
    curve = curve.withColumn("listed", F.exp(F.sum("log").over(upto))).select("city", "district", "days", "listed")
    table = counts.join(curve, (counts["city"].eqNullSafe(curve["city"])) & counts["district"].eqNullSafe(curve["district"])
                        & (counts["days"] == curve["days"]), "left").select(counts["*"], "listed")
    n_known = F.coalesce(F.sum(F.when(F.col("days").isNotNull(), F.col("n"))), F.lit(0))

    def listed_after(limit: int):
        return F.when(n_known > 0, F.coalesce(F.min(F.when(F.col("days") <= limit, F.col("listed"))), F.lit(1.0))).alias(f"listed_{limit}")

    return table.groupBy("city", "district").agg(
        F.sum("n").alias("n_listings"), n_known.alias("n_known"),
        F.coalesce(F.sum(F.when(F.col("days").isNotNull(), F.col("left"))), F.lit(0)).alias("n_left"),
        F.min(F.when(F.col("listed") <= 0.5 + 1e-9, F.col("days"))).alias("median_days"), listed_after(90), listed_after(180))


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    from dwelling.sources.tables import TableSet

    return TableSet(spark, tables_dir).listings_all


def run_listing_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listing_price_history(_history(spark, tables_dir))


def run_constant_quality_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return constant_quality_index(_history(spark, tables_dir))


def run_time_on_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    from dwelling.sources.tables import TableSet

    tables = TableSet(spark, tables_dir)
    return time_on_market(tables.listings, tables.listings_all)
