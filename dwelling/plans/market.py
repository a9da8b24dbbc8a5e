"""Market reports over the warehouse.

Reports aggregate first and rank after, so windows run over one row per district,
city or date, never over listing rows. Reports that need the position of a listing
in a global order (deciles, the dearest fifth) or an exact median of a group use
``dwelling.operators.ranking``, which keeps the work spread over all partitions.

Averages of prices are rounded to whole yuan and areas and ages to one decimal,
half away from zero; ranks computed on rounded values say so.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dwelling import config
from dwelling.functions.numeric import round_half_away
from dwelling.operators.ranking import exact_quantiles, ntile_of, with_global_position


def _avg_price(col: str = "unit_price") -> Column:
    return round_half_away(F.avg(col), 0)


def _mom(order_cols: list[str], partition: list[str] | None = None) -> Column:
    w = (Window.partitionBy(*partition) if partition else Window).orderBy(*order_cols)
    prev = F.lag("avg_unit_price").over(w)
    return round_half_away(F.try_divide((F.col("avg_unit_price") - prev) * 100.0, prev), 2)


def districts_rank(listings: DataFrame, city: str = config.MODEL_CITY,
                   reference_year: int = config.REFERENCE_YEAR) -> DataFrame:
    """Districts of ``city`` ranked by mean unit price of current listings (rank of the rounded mean)."""
    agg = listings.where(F.col("city") == city).groupBy("district").agg(
        F.count(F.lit(1)).alias("n_listings"),
        _avg_price().alias("avg_unit_price"),
        round_half_away(F.avg("area_sqm"), 1).alias("avg_area"),
        round_half_away(F.avg(F.lit(reference_year) - F.col("build_year")), 1).alias("avg_age"),
    )
    return agg.withColumn(
        "price_rank", F.rank().over(Window.orderBy(F.desc("avg_unit_price"))).cast("int")
    )


def city_price_trend(listings_all: DataFrame, city: str = config.MODEL_CITY) -> DataFrame:
    """Mean unit price of ``city`` per snapshot date with the change since the previous date."""
    agg = listings_all.where(F.col("city") == city).groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("n_listings"), _avg_price().alias("avg_unit_price")
    )
    return agg.withColumn("mom_pct", _mom(["snapshot_date"]))


def city_price_trend_all(listings_all: DataFrame) -> DataFrame:
    """Mean unit price per city and snapshot date with the change since that city's previous date."""
    agg = listings_all.groupBy("city", "snapshot_date").agg(
        F.count(F.lit(1)).alias("n_listings"), _avg_price().alias("avg_unit_price")
    )
    return agg.withColumn("mom_pct", _mom(["snapshot_date"], ["city"]))


def district_price_trend(listings_all: DataFrame, city: str = config.MODEL_CITY) -> DataFrame:
    """Mean unit price of each district of ``city`` (其他 excluded) per snapshot date."""
    return (
        listings_all.where((F.col("city") == city) & (F.col("district") != config.OTHER))
        .groupBy("district", "snapshot_date")
        .agg(F.count(F.lit(1)).alias("n_listings"), _avg_price().alias("avg_unit_price"))
    )


def top_bizcircle_per_district(listings: DataFrame, city: str = config.MODEL_CITY,
                               min_rows: int = config.MIN_GROUP_ROWS, k: int = 3) -> DataFrame:
    """The ``k`` dearest business areas of each district among areas with at least ``min_rows`` listings."""
    agg = (
        listings.where(F.col("city") == city)
        .groupBy("district", "bizcircle")
        .agg(F.count(F.lit(1)).alias("n_listings"), _avg_price().alias("avg_unit_price"))
        .where(F.col("n_listings") >= min_rows)
    )
    w = Window.partitionBy("district").orderBy(F.desc("avg_unit_price"), F.asc_nulls_last("bizcircle"))
    return agg.withColumn("rk", F.row_number().over(w).cast("int")).where(F.col("rk") <= k)


def price_deciles(listings: DataFrame, city: str = config.MODEL_CITY, tiles: int = 10) -> DataFrame:
    """Ten equal-count unit-price tiles of ``city``'s listings (NTILE over price, then id)."""
    rows = listings.where(F.col("city") == city).select("hhid", "unit_price", "area_sqm")
    ranked = with_global_position(rows, [F.col("unit_price").asc(), F.col("hhid").asc()])
    total = rows.agg(F.count(F.lit(1)).alias("__n"))
    tiled = ranked.crossJoin(F.broadcast(total)).withColumn(
        "decile", ntile_of(F.col("pos"), F.col("__n"), tiles)
    )
    return tiled.groupBy("decile").agg(
        F.count(F.lit(1)).alias("n_listings"),
        round_half_away(F.min("unit_price"), 0).alias("price_min"),
        round_half_away(F.max("unit_price"), 0).alias("price_max"),
        _avg_price().alias("avg_unit_price"),
        round_half_away(F.avg("area_sqm"), 1).alias("avg_area"),
    )


def layout_crosstab(listings: DataFrame, city: str = config.MODEL_CITY) -> DataFrame:
    """Mean unit price by district and rooms: ≤ 1, 2, 3 and the rest; empty cells are NULL."""
    rooms = F.col("rooms")
    price = F.col("unit_price")
    return listings.where(F.col("city") == city).groupBy("district").agg(
        round_half_away(F.avg(F.when(rooms <= 1, price)), 0).alias("avg_1room"),
        round_half_away(F.avg(F.when(rooms == 2, price)), 0).alias("avg_2room"),
        round_half_away(F.avg(F.when(rooms == 3, price)), 0).alias("avg_3room"),
        round_half_away(
            F.avg(F.when(~(rooms <= 3) | rooms.isNull(), price)), 0
        ).alias("avg_4plus"),
    )


def price_change_summary(price_changes: DataFrame, city: str = config.MODEL_CITY) -> DataFrame:
    """Count of changed prices in ``city``, mean change, and the count and share of cuts."""
    rows = price_changes.where(F.col("city") == city)
    agg = rows.agg(
        F.count(F.lit(1)).alias("n_changed"),
        round_half_away(F.avg("pct_change"), 2).alias("avg_pct_change"),
        F.count_if(F.col("pct_change") < 0).alias("n_reduced"),
    )
    return agg.withColumn(
        "pct_reduced",
        round_half_away(F.try_divide(F.col("n_reduced") * 100.0, F.col("n_changed")), 1),
    )


def biggest_price_drops(price_changes: DataFrame, city: str = config.MODEL_CITY, k: int = 20) -> DataFrame:
    """The ``k`` listings of ``city`` with the lowest percentage change (ties by id)."""
    top = price_changes.where(F.col("city") == city).orderBy("pct_change", "hhid").limit(k)
    return top.select(
        F.row_number().over(Window.orderBy("pct_change", "hhid")).cast("int").alias("rank"),
        "hhid", "district", "bizcircle", "community", "prev_date", "prev_price",
        "last_date", "last_price", "pct_change",
    )


def city_compare(listings: DataFrame) -> DataFrame:
    """Cities by current listing count and mean unit price, ranked on the unrounded mean."""
    agg = listings.groupBy("city").agg(
        F.count(F.lit(1)).alias("n_listings"), F.avg("unit_price").alias("__avg")
    )
    return agg.select(
        "city", "n_listings", round_half_away(F.col("__avg"), 0).alias("avg_unit_price"),
        F.rank().over(Window.orderBy(F.desc("__avg"))).cast("int").alias("rank_by_price"),
    )


def pareto_value(listings: DataFrame, city: str = config.MODEL_CITY, share: float = 0.2) -> DataFrame:
    """Share of total asking value held by the dearest ``share`` of ``city``'s listings."""
    rows = listings.where(F.col("city") == city).select("hhid", "total_price_wan")
    ranked = with_global_position(rows, [F.col("total_price_wan").desc(), F.col("hhid").asc()])
    totals = rows.agg(
        F.count(F.lit(1)).alias("n_all"), F.sum("total_price_wan").alias("__all")
    ).withColumn("n_top20", F.floor(F.col("n_all") * F.lit(share)).cast("bigint"))
    top = ranked.crossJoin(F.broadcast(totals)).where(F.col("pos") < F.col("n_top20")).agg(
        F.sum("total_price_wan").alias("__top")
    )
    return totals.crossJoin(top).select(
        "n_top20",
        "n_all",
        round_half_away(
            F.try_divide(F.coalesce(F.col("__top"), F.lit(0.0)) * 100.0, F.col("__all")), 1
        ).alias("top20_value_share"),
    )


def districts_rank_all(listings: DataFrame, min_rows: int = config.MIN_GROUP_ROWS) -> DataFrame:
    """Districts of every city with at least ``min_rows`` listings, ranked within the city."""
    agg = (
        listings.groupBy("city", "district")
        .agg(
            F.count(F.lit(1)).alias("n_listings"),
            _avg_price().alias("avg_unit_price"),
            round_half_away(F.avg("area_sqm"), 1).alias("avg_area"),
        )
        .where(F.col("n_listings") >= min_rows)
    )
    w = Window.partitionBy("city").orderBy(F.desc("avg_unit_price"))
    return agg.withColumn("price_rank", F.rank().over(w).cast("int"))


def district_typicals(listings: DataFrame, city: str = config.MODEL_CITY) -> DataFrame:
    """Typical home per district: medians of area, year and storeys; modes of layout, renovation, floor."""
    rows = listings.where(F.col("city") == city)
    base = rows.groupBy("district").agg(
        F.count(F.lit(1)).alias("n"),
        F.mode("rooms", True).cast("int").alias("mode_rooms"),  # ties take the smallest value
        F.mode("halls", True).cast("int").alias("mode_halls"),
        F.coalesce(F.mode("renovation", True), F.lit(config.DEFAULT_RENOVATION)).alias("mode_renovation"),
        F.coalesce(F.mode("floor_pos", True), F.lit(config.DEFAULT_FLOOR_POS)).alias("mode_floor_pos"),
    )
    medians = {"area_sqm": "median_area", "build_year": "median_build_year", "total_floors": "median_total_floors"}
    stack = ", ".join(f"'{name}', cast(`{col}` as double)" for col, name in medians.items())
    long = rows.selectExpr("district", "hhid", f"stack({len(medians)}, {stack}) as (metric, value)")
    med = exact_quantiles(long, ["district", "metric"], "value", {"m": 0.5}, tie_cols=["hhid"])
    pivoted = med.groupBy("district").agg(*[
        round_half_away(F.max(F.when(F.col("metric") == name, F.col("m"))), 1).alias(name)
        for name in medians.values()
    ])
    return base.join(pivoted, "district", "left").select(
        "district", "n", "median_area", "median_build_year", "median_total_floors",
        "mode_rooms", "mode_halls", "mode_renovation", "mode_floor_pos",
    )


def data_freshness(listings_all: DataFrame) -> DataFrame:
    """Per city and overall (city NULL): first and last snapshot date, distinct dates, rows."""
    return listings_all.rollup("city").agg(
        F.min("snapshot_date").alias("first_snapshot"),
        F.max("snapshot_date").alias("last_snapshot"),
        F.count_distinct("snapshot_date").alias("n_snapshots"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def listing_mix(listings: DataFrame, city: str = config.MODEL_CITY) -> DataFrame:
    """Current listings by city, and by district of ``city`` (the training distribution)."""
    by_city = listings.groupBy(F.col("city").alias("value")).agg(F.count(F.lit(1)).alias("n"))
    by_district = (
        listings.where(F.col("city") == city)
        .groupBy(F.col("district").alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return by_city.select(F.lit("city").alias("level"), "value", "n").unionByName(
        by_district.select(F.lit("district").alias("level"), "value", "n")
    )


def complete_snapshots(trend: DataFrame, min_rows: int = config.MIN_SNAPSHOT_ROWS,
                       year: int | None = None) -> DataFrame:
    """Trend rows with at least ``min_rows`` listings (partial crawls dropped), optionally one year."""
    out = trend.where(F.col("n_listings") >= min_rows)
    if year is not None:
        out = out.where(F.year("snapshot_date") == year)
    return out


def trend_facts(series: DataFrame, key: str = "city") -> DataFrame:
    """Headline facts of each price series with at least 2 points.

    Cumulative change, peak and trough (earliest on ties), the worst one-period
    change and the longest run of consecutive declines (gaps and islands).
    """
    w = Window.partitionBy(key).orderBy("snapshot_date")
    steps = series.select(key, "snapshot_date", F.col("avg_unit_price").alias("v")).withColumn(
        "chg", F.try_divide((F.col("v") - F.lag("v").over(w)) * 100.0, F.lag("v").over(w))
    )
    steps = steps.withColumn("is_dec", F.coalesce(F.col("chg") < 0, F.lit(False)))
    steps = steps.withColumn(
        "island", F.sum(F.when(F.col("is_dec"), 0).otherwise(1)).over(
            w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    runs = steps.where("is_dec").groupBy(key, "island").agg(F.count(F.lit(1)).alias("run"))
    longest = runs.groupBy(key).agg(F.max("run").cast("int").alias("longest_decline"))
    facts = steps.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_points"),
        F.min_by("v", "snapshot_date").alias("__first"),
        F.max_by("v", "snapshot_date").alias("__last"),
        F.min_by(F.struct("snapshot_date", "v"), F.struct((-F.col("v")).alias("a"), F.col("snapshot_date").alias("b"))).alias("peak"),
        F.min_by(F.struct("snapshot_date", "v"), F.struct(F.col("v").alias("a"), F.col("snapshot_date").alias("b"))).alias("trough"),
        F.min_by(
            F.struct("snapshot_date", "chg"),
            F.when(F.col("chg").isNotNull(), F.struct(F.col("chg").alias("a"), F.col("snapshot_date").alias("b"))),
        ).alias("worst"),
    ).where(F.col("n_points") >= 2)
    return facts.join(longest, key, "left").select(
        key,
        "n_points",
        round_half_away(F.try_divide((F.col("__last") - F.col("__first")) * 100.0, F.col("__first")), 1).alias("cum_pct"),
        F.col("peak.snapshot_date").alias("peak_date"),
        F.col("peak.v").alias("peak_value"),
        F.col("trough.snapshot_date").alias("trough_date"),
        F.col("trough.v").alias("trough_value"),
        F.col("worst.snapshot_date").alias("worst_date"),
        round_half_away(F.col("worst.chg"), 1).alias("worst_pct"),
        F.coalesce("longest_decline", F.lit(0)).alias("longest_decline"),
    )


def district_divergence(district_trend: DataFrame, min_rows: int = config.MIN_GROUP_ROWS) -> DataFrame:
    """First-to-last change per district (2+ points), best and worst, and the spread in points."""
    rows = district_trend.where(F.col("n_listings") >= min_rows)
    per = rows.groupBy("district").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.min_by("avg_unit_price", "snapshot_date").alias("__first"),
        F.max_by("avg_unit_price", "snapshot_date").alias("__last"),
    ).where(F.col("n_points") >= 2).withColumn(
        "__pct", F.try_divide((F.col("__last") - F.col("__first")) * 100.0, F.col("__first"))
    )
    summary = per.agg(
        F.min_by("district", F.struct((-F.col("__pct")).alias("a"), F.col("district").alias("b"))).alias("__best"),
        F.min_by("district", F.struct(F.col("__pct").alias("a"), F.col("district").alias("b"))).alias("__worst"),
        F.max("__pct").alias("__hi"),
        F.min("__pct").alias("__lo"),
        F.count(F.lit(1)).alias("__k"),
    )
    return per.crossJoin(F.broadcast(summary)).select(
        "district",
        "n_points",
        round_half_away(F.col("__pct"), 1).alias("pct"),
        (F.col("district") == F.col("__best")).alias("is_best"),
        (F.col("district") == F.col("__worst")).alias("is_worst"),
        F.when(F.col("__k") >= 2, round_half_away(F.col("__hi") - F.col("__lo"), 1)).alias("spread_pp"),
    )


def city_premium(compare: DataFrame, base: str = config.MODEL_CITY) -> DataFrame:
    """Each city's rounded mean unit price against the base city's, in percent."""
    base_row = compare.where(F.col("city") == base).select(F.col("avg_unit_price").alias("__base"))
    joined = compare.join(F.broadcast(base_row), how="left")
    return joined.select(
        "city",
        "avg_unit_price",
        F.when(
            F.col("city") != base,
            round_half_away(F.try_divide((F.col("avg_unit_price") - F.col("__base")) * 100.0, F.col("__base")), 1),
        ).alias("pct_vs_base"),
    )


def representative_listings(listings: DataFrame, city: str = config.MODEL_CITY, k: int = 5) -> DataFrame:
    """The ``k`` listings per district whose unit price is closest to the district median."""
    rows = listings.where(F.col("city") == city)
    med = exact_quantiles(rows, ["district"], "unit_price", {"median_price": 0.5}, tie_cols=["hhid"])
    scored = rows.join(med.select("district", "median_price"), "district").withColumn(
        "__dist", F.abs(F.col("unit_price") - F.col("median_price"))
    )
    w = Window.partitionBy("district").orderBy("__dist", "hhid")
    return scored.withColumn("rk", F.row_number().over(w).cast("int")).where(F.col("rk") <= k).select(
        "district", "rk", "hhid", "community", "unit_price", "area_sqm", "rooms", "median_price"
    )


def market_overview(listings: DataFrame, listings_all: DataFrame, price_changes: DataFrame,
                    city: str = config.MODEL_CITY, min_rows: int = config.MIN_SNAPSHOT_ROWS,
                    n_districts: int = 8) -> DataFrame:
    """One row: listing count, dearest-fifth share, top districts, dearest city, cumulative change, cuts."""
    n_city = listings.where(F.col("city") == city).agg(F.count(F.lit(1)).alias("n_listings_bj"))
    pareto = pareto_value(listings, city).select("top20_value_share")
    ranked = districts_rank(listings, city)
    top = ranked.agg(
        F.slice(
            F.sort_array(F.collect_list(F.struct("price_rank", "district"))), 1, n_districts
        ).alias("__top")
    ).select(F.col("__top.district").alias("top_districts"))
    dearest = city_compare(listings).agg(
        F.min_by("city", F.struct("rank_by_price", "city")).alias("dearest_city")
    )
    trend = complete_snapshots(
        city_price_trend_all(listings_all).where(F.col("city") == city), min_rows
    )
    cum = trend.agg(
        F.count(F.lit(1)).alias("__k"),
        F.min_by("avg_unit_price", "snapshot_date").alias("__first"),
        F.max_by("avg_unit_price", "snapshot_date").alias("__last"),
    ).select(
        F.when(
            F.col("__k") >= 2,
            round_half_away(F.try_divide((F.col("__last") - F.col("__first")) * 100.0, F.col("__first")), 1),
        ).alias("cum_change_pct")
    )
    cuts = price_change_summary(price_changes, city).select("pct_reduced", "n_changed")
    return (
        n_city.crossJoin(pareto).crossJoin(top).crossJoin(dearest).crossJoin(cum).crossJoin(cuts)
    )


def _tables(spark: SparkSession, tables_dir: str):
    from dwelling.sources.tables import TableSet

    return TableSet(spark, tables_dir)


def run_districts_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return districts_rank(_tables(spark, tables_dir).listings)


def run_city_price_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return city_price_trend(_tables(spark, tables_dir).listings_all)


def run_city_price_trend_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    return city_price_trend_all(_tables(spark, tables_dir).listings_all)


def run_district_price_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return district_price_trend(_tables(spark, tables_dir).listings_all)


def run_top_bizcircle_per_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_bizcircle_per_district(_tables(spark, tables_dir).listings)


def run_price_deciles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_deciles(_tables(spark, tables_dir).listings)


def run_layout_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    return layout_crosstab(_tables(spark, tables_dir).listings)


def run_price_change_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_change_summary(_tables(spark, tables_dir).price_changes)


def run_biggest_price_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return biggest_price_drops(_tables(spark, tables_dir).price_changes)


def run_city_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    return city_compare(_tables(spark, tables_dir).listings)


def run_pareto_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pareto_value(_tables(spark, tables_dir).listings)


def run_districts_rank_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    return districts_rank_all(_tables(spark, tables_dir).listings)


def run_district_typicals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return district_typicals(_tables(spark, tables_dir).listings)


def run_data_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return data_freshness(_tables(spark, tables_dir).listings_all)


def run_listing_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listing_mix(_tables(spark, tables_dir).listings)


def run_complete_snapshots(spark: SparkSession, tables_dir: str, min_rows: int = 100) -> DataFrame:
    return complete_snapshots(city_price_trend_all(_tables(spark, tables_dir).listings_all), min_rows)


def run_trend_facts(spark: SparkSession, tables_dir: str, min_rows: int = 100) -> DataFrame:
    trend = city_price_trend_all(_tables(spark, tables_dir).listings_all)
    return trend_facts(complete_snapshots(trend, min_rows))


def run_district_divergence(spark: SparkSession, tables_dir: str, min_rows: int = 30) -> DataFrame:
    return district_divergence(district_price_trend(_tables(spark, tables_dir).listings_all), min_rows)


def run_city_premium(spark: SparkSession, tables_dir: str) -> DataFrame:
    return city_premium(city_compare(_tables(spark, tables_dir).listings))


def run_representative_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return representative_listings(_tables(spark, tables_dir).listings)


def run_market_overview(spark: SparkSession, tables_dir: str, min_rows: int = 100) -> DataFrame:
    t = _tables(spark, tables_dir)
    return market_overview(t.listings, t.listings_all, t.price_changes, min_rows=min_rows)


def price_quantiles_approx(listings: DataFrame, probs: tuple[float, ...] = tuple(i / 10 for i in range(1, 10)),
                           accuracy: int = 10_000) -> DataFrame:
    """Approximate unit-price quantiles per city (rank error at most N / ``accuracy``) and exact counts.

    One sketch aggregation per city; no sort of the listings.
    """
    agg = listings.groupBy("city").agg(
        F.percentile_approx("unit_price", list(probs), accuracy).alias("__v"),
        F.count(F.lit(1)).alias("n"),
    )
    qs = F.array(*[F.lit(float(p)) for p in probs])
    return agg.select("city", F.posexplode(qs).alias("__i", "q"), "__v", "n").select(
        "city", F.round("q", 1).alias("q"), F.col("__v")[F.col("__i")].alias("value"), "n"
    )


def district_median_price_approx(listings_all: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median unit price per (city, district, snapshot date) with exact counts; no group is sampled."""
    return listings_all.groupBy("city", "district", "snapshot_date").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("unit_price", 0.5, accuracy).alias("median_price"),
    )


def listing_churn(listings_all: DataFrame) -> DataFrame:
    """Per city and snapshot date: listings present, new, continuing from the previous date,
    returning after a gap, and gone since the previous date.

    Each listing's previous and next appearance come from windows over its own
    dates; the city's previous and next dates come from a small table of dates.
    """
    seen = listings_all.select("city", "hhid", "snapshot_date").distinct()
    dates = seen.select("city", "snapshot_date").distinct()
    wd = Window.partitionBy("city").orderBy("snapshot_date")
    dates = dates.select("city", "snapshot_date", F.lag("snapshot_date").over(wd).alias("city_prev"),
                         F.lead("snapshot_date").over(wd).alias("city_next"))
    wl = Window.partitionBy("city", "hhid").orderBy("snapshot_date")
    rows = seen.select("city", "hhid", "snapshot_date", F.lag("snapshot_date").over(wl).alias("own_prev"),
                       F.lead("snapshot_date").over(wl).alias("own_next")).join(
        F.broadcast(dates), ["city", "snapshot_date"])
    present = rows.groupBy("city", "snapshot_date").agg(
        F.count(F.lit(1)).alias("n_listings"),
        F.count_if(F.col("own_prev").isNull()).alias("n_new"),
        F.count_if(F.col("own_prev").isNotNull() & (F.col("own_prev") == F.col("city_prev"))).alias("n_continuing"),
        F.count_if(F.col("own_prev").isNotNull() & (F.col("own_prev") != F.col("city_prev"))).alias("n_returning"),
    )
    gone = rows.where(F.col("city_next").isNotNull() & ~F.col("own_next").eqNullSafe(F.col("city_next"))).groupBy(
        "city", F.col("city_next").alias("snapshot_date")).agg(F.count(F.lit(1)).alias("n_gone"))
    return present.join(gone, ["city", "snapshot_date"], "left").select(
        "city", "snapshot_date", "n_listings", "n_new", "n_continuing", "n_returning",
        F.coalesce("n_gone", F.lit(0)).alias("n_gone"),
    )


def run_price_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_quantiles_approx(_tables(spark, tables_dir).listings)


def run_district_median_price_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return district_median_price_approx(_tables(spark, tables_dir).listings_all)


def run_listing_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listing_churn(_tables(spark, tables_dir).listings_all)
