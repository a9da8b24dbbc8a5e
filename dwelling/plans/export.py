"""Materialise the market reports for fast serving.

The shared inputs (repaired history, latest state, price changes) are computed
once and written to the shared folder; every report is then a small plan over
them. Each report is written as JSON lines with NaN written as null; a rerun
publishes a new version of every report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from dwelling.plans import market
from dwelling.plans.warehouse import latest_listings, price_change
from dwelling.session import materialize


def nan_to_null(df: DataFrame) -> DataFrame:
    """NULL in place of NaN in every floating-point column."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (DoubleType, FloatType)):
            cols.append(F.when(~F.isnan(F.col(f.name)), F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def report_frames(listings_all: DataFrame, listings: DataFrame, changes: DataFrame) -> dict[str, DataFrame]:
    return {
        "districts_rank": market.districts_rank(listings),
        "city_price_trend": market.city_price_trend(listings_all),
        "top_bizcircle_per_district": market.top_bizcircle_per_district(listings),
        "price_deciles": market.price_deciles(listings),
        "layout_crosstab": market.layout_crosstab(listings),
        "price_change_summary": market.price_change_summary(changes),
        "biggest_price_drops": market.biggest_price_drops(changes),
        "city_compare": market.city_compare(listings),
        "pareto_value": market.pareto_value(listings),
        "districts_rank_all": market.districts_rank_all(listings),
        "city_price_trend_all": market.city_price_trend_all(listings_all),
        "district_price_trend": market.district_price_trend(listings_all),
        "representative_listings": market.representative_listings(listings),
        "district_typicals": market.district_typicals(listings),
        "data_freshness": market.data_freshness(listings_all),
    }


def write_reports(listings_all: DataFrame, folder: str) -> dict[str, int]:
    """Write every report below ``folder``; returns the number of rows of each. Inputs that they share are computed once."""
    history = materialize(listings_all, "history")
    current = materialize(latest_listings(history), "listings")
    changes = materialize(price_change(history), "price-changes")
    counts = {}
    for name, frame in report_frames(history, current, changes).items():
        nan_to_null(frame).coalesce(1).write.option("ignoreNullFields", "false").json(f"{folder}/{name}")
        counts[name] = history.sparkSession.read.json(f"{folder}/{name}").count()
    return counts


def export_reports(spark: SparkSession, listings_all: DataFrame, out_dir: str) -> DataFrame:
    """Write every report as a new published version under ``out_dir``; returns (report, n_rows).

    Readers resolve ``dwelling.sources.versions.version_path(spark, out_dir, report)``;
    a rerun publishes a new version that replaces the old one for readers.
    """
    from dwelling.sources.versions import new_version_id, publish

    version = new_version_id()
    counts = write_reports(listings_all, f"{out_dir}/versions/{version}")
    publish(spark, out_dir, version)
    return spark.createDataFrame(list(counts.items()), "report string, n_rows bigint")


def run_export_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    from dwelling.session import work_dir
    from dwelling.sources.tables import TableSet

    return export_reports(spark, TableSet(spark, tables_dir).listings_all, work_dir(spark, "reports"))
