"""Input tables of the service, one Parquet dataset per table in a folder.

``TableSet`` reads them lazily and derives the warehouse layers (clean rows,
repaired history, latest state) once per set. The repaired history and the latest
state are written to the shared work folder and read back, so reports that read
them several times (counts, medians, votes) do not re-run cleaning and repair.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from dwelling import config
from dwelling.session import materialize

TABLE_NAMES = (
    "snapshot_rows",
    "crawl_files",
    "snapshot_plan",
    "valuation_requests",
    "prediction_log",
    "legacy_log_lines",
    "ledger_lines",
    "ab_exposures",
    "api_calls",
)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


class TableSet:
    """Lazily read input tables and derived warehouse layers of one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str, city: str = config.MODEL_CITY,
                 whitelist: tuple[str, ...] = config.DISTRICT_WHITELIST):
        self.spark = spark
        self.tables_dir = tables_dir
        self.city = city
        self.whitelist = whitelist

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @cached_property
    def snapshot_rows(self) -> DataFrame:
        return self.table("snapshot_rows")

    @cached_property
    def clean(self) -> DataFrame:
        from dwelling.plans.cleaning import clean_snapshots

        return clean_snapshots(self.snapshot_rows)

    @cached_property
    def repaired(self) -> tuple[DataFrame, DataFrame]:
        from dwelling.plans.warehouse import repair_districts

        return repair_districts(self.clean, city=self.city, whitelist=self.whitelist)

    @cached_property
    def listings_all(self) -> DataFrame:
        """The repaired history, read from what the repair wrote to the shared work folder."""
        return self.repaired[0]

    @cached_property
    def listings(self) -> DataFrame:
        from dwelling.plans.warehouse import latest_listings

        return materialize(latest_listings(self.listings_all), "listings")

    @cached_property
    def price_changes(self) -> DataFrame:
        from dwelling.plans.warehouse import price_change

        return price_change(self.listings_all)
