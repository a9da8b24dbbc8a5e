"""The monthly release: new snapshots in, a checked model and matching market reports out.

A release is one folder with the model bundle and the reports. One marker publishes both, so
readers never see a new model beside old reports. A model whose error rose too much stays
unpublished, and the earlier release remains the current one. Every run is recorded with
the files it read; a run that finds no new ones returns the recorded result.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwelling.plans import features as fe
from dwelling.plans.boosting import BoostParams
from dwelling.session import work_dir
from dwelling.sources.versions import new_version_id, publish, version_path

MAX_RISE = 0.03


def input_files(rows: DataFrame) -> DataFrame:
    """Every snapshot file with its number of lines and a checksum that doesn't depend on their order."""
    columns = sorted(rows.columns)
    return rows.groupBy("source_file").agg(F.count("*").alias("n_lines"), F.sum(F.xxhash64(*columns) % (1 << 31)).alias("checksum"))


def _recorded(spark: SparkSession, root: str, part: str) -> DataFrame | None:
    try:
        return spark.read.parquet(version_path(spark, f"{root}/runs", part))
    except AnalysisException:  # no run yet
        return None


def monthly_model_release(rows: DataFrame, ledger_lines: DataFrame, root: str, params: BoostParams | None = None) -> DataFrame:
    """Run one release under ``root`` and return its row; see the module's description.

    ``ledger_lines`` holds the runs from before this job kept its own ledger in ``root``. The model in service is the latest
    reference run of both.
    """
    from dwelling.plans.export import write_reports
    from dwelling.plans.models import train_price_model
    from dwelling.plans.monitoring import latest_reference_run, parse_ledger
    from dwelling.plans.warehouse import build_warehouse, read_warehouse
    from dwelling.sources.ledger import append_run, read_lines

    spark = rows.sparkSession
    files, before = input_files(rows), _recorded(spark, root, "files")
    if before is not None and files.join(before, files.columns, "left_anti").isEmpty():
        return _recorded(spark, root, "result")

    ledger = f"{root}/ledger"
    earlier = ledger_lines.select("line_no", "line")
    if before is not None:
        earlier = earlier.unionByName(read_lines(spark, ledger, (earlier.agg(F.max("line_no")).first()[0] or 0) + 1))
    in_service = latest_reference_run(parse_ledger(earlier)).select("holdout_mae").first()
    old_mae = in_service["holdout_mae"] if in_service else None

    build_warehouse(spark, rows, f"{root}/warehouse")
    history, listings = (read_warehouse(spark, f"{root}/warehouse", t) for t in ("listings_all", "listings"))
    version = new_version_id()
    release = f"{root}/release/versions/{version}"
    trained = train_price_model(fe.modelling_population(listings), params or BoostParams(), release).metrics
    change = trained["holdout_mae"] / old_mae - 1 if old_mae else None
    published = change is None or change <= MAX_RISE
    if published:
        write_reports(history, f"{release}/reports")
        publish(spark, f"{root}/release", version)
    append_run(spark, ledger, {
        "exp_id": f"monthly-{version}", "model": "boosted", "features": "full+te" if published else "full+te (withheld)", "split": "random",
        "n_features": len(fe.FEATURE_COLUMNS), "interval_coverage_80": trained["coverage_calibrated"], **trained})

    until = history.agg(F.max("snapshot_date").alias("data_until"))
    result = until.select("data_until", *[F.lit(value).cast(kind).alias(name) for name, value, kind in (
        ("n_listings", listings.count(), "bigint"), ("n_test", trained["n_test"], "bigint"), ("old_mae", old_mae, "double"),
        ("new_mae", trained["holdout_mae"], "double"), ("change", change, "double"), ("published", published, "boolean"))])
    run = f"{root}/runs/versions/{version}"
    files.write.parquet(f"{run}/files")
    result.write.parquet(f"{run}/result")
    publish(spark, f"{root}/runs", version)
    return _recorded(spark, root, "result")


def released(spark: SparkSession, root: str, part: str) -> str:
    """Folder of ``part`` (``bundle``, or ``reports/<name>``) in the release in service."""
    return version_path(spark, f"{root}/release", part)


def run_monthly_model_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    from dwelling.sources.tables import read_table

    return monthly_model_release(read_table(spark, tables_dir, "snapshot_rows"), read_table(spark, tables_dir, "ledger_lines"),
                                 work_dir(spark, "monthly"))
