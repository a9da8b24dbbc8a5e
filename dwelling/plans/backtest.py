"""Backtest of the price model through time: every quarter is valued by a model that knows only what came before."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwelling import config
from dwelling.operators.ranking import exact_quantiles
from dwelling.plans import features as fe
from dwelling.plans import models
from dwelling.plans.boosting import BoostParams
from dwelling.session import materialize, work_dir


def listing_states(listings_all: DataFrame, city: str = config.MODEL_CITY) -> DataFrame:
    """One row per listing and snapshot date, from the greatest source file, with the quarters of that date and of the listing's first one."""
    rows = fe.modelling_population(listings_all, city)
    newest = F.max_by(F.struct(*rows.columns), "source_file").alias("row")
    states = rows.groupBy("hhid", "snapshot_date").agg(newest).select("row.*")
    first = rows.groupBy("hhid").agg(F.min("snapshot_date").alias("first_date"))
    return states.join(first, "hhid").withColumns({
        "quarter": F.trunc("snapshot_date", "quarter"), "first_quarter": F.trunc("first_date", "quarter")})


def quarter_sides(states: DataFrame, quarter) -> DataFrame:
    """Listings new in ``quarter`` as first seen (``is_test``), and all earlier ones as last seen before it."""
    test = states.where((F.col("first_quarter") == F.lit(quarter)) & (F.col("snapshot_date") == F.col("first_date")))
    earlier = states.where(F.col("quarter") < F.lit(quarter))
    train = earlier.groupBy("hhid").agg(F.max_by(F.struct(*states.columns), "snapshot_date").alias("row")).select("row.*")
    return test.withColumn("is_test", F.lit(True)).unionByName(train.withColumn("is_test", F.lit(False)))


def rolling_backtest(listings_all: DataFrame, params: BoostParams, ledger_dir: str | None = None, parallelism: int = 4) -> DataFrame:
    """Accuracy, bias and interval coverage of each quarter's new listings; quarters without earlier or new listings have no row.

    Lookups and model are fitted on the training side of each quarter alone. ``coverage`` holds each quarter's prices against the spread
    of price to estimate in the quarter reported before it, as a user at that time could have known it.
    """
    spark = listings_all.sparkSession
    states = materialize(listing_states(listings_all), "listing-states")
    seen = [r[0] for r in states.select("quarter").distinct().orderBy("quarter").collect()]  # four a year
    new = {r[0] for r in states.select("first_quarter").distinct().collect()}
    quarters = [q for q in seen[1:] if q in new]

    def value(quarter) -> tuple[DataFrame, dict]:
        started = time.time()
        data = models.TrainingData.of(quarter_sides(states, quarter))
        model = models.fit_boosted(data.features, models.ENCODED, params)
        scored = materialize(models.predict_raw(model, data.test_features).withColumn("quarter", F.lit(quarter)), "backtest-quarter")
        run = {"exp_id": f"backtest-{quarter}", "model": "boosted", "features": "full+te", "split": "time", "time_test_from": str(quarter),
               "n_features": len(models.ENCODED.names), "params": models.ledger_params(params, model.trees), "n_train": data.rows.count()}
        return scored, run | {"seconds": time.time() - started}

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        valued = list(pool.map(value, quarters))
    columns = "quarter date, n_train bigint, n_test bigint, mae double, mape_pct double, bias_pct double, coverage double"
    if not valued:
        return spark.createDataFrame([], columns)
    before = spark.createDataFrame([(q, b, run["n_train"]) for q, b, (_, run) in zip(quarters, [None, *quarters], valued)],
                                   "quarter date, before date, n_train bigint")
    scored = reduce(DataFrame.unionByName, [rows for rows, _ in valued]).withColumn("ratio", F.col("y_true") / F.col("y_pred"))
    spread = exact_quantiles(scored, ["quarter"], "ratio", {"low": 0.1, "high": 0.9}, tie_cols=["hhid"])
    bounds = before.join(spread.select(F.col("quarter").alias("before"), "low", "high"), "before", "left")
    error = F.col("y_pred") - F.col("y_true")
    report = scored.join(F.broadcast(bounds), "quarter").groupBy("quarter").agg(  # a row per quarter
        F.first("n_train").alias("n_train"), F.count("*").alias("n_test"), F.avg(F.abs(error)).alias("mae"),
        (F.avg(F.abs(error) / F.col("y_true")) * 100).alias("mape_pct"), (F.avg(error / F.col("y_true")) * 100).alias("bias_pct"),
        F.avg(F.col("ratio").between(F.col("low"), F.col("high")).cast("double")).alias("coverage"))
    report = materialize(report, "backtest")
    if ledger_dir:
        from dwelling.sources.ledger import append_run

        found = {r.quarter: r for r in report.collect()}
        for quarter, (_, run) in zip(quarters, valued):
            r = found[quarter]
            append_run(spark, ledger_dir, run | {"n_test": r.n_test, "holdout_mae": r.mae, "holdout_mape_pct": r.mape_pct})
    return report


def run_rolling_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    from dwelling.sources.tables import TableSet

    return rolling_backtest(TableSet(spark, tables_dir).listings_all, BoostParams(), work_dir(spark, "backtest-ledger"))
