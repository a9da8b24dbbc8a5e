"""Price models on Spark ML: point model, interval, calibration, bundles and the runs that train them.

Models fit ``log1p(unit_price)`` and are scored after ``expm1`` on the raw yuan/m² scale.

* Point model: boosted forests that stop by themselves (``dwelling.plans.boosting``).
* Interval: error quantiles learnt from out-of-fold predictions, so they show how far the model
  misses listings that it hasn't seen.
* Calibration: split-conformal offsets from the calibration half of the holdout.

Every feature row is computed once per run and written. It holds an encoding for each fold left
out, so cross-validation only picks other columns. Fitted state reaches the Spark driver only as
model objects and scalars.
"""

from __future__ import annotations

import json
import math
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, field
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler, VectorSlicer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dwelling import config
from dwelling.functions.stats import md5_bucket, salted
from dwelling.operators.forest import Bins
from dwelling.operators.ranking import exact_quantiles
from dwelling.plans import features as fe
from dwelling.plans.boosting import BoostedForests, BoostParams, ForestFit, ResidualQuantiles, fit_forests, fit_residual_quantiles
from dwelling.session import materialize, work_dir

NUMERIC = list(config.NUMERIC_FEATURES)
IMPUTED = ["total_floors", "building_age", "halls_per_room", "area_sqm", "rooms", "halls", "floor_ordinal"]
INTERVAL = {"low_error": 0.1, "high_error": 0.9}


@dataclass
class FeatureSet:
    numeric: list[str]
    categorical: list[str]

    @property
    def names(self) -> list[str]:
        return self.numeric + self.categorical


CORE = FeatureSet(NUMERIC, list(config.CATEGORICAL_CORE))
FULL = FeatureSet(NUMERIC, list(config.CATEGORICAL_FULL))
ENCODED = FeatureSet(NUMERIC + list(config.ENCODED_FEATURES), list(config.CATEGORICAL_FULL))


def with_log_label(df: DataFrame) -> DataFrame:
    return df.withColumn("log_label", F.log1p(F.col("label")))


def _prep_stages(fs: FeatureSet, one_hot: bool = False) -> list:
    idx = [f"{c}__idx" for c in fs.categorical]
    imputed = [c for c in fs.numeric if c in IMPUTED]
    stages = [StringIndexer(inputCols=fs.categorical, outputCols=idx, handleInvalid="keep",
                            stringOrderType="alphabetAsc")]
    if imputed:
        stages.append(Imputer(inputCols=imputed, outputCols=[f"{c}__imp" for c in imputed], strategy="median"))
    nums = [f"{c}__imp" if c in imputed else c for c in fs.numeric]
    cats = idx
    if one_hot:
        oh = [f"{c}__oh" for c in fs.categorical]
        stages.append(OneHotEncoder(inputCols=idx, outputCols=oh, handleInvalid="keep", dropLast=True))
        cats = oh
    stages.append(VectorAssembler(inputCols=nums + cats, outputCol="features", handleInvalid="keep"))
    return stages


def _cast_numeric(df: DataFrame, fs: FeatureSet) -> DataFrame:
    return df.withColumns({c: F.col(c).cast("double") for c in fs.numeric})


@dataclass
class Preparation:
    """Turns feature rows into vectors; fitted once per run and shared by all its models."""

    stages: PipelineModel
    feature_set: FeatureSet

    @classmethod
    def fit(cls, rows: DataFrame, fs: FeatureSet = ENCODED) -> Preparation:
        return cls(Pipeline(stages=_prep_stages(fs)).fit(_cast_numeric(rows, fs)), fs)

    def transform(self, rows: DataFrame, *keep: str) -> DataFrame:
        """``features`` and the columns to keep; ``log_label`` where rows have a label."""
        vectors = self.stages.transform(_cast_numeric(rows, self.feature_set))
        return with_log_label(vectors).select(*keep, "label", "log_label", "features") if "label" in rows.columns \
            else vectors.select(*keep, "features")

    @property
    def max_bins(self) -> int:
        """Enough bins for every category, unknown ones included."""
        return max(32, *(len(labels) + 2 for labels in self.stages.stages[0].labelsArray))


def in_order(vectors: DataFrame, key: str = "hhid") -> DataFrame:
    """Vectors written in the order of their ids, so that a refit draws the same samples."""
    return materialize(vectors.repartition(key).sortWithinPartitions(key), "vectors")


def validation_rows(key: str = "hhid") -> Column:
    """A tenth of the listings, which decide when boosting stops."""
    return md5_bucket(salted("stop", key), 10) == 0


@dataclass
class PointModel:
    """The boosted point model on prepared feature rows."""

    prep: Preparation
    trees: BoostedForests

    def transform(self, rows: DataFrame, *keep: str) -> DataFrame:
        return self.trees.transform(self.prep.transform(rows, *keep))


def fit_boosted(train: DataFrame, fs: FeatureSet = ENCODED, params: BoostParams | None = None) -> PointModel:
    """Fit the point model on feature rows with ``hhid`` and ``label`` (raw unit price)."""
    prep = Preparation.fit(train, fs)
    return PointModel(prep, fit_forests(in_order(prep.transform(train, "hhid")), validation_rows(), params or BoostParams(), prep.max_bins))


def fit_linear(train: DataFrame, fs: FeatureSet = CORE) -> PipelineModel:
    """Least squares on the log scale with median imputation and one-hot categories."""
    data = with_log_label(_cast_numeric(train, fs))
    lr = LinearRegression(featuresCol="features", labelCol="log_label", predictionCol="log_pred",
                          regParam=0.0, solver="normal")
    return Pipeline(stages=[*_prep_stages(fs, one_hot=True), lr]).fit(data)


def predict_linear(model: PipelineModel, df: DataFrame, fs: FeatureSet = CORE) -> DataFrame:
    return model.transform(_cast_numeric(df, fs)).select("hhid", F.col("label").alias("y_true"), F.expm1("log_pred").alias("y_pred"))


def predict_raw(model: PointModel, df: DataFrame) -> DataFrame:
    """``hhid``, ``y_true`` and ``y_pred`` on the raw scale."""
    return model.transform(df, "hhid").select("hhid", F.col("label").alias("y_true"), F.expm1("log_pred").alias("y_pred"))


def metrics_row(pred: DataFrame, y: str = "y_true", p: str = "y_pred") -> DataFrame:
    """MAE, RMSE, MAPE %, R² on the raw scale (one row)."""
    e = F.col(p) - F.col(y)
    return pred.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        (F.avg(F.abs(e) / F.col(y)) * 100.0).alias("mape_pct"),
        (F.lit(1.0) - F.sum(e * e) / (F.var_pop(y) * F.count(F.lit(1)))).alias("r2"),
    )


def clamp_quantiles(s10: Column, s50: Column, s90: Column, q_lo_adj: Column | float = 0.0,
                    q_hi_adj: Column | float = 0.0) -> tuple[Column, Column, Column]:
    """0 ≤ p10 ≤ p50 ≤ p90 after applying calibration offsets, re-clamped around p50."""
    lo_adj = q_lo_adj if isinstance(q_lo_adj, Column) else F.lit(float(q_lo_adj))
    hi_adj = q_hi_adj if isinstance(q_hi_adj, Column) else F.lit(float(q_hi_adj))
    p50 = F.greatest(s50, F.lit(0.0))
    p10 = F.least(s10, p50)
    p90 = F.greatest(s90, p50)
    p10 = F.greatest(p10 - lo_adj, F.lit(0.0))
    p90 = p90 + hi_adj
    return F.least(p10, p50), p50, F.greatest(p90, p50)


def predict_quantiles(scores: DataFrame, q_lo_adj: float, q_hi_adj: float, key: str = "hhid") -> DataFrame:
    """Calibrated p10, p50, p90 from raw scores ``s10, s50, s90`` (yuan/m²)."""
    p10, p50, p90 = clamp_quantiles(F.col("s10"), F.col("s50"), F.col("s90"), q_lo_adj, q_hi_adj)
    return scores.select(key, p10.alias("p10"), p50.alias("p50"), p90.alias("p90"))


def conformal_calibrate(holdout: DataFrame, level_share: float = 0.9, salt: str = "cal") -> DataFrame:
    """Split-conformal offsets for the interval [lo, hi] of a holdout with ``y, p50, lo, hi``.

    Rows whose md5(salt:hhid) starts with a hex digit below 8 calibrate; the rest
    measure coverage before and after.
    """
    is_cal = F.conv(F.substring(F.md5(salted(salt, "hhid")), 1, 1), 16, 10).cast("int") < 8
    rows = holdout.withColumn("__cal", is_cal)
    cal = rows.where("__cal")
    ev = rows.where(~F.col("__cal"))
    n = cal.count()
    level = min(1.0, math.ceil(level_share * (n + 1)) / n) if n else 1.0
    q = exact_quantiles(cal.withColumn("__dlo", F.col("lo") - F.col("y")), [], "__dlo", {"q_lo_adj": level},
                        tie_cols=["hhid"]).crossJoin(
        exact_quantiles(cal.withColumn("__dhi", F.col("y") - F.col("hi")), [], "__dhi", {"q_hi_adj": level},
                        tie_cols=["hhid"]).select("q_hi_adj")
    ).select("q_lo_adj", "q_hi_adj")
    lo2, _, hi2 = clamp_quantiles(F.col("lo"), F.col("p50"), F.col("hi"), F.col("q_lo_adj"), F.col("q_hi_adj"))
    cover = ev.crossJoin(F.broadcast(q)).agg(
        F.count(F.lit(1)).alias("n_eval"),
        F.avg(F.col("y").between(F.col("lo"), F.col("hi")).cast("double")).alias("coverage_before"),
        F.avg(F.col("y").between(lo2, hi2).cast("double")).alias("coverage_after"),
    )
    return q.crossJoin(cover).select(
        F.lit(n).cast("bigint").alias("n_cal"), "n_eval", "q_lo_adj", "q_hi_adj", "coverage_before", "coverage_after"
    )


# ---------------------------------------------------------------- bundle


@dataclass
class ModelBundle:
    """Point model, error quantiles, lookups, feature order and calibration."""

    point: PointModel
    errors: ResidualQuantiles
    vocab: DataFrame
    encodings: DataFrame
    q_lo_adj: float = 0.0
    q_hi_adj: float = 0.0
    meta: dict = field(default_factory=dict)

    PARTS = ("preparation", "point", "errors", "vocab", "encodings", "meta.json")

    def features_of(self, rows: DataFrame, key: str = "hhid") -> DataFrame:
        return fe.build_features(rows, self.vocab, self.encodings, key=key, label=None)

    def score(self, feats: DataFrame, key: str = "hhid") -> DataFrame:
        """Calibrated p10, p50, p90 (raw scale) for feature rows."""
        scored = self.errors.transform(self.point.transform(feats, key), INTERVAL)
        s = scored.select(key, F.expm1(F.col("log_pred") + F.col("low_error")).alias("s10"), F.expm1("log_pred").alias("s50"),
                          F.expm1(F.col("log_pred") + F.col("high_error")).alias("s90"))
        return predict_quantiles(s, self.q_lo_adj, self.q_hi_adj, key)

    def save(self, path: str) -> None:
        spark = self.vocab.sparkSession
        self.point.prep.stages.write().save(f"{path}/preparation")
        self.point.trees.save(spark, f"{path}/point")
        self.errors.save(f"{path}/errors")
        self.vocab.write.parquet(f"{path}/vocab")
        self.encodings.write.parquet(f"{path}/encodings")
        fs = self.point.prep.feature_set
        meta = self.meta | {"numeric": fs.numeric, "categorical": fs.categorical, "q_lo_adj": self.q_lo_adj, "q_hi_adj": self.q_hi_adj}
        spark.createDataFrame([(json.dumps(meta),)], "value string").coalesce(1).write.text(f"{path}/meta.json")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ModelBundle:
        missing = [p for p in cls.PARTS if not _exists(spark, f"{path}/{p}")]
        if missing:
            raise FileNotFoundError(f"model bundle at {path} lacks {', '.join(missing)}")
        meta = json.loads(spark.read.text(f"{path}/meta.json").first()[0])
        prep = Preparation(PipelineModel.load(f"{path}/preparation"), FeatureSet(meta["numeric"], meta["categorical"]))
        return cls(PointModel(prep, BoostedForests.load(spark, f"{path}/point")), ResidualQuantiles.load(spark, f"{path}/errors"),
                   spark.read.parquet(f"{path}/vocab"), spark.read.parquet(f"{path}/encodings"), meta["q_lo_adj"], meta["q_hi_adj"], meta)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def feature_importance(model: PointModel, spark: SparkSession) -> DataFrame:
    """Share of total gain per feature, rounded to 4 decimals, largest first."""
    rows = list(zip(model.prep.feature_set.names, model.trees.importances()))
    total = sum(share for _, share in rows) or 1.0
    df = spark.createDataFrame([(name, share / total) for name, share in rows], "feature string, share double")
    return df.select("feature", F.round("share", 4).alias("share")).orderBy(F.desc("share"), "feature")


# ---------------------------------------------------------------- evaluation jobs


def predict_out_of_fold(rows: DataFrame, prep: Preparation, params: BoostParams, folds: int = 5, parallelism: int = 5) -> DataFrame:
    """(hhid, fold, label, log_label, features, log_pred): every training row scored by a model fitted without its fold.

    ``rows`` comes from ``fold_features``. Folds are independent Spark jobs and run from a small thread pool.
    """
    def one_fold(fold: int) -> DataFrame:
        vectors = in_order(prep.transform(fe.without_fold(rows, fold), "hhid", "fold"))
        trees = fit_forests(vectors.where(F.col("fold") != fold), validation_rows(), params, prep.max_bins)
        return materialize(trees.transform(vectors.where(F.col("fold") == fold)), "out-of-fold")

    with ThreadPoolExecutor(max_workers=min(parallelism, folds)) as pool:
        return reduce(DataFrame.unionByName, pool.map(one_fold, range(folds)))


def fold_metrics(scored: DataFrame) -> DataFrame:
    """Accuracy per fold, and a row with fold NULL for the mean over folds."""
    y, p = F.col("label"), F.expm1("log_pred")
    per_fold = scored.groupBy("fold").agg(
        F.count("*").alias("n_valid"), F.avg(F.abs(p - y)).alias("mae"), (F.avg(F.abs(p - y) / y) * 100).alias("mape_pct"),
        (1 - F.sum((p - y) ** 2) / (F.var_pop(y) * F.count("*"))).alias("r2"), F.lit(None).cast("double").alias("mae_std"))
    mean = per_fold.agg(F.lit(None).cast("int").alias("fold"), F.round(F.avg("n_valid")).cast("bigint").alias("n_valid"),
                        *[F.avg(c).alias(c) for c in ("mae", "mape_pct", "r2")], F.stddev_pop("mae").alias("mae_std"))
    return per_fold.unionByName(mean)


SEARCH_GRID = [(leaves, rate, rows) for leaves in (31, 63, 127) for rate in (0.05, 0.03) for rows in (40, 80)]


def grid_search(train_feats: DataFrame, base: BoostParams, folds: int = 3, fs: FeatureSet = FULL, parallelism: int = 8,
                salt: str = "fold") -> DataFrame:
    """Cross-validated raw-scale MAE of every setting, one row marked best.

    Rows are prepared once. Each fit is followed on its validation fold round by round and ends at its smallest error, so every setting
    gets as many trees as it needs.
    """
    prep = Preparation.fit(train_feats, fs)
    vectors = in_order(prep.transform(train_feats, "hhid")).withColumn("fold", md5_bucket(salted(salt, "hhid"), folds))
    bins = Bins.fit(vectors, prep.max_bins)

    def error(task: tuple) -> float:
        (leaves, rate, rows), fold = task
        params = BoostParams(**asdict(base) | {"num_leaves": leaves, "learning_rate": rate, "min_rows_per_leaf": rows})
        fit = ForestFit(vectors, F.col("fold") == fold, params, prep.max_bins, bins)
        while not fit.finished:
            fit.advance()
        fit.result()
        return float(min(fit.errors))

    tasks = [(setting, fold) for setting in SEARCH_GRID for fold in range(folds)]
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        errors = list(pool.map(error, tasks))
    means = [sum(errors[k:k + folds]) / folds for k in range(0, len(errors), folds)]
    best = means.index(min(means))
    return train_feats.sparkSession.createDataFrame(
        [(*setting, mae, k == best) for k, (setting, mae) in enumerate(zip(SEARCH_GRID, means))],
        "num_leaves int, learning_rate double, min_rows_per_leaf int, cv_mae double, is_best boolean")


@dataclass
class TrainingData:
    """A population split into sides, with everything fitted on the training side; each part is written once."""

    train: DataFrame
    test: DataFrame
    vocab: DataFrame
    encodings: DataFrame
    rows: DataFrame
    test_features: DataFrame

    @classmethod
    def of(cls, split: DataFrame, is_test: str = "is_test", folds: int = 5) -> TrainingData:
        split = materialize(split, "split")
        train, test = split.where(~F.col(is_test)), split.where(is_test)
        vocab = materialize(fe.fit_category_vocab(train), "vocabulary")
        encodings = materialize(fe.fit_target_encoding(train), "encodings")
        return cls(train, test, vocab, encodings, materialize(fe.fold_features(train, vocab, folds), "training-features"),
                   materialize(fe.build_features(test, vocab, encodings), "test-features"))

    @property
    def features(self) -> DataFrame:
        """Training rows, each encoded without its own fold."""
        return fe.without_fold(self.rows)


def fit_bundle(data: TrainingData, params: BoostParams, folds: int = 5) -> tuple[ModelBundle, DataFrame]:
    """The models without calibration, and the out-of-fold predictions that the interval was learnt from."""
    prep = Preparation.fit(data.features)
    scored = predict_out_of_fold(data.rows, prep, params, folds)
    vectors = in_order(prep.transform(data.features, "hhid"))
    point = PointModel(prep, fit_forests(vectors, validation_rows(), params, prep.max_bins))
    missed = scored.select("features", (F.col("log_label") - F.col("log_pred")).alias("error"))
    return ModelBundle(point, fit_residual_quantiles(missed, params, prep.max_bins), data.vocab, data.encodings), scored


@dataclass
class TrainResult:
    metrics: dict
    bundle: ModelBundle
    holdout: DataFrame


def train_price_model(population: DataFrame, params: BoostParams, out_dir: str, folds: int = 5,
                      test_share: float = 0.2, ledger_dir: str | None = None) -> TrainResult:
    """End-to-end encoded run: split, lookups on training rows, cross-validation, point model and interval,
    calibration on the holdout, bundle, holdout predictions and a ledger line."""
    from dwelling.sources.predictions import write_holdout

    t0 = time.time()
    data = TrainingData.of(fe.random_split(population, test_share), folds=folds)
    bundle, scored = fit_bundle(data, params, folds)
    cv = fold_metrics(scored).where(F.col("fold").isNull()).first()
    raw = bundle.score(data.test_features).join(data.test_features.select("hhid", F.col("label").alias("y_true")), "hhid")
    raw = materialize(raw.select("hhid", "y_true", F.col("p50").alias("y_pred"), "p10", "p90"), "holdout")
    calib = conformal_calibrate(raw.select("hhid", F.col("y_true").alias("y"), F.col("y_pred").alias("p50"),
                                           F.col("p10").alias("lo"), F.col("p90").alias("hi"))).first()
    bundle.q_lo_adj = float(calib["q_lo_adj"])
    bundle.q_hi_adj = float(calib["q_hi_adj"])
    m = metrics_row(raw).first()
    metrics = {
        "n_train": data.rows.count(), "n_test": int(m["n"]),
        "cv_mae": float(cv["mae"]), "cv_mae_std": float(cv["mae_std"]),
        "holdout_mae": float(m["mae"]), "holdout_rmse": float(m["rmse"]),
        "holdout_mape_pct": float(m["mape_pct"]), "holdout_r2": float(m["r2"]),
        "coverage_raw": float(calib["coverage_before"]), "coverage_calibrated": float(calib["coverage_after"]),
    }
    bundle.meta = {"params": asdict(params), "trees": bundle.point.trees.num_trees, "metrics": metrics}
    bundle.save(f"{out_dir}/bundle")
    write_holdout(raw, f"{out_dir}/holdout")
    metrics["seconds"] = time.time() - t0
    if ledger_dir:
        from dwelling.sources.ledger import append_run

        append_run(population.sparkSession, ledger_dir, {
            "exp_id": f"run-{int(t0)}", "model": "boosted", "features": "full+te", "split": "random",
            "n_features": len(ENCODED.names), "params": ledger_params(params, bundle.point.trees),
            **metrics, "interval_coverage_80": metrics["coverage_calibrated"],
        })
    return TrainResult(metrics, bundle, raw)


def ledger_params(params: BoostParams, trees: BoostedForests) -> dict:
    return {"num_leaves": params.num_leaves, "learning_rate": params.learning_rate, "min_child_samples": params.min_rows_per_leaf,
            "num_trees": trees.num_trees}


def out_of_time_evaluation(population: DataFrame, params: BoostParams, train_until: str, test_from: str,
                           excluded: tuple[str, ...], min_test: int, reference: DataFrame,
                           ledger_dir: str | None = None) -> DataFrame:
    """Fit on early listings, evaluate on late ones, compare with the latest reference run."""
    t0 = time.time()
    split = fe.time_split(population, train_until, test_from, excluded, min_test)
    data = TrainingData.of(split.withColumn("is_test", F.col("side") == "test"))
    model = fit_boosted(data.features, ENCODED, params)
    m = materialize(metrics_row(predict_raw(model, data.test_features)), "metrics")
    ref = reference.select(F.col("holdout_mae").alias("reference_mae"))
    out = m.crossJoin(ref.unionByName(
        population.sparkSession.createDataFrame([(None,)], "reference_mae double")).agg(
        F.max("reference_mae").alias("reference_mae")))
    out = out.select(
        F.lit(data.rows.count()).cast("bigint").alias("n_train"), F.col("n").alias("n_test"),
        F.col("mae").alias("holdout_mae"), F.col("mape_pct").alias("holdout_mape_pct"),
        F.col("r2").alias("holdout_r2"), "reference_mae",
        ((F.col("mae") / F.col("reference_mae") - 1) * 100.0).alias("mae_change_pct"),
    )
    if ledger_dir:
        from dwelling.sources.ledger import append_run

        r = out.first()
        append_run(population.sparkSession, ledger_dir, {
            "exp_id": f"oot-{int(t0)}", "model": "boosted", "features": "full+te", "split": "time",
            "time_train_until": train_until, "time_test_from": test_from, "n_features": len(ENCODED.names),
            "params": ledger_params(params, model.trees), "n_train": r["n_train"], "n_test": r["n_test"], "holdout_mae": r["holdout_mae"],
            "holdout_mape_pct": r["holdout_mape_pct"], "holdout_r2": r["holdout_r2"],
            "seconds": time.time() - t0,
        })
    return out


# ---------------------------------------------------------------- table-folder jobs


def _population(spark: SparkSession, tables_dir: str) -> DataFrame:
    from dwelling.sources.tables import TableSet

    return fe.modelling_population(TableSet(spark, tables_dir).listings)


def _data(spark: SparkSession, tables_dir: str) -> TrainingData:
    return TrainingData.of(fe.random_split(_population(spark, tables_dir)))


def run_linear_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    data = _data(spark, tables_dir)
    return predict_linear(fit_linear(data.features), data.test_features)


def run_boosted_price_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    data = _data(spark, tables_dir)
    return predict_raw(fit_boosted(data.features), data.test_features)


def run_cross_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    data = _data(spark, tables_dir)
    return fold_metrics(predict_out_of_fold(data.rows, Preparation.fit(data.features), BoostParams()))


def run_grid_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    return grid_search(_data(spark, tables_dir).features, BoostParams())


def run_quantile_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    data = _data(spark, tables_dir)
    bundle, _ = fit_bundle(data, BoostParams())
    truth = data.test_features.select("hhid", F.col("label").alias("y_true"))
    return truth.join(bundle.score(data.test_features), "hhid")


def run_feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feature_importance(fit_boosted(_data(spark, tables_dir).features), spark)


def run_train_price_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = work_dir(spark, "training")
    res = train_price_model(_population(spark, tables_dir), BoostParams(), out, ledger_dir=f"{out}/ledger")
    cols = ["n_train", "n_test", "cv_mae", "cv_mae_std", "holdout_mae", "holdout_rmse", "holdout_mape_pct",
            "holdout_r2", "coverage_raw", "coverage_calibrated", "seconds"]
    schema = ", ".join(f"{c} {'bigint' if c.startswith('n_') else 'double'}" for c in cols)
    return spark.createDataFrame([tuple(res.metrics[c] for c in cols)], schema)


def run_out_of_time_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    from dwelling.plans.monitoring import latest_reference_run, parse_ledger
    from dwelling.sources.tables import read_table

    ref = latest_reference_run(parse_ledger(read_table(spark, tables_dir, "ledger_lines")))
    return out_of_time_evaluation(_population(spark, tables_dir), BoostParams(), "2023-09-30", "2024-01-01",
                                  config.TIME_EXCLUDED_DATES, 100, ref,
                                  ledger_dir=work_dir(spark, "oot-ledger"))


def run_model_bundle_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train a bundle, save it, load it back and score the test rows with both."""
    out = work_dir(spark, "bundle")
    population = _population(spark, tables_dir)
    res = train_price_model(population, BoostParams(), out)
    loaded = ModelBundle.load(spark, f"{out}/bundle")
    test = fe.random_split(population).where("is_test")
    a = res.bundle.score(res.bundle.features_of(test)).select(
        "hhid", *[F.col(c).alias(f"{c}_saved") for c in ("p10", "p50", "p90")])
    b = loaded.score(loaded.features_of(test))
    joined = a.join(b, "hhid")
    same = (F.col("p10") == F.col("p10_saved")) & (F.col("p50") == F.col("p50_saved")) & (F.col("p90") == F.col("p90_saved"))
    return joined.select("hhid", "p10", "p50", "p90", same.alias("identical"))
