"""Price models: laws of every training job on the small tables, with few trees so that they run quickly."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from dwelling.plans import  features, models
from dwelling.session import materialize
from dwelling.sources.predictions import read_holdout
from dwelling.sources.tables import TableSet


@pytest.fixture(scope="module")
def population(spark, sf_small):
    return materialize(features.modelling_population(TableSet(spark, sf_small).listings), "population")


@pytest.fixture(scope="module")
def data(population):
    return models.TrainingData.of(features.random_split(population))


def mean_error_of_the_mean(train, test):
    mean = train.agg(F.avg("unit_price")).first()[0]
    return test.agg(F.avg(F.abs(F.col("unit_price") - mean))).first()[0]


def test_encodings_without_a_fold_equal_a_plain_version(spark):
    rows = [(i, f"e{i % 3}" if i % 4 else None, "b", float(1000 + 37 * i)) for i in range(60)]
    frame = spark.createDataFrame(rows, "hhid long, community string, bizcircle string, unit_price double")
    found = features.with_fold_encodings(frame, folds=3).collect()
    fold = {r.hhid: r.fold for r in found}
    for row in found:
        for left_out in range(3):
            others = [(c, y) for i, c, _, y in rows if fold[i] not in (row.fold, left_out)]
            prior = sum(y for _, y in others) / len(others)
            same = [y for c, y in others if c == row.community and c is not None]
            expected = (sum(same) + 20 * prior) / (len(same) + 20) if same else prior
            assert abs(row.te_community_without[left_out] - expected) < 1e-6


def test_linear_baseline_beats_the_mean(data):
    scored = models.predict_linear(models.fit_linear(data.features), data.test_features)
    assert models.metrics_row(scored).first()["mae"] < mean_error_of_the_mean(data.train, data.test)
