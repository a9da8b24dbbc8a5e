"""Shared fixtures: one local Spark session and the folder of test tables.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1``.
"""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from dwelling.session import apply_recommended_conf


def data_dir() -> str:
    path = os.environ.get("TEST_DATA_DIR")
    if not path:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return path


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("dwelling-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .getOrCreate()
    )
    apply_recommended_conf(session)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def sf_tiny() -> str:
    return os.path.join(data_dir(), "sf0.001")


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def rows_of(df, columns=None):
    pdf = df.toPandas() if hasattr(df, "toPandas") else df
    cols = list(columns or pdf.columns)
    out = []
    for rec in pdf[cols].itertuples(index=False):
        out.append(tuple(None if (x is None or (isinstance(x, float) and math.isnan(x))) else x for x in rec))
    return cols, out


def assert_same_rows(actual, expected, digits: int = 6, tol: float = 1e-6):
    """Compare two lists of tuples as bags, floats within ``tol`` relative tolerance."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"

    def key(r):
        return tuple((0, "") if x is None else (1, str(_norm(x, 2))) for x in r)

    a = sorted(actual, key=key)
    e = sorted(expected, key=key)
    for ra, re_ in zip(a, e):
        for x, y in zip(ra, re_):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (ra, re_)
                else:
                    assert math.isclose(float(x), float(y), rel_tol=tol, abs_tol=10 ** -digits), (ra, re_)
            else:
                if hasattr(x, "item"):
                    x = x.item()
                if hasattr(y, "item"):
                    y = y.item()
                assert x == y, (ra, re_)
