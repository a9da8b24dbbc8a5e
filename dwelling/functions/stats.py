"""Distribution tails and hashing used by tests and splits, as column expressions.

Spark has no gamma or error function among its built-ins; ``reflect`` reaches the
Commons Math routines bundled with Spark. They are applied to aggregated rows
(one per experiment or segment), not to raw events.
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

from dwelling.functions.text import col_of


def chi2_sf(chi2: Column | str, dof: Column | str) -> Column:
    """Upper tail P(X ≥ chi2) of a chi-square distribution with ``dof`` degrees of freedom."""
    x = col_of(chi2).cast("double")
    k = col_of(dof).cast("double")
    q = F.reflect(
        F.lit("org.apache.commons.math3.special.Gamma"),
        F.lit("regularizedGammaQ"),
        k / 2.0,
        x / 2.0,
    ).cast("double")
    return F.when(x.isNotNull() & k.isNotNull() & (k > 0), F.when(x <= 0, F.lit(1.0)).otherwise(q))


def normal_two_sided_p(z: Column | str) -> Column:
    """2 × (1 − Φ(|z|)) = erfc(|z| / √2)."""
    zz = F.abs(col_of(z).cast("double"))
    return F.when(
        zz.isNotNull(),
        F.reflect(F.lit("org.apache.commons.math3.special.Erf"), F.lit("erfc"), zz / F.lit(2 ** 0.5)).cast("double"),
    )


def normal_quantile(p: float) -> float:
    """Standard normal quantile of a parameter (not of data)."""
    return NormalDist().inv_cdf(p)


def md5_unit(text: Column) -> Column:
    """The first 8 hex digits of md5(text) as an unsigned integer divided by 2^32, in [0, 1)."""
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / F.lit(float(2 ** 32))


def md5_bucket(text: Column, buckets: int) -> Column:
    """The first 8 hex digits of md5(text) as an unsigned integer, modulo ``buckets``."""
    return (F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint") % F.lit(buckets)).cast("int")


def md5_is_odd(text: Column) -> Column:
    """Whether md5(text), read as an integer, is odd (its last hex digit is odd)."""
    return (F.conv(F.substring(F.md5(text), 32, 1), 16, 10).cast("int") % 2) == 1


def salted(salt: str, key: Column | str) -> Column:
    """``salt:key`` with the key written in decimal or as text."""
    return F.concat(F.lit(f"{salt}:"), col_of(key).cast("string"))
