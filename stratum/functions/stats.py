"""Distribution tails for final test statistics.

The normal and chi-square tails also come as columns, so a result DataFrame
stays lazy. Student's t and F tails belong to fitted models, whose few
statistics are on Spark's driver; the mathematics library that ships with
Spark computes them there.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType


def norm_two_sided(z: float) -> float:
    """Two-sided p-value of the standard normal."""
    return math.erfc(abs(z) / math.sqrt(2.0))


def chi2_sf(x: float, df: float) -> float:
    """Upper tail of the chi-square distribution with a whole number of degrees of freedom.

    One degree has a normal tail and two an exponential one; every two further
    degrees add one positive term.
    """
    if math.isnan(x) or math.isnan(df) or df <= 0:
        return math.nan
    if x <= 0:
        return 1.0
    half, odd = x / 2.0, int(df) % 2
    tail = math.erfc(math.sqrt(half)) if odd else math.exp(-half)
    powers = (k + (0.5 if odd else 1.0) for k in range((int(df) - 1) // 2))
    return tail + sum(math.exp(p * math.log(half) - half - math.lgamma(p + 1.0)) for p in powers)


def _distribution(name: str, *degrees: float):
    context = SparkContext.getOrCreate()
    return getattr(context._jvm.org.apache.commons.math3.distribution, name)(*map(float, degrees))


def t_two_sided(t: float, df: float) -> float:
    """Two-sided p-value of Student's t."""
    if df <= 0 or math.isnan(t):
        return math.nan
    return 2.0 * _distribution("TDistribution", df).cumulativeProbability(-abs(float(t)))


def t_quantile(p: float, df: float) -> float:
    """Quantile of Student's t."""
    return _distribution("TDistribution", df).inverseCumulativeProbability(float(p))


def f_sf(f: float, d1: float, d2: float) -> float:
    """Upper tail of the F distribution, as the lower tail of 1 / f, which keeps small values exact."""
    if math.isnan(f) or d1 <= 0 or d2 <= 0:
        return math.nan
    return _distribution("FDistribution", d2, d1).cumulativeProbability(1.0 / float(f)) if f > 0 else 1.0


@F.pandas_udf(DoubleType())
def _normal_udf(z: pd.Series) -> pd.Series:
    return z.map(norm_two_sided).astype("float64")


@F.pandas_udf(DoubleType())
def _chi2_udf(x: pd.Series, df: pd.Series) -> pd.Series:
    return pd.Series([chi2_sf(*pair) for pair in zip(x, df)], dtype="float64")


def normal_two_sided_p(z: Column) -> Column:
    return _normal_udf(z.cast("double"))


def chi2_upper_p(x: Column, df: Column) -> Column:
    return _chi2_udf(x.cast("double"), df.cast("double"))
