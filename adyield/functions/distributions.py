"""Tails and quantiles of Student's t and the F distribution, for regression inference.

Computed by Apache Commons Math, which Spark ships, in the driver's JVM for a
handful of coefficients.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession


def _distributions():
    spark = SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()
    return spark.sparkContext._jvm.org.apache.commons.math3.distribution


def t_sf2(t: float, df: float) -> float:
    """Two-sided tail probability P(|T| > |t|) with ``df`` degrees of freedom."""
    if math.isnan(t):
        return float("nan")
    return 2.0 * _distributions().TDistribution(float(df)).cumulativeProbability(-abs(float(t)))


def t_ppf(q: float, df: float) -> float:
    """Value below which a share ``q`` of Student's t lies; ``q`` is strictly between 0 and 1."""
    if not 0.0 < q < 1.0:
        raise ValueError("q must lie strictly between 0 and 1")
    return _distributions().TDistribution(None, float(df), 1e-14).inverseCumulativeProbability(float(q))


def f_sf(f: float, d1: float, d2: float) -> float:
    """Upper tail P(F > f), taken as the lower tail of 1 / F so that small values keep their digits."""
    if math.isnan(f):
        return float("nan")
    if f <= 0.0:
        return 1.0
    return _distributions().FDistribution(float(d2), float(d1)).cumulativeProbability(1.0 / float(f))
