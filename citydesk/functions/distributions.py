"""Tail probabilities and quantiles, computed with the Commons Math special functions that ship with Spark."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_PROBABILITY = 1e-300


def _call_special_function(class_name: str, method: str, *args: Column) -> Column:
    java_class = F.lit(f"org.apache.commons.math3.special.{class_name}")
    return F.java_method(
        java_class, F.lit(method), *[arg.cast("double") for arg in args]
    ).cast("double")


def normal_upper_tail(z: Column) -> Column:
    """Return the standard normal survival function, P(Z > z)."""
    return F.when(
        z.isNotNull(), _call_special_function("Erf", "erfc", z / math.sqrt(2)) / 2
    )


def normal_quantile(probability: Column) -> Column:
    """Return the standard normal quantile (inverse CDF) for the given probability."""
    return F.when(
        probability.isNotNull(),
        _call_special_function("Erf", "erfInv", 2 * probability - 1) * math.sqrt(2),
    )


def correlation_p_value(r: Column, n: Column) -> Column:
    """Return the two-sided t-test p-value for correlation ``r`` over ``n`` pairs, or null if ``n`` is less than 3."""
    p_value = _call_special_function(
        "Beta", "regularizedBeta", (1 - r) * (1 + r), (n - 2) / 2, F.lit(0.5)
    )
    return F.when(
        r.isNotNull() & (n > 2),
        F.when(p_value < MIN_PROBABILITY, 0.0).otherwise(p_value),
    )
