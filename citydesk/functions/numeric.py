"""Numeric expressions with explicit handling of nulls, NaN and zero-width ranges."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def double(value: float | None) -> Column:
    """Return a double literal, or a typed null for ``None``."""
    return F.lit(value).cast("double")


def nan_to_null(column: str) -> Column:
    """Replace NaN with null. Use this before comparisons, because Spark orders NaN above every number."""
    return F.when(~F.isnan(column), F.col(column))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is zero or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def fast_round(value: Column, decimals: int = 9) -> Column:
    """Round values to remove floating-point noise before ranking or binning.

    Uses plain arithmetic because ``round`` allocates a decimal per row, which dominates the cost of a large fan-out.
    """
    scale = 10.0**decimals
    return F.floor(value * scale + 0.5) / scale


def min_max_scale(
    value: Column, low: float | None, high: float | None, constant: float = 0.5
) -> Column:
    """Scale ``[low, high]`` to [0, 1] without clipping. Equal bounds give ``constant``; a missing bound gives null."""
    if low is None or high is None:
        return double(None)
    if low == high:
        return double(constant)
    return (value - low) / (high - low)
