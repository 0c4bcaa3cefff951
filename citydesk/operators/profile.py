"""Exact column-level data profiling."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citydesk.functions.numeric import nan_to_null

_FLOAT_TYPES = ("float", "double")
_TEMPORAL_TYPES = ("date", "timestamp", "timestamp_ntz")


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's row, missing (null or NaN) and distinct counts, plus the date range of temporal columns.

    Each column has its own branch of the query plan, which scans and shuffles only that column.
    """
    return reduce(
        DataFrame.unionByName,
        [_profile_column(df, name, dtype) for name, dtype in df.dtypes],
    )


def _profile_column(df: DataFrame, name: str, dtype: str) -> DataFrame:
    value_counts = df.groupBy(
        (nan_to_null(name) if dtype in _FLOAT_TYPES else F.col(name)).alias("value")
    ).count()
    day = (F.col("value") if dtype in _TEMPORAL_TYPES else F.lit(None)).cast("date")
    n_rows = F.coalesce(F.sum("count"), F.lit(0))
    n_missing = F.coalesce(
        F.sum(F.when(F.col("value").isNull(), F.col("count"))), F.lit(0)
    )
    return value_counts.agg(
        F.lit(name).alias("column_name"),
        n_rows.alias("n_rows"),
        n_missing.alias("n_missing"),
        F.try_divide(n_missing, n_rows).alias("missing_share"),
        F.count("value").alias("n_distinct"),
        F.min(day).alias("first_day"),
        F.max(day).alias("last_day"),
    )
