"""Exact quantiles and summary statistics for numeric columns of any size.

``percentile`` collects every distinct value of a column in a single task. This module instead computes value counts
first, then a distributed running sum of the counts in value order.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citydesk.functions.numeric import ratio_or_zero
from citydesk.operators.ranking import running_totals
from citydesk.operators.reshape import map_in_tables, melted_column_name, numbered_rows
from citydesk.session import materialize

BYTES_AT_ONCE = 2**25


def interpolated_quantile(
    value: Column, cumulative_count: Column, n: Column, q: float
) -> Column:
    """Return an aggregate that interpolates the ``q`` quantile of ``n`` values from inclusive cumulative counts."""
    position = (n - 1) * q
    lower = F.min(F.when(cumulative_count > F.floor(position), value))
    upper = F.min(F.when(cumulative_count > F.ceil(position), value))
    return lower + (upper - lower) * F.max(position - F.floor(position))


def quantiles_from_counts(
    counts: DataFrame, quantiles: Mapping[str, float], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute linearly interpolated quantiles from one row per group and distinct ``value`` with its ``count``.

    ``counts`` is scanned more than once.
    """
    non_null_counts = counts.filter(F.col("value").isNotNull())
    cumulative_counts = running_totals(
        non_null_counts, ["value"], ["count"], group_cols, largest_group=counts.count()
    )
    quantile_args = F.col("value"), F.col("count_so_far"), F.col("count_total")
    return cumulative_counts.groupBy(*group_cols).agg(
        *[
            interpolated_quantile(*quantile_args, q).alias(name)
            for name, q in quantiles.items()
        ]
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each ``value``, including null, per ``column_index``. Pre-aggregates in Arrow to avoid exploding rows."""

    def count_values(table: pa.Table) -> Iterator[pa.RecordBatch]:
        for index, column in enumerate(table.columns):
            values, counts = column.value_counts().flatten()
            indices = np.full(len(values), index, np.int32)
            yield pa.record_batch(
                {"column_index": indices, "value": values, "count": counts}
            )

    numeric_df = df.select(
        [
            F.col(column).cast("double").alias(f"_{index}")
            for index, column in enumerate(columns)
        ]
    )
    partial_counts = map_in_tables(
        numeric_df,
        count_values,
        "column_index int, value double, count bigint",
        BYTES_AT_ONCE,
    )
    return partial_counts.groupBy("column_index", "value").agg(
        F.sum("count").alias("count")
    )


def summarize(
    df: DataFrame, columns: Sequence[str], quantiles: Mapping[str, float] | None = None
) -> DataFrame:
    """Return one row per column, even for empty input: row and null counts, median, quantiles, moments, min and max.

    Quantiles ignore nulls. The mean and standard deviations are computed with nulls imputed to the median.
    """
    quantiles = {"median_value": 0.5, **(quantiles or {})}
    counts = materialize(value_counts(df, columns))
    quantiles_df = quantiles_from_counts(
        counts, {**quantiles, "min_value": 0.0, "max_value": 1.0}, ["column_index"]
    )

    # Take moments about the median (within one standard deviation of the mean) to avoid catastrophic cancellation.
    # Sum as decimals so that the last digit, and hence any tree fitted on scaled values, is independent of row order.
    value_range = F.col("max_value") - F.col("min_value")
    scaled_offset = ratio_or_zero(F.col("value") - F.col("median_value"), value_range)
    n = F.sum("count")
    offset_sum, offset_sq_sum = (
        F.sum((F.col("count") * term).cast("decimal(38,22)")).cast("double")
        for term in (scaled_offset, scaled_offset * scaled_offset)
    )
    sum_of_squares = F.greatest(offset_sq_sum - offset_sum * offset_sum / n, F.lit(0.0))
    stats = (
        counts.join(F.broadcast(quantiles_df), "column_index", "left")
        .groupBy(*quantiles_df.columns)
        .agg(
            n.alias("n_rows"),
            F.sum(F.when(F.col("value").isNull(), F.col("count"))).alias("n_missing"),
            (F.col("median_value") + value_range * offset_sum / n).alias("mean_value"),
            (value_range * F.sqrt(sum_of_squares / n)).alias("sd_population"),
            (value_range * F.sqrt(F.try_divide(sum_of_squares, n - 1))).alias(
                "sd_sample"
            ),
        )
    )
    output_cols = [
        "n_rows",
        "n_missing",
        *quantiles,
        "mean_value",
        "sd_population",
        "sd_sample",
        "min_value",
        "max_value",
    ]
    return (
        numbered_rows(df.sparkSession, len(columns), "column_index")
        .join(F.broadcast(stats), "column_index", "left")
        .fillna(0, ["n_rows", "n_missing"])
        .select(melted_column_name(columns).alias("column_name"), *output_cols)
    )
