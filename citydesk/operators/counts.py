"""Operations on count tables: rollups, most frequent values and zero-filling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COUNT = "n_requests"


def total_by(counts: DataFrame, *keys: str | Column) -> DataFrame:
    """Roll up the counts to the given grouping keys."""
    return counts.groupBy(*keys).agg(F.sum(COUNT).alias(COUNT))


def top_values(counts: DataFrame, column: str, n: int) -> DataFrame:
    """Return the top ``n`` non-null values by descending total count, breaking ties by ascending value."""
    return (
        total_by(counts.filter(F.col(column).isNotNull()), column)
        .orderBy(F.desc(COUNT), column)
        .limit(n)
    )


def fill_zeros(
    counts: DataFrame, group_cols: Sequence[str], column: str, domain: Column
) -> DataFrame:
    """Add a zero-count row for each value of the ``domain`` array that is missing from a group.

    ``counts`` must have at most one row per group and domain value, so the domain size bounds each collected list.
    """
    observed_counts = F.collect_list(F.struct(column, COUNT))
    zero_counts = F.transform(
        F.array_except(domain, F.col("_seen")[column]),
        lambda value: F.struct(
            value.alias(column), F.lit(0).cast("bigint").alias(COUNT)
        ),
    )
    return (
        counts.groupBy(*group_cols)
        .agg(observed_counts.alias("_seen"))
        .select(*group_cols, F.inline(F.concat("_seen", zero_counts)))
    )
