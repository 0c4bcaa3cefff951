"""Exact ranks and running sums over groups of any size.

A window function sorts each group in a single task. This module instead range-partitions rows by sort order, sums
each partition in its own task, and propagates only the subtotals to later partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from citydesk.session import materialize, count_read_tasks

ROWS_PER_WINDOW = 250_000


def running_totals(
    df: DataFrame,
    order_cols: Sequence[str | Column],
    sum_cols: Sequence[str],
    group_cols: Sequence[str] = (),
    largest_group: int | None = None,
) -> DataFrame:
    """Add ``<column>_so_far`` (inclusive running sum) and ``<column>_total`` (group total) for each of ``sum_cols``.

    ``order_cols`` must uniquely order the rows of a group, which also lets runs of equal values span partitions.
    ``largest_group`` is a known upper bound on the rows per group; if it is small enough, a plain window is used.
    """
    if largest_group is not None and largest_group <= ROWS_PER_WINDOW:
        running_window = (
            Window.partitionBy(*group_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        full_window = running_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return df.select(
            "*",
            *[
                F.sum(column).over(running_window).alias(f"{column}_so_far")
                for column in sum_cols
            ],
            *[
                F.sum(column).over(full_window).alias(f"{column}_total")
                for column in sum_cols
            ],
        )

    # Range boundaries are sampled, so materialize once to give both plan branches the same partitioning.
    partitioned = materialize(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            "_range", F.spark_partition_id()
        )
    )

    subtotal_window = Window.partitionBy(*group_cols).orderBy("_range")
    preceding_window = subtotal_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = subtotal_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    subtotals = partitioned.groupBy(*group_cols, "_range").agg(
        *[F.sum(column).alias(column) for column in sum_cols]
    )
    offsets = subtotals.select(
        *group_cols,
        "_range",
        F.lit(True).alias("_carried"),
        *[F.sum(column).over(preceding_window).alias(column) for column in sum_cols],
        *[
            F.sum(column).over(full_window).alias(f"{column}_total")
            for column in sum_cols
        ],
    )

    # Sort the offset row first so each partition's running sum starts from the total of the preceding partitions.
    running_window = (
        Window.partitionBy("_range", *group_cols)
        .orderBy(F.col("_carried").desc_nulls_last(), *order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        partitioned.unionByName(offsets, allowMissingColumns=True)
        .repartitionById(count_read_tasks(partitioned), "_range")
        .select(
            *df.columns,
            "_carried",
            *[
                F.sum(column).over(running_window).alias(f"{column}_so_far")
                for column in sum_cols
            ],
            *[
                F.first(f"{column}_total").over(running_window).alias(f"{column}_total")
                for column in sum_cols
            ],
        )
        .filter(F.col("_carried").isNull())
        .drop("_carried")
    )


def rank_rows(
    df: DataFrame,
    order_cols: Sequence[str | Column],
    group_cols: Sequence[str] = (),
    largest_group: int | None = None,
) -> DataFrame:
    """Add ``position`` (1-based row number per group) and ``group_size``. See :func:`running_totals` for arguments."""
    ranked = running_totals(
        df.withColumn("_one", F.lit(1)), order_cols, ["_one"], group_cols, largest_group
    )
    return ranked.drop("_one").withColumnsRenamed(
        {"_one_so_far": "position", "_one_total": "group_size"}
    )


def global_window() -> WindowSpec:
    """Return a single-partition window. Use only on bounded aggregates, such as one row per day, cell or territory."""
    return Window.partitionBy()


def place(*order_cols: str | Column, within: Sequence[str] = ()) -> Column:
    """Return the 1-based row number in a small, aggregated report. Use :func:`rank_rows` for fact tables."""
    return F.row_number().over(Window.partitionBy(*within).orderBy(*order_cols))


def get_latest_records(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the full row with the highest ``version_cols`` for each key, plus any per-key ``aggregates``.

    Partial aggregation reduces keys with many versions before the shuffle. An aggregate with the same name as an
    input column replaces that column.
    """
    value_cols = [column for column in df.columns if column not in keys]
    latest = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.struct(*version_cols)).alias("_winner"),
        *aggregates,
    )
    unpacked_cols = {
        column: F.col("_winner")[column]
        for column in value_cols
        if column not in latest.columns
    }
    return latest.withColumns(unpacked_cols).drop("_winner")
