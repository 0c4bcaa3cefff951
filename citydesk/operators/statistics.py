"""Correlations, rank tests and normality checks for daily series.

All series in a table are processed in one grouped plan. Each group is one series, bounded by the number of days rather
than by request volume, so ranks use ordinary window functions. The rank test also supports request-level data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citydesk.functions.distributions import (
    correlation_p_value,
    normal_quantile,
    normal_upper_tail,
)
from citydesk.functions.rank_sums import exact_p_value, is_exact_test_feasible
from citydesk.operators.ranking import running_totals, global_window

SIGNIFICANCE = 0.05
# The normal approximation is unreliable for samples of this size or smaller.
SMALL_SAMPLE_SIZE = 8
# 100 years of daily observations.
MAX_SERIES_LENGTH = 36_525
_PERFECT_CORRELATION_THRESHOLD = 1 - 1e-14


def _pearson(x: str, y: str) -> Column:
    """Like ``corr``, but return null instead of failing on a constant column, and exactly +/-1 for collinear data."""
    r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(
        has_variance,
        F.when(F.abs(r) > _PERFECT_CORRELATION_THRESHOLD, F.signum(r)).otherwise(r),
    )


def _average_rank(column: str, group_cols: Sequence[str]) -> Column:
    window = Window.partitionBy(*group_cols).orderBy(F.col(column).asc_nulls_last())
    return F.when(
        F.col(column).isNotNull(),
        (F.rank().over(window) + F.count(column).over(window)) / 2,
    )


def correlate(pairs: DataFrame, x: str, y: str, group_cols: Sequence[str]) -> DataFrame:
    """Compute per-group Pearson and Spearman correlations, p-values and a linear fit of y on x, over non-null pairs."""
    is_complete = F.col(x).isNotNull() & F.col(y).isNotNull()
    ranked = pairs.select(
        *group_cols,
        F.when(is_complete, F.col(x)).alias("_x"),
        F.when(is_complete, F.col(y)).alias("_y"),
    ).withColumns(
        {
            "_x_rank": _average_rank("_x", group_cols),
            "_y_rank": _average_rank("_y", group_cols),
        }
    )
    has_enough_points = F.count("_x") > 2
    fitted = ranked.groupBy(*group_cols).agg(
        F.count("_x").alias("n_days"),
        _pearson("_x", "_y").alias("pearson"),
        _pearson("_x_rank", "_y_rank").alias("spearman"),
        F.when(has_enough_points, F.regr_slope("_y", "_x")).alias("slope"),
        F.when(has_enough_points, F.regr_intercept("_y", "_x")).alias("intercept"),
    )
    return fitted.withColumns(
        {
            f"{method}_p": correlation_p_value(F.col(method), F.col("n_days"))
            for method in ("pearson", "spearman")
        }
    )


def mann_whitney(
    samples: DataFrame,
    value_col: str,
    is_control: Column,
    group_cols: Sequence[str],
    exact: bool = False,
    largest_group: int | None = MAX_SERIES_LENGTH,
) -> DataFrame:
    """Run a two-sided Mann-Whitney U test of control against non-control rows, for each group that has both.

    ``u_statistic`` refers to the control sample. The normal approximation is corrected for ties and continuity. Null
    values are excluded. Pass ``largest_group=None`` to distribute the ranking of each group across tasks.

    ``exact`` adds ``has_ties`` and ``p_exact``, the exact permutation p-value. When available, it is also used as
    ``p_value`` if either sample is small and there are no ties.
    """
    value_counts = (
        samples.filter(F.isnotnull(value_col))
        .groupBy(*group_cols, value_col)
        .agg(
            F.count_if(is_control).alias("control"),
            F.count_if(~is_control).alias("other"),
        )
    )
    control, other = F.col("control"), F.col("other")
    # Collect a group's values into one row only if it is small enough for the exact test.
    tie_entry = F.when(
        is_exact_test_feasible("control_total", "other_total"),
        F.struct(value_col, (control + other).alias("n")),
    )
    stats = (
        running_totals(
            value_counts, [value_col], ["control", "other"], group_cols, largest_group
        )
        .groupBy(*group_cols)
        .agg(
            F.sum(control).alias("n_control"),
            F.sum(other).alias("n_other"),
            F.try_divide(F.sum(control * F.col(value_col)), F.sum(control)).alias(
                "mean_control"
            ),
            F.try_divide(F.sum(other * F.col(value_col)), F.sum(other)).alias(
                "mean_other"
            ),
            F.sum(control * (F.col("other_so_far") - other / 2)).alias("u_statistic"),
            F.sum(F.pow(control + other, 3) - (control + other)).alias("ties"),
            F.sort_array(F.collect_list(tie_entry))["n"].alias("tie_sizes"),
        )
        .filter("n_control > 0 AND n_other > 0")
    )
    n_control, n_other = (
        F.col(column).cast("double") for column in ("n_control", "n_other")
    )
    n_pairs = n_control * n_other
    n = n_control + n_other
    variance = n_pairs / 12 * (n + 1 - F.col("ties") / (n * (n - 1)))
    z = F.try_divide(F.abs(F.col("u_statistic") - n_pairs / 2) - 0.5, F.sqrt(variance))
    # Zero variance produces a null, which ``least`` ignores, so identical samples get a p-value of 1.
    p_value = F.least(2 * normal_upper_tail(z), F.lit(1.0))
    if exact:
        p_exact = exact_p_value(
            F.col("tie_sizes"), F.col("n_control"), F.col("u_statistic")
        )
        stats = stats.withColumns({"has_ties": F.col("ties") > 0, "p_exact": p_exact})
        use_exact = ~F.col("has_ties") & (
            F.least("n_control", "n_other") <= SMALL_SAMPLE_SIZE
        )
        p_value = F.coalesce(F.when(use_exact, F.col("p_exact")), p_value)
    results = stats.withColumn("p_value", p_value).drop("ties", "tie_sizes")
    return results.withColumn("significant", F.col("p_value") < SIGNIFICANCE)


def normal_scores(
    daily_df: DataFrame, value_col: str, tiebreaker_col: str
) -> DataFrame:
    """Add the columns for a normal probability plot: ``value_rank``, ``normal_quantile`` and the fitted line.

    Plotting positions are Filliben's (1975) estimates of the medians of uniform order statistics.
    """
    full_window = global_window()
    ranked = daily_df.withColumns(
        {
            "value_rank": F.row_number()
            .over(global_window().orderBy(F.round(value_col, 6), tiebreaker_col))
            .cast("bigint"),
            "_n": F.count("*").over(full_window),
        }
    )
    i, n = F.col("value_rank"), F.col("_n")
    last_position = F.pow(0.5, 1 / n)
    position = (
        F.when(i == n, last_position)
        .when(i == 1, 1 - last_position)
        .otherwise((i - 0.3175) / (n + 0.365))
    )
    return (
        ranked.withColumn("normal_quantile", F.round(normal_quantile(position), 9))
        .withColumns(
            {
                "slope": F.regr_slope(value_col, "normal_quantile").over(full_window),
                "intercept": F.regr_intercept(value_col, "normal_quantile").over(
                    full_window
                ),
            }
        )
        .drop("_n")
    )
