"""Effects of holidays and extreme weather on request volume and time to resolution."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citydesk.demand.daily import top_types
from citydesk.functions.dates import month_start
from citydesk.functions.outcome import days_to_close, is_closed
from citydesk.functions.text import fill_unknown
from citydesk.operators.counts import COUNT, total_by
from citydesk.operators.histograms import box_stats
from citydesk.operators.ranking import global_window
from citydesk.operators.statistics import MAX_SERIES_LENGTH, mann_whitney
from citydesk.session import materialize
from citydesk.sources.tables import deduplicate_requests

# Holidays with extreme weather are excluded because they would confound the two effects.
TESTED_CLASSES = ["holiday", "extreme"]


def compare_with_normal_days(
    observations: DataFrame,
    keys: Sequence[str] = (),
    exact: bool = False,
    value: str = COUNT,
    largest_group: int | None = MAX_SERIES_LENGTH,
) -> DataFrame:
    """Run Mann-Whitney tests of ``value`` on holidays and extreme days against normal days, grouped by ``keys``."""
    is_normal = F.col("day_class") == "normal"
    comparison_classes = F.when(is_normal, F.lit(TESTED_CLASSES)).otherwise(
        F.array("day_class")
    )
    samples = observations.select(
        *keys,
        value,
        is_normal.alias("_normal"),
        F.explode(comparison_classes).alias("day_class"),
    )
    results = mann_whitney(
        samples, value, F.col("_normal"), [*keys, "day_class"], exact, largest_group
    )
    return results.withColumnsRenamed(
        {
            "n_control": "n_normal",
            "n_other": "n_special",
            "mean_control": "mean_normal",
            "mean_other": "mean_special",
        }
    )


def compare_types_with_normal_days(
    type_series: DataFrame, classified_days: DataFrame
) -> DataFrame:
    """Run :func:`compare_with_normal_days` on each request type's daily volume."""
    return compare_with_normal_days(
        type_series.join(F.broadcast(classified_days), "demand_date"), ["request_type"]
    )


def compare_within_months(daily: DataFrame) -> DataFrame:
    """Compare special and normal days by month to control for seasonality. The small samples require exact tests."""
    with_month = daily.withColumn("month_start", month_start(F.col("demand_date")))
    return compare_with_normal_days(with_month, ["month_start"], exact=True).drop(
        "mean_normal", "mean_special"
    )


def compare_closing_times(
    requests: DataFrame, classified_days: DataFrame, group_col: str = "agency"
) -> DataFrame:
    """Compare days to close between closed requests opened on special and normal days, grouped by ``group_col``.

    With millions of requests nearly any difference is significant, so ``slower_share`` reports the effect size: the
    probability that a special-day request took longer than a normal-day one, with ties counted as half. Requests
    opened on days without weather data have no day class and are excluded.
    """
    opened_on = F.col("opened_at").cast("date").alias("demand_date")
    closed_requests = deduplicate_requests(
        requests.filter(is_closed()),
        fill_unknown(group_col),
        opened_on,
        days_to_close().alias("days"),
    )
    classified_requests = closed_requests.join(
        F.broadcast(classified_days.select("demand_date", "day_class")), "demand_date"
    )
    results = compare_with_normal_days(
        classified_requests, [group_col], value="days", largest_group=None
    )
    return results.withColumn(
        "slower_share",
        1 - F.col("u_statistic") / F.col("n_normal") / F.col("n_special"),
    )


def compute_volume_box_stats(daily: DataFrame) -> DataFrame:
    """Compute box plot statistics of daily volume for each day class."""
    return box_stats(daily, COUNT, "day_class").select(
        "day_class",
        F.col("n").alias("n_days"),
        (F.col("n") / F.sum("n").over(global_window())).alias("day_share"),
        F.col("mean").alias("mean_requests"),
        "q1",
        "q2",
        "q3",
        "whisker_low",
        "whisker_high",
        "n_outliers",
    )


def mean_daily_volume_by_type(
    request_counts: DataFrame, classified_days: DataFrame, n_types: int = 5
) -> DataFrame:
    """Compute the mean daily volume of the top types per day class, over all days with a request of any type."""
    counts = materialize(total_by(request_counts, "demand_date", "request_type"))
    classified_counts = counts.join(F.broadcast(classified_days), "demand_date")
    class_type_pairs = (
        classified_counts.groupBy("day_class")
        .agg(F.count_distinct("demand_date").alias("n_days"))
        .withColumn("request_type", F.explode(top_types(counts, n_types)))
    )
    return (
        class_type_pairs.join(
            total_by(classified_counts, "day_class", "request_type"),
            ["request_type", "day_class"],
            "left",
        )
        .fillna(0, [COUNT])
        .select("request_type", "day_class", COUNT, "n_days")
        .withColumn("requests_per_day", F.col(COUNT) / F.col("n_days"))
    )
