"""Daily demand time series and day classification.

Demand is analysed from request counts: rows with ``demand_date``, ``request_type``, ``district_id`` and a count.
Source rows are not deduplicated. Jobs that run several analyses aggregate the counts once and reuse the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from citydesk.functions.numeric import flag
from citydesk.functions.weather import (
    WEATHER_MEASURES,
    extreme_flags,
    is_extreme,
    rain_threshold,
)
from citydesk.operators.counts import COUNT, fill_zeros, top_values, total_by
from citydesk.operators.ranking import global_window
from citydesk.operators.windows import rolling_aggregate
from citydesk.session import materialize

# Lag offsets and window sizes for moving averages and rolling rainfall, all measured in rows.
LAGS = (1, 2, 3, 7)
MEAN_WINDOWS = (7, 14, 30)
RAIN_WINDOWS = (1, 2, 3, 4, 5)


def aggregate_request_counts(
    requests: DataFrame, date_col: str = "partition_date"
) -> DataFrame:
    """Map each request to a row with a count of 1, dated by ``date_col`` (the load date by default)."""
    return requests.select(
        F.col(date_col).cast("date").alias("demand_date"),
        "request_type",
        "district_id",
        F.lit(1).cast("bigint").alias(COUNT),
    )


def select_daily_weather(weather: DataFrame, *keep: str) -> DataFrame:
    """Select the ``keep`` columns, the date as ``demand_date`` and the six weather measures."""
    return weather.select(
        *keep, F.col("weather_date").alias("demand_date"), *WEATHER_MEASURES
    )


def classify_days(
    weather: DataFrame, holidays: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Flag and classify each day in ``weather`` as ``normal``, ``holiday``, ``extreme`` or ``extreme_holiday``.

    ``per`` lists the columns that identify a weather station; the rain threshold is computed per station.
    """
    holiday_dates = holidays.select(
        F.col("holiday_date").alias("demand_date"), F.lit(1).alias("is_holiday")
    ).distinct()
    flagged_days = (
        select_daily_weather(weather, *per)
        .withColumn("rain_p95", rain_threshold(Window.partitionBy(*per)))
        .withColumns(extreme_flags(F.col("rain_p95")))
        .join(F.broadcast(holiday_dates), "demand_date", "left")
    )
    is_holiday = F.col("is_holiday").isNotNull()
    day_class = (
        F.when(is_extreme() & is_holiday, "extreme_holiday")
        .when(is_extreme(), "extreme")
        .when(is_holiday, "holiday")
        .otherwise("normal")
    )
    return flagged_days.select(
        *per,
        "demand_date",
        *WEATHER_MEASURES,
        "rain_p95",
        flag(is_extreme()).alias("is_extreme"),
        flag(is_holiday).alias("is_holiday"),
        day_class.alias("day_class"),
    )


def daily_volume(request_counts: DataFrame, days: DataFrame) -> DataFrame:
    """Sum request counts by date and inner join them with the attributes in ``days``."""
    return total_by(request_counts, "demand_date").join(
        F.broadcast(days), "demand_date"
    )


def count_top_types(
    request_counts: DataFrame, group_col: str, n_types: int
) -> DataFrame:
    """Return zero-filled counts and ``type_rank`` of the top request types for each group that has any of them.

    Types are ranked over all input rows, including those where ``group_col`` is null.
    """
    counts = materialize(total_by(request_counts, group_col, "request_type"))
    types = top_types(counts, n_types)
    top_counts = counts.filter(
        F.col(group_col).isNotNull() & F.array_contains(types, F.col("request_type"))
    )
    return fill_zeros(top_counts, [group_col], "request_type", types).select(
        group_col,
        "request_type",
        F.array_position(types, F.col("request_type")).cast("int").alias("type_rank"),
        COUNT,
    )


def top_types(request_counts: DataFrame, n_types: int) -> Column:
    """Return the top request types as an array literal, most frequent first."""
    top_rows = top_values(request_counts, "request_type", n_types).collect()
    return F.lit([row.request_type for row in top_rows]).cast("array<string>")


def build_daily_type_series(request_counts: DataFrame, n_types: int = 10) -> DataFrame:
    """Build a zero-filled daily series for each of the most frequent request types."""
    return count_top_types(request_counts, "demand_date", n_types)


def pivot_type_counts(counts: DataFrame, group_col: str) -> DataFrame:
    """Pivot the output of :func:`count_top_types` to one column per request type.

    Columns are named ``<rank>_<type>``, because types that differ only in letter case would otherwise collide.
    """
    safe_name = F.regexp_replace("request_type", r"[^\p{L}\p{N}]+", "_")
    pivot_input = counts.withColumn(
        "_heading", F.format_string("%02d_%s", "type_rank", safe_name)
    )
    return pivot_input.groupBy(group_col).pivot("_heading").sum(COUNT)


def lag_columns(window_spec: WindowSpec) -> dict[str, Column]:
    """Return lagged volume columns by name. Offsets are in rows; missing dates are not filled."""
    return {f"lag_{offset}": F.lag(COUNT, offset).over(window_spec) for offset in LAGS}


def rolling_rain_columns(
    window_spec: WindowSpec, window_sizes: Sequence[int] = RAIN_WINDOWS
) -> dict[int, Column]:
    """Return rolling precipitation sums, including the current row, keyed by window size."""
    return {
        size: rolling_aggregate(F.sum, "precipitation_sum", size, window_spec)
        for size in window_sizes
    }


def with_time_series_features(daily: DataFrame) -> DataFrame:
    """Return daily volume with its lag, moving average and rolling rainfall features."""
    window_spec = global_window().orderBy("demand_date")
    feature_cols = {
        **lag_columns(window_spec),
        **{
            f"mean_{size}": rolling_aggregate(F.avg, COUNT, size, window_spec)
            for size in MEAN_WINDOWS
        },
        **{
            f"rain_{size}": rain
            for size, rain in rolling_rain_columns(window_spec).items()
        },
    }
    return daily.withColumns(feature_cols).select("demand_date", COUNT, *feature_cols)
