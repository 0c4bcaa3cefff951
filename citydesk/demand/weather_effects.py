"""Correlations between daily demand and weather."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citydesk.demand.daily import (
    RAIN_WINDOWS,
    rolling_rain_columns,
    select_daily_weather,
)
from citydesk.functions.weather import WEATHER_MEASURES
from citydesk.operators.counts import COUNT
from citydesk.operators.ranking import place
from citydesk.operators.reshape import append_null_row
from citydesk.operators.statistics import correlate


def _abs_spearman_desc() -> Column:
    return F.round(F.abs("spearman"), 9).desc_nulls_last()


def _with_weather(
    series: DataFrame, weather: DataFrame, how: str = "inner"
) -> DataFrame:
    return series.join(F.broadcast(select_daily_weather(weather)), "demand_date", how)


def correlation_matrix(
    daily: DataFrame, variables: Sequence[str] = (COUNT, *WEATHER_MEASURES)
) -> DataFrame:
    """Compute pairwise Pearson and Spearman correlations, using the days on which both variables are present."""
    value_map = F.map_from_arrays(
        F.lit(list(variables)), F.array(*variables).cast("array<double>")
    )
    pairs = (
        append_null_row(daily)
        .select(value_map.alias("_values"))
        .select("_values", F.explode("_values").alias("variable_a", "a"))
        .select("variable_a", "a", F.explode("_values").alias("variable_b", "b"))
    )
    keys = ["variable_a", "variable_b"]
    return correlate(pairs, "a", "b", keys).select(
        *keys, "n_days", "pearson", "spearman"
    )


def type_correlations(type_series: DataFrame, weather: DataFrame) -> DataFrame:
    """Correlate each request type's daily count with each weather measure, reporting two-sided p-values."""
    daily = _with_weather(type_series, weather, "left")
    pairs = daily.unpivot(
        ["request_type", COUNT], list(WEATHER_MEASURES), "measure", "reading"
    )
    keys = ["request_type", "measure"]
    return correlate(pairs, "reading", COUNT, keys).select(
        *keys, "n_days", "pearson", "pearson_p", "spearman", "spearman_p"
    )


def rank_rain_sensitive_types(
    type_series: DataFrame, weather: DataFrame, n_types: int = 5
) -> DataFrame:
    """Return the top request types by absolute Spearman correlation with precipitation, each with its linear fit."""
    return (
        correlate(
            _with_weather(type_series, weather),
            "precipitation_sum",
            COUNT,
            ["request_type"],
        )
        .filter(F.col("spearman").isNotNull())
        .withColumn("sensitivity_rank", place(_abs_spearman_desc(), "request_type"))
        .filter(F.col("sensitivity_rank") <= n_types)
        .select(
            "request_type",
            "sensitivity_rank",
            "n_days",
            "spearman",
            "slope",
            "intercept",
        )
    )


def _correlate_rain_windows(daily: DataFrame, keys: Sequence[str]) -> DataFrame:
    # Round the sums so equal rainfall totals tie in rank regardless of floating-point summation order.
    rolling_sums = rolling_rain_columns(
        Window.partitionBy(*keys).orderBy("demand_date")
    )
    rain_by_window = F.map_from_arrays(
        F.lit(list(RAIN_WINDOWS)),
        F.array(*[F.round(rain, 6) for rain in rolling_sums.values()]),
    )
    pairs = daily.withColumn("_rain", rain_by_window).select(
        *keys, COUNT, F.explode("_rain").alias("window_days", "rain")
    )
    return correlate(pairs, "rain", COUNT, [*keys, "window_days"])


def rain_window_correlations(daily: DataFrame) -> DataFrame:
    """Correlate total demand with same-day and multi-day rainfall, flagging the most strongly correlated window."""
    is_best = F.col("spearman").isNotNull() & (
        place(_abs_spearman_desc(), "window_days") == 1
    )
    return _correlate_rain_windows(append_null_row(daily), []).select(
        "window_days",
        "n_days",
        "spearman",
        F.col("spearman_p").alias("p_value"),
        is_best.alias("is_best"),
    )


def best_rain_windows(
    type_series: DataFrame, weather: DataFrame, n_types: int = 4
) -> DataFrame:
    """Return the rainfall window most strongly correlated with demand for each of the most rain-sensitive types."""
    sensitive_types = rank_rain_sensitive_types(type_series, weather, n_types)
    daily = _with_weather(type_series, weather).join(
        F.broadcast(sensitive_types), "request_type", "left_semi"
    )
    return (
        _correlate_rain_windows(daily, ["request_type"])
        .fillna(0.0, ["spearman"])
        .withColumn(
            "_place",
            place(_abs_spearman_desc(), "window_days", within=["request_type"]),
        )
        .filter("_place = 1")
        .select("request_type", "window_days", "spearman")
    )
