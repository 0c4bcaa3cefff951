"""Daily weather measures and extreme weather flags."""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from citydesk.functions.numeric import flag

WEATHER_MEASURES = (
    "temp_max",
    "temp_min",
    "temp_mean",
    "precipitation_sum",
    "rain_sum",
    "windspeed_max",
)

# A day is extreme above this temperature (degrees Celsius), or above this quantile of daily precipitation.
EXTREME_HEAT = 35.0
EXTREME_RAIN_QUANTILE = 0.95


def rain_threshold(station_window: WindowSpec | None = None) -> Column:
    """Return the extreme rain threshold, as an aggregate or over ``station_window``. Expects one row per day."""
    quantile = F.percentile("precipitation_sum", EXTREME_RAIN_QUANTILE)
    return F.round(
        quantile if station_window is None else quantile.over(station_window), 6
    )


def extreme_flags(threshold: Column) -> dict[str, Column]:
    """Return 0/1 flags for extreme rain and heat. Missing readings are treated as not extreme."""
    return {
        "is_extreme_rain": flag(F.col("precipitation_sum") > threshold),
        "is_extreme_heat": flag(F.col("temp_max") > EXTREME_HEAT),
    }


def is_extreme() -> Column:
    """Return whether either flag from :func:`extreme_flags` is set."""
    return F.greatest("is_extreme_rain", "is_extreme_heat") == 1
