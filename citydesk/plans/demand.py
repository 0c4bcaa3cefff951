"""Queries for daily demand and its relationship to weather and holidays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citydesk.demand import daily, special_days, weather_effects
from citydesk.jobs.demand import analyse_demand
from citydesk.jobs.site_demand import analyse_sites
from citydesk.operators.counts import top_values
from citydesk.sources.store import Store
from citydesk.sources.tables import Tables


def _volume_with_weather(tables: Tables) -> DataFrame:
    return daily.daily_volume(
        daily.aggregate_request_counts(tables.requests),
        daily.select_daily_weather(tables.weather),
    )


def _type_series(tables: Tables) -> DataFrame:
    return daily.build_daily_type_series(
        daily.aggregate_request_counts(tables.requests)
    )


def _classified_days(tables: Tables) -> DataFrame:
    return daily.classify_days(tables.weather, tables.holidays)


def daily_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily request counts with weather and day class (normal, holiday, extreme or extreme holiday)."""
    tables = Tables(spark, folder)
    return daily.daily_volume(
        daily.aggregate_request_counts(tables.requests), _classified_days(tables)
    )


def top_request_types(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most frequent request types."""
    return top_values(
        daily.aggregate_request_counts(Tables(spark, folder).requests),
        "request_type",
        10,
    )


def daily_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return zero-filled daily counts for the top ten request types and write a copy pivoted by type."""
    series = _type_series(Tables(spark, folder))
    Store.scratch(spark).write(
        "daily_type_counts_wide", daily.pivot_type_counts(series, "demand_date")
    )
    return series


def demand_lags_and_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily volume with lags, moving averages and rolling rainfall totals over one to five days."""
    return daily.with_time_series_features(_volume_with_weather(Tables(spark, folder)))


def demand_weather_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise Pearson and Spearman correlations among daily volume and the six weather measures."""
    return weather_effects.correlation_matrix(
        _volume_with_weather(Tables(spark, folder))
    )


def type_weather_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute correlations and p-values between each of the top ten request types and each weather measure."""
    tables = Tables(spark, folder)
    return weather_effects.type_correlations(_type_series(tables), tables.weather)


def rain_sensitive_types(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five request types most strongly correlated with rainfall, with their linear fits."""
    tables = Tables(spark, folder)
    return weather_effects.rank_rain_sensitive_types(
        _type_series(tables), tables.weather
    )


def rain_window_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlate daily volume with rolling rainfall totals over one to five days."""
    return weather_effects.rain_window_correlations(
        _volume_with_weather(Tables(spark, folder))
    )


def best_rain_window_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Find the most strongly correlated rainfall window for each of the four most rain-sensitive request types."""
    tables = Tables(spark, folder)
    return weather_effects.best_rain_windows(_type_series(tables), tables.weather)


def special_day_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Run Mann-Whitney tests of daily volume on holidays and on extreme-weather days against normal days."""
    return special_days.compare_with_normal_days(daily_demand(spark, folder))


def special_day_tests_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Test the top ten request types for significant volume changes on holidays and on extreme-weather days."""
    tables = Tables(spark, folder)
    return special_days.compare_types_with_normal_days(
        _type_series(tables), _classified_days(tables)
    )


def small_sample_day_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Test holidays and extreme-weather days against normal days per month, with exact small-sample p-values."""
    return special_days.compare_within_months(daily_demand(spark, folder))


def special_day_closing_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Test whether each agency takes longer to close requests opened on holidays or on extreme-weather days."""
    tables = Tables(spark, folder)
    return special_days.compare_closing_times(tables.requests, _classified_days(tables))


def day_class_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute box plot statistics (quartiles, whiskers and outliers) of daily volume per day class."""
    return special_days.compute_volume_box_stats(daily_demand(spark, folder))


def type_rate_by_day_class(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean daily volume per day class for the top five request types."""
    tables = Tables(spark, folder)
    return special_days.mean_daily_volume_by_type(
        daily.aggregate_request_counts(tables.requests), _classified_days(tables)
    )


def demand_analysis_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full demand analysis, write its output tables and return the key findings."""
    return analyse_demand(Tables(spark, folder), Store.scratch(spark))


def ingested_demand_job(spark: SparkSession, folder: str) -> DataFrame:
    """Analyse daily demand against each site's ingested weather and a country's ingested holidays."""
    return analyse_sites(Tables(spark, folder), Store.scratch(spark))
