"""Demand analysis jobs: weather effects, territories, special days and forecasts."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citydesk.demand import (
    daily,
    forecast,
    profile,
    special_days,
    territory,
    weather_effects,
)
from citydesk.functions.chance import SEED
from citydesk.functions.outcome import STUDY_YEARS, SplitYears
from citydesk.operators.counts import COUNT, total_by
from citydesk.operators.histograms import histogram
from citydesk.operators.profile import profile_columns
from citydesk.session import run_in_parallel, materialize
from citydesk.sources.store import Store
from citydesk.sources.tables import Tables

log = logging.getLogger(__name__)


def profile_requests(tables: Tables, store: Store) -> DataFrame:
    """Write and return ``request_profile`` (exact statistics), and write and log a five-row ``request_preview``."""
    requests = tables.requests
    outputs = store.write_all(
        {
            "request_preview": lambda: profile.preview(requests),
            "request_profile": lambda: profile_columns(requests),
        }
    )
    log.info(
        "The first requests:\n%s",
        "\n".join(map(str, outputs["request_preview"].collect())),
    )
    return outputs["request_profile"]


def forecast_demand(
    tables: Tables, store: Store, years: SplitYears = STUDY_YEARS, seed: int = SEED
) -> DataFrame:
    """Forecast daily volume with ridge and random forest models, write the results and return the metrics."""
    day_classes = daily.classify_days(tables.weather, tables.holidays)
    return _compare_forecasts(
        daily.daily_volume(
            daily.aggregate_request_counts(tables.requests), day_classes
        ),
        store,
        years,
        seed,
    )


def _compare_forecasts(
    volume: DataFrame, store: Store, years: SplitYears, seed: int
) -> DataFrame:
    features = materialize(forecast.build_features(volume, years=years))
    ridge_df, forest_model = run_in_parallel(
        store.spark,
        [
            lambda: materialize(forecast.ridge_forecast(features)),
            lambda: forecast.fit_forest(features, seed=seed),
        ],
    )
    forest_df = forecast.forest_forecast(features, forest_model)
    combined_df = ridge_df.withColumn("model_name", F.lit("ridge")).union(
        forest_df.withColumn("model_name", F.lit("forest"))
    )
    forecasts = store.write("forecasts", combined_df)
    model_metrics = forecast.compute_forecast_metrics(forecasts, features, "model_name")
    metrics = store.write("forecast_metrics", forecast.flag_best_model(model_metrics))
    best_forecast = forecasts.join(metrics.filter("is_best"), "model_name", "left_semi")
    store.write_all(
        {
            "forecast_importances": lambda: forecast.forest_importances(
                features, forest_model
            ),
            "forecast_residuals": lambda: forecast.compute_residual_diagnostics(
                best_forecast
            ),
            "forecast_residual_histogram": lambda: histogram(
                best_forecast, "residual", forecast.RESIDUAL_BINS
            ),
        }
    )
    return metrics


def forecast_districts(
    tables: Tables, store: Store, years: SplitYears = STUDY_YEARS
) -> DataFrame:
    """Fit one ridge model per district, write ``district_forecasts`` and return per-district metrics."""
    day_classes = daily.classify_days(tables.weather, tables.holidays)
    series = forecast.build_district_series(
        daily.aggregate_request_counts(tables.requests), tables.districts, day_classes
    )
    features = materialize(forecast.build_features(series, ["district_id"], years))
    forecasts = store.write(
        "district_forecasts", forecast.ridge_forecast(features, "district_id")
    )
    return store.write(
        "district_forecast_metrics",
        forecast.compute_forecast_metrics(forecasts, features, "district_id"),
    )


def find_hot_spots(tables: Tables, store: Store, seed: int = SEED) -> DataFrame:
    """Cluster geolocated requests, write ``request_clusters`` and return ``hot_spots``."""
    assignments = store.write(
        "request_clusters", territory.assign_hot_spots(tables.requests, seed=seed)
    )
    return store.write("hot_spots", territory.hot_spots(assignments))


def analyse_demand(
    tables: Tables, store: Store, years: SplitYears = STUDY_YEARS, seed: int = SEED
) -> DataFrame:
    """Write all demand analysis tables and return the single-row ``findings`` summary.

    Requests are aggregated once by day, type and district. Only the spatial clustering scans them again.
    """
    hot_spots, results = run_in_parallel(
        store.spark,
        [
            lambda: find_hot_spots(tables, store, seed),
            lambda: _analyse_request_counts(tables, store, years, seed),
        ],
    )
    return store.write("findings", _summarize_results(results, hot_spots))


def _analyse_request_counts(
    tables: Tables, store: Store, years: SplitYears, seed: int
) -> dict[str, DataFrame]:
    weather = tables.weather
    districts = tables.districts
    base_tables = store.write_all(
        {
            "tallies": lambda: total_by(
                daily.aggregate_request_counts(tables.requests),
                "demand_date",
                "request_type",
                "district_id",
            ),
            "day_classes": lambda: daily.classify_days(weather, tables.holidays),
        }
    )
    request_counts, day_classes = base_tables.values()
    daily_tables = store.write_all(
        {
            "daily_demand": lambda: daily.daily_volume(request_counts, day_classes),
            "daily_type_counts": lambda: daily.build_daily_type_series(request_counts),
        }
    )
    volume, type_series = daily_tables.values()
    report_builders = {
        "daily_type_counts_wide": lambda: daily.pivot_type_counts(
            type_series, "demand_date"
        ),
        "weather_matrix": lambda: weather_effects.correlation_matrix(volume),
        "type_weather_correlations": lambda: weather_effects.type_correlations(
            type_series, weather
        ),
        "rain_sensitive_types": lambda: weather_effects.rank_rain_sensitive_types(
            type_series, weather
        ),
        "rain_windows": lambda: weather_effects.rain_window_correlations(volume),
        "rain_windows_by_type": lambda: weather_effects.best_rain_windows(
            type_series, weather
        ),
        "territory_volumes": lambda: territory.rank_territories_by_volume(
            request_counts, districts
        ),
        "type_mix_by_area": lambda: territory.count_top_types_by_area(
            request_counts, districts
        ),
        "area_density": lambda: territory.compute_request_density(
            request_counts, districts
        ),
        "day_class_spread": lambda: special_days.compute_volume_box_stats(volume),
        "special_day_tests": lambda: special_days.compare_with_normal_days(volume),
        "special_day_tests_by_type": lambda: special_days.compare_types_with_normal_days(
            type_series, day_classes
        ),
        "type_rates_by_day_class": lambda: special_days.mean_daily_volume_by_type(
            request_counts, day_classes
        ),
    }
    report_tables, metrics = run_in_parallel(
        store.spark,
        [
            lambda: store.write_all(report_builders),
            lambda: _compare_forecasts(volume, store, years, seed),
        ],
    )
    return {**base_tables, **daily_tables, **report_tables, "forecast_metrics": metrics}


def _summarize_results(
    results: dict[str, DataFrame], hot_spots: DataFrame
) -> DataFrame:
    """Return the summary metrics, read from the stored tables for consistency. Missing metrics are null."""

    def lookup_scalar(df: DataFrame, column: str, condition: str = "true") -> Column:
        return df.agg(F.max(F.when(F.expr(condition), F.col(column)))).scalar()

    concentration = territory.compute_volume_concentration(
        results["territory_volumes"].filter("territory_level = 'district'")
    )
    volume_rain_filter = f"variable_a = '{COUNT}' AND variable_b = 'precipitation_sum'"
    n_requests = F.coalesce(results["tallies"].agg(F.sum(COUNT)).scalar(), F.lit(0))
    findings = {
        "n_requests": n_requests,
        "n_days": F.col("n_days"),
        "rain_p95": lookup_scalar(results["daily_demand"], "rain_p95"),
        "rain_spearman": lookup_scalar(
            results["weather_matrix"], "spearman", volume_rain_filter
        ),
        "most_sensitive_type": lookup_scalar(
            results["rain_sensitive_types"], "request_type", "sensitivity_rank = 1"
        ),
        "top_district": lookup_scalar(concentration, "top_territory"),
        "concentration_ratio": lookup_scalar(concentration, "concentration_ratio"),
        "located_share": F.try_divide(
            F.coalesce(lookup_scalar(hot_spots, "total_points"), F.lit(0)), n_requests
        ),
        "holiday_p": lookup_scalar(
            results["special_day_tests"], "p_value", "day_class = 'holiday'"
        ),
        "extreme_p": lookup_scalar(
            results["special_day_tests"], "p_value", "day_class = 'extreme'"
        ),
        "ridge_r2": lookup_scalar(
            results["forecast_metrics"], "r2", "model_name = 'ridge'"
        ),
        "forest_r2": lookup_scalar(
            results["forecast_metrics"], "r2", "model_name = 'forest'"
        ),
    }
    day_count = results["daily_demand"].agg(F.count("*").alias("n_days"))
    return day_count.select(*[expr.alias(name) for name, expr in findings.items()])
