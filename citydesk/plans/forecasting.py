"""Daily volume forecasts, fitted on the training year and evaluated on the test year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citydesk.demand import forecast
from citydesk.jobs.demand import forecast_demand, forecast_districts
from citydesk.plans.demand import daily_demand
from citydesk.session import materialize
from citydesk.sources.store import Store
from citydesk.sources.tables import Tables


def forecast_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the volume and twenty calendar, weather and lagged features for each training and test day."""
    return forecast.build_features(daily_demand(spark, folder))


def forecast_ridge(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ridge regression forecast and residual for each test day."""
    return forecast.ridge_forecast(materialize(forecast_features(spark, folder)))


def forecast_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the random forest forecast and residual for each test day, and write the ranked feature importances."""
    features = materialize(forecast_features(spark, folder))
    forest = forecast.fit_forest(features)
    Store.scratch(spark).write(
        "forecast_importances", forecast.forest_importances(features, forest)
    )
    return forecast.forest_forecast(features, forest)


def forecast_residual_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the ridge residuals with normal quantiles (Q-Q) to check for normality."""
    return forecast.compute_residual_diagnostics(forecast_ridge(spark, folder))


def demand_outlook_three_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return recursive ridge forecasts one to three days ahead, using each prediction as input to the next."""
    return forecast.recursive_ridge_forecast(
        materialize(forecast_features(spark, folder))
    )


def district_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and evaluate a separate ridge regression on each district's daily volume."""
    return forecast_districts(Tables(spark, folder), Store.scratch(spark))


def demand_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    """Compute error metrics for the ridge and random forest forecasts and flag the better model."""
    return forecast_demand(Tables(spark, folder), Store.scratch(spark))
