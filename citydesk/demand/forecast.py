"""Daily request volume forecasts at city and district level."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citydesk.demand.daily import LAGS, MEAN_WINDOWS, daily_volume, lag_columns
from citydesk.functions.chance import SEED
from citydesk.functions.dates import date_parts
from citydesk.functions.outcome import STUDY_YEARS, SplitYears
from citydesk.functions.weather import WEATHER_MEASURES
from citydesk.operators.counts import COUNT, total_by
from citydesk.operators.histograms import bin_index, widened
from citydesk.operators.ranking import place, global_window
from citydesk.operators.regression import (
    fit_ridge,
    linear_prediction,
    regression_metrics,
)
from citydesk.operators.reshape import create_literal_table
from citydesk.operators.statistics import normal_scores
from citydesk.operators.windows import rolling_aggregate
from citydesk.session import materialize

FEATURES = (
    "month_of_year",
    "day_of_week",
    "day_of_month",
    "week_of_year",
    "is_weekend",
    "is_holiday",
    "is_extreme",
    *WEATHER_MEASURES,
    *(f"lag_{offset}" for offset in LAGS),
    *(f"prior_mean_{size}" for size in MEAN_WINDOWS),
)
RESIDUAL_BINS = 40
FOREST_TASKS = 4

_TRAIN_FILTER = "split = 'train'"
_TEST_FILTER = "split = 'test'"


def build_features(
    daily: DataFrame, keys: Sequence[str] = (), years: SplitYears = STUDY_YEARS
) -> DataFrame:
    """Build train and test rows for each series identified by ``keys``, dropping rows with missing features.

    Moving averages exclude the current row to avoid target leakage. Dropped rows still contribute to the lags and
    moving averages of later rows.
    """
    window_spec = Window.partitionBy(*keys).orderBy("demand_date")
    demand_date = F.col("demand_date")
    means = {
        f"prior_mean_{size}": rolling_aggregate(
            F.avg, COUNT, size, window_spec, include_current=False
        )
        for size in MEAN_WINDOWS
    }
    return (
        daily.withColumns(
            {
                **date_parts(demand_date),
                **lag_columns(window_spec),
                **means,
                "split": years.split_of_day(demand_date),
            }
        )
        .select(*keys, "demand_date", "split", COUNT, *FEATURES)
        .dropna(subset=["split", *FEATURES])
    )


def build_district_series(
    request_counts: DataFrame, districts: DataFrame, classified_days: DataFrame
) -> DataFrame:
    """Build a daily volume series for each known district with requests, zero-filled over the citywide dates."""
    counts = materialize(total_by(request_counts, "district_id", "demand_date"))
    city_days = materialize(daily_volume(counts, classified_days).drop(COUNT))
    calendar = city_days.agg(F.collect_list("demand_date")).scalar()
    active_districts = districts.join(
        counts.select("district_id").distinct(), "district_id", "left_semi"
    )
    return (
        active_districts.select("district_id", calendar.alias("_calendar"))
        .select("district_id", F.explode("_calendar").alias("demand_date"))
        .join(counts, ["district_id", "demand_date"], "left")
        .fillna(0, [COUNT])
        .join(F.broadcast(city_days), "demand_date")
    )


def _forecast_columns(predicted: Column) -> list[Column]:
    return [
        F.col("demand_date"),
        F.col(COUNT).alias("actual"),
        predicted.alias("predicted"),
        (F.col(COUNT) - predicted).alias("residual"),
    ]


def _fit_ridge_and_join_test_days(
    features: DataFrame, series_col: str | None, alpha: float
) -> DataFrame:
    if series_col is None:
        features = features.withColumn("_series", F.lit("city"))
        series_col = "_series"
    return features.filter(_TEST_FILTER).join(
        fit_ridge(features.filter(_TRAIN_FILTER), FEATURES, COUNT, series_col, alpha),
        series_col,
    )


def ridge_forecast(
    features: DataFrame, series_col: str | None = None, alpha: float = 1.0
) -> DataFrame:
    """Fit one ridge regression per series and return the actual, predicted and residual volume for each test day."""
    keys = [series_col] if series_col else []
    return _fit_ridge_and_join_test_days(features, series_col, alpha).select(
        *keys, *_forecast_columns(linear_prediction(FEATURES))
    )


def recursive_ridge_forecast(
    features: DataFrame, horizon: int = 3, alpha: float = 1.0
) -> DataFrame:
    """Forecast up to ``horizon`` consecutive days from each test day, treating only earlier volumes as known.

    Later steps use earlier predictions in their lags and moving averages. Because the model is linear, this is
    equivalent to propagating each earlier error, scaled by the coefficients of the features it affects.
    """
    window_spec = global_window().orderBy("demand_date")
    one_step_forecast = F.struct(
        "demand_date", COUNT, linear_prediction(FEATURES).alias("one_step")
    )
    forecasts = _fit_ridge_and_join_test_days(features, None, alpha).select(
        F.col("demand_date").alias("start_date"),
        "weights",
        *[
            F.lead(one_step_forecast, step).over(window_spec).alias(f"_day_{step}")
            for step in range(horizon)
        ],
    )
    step_structs = []
    for step in range(horizon):
        target = F.col(f"_day_{step}")
        propagated_errors = [
            _effective_lag_coefficient(step - prior_step)
            * F.col(f"_error_{prior_step}")
            for prior_step in range(step)
        ]
        predicted = sum(propagated_errors, target["one_step"])
        forecasts = forecasts.withColumn(f"_error_{step}", predicted - target[COUNT])
        step_structs.append(
            F.struct(
                F.lit(step + 1).alias("horizon"),
                target["demand_date"].alias("demand_date"),
                target[COUNT].alias("actual"),
                predicted.alias("predicted"),
            )
        )
    is_consecutive = F.datediff("demand_date", "start_date") == F.col("horizon") - 1
    return forecasts.select("start_date", F.inline(F.array(*step_structs))).filter(
        is_consecutive
    )


def _effective_lag_coefficient(offset: int) -> Column:
    """Return the combined lag and moving average coefficient of the volume ``offset`` rows earlier."""
    multipliers = {
        f"prior_mean_{size}": 1 / size for size in MEAN_WINDOWS if offset <= size
    }
    if offset in LAGS:
        multipliers[f"lag_{offset}"] = 1.0
    return sum(
        (
            F.col("weights")[FEATURES.index(name)] * multiplier
            for name, multiplier in multipliers.items()
        ),
        F.lit(0.0),
    )


def fit_forest(
    features: DataFrame,
    n_trees: int = 200,
    max_depth: int = 15,
    min_leaf_size: int = 5,
    seed: int = SEED,
) -> PipelineModel | None:
    """Fit a random forest that considers all features at each split. Return ``None`` if the training set is empty."""
    # Fixed partitioning and ordering make bootstrap samples reproducible, and let split finding run in parallel.
    repartitioned = (
        features.filter(_TRAIN_FILTER)
        .repartition(FOREST_TASKS, "demand_date")
        .sortWithinPartitions("demand_date")
    )
    train = materialize(repartitioned)
    if train.isEmpty():
        return None
    forest = RandomForestRegressor(
        labelCol=COUNT,
        numTrees=n_trees,
        maxDepth=max_depth,
        minInstancesPerNode=min_leaf_size,
        featureSubsetStrategy="all",
        cacheNodeIds=True,
        seed=seed,
    )
    return Pipeline(
        stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"), forest]
    ).fit(train)


def forest_forecast(features: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Return the actual, predicted and residual volume for each test day, or no rows if ``model`` is ``None``."""
    if model is None:
        return features.filter(F.lit(False)).select(*_forecast_columns(F.lit(0.0)))
    return model.transform(features.filter(_TEST_FILTER)).select(
        *_forecast_columns(F.col("prediction"))
    )


def forest_importances(features: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Rank features by importance, measured as their share of the forest's total split gain."""
    rows = (
        list(zip(FEATURES, model.stages[-1].featureImportances.toArray().tolist()))
        if model
        else []
    )
    importances = create_literal_table(
        features.sparkSession, rows, "feature string, importance double"
    )
    return importances.withColumn(
        "importance_rank", place(F.desc("importance"), "feature")
    )


def compute_forecast_metrics(
    forecasts: DataFrame, features: DataFrame, group_col: str
) -> DataFrame:
    """Compute train and test day counts, RMSE, MAE and R-squared for each model or district in ``group_col``."""
    n_train = (
        features.filter(_TRAIN_FILTER).agg(F.count_distinct("demand_date")).scalar()
    )
    return regression_metrics(forecasts, [group_col]).select(
        group_col, n_train.alias("n_train"), "n_test", "rmse", "mae", "r2"
    )


def flag_best_model(metrics: DataFrame, preferred_model: str = "ridge") -> DataFrame:
    """Add an ``is_best`` flag for the highest R-squared. Ties go to ``preferred_model``, by default the simpler one."""
    return metrics.withColumn(
        "is_best",
        place(F.desc_nulls_last("r2"), F.col("model_name") != preferred_model) == 1,
    )


def compute_residual_diagnostics(
    forecast: DataFrame, n_bins: int = RESIDUAL_BINS
) -> DataFrame:
    """Compute normal Q-Q plot data for the residuals, with the fitted line and each residual's histogram bin."""
    window_spec = global_window()
    low, high = widened(
        F.min("residual").over(window_spec), F.max("residual").over(window_spec)
    )
    return normal_scores(forecast, "residual", "demand_date").select(
        "demand_date",
        F.col("value_rank").alias("residual_rank"),
        "residual",
        "normal_quantile",
        "slope",
        "intercept",
        bin_index(F.col("residual"), low, high, n_bins).alias("bin_index"),
    )
