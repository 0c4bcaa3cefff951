"""Label and feature queries for the resolution models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citydesk.features import labels, observed
from citydesk.features.encoding import ENCODED_COLUMNS, CategoryRates
from citydesk.features.state import FEATURES
from citydesk.functions.outcome import STUDY_YEARS
from citydesk.functions.weather import extreme_flags
from citydesk.jobs.features import audit_features, build_features, monitor_drift
from citydesk.session import materialize
from citydesk.sources.store import Store
from citydesk.sources.tables import Tables, deduplicate_requests


def _training_categories(tables: Tables) -> DataFrame:
    return observed.select_request_categories(
        tables.requests.filter(STUDY_YEARS.is_train()), tables.districts
    )


def resolution_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Label each request with its days to close, whether it met the seven-day target, and its train/test split."""
    return labels.label_requests(Tables(spark, folder).requests)


def class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Count open, on-time and delayed requests by the year they were opened."""
    return labels.class_balance_by_year(Tables(spark, folder).requests)


def stratified_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Sample 50,000 closed requests, stratified proportionally by year opened and outcome."""
    return labels.sample_by_year_and_outcome(Tables(spark, folder).requests)


def calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    """Derive ten calendar and holiday features from each request's ``opened_at``."""
    tables = Tables(spark, folder)
    requests = tables.requests
    features = observed.with_calendar(
        deduplicate_requests(requests, "opened_at"),
        tables.holidays,
        dated_like=requests,
    )
    return features.select("request_id", *observed.CALENDAR_FEATURES)


def weather_features(spark: SparkSession, folder: str) -> DataFrame:
    """Join requests to weather by date opened and flag extremes, using the training year's rain threshold."""
    tables = Tables(spark, folder)
    rain_stats = observed.training_rain_statistics(
        tables.requests.filter(STUDY_YEARS.is_train()), tables.weather
    )
    return (
        observed.with_weather(
            deduplicate_requests(tables.requests, "opened_at"), tables.weather
        )
        .withColumn("rain_threshold", rain_stats.select("rain_threshold").scalar())
        .withColumns(extreme_flags(F.col("rain_threshold")))
        .drop("opened_at")
    )


def territory_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return each request's territories, null-filled categories, cleaned coordinates and complaint flag."""
    tables = Tables(spark, folder)
    return observed.with_categories(
        observed.select_request_details(tables.requests), tables.districts
    ).select(
        "request_id", *ENCODED_COLUMNS, *observed.LOCATION_FEATURES, "is_complaint"
    )


def lookback_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count same-district and same-type requests in the seven days before each request."""
    requests = deduplicate_requests(
        Tables(spark, folder).requests,
        "opened_at",
        *observed.WORKLOAD_FEATURES.values(),
    )
    return observed.with_workload(requests).select(
        "request_id", *observed.WORKLOAD_FEATURES
    )


def category_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Compute raw and smoothed resolution rates for each category value in the training year."""
    encoder = CategoryRates.fit(
        _training_categories(Tables(spark, folder)), Store.scratch(spark)
    )
    return encoder.rates.drop("encoded_without_fold")


def encode_out_of_fold(spark: SparkSession, folder: str) -> DataFrame:
    """Target-encode the training requests with out-of-fold rates to prevent label leakage."""
    train = materialize(_training_categories(Tables(spark, folder)))
    encoded = CategoryRates.fit(train, Store.scratch(spark)).encode(
        train, is_train=F.lit(True)
    )
    return encoded.select(
        "request_id", "resolved", "fold", *ENCODED_COLUMNS.values(), "district_rate"
    )


def encode_new_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Target-encode requests opened after the training year using the saved rates."""
    tables = Tables(spark, folder)
    new_requests = observed.select_request_categories(
        tables.requests.filter(STUDY_YEARS.is_after_training()), tables.districts
    )
    encoded = CategoryRates.fit(
        _training_categories(tables), Store.scratch(spark)
    ).encode(new_requests)
    return encoded.select("request_id", *ENCODED_COLUMNS.values(), "district_rate")


def feature_fit_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each feature's missing count, median, mean and standard deviations in the training year."""
    return audit_features(Tables(spark, folder), Store.scratch(spark))


def monthly_feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each feature's monthly drift from its training distribution."""
    return monitor_drift(Tables(spark, folder), Store.scratch(spark))


def resolution_feature_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build, write and return the imputed and scaled model features for the training and test requests."""
    features = build_features(Tables(spark, folder), Store.scratch(spark))
    return features.rows.select(
        "request_id", "split", "resolved", "fold", *FEATURES, "missing_flags"
    )
