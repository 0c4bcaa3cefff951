"""Evaluation queries for the predictions in ``model_scores``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citydesk.features.encoding import CategoryRates
from citydesk.features.labels import select_labelled_requests
from citydesk.functions.outcome import STUDY_YEARS, is_closed
from citydesk.jobs.priority import audit_scores
from citydesk.models import evaluation
from citydesk.models.evaluation import BY_MODEL, METRICS
from citydesk.operators import classification
from citydesk.priority.signals import DEPLOYED_MODEL, with_planning_area
from citydesk.sources.store import Store
from citydesk.sources.tables import Tables


def _load_test_predictions(
    spark: SparkSession, folder: str, *columns: str | Column
) -> DataFrame:
    tables = Tables(spark, folder)
    return evaluation.with_labels(
        tables.model_scores, tables.requests.filter(STUDY_YEARS.is_test()), *columns
    )


def _threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    return classification.sweep_thresholds(
        _load_test_predictions(spark, folder), BY_MODEL
    )


def score_alignment_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each model scored every test request exactly once, and report missing or extra scores."""
    tables = Tables(spark, folder)
    return audit_scores(tables.model_scores, tables.requests, Store.scratch(spark))


def model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compute six classification metrics per model and flag the non-baseline model with the best F1."""
    metrics = classification.sweep_metrics(_threshold_sweep(spark, folder), BY_MODEL)
    return evaluation.mark_best(
        metrics.select(*BY_MODEL, "n_scored", *METRICS), baseline="baseline"
    )


def model_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model's predicted vs. observed resolution rate in ten bins, Brier score and calibration error."""
    return evaluation.calibration(_load_test_predictions(spark, folder))


def confusion_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the confusion matrix for each model."""
    return classification.confusion_matrix(
        _load_test_predictions(spark, folder), BY_MODEL
    )


def roc_pr_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Return all points on each model's ROC and precision-recall curves."""
    return classification.curve_points(_threshold_sweep(spark, folder), BY_MODEL)


def best_f1_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Find the decision threshold that maximises each model's F1, and the gain over the default of 0.5."""
    return classification.best_f1_thresholds(_threshold_sweep(spark, folder), BY_MODEL)


def approx_ranking_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each model's ROC AUC and average precision to within 0.002 without sorting its predictions."""
    estimates = classification.estimate_ranking_quality(
        _load_test_predictions(spark, folder), BY_MODEL
    )
    return estimates.withColumnRenamed("n_positive", "n_resolved")


def errors_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Count each model's false positives and false negatives by the hour the request was opened."""
    predictions = _load_test_predictions(
        spark, folder, F.hour("opened_at").alias("hour_of_day")
    )
    return evaluation.errors_by(predictions, [*BY_MODEL, "hour_of_day"])


def errors_by_area(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model's error rates per planning area to check for geographic bias in missed delays."""
    with_area = with_planning_area(
        _load_test_predictions(spark, folder, "district_id"),
        Tables(spark, folder).districts,
    )
    return evaluation.error_rates(
        with_area.dropna(subset="planning_area"), [*BY_MODEL, "planning_area"]
    )


def errors_by_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Bin the deployed model's errors by the target-encoded resolution rates of district and request type."""
    category_columns = ["district_id", "request_type"]
    train = select_labelled_requests(
        Tables(spark, folder).requests.filter(STUDY_YEARS.is_train()), *category_columns
    )
    encoder = CategoryRates.fit(train, Store.scratch(spark), category_columns)
    predictions = _load_test_predictions(spark, folder, *category_columns).filter(
        F.col("model_name") == DEPLOYED_MODEL
    )
    return evaluation.error_histograms(encoder.encode(predictions))


def monthly_model_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model's monthly calibration, F1 and ROC AUC over all closed requests."""
    tables = Tables(spark, folder)
    predictions = evaluation.with_labels(
        tables.model_scores, tables.requests.filter(is_closed()), "opened_at"
    )
    return evaluation.monthly_performance(predictions)
