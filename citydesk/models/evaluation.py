"""Evaluate model predictions against actual request outcomes."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citydesk.functions.dates import month_start, opened_date
from citydesk.functions.numeric import fast_round
from citydesk.functions.outcome import STUDY_YEARS, SplitYears, resolved
from citydesk.operators.classification import (
    classification_metrics,
    outcome,
    predicted_class,
)
from citydesk.operators.histograms import histogram
from citydesk.operators.lookup import broadcast_if_small
from citydesk.operators.ranking import place
from citydesk.session import materialize
from citydesk.sources.tables import deduplicate_requests

BY_MODEL = ("model_name",)
METRICS = ("accuracy", "precision", "recall", "f1", "roc_auc", "average_precision")
IDS_PER_TASK = 500_000


def get_model_scores(scores: DataFrame, model_name: str) -> DataFrame:
    """Return one model's ``y_proba``, deduplicated by request."""
    return deduplicate_requests(
        scores.filter(F.col("model_name") == model_name), "y_proba"
    )


def with_labels(
    scores: DataFrame, closed_requests: DataFrame, *columns: str | Column
) -> DataFrame:
    """Join each model's distinct predictions to the given requests, adding the label ``y_true`` and ``columns``."""
    labelled = deduplicate_requests(
        closed_requests, resolved().alias("y_true"), *columns
    )
    return scores.distinct().join(labelled, "request_id")


def mark_best(metrics: DataFrame, baseline: str) -> DataFrame:
    """Add ``is_best`` for the model with the highest F1, breaking ties by name. The baseline is never selected."""
    is_baseline = F.col("model_name") == baseline
    return metrics.withColumn(
        "is_best", ~is_baseline & (place(is_baseline, F.desc("f1"), "model_name") == 1)
    )


def monthly_performance(predictions: DataFrame) -> DataFrame:
    """Compute calibration, F1 and ROC AUC per model and ``opened_at`` month, to monitor model drift."""
    keys = [*BY_MODEL, "month_start"]
    metrics = classification_metrics(
        predictions.withColumn("month_start", month_start(opened_date())), keys
    )
    resolved_rate = (F.col("n_positive") / F.col("n_scored")).alias("resolved_rate")
    return metrics.select(
        *keys, "n_scored", resolved_rate, "mean_proba", "f1", "roc_auc"
    )


def calibration(predictions: DataFrame, bins: int = 10) -> DataFrame:
    """Compute the predicted and observed rates per model and equal-width ``y_proba`` bin.

    Every row also has its model's Brier score and expected calibration error (the mean gap between the two rates).
    """
    bin_index = F.least(
        F.floor(fast_round(bins * F.col("y_proba"))), F.lit(bins - 1)
    ).cast("int")
    binned = predictions.groupBy(*BY_MODEL, bin_index.alias("bin_index")).agg(
        F.count("*").alias("n_scored"),
        F.avg("y_proba").alias("mean_proba"),
        F.avg("y_true").alias("resolved_rate"),
        F.avg(F.pow(F.col("y_proba") - F.col("y_true"), 2)).alias("brier_score"),
    )
    model_window = Window.partitionBy(*BY_MODEL)
    gap = F.abs(F.col("mean_proba") - F.col("resolved_rate"))
    return binned.withColumns(
        {
            name: F.sum(value * F.col("n_scored")).over(model_window)
            / F.sum("n_scored").over(model_window)
            for name, value in {
                "brier_score": F.col("brier_score"),
                "calibration_error": gap,
            }.items()
        }
    )


def errors_by(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count false positives (predicted on time but delayed) and false negatives per group."""
    return predictions.groupBy(*keys).agg(
        F.count("*").alias("n_scored"),
        F.count_if(outcome() == "FP").alias("false_positives"),
        F.count_if(outcome() == "FN").alias("false_negatives"),
    )


def error_rates(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the missed delay rate, false alarm rate (on time but predicted late) and bias (``optimism``) per group."""
    is_on_time = F.col("y_true") == 1
    return predictions.groupBy(*keys).agg(
        F.count("*").alias("n_scored"),
        F.count_if(~is_on_time).alias("n_delayed"),
        F.avg(F.when(~is_on_time, predicted_class())).alias("missed_delay_rate"),
        F.avg(F.when(is_on_time, 1 - predicted_class())).alias("false_alarm_rate"),
        F.avg(F.col("y_proba") - F.col("y_true")).alias("optimism"),
    )


def error_histograms(
    predictions: DataFrame,
    features: Sequence[str] = ("district_encoded", "type_encoded"),
    bins: int = 30,
) -> DataFrame:
    """Build histograms of the given features for one model's false positives and false negatives."""
    errors = predictions.select(outcome().alias("outcome"), *features).filter(
        F.col("outcome").isin("FP", "FN")
    )
    values = materialize(errors).unpivot("outcome", list(features), "feature", "value")
    return histogram(values, "value", bins, ["outcome", "feature"])


def align_scores(
    scores: DataFrame, requests: DataFrame, years: SplitYears = STUDY_YEARS
) -> DataFrame:
    """Return one row per actual or expected (model, request) pair, with its score count ``n_rows`` and a ``status``.

    The status is ``matched`` or ``unscored`` for a test request, ``outside`` for any other request, and ``unknown``
    for an id not in ``requests``. Both shuffles are sized by row count, so task size stays constant as tables grow.
    """
    is_test = F.col("_is_test")
    keys = ["model_name", "request_id"]
    model_counts = materialize(scores.groupBy("model_name").count())
    n_models, n_scores = model_counts.agg(
        F.count("*"), F.coalesce(F.sum("count"), F.lit(0))
    ).first()
    n_requests, n_test = requests.agg(F.count("*"), F.count_if(years.is_test())).first()

    def repartition_by_request(df: DataFrame, n_rows: int) -> DataFrame:
        return df.repartition(max(2, math.ceil(n_rows / IDS_PER_TASK)), "request_id")

    flagged_requests = requests.select("request_id", years.is_test().alias("_is_test"))
    unique_requests = deduplicate_requests(
        repartition_by_request(flagged_requests, n_requests + n_scores), is_test
    )
    score_counts = (
        repartition_by_request(scores.select(keys), n_requests + n_scores)
        .groupBy(keys)
        .agg(F.count("*").alias("n_rows"))
    )
    scored_pairs = score_counts.join(
        unique_requests.hint("shuffle_hash"), "request_id", "left"
    )

    # Every model is expected to score every test request.
    expected_pairs = flagged_requests.filter(is_test).crossJoin(
        broadcast_if_small(model_counts.select("model_name", F.lit(0).alias("n_rows")))
    )
    pairs = repartition_by_request(
        scored_pairs.unionByName(expected_pairs), n_scores + n_models * n_test
    ).groupBy(keys)
    status = (
        F.when(F.col("n_rows") == 0, "unscored")
        .when(is_test.isNull(), "unknown")
        .when(is_test, "matched")
    )
    return pairs.agg(
        F.sum("n_rows").alias("n_rows"), F.max(is_test).alias("_is_test")
    ).select(*keys, "n_rows", status.otherwise("outside").alias("status"))


def alignment_summary(pairs: DataFrame) -> DataFrame:
    """Count each model's duplicate, extra and missing predictions, and flag whether they match the test set one to one."""
    status_counts = [
        F.count_if(F.col("status") == status).alias(f"n_{status}")
        for status in ("matched", "outside", "unknown", "unscored")
    ]
    n_duplicates = F.sum("n_rows") - F.count_if(F.col("n_rows") > 0)
    return (
        pairs.groupBy("model_name")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            n_duplicates.alias("n_repeats"),
            *status_counts,
        )
        .withColumn(
            "aligned",
            F.greatest("n_repeats", "n_outside", "n_unknown", "n_unscored") == 0,
        )
    )
