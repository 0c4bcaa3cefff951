"""Exact binary classification metrics computed from a predictions DataFrame.

The input has the label ``y_true`` (1 or 0) and the positive-class probability ``y_proba``. Every function evaluates all
``groups`` (models, months, folds) in one query plan. Tied scores are aggregated before sorting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citydesk.functions.numeric import flag, ratio_or_zero, fast_round
from citydesk.operators.counts import COUNT
from citydesk.operators.lookup import broadcast_if_small
from citydesk.operators.ranking import running_totals
from citydesk.session import materialize

DEFAULT_THRESHOLD = 0.5

# Confusion matrix cells, keyed by (label, prediction).
OUTCOMES = {(1, 1): "TP", (0, 0): "TN", (0, 1): "FP", (1, 0): "FN"}

_LABEL_COUNT_COLUMNS = ("positives", "negatives")


def predicted_class(threshold: float | None = None) -> Column:
    """Return 1 where ``y_proba`` exceeds 0.5, or is at least ``threshold`` if one is given, and 0 otherwise."""
    probability = F.col("y_proba")
    return flag(
        probability > DEFAULT_THRESHOLD
        if threshold is None
        else probability >= threshold
    )


def outcome() -> Column:
    """Label each prediction as ``TP``, ``TN``, ``FP`` or ``FN``."""
    prefix = F.when(F.col("y_true") == predicted_class(), "T").otherwise("F")
    return F.concat(prefix, F.when(predicted_class() == 1, "P").otherwise("N"))


def confusion_matrix(predictions: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Return four rows per group with the count and share of each outcome."""
    cells = [
        F.struct(
            F.lit(name).alias("outcome"),
            F.lit(label).alias("y_true"),
            F.lit(prediction).alias("y_pred"),
            F.count_if(
                (F.col("y_true") == label) & (predicted_class() == prediction)
            ).alias(COUNT),
        )
        for (label, prediction), name in OUTCOMES.items()
    ]
    counts = predictions.groupBy(*groups).agg(
        F.array(*cells).alias("_cells"), F.count("*").alias("_n")
    )
    return (
        counts.select(*groups, "_n", F.inline("_cells"))
        .withColumn("share", F.col(COUNT) / F.col("_n"))
        .drop("_n")
    )


def _label_counts() -> list[Column]:
    return [
        F.count_if(F.col("y_true") == 1).alias("positives"),
        F.count_if(F.col("y_true") == 0).alias("negatives"),
    ]


def sweep_thresholds(predictions: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Count ``positives`` and ``negatives`` per group and distinct score, returning the score as ``threshold``.

    The ``_so_far`` columns are cumulative counts at or above the threshold; the ``_total`` columns are group totals.
    """
    score_counts = predictions.groupBy(
        *groups, F.col("y_proba").alias("threshold")
    ).agg(*_label_counts())
    return running_totals(
        score_counts, [F.desc("threshold")], _LABEL_COUNT_COLUMNS, groups
    )


def _cumulative_precision() -> Column:
    return F.col("positives_so_far") / (
        F.col("positives_so_far") + F.col("negatives_so_far")
    )


def _roc_auc() -> Column:
    """Return the ROC AUC aggregate: the fraction of (positive, negative) pairs ranked correctly, counting ties as half."""
    concordant_pairs = F.sum(
        F.col("negatives") * (F.col("positives_so_far") - F.col("positives") / 2)
    )
    return F.try_divide(
        concordant_pairs, F.sum("positives").cast("double") * F.sum("negatives")
    )


def _mean_over_positives(value: Column) -> Column:
    return F.try_divide(F.sum(F.col("positives") * value), F.sum("positives"))


def _predicted_positive_counts(is_predicted_positive: Column) -> tuple[Column, Column]:
    """Return aggregates counting the true and false positives among rows where ``is_predicted_positive`` holds."""
    true_positives, false_positives = (
        F.sum(F.when(is_predicted_positive, F.col(label)).otherwise(0))
        for label in _LABEL_COUNT_COLUMNS
    )
    return true_positives, false_positives


def _f1(true_positives: Column, false_positives: Column, positives: Column) -> Column:
    return ratio_or_zero(
        2 * true_positives, true_positives + false_positives + positives
    )


def _decision_metrics(true_positives: Column, false_positives: Column) -> list[Column]:
    positives = F.sum("positives")
    negatives = F.sum("negatives")
    return [
        (
            (true_positives + negatives - false_positives) / (positives + negatives)
        ).alias("accuracy"),
        ratio_or_zero(true_positives, true_positives + false_positives).alias(
            "precision"
        ),
        ratio_or_zero(true_positives, positives).alias("recall"),
        _f1(true_positives, false_positives, positives).alias("f1"),
    ]


def curve_points(sweep: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Return every point on the ROC and precision-recall curves."""
    return sweep.select(
        *groups,
        "threshold",
        F.col("positives_so_far").alias("true_positives"),
        F.col("negatives_so_far").alias("false_positives"),
        F.try_divide("positives_so_far", "positives_total").alias("recall"),
        F.try_divide("negatives_so_far", "negatives_total").alias(
            "false_positive_rate"
        ),
        _cumulative_precision().alias("precision"),
    )


def sweep_metrics(sweep: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compute counts, ROC AUC and average precision, plus accuracy, precision, recall and F1 at the default threshold."""
    positives = F.sum("positives")
    negatives = F.sum("negatives")
    true_positives, false_positives = _predicted_positive_counts(
        F.col("threshold") > DEFAULT_THRESHOLD
    )
    n = positives + negatives
    return sweep.groupBy(*groups).agg(
        n.alias("n_scored"),
        positives.alias("n_positive"),
        (
            F.sum(F.col("threshold") * (F.col("positives") + F.col("negatives"))) / n
        ).alias("mean_proba"),
        *_decision_metrics(true_positives, false_positives),
        _roc_auc().alias("roc_auc"),
        _mean_over_positives(_cumulative_precision()).alias("average_precision"),
    )


def classification_metrics(predictions: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compute :func:`sweep_metrics` directly from predictions."""
    return sweep_metrics(sweep_thresholds(predictions, groups), groups)


def metrics_at(predictions: DataFrame, thresholds: Sequence[float]) -> DataFrame:
    """Compute row count, accuracy, precision, recall and F1 per threshold, predicting 1 for scores at or above it."""
    is_predicted_positive = F.col("y_proba") >= F.col("threshold")
    counts = (
        predictions.withColumn("threshold", F.explode(F.lit(sorted(set(thresholds)))))
        .groupBy("threshold", is_predicted_positive.alias("called"))
        .agg(*_label_counts())
    )
    positives = F.sum("positives")
    negatives = F.sum("negatives")
    true_positives, false_positives = _predicted_positive_counts(F.col("called"))
    return counts.groupBy("threshold").agg(
        (positives + negatives).alias("n_scored"),
        *_decision_metrics(true_positives, false_positives),
    )


def best_f1_thresholds(sweep: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Return the threshold that maximizes F1 per group (the lowest on ties) and its F1 gain over the default."""
    precision = _cumulative_precision()
    recall = ratio_or_zero(F.col("positives_so_far"), F.col("positives_total"))
    f1 = _f1(
        F.col("positives_so_far"), F.col("negatives_so_far"), F.col("positives_total")
    )
    rounded_f1 = fast_round(2 * precision * recall / (precision + recall + 1e-8), 12)
    point = F.struct(
        "threshold",
        precision.alias("precision"),
        recall.alias("recall"),
        f1.alias("f1"),
    )
    best = sweep.groupBy(*groups).agg(
        F.max_by(point, F.struct(rounded_f1, -F.col("threshold"))).alias("_best"),
        _f1(
            *_predicted_positive_counts(F.col("threshold") >= DEFAULT_THRESHOLD),
            F.sum("positives"),
        ).alias("f1_default"),
    )
    return best.select(
        *groups,
        "_best.*",
        "f1_default",
        (F.col("_best.f1") - F.col("f1_default")).alias("f1_gain"),
    )


def estimate_ranking_quality(
    predictions: DataFrame,
    groups: Sequence[str],
    tolerance: float = 0.002,
    n_bands: int = 16_384,
) -> DataFrame:
    """Approximate ROC AUC and average precision to within ``tolerance`` by binning scores into narrow bands.

    Only the order within a band is unknown, so the band counts also bound the error. If scores are so concentrated that
    the bound exceeds the tolerance, only the bands contributing the most error are split into their distinct scores.
    """
    banded = predictions.withColumn("_band", F.floor(F.col("y_proba") * n_bands))
    aggregates = [
        *_label_counts(),
        F.max("y_proba").alias("_top"),
        (F.min("y_proba") < F.max("y_proba")).alias("_mixed"),
    ]
    bands = materialize(
        _flag_bands_to_refine(
            banded.groupBy(*groups, "_band").agg(*aggregates), groups, tolerance
        )
    )

    bands_to_refine = bands.filter("_crowded").select(*groups, "_band")
    if not bands_to_refine.isEmpty():
        rows_to_refine = banded.join(
            broadcast_if_small(bands_to_refine), bands_to_refine.columns, "left_semi"
        )
        score_counts = (
            rows_to_refine.groupBy(*groups, "y_proba").agg(*aggregates).drop("y_proba")
        )
        refined_bands = score_counts.union(
            bands.filter("NOT _crowded").select(*score_counts.columns)
        )
        bands = running_totals(
            refined_bands, [F.desc("_top")], _LABEL_COUNT_COLUMNS, groups
        )

    lower, upper = _precision_bounds()
    return bands.groupBy(*groups).agg(
        (F.sum("positives") + F.sum("negatives")).alias("n_scored"),
        F.sum("positives").alias("n_positive"),
        _roc_auc().alias("roc_auc"),
        _mean_over_positives(
            F.coalesce((lower + upper) / 2, _cumulative_precision())
        ).alias("average_precision"),
    )


def _precision_bounds() -> tuple[Column, Column]:
    """Bound the precision at a positive in a multi-score band by ranking all or none of the band's negatives above it."""
    true_positives = F.col("positives_so_far")
    false_positives = F.col("negatives_so_far")
    min_true_positives = true_positives - F.col("positives") + 1
    lower = min_true_positives / (min_true_positives + false_positives)
    upper = F.try_divide(
        true_positives, true_positives + false_positives - F.col("negatives")
    )
    return F.when(F.col("_mixed"), lower), F.when(F.col("_mixed"), upper)


def _flag_bands_to_refine(
    bands: DataFrame, groups: Sequence[str], tolerance: float
) -> DataFrame:
    """Add cumulative counts and flag as ``_crowded`` the fewest bands to refine to keep the error within ``tolerance``."""
    group_window = Window.partitionBy(*groups)
    bands = bands.select(
        "*",
        *[
            F.sum(label)
            .over(group_window.orderBy(F.desc("_band")))
            .alias(f"{label}_so_far")
            for label in _LABEL_COUNT_COLUMNS
        ],
        *[
            F.sum(label).over(group_window).alias(f"{label}_total")
            for label in _LABEL_COUNT_COLUMNS
        ],
    )
    lower, upper = _precision_bounds()
    auc_uncertainty = F.when(
        F.col("_mixed"), F.try_divide("negatives", "negatives_total")
    )
    error = (
        F.try_divide("positives", "positives_total")
        * F.greatest(upper - lower, auc_uncertainty)
        / 2
    )
    cumulative_error = F.coalesce(
        F.sum(error).over(group_window.orderBy(error, "_band")), F.lit(0.0)
    )
    return bands.withColumn("_crowded", cumulative_error > tolerance)
