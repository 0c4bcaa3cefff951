import numpy as np
import pandas as pd
import pytest

from citydesk.models.evaluation import mark_best, align_scores
from citydesk.operators import classification
from citydesk.plans import evaluation, evaluation_sql
from citydesk.sources.tables import Tables
from tests.support import to_pandas, append_input_file, make_request, rows, sql

pytestmark = pytest.mark.usefixtures("like_a_cluster")

SCHEMA = "model string, y_proba double, y_true int"
EXAMPLE_ROWS = [
    ("m", 0.9, 1),
    ("m", 0.8, 0),
    ("m", 0.8, 1),
    ("m", 0.5, 1),
    ("m", 0.3, 0),
    ("m", 0.1, 0),
]


def test_metrics_for_worked_example_and_single_class_groups(spark):
    predictions = spark.createDataFrame(
        [*EXAMPLE_ROWS, ("positive", 0.2, 1), ("negative", 0.7, 0)], SCHEMA
    )
    result = {
        row.model: row
        for row in classification.classification_metrics(
            predictions, ["model"]
        ).collect()
    }
    assert tuple(result["m"])[-6:] == pytest.approx(
        (4 / 6, 2 / 3, 2 / 3, 2 / 3, 0.833333, 0.805556)
    )
    assert tuple(result["positive"])[-6:] == (0, 0, 0, 0, None, 1)
    assert tuple(result["negative"])[-6:] == (0, 0, 0, 0, None, None)


def test_best_f1_ties_resolve_to_lowest_threshold(spark):
    predictions = spark.createDataFrame(
        [*EXAMPLE_ROWS, ("negative", 0.7, 0), ("negative", 0.2, 0)], SCHEMA
    )
    best = classification.best_f1_thresholds(
        classification.sweep_thresholds(predictions, ["model"]), ["model"]
    )
    assert rows(best.select("model", "threshold", "f1")) == [
        ("m", 0.5, pytest.approx(6 / 7)),
        ("negative", 0.2, 0),
    ]


def test_tuned_threshold_is_inclusive_and_default_is_exclusive(spark):
    boundary_df = spark.createDataFrame([(0.5,)], "y_proba double")
    assert tuple(
        boundary_df.select(
            classification.predicted_class(), classification.predicted_class(0.5)
        ).first()
    ) == (0, 1)


def test_baseline_is_never_marked_best(spark):
    metrics = spark.createDataFrame(
        [("base", 0.9), ("b", 0.8), ("a", 0.8)], "model_name string, f1 double"
    )
    assert [
        row.model_name for row in mark_best(metrics, "base").where("is_best").collect()
    ] == ["a"]
    assert mark_best(metrics.limit(1), "base").where("is_best").isEmpty()


def test_approx_ranking_metrics_are_within_tolerance_across_score_distributions(spark):
    rng = np.random.default_rng(3)
    probabilities = rng.random(20_000)
    labels = (rng.random(20_000) < probabilities).astype(int)
    scores = {
        "spread": probabilities,
        "tied": probabilities.round(1),
        "crowded": 0.5 + probabilities * 1e-9,
    }
    predictions_pdf = pd.concat(
        pd.DataFrame({"model": name, "y_proba": score, "y_true": labels})
        for name, score in scores.items()
    )
    predictions = spark.createDataFrame(predictions_pdf)
    exact = (
        to_pandas(classification.classification_metrics(predictions, ["model"]))
        .set_index("model")
        .sort_index()
    )
    estimated = (
        to_pandas(classification.estimate_ranking_quality(predictions, ["model"]))
        .set_index("model")
        .sort_index()
    )
    assert estimated.to_numpy() == pytest.approx(
        exact[estimated.columns].to_numpy(), abs=0.002
    )


def test_approx_ranking_metrics_match_sql_for_input_model_scores(spark, rough):
    columns = ["n_scored", "roc_auc", "average_precision"]
    exact = to_pandas(sql(rough.folder, evaluation_sql.MODEL_COMPARISON)).sort_values(
        "model_name"
    )
    estimated = to_pandas(
        evaluation.approx_ranking_quality(spark, rough.folder)
    ).sort_values("model_name")
    assert estimated[columns].to_numpy() == pytest.approx(
        exact[columns].to_numpy(), abs=0.002
    )


def test_align_scores_reports_every_unmatched_id(spark, tmp_path):
    closed = [
        make_request(request_id, "2024-05-01", "2024-05-02") for request_id in (1, 1, 2)
    ]
    append_input_file(
        tmp_path,
        "requests",
        [
            *closed,
            make_request(3, "2024-05-01"),
            make_request(4, "2023-05-01", "2023-05-02"),
        ],
    )
    score_rows = [(1, "a"), (1, "a"), (3, "a"), (9, "b")]
    scores = spark.createDataFrame(score_rows, "request_id bigint, model_name string")
    assert rows(align_scores(scores, Tables(spark, tmp_path).requests)) == [
        ("a", 1, 2, "matched"),
        ("a", 2, 0, "unscored"),
        ("a", 3, 1, "outside"),
        ("b", 1, 0, "unscored"),
        ("b", 2, 0, "unscored"),
        ("b", 9, 1, "unknown"),
    ]
