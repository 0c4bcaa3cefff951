"""Tests for classifier performance on the holdout year and the outputs of the training job."""

from dataclasses import asdict, replace

import numpy as np
import pytest
from pyspark import SparkContext
from citydesk.functions.outcome import STUDY_YEARS
from citydesk.jobs.models import train_models, training_rows, with_context_features
from citydesk.models.classifiers import (
    QUICK_BUDGET,
    Boosted,
    TrainingBudget,
    Forest,
    Logistic,
    SearchSpace,
    TrainingSet,
    predict,
)
from citydesk.sources.store import Store
from tests.support import (
    assert_results_equal,
    to_pandas,
    physical_plan,
    roc_auc,
    rows,
    sql,
)

SHORT_SEARCH = TrainingBudget(
    n_trials=4,
    search_space=SearchSpace((3, 6), learning_rate=(0.05, 0.3), n_rounds=(30, 60)),
)


@pytest.fixture(scope="module")
def run(spark, feature_set):
    store = Store.scratch(spark)
    return store, train_models(feature_set, store, SHORT_SEARCH)


@pytest.fixture(scope="module")
def trained(run) -> Store:
    return run[0]


@pytest.fixture(scope="module")
def train(feature_set):
    return to_pandas(feature_set.train)


@pytest.fixture(scope="module")
def held_out(feature_set):
    return to_pandas(feature_set.test)


@pytest.fixture
def noise(spark):
    """Return a dataset whose features are independent of the label."""
    features = ["double(hash(id, 1)) AS a", "double(hash(id, 2)) AS b"]
    return spark.range(603).selectExpr(
        "id AS request_id", "int(hash(id) > 0) AS resolved", *features
    )


def test_models_beat_subtype_baseline_and_saved_models_reproduce_metrics(
    run, feature_set, held_out
):
    model_store, result = run
    comparison = to_pandas(result).set_index("model_name")
    assert list(comparison.index) == [
        "logistic",
        "forest",
        "boosted_deep",
        "boosted_light",
        "boosted_tuned",
    ]
    assert list(comparison.index[comparison.is_best]) == [
        comparison.f1.drop("logistic").sort_index().idxmax()
    ]
    for name, metrics in comparison.iterrows():
        predictions = to_pandas(predict(model_store.read_model(name), feature_set.test))
        assert len(predictions) == metrics.n_test == len(held_out)
        assert predictions.y_proba.between(0, 1).all()
        assert metrics.accuracy == pytest.approx(
            (predictions.y_true == (predictions.y_proba > 0.5)).mean()
        )
        assert metrics.roc_auc == pytest.approx(
            roc_auc(predictions.y_true, predictions.y_proba)
        )
        margin = 0 if name == "boosted_deep" else 0.01
        assert (
            metrics.roc_auc
            > roc_auc(held_out.resolved, held_out.subtype_encoded) + margin
        ), name
    assert [
        model_store.read_model(name).stages[-1].getNumTrees
        for name in comparison.index[1:4]
    ] == [200] * 3


def test_logistic_baseline_minimizes_l2_regularized_log_loss(
    trained, feature_set, train
):
    x = np.c_[np.ones(len(train)), train[feature_set.columns]]
    y = train.resolved.to_numpy()
    penalty = np.diag([0] + [1] * len(feature_set.columns))
    weights = np.zeros(x.shape[1])
    for _ in range(12):
        p = 1 / (1 + np.exp(-x @ weights))
        weights -= np.linalg.solve(
            x.T * (p * (1 - p)) @ x + penalty, x.T @ (p - y) + penalty @ weights
        )
    predictions = to_pandas(
        predict(trained.read_model("logistic"), feature_set.train)
    ).set_index("request_id")
    np.testing.assert_allclose(predictions.y_proba[train.request_id], p, atol=1e-3)


def test_best_model_is_saved_with_predictions_and_error_analysis(
    trained, feature_set, held_out
):
    assert_results_equal(
        trained.read("best_predictions"),
        predict(trained.read_model("best_model"), feature_set.test),
        tolerance=0,
    )
    predictions = to_pandas(trained.read("best_predictions"))
    hourly_errors = to_pandas(trained.read("errors_by_hour"))
    assert set(hourly_errors.hour_of_day) <= set(range(24))
    assert len(hourly_errors) == held_out.hour_of_day.nunique()
    assert (
        hourly_errors.false_positives.sum()
        == (predictions.y_pred > predictions.y_true).sum()
    )
    assert (
        to_pandas(trained.read("errors_by_encoding")).n_requests.sum()
        == 2 * (predictions.y_pred != predictions.y_true).sum()
    )
    assert trained.read("attributions").count() == len(held_out) * len(
        feature_set.columns
    )


def test_bucketed_predictions_join_features_without_shuffle(
    trained, feature_set, held_out, like_a_cluster
):
    joined_df = with_context_features(
        trained.read_bucketed("best_predictions"), feature_set
    )
    assert "Exchange" not in physical_plan(joined_df) and joined_df.count() == len(
        held_out
    )


def test_hyperparameter_search_saves_best_trial(trained, train):
    trials = to_pandas(trained.read("tuning_trials"))
    best = trials.loc[trials.mean_roc_auc.idxmax()]
    assert trials.trial[trials.is_best].tolist() == [best.trial]
    assert best.mean_roc_auc > roc_auc(train.resolved, train.subtype_encoded)
    assert all(
        best[param] == value
        for param, value in trained.read_settings("tuned_settings").items()
    )
    assert trained.read_model("boosted_tuned").stages[-1].getNumTrees == best.n_rounds


def test_sampled_trials_cover_search_space():
    space = SearchSpace()
    trials = [asdict(trial) for trial in space.draw(50)]
    for param, (low, high) in asdict(space).items():
        values = [trial[param] for trial in trials]
        assert low <= min(values) <= low + (high - low) / 25
        assert high - (high - low) / 12 <= max(values) <= high
    assert space.draw(5) == space.draw(5) != space.draw(5, seed=1)


@pytest.mark.parametrize(
    "classifier",
    [Logistic(), Forest(n_trees=5), Boosted(3, 0.3, 4, 0.7, 0.7)],
    ids=repr,
)
def test_predictions_match_after_reload_or_refit_on_repartitioned_data(
    noise, store, classifier
):
    model = TrainingSet.of(noise, ["a", "b"], 603).fit(classifier)
    store.write_model("model", model)
    assert_results_equal(
        predict(store.read_model("model"), noise), predict(model, noise), tolerance=0
    )
    refitted_model = TrainingSet.of(noise.repartition(7), ["a", "b"], 603).fit(
        classifier
    )
    assert_results_equal(predict(refitted_model, noise), predict(model, noise))


@pytest.mark.parametrize(
    "classifier", [Forest(3, 5), Boosted(3, 0.3, 2, 0.7, 0.7)], ids=repr
)
def test_seeded_training_is_deterministic_across_core_counts(
    spark, noise, classifier, monkeypatch
):
    features = ["double(hash(id, 1)) AS a", "double(hash(id, 2)) AS b"]
    predictions = []
    for cores in (2, 5):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        train_df = spark.range(0, 80_000, 1, cores).selectExpr(
            "id AS request_id", "int(id % 2) AS resolved", *features
        )
        training_set = TrainingSet.of(train_df, ["a", "b"], 80_000)
        assert training_set.rows.rdd.getNumPartitions() == 4
        predictions.append(predict(training_set.fit(classifier), noise).toArrow())
    assert_results_equal(*predictions)


def test_max_train_rows_takes_sample_stratified_by_label(noise):
    sampled = to_pandas(training_rows(noise, replace(QUICK_BUDGET, max_train_rows=100)))
    assert (
        len(sampled) == 100
        and abs(sampled.resolved.sum() - 100 * to_pandas(noise).resolved.mean()) < 1
    )
