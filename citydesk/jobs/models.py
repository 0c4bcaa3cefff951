"""Train, compare and explain the resolution models using stored features."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import asdict
from functools import partial, reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citydesk.functions.chance import SEED
from citydesk.jobs.features import FeatureSet
from citydesk.models import evaluation
from citydesk.models.classifiers import (
    FULL_BUDGET,
    Classifier,
    TrainingBudget,
    TrainingSet,
    predict,
)
from citydesk.models.evaluation import BY_MODEL, METRICS
from citydesk.models.explain import Explainer
from citydesk.models.tuning import Folds, search
from citydesk.operators import classification
from citydesk.operators.membership import KeySet
from citydesk.operators.sampling import stratified_sample
from citydesk.session import run_in_parallel, materialize, scheduler_pool, spread
from citydesk.sources.store import Store

log = logging.getLogger(__name__)

BASELINE = "logistic"
TUNED = "boosted_tuned"


def training_rows(
    train_df: DataFrame, effort: TrainingBudget = FULL_BUDGET, seed: int = SEED
) -> DataFrame:
    """Return all training rows, or a sample stratified by label if ``effort.max_train_rows`` is set."""
    if effort.max_train_rows is None:
        return train_df
    labels = train_df.select("request_id", "resolved")
    sampled = stratified_sample(
        labels, "request_id", "resolved", effort.max_train_rows, seed
    )
    return materialize(KeySet(sampled.select("request_id")).matching(train_df))


def load_training_set(
    features: FeatureSet, effort: TrainingBudget = FULL_BUDGET
) -> TrainingSet:
    """Load the stored training rows as a ``TrainingSet``."""
    train_df = training_rows(features.train, effort)
    return TrainingSet.of(train_df, features.columns, train_df.count())


def fit_models(
    training_set: TrainingSet,
    store: Store,
    classifiers: Mapping[str, Classifier],
    seed: int = SEED,
) -> dict[str, PipelineModel]:
    """Fit the classifiers in parallel, save each under its name and return the reloaded models."""

    def fit_and_save(name: str) -> PipelineModel:
        with scheduler_pool(store.spark, name):
            store.write_model(name, training_set.fit(classifiers[name], seed))
        return store.read_model(name)

    return dict(
        zip(
            classifiers,
            run_in_parallel(
                store.spark, [partial(fit_and_save, name) for name in classifiers]
            ),
        )
    )


def predict_all_models(models: Mapping[str, PipelineModel], df: DataFrame) -> DataFrame:
    """Return the union of all models' predictions for ``df``, tagged with ``model_name``."""
    predictions = [
        predict(model, df).select(F.lit(name).alias("model_name"), "*")
        for name, model in models.items()
    ]
    return reduce(DataFrame.union, predictions)


def build_validation_folds(
    features: FeatureSet,
    store: Store,
    effort: TrainingBudget = FULL_BUDGET,
    seed: int = SEED,
) -> Folds:
    """Split the stored training rows into stratified folds and persist the fold assignments."""
    return Folds.divide(
        training_rows(features.train, effort, seed), features.columns, store, seed=seed
    )


def tune_model(
    features: FeatureSet,
    folds: Folds,
    store: Store,
    effort: TrainingBudget = FULL_BUDGET,
) -> dict[str, PipelineModel]:
    """Tune the boosted classifier's hyperparameters and refit the best on all training rows as ``boosted_tuned``.

    Also writes ``tuned_settings`` and the ``tuning_trials`` table.
    """
    candidates = effort.search_space.draw_shared(
        effort.n_trials, effort.n_ensembles, folds.seed
    )
    trials, best_classifier = search(folds, candidates, store, features.bundle.root)
    store.write_settings("tuned_settings", asdict(best_classifier))
    store.write("tuning_trials", trials)
    return fit_models(folds.training, store, {TUNED: best_classifier}, folds.seed)


def train_models(
    features: FeatureSet,
    store: Store,
    effort: TrainingBudget = FULL_BUDGET,
    seed: int = SEED,
) -> DataFrame:
    """Fit five classifiers, evaluate them on the test year, save and explain the best, and return the comparison."""
    folds = build_validation_folds(features, store, effort, seed)
    presets = effort.presets
    untuned, tuned = run_in_parallel(
        store.spark,
        [
            lambda: fit_models(folds.training, store, presets, seed),
            lambda: tune_model(features, folds, store, effort),
        ],
    )
    models = untuned | tuned

    predictions = materialize(predict_all_models(models, features.test))
    sweep = materialize(classification.sweep_thresholds(predictions, BY_MODEL))
    comparison = store.write(
        "model_comparison", _compare_models(sweep, folds.training.n_rows)
    )
    best_result = comparison.filter("is_best").first()
    if best_result is None:
        raise ValueError("There are no test requests to compare the models on.")
    log.info(
        "The best model is %s, with F1 %.4f", best_result.model_name, best_result.f1
    )

    best_predictions = predictions.filter(
        F.col("model_name") == best_result.model_name
    ).drop("model_name")
    store.write("best_predictions", best_predictions, buckets=features.buckets)
    enriched_predictions = with_context_features(
        store.read_bucketed("best_predictions"), features
    )
    report_builders = {
        "curves": lambda: classification.curve_points(sweep, BY_MODEL),
        "best_thresholds": lambda: classification.best_f1_thresholds(sweep, BY_MODEL),
        "confusion_counts": lambda: classification.confusion_matrix(
            predictions, BY_MODEL
        ),
        "errors_by_hour": lambda: evaluation.errors_by(
            enriched_predictions, ["hour_of_day"]
        ),
        "errors_by_encoding": lambda: evaluation.error_histograms(enriched_predictions),
    }
    explain = partial(
        _save_and_explain_model, models[best_result.model_name], features, store
    )
    run_in_parallel(store.spark, [partial(store.write_all, report_builders), explain])
    store.require(
        [
            *models,
            *report_builders,
            "tuned_settings",
            "best_model",
            "attributions",
            "importances",
            "dependence",
        ]
    )
    return comparison.orderBy(
        F.array_position(F.lit(list(models)), F.col("model_name"))
    )


def train_on_stored_features(
    features_folder: str,
    store: Store,
    effort: TrainingBudget = FULL_BUDGET,
    seed: int = SEED,
) -> DataFrame:
    """Fit, compare and explain five classifiers on features written to ``features_folder`` by an earlier run."""
    return train_models(
        FeatureSet.load(Store(store.spark, features_folder)), store, effort, seed
    )


def _compare_models(sweep: DataFrame, n_train: int) -> DataFrame:
    metrics = classification.sweep_metrics(sweep, BY_MODEL).select(
        "model_name",
        F.lit(n_train).cast("bigint").alias("n_train"),
        F.col("n_scored").alias("n_test"),
        F.col("n_positive").alias("n_test_resolved"),
        *METRICS,
    )
    return evaluation.mark_best(metrics, BASELINE)


def with_context_features(predictions: DataFrame, features: FeatureSet) -> DataFrame:
    """Join predictions with the unscaled opening hour and district and request type resolution rates."""
    unscaled = features.state.scaler.unscaled
    context_features = features.test.select(
        "request_id",
        F.rint(unscaled("hour_of_day")).cast("int").alias("hour_of_day"),
        *[
            unscaled(feature).alias(feature)
            for feature in ("district_encoded", "type_encoded")
        ],
    )
    return predictions.join(context_features, "request_id")


def _save_and_explain_model(
    model: PipelineModel, features: FeatureSet, store: Store
) -> None:
    store.write_model("best_model", model)
    explainer = Explainer(model, store, "best_model")
    explanations = materialize(explainer.explain(spread(features.test)))
    importances = store.write("importances", explainer.importances(explanations))
    store.write_all(
        {
            "attributions": lambda: explainer.by_feature(explanations),
            "dependence": lambda: explainer.dependence(explanations, importances),
        }
    )
