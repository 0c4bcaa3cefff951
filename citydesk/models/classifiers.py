"""Classifiers that predict on-time resolution, built as MLlib pipelines over named feature columns."""

from __future__ import annotations

import random
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from typing import Protocol

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citydesk.functions.chance import SEED
from citydesk.models.boosting import BoostingLearner
from citydesk.models.forest import ForestLearner
from citydesk.operators.classification import predicted_class
from citydesk.session import fixed_layout, materialize

_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


class Classifier(Protocol):
    """A model configuration that builds an MLlib estimator predicting ``label`` from ``features``."""

    def learner(self, n_rows: int, seed: int) -> Estimator: ...


@dataclass(frozen=True)
class Logistic:
    """L2-regularized logistic regression. Minimizes ``c`` times the total log loss plus half the squared L2 norm."""

    c: float = 1.0
    max_iterations: int = 1_000

    def learner(self, n_rows: int, seed: int) -> Estimator:
        # MLlib averages the loss over rows, and with standardization enabled would penalize rescaled coefficients.
        return LogisticRegression(
            regParam=1 / (self.c * n_rows),
            standardization=False,
            maxIter=self.max_iterations,
        )


@dataclass(frozen=True)
class Forest:
    """Random forest of bootstrapped trees that consider ``sqrt(n_features)`` features at each split."""

    n_trees: int = 200
    max_depth: int = 16
    min_leaf: int = 10

    def learner(self, n_rows: int, seed: int) -> Estimator:
        return ForestLearner(n_rows, seed, **asdict(self))


@dataclass(frozen=True)
class Boosted:
    """Gradient-boosted trees with log loss."""

    max_depth: int
    learning_rate: float
    n_rounds: int = 200
    row_fraction: float = 1.0
    feature_fraction: float = 1.0
    min_leaf_weight: int = 1

    def learner(self, n_rows: int, seed: int) -> Estimator:
        return BoostingLearner(n_rows, seed, **asdict(self))


@dataclass(frozen=True)
class SearchSpace:
    """Inclusive bounds for each hyperparameter. The learning rate is searched on a log scale."""

    max_depth: tuple[int, int] = (3, 9)
    learning_rate: tuple[float, float] = (0.01, 0.3)
    n_rounds: tuple[int, int] = (100, 500)
    row_fraction: tuple[float, float] = (0.6, 1.0)
    feature_fraction: tuple[float, float] = (0.6, 1.0)
    min_leaf_weight: tuple[int, int] = (1, 7)

    def draw(self, n_trials: int, seed: int = SEED) -> list[Boosted]:
        """Sample a Latin hypercube. Each range has one stratum per trial, so even a short search covers it."""
        rng = random.Random(seed)

        def sample_quantiles() -> list[float]:
            return [
                (stratum + rng.random()) / n_trials
                for stratum in rng.sample(range(n_trials), n_trials)
            ]

        def sample_int(low: int, high: int) -> list[int]:
            return [low + int(q * (high - low + 1)) for q in sample_quantiles()]

        def sample_uniform(low: float, high: float) -> list[float]:
            return [low + q * (high - low) for q in sample_quantiles()]

        def sample_log_uniform(low: float, high: float) -> list[float]:
            return [low * (high / low) ** q for q in sample_quantiles()]

        trial_params = zip(
            sample_int(*self.max_depth),
            sample_log_uniform(*self.learning_rate),
            sample_int(*self.n_rounds),
            sample_uniform(*self.row_fraction),
            sample_uniform(*self.feature_fraction),
            sample_int(*self.min_leaf_weight),
        )
        return [Boosted(*params) for params in trial_params]

    def draw_shared(
        self, n_trials: int, n_ensembles: int, seed: int = SEED
    ) -> list[Boosted]:
        """Sample trials that need only ``n_ensembles`` fits per fold by evaluating each ensemble at several round counts.

        Depths are evenly spaced over their range. The shallowest ensemble gets the most rounds, and deeper ones get
        fewer to keep depth times rounds constant, so that fit times are similar. If ``n_ensembles >= n_trials``, no
        fits are shared and :meth:`draw` samples depth and rounds independently.
        """
        if n_ensembles >= n_trials:
            return self.draw(n_trials, seed)

        def int_linspace(start: int, stop: int, n: int) -> list[int]:
            return [
                start + round((stop - start) * step / max(n - 1, 1))
                for step in range(n)
            ]

        (min_rounds, max_rounds), trials = self.n_rounds, []
        ensembles = zip(
            self.draw(n_ensembles, seed), int_linspace(*self.max_depth, n_ensembles)
        )
        for ensemble_idx, (params, depth) in enumerate(ensembles):
            ensemble_rounds = max(min_rounds, max_rounds * self.max_depth[0] // depth)
            round_counts = int_linspace(
                ensemble_rounds,
                min_rounds,
                len(range(ensemble_idx, n_trials, n_ensembles)),
            )
            trials += [
                replace(params, max_depth=depth, n_rounds=n_rounds)
                for n_rounds in sorted(round_counts)
            ]
        return trials


@dataclass(frozen=True)
class TrainingBudget:
    """Ensemble sizes and hyperparameter search limits.

    The ``n_trials`` trials share ``n_ensembles`` fits, so search time scales only with ``n_ensembles``. The default
    suits a single machine; on a cluster, ten or more ensembles cover far more depths and learning rates.

    If ``max_train_rows`` is set, classifiers are fitted on a sample of that size, stratified by label. Features
    are still fitted on all training requests, and every test request is still scored.
    """

    n_trees: int = 200
    forest_depth: int = 16
    n_rounds: int = 200
    n_trials: int = 50
    search_space: SearchSpace = SearchSpace()
    max_train_rows: int | None = None
    n_ensembles: int = 2

    @property
    def forest(self) -> Forest:
        return Forest(self.n_trees, self.forest_depth)

    @property
    def boosted_deep(self) -> Boosted:
        return Boosted(max_depth=6, learning_rate=0.3, n_rounds=self.n_rounds)

    @property
    def boosted_light(self) -> Boosted:
        return Boosted(
            max_depth=5, learning_rate=0.1, n_rounds=self.n_rounds, min_leaf_weight=20
        )

    @property
    def presets(self) -> dict[str, Classifier]:
        """Classifiers with fixed hyperparameters, keyed by name."""
        boosted = {
            "boosted_deep": self.boosted_deep,
            "boosted_light": self.boosted_light,
        }
        return {"logistic": Logistic(), "forest": self.forest, **boosted}


FULL_BUDGET = TrainingBudget()
# For interactive use: all rows and features, but smaller ensembles and a short search.
QUICK_BUDGET = TrainingBudget(
    n_trees=20,
    forest_depth=10,
    n_rounds=10,
    n_trials=2,
    search_space=SearchSpace(n_rounds=(5, 10)),
)


@dataclass(frozen=True)
class TrainingSet:
    """Labelled feature vectors, partitioned and materialized once for reuse across fits."""

    rows: DataFrame
    n_rows: int
    assembler: VectorAssembler

    @classmethod
    def of(
        cls,
        train_df: DataFrame,
        feature_columns: Sequence[str],
        n_rows: int,
        keep: Sequence[str] = (),
    ) -> TrainingSet:
        """Build a training set laid out by id. Learners sample by partition and position, so this makes fits reproducible."""
        if n_rows == 0:
            raise ValueError("There are no training requests.")
        assembler = VectorAssembler(
            inputCols=list(feature_columns), outputCol="features"
        )
        partitioned = fixed_layout(train_df, n_rows, "request_id")
        label = (
            F.col("resolved")
            .cast("double")
            .alias("label", metadata=_BINARY_LABEL_METADATA)
        )
        return cls(
            materialize(
                assembler.transform(partitioned).select("features", label, *keep)
            ),
            n_rows,
            assembler,
        )

    def subset(self, condition: Column, n_rows: int) -> TrainingSet:
        """Filter by a condition on the ``keep`` columns. ``n_rows`` is the number of matching rows."""
        return replace(self, rows=self.rows.filter(condition), n_rows=n_rows)

    def fit(self, classifier: Classifier, seed: int = SEED) -> PipelineModel:
        """Fit the classifier and return a pipeline model that takes the named feature columns."""
        return PipelineModel(
            [self.assembler, classifier.learner(self.n_rows, seed).fit(self.rows)]
        )


def input_columns(model: PipelineModel) -> list[str]:
    """Return the feature columns of a fitted model, in order."""
    return model.stages[0].getInputCols()


def probability(transformed: DataFrame) -> Column:
    """Return the probability of on-time resolution from a model's output."""
    return (
        vector_to_array("probability")[1]
        if "probability" in transformed.columns
        else F.col("prediction")
    )


def predict(
    model: PipelineModel, features: DataFrame, threshold: float | None = None
) -> DataFrame:
    """Score requests, returning ``request_id``, ``y_true`` (null for open requests), ``y_proba`` and ``y_pred``."""
    scored = model.transform(features)
    return scored.select(
        "request_id",
        F.col("resolved").alias("y_true"),
        probability(scored).alias("y_proba"),
    ).withColumn("y_pred", predicted_class(threshold))
