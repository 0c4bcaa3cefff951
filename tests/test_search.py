"""Tests for hyperparameter trials that share fitted ensembles, which should be equivalent to separate fits."""

from dataclasses import asdict, replace

import pytest

from citydesk.models.classifiers import FULL_BUDGET, Boosted, SearchSpace

BOOSTING_PARAMS = Boosted(
    max_depth=3, learning_rate=0.3, n_rounds=5, row_fraction=0.7, feature_fraction=0.5
)


@pytest.fixture
def examples(spark):
    features = ["hash(id, 1) / 2e9 AS a", "hash(id, 2) / 2e9 AS b"]
    return spark.range(600).selectExpr(
        "id AS request_id", *features, "int(a * a + b > hash(id) / 2e9) AS resolved"
    )


@pytest.mark.parametrize("n_ensembles", [FULL_BUDGET.n_ensembles, 7, 10])
def test_shared_trials_stay_within_bounds_and_include_integer_endpoints(n_ensembles):
    space = SearchSpace()
    trials = space.draw_shared(FULL_BUDGET.n_trials, n_ensembles)
    assert (
        len(set(trials)) == 50
        and len({replace(trial, n_rounds=0) for trial in trials}) == n_ensembles
    )
    for param, (low, high) in asdict(space).items():
        values = [getattr(trial, param) for trial in trials]
        assert low <= min(values) < max(values) <= high
        assert param not in ("max_depth", "n_rounds") or (min(values), max(values)) == (
            low,
            high,
        )
    assert space.draw_shared(5, 5) == space.draw(5)
