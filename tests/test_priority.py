import numpy as np
import pytest
from citydesk.priority.score import (
    COMPONENTS,
    Weights,
    compute_budget_size,
    rank_queue,
    score_requests,
)
from citydesk.priority.signals import build_backtest_signals, compute_equity_from_rates
from tests.support import to_pandas, rows, sql

SIGNALS_SCHEMA = """
    request_id bigint, y_proba double, subtype_encoded double, district_rate double,
    is_extreme_rain int, is_extreme_heat int, precipitation_sum double, delayed boolean, planning_area string"""
EXAMPLE_ROWS = [
    (1, 0.9, 1.0, 1.0, 0, 0, 0.0, False, "north"),
    (2, 0.2, 0.0, 0.0, 0, 0, 0.0, True, None),
    (3, 0.5, 0.5, 1.0, 1, 1, 9.0, False, "north"),
    (4, 0.6, 0.75, 0.5, 0, 0, 0.0, True, "south"),
    (5, 1.0, 1.0, 1.0, 0, 0, 0.0, False, "south"),
]


def min_max_scale(values):
    return (values - values.min()) / (values.max() - values.min())


def test_identical_requests_get_neutral_components_and_ties_break_by_id(spark):
    tied_df = spark.createDataFrame(
        [(i, *EXAMPLE_ROWS[0][1:]) for i in range(14, 0, -1)], SIGNALS_SCHEMA
    )
    queue = to_pandas(rank_queue(score_requests(tied_df)))
    assert queue[
        ["urgency", "equity", "context", "priority_score"]
    ].drop_duplicates().values.tolist() == [[0.5, 0.5, 0.5, 0]]
    assert sorted(queue.request_id[queue.selected]) == [1, 2]


def test_budget_size_rounds_down_and_rejects_percent_over_100():
    assert [compute_budget_size(19, percent) for percent in (0, 20, 30, 100)] == [
        0,
        3,
        5,
        19,
    ]
    with pytest.raises(ValueError, match="120"):
        compute_budget_size(19, 120)


def test_changing_one_weight_rescales_others_proportionally():
    weights = Weights().with_share("p_delay", 0.1)
    assert [getattr(weights, name) for name in COMPONENTS] == pytest.approx(
        [0.1, 0.3, 0.375, 0.225]
    )
    with pytest.raises(ValueError, match="negative"):
        Weights(context=-0.1)


def test_missing_district_rate_is_imputed_with_unweighted_mean(spark):
    requests = spark.createDataFrame(
        [(1, "A"), (2, "A"), (2, "A"), (3, None), (4, "C")],
        "request_id int, district_id string",
    )
    rates = spark.createDataFrame(
        [("A", 0.9), ("unknown", 0.5)], "district_id string, rate double"
    )
    assert [
        row[-1] for row in rows(compute_equity_from_rates(requests, rates))
    ] == pytest.approx([0, 0, 1, 0.5])
    assert {
        row[1:] for row in rows(compute_equity_from_rates(requests, rates.limit(0)))
    } == {(False, None, None)}


def test_backtest_signals_require_training_year_data(small_sample, store):
    with pytest.raises(ValueError, match="No closed request of 2023"):
        build_backtest_signals(
            small_sample.replacing(
                requests=small_sample.requests.where("year(opened_at) = 2024")
            ),
            store,
        )
