"""Review the priority weights quarterly against known outcomes, and build ranked lists for borough managers."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, astuple
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citydesk.functions.numeric import fast_round
from citydesk.functions.outcome import RESOLUTION_SLA, STUDY_YEARS, SplitYears
from citydesk.functions.text import safe_folder_name
from citydesk.operators.reshape import create_literal_table
from citydesk.priority import evaluation
from citydesk.priority.reviews import (
    MAX_LABEL_LENGTH,
    REASON_LABELS,
    select_best_scenario,
    borough_lists,
)
from citydesk.priority.score import (
    BUDGET_PERCENT,
    COMPONENTS,
    DEFAULT_WEIGHTS,
    Weights,
    rank_queue,
    score_requests,
    weighted_sum,
)
from citydesk.priority.signals import (
    DEPLOYED_MODEL,
    build_backtest_signals,
    with_planning_area,
)
from citydesk.session import run_in_parallel
from citydesk.sources.store import Store
from citydesk.sources.tables import Tables

_REVIEW_SCHEMA = f"""
    quarter_start date, n_review bigint, {", ".join(f"{name}_weight double" for name in COMPONENTS)},
    review_areas int, review_hits bigint, n_scored bigint, n_delayed bigint, n_selected bigint, n_areas int,
    hits bigint, standard_hits bigint"""


def review_weights(
    tables: Tables,
    store: Store,
    weights: Weights = DEFAULT_WEIGHTS,
    budget_percent: float = BUDGET_PERCENT,
    model_name: str = DEPLOYED_MODEL,
    years: SplitYears = STUDY_YEARS,
) -> DataFrame:
    """Tune each quarter's weights on the previous quarter and evaluate them against the base ``weights``.

    To avoid look-ahead bias, a review uses only requests whose seven-day SLA expired before the quarter began. If there
    are none, it falls back to the base weights. Each quarter is written as a ``quarter=<start>`` bundle containing its
    ``scenarios``, the chosen ``weights`` and the resulting ``selection``. ``weight_review`` summarizes all quarters.
    """
    scored = with_planning_area(
        score_requests(build_backtest_signals(tables, store, model_name, years)),
        tables.districts,
    )
    review_input = scored.select(
        "request_id", "opened_date", "delayed", "planning_area", *COMPONENTS
    )
    with_quarter = review_input.withColumn(
        "quarter_start", F.trunc("opened_date", "quarter")
    )
    components = store.write("components", with_quarter, partition_by=["quarter_start"])
    quarter_starts = sorted(
        start for (start,) in components.select("quarter_start").distinct().collect()
    )
    review_tasks = [
        partial(_review_quarter, components, start, store, weights, budget_percent)
        for start in quarter_starts
    ]
    return store.write(
        "weight_review",
        create_literal_table(
            store.spark, run_in_parallel(store.spark, review_tasks), _REVIEW_SCHEMA
        ),
    )


def load_quarter_weights(store: Store, quarter_start: date) -> Weights:
    """Load the weights that :func:`review_weights` chose for a quarter."""
    return Weights(**store.bundle(f"quarter={quarter_start}").read_settings("weights"))


def _review_quarter(
    components: DataFrame,
    start: date,
    store: Store,
    base: Weights,
    budget_percent: float,
) -> tuple:
    current_quarter = components.filter(F.col("quarter_start") == start)
    previous_quarter = components.filter(
        F.col("quarter_start") == F.add_months(F.lit(start), -3)
    )
    known_outcomes = previous_quarter.filter(
        F.col("opened_date") < start - RESOLUTION_SLA
    )

    def select_requests(weights: Weights) -> DataFrame:
        scored = current_quarter.withColumn(
            "priority_score", fast_round(weighted_sum(asdict(weights)))
        )
        return rank_queue(scored, budget_percent).filter("selected").drop("selected")

    with store.new_bundle(f"quarter={start}") as bundle:
        scenarios = bundle.write(
            "scenarios",
            evaluation.weight_sweep(
                known_outcomes, base, budget_percent, with_areas=True
            ),
        )
        best_scenario = select_best_scenario(scenarios.collect(), base)
        n_review = known_outcomes.count()
        quarter_weights = (
            base.with_share(best_scenario.component, best_scenario.weight_percent / 100)
            if n_review
            else base
        )
        bundle.write_settings("weights", asdict(quarter_weights))
        selection = bundle.write(
            "selection", select_requests(Weights(**bundle.read_settings("weights")))
        )

    delayed_count = F.count_if("delayed")
    return (
        start,
        n_review,
        *map(float, astuple(quarter_weights)),
        best_scenario.n_areas,
        best_scenario.hits,
        *current_quarter.agg(F.count("*"), delayed_count).first(),
        *selection.agg(
            F.count("*"), F.count_distinct("planning_area"), delayed_count
        ).first(),
        *select_requests(base).agg(delayed_count).first(),
    )


def brief_boroughs(
    tables: Tables,
    store: Store,
    weights: Weights = DEFAULT_WEIGHTS,
    budget_percent: float = BUDGET_PERCENT,
    labels: Mapping[str, str] = REASON_LABELS,
    label_length: int = MAX_LABEL_LENGTH,
    model_name: str = DEPLOYED_MODEL,
    years: SplitYears = STUDY_YEARS,
) -> DataFrame:
    """Write a ranked list of selected requests per borough, with the main reason for each selection.

    The ranked ``briefed_queue`` is written first. ``borough_lists`` is partitioned by borough, sorted by rank, and
    atomically replaces all earlier lists. Request types are truncated to ``label_length``.
    """
    scored = score_requests(
        build_backtest_signals(tables, store, model_name, years), weights
    )
    ranked = rank_queue(
        scored.select("request_id", *COMPONENTS, "priority_score"), budget_percent
    )
    queue = store.write("briefed_queue", ranked)
    lists = borough_lists(
        queue, tables.requests, tables.districts, weights, labels, label_length
    )
    sort_keys = ["list", "borough_rank"]
    sorted_lists = (
        lists.withColumn("list", safe_folder_name("borough"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    return store.write("borough_lists", sorted_lists, partition_by=["list"]).drop(
        "list"
    )
