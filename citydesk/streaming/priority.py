"""Score requests as they arrive, using the scaler fitted by the last batch ranking."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citydesk.features.state import TrainingStatistics
from citydesk.functions.numeric import double
from citydesk.functions.outcome import STUDY_YEARS, SplitYears
from citydesk.models.evaluation import get_model_scores
from citydesk.priority.score import (
    BUDGET_PERCENT,
    DEFAULT_WEIGHTS,
    PriorityScaler,
    Weights,
    rank_queue,
)
from citydesk.priority.signals import (
    DEPLOYED_MODEL,
    TARGET_ENCODED_COLUMNS,
    build_backtest_signals,
    describe,
    build_signals,
)
from citydesk.session import materialize
from citydesk.sources.changelog import ChangeLog, get_last_batch_number, near
from citydesk.sources.store import Store
from citydesk.sources.tables import Tables
from citydesk.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream

_FROZEN_RANKING_NAME = "frozen_ranking"
_SCORED_SCHEMA = "request_id bigint, priority_score double, flagged boolean"
_PENDING_SCHEMA = "request_id bigint, opened_at timestamp_ntz, delayed boolean, subtype string, district_id string"


def freeze_ranking(
    tables: Tables,
    store: Store,
    weights: Weights,
    budget_percent: float,
    years: SplitYears,
) -> None:
    """Save the batch ranking's fitted state: rates, rain statistics, scaling ranges and the lowest selected score."""
    with store.new_bundle(_FROZEN_RANKING_NAME) as bundle:
        signals = materialize(build_backtest_signals(tables, bundle, years=years))
        scaler = PriorityScaler.fit(signals, weights)
        queue = rank_queue(
            scaler.apply(signals).select("request_id", "priority_score"), budget_percent
        )
        cutoff = queue.filter("selected").agg(F.min("priority_score")).first()[0]
        bundle.write_settings("scale", {**asdict(scaler), "cutoff": cutoff})


def follow_priorities(
    tables: Tables,
    store: Store,
    pace: TriggerConfig = AVAILABLE_NOW,
    weights: Weights = DEFAULT_WEIGHTS,
    budget_percent: float = BUDGET_PERCENT,
    years: SplitYears = STUDY_YEARS,
) -> DataFrame:
    """Append each incoming request that the deployed model has scored to ``scored_requests``, flagged if urgent.

    The ranking is frozen on the first run, so a request's score does not depend on the rest of its micro-batch.
    Requests that have no prediction yet go to ``waiting_requests``. They are retried on every start, and in any batch
    where the predictions have changed.
    """
    if not store.has(_FROZEN_RANKING_NAME):
        freeze_ranking(tables, store, weights, budget_percent, years)
    frozen_ranking = store.bundle(_FROZEN_RANKING_NAME)
    training_stats, settings = TrainingStatistics.load(
        frozen_ranking
    ), frozen_ranking.read_settings("scale")
    scaler = PriorityScaler.from_settings(settings)
    flagged = F.coalesce(
        F.col("priority_score") >= double(settings["cutoff"]), F.lit(False)
    ).alias("flagged")
    scored = ChangeLog(store, "scored_requests", _SCORED_SCHEMA)

    def get_unscored_requests(requests: DataFrame) -> DataFrame:
        return requests.dropDuplicates(["request_id"]).join(
            scored.read(), "request_id", "left_anti"
        )

    pending, previous_files = (
        ChangeLog(store, "waiting_requests", _PENDING_SCHEMA, get_unscored_requests),
        None,
    )

    def write_scores(with_predictions: DataFrame) -> None:
        scores = scaler.apply(
            build_signals(with_predictions, tables.weather, training_stats)
        )
        scored.append_new(
            scores.select("request_id", "priority_score", flagged), "request_id"
        )

    def retry_pending(predictions: DataFrame) -> None:
        nonlocal previous_files
        current_files = frozenset(predictions.inputFiles())
        if get_last_batch_number(pending.store) and (
            current_files != previous_files or not current_files
        ):
            write_scores(
                pending.read().join(
                    get_model_scores(predictions, DEPLOYED_MODEL), "request_id"
                )
            )
        previous_files = current_files

    def process_batch(batch_df: DataFrame) -> None:
        predictions = tables.model_scores
        request_attributes = materialize(describe(batch_df))
        retry_pending(predictions)
        candidate_scores = get_model_scores(
            predictions.filter(near(request_attributes, "request_id")), DEPLOYED_MODEL
        )
        joined = materialize(
            request_attributes.join(candidate_scores, "request_id", "left")
        )
        write_scores(joined.filter("y_proba IS NOT NULL"))
        pending.append(joined.filter("y_proba IS NULL"))

    retry_pending(tables.model_scores)
    requests = tables.stream("requests", pace.files_per_batch)
    input_stream = requests.select(
        "request_id", "opened_at", "closed_at", *TARGET_ENCODED_COLUMNS
    )
    run_stream(input_stream, process_batch, store, "priorities", pace)
    return scored.read()
