"""Budget-constrained prioritization, backtested on the test year's closed requests unless stated otherwise."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citydesk.features.observed import WORKLOAD_FEATURES
from citydesk.functions.outcome import STUDY_YEARS
from citydesk.jobs import priority as jobs
from citydesk.jobs.backlog import replay_backlog
from citydesk.jobs.feed_triage import triage_feed
from citydesk.jobs.reviews import brief_boroughs, review_weights
from citydesk.jobs.study import run_study
from citydesk.models.classifiers import FULL_BUDGET, TrainingBudget
from citydesk.priority import evaluation, signals
from citydesk.priority.score import (
    COMPONENTS,
    DEFAULT_WEIGHTS,
    rank_queue,
    score_requests,
)
from citydesk.session import run_in_parallel, materialize
from citydesk.sources.store import Store
from citydesk.sources.tables import Tables

_RANKING = ("priority_score", "priority_rank", "selected")


def _scored_requests(spark: SparkSession, folder: str) -> DataFrame:
    return score_requests(
        signals.build_backtest_signals(Tables(spark, folder), Store.scratch(spark))
    )


def _scored_requests_with_area(spark: SparkSession, folder: str) -> DataFrame:
    return signals.with_planning_area(
        _scored_requests(spark, folder), Tables(spark, folder).districts
    )


def priority_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each request's delay risk, urgency, territorial equity and weather context."""
    return _scored_requests(spark, folder).select("request_id", *COMPONENTS)


def equity_from_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each test request's equity component from historical district resolution rates."""
    requests = Tables(spark, folder).requests
    rates = signals.compute_district_rates(requests.filter(STUDY_YEARS.is_train()))
    return signals.compute_equity_from_rates(
        requests.filter(STUDY_YEARS.is_test()), rates
    )


def component_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean, median, 80th percentile, standard deviation and range of the score and its components."""
    return evaluation.summarize_components(_scored_requests(spark, folder))


def component_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a 50-bin histogram of each score component."""
    return evaluation.component_distributions(_scored_requests(spark, folder))


def score_by_outcome(spark: SparkSession, folder: str) -> DataFrame:
    """Compute score distributions for delayed and on-time requests, with the top 20% cutoff."""
    return evaluation.score_distributions(_scored_requests(spark, folder))


def approx_priority_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the top 20% and 30% score cutoffs with approximate quantiles, avoiding a full ranking."""
    return evaluation.approximate_cutoffs(_scored_requests(spark, folder))


def cumulative_gain(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the cumulative gain curve: the share of delayed requests selected up to each rank."""
    return evaluation.gain_curve(_scored_requests(spark, folder))


def random_selection_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate 100 random samples, each containing 20% of the scored requests."""
    tables = Tables(spark, folder)
    return evaluation.random_draws(
        signals.with_planning_area(
            signals.load_backtest_requests(tables), tables.districts
        )
    )


def strategy_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare score-based and random selection on precision, recall, territorial coverage and lift."""
    scored = _scored_requests_with_area(spark, folder).select(
        "request_id", "priority_score", "delayed", "planning_area"
    )
    queue, random_baseline = run_in_parallel(
        spark,
        [
            lambda: rank_queue(scored),
            lambda: materialize(evaluation.random_draws(scored)),
        ],
    )
    return evaluation.compare_with_chance(queue, random_baseline)


def weight_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Measure recall within the budget while sweeping each weight from 0% to 60%."""
    return evaluation.weight_sweep(_scored_requests(spark, folder))


def equity_trade_off(spark: SparkSession, folder: str) -> DataFrame:
    """Compare selection counts and recall per area under the default, no-equity and delay-risk-only weightings."""
    weightings = {
        "standard": DEFAULT_WEIGHTS,
        "without_equity": DEFAULT_WEIGHTS.with_share("equity", 0),
        "delay_risk_only": DEFAULT_WEIGHTS.with_share("p_delay", 1),
    }
    return evaluation.compare_weightings(
        _scored_requests_with_area(spark, folder), weightings
    )


def monthly_equity_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Report monthly coverage per planning area, flagging areas with no requests in that month's top 20%."""
    return evaluation.monthly_area_coverage(_scored_requests_with_area(spark, folder))


def daily_crisis_budget(spark: SparkSession, folder: str) -> DataFrame:
    """Count daily selections and true positives, raising the budget from 20% to 30% on extreme weather days."""
    return jobs.plan_days(_scored_requests(spark, folder), Store.scratch(spark))


def prioritization_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ranked queue and its evaluation, then return the queue with the top 20% marked as selected."""
    return jobs.prioritize(Tables(spark, folder), Store.scratch(spark)).select(
        "request_id", *_RANKING, "delayed"
    )


def open_request_triage(spark: SparkSession, folder: str) -> DataFrame:
    """Build the current queue by scoring all open requests with a saved model and ranking them."""
    queue = jobs.triage_open_requests(Tables(spark, folder), Store.scratch(spark))
    return queue.select(
        "request_id", "run_date", "y_proba", "urgency", "equity", "context", *_RANKING
    )


def feed_triage_job(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the change feed, re-rank open requests and report which ones entered or left the top 20%."""
    changes = triage_feed(Tables(spark, folder), Store.scratch(spark))
    scoring_cols = [
        *WORKLOAD_FEATURES,
        "urgency",
        "equity",
        "context",
        "y_proba",
        "priority_score",
        "priority_rank",
    ]
    return changes.select(
        "request_id",
        "was_open",
        "is_open",
        "previous_rank",
        *scoring_cols,
        "was_selected",
        "selected",
        "queue_change",
    )


def weight_review_job(spark: SparkSession, folder: str) -> DataFrame:
    """Tune the weights each quarter and compare their true positives with those of the default weights."""
    return review_weights(Tables(spark, folder), Store.scratch(spark))


def borough_review_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each borough's selected requests and report the main reason each was selected."""
    return brief_boroughs(Tables(spark, folder), Store.scratch(spark))


def backlog_replay_job(spark: SparkSession, folder: str) -> DataFrame:
    """Replay daily triage of the test year's backlog, counting delayed requests selected before their deadline."""
    return replay_backlog(Tables(spark, folder), Store.scratch(spark))


def study_end_to_end(
    spark: SparkSession, folder: str, effort: TrainingBudget = FULL_BUDGET
) -> DataFrame:
    """Run extraction, feature engineering and training, then return the queue ranked using the best model."""
    queue = run_study(Tables(spark, folder), Store.scratch(spark), effort)
    return queue.select(
        "request_id", "delayed", "urgency", "equity", "context", "y_proba", *_RANKING
    )
