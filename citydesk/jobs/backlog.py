"""Backtest the daily triage to measure how many delayed requests it would have selected before an SLA breach."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citydesk.functions.dates import opened_date
from citydesk.functions.outcome import (
    RESOLUTION_SLA,
    STUDY_YEARS,
    SplitYears,
    is_delayed,
)
from citydesk.models.evaluation import get_model_scores
from citydesk.operators.reshape import numbered_rows
from citydesk.priority.score import (
    BUDGET_PERCENT,
    DEFAULT_WEIGHTS,
    Weights,
    rank_queue,
    score_by_day,
)
from citydesk.priority.signals import (
    DEPLOYED_MODEL,
    TARGET_ENCODED_COLUMNS,
    fit_history,
    build_signals,
)
from citydesk.session import run_in_parallel, materialize, spread
from citydesk.sources.store import Store
from citydesk.sources.tables import Tables, deduplicate_requests


def _is_overdue() -> Column:
    """Return whether the SLA has expired by the end of ``run_date``."""
    return F.datediff("run_date", "opened_date") >= RESOLUTION_SLA.days


def replay_backlog(
    tables: Tables,
    store: Store,
    first_day: date = date(STUDY_YEARS.test, 1, 1),
    last_day: date = STUDY_YEARS.last_day,
    weights: Weights = DEFAULT_WEIGHTS,
    budget_percent: float = BUDGET_PERCENT,
    model_name: str = DEPLOYED_MODEL,
    years: SplitYears = STUDY_YEARS,
) -> DataFrame:
    """Triage each end-of-day backlog and count the delayed requests selected before their SLA deadline.

    Scores are normalized per day, and a selected request stays in the backlog until it is closed. Writes
    ``backlog_selection``, partitioned by ``run_date``, and ``backlog_figures``, which is returned. ``n_first`` counts
    first-time selections, and ``n_in_time`` counts those that had not yet breached the SLA but later would.
    """
    if last_day < first_day:
        raise ValueError(f"The range from {first_day} to {last_day} holds no day.")
    start_date = F.greatest("opened_date", F.lit(first_day))
    end_date = F.least(F.date_sub("closed_date", 1), F.lit(last_day))
    run_dates = F.explode(F.sequence(start_date, end_date))
    date_columns = {
        "opened_date": opened_date(),
        "closed_date": F.col("closed_at").cast("date"),
    }
    open_requests = tables.requests.withColumns(date_columns).filter(
        start_date <= end_date
    )
    deduplicated = deduplicate_requests(
        open_requests,
        "opened_at",
        is_delayed().alias("delayed"),
        *date_columns,
        *TARGET_ENCODED_COLUMNS,
    )
    history, backlog = run_in_parallel(
        store.spark,
        [lambda: fit_history(tables, store, years), lambda: materialize(deduplicated)],
    )

    predictions = backlog.join(
        get_model_scores(tables.model_scores, model_name), "request_id"
    )
    signals = spread(
        materialize(build_signals(predictions, tables.weather, history, "closed_date"))
    )
    scored = score_by_day(
        signals.withColumn("run_date", run_dates), "run_date", weights
    )
    ranking_input = scored.select(
        "run_date", "request_id", "priority_score", "opened_date", "delayed"
    )
    queues = rank_queue(ranking_input, budget_percent, ["run_date"])
    selection = store.write(
        "backlog_selection",
        queues.filter("selected").drop("selected"),
        partition_by=["run_date"],
    )

    # Pre-aggregate by opened and closed date before exploding to one row per day.
    def group_by_run_date(requests: DataFrame) -> DataFrame:
        return (
            requests.groupBy(*date_columns)
            .count()
            .withColumn("run_date", run_dates)
            .groupBy("run_date")
        )

    first_selections = selection.groupBy("request_id", "opened_date", "delayed").agg(
        F.min("run_date").alias("run_date")
    )
    overdue_count = F.when(_is_overdue(), F.col("count"))
    is_in_time = ~_is_overdue() & F.coalesce("delayed", F.lit(True))
    metrics = numbered_rows(store.spark, (last_day - first_day).days + 1, "day")
    metrics = metrics.select(F.date_add(F.lit(first_day), "day").alias("run_date"))
    for daily_agg in (
        group_by_run_date(backlog).agg(
            F.sum("count").alias("n_open"), F.sum(overdue_count).alias("n_overdue")
        ),
        group_by_run_date(signals).agg(F.sum("count").alias("n_scored")),
        selection.groupBy("run_date").agg(
            F.count("*").alias("n_selected"), F.min("priority_score").alias("cutoff")
        ),
        first_selections.groupBy("run_date").agg(
            F.count("*").alias("n_first"), F.count_if(is_in_time).alias("n_in_time")
        ),
    ):
        metrics = metrics.join(F.broadcast(daily_agg), "run_date", "left")
    count_columns = [name for name in metrics.columns if name.startswith("n_")]
    return store.write("backlog_figures", metrics.fillna(0, count_columns))
