"""Build the priority score inputs from the raw tables and a model's delivered predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citydesk.features.labels import select_labelled_requests
from citydesk.features.observed import with_weather
from citydesk.features.state import TrainingStatistics
from citydesk.functions.dates import opened_date
from citydesk.functions.numeric import double, min_max_scale
from citydesk.functions.outcome import STUDY_YEARS, SplitYears, is_delayed
from citydesk.functions.text import fill_unknown
from citydesk.models.evaluation import get_model_scores
from citydesk.operators.lookup import look_up, size_in_bytes
from citydesk.priority.score import SIGNAL_COLUMNS
from citydesk.session import run_in_parallel, materialize
from citydesk.sources.store import Store
from citydesk.sources.tables import Tables, deduplicate_requests

DEPLOYED_MODEL = "deployed"
TARGET_ENCODED_COLUMNS = ("subtype", "district_id")


def fit_history(
    tables: Tables, store: Store, years: SplitYears = STUDY_YEARS
) -> TrainingStatistics:
    """Fit subtype rates, district rates and rain statistics on the training year and save them to ``store``."""
    train_df = select_labelled_requests(
        tables.requests.filter(years.is_train()), *TARGET_ENCODED_COLUMNS
    )
    stats = TrainingStatistics.fit(
        train_df, tables.weather, store, TARGET_ENCODED_COLUMNS
    )
    if stats.median_rain is None:
        raise ValueError(
            f"No closed request of {years.train} has a precipitation reading to learn from."
        )
    return stats


def describe(requests: DataFrame) -> DataFrame:
    """Deduplicate requests and select the columns used for prioritization. ``delayed`` is for evaluation only."""
    return deduplicate_requests(
        requests, "opened_at", is_delayed().alias("delayed"), *TARGET_ENCODED_COLUMNS
    )


def build_signals(
    predictions: DataFrame, weather: DataFrame, stats: TrainingStatistics, *keep: str
) -> DataFrame:
    """Build signals from :func:`describe` output plus ``y_proba``, imputing missing precipitation with the median."""
    df = stats.apply(with_weather(predictions, weather)).fillna(
        stats.median_rain, ["precipitation_sum"]
    )
    return df.select(
        "request_id",
        opened_date().alias("opened_date"),
        "district_id",
        "delayed",
        *SIGNAL_COLUMNS,
        *keep,
    )


def load_backtest_requests(
    tables: Tables, model_name: str = DEPLOYED_MODEL, years: SplitYears = STUDY_YEARS
) -> DataFrame:
    """Return the :func:`describe` columns and ``y_proba`` of the closed test-year requests scored by the model."""
    closed_df = describe(tables.requests.filter(years.is_test()))
    return closed_df.join(
        get_model_scores(tables.model_scores, model_name), "request_id"
    )


def build_backtest_signals(
    tables: Tables,
    store: Store,
    model_name: str = DEPLOYED_MODEL,
    years: SplitYears = STUDY_YEARS,
) -> DataFrame:
    """Build signals for :func:`load_backtest_requests` and save the training statistics to ``store``."""
    predictions = load_backtest_requests(tables, model_name, years)
    stats, predictions = run_in_parallel(
        tables.spark,
        [lambda: fit_history(tables, store, years), lambda: materialize(predictions)],
    )
    return build_signals(predictions, tables.weather, stats)


def with_planning_area(df: DataFrame, districts: DataFrame) -> DataFrame:
    """Add the ``planning_area`` of each row's district, or null if there is none."""
    return look_up(df, districts.select("district_id", "planning_area"), "district_id")


def compute_district_rates(train_df: DataFrame) -> DataFrame:
    """Compute the on-time resolution rate of each district's closed requests."""
    return (
        select_labelled_requests(train_df, fill_unknown("district_id"))
        .groupBy("district_id")
        .agg(F.avg("resolved").alias("rate"))
    )


def compute_equity_from_rates(requests: DataFrame, rates: DataFrame) -> DataFrame:
    """Compute each request's equity score from district rates. The worst-served district in ``requests`` scores 1.

    Districts without history are imputed with the unweighted mean rate.
    """
    rates = materialize(rates)
    mean_rate, n_bytes = rates.agg(F.avg("rate"), size_in_bytes(rates)).first()

    def with_district_rate(df: DataFrame) -> DataFrame:
        rate_columns = {
            "has_history": F.col("rate").isNotNull(),
            "rate": F.coalesce("rate", double(mean_rate)),
        }
        return look_up(df, rates, "district_id", n_bytes).withColumns(rate_columns)

    raw_equity = 1 - F.col("rate")
    low, high = (
        with_district_rate(requests.select(fill_unknown("district_id")).distinct())
        .agg(F.min(raw_equity), F.max(raw_equity))
        .first()
    )
    return with_district_rate(
        deduplicate_requests(requests, fill_unknown("district_id"))
    ).select(
        "request_id",
        "has_history",
        "rate",
        min_max_scale(raw_equity, low, high).alias("equity"),
    )
