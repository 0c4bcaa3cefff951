"""Request labels, class balance and stratified sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citydesk.functions.chance import SEED
from citydesk.functions.dates import opened_date
from citydesk.functions.outcome import (
    STUDY_YEARS,
    SplitYears,
    days_to_close,
    is_closed,
    resolved,
)
from citydesk.operators.ranking import global_window
from citydesk.operators.sampling import stratified_sample
from citydesk.sources.tables import deduplicate_requests


def select_labelled_requests(requests: DataFrame, *columns: str | Column) -> DataFrame:
    """Return one row per request with ``opened_at``, the ``resolved`` label and the given columns."""
    return deduplicate_requests(
        requests, "opened_at", resolved().alias("resolved"), *columns
    )


def label_requests(requests: DataFrame, years: SplitYears = STUDY_YEARS) -> DataFrame:
    """Return each request's days to close, label and split. All three are null for open requests."""
    return deduplicate_requests(requests, "opened_at", "closed_at").select(
        "request_id",
        days_to_close().alias("days_to_close"),
        resolved().alias("resolved"),
        years.split().alias("split"),
    )


def class_balance_by_year(
    requests: DataFrame, years: SplitYears = STUDY_YEARS
) -> DataFrame:
    """Count open, on-time and delayed requests by the year they were opened."""
    n_closed = F.col("n_resolved") + F.col("n_delayed")
    return (
        select_labelled_requests(requests)
        .groupBy(
            F.year(opened_date()).alias("opened_year"),
            years.split_of_day(opened_date()).alias("split"),
        )
        .agg(
            F.count("*").alias("n_requests"),
            F.count_if(F.col("resolved").isNull()).alias("n_open"),
            F.count_if(F.col("resolved") == 1).alias("n_resolved"),
            F.count_if(F.col("resolved") == 0).alias("n_delayed"),
            F.avg("resolved").alias("resolved_rate"),
        )
        .withColumn(
            "closed_share",
            F.try_divide(n_closed, F.sum(n_closed).over(global_window())),
        )
    )


def sample_by_year_and_outcome(
    requests: DataFrame, n: int = 50_000, seed: int = SEED
) -> DataFrame:
    """Sample ``n`` closed requests for quick experiments, stratified by opening year and label."""
    stratum = F.concat_ws("_", F.year(opened_date()), "resolved")
    strata = select_labelled_requests(requests.filter(is_closed())).select(
        "request_id", stratum.alias("stratum")
    )
    return stratified_sample(strata, "request_id", "stratum", n, seed)
