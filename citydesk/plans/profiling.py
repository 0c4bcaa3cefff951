"""Data profiling queries for the requests table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citydesk.demand import profile
from citydesk.jobs.demand import profile_requests
from citydesk.sources.store import Store
from citydesk.sources.tables import Tables


def request_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the main columns of the first five requests."""
    return profile.preview(Tables(spark, folder).requests)


def request_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each column's row, missing and exact distinct counts and date range; also write and log a preview."""
    return profile_requests(Tables(spark, folder), Store.scratch(spark))


def approx_monthly_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate distinct counts of requests, types, subtypes and locations, per load month and overall."""
    return profile.monthly_cardinalities(Tables(spark, folder).requests)


def approx_resolution_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each agency's on-time resolution rate and approximate p50, p80 and p95 of days to close."""
    return profile.closing_time_quantiles(Tables(spark, folder).requests)
