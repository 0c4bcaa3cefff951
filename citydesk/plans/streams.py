"""Output tables of the streaming jobs after all available input has been processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citydesk.sources.store import Store
from citydesk.sources.tables import Tables
from citydesk.streaming.demand import follow_daily_demand, follow_district_load
from citydesk.streaming.outcomes import follow_outcomes
from citydesk.streaming.priority import follow_priorities
from citydesk.streaming.weather import follow_weather_alerts


def stream_daily_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct requests per opening date and type, handling late-arriving and duplicate records."""
    return follow_daily_demand(Tables(spark, folder), Store.scratch(spark))


def stream_district_load(spark: SparkSession, folder: str) -> DataFrame:
    """Count requests per district over seven-day sliding windows ending at each midnight."""
    return follow_district_load(Tables(spark, folder), Store.scratch(spark))


def stream_request_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each request in the change feed as resolved, delayed, overdue or pending."""
    return follow_outcomes(Tables(spark, folder), Store.scratch(spark))


def stream_priority_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Score incoming requests with the batch ranking's fixed scaling bounds and flag those at or above the cutoff."""
    return follow_priorities(Tables(spark, folder), Store.scratch(spark))


def stream_weather_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the days of extreme rain or heat per site, using the latest revision of each reading."""
    return follow_weather_alerts(Tables(spark, folder), Store.scratch(spark))
