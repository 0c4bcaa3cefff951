"""Ingestion queries for source extracts, raw API payloads and the change feed."""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citydesk.functions.outcome import STUDY_YEARS
from citydesk.jobs import extraction, feed, warehouse
from citydesk.sources import payloads
from citydesk.sources.store import Store
from citydesk.sources.tables import Tables


def extract_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the requests loaded in the study years to the store and read them back."""
    return extraction.copy_requests(Tables(spark, folder), Store.scratch(spark))


def request_warehouse_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run a full load into a catalog table, reload the last study month and return the study years' daily audit."""
    date_ranges = [
        warehouse.FULL_DATE_RANGE,
        (date(STUDY_YEARS.test, 12, 1), STUDY_YEARS.last_day),
    ]
    return warehouse.load_warehouse(
        Tables(spark, folder),
        Store.scratch(spark),
        f"requests_{uuid.uuid4().hex}",
        date_ranges,
    )


def extract_territories(spark: SparkSession, folder: str) -> DataFrame:
    """Extract all four territory levels to the store without their geometries and read them back."""
    return extraction.copy_territories(Tables(spark, folder), Store.scratch(spark))


def ingest_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the raw weather responses into one reading per site and day, write them to CSV and read them back."""
    return extraction.store_weather(Tables(spark, folder), Store.scratch(spark))


def ingest_holidays(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the study years' holidays from the raw responses, write them to CSV and read them back."""
    return extraction.store_holidays(Tables(spark, folder), Store.scratch(spark))


def rejected_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Return the invalid weather and holiday responses that must be refetched, with the rejection reason."""
    tables = Tables(spark, folder)
    columns = ["payload_id", "http_status", "problem"]
    weather = payloads.validate_weather_payloads(
        tables.read("weather_payloads")
    ).select(F.lit("weather"), *columns)
    holidays = payloads.validate_holiday_payloads(
        tables.read("holiday_payloads")
    ).select(F.lit("holidays"), *columns)
    return payloads.get_rejected_payloads(
        weather.union(holidays).toDF("service", *columns)
    )


def load_request_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the deduplicated, typed change messages, with a rejection reason for each invalid one."""
    messages = feed.load_feed(Tables(spark, folder), Store.scratch(spark))
    parsed_columns = [
        "opened_at",
        "closed_at",
        "partition_date",
        "latitude",
        "longitude",
    ]
    return messages.select(
        "feed_id", "request_id", "changed_at", *parsed_columns, "problem"
    )


def merge_request_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the latest valid version of each request into the request table and return the result."""
    return feed.merge_feed(Tables(spark, folder), Store.scratch(spark))
