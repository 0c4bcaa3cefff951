"""Maintain all requests in a date-partitioned catalog table, so jobs and analysts scan only the dates they query."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citydesk.functions.outcome import STUDY_YEARS
from citydesk.sources import schemas
from citydesk.sources.store import Store
from citydesk.sources.tables import Tables
from citydesk.sources.warehouse import DatePartitionedTable

TABLE_NAME = "requests"
FULL_DATE_RANGE = (date.min, date.max)

_NOT_NULL_COLUMNS = ("request_id", "opened_at", "partition_date")


def open_warehouse(store: Store, table_name: str = TABLE_NAME) -> DatePartitionedTable:
    """Register the requests in the warehouse folder as a table in the session catalog."""
    return DatePartitionedTable(store.child("warehouse"), table_name, schemas.REQUESTS)


def load_warehouse(
    tables: Tables,
    store: Store,
    table_name: str = TABLE_NAME,
    loads: Sequence[tuple[date, date]] = (FULL_DATE_RANGE,),
    first_day: date = STUDY_YEARS.first_day,
    last_day: date = STUDY_YEARS.last_day,
) -> DataFrame:
    """Load date ranges into the request table, then read a range back through the catalog and audit it.

    Each load overwrites only the partitions in its range. The audit fails unless every day's row and null counts match
    those recorded at load time. It is written as ``warehouse_audit``, with the total row count in ``table_rows``.
    """
    table = open_warehouse(store, table_name)
    for date_range in loads:
        table.load(tables.requests, *date_range)
    audit_aggs = {
        "n_requests": F.count_distinct("request_id"),
        "first_opened_at": F.min("opened_at"),
        "last_opened_at": F.max("opened_at"),
    }
    audit = table.audit(
        first_day, last_day, *[expr.alias(name) for name, expr in audit_aggs.items()]
    )
    null_count_columns = [
        f"{column}_nulls"
        for column in table.schema.names
        if column not in _NOT_NULL_COLUMNS
    ]
    table_rows = table.days().agg(F.sum("n_rows")).scalar().alias("table_rows")
    return store.write(
        "warehouse_audit",
        audit.select(table.day, "n_rows", *audit_aggs, *null_count_columns, table_rows),
    )
