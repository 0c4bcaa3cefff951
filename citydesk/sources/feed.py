"""Parse and validate the change feed. Each message is a full snapshot of one request, with values as strings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citydesk.functions.parsing import parse_date_or_time, parse_decimal, parse_time

# The message that sorts last by these columns is a request's current version, regardless of arrival order.
VERSION_COLUMNS = ("changed_at", "feed_id")

_PARSERS = {
    "opened_at": parse_time,
    "closed_at": parse_time,
    "partition_date": parse_date_or_time,
    "latitude": parse_decimal,
    "longitude": parse_decimal,
}


def _validation_error(parsed: Column) -> Column:
    """Return the first error, if any. Unparseable coordinates and an open request's empty ``closed_at`` are allowed."""
    return (
        F.when(F.col("request_id").isNull(), "no_request_id")
        .when(parsed["opened_at"].isNull(), "bad_opened_at")
        .when(parsed["partition_date"].isNull(), "bad_partition_date")
        .when(
            parsed["closed_at"].isNull() & (F.col("closed_at") != ""), "bad_closed_at"
        )
    )


def validate_messages(feed: DataFrame) -> DataFrame:
    """Add the parsed fields as ``typed`` and the first validation error as ``problem`` (null for valid messages)."""
    parsed = F.struct(
        *[parse(F.col(field)).alias(field) for field, parse in _PARSERS.items()]
    )
    return feed.withColumn("typed", parsed).withColumn(
        "problem", _validation_error(F.col("typed"))
    )


def to_typed_messages(validated_df: DataFrame) -> DataFrame:
    """Return all messages with the raw string fields replaced by their parsed values."""
    return validated_df.withColumns(
        {field: F.col("typed")[field] for field in _PARSERS}
    ).drop("typed")


def valid_messages(validated_df: DataFrame) -> DataFrame:
    """Return the messages that passed validation, with parsed values."""
    return (
        to_typed_messages(validated_df)
        .filter(F.col("problem").isNull())
        .drop("problem")
    )


def quarantined_messages(validated_df: DataFrame) -> DataFrame:
    """Return the messages that failed validation, with their raw values and ``problem``."""
    return validated_df.filter(F.col("problem").isNotNull()).drop("typed")
