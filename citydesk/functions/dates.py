"""Date and time expressions. Timestamps are local (``TIMESTAMP_NTZ``), so the session time zone has no effect."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from citydesk.functions.numeric import flag

# Weekdays are numbered from Monday = 0. Business hours are 08:00 to 18:00, Monday to Friday.
SATURDAY = 5
OPENING_HOUR = 8
CLOSING_HOUR = 18


def opened_date() -> Column:
    """Return the date on which a request was opened."""
    return F.col("opened_at").cast("date")


def month_start(day: Column) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def to_epoch_micros(timestamp: Column) -> Column:
    """Convert a local timestamp to epoch microseconds. Avoids ``unix_micros``, which applies the session time zone."""
    seconds = (timestamp - F.expr("TIMESTAMP_NTZ '1970-01-01'")).cast("decimal(18,6)")
    return (seconds * 1_000_000).cast("bigint")


def date_parts(day: Column) -> dict[str, Column]:
    """Return the calendar features of a date, keyed by column name."""
    return {
        "month_of_year": F.month(day),
        "quarter_of_year": F.quarter(day),
        "week_of_year": F.weekofyear(day),
        "day_of_month": F.dayofmonth(day),
        "day_of_week": F.weekday(day),
        "is_weekend": flag(F.weekday(day) >= SATURDAY),
    }


def time_parts(timestamp: Column) -> dict[str, Column]:
    """Return the time-of-day features, keyed by column name. Business hours ignore holidays."""
    hour = F.hour(timestamp)
    is_weekday = F.weekday(timestamp.cast("date")) < SATURDAY
    return {
        "hour_of_day": hour,
        "is_business_hours": flag(
            is_weekday & (hour >= OPENING_HOUR) & (hour < CLOSING_HOUR)
        ),
    }
