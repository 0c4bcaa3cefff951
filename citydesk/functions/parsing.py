"""Strict parsers for string columns. Malformed input returns null instead of failing the job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regex patterns for the accepted date, time-of-day and decimal formats.
DATE = r"(?!0000)\d{4}-\d{2}-\d{2}"
TIME_OF_DAY_PATTERN = r"[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
DECIMAL_PATTERN = r" *[+-]?\d+(\.\d+)? *"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in ``YYYY-MM-DD`` format."""
    return _cast_if_matches(text, DATE, "date")


def parse_time(text: Column) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS``, with a space or ``T`` separator, as a ``timestamp_ntz``."""
    return _cast_if_matches(text, DATE + TIME_OF_DAY_PATTERN, "timestamp_ntz")


def parse_date_or_time(text: Column) -> Column:
    """Parse a date or timestamp string as a date."""
    return F.coalesce(parse_date(text), parse_time(text).cast("date"))


def parse_decimal(text: Column) -> Column:
    """Parse a plain decimal number as a double. Decimal commas, exponents and ``NaN`` return null."""
    return _cast_if_matches(text, DECIMAL_PATTERN, "double")


def parse_json(text: Column, schema: str) -> Column:
    """Parse a JSON string, returning null unless the entire string is valid JSON matching ``schema``.

    On its own, ``from_json`` returns partial results for malformed documents and ignores trailing content. Wrapping
    the text in an envelope that ends with a sentinel field catches both cases. The text could still inject extra
    envelope fields, so it must also parse as the only element of a JSON array.
    """
    envelope = F.concat(F.lit('{"document":'), text, F.lit(',"complete":true}'))
    parsed = F.from_json(
        envelope,
        f"document {schema}, complete boolean, fault string",
        _STRICT_JSON_OPTIONS,
    )
    valid_results = F.filter(
        F.array(parsed), lambda result: result["complete"] & result["fault"].isNull()
    )
    is_single_value = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.when(is_single_value, F.get(valid_results, 0)["document"])
