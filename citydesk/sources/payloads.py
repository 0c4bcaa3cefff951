"""Landed answers of the weather archive and the holiday service.

A payload is used whole or not at all. ``check_*`` parses each body once and names its ``problem``, if any; the other
functions take it from there.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citydesk.functions.parsing import parse_date, parse_json
from citydesk.operators.ranking import get_latest_records

HTTP_OK = 200

# The archive's daily arrays and the columns they become.
WEATHER_FIELDS = {
    "temperature_2m_max": "temp_max",
    "temperature_2m_min": "temp_min",
    "temperature_2m_mean": "temp_mean",
    "precipitation_sum": "precipitation_sum",
    "rain_sum": "rain_sum",
    "windspeed_10m_max": "windspeed_max",
    "weathercode": "weather_code",
}
_WEATHER_BODY_SCHEMA = "struct<daily: struct<time: array<string>, {}>>".format(
    ", ".join(f"{field}: array<double>" for field in WEATHER_FIELDS)
)
_HOLIDAY_BODY_SCHEMA = "array<struct<date: string, localName: string, global: string>>"

READINGS_SCHEMA = """
    site_id bigint, weather_date date, temp_max double, temp_min double, temp_mean double,
    precipitation_sum double, rain_sum double, windspeed_max double, weather_code int, payload_id bigint"""

CALENDAR_SCHEMA = """
    payload_id bigint, country_code string, calendar_year int,
    holiday_date date, local_name string, nationwide boolean"""


def _with_parsed_body(payloads: DataFrame, shape: str) -> DataFrame:
    # As a generator, the parser is not copied into every later expression and filter that looks at the answer.
    return payloads.withColumn(
        "answer", F.explode(F.array(parse_json(F.col("body"), shape)))
    )


def _response_error() -> Column:
    return (
        F.when(~F.col("http_status").eqNullSafe(HTTP_OK), "bad_status")
        .when(F.col("body").isNull(), "no_body")
        .when(F.col("answer").isNull(), "bad_json")
    )


def validate_weather_payloads(payloads: DataFrame) -> DataFrame:
    """Weather payloads with their parsed ``answer``. A usable one has eight equally long arrays and only real dates."""
    daily = F.col("answer.daily")
    arrays = [daily[field] for field in ("time", *WEATHER_FIELDS)]
    problem = (
        _response_error()
        .when(reduce(or_, [array.isNull() for array in arrays]), "missing_array")
        .when(
            F.least(*map(F.size, arrays)) < F.greatest(*map(F.size, arrays)),
            "uneven_arrays",
        )
        .when(F.exists(daily["time"], lambda day: parse_date(day).isNull()), "bad_date")
        .when(
            F.exists(
                daily["weathercode"],
                lambda code: ~code.eqNullSafe(code.try_cast("int")),
            ),
            "bad_weather_code",
        )
    )
    return (
        _with_parsed_body(payloads, _WEATHER_BODY_SCHEMA)
        .withColumn("problem", problem)
        .drop("body")
    )


def extract_weather_readings(checked: DataFrame) -> DataFrame:
    """One row per usable payload and array ``position``."""
    days = F.arrays_zip(
        *[F.col(f"answer.daily.{field}") for field in ("time", *WEATHER_FIELDS)]
    )
    return (
        checked.filter(F.col("problem").isNull())
        .select(
            "site_id",
            "payload_id",
            "fetched_at",
            F.posexplode(days).alias("position", "day"),
        )
        .select(
            "site_id",
            F.col("day.time").cast("date").alias("weather_date"),
            *[
                F.col(f"day.{field}").alias(column)
                for field, column in WEATHER_FIELDS.items()
            ],
            "payload_id",
            "fetched_at",
            "position",
        )
        .withColumn("weather_code", F.col("weather_code").cast("int"))
    )


def latest_readings(readings: DataFrame) -> DataFrame:
    """The last revision of each site's day, whole: latest fetch, then greatest payload id, then last position."""
    return get_latest_records(
        readings, ["site_id", "weather_date"], ["fetched_at", "payload_id", "position"]
    )


def validate_holiday_payloads(payloads: DataFrame) -> DataFrame:
    """Holiday payloads with their parsed ``answer``. A usable one is an array of objects."""
    problem = _response_error().when(
        F.exists("answer", lambda element: element.isNull()), "not_objects"
    )
    return (
        _with_parsed_body(payloads, _HOLIDAY_BODY_SCHEMA)
        .withColumn("problem", problem)
        .drop("body")
    )


def extract_holiday_calendar(checked: DataFrame) -> DataFrame:
    """One row per holiday of every usable payload; nothing is merged, and an impossible date becomes null."""
    origin = ["payload_id", "country_code", "calendar_year"]
    is_nationwide = F.col("global")
    return (
        checked.filter(F.col("problem").isNull())
        .select(*origin, F.inline("answer"))
        .select(
            *origin,
            parse_date(F.col("date")).alias("holiday_date"),
            F.col("localName").alias("local_name"),
            F.when(is_nationwide.isin("true", "false"), is_nationwide == "true").alias(
                "nationwide"
            ),
        )
    )


def get_rejected_payloads(checked: DataFrame) -> DataFrame:
    """Each unusable payload once, with its problem."""
    return checked.filter(F.col("problem").isNotNull()).drop("answer").distinct()
