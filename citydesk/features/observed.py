"""Raw features that are observable when a request is opened and do not depend on outcomes.

Daily tables have at most one row per date, so they are broadcast. The district table is size-checked before joining.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citydesk.features.labels import select_labelled_requests
from citydesk.functions.dates import date_parts, opened_date, time_parts
from citydesk.functions.numeric import flag, nan_to_null
from citydesk.functions.outcome import resolved
from citydesk.functions.text import is_complaint, fill_unknown
from citydesk.functions.weather import WEATHER_MEASURES, rain_threshold
from citydesk.operators.lookup import look_up
from citydesk.operators.membership import deduplicate_by_key
from citydesk.operators.windows import with_lookback_counts
from citydesk.session import materialize_columns
from citydesk.sources.tables import Tables, deduplicate_requests

CALENDAR_FEATURES = (
    "hour_of_day",
    "day_of_week",
    "day_of_month",
    "month_of_year",
    "quarter_of_year",
    "is_weekend",
    "is_holiday",
    "is_business_hours",
    "days_since_last_holiday",
    "days_until_next_holiday",
)
WEATHER_FEATURES = (*WEATHER_MEASURES, "is_extreme_rain", "is_extreme_heat")
LOCATION_FEATURES = ("latitude", "longitude", "coords_missing")
WORKLOAD_FEATURES = {
    "same_district_last_7d": "district_id",
    "same_type_last_7d": "request_type",
}

REQUEST_CATEGORIES = ("district_id", "request_type", "subtype", "agency")
DISTRICT_CATEGORIES = ("admin_region", "planning_area", "borough")

# Default distance in days when the calendar has no previous or no next holiday.
NO_HOLIDAY_DAYS = 365
WORKLOAD_WINDOW = timedelta(days=7)


def holiday_distances(days: DataFrame, holidays: DataFrame) -> DataFrame:
    """Return a holiday flag and the days since the last and until the next holiday for each distinct ``day``."""
    day = F.col("day")
    holiday_dates = F.col("_holidays")
    days_since = F.datediff(
        day, F.array_max(F.filter(holiday_dates, lambda holiday: holiday <= day))
    )
    days_until = F.datediff(
        F.array_min(F.filter(holiday_dates, lambda holiday: holiday >= day)), day
    )
    return (
        days.distinct()
        .withColumn("_holidays", holidays.agg(F.collect_set("holiday_date")).scalar())
        .select(
            day,
            flag(days_since == 0).alias("is_holiday"),
            F.coalesce(days_since, F.lit(NO_HOLIDAY_DAYS)).alias(
                "days_since_last_holiday"
            ),
            F.coalesce(days_until, F.lit(NO_HOLIDAY_DAYS)).alias(
                "days_until_next_holiday"
            ),
        )
    )


def with_calendar(
    df: DataFrame, holidays: DataFrame, dated_like: DataFrame | None = None
) -> DataFrame:
    """Add calendar features for ``opened_at``. ``dated_like`` is an optional cheaper source of all dates in ``df``."""
    days = (df if dated_like is None else dated_like).select(opened_date().alias("day"))
    return (
        df.withColumns(
            {
                "day": opened_date(),
                **date_parts(opened_date()),
                **time_parts(F.col("opened_at")),
            }
        )
        .join(F.broadcast(holiday_distances(days, holidays)), "day", "left")
        .drop("day", "week_of_year")
    )


def with_weather(df: DataFrame, weather: DataFrame) -> DataFrame:
    """Left join the six weather measures on the opening date. Missing station readings are null."""
    readings = F.broadcast(weather.select("weather_date", *WEATHER_MEASURES))
    return df.join(readings, opened_date() == F.col("weather_date"), "left").drop(
        "weather_date"
    )


def training_rain_statistics(train_df: DataFrame, weather: DataFrame) -> DataFrame:
    """Compute :func:`rain_statistics` over the opening dates of the training requests."""
    daily_counts = train_df.groupBy(opened_date().alias("weather_date")).count()
    return rain_statistics(daily_counts.join(F.broadcast(weather), "weather_date"))


def rain_statistics(daily_df: DataFrame) -> DataFrame:
    """Aggregate daily rainfall into one row: ``rain_threshold``, and ``median_rain`` weighted by request ``count``."""
    return daily_df.agg(
        rain_threshold().alias("rain_threshold"),
        F.percentile("precipitation_sum", 0.5, F.col("count")).alias("median_rain"),
    )


def with_categories(df: DataFrame, districts: DataFrame) -> DataFrame:
    """Join each district's parent regions and fill nulls in all seven categorical columns with ``unknown``."""
    joined = look_up(
        df, districts.select("district_id", *DISTRICT_CATEGORIES), "district_id"
    )
    return joined.withColumns(
        {
            column: fill_unknown(column)
            for column in (*REQUEST_CATEGORIES, *DISTRICT_CATEGORIES)
        }
    )


def with_workload(
    df: DataFrame,
    lookback: timedelta = WORKLOAD_WINDOW,
    wanted: Column | None = None,
    is_stored: bool = False,
) -> DataFrame:
    """Add rolling counts of earlier requests per district and per request type. ``df`` must be deduplicated."""
    keys = {name: fill_unknown(column) for name, column in WORKLOAD_FEATURES.items()}
    return with_lookback_counts(
        df, "request_id", "opened_at", keys, lookback, wanted, is_stored
    )


def select_request_categories(requests: DataFrame, districts: DataFrame) -> DataFrame:
    """Return one row per request with ``opened_at``, the label and the seven categorical columns."""
    return with_categories(
        select_labelled_requests(requests, *REQUEST_CATEGORIES), districts
    )


def _project_details(requests: DataFrame) -> DataFrame:
    details = {
        "latitude": nan_to_null("latitude"),
        "longitude": nan_to_null("longitude"),
        "coords_missing": flag(nan_to_null("latitude").isNull()),
        "is_complaint": flag(is_complaint(F.col("category"))),
    }
    return requests.withColumns(details).select(
        "request_id", "opened_at", "closed_at", *REQUEST_CATEGORIES, *details
    )


def select_request_details(requests: DataFrame) -> DataFrame:
    """Return one row per request with timestamps, request categories, cleaned coordinates and the complaint flag."""
    details = _project_details(requests)
    return deduplicate_requests(details, *details.columns[1:])


def build_raw_features(
    tables: Tables, wanted: Column | None = None, has_copies: bool = True
) -> DataFrame:
    """Return one row per request, across all years, with timestamps, label, categories and all stateless features.

    Do not pre-filter the input, because workload counts need every request. Pass a predicate on timestamps or request
    categories as ``wanted`` instead. The requests are scanned several times. For an expensive view that is already
    deduplicated, such as the merged table, set ``has_copies=False`` to materialize it and scan it only once.
    """
    details = _project_details(tables.requests)
    deduped_df = (
        deduplicate_by_key(details, "request_id")
        if has_copies
        else materialize_columns(details)
    )
    df = with_categories(
        with_workload(deduped_df, wanted=wanted, is_stored=True), tables.districts
    )
    df = with_weather(
        with_calendar(df, tables.holidays, dated_like=deduped_df), tables.weather
    )
    return df.withColumn("resolved", resolved())
