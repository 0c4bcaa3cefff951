"""Ingest landed weather and holiday API responses and compare how well each site's weather explains city demand."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citydesk.demand.daily import classify_days, aggregate_request_counts
from citydesk.demand.special_days import TESTED_CLASSES, compare_with_normal_days
from citydesk.functions.outcome import STUDY_YEARS
from citydesk.functions.weather import rain_threshold
from citydesk.jobs.extraction import copy_requests, store_holidays, store_weather
from citydesk.operators.counts import COUNT, total_by
from citydesk.operators.statistics import correlate
from citydesk.session import run_in_parallel
from citydesk.sources.store import Store
from citydesk.sources.tables import Tables

_CORRELATION_COLUMNS = {
    "precipitation_sum": "rain_spearman",
    "temp_mean": "temp_spearman",
}


def analyse_sites(
    tables: Tables,
    store: Store,
    first_day: date = STUDY_YEARS.first_day,
    last_day: date = STUDY_YEARS.last_day,
    sites: Sequence[int] | None = None,
    country_code: str | None = None,
) -> DataFrame:
    """Ingest requests, weather and holidays, then correlate daily demand with each site's weather.

    Complete extracts are reused. Holidays are filtered to ``country_code``, by default the first ingested code in sort
    order. Writes ``site_daily_demand`` and the returned ``site_findings``, which has one row per site with readings.
    """
    requests, readings, holidays = run_in_parallel(
        store.spark,
        [
            lambda: copy_requests(tables, store, first_day, last_day),
            lambda: store_weather(tables, store, first_day, last_day, sites),
            lambda: store_holidays(
                tables, store, range(first_day.year, last_day.year + 1)
            ),
        ],
    )
    country = F.lit(
        country_code or holidays.agg(F.min("country_code")).first()[0]
    ).cast("string")
    day_classes = classify_days(
        readings, holidays.filter(F.col("country_code") == country), per=["site_id"]
    )
    volumes = F.broadcast(total_by(aggregate_request_counts(requests), "demand_date"))
    daily_demand = store.write(
        "site_daily_demand", day_classes.join(volumes, "demand_date")
    )

    weather_stats = readings.groupBy("site_id").agg(
        country.alias("country_code"),
        F.count("*").alias("n_readings"),
        rain_threshold().alias("rain_p95"),
    )
    totals = daily_demand.groupBy("site_id").agg(
        F.count("*").alias("n_days"),
        F.sum(COUNT).alias(COUNT),
        F.sum("is_holiday").alias("n_holidays"),
        F.sum("is_extreme").alias("n_extreme"),
    )
    unpivoted = daily_demand.unpivot(
        ["site_id", COUNT], list(_CORRELATION_COLUMNS), "measure", "reading"
    )
    correlations = correlate(
        unpivoted, "reading", COUNT, ["site_id", "measure"]
    ).groupBy("site_id")
    significance_tests = compare_with_normal_days(daily_demand, ["site_id"]).groupBy(
        "site_id"
    )
    findings = (
        weather_stats.join(totals, "site_id", "left")
        .fillna(0, totals.columns)
        .join(
            correlations.pivot("measure", list(_CORRELATION_COLUMNS)).agg(
                F.round(F.max("spearman"), 9)
            ),
            "site_id",
            "left",
        )
        .join(
            significance_tests.pivot("day_class", TESTED_CLASSES).max("p_value"),
            "site_id",
            "left",
        )
        .withColumnsRenamed(
            {**_CORRELATION_COLUMNS, **{name: f"{name}_p" for name in TESTED_CLASSES}}
        )
    )
    return store.write("site_findings", findings)
