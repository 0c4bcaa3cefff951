"""Track extreme-weather days per site from weather API responses that may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame

from citydesk.functions.numeric import double
from citydesk.functions.weather import extreme_flags, is_extreme, rain_threshold
from citydesk.session import run_in_parallel, materialize, spread
from citydesk.sources.changelog import ChangeLog
from citydesk.sources.payloads import (
    READINGS_SCHEMA,
    validate_weather_payloads,
    latest_readings,
    get_rejected_payloads,
    extract_weather_readings,
)
from citydesk.sources.store import Store
from citydesk.sources.tables import Tables
from citydesk.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream


def rejected_payloads(store: Store) -> ChangeLog:
    """Return the change log of invalid payloads rejected by the stream."""
    schema = "payload_id bigint, site_id bigint, fetched_at timestamp_ntz, http_status int, problem string"
    return ChangeLog(
        store, "rejected_payloads", schema, lambda payloads: payloads.distinct()
    )


def follow_weather_alerts(
    tables: Tables, store: Store, pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Maintain the latest revision of each reading in ``site_readings``, and return the extreme-weather days.

    Normal readings are stored too: they clear an alert, and prevent a stale, late-arriving response from raising one.
    The rain threshold is computed from the city's station on the first run and then stays fixed.
    """
    if not store.has("alert_levels"):
        store.write_settings(
            "alert_levels",
            tables.weather.agg(rain_threshold().alias("rain")).first().asDict(),
        )
    schema = f"{READINGS_SCHEMA}, fetched_at timestamp_ntz, position int"
    readings = ChangeLog(store, "site_readings", schema, latest_readings)

    def process_batch(batch_df: DataFrame) -> None:
        validated = materialize(validate_weather_payloads(spread(batch_df)))
        run_in_parallel(
            store.spark,
            [
                lambda: rejected_payloads(store).append(
                    get_rejected_payloads(validated)
                ),
                lambda: readings.append(
                    latest_readings(extract_weather_readings(validated))
                ),
            ],
        )

    run_stream(
        tables.stream("weather_payloads", pace.files_per_batch),
        process_batch,
        store,
        "weather_alerts",
        pace,
    )
    flags = extreme_flags(double(store.read_settings("alert_levels")["rain"]))
    current_readings = readings.read().select(
        "site_id", "weather_date", "payload_id", "precipitation_sum", "temp_max"
    )
    return current_readings.withColumns(flags).filter(is_extreme())
