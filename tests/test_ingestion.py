"""Test extraction, payloads and the change feed. The malformed payloads and messages are synthetic test data."""

import json
from pathlib import Path
from citydesk.jobs.feed import load_feed, merge_feed
from citydesk.plans import ingestion_sql
from citydesk.sources.payloads import WEATHER_FIELDS
from citydesk.sources.store import SUCCESS_MARKER
from citydesk.streaming import weather
from tests.support import assert_results_equal, rows, sql


def make_weather_response(days, value=1.0, **overrides) -> str:
    return json.dumps(
        {
            "daily": {
                "time": days,
                **{field: [value] * len(days) for field in WEATHER_FIELDS},
                **overrides,
            }
        }
    )


def simulate_partial_write(store, name):
    (Path(store.path(name)) / SUCCESS_MARKER).unlink()


def test_invalid_messages_are_quarantined_with_raw_values(sample, store):
    load_feed(sample, store)
    errors_sql = f"(SELECT feed_id, problem FROM {ingestion_sql.MESSAGES} WHERE problem IS NOT NULL)"
    assert_results_equal(
        store.read("quarantine"),
        sql(
            sample.folder,
            f"SELECT DISTINCT * FROM request_feed JOIN {errors_sql} USING (feed_id)",
        ),
    )
    valid_sql = f"SELECT * EXCLUDE (problem) FROM {ingestion_sql.MESSAGES} WHERE problem IS NULL"
    assert_results_equal(store.read("valid_messages"), sql(sample.folder, valid_sql))


def test_merge_is_idempotent_and_handles_out_of_order_batches(sample, store):
    feed = sample.read("request_feed")
    for batch_filter in (
        "day(changed_at) > 14",
        "day(changed_at) <= 14",
        "feed_id % 2 = 0",
    ):
        merged = merge_feed(
            sample.replacing(request_feed=feed.filter(batch_filter)), store
        )
    assert_results_equal(merged, sql(sample.folder, ingestion_sql.MERGE_REQUEST_FEED))
