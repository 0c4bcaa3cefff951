"""Test that streaming results match batch results regardless of arrival order, batch boundaries and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from citydesk.jobs.feed import merge_feed
from citydesk.plans import ingestion_sql, streams_sql
from citydesk.sources import schemas
from citydesk.sources.tables import Tables
from citydesk.streaming.demand import (
    DailyCounter,
    follow_daily_demand,
    follow_district_load,
)
from citydesk.streaming.outcomes import follow_outcomes, quarantine
from citydesk.streaming.priority import follow_priorities
from citydesk.streaming.runner import TriggerConfig
from citydesk.streaming.weather import follow_weather_alerts, rejected_payloads
from tests.support import assert_results_equal, append_input_file, make_request, sql


def run_stream_with_faults(
    run_stream, source: Tables, table_name: str, input_dir: Path, store
):
    """Stream a table in random order as three overlapping files, deleting the second batch's commit to force a replay."""
    tables = Tables(
        source.spark,
        input_dir,
        **{name: source.read(name) for name in schemas.SCHEMAS_BY_TABLE},
    )
    table = pq.read_table(source.path(table_name))
    first, second, third = np.array_split(
        np.random.default_rng(0).permutation(table.num_rows), 3
    )

    append_input_file(input_dir, table_name, table.take(first))
    append_input_file(input_dir, table_name, table.take(np.r_[second, first[::3]]))
    run_stream(tables, store, TriggerConfig(files_per_batch=1))

    # Simulate a crash after the output tables are written but before Spark commits the batch to the checkpoint.
    for commit_file in Path(store.root).glob("_progress/*/commits/*1*"):
        commit_file.unlink()
    append_input_file(input_dir, table_name, table.take(np.r_[third, second[::3]]))
    return run_stream(tables, store)


@pytest.mark.parametrize(
    ("follow", "statement"),
    [
        (follow_daily_demand, streams_sql.STREAM_DAILY_DEMAND),
        (follow_district_load, streams_sql.STREAM_DISTRICT_LOAD),
        (follow_priorities, streams_sql.STREAM_PRIORITY_SCORING),
    ],
    ids=["daily demand", "district load", "priorities"],
)
def test_request_streams_match_reference_sql(
    small_sample, tmp_path, store, follow, statement
):
    assert_results_equal(
        run_stream_with_faults(follow, small_sample, "requests", tmp_path, store),
        sql(small_sample.folder, statement),
    )


def test_outcomes_stream_deduplicates_and_quarantines_invalid_messages(
    sample, tmp_path, store
):
    outcomes = run_stream_with_faults(
        follow_outcomes, sample, "request_feed", tmp_path, store
    )
    assert_results_equal(
        outcomes, sql(sample.folder, streams_sql.STREAM_REQUEST_OUTCOMES)
    )
    invalid_sql = f"SELECT feed_id, problem FROM {ingestion_sql.MESSAGES} WHERE problem IS NOT NULL"
    assert_results_equal(
        quarantine(store).read().select("feed_id", "problem"),
        sql(sample.folder, invalid_sql),
    )


def test_weather_alerts_use_latest_revision(sample, tmp_path, store):
    alerts = run_stream_with_faults(
        follow_weather_alerts, sample, "weather_payloads", tmp_path, store
    )
    assert_results_equal(alerts, sql(sample.folder, streams_sql.STREAM_WEATHER_ALERTS))
    assert not rejected_payloads(store).read().isEmpty()


def test_requests_are_scored_when_late_predictions_arrive(
    spark, small_sample, tmp_path, store
):
    for name in ("requests", "weather"):
        append_input_file(tmp_path, name, pq.read_table(small_sample.path(name)))
    scores = pq.read_table(small_sample.path("model_scores"))
    is_late = scores["request_id"].to_numpy() % 10 == 0
    expected = sql(small_sample.folder, streams_sql.STREAM_PRIORITY_SCORING)

    append_input_file(tmp_path, "model_scores", scores.filter(~is_late))
    assert follow_priorities(Tables(spark, tmp_path), store).count() < expected.num_rows
    append_input_file(tmp_path, "model_scores", scores.filter(is_late))
    assert_results_equal(
        follow_priorities(Tables(spark, tmp_path), store).select("request_id"),
        expected.select(["request_id"]),
    )


@pytest.mark.parametrize(
    ("job", "streamed"),
    [
        (follow_district_load, "requests"),
        (follow_outcomes, "request_feed"),
        (follow_weather_alerts, "weather_payloads"),
        (merge_feed, "request_feed"),
    ],
    ids=["district load", "outcomes", "weather", "merge"],
)
def test_small_batch_has_low_write_amplification(
    spark, sample, tmp_path, store, job, streamed
):
    def count_stored_rows():
        return sum(
            pq.read_metadata(file).num_rows
            for file in Path(store.root).rglob("*.parquet")
        )

    table = pq.read_table(sample.path(streamed))
    row_counts = []
    for batch in (table[: -table.num_rows // 100], table[-table.num_rows // 100 :]):
        append_input_file(tmp_path, streamed, batch)
        batch_df = spark.createDataFrame(batch, schemas.SCHEMAS_BY_TABLE[streamed])
        tables = Tables(
            spark, tmp_path, requests=sample.requests, weather=sample.weather
        )
        job(tables.replacing(**{streamed: batch_df}), store)
        row_counts.append(count_stored_rows())
    assert 0 < row_counts[1] - row_counts[0] < row_counts[0] / 20


def test_running_stream_processes_new_files(spark, tmp_path, store):
    def wait_for_count(n_requests):
        deadline = time.monotonic() + 120
        while [
            row.n_requests
            for row in DailyCounter(store, "request_type").counts().collect()
        ] != [n_requests]:
            assert time.monotonic() < deadline
            time.sleep(0.5)

    append_input_file(tmp_path, "requests", [make_request(1, "2024-05-01 08:00")])
    with ThreadPoolExecutor(1) as pool:
        pool.submit(
            follow_daily_demand,
            Tables(spark, tmp_path),
            store,
            TriggerConfig(every="1 second"),
        )
        try:
            wait_for_count(1)
            append_input_file(
                tmp_path,
                "requests",
                [
                    make_request(1, "2024-05-01 08:00"),
                    make_request(2, "2024-05-01 09:00"),
                ],
            )
            wait_for_count(2)
        finally:
            for query in spark.streams.active:
                query.stop()
