"""Track each request's seven-day outcome from the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citydesk.functions.outcome import is_closed, is_delayed, exceeds_sla
from citydesk.operators.ranking import get_latest_records
from citydesk.session import run_in_parallel, materialize
from citydesk.sources import schemas
from citydesk.sources.changelog import ChangeLog
from citydesk.sources.feed import (
    VERSION_COLUMNS,
    validate_messages,
    quarantined_messages,
    valid_messages,
)
from citydesk.sources.store import Store
from citydesk.sources.tables import Tables
from citydesk.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream

_MESSAGES_SCHEMA = """
    request_id bigint, feed_id bigint, changed_at timestamp_ntz, opened_at timestamp_ntz, closed_at timestamp_ntz"""


def quarantine(store: Store) -> ChangeLog:
    """Return the change log of invalid messages quarantined by the stream."""
    schema = f"{schemas.REQUEST_FEED}, problem string"
    return ChangeLog(
        store, "quarantined_messages", schema, lambda messages: messages.distinct()
    )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    return get_latest_records(
        versions,
        ["request_id"],
        VERSION_COLUMNS,
        F.sum("n_versions").alias("n_versions"),
    )


def follow_outcomes(
    tables: Tables, store: Store, pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Keep ``current_versions`` up to date from the feed, quarantine invalid messages, and return the outcomes."""
    seen = ChangeLog(store, "seen_messages", _MESSAGES_SCHEMA)
    versions = ChangeLog(
        store,
        "current_versions",
        f"{_MESSAGES_SCHEMA}, n_versions bigint",
        _get_latest_versions,
    )

    def upsert_versions(valid_df: DataFrame) -> None:
        seen.append_new(valid_df.select(*seen.schema.names), "feed_id")
        versions.follow(
            seen,
            lambda delta: _get_latest_versions(
                delta.withColumn("n_versions", F.lit(1))
            ),
        )

    def process_batch(batch_df: DataFrame) -> None:
        validated = materialize(validate_messages(batch_df))
        run_in_parallel(
            store.spark,
            [
                lambda: upsert_versions(valid_messages(validated)),
                lambda: quarantine(store).append(quarantined_messages(validated)),
            ],
        )

    run_stream(
        tables.stream("request_feed", pace.files_per_batch),
        process_batch,
        store,
        "request_outcomes",
        pace,
    )
    return classify_outcomes(versions.read())


def classify_outcomes(versions: DataFrame) -> DataFrame:
    """Label each request ``resolved``, ``delayed``, ``overdue`` or ``pending`` as of the feed's latest change.

    An open request can become overdue without receiving a message, so the outcome is computed at read time.
    """
    outcome = (
        F.when(is_delayed(), "delayed")
        .when(is_closed(), "resolved")
        .when(exceeds_sla(versions.agg(F.max("changed_at")).scalar()), "overdue")
        .otherwise("pending")
    )
    return versions.select(
        "request_id",
        "feed_id",
        "n_versions",
        "opened_at",
        "closed_at",
        outcome.alias("outcome"),
    )
