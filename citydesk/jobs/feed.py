"""Load the change feed and upsert it into the stored request table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citydesk.operators.membership import KeySet, deduplicate_by_key
from citydesk.operators.ranking import get_latest_records
from citydesk.session import run_in_parallel, materialize
from citydesk.sources import schemas
from citydesk.sources.changelog import ChangeLog, get_last_batch_number
from citydesk.sources.feed import (
    VERSION_COLUMNS,
    validate_messages,
    quarantined_messages,
    to_typed_messages,
    valid_messages,
)
from citydesk.sources.store import Store
from citydesk.sources.tables import Tables

# Each row carries the version of its source message. Snapshot rows have a null version, so they rank lowest.
_CURRENT_REQUESTS_SCHEMA = (
    f"{schemas.REQUESTS}, feed_id bigint, changed_at timestamp_ntz, in_snapshot boolean"
)


def load_feed(tables: Tables, store: Store) -> DataFrame:
    """Deduplicate and validate the feed, writing each message to ``valid_messages`` or ``quarantine``.

    Returns all messages with typed columns and any validation error in ``problem``.
    """
    validated = materialize(validate_messages(tables.read("request_feed").distinct()))
    store.write_all(
        {
            "valid_messages": lambda: valid_messages(validated),
            "quarantine": lambda: quarantined_messages(validated),
        }
    )
    return to_typed_messages(validated)


def merge_feed(tables: Tables, store: Store) -> DataFrame:
    """Upsert the feed into ``current_requests``, initializing it from the snapshot on the first run.

    Conflicts are resolved by version, not arrival order, so the merge is idempotent and batches can be applied in any
    order. Each run appends only its messages, which supersede older rows at read time (merge-on-read).
    """
    changelog = _open_current_requests(store)

    def write_initial_snapshot() -> None:
        if not get_last_batch_number(changelog.store):
            snapshot_defaults = {
                "feed_id": F.lit(None),
                "changed_at": F.lit(None),
                "in_snapshot": F.lit(True),
            }
            changelog.append(
                deduplicate_by_key(tables.requests, "request_id").withColumns(
                    snapshot_defaults
                )
            )

    _, messages = run_in_parallel(
        store.spark, [write_initial_snapshot, lambda: load_feed(tables, store)]
    )
    valid_changes = messages.filter(F.col("problem").isNull()).drop(
        "problem", "received_at"
    )
    feed_defaults = {"description": F.lit(None), "in_snapshot": F.lit(False)}
    changelog.append(
        get_latest_records(valid_changes, ["request_id"], VERSION_COLUMNS).withColumns(
            feed_defaults
        )
    )
    return current_requests(store)


def current_requests(store: Store) -> DataFrame:
    """Read the table maintained by :func:`merge_feed`, including each row's ``feed_id`` and ``merge_action``."""
    action = (
        F.when(F.col("feed_id").isNull(), "kept")
        .when(F.col("in_snapshot"), "updated")
        .otherwise("inserted")
    )
    return (
        _open_current_requests(store)
        .read()
        .withColumn("merge_action", action)
        .drop("changed_at", "in_snapshot")
    )


def _open_current_requests(store: Store) -> ChangeLog:
    return ChangeLog(
        store, "current_requests", _CURRENT_REQUESTS_SCHEMA, _apply_changes
    )


def _apply_changes(rows: DataFrame) -> DataFrame:
    """Return the latest version of each request, comparing versions only for changed requests.

    Messages carry no description, so the existing one is preserved.
    """
    snapshot = rows.filter("feed_id IS NULL")
    changes = rows.filter("feed_id IS NOT NULL")
    changed_keys = KeySet(changes.select("request_id"))
    versions = changed_keys.matching(snapshot).unionByName(changes)
    preserved_columns = [
        F.max(column).alias(column) for column in ("description", "in_snapshot")
    ]
    latest_records = get_latest_records(
        versions, ["request_id"], VERSION_COLUMNS, *preserved_columns
    )
    return changed_keys.missing(snapshot).unionByName(latest_records)
