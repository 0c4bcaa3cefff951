"""Run a streaming query that writes to stored tables.

Rows can arrive weeks late or be redelivered and must still count exactly once, so no watermark could safely evict
streaming state. The queries therefore keep no state on the executors: it lives in stored tables, to which each
micro-batch appends only its own changes.

Spark checkpoints which files each micro-batch covers and replays an unfinished batch after a restart. Every batch
handler is idempotent, so no rows are lost or duplicated.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

from citydesk.sources.store import Store


@dataclass(frozen=True)
class TriggerConfig:
    """Batch size and trigger interval. Without ``every`` (e.g. ``"15 minutes"``), the stream stops once caught up."""

    files_per_batch: int = 10_000
    every: str | None = None


AVAILABLE_NOW = TriggerConfig()


def run_stream(
    stream: DataFrame,
    handler: Callable[[DataFrame], Any],
    store: Store,
    name: str,
    trigger: TriggerConfig,
) -> None:
    """Pass each micro-batch to ``handler``, resuming from the checkpoint saved in ``store`` under ``name``."""
    query = (
        stream.writeStream.foreachBatch(lambda batch_df, _: handler(batch_df))
        .option("checkpointLocation", f"{store.root}/_progress/{name}")
        .trigger(
            **(
                {"processingTime": trigger.every}
                if trigger.every
                else {"availableNow": True}
            )
        )
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
