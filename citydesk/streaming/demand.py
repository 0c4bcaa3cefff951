"""Streaming demand counts that handle late and duplicate requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citydesk.functions.dates import opened_date
from citydesk.functions.text import fill_unknown
from citydesk.operators.counts import COUNT, total_by
from citydesk.sources.changelog import ChangeLog
from citydesk.sources.store import Store
from citydesk.sources.tables import Tables
from citydesk.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream


class DailyCounter:
    """Counts distinct requests by opening date and ``column``, and how many of them were loaded on a later date.

    ``seen_by_<column>`` records every request for deduplication. Only the requests that are new in a batch are
    counted, and their counts are added to ``daily_by_<column>``.
    """

    def __init__(self, store: Store, column: str):
        self.column = column
        self.name = f"daily_by_{column}"
        counts_schema = (
            f"opened_date date, {column} string, {COUNT} bigint, n_late bigint"
        )
        self._seen = ChangeLog(
            store, f"seen_by_{column}", f"request_id bigint, {counts_schema}"
        )
        self.daily = ChangeLog(store, self.name, counts_schema, self._total)

    def _total(self, counts: DataFrame) -> DataFrame:
        return counts.groupBy("opened_date", self.column).agg(
            *[F.sum(name).alias(name) for name in (COUNT, "n_late")]
        )

    def arrivals(self, requests: DataFrame) -> DataFrame:
        """Project requests to the columns needed for counting."""
        return requests.select(
            "request_id",
            opened_date().alias("opened_date"),
            fill_unknown(self.column),
            F.lit(1).alias(COUNT),
            (F.col("partition_date") > opened_date()).alias("n_late"),
        )

    def add(self, batch_df: DataFrame) -> None:
        """Deduplicate a micro-batch from :meth:`arrivals` and update the daily counts."""
        self._seen.append_new(batch_df, "request_id")
        self.daily.follow(self._seen, self._total)

    def counts(self) -> DataFrame:
        """Return the counts as of the last completed batch."""
        return self.daily.read()


def follow_daily_demand(
    tables: Tables, store: Store, pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Maintain ``daily_by_request_type``: distinct and late-arriving request counts by opening date and type."""
    counter = DailyCounter(store, "request_type")
    requests = tables.stream("requests", pace.files_per_batch)
    run_stream(counter.arrivals(requests), counter.add, store, counter.name, pace)
    return counter.counts()


def follow_district_load(
    tables: Tables, store: Store, pace: TriggerConfig = AVAILABLE_NOW, days: int = 7
) -> DataFrame:
    """Maintain ``district_load``: distinct requests per district in ``days``-day windows ending at each midnight."""
    counter = DailyCounter(store, "district_id")
    name = "district_load"
    window_ends = F.sequence(
        F.date_add("opened_date", 1), F.date_add("opened_date", days)
    )
    schema = f"district_id string, window_end date, {COUNT} bigint"
    load = ChangeLog(
        store,
        name,
        schema,
        lambda windows: total_by(windows, "district_id", "window_end"),
    )

    def process_batch(batch_df: DataFrame) -> None:
        counter.add(batch_df)
        load.follow(
            counter.daily,
            lambda delta: load.merge(
                delta.withColumn("window_end", F.explode(window_ends))
            ),
        )

    requests = tables.stream("requests", pace.files_per_batch)
    run_stream(counter.arrivals(requests), process_batch, store, name, pace)
    return load.read()
