"""Trailing windows: row-based for daily series, and time-based for event tables of any size."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from datetime import timedelta
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from citydesk.operators.reshape import map_in_tables
from citydesk.session import materialize_columns, count_read_tasks

EVENTS_PER_TASK = 250_000
PROBES_PER_TASK = 500
MAX_PROBES = 1_000_000
BYTES_AT_ONCE = 2**24

_NO_TIME = -(2**63)


def rolling_aggregate(
    agg_func: Callable[[str], Column],
    column: str,
    length: int,
    window: WindowSpec,
    include_current: bool = True,
) -> Column:
    """Aggregate the last ``length`` rows of a series. Return null if the frame is incomplete or contains a null."""
    end = 0 if include_current else -1
    frame = window.rowsBetween(end - length + 1, end)
    return F.when(F.count(column).over(frame) == length, agg_func(column).over(frame))


def with_lookback_counts(
    events: DataFrame,
    id_col: str,
    time: str,
    keys: Mapping[str, Column],
    lookback: timedelta,
    wanted: Column | None = None,
    is_stored: bool = False,
) -> DataFrame:
    """For each ``name: key``, add a column counting the events with the same key in ``[time - lookback, time)``.

    Each event contributes a +1 delta just after its timestamp and a -1 delta ``lookback`` later, so the count is a
    running sum of deltas. Deltas are shuffled once for all keys, partitioned by time rather than by key, into blocks of
    similar size. Each block starts from the net count of the preceding blocks. This avoids skew from hot keys or busy
    days, and a timestamp with too many events for one task gets its own block, salted across several tasks. The number
    of tasks grows with the input while task size stays bounded. Deltas carry only the timestamp and keys of an event
    and are shuffled as serialized Arrow streams.

    All events are counted, but only those matching ``wanted`` are shuffled with all their columns and returned. The
    input is scanned several times, so it is materialized first unless ``is_stored`` indicates that rescanning it is
    cheap and deterministic.
    """
    events = events if is_stored else materialize_columns(events)
    n_events = events.count()
    names = list(keys)
    lookback_us = lookback // timedelta(microseconds=1)
    n_tasks = max(count_read_tasks(events), math.ceil(n_events / EVENTS_PER_TASK))
    time_and_key_cols = [
        F.col(time).cast("timestamp_ntz").alias("_at"),
        *[keys[name].cast("string").alias(name) for name in keys],
    ]
    event_times = events.select(time_and_key_cols).filter(F.col("_at").isNotNull())
    boundaries = _sample_task_boundaries(event_times, n_events, lookback_us, n_tasks)

    # Each boundary timestamp gets its own block, shared by all tasks adjacent to that boundary.
    block_starts = np.union1d(boundaries, boundaries + 1)
    first_task, last_task = (
        np.r_[0, np.searchsorted(boundaries, block_starts, side)]
        for side in ("left", "right")
    )
    tasks_per_block = last_task - first_task + 1

    def assign_blocks(table: pa.Table, offset_us: int = 0) -> pa.Table:
        timestamps = (
            table["_at"].cast(pa.int64()).fill_null(_NO_TIME).to_numpy() + offset_us
        )
        blocks = np.searchsorted(block_starts, timestamps, "right").astype(np.int32)
        return (
            table.drop_columns("_at")
            .append_column("_at", [timestamps])
            .append_column("_block", [blocks])
        )

    def to_deltas(table: pa.Table) -> pa.Table:
        signs = np.repeat(np.int8([1, -1]), len(table))
        return pa.concat_tables(
            [assign_blocks(table), assign_blocks(table, lookback_us)]
        ).append_column("_move", [signs])

    def assign_delta_tasks(table: pa.Table) -> pa.Table:
        # A shared block spans one timestamp, so its deltas only affect the initial counts of later blocks.
        deltas = to_deltas(table)
        blocks = deltas["_block"].to_numpy()
        return deltas.append_column("_task", [first_task[blocks]]).filter(
            tasks_per_block[blocks] == 1
        )

    def assign_event_tasks(table: pa.Table) -> pa.Table:
        with_blocks = assign_blocks(table.drop_columns("_ticket"))
        blocks = with_blocks["_block"].to_numpy()
        return with_blocks.append_column(
            "_task",
            [
                first_task[blocks]
                + table["_ticket"].to_numpy() % tasks_per_block[blocks]
            ],
        )

    target_events = events if wanted is None else events.filter(wanted)
    target_events = target_events.select(
        "*", *time_and_key_cols, F.xxhash64(id_col).alias("_ticket")
    )
    block_tasks = F.sequence(
        *[
            F.lit(tasks.astype(np.int32))[F.col("_block")]
            for tasks in (first_task, last_task)
        ]
    )
    initial_counts = _initial_block_counts(event_times, to_deltas, names).withColumn(
        "_task", F.explode(block_tasks)
    )
    payload_dfs = (
        _serialize_by_task(target_events, assign_event_tasks),
        _serialize_by_task(event_times, assign_delta_tasks),
        _serialize_by_task(initial_counts, lambda table: table),
    )
    partitioned = (
        reduce(DataFrame.union, payload_dfs)
        .repartitionById(n_tasks, "_task")
        .drop("_task")
    )
    output_template = events.select(
        "*", *[F.lit(0).cast("bigint").alias(name) for name in keys]
    )
    return partitioned.mapInArrow(
        _running_counts(events.columns, names), output_template.schema
    )


def _serialize_by_task(
    rows: DataFrame, place: Callable[[pa.Table], pa.Table]
) -> DataFrame:
    """Serialize rows into Arrow IPC streams by the ``_task`` that ``place`` assigns, to reduce shuffle cost."""

    def serialize(input_table: pa.Table) -> Iterator[pa.RecordBatch]:
        table = place(input_table).combine_chunks().sort_by("_task")
        tasks, offsets, sizes = np.unique(
            table["_task"].to_numpy(), return_index=True, return_counts=True
        )
        for task, offset, size in zip(tasks.tolist(), offsets, sizes):
            task_rows = table.drop_columns("_task").slice(offset, size)
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, task_rows.schema) as writer:
                writer.write_table(task_rows)
            yield pa.record_batch(
                {
                    "_task": pa.array([task], pa.int32()),
                    "_parcel": [sink.getvalue().to_pybytes()],
                }
            )

    return map_in_tables(rows, serialize, "_task int, _parcel binary", BYTES_AT_ONCE)


def _running_counts(columns: list[str], names: list[str]) -> Callable:
    """Build the partition function that sums deltas and initial counts. It sorts encoded keys rather than full rows."""

    def count_preceding(
        deltas: pa.Table, name: str, time_order: np.ndarray, timestamps: np.ndarray
    ) -> np.ndarray:
        key_codes = (
            deltas[name].combine_chunks().dictionary_encode("encode").indices.to_numpy()
        )
        order = time_order[
            np.argsort(
                key_codes[time_order].astype(np.min_scalar_type(key_codes.max())),
                kind="stable",
            )
        ]
        delta, initial_count = (
            deltas[column].fill_null(0).to_numpy()[order]
            for column in ("_move", f"_opening_{name}")
        )
        is_new_group = np.r_[
            True,
            (np.diff(key_codes[order]) != 0)
            | (np.diff(deltas["_block"].to_numpy()[order]) != 0),
        ]
        is_new_timestamp = is_new_group | np.r_[True, np.diff(timestamps[order]) != 0]
        group_start, timestamp_start = (
            np.maximum.accumulate(np.arange(len(order)) * is_new)
            for is_new in (is_new_group, is_new_timestamp)
        )
        prefix_sums = np.r_[0, np.cumsum(delta + initial_count)]
        counts = np.empty(len(order), np.int64)
        counts[order] = prefix_sums[timestamp_start] - prefix_sums[group_start]
        return counts

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tables = [
            pa.ipc.open_stream(payload.as_buffer()).read_all()
            for batch in batches
            for payload in batch[0]
        ]
        event_tables = [table for table in tables if columns[0] in table.column_names]
        if not event_tables:
            return
        delta_tables = [
            table for table in tables if columns[0] not in table.column_names
        ]
        events = pa.concat_tables(event_tables).select(columns)
        delta_schema = pa.schema(
            [
                ("_move", pa.int8()),
                *[(f"_opening_{name}", pa.int64()) for name in names],
            ]
        )
        parts = [
            *[table.drop_columns(columns) for table in event_tables],
            *delta_tables,
            delta_schema.empty_table(),
        ]
        deltas = pa.concat_tables(parts, promote_options="default")
        # Initial counts have no timestamp, so the sentinel sorts them before the deltas in their block.
        timestamps = deltas["_at"].fill_null(_NO_TIME).to_numpy()
        time_order = np.lexsort([timestamps, deltas["_block"].to_numpy()])
        for name in names:
            events = events.append_column(
                name,
                [count_preceding(deltas, name, time_order, timestamps)[: len(events)]],
            )
        yield from events.to_batches()

    return process_partition


def _sample_task_boundaries(
    event_times: DataFrame, n_events: int, lookback_us: int, n_tasks: int
) -> np.ndarray:
    """Sample timestamps that split the deltas about evenly across tasks. They affect load balancing, not results."""
    fraction = min(1.0, min(PROBES_PER_TASK * n_tasks, MAX_PROBES) / max(1, n_events))
    sampled_times = (
        event_times.select("_at")
        .sample(fraction, seed=0)
        .toArrow()["_at"]
        .cast(pa.int64())
        .to_numpy()
    )
    delta_times = np.sort(np.r_[sampled_times, sampled_times + lookback_us])
    return (
        delta_times[len(delta_times) * np.arange(1, n_tasks) // n_tasks]
        if len(delta_times)
        else delta_times
    )


def _initial_block_counts(
    event_times: DataFrame,
    to_deltas: Callable[[pa.Table], pa.Table],
    names: Sequence[str],
) -> DataFrame:
    """Return the count at the start of each block for every key with deltas in that block."""

    def sum_deltas(table: pa.Table) -> Iterator[pa.RecordBatch]:
        deltas = to_deltas(table)
        for index, name in enumerate(names):
            net_deltas = deltas.group_by([name, "_block"], use_threads=False).aggregate(
                [("_move", "sum")]
            )
            net_deltas = net_deltas.select(
                [name, "_block", "_move_sum"]
            ).rename_columns(["_key", "_block", "_net"])
            yield from net_deltas.append_column(
                "_index", [np.full(len(net_deltas), index, np.int32)]
            ).to_batches()

    preceding_window = (
        Window.partitionBy("_index", "_key")
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    initial_counts = (
        map_in_tables(
            event_times,
            sum_deltas,
            "_key string, _block int, _net bigint, _index int",
            BYTES_AT_ONCE,
        )
        .groupBy("_index", "_key", "_block")
        .agg(F.sum("_net").alias("_net"))
        .withColumn("_opening", F.sum("_net").over(preceding_window))
    )
    columns = []
    for index, name in enumerate(names):
        is_current_key = F.col("_index") == index
        columns += [
            F.when(is_current_key, F.col("_key")).alias(name),
            F.when(is_current_key, F.col("_opening")).alias(f"_opening_{name}"),
        ]
    return initial_counts.select("_block", *columns)
