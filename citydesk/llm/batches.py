"""Helpers for running NumPy and Arrow code on size-bounded slices of text inside Spark tasks."""

from __future__ import annotations

import gc
import io
import threading
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from citydesk.session import new_scratch_path
from citydesk.sources.files import Files

Record = dict[str, Any]

MAX_SLICE_BYTES = 2**18
MAX_BATCH_BYTES = 2**21

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_shipped_app_ids: set[str] = set()
_ship_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Make the library importable on the executors, once per application, unless it came with ``--py-files``."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for source in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    source.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    source.read_bytes(),
                )
        path = f"{new_scratch_path(spark)}.zip"
        Files(spark, path).write_bytes(path, buffer.getvalue())
        sc.addPyFile(path)
        _shipped_app_ids.add(sc.applicationId)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batches sent to Python to about ``MAX_BATCH_BYTES`` for actions run inside the block.

    A task holds several copies of a batch outside the JVM heap, where Spark neither tracks nor spills them.
    """
    previous_limit = spark.conf.get(_BATCH_BYTES_CONF)
    spark.conf.set(_BATCH_BYTES_CONF, MAX_BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.set(_BATCH_BYTES_CONF, previous_limit)


def sanitize_text(column: str | Column = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def slice_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices with total weight at most ``max_weight``. An oversized element gets its own slice."""
    cum_weights = np.cumsum(weights)
    start = 0
    while start < len(cum_weights):
        end = max(
            start + 1,
            int(
                np.searchsorted(
                    cum_weights,
                    cum_weights[start] - weights[start] + max_weight,
                    side="right",
                )
            ),
        )
        yield slice(start, end)
        start = end


def text_slices(texts: pa.Array, max_bytes: int = MAX_SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of ``texts`` small enough for derived arrays to stay in the CPU cache."""
    return slice_by_weight(
        pc.binary_length(texts).to_numpy().astype(np.int64) + 1, max_bytes
    )


def make_text_udf(
    func: Callable[..., Any], result_type: str, slice_bytes: int = MAX_SLICE_BYTES
) -> Callable[..., Column]:
    """Create a UDF over a text column and any extra columns. ``func`` takes Arrow arrays and returns one value per row."""
    ship_library(SparkSession.active())
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(texts: pa.Array, *extra_arrays: pa.Array) -> pa.Array:
        spans = text_slices(texts, slice_bytes)
        results = (
            func(texts[span], *[array[span] for array in extra_arrays])
            for span in spans
        )
        return pa.concat_arrays(
            [pa.array(result, arrow_type) for result in results]
            or [pa.array([], arrow_type)]
        )

    apply.__name__ = getattr(func, "__name__", apply.__name__)
    udf = F.arrow_udf(apply, spark_type)
    return lambda text, *extra_cols: udf(sanitize_text(text), *extra_cols)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], list],
    schema: str,
    sized_by: str = "text",
    slice_bytes: int = MAX_SLICE_BYTES,
) -> DataFrame:
    """Map each slice of ``df`` to any number of rows. ``func`` returns the output columns in ``schema`` order."""
    ship_library(df.sparkSession)
    result_schema = arrow_schema(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for span in text_slices(batch[sized_by], slice_bytes):
                result = pa.record_batch(func(batch[span]), schema=result_schema)
                if result.num_rows:
                    yield result

    apply.__name__ = getattr(func, "__name__", apply.__name__)
    return df.mapInArrow(apply, schema)


def rebatch_by_group(
    batches: Iterator[pa.RecordBatch], *keys: str
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rebatch rows already sorted by ``keys`` so that no group is split, yielding each table with its group offsets."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        starts = run_starts(*[table[key].to_numpy() for key in keys])
        if starts[-1]:
            yield table[: starts[-1]], starts
        pending = table[starts[-1] :].to_batches()
    if pending:
        table = pa.Table.from_batches(pending)
        yield table, np.array([0, table.num_rows])


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], list], schema: str
) -> DataFrame:
    """Like :func:`map_slices`, but ``func`` receives many complete groups at once. The caller must bound group size."""
    ship_library(df.sparkSession)
    result_schema = arrow_schema(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for groups, _ in rebatch_by_group(batches, key):
            result = pa.record_batch(func(groups), schema=result_schema)
            if result.num_rows:
                yield result

    apply.__name__ = getattr(func, "__name__", apply.__name__)
    return df.repartition(key).sortWithinPartitions(key).mapInArrow(apply, schema)


@cache
def _freeze_loaded_modules() -> None:
    """Freeze live objects so that the worker's garbage collection after each task does not rescan imported modules."""
    gc.collect()
    gc.freeze()


def map_large_rows(
    df: DataFrame, func: Callable[[Record], list], schema: str
) -> DataFrame:
    """Like :func:`map_slices`, but for large rows: ``func`` receives one record at a time from :func:`iter_records`."""
    ship_library(df.sparkSession)
    result_schema = arrow_schema(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _freeze_loaded_modules()
        for batch in batches:
            for record in iter_records(batch):
                yield pa.record_batch(func(record), schema=result_schema)

    apply.__name__ = getattr(func, "__name__", apply.__name__)
    return df.mapInArrow(apply, schema)


def iter_records(batch: pa.RecordBatch | pa.Table) -> Iterator[Record]:
    """Yield each row as a dict keyed by column name, with lists converted to NumPy arrays."""

    def convert_scalar(scalar: pa.Scalar) -> Any:
        return (
            scalar.values.to_numpy(zero_copy_only=False)
            if isinstance(scalar, pa.ListScalar)
            else scalar.as_py()
        )

    for row in zip(*batch.columns):
        yield dict(zip(batch.column_names, map(convert_scalar, row)))


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema to Arrow. This needs the session, so call it on the driver and pass tasks the result."""
    return to_arrow_schema(DataType.fromDDL(schema))


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.arange(len(columns[0])) == 0
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate integer ranges, returning each element's range index and the elements themselves."""
    range_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts - lengths_to_offsets(lengths)[:-1])[range_indices],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow array whose element ``i`` holds the bytes of ``values[offsets[i]:offsets[i + 1]]``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
