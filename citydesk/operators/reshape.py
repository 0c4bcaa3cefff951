"""Helpers to unpivot columns for a single grouped aggregation and to build reports with a fixed set of rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def melt(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str | Column] = ()
) -> DataFrame:
    """Unpivot numeric ``columns`` into rows of ``column_index`` and ``value``, cast to double.

    Grouping and shuffling by index is much faster than by name; :func:`melted_column_name` restores the name afterwards.
    """
    return df.select(
        *keep,
        F.posexplode(F.array(*columns).cast("array<double>")).alias(
            "column_index", "value"
        ),
    )


def melted_column_name(columns: Sequence[str]) -> Column:
    """Map ``column_index`` back to the original column name."""
    return F.lit(list(columns)).cast("array<string>")[F.col("column_index")]


def numbered_rows(spark: SparkSession, n: int, name: str) -> DataFrame:
    """Return rows numbered 0 to ``n - 1``, as a spine for reports that need the same rows regardless of the data."""
    return spark.range(n, numPartitions=1).select(F.col("id").cast("int").alias(name))


def create_literal_table(
    spark: SparkSession, records: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow. One built from a plain list would start Python workers on every read."""
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [record[index] for record in records]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


def append_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row. Aggregates skip it, but it preserves a report's fixed rows when the input is empty."""
    return df.unionByName(
        df.sparkSession.range(1, numPartitions=1).select(), allowMissingColumns=True
    )


def map_in_tables(
    df: DataFrame,
    func: Callable[[pa.Table], Iterator[pa.RecordBatch]],
    schema: str,
    target_bytes: int,
) -> DataFrame:
    """Like ``mapInArrow``, but buffer each partition into non-empty tables of about ``target_bytes`` for ``func``."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for batch in filter(len, batches):
            buffer.append(batch)
            buffered_bytes += batch.nbytes
            if buffered_bytes >= target_bytes:
                yield from func(pa.Table.from_batches(buffer))
                buffer, buffered_bytes = [], 0
        if buffer:
            yield from func(pa.Table.from_batches(buffer))

    return df.mapInArrow(process_partition, schema)
