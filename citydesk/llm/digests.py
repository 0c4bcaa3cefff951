"""Compute a digest of a set of ids so that two runs can be compared without listing the ids."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citydesk.llm.batches import arrow_schema, iter_records, ship_library
from citydesk.llm.tables import skew_aware_join, stored
from citydesk.operators.ranking import rank_rows

IDS_PER_CHUNK = 2**16


def _concat_sorted_members(member_col: str) -> Column:
    return F.array_join(
        F.sort_array(F.collect_list(member_col)).cast("array<string>"), ","
    )


def _digest_in_chunks(
    df: DataFrame, key_col: str, member_col: str, ids_per_piece: int
) -> DataFrame:
    ship_library(df.sparkSession)
    chunk_index = F.expr(f"(position - 1) DIV {ids_per_piece}").alias("piece")
    chunks = (
        rank_rows(df, [member_col], [key_col])
        .groupBy(key_col, chunk_index)
        .agg(_concat_sorted_members(member_col).alias("listing"))
    )
    schema = f"{key_col} {df.schema[key_col].dataType.simpleString()}, sha256 string"
    result_schema = arrow_schema(schema)

    def digest_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, group in groupby(
            (record for batch in batches for record in iter_records(batch)),
            itemgetter(key_col),
        ):
            digest = hashlib.sha256()
            for record in group:
                digest.update(b"," * bool(record["piece"]) + record["listing"].encode())
            yield pa.record_batch([[key], [digest.hexdigest()]], schema=result_schema)

    return (
        chunks.repartition(key_col)
        .sortWithinPartitions(key_col, "piece")
        .mapInArrow(digest_chunks, schema)
    )


def digest_members(
    df: DataFrame, key_col: str, member_col: str, ids_per_piece: int = IDS_PER_CHUNK
) -> DataFrame:
    """Return the ``sha256`` of each key's integer members, sorted ascending and joined by commas.

    ``df`` should be materialized. Hot keys with more than ``ids_per_piece`` members are sorted and serialized in chunks
    across tasks. SHA-256 cannot be parallelized, so one task then streams the chunks through it without buffering them.
    """
    hot_keys = stored(
        df.groupBy(key_col)
        .count()
        .filter(F.col("count") > ids_per_piece)
        .select(key_col)
    )
    digest = F.sha2(_concat_sorted_members(member_col), 256).alias("sha256")
    if hot_keys.isEmpty():
        return df.groupBy(key_col).agg(digest)
    hot_rows, regular_rows = (
        skew_aware_join(df, hot_keys, key_col, how)
        for how in ("left_semi", "left_anti")
    )
    return (
        regular_rows.groupBy(key_col)
        .agg(digest)
        .union(_digest_in_chunks(hot_rows, key_col, member_col, ids_per_piece))
    )
