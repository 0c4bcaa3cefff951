"""A merge-on-read table backed by an append-only log of change batches."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from citydesk.operators.membership import KeySet
from citydesk.session import materialize
from citydesk.sources.store import Store

MERGE_EVERY = 16

_ID_STRETCHES = 32


class ChangeLog:
    """A directory of batches (``changes-1``, ``changes-2``, ...) and the function that merges them into one table.

    To limit the number of directories read, every 16th batch also compacts the last 16 into ``merged-<n>``, every 256th
    the last 256, and so on. Each row is therefore rewritten only a few times, and never because another row changed.
    ``merge`` must return the same result whether or not part of its input has already been merged.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self.store = store.child(name)
        self.schema = StructType.fromDDL(schema)
        self.merge = merge

    def read(self) -> DataFrame:
        """Return the current snapshot, which is empty before the first batch."""
        paths = map(self.store.path, list_covering_outputs(self.store))
        return self.merge(self.store.spark.read.schema(self.schema).parquet(*paths))

    def append(self, changes: DataFrame) -> None:
        """Append a batch atomically."""
        batch_number = get_last_batch_number(self.store) + 1
        self._write(f"changes-{batch_number}", changes)
        if _span(batch_number) > 1:
            paths = map(
                self.store.path,
                list_covering_outputs(
                    self.store, after=batch_number - _span(batch_number)
                ),
            )
            self._write(
                f"merged-{batch_number}",
                self.merge(self.store.spark.read.schema(self.schema).parquet(*paths)),
            )

    def append_new(self, rows: DataFrame, key: str) -> None:
        """Deduplicate on the integer ``key`` and append rows with new keys. Rows that share a key must be identical."""
        new_df = rows.dropDuplicates([key])
        if get_last_batch_number(self.store):
            # Find the existing keys first so that a small batch can be checked without shuffling the stored keys.
            new_df = materialize(new_df)
            existing_keys = KeySet(new_df.select(key)).matching(
                self.read().filter(near(new_df, key))
            )
            new_df = new_df.join(existing_keys, key, "left_anti")
        self.append(new_df.sortWithinPartitions(key))

    def follow(
        self, source: ChangeLog, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Transform and append each new ``source`` batch, reusing its batch number for exactly-once processing."""
        for batch_number in range(
            get_last_batch_number(self.store), get_last_batch_number(source.store)
        ):
            self.append(
                transform(
                    source.store.read(f"changes-{batch_number + 1}", source.schema)
                )
            )

    def _write(self, name: str, rows: DataFrame) -> None:
        self.store.write(
            name,
            rows.select(
                [F.col(field.name).cast(field.dataType) for field in self.schema]
            ),
        )


def _span(batch_number: int) -> int:
    return (
        MERGE_EVERY * _span(batch_number // MERGE_EVERY)
        if batch_number % MERGE_EVERY == 0
        else 1
    )


def get_last_batch_number(log_store: Store) -> int:
    """Return the number of the last committed batch in a change log."""
    return log_store.last_of("changes-")


def list_covering_outputs(log_store: Store, after: int = 0) -> list[str]:
    """List the minimal set of outputs that covers all batches numbered higher than ``after``."""
    outputs = []
    batch_number = get_last_batch_number(log_store)
    while batch_number > after:
        is_compacted = _span(batch_number) > 1 and log_store.has(
            f"merged-{batch_number}"
        )
        outputs.append(
            f"merged-{batch_number}" if is_compacted else f"changes-{batch_number}"
        )
        batch_number -= _span(batch_number) if is_compacted else 1
    return outputs


def near(batch_df: DataFrame, key: str) -> Column:
    """Build a filter of a few tight ranges covering the batch's keys, so data skipping works even with an old key."""
    min_key, max_key = batch_df.agg(F.min(key), F.max(key)).first()
    shift_bits = (
        0 if min_key is None else ((max_key - min_key) // _ID_STRETCHES).bit_length()
    )
    key_ranges = (
        batch_df.groupBy(F.shiftright(key, shift_bits))
        .agg(F.min(key), F.max(key))
        .collect()
    )
    return reduce(
        or_,
        [F.col(key).between(low, high) for _, low, high in key_ranges],
        F.lit(False),
    )
