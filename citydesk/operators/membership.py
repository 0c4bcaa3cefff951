"""Semi and anti joins against key sets of any size, with minimal shuffling of the fact table."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from citydesk.operators.lookup import (
    broadcast_if_small,
    is_broadcastable,
    max_broadcast_rows,
    size_in_bytes,
)
from citydesk.session import materialize, materialize_columns

# These sizes give false positive rates of about 1 in 200 and 1 in 3, respectively.
BITS_PER_KEY, FEWEST_BITS_PER_KEY = 12, 4

_WORD_COLUMNS = [f"_word_{index}" for index in range(8)]
_BLOCK_BITS = 64 * len(_WORD_COLUMNS)


def _block_and_bits(
    key_cols: Sequence[Column], n_blocks: int
) -> tuple[Column, list[Column]]:
    """Hash a key to a block index and a single-bit mask for each word in that block."""
    key_hash = F.xxhash64(*key_cols)
    bit_offsets = [
        F.shiftrightunsigned(F.xxhash64(key_hash), 6 * index).bitwiseAND(63)
        for index in range(len(_WORD_COLUMNS))
    ]
    masks = [
        F.call_function("shiftleft", F.lit(1).cast("long"), offset.cast("int"))
        for offset in bit_offsets
    ]
    return F.pmod(key_hash, F.lit(n_blocks)), masks


@dataclass(frozen=True)
class BloomFilter:
    """A split-block Bloom filter (Putze, Sanders and Singler 2007) stored as a table with one row per block.

    All bits for a key are in one block, so building the filter takes one aggregation and probing it one broadcast join.
    It uses a twentieth of the memory of a hash table of integer keys, and a smaller fraction for wider keys.
    """

    blocks: DataFrame
    n_blocks: int
    key: StructType

    @classmethod
    def of(cls, keys: DataFrame, n_keys: int) -> BloomFilter | None:
        """Build a broadcastable filter, or return None if it would be empty or yield too many false positives."""
        n_blocks = min(
            math.ceil(n_keys * BITS_PER_KEY / _BLOCK_BITS),
            max_broadcast_rows(1 + len(_WORD_COLUMNS)),
        )
        if n_blocks < 1 or n_blocks * _BLOCK_BITS < n_keys * FEWEST_BITS_PER_KEY:
            return None
        block, masks = _block_and_bits(
            [F.col(column) for column in keys.columns], n_blocks
        )
        words = [F.bit_or(mask).alias(word) for word, mask in zip(_WORD_COLUMNS, masks)]
        return cls(
            materialize(keys.groupBy(block.alias("_block")).agg(*words)),
            n_blocks,
            keys.schema,
        )

    def divide(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches without a shuffle."""
        block, masks = _block_and_bits(
            [F.col(field.name).try_cast(field.dataType) for field in self.key],
            self.n_blocks,
        )
        probed = df.join(F.broadcast(self.blocks), block == F.col("_block"), "left")
        might_match = F.least(
            *[
                F.col(word).bitwiseAND(mask) != 0
                for word, mask in zip(_WORD_COLUMNS, masks)
            ]
        ).eqNullSafe(True)
        return probed.filter(might_match).drop(*self.blocks.columns), probed.filter(
            ~might_match
        ).drop(*self.blocks.columns)


class KeySet:
    """A set of join keys, matched against fact table columns of the same names. Null keys never match.

    A set within the broadcast limit is broadcast. A larger set uses a shuffle join, with the fact table prefiltered
    by a Bloom filter where feasible. Both strategies return the same rows.
    """

    def __init__(self, keys: DataFrame):
        n_keys, n_bytes = keys.agg(F.count("*"), size_in_bytes(keys)).first()
        self._keys = broadcast_if_small(keys, n_bytes)
        self._filter = (
            None if is_broadcastable(n_bytes) else BloomFilter.of(keys, n_keys)
        )

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set, preserving duplicates (left semi join)."""
        candidates = self._filter.divide(df)[0] if self._filter else df
        return self._join(candidates, "left_semi")

    def missing(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key has no match in the set (left anti join)."""
        if not self._filter:
            return self._join(df, "left_anti")
        candidates, unmatched = self._filter.divide(df)
        return unmatched.union(self._join(candidates, "left_anti"))

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        return df.join(self._keys, self._keys.columns, how).select(*df.columns)


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a materialized table on the integer column ``key``, returning a result that is cheap to rescan.

    Only the key column and the rows with duplicate or null keys are shuffled. If there are too many duplicate keys
    to broadcast, the whole table is deduplicated and materialized again.
    """
    duplicate_keys = materialize_columns(
        df.groupBy(key).count().filter("count > 1").select(key)
    )
    if duplicate_keys.count() > max_broadcast_rows(1):
        return materialize_columns(df.dropDuplicates([key]))
    keyed_rows = df.filter(F.col(key).isNotNull())
    null_key_rows = df.filter(F.col(key).isNull())
    duplicate_rows, unique_rows = (
        keyed_rows.join(F.broadcast(duplicate_keys), key, how).select(df.columns)
        for how in ("semi", "anti")
    )
    return unique_rows.union(
        materialize_columns(duplicate_rows.union(null_key_rows).dropDuplicates([key]))
    )
