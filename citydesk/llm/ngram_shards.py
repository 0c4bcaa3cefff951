"""Partition n-grams of word ids into shards and route queries to the matching shard.

A corpus has about as many n-grams as words, so one Spark row per n-gram would be several times the size of the text.
N-grams are instead shuffled and stored in *bundles*: one task's rows for one shard, as a columnar integer matrix.

The partition key is the *pivot*, the second-to-last word, which an n-gram shares with its lower-order backoff n-grams.
A *closed* shard holds all n-grams for its pivots, and so has complete statistics for their contexts. N-grams with a
frequent pivot are partitioned across the *open* shards by their last two words, or by more if that suffix is also hot.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citydesk.llm.batches import run_starts
from citydesk.llm.tables import Materializer
from citydesk.llm.words import mix64
from citydesk.operators.lookup import broadcast_if_small

BUNDLES = "shard long, n_rows long, rows binary"
ROWS_PER_SHARD = 1_000_000
MAX_WAVES = 4


def _unsigned_dtype(width: int) -> type:
    return np.uint32 if width <= 4 else np.uint64


def pack_columns(columns: Sequence[np.ndarray]) -> bytes:
    """Serialize int64 columns with frame-of-reference encoding, in byte planes because the high bytes compress well."""
    header, planes = [len(columns[0])], []
    for column in columns:
        min_value, max_value = (
            (int(column.min()), int(column.max())) if len(column) else (0, 0)
        )
        width = ((max_value - min_value).bit_length() + 7) // 8
        deltas = (column - min_value).astype(_unsigned_dtype(width))
        header += [min_value, width]
        planes += [
            (deltas >> 8 * byte_idx if byte_idx else deltas).astype(np.uint8)
            for byte_idx in reversed(range(width))
        ]
    payload = pa.compress(b"".join(planes), "zstd", asbytes=True)
    return bytes([len(header)]) + np.array(header, "<i8").tobytes() + payload


def unpack_columns(packed: bytes) -> np.ndarray:
    """Deserialize columns written by :func:`pack_columns`."""
    header = np.frombuffer(packed, "<i8", packed[0], 1)
    n_rows = int(header[0])
    widths = header[2::2].tolist()
    payload = pa.decompress(
        memoryview(packed)[1 + header.nbytes :], n_rows * sum(widths), "zstd"
    )
    planes = iter(np.frombuffer(payload, np.uint8).reshape(sum(widths), n_rows))
    columns = np.empty((len(widths), n_rows), np.int64)
    for column, min_value, width in zip(columns, header[1::2], widths):
        deltas, *lower_planes = list(islice(planes, width)) or [0]
        for plane in lower_planes:
            deltas = np.multiply(deltas, 256, dtype=_unsigned_dtype(width))
            deltas |= plane
        np.add(deltas, min_value, out=column, dtype=np.int64, casting="unsafe")
    return columns


def bundle(columns: Sequence[np.ndarray], shard: np.ndarray) -> list:
    """Pack rows into one bundle per shard and return the ``BUNDLES`` columns. Each bundle preserves row order."""
    sort_key = shard - shard.min(initial=0)
    order = np.argsort(
        sort_key.astype(np.min_scalar_type(sort_key.max(initial=0))), kind="stable"
    )
    starts = run_starts(shard[order])
    parts = np.split(order, starts)[1:]
    return [
        shard[order[starts]],
        list(map(len, parts)),
        [pack_columns([column[part] for column in columns]) for part in parts],
    ]


def unpack_bundles(bundles: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Deserialize and concatenate the rows of one or more bundles."""
    return np.hstack([unpack_columns(rows.as_py()) for rows in bundles["rows"]])


def hash_ngrams(ngrams: Sequence[np.ndarray]) -> np.ndarray:
    """Return a 64-bit hash of each n-gram. It only needs to avoid collisions among a few million n-grams."""
    key = np.uint64(0)
    for words in ngrams:
        key = mix64(words.view(np.uint64) + key + 1)
    return key.view(np.int64)


def sort_order(*columns: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort rows by non-negative integer columns, most significant column first.

    Sorting plain integers is several times faster than argsort, so the row index is packed into the low bits of the
    sort key. Columns that do not fit into a single integer are sorted in multiple passes.
    """
    index_bits = used_bits = (len(columns[0]) - 1).bit_length()
    packed = np.arange(len(columns[0]))
    while (
        columns
        and used_bits + (bits := int(columns[-1].max(initial=0)).bit_length()) < 64
    ):
        packed |= columns[-1] << used_bits
        used_bits, columns = used_bits + bits, columns[:-1]
    if columns and used_bits == index_bits:
        return np.lexsort(columns[::-1])
    packed.sort()
    packed &= 2**index_bits - 1
    return (
        packed[sort_order(*(column[packed] for column in columns))]
        if columns
        else packed
    )


def merge_counts(columns: np.ndarray) -> np.ndarray:
    """Group by n-gram (all columns except the last) and sum the counts in the last column."""
    group_ids, unique_keys = pd.factorize(hash_ngrams(columns[:-1]))
    representative_idx = np.empty(len(unique_keys), np.intp)
    representative_idx[group_ids] = np.arange(len(group_ids))
    merged = columns.take(representative_idx, axis=1)
    merged[-1] = np.bincount(group_ids, columns[-1], len(unique_keys))
    return merged


@dataclass(frozen=True)
class Sharding:
    """Closed and open shard counts per wave. Shards are processed in waves to limit the data shuffled at once.

    Word ids are in descending frequency order, so pivots below ``first_rare`` are frequent. ``n_waves`` is a power of 2.
    """

    n_waves: int
    n_closed: int
    n_open: int
    first_rare: int
    rows_per_shard: int

    @classmethod
    def of(
        cls,
        n_rare: int,
        n_frequent: int,
        first_rare: int,
        rows_per_shard: int,
        n_cores: int,
    ) -> Sharding:
        """Derive shard counts from the token counts for rare and frequent pivots, targeting two per core per wave."""
        n_waves = 2 ** int(
            math.log2(
                max(
                    1,
                    min(
                        MAX_WAVES,
                        (n_rare + n_frequent) / (2 * n_cores * rows_per_shard),
                    ),
                )
            )
        )
        n_shards = (
            math.ceil(max(n / (n_waves * rows_per_shard), n_cores / 2))
            for n in (n_rare, n_frequent)
        )
        return cls(n_waves, *n_shards, first_rare, rows_per_shard)


@dataclass(frozen=True)
class ShardRouter:
    """Maps n-grams to shards. Open shards have negative ids. ``hot`` holds the hashes of frequent suffixes."""

    sharding: Sharding
    hot: np.ndarray
    hot_counts: np.ndarray

    @cached_property
    def _hot_index(self) -> pd.Index:
        return pd.Index(self.hot)

    def hot_endings(
        self, ngrams: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices of n-grams with a hot suffix, and the suffix counts, for each length from 2 to n - 1."""
        rows = np.flatnonzero(np.maximum(*ngrams[-2:]) < self.sharding.first_rare)
        for length in range(2, len(ngrams)):
            hot_idx = self._hot_index.get_indexer(
                hash_ngrams(ngrams[-length:].take(rows, axis=1))
            )
            rows = rows[hot_idx >= 0]
            yield rows, self.hot_counts[hot_idx[hot_idx >= 0]]

    def wave_of(self, pivots: np.ndarray) -> np.ndarray:
        return pivots.astype(np.uint8) & (self.sharding.n_waves - 1)

    def shard_of(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the shard id of each n-gram within its wave."""
        is_open = ngrams[-2] < self.sharding.first_rare
        key = hash_ngrams(
            [ngrams[-2] + is_open * ngrams[-1] * self.sharding.first_rare]
        )
        for length, (rows, _) in enumerate(self.hot_endings(ngrams), 3):
            key[rows] = hash_ngrams(ngrams[-length:].take(rows, axis=1))
        return (
            key % np.where(is_open, -self.sharding.n_open, self.sharding.n_closed)
            - is_open
        )

    def home_of(self, contexts: np.ndarray) -> np.ndarray:
        """Return the partition that merges the open shards' partial aggregates for each context of 2 or more words."""
        return hash_ngrams(contexts[-2:]) % self.sharding.n_open


def query_shards(
    table: DataFrame,
    queries: DataFrame,
    query_fn: Callable[[int, pa.Table, pa.Table], pa.Table],
    schema: str,
    rows_per_shard: int,
    keep: Materializer,
) -> DataFrame:
    """Call ``query_fn`` with each queried shard's id, its rows of ``table`` (if any) and its stored query bundles.

    To mitigate skew, hot shards are replicated and their query bundles are salted across the replicas.
    """
    shard_loads = queries.groupBy("shard").agg(
        F.ceil(F.sum("n_rows") / (2 * rows_per_shard)).alias("n_lanes")
    )
    salt_counts = broadcast_if_small(keep(shard_loads))
    payload_cols = queries.drop("shard", "n_rows").columns
    salt = F.pmod(F.xxhash64(*payload_cols), "n_lanes")
    salted = queries.join(salt_counts, "shard").select(
        "shard", salt.alias("lane"), *payload_cols
    )
    replicas = table.join(salt_counts, "shard").selectExpr(
        *table.columns, "explode(sequence(0, n_lanes - 1)) AS lane"
    )

    def run_queries(shard: pa.Table, bundles: pa.Table) -> pa.Table:
        return (
            query_fn(bundles["shard"][0].as_py(), shard, bundles)
            if bundles.num_rows
            else pa.table({})
        )

    return (
        replicas.groupBy("shard", "lane")
        .cogroup(salted.groupBy("shard", "lane"))
        .applyInArrow(run_queries, schema)
    )
