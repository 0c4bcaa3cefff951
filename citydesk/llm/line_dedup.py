"""Line-level deduplication: remove long boilerplate lines that occur in many documents.

Distinct line hashes are counted once and sharded. In each shard, a minimal perfect hash indexes three flat arrays: the
line's fingerprint, its document frequency, and the largest id of a document containing it. This takes about 21 bytes
per line. Infrequent lines are not indexed, since a lookup miss already means the line is below the threshold. Documents
then probe the index, so individual lines are never joined or shuffled as text.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from citydesk.llm.batches import (
    map_slices,
    lengths_to_offsets,
    make_text_udf,
    sanitize_text,
)
from citydesk.llm.perfect_hash import PerfectHash
from citydesk.llm.tables import (
    Materializer,
    with_lookup_columns,
    stored,
    working_tables,
)
from citydesk.operators.lookup import broadcast_if_small, is_broadcastable

MIN_CHARS = 40
MIN_DOCUMENTS = 5
LINES_PER_SHARD = 1_000_000

_BYTES_PER_LINE = 21
_SLICE_BYTES = 2**22
_SHARDS_SCHEMA = "shard long, words binary, level_words array<long>, fingerprints binary, counts binary, last_ids binary"
_RESULT_TYPE = "struct<text: string, n_lines: long, n_dropped: long>"


class _HashedLines:
    """A batch of texts split into lines, with a 128-bit hash (two int64 halves) per sufficiently long line key."""

    def __init__(self, texts: pa.Array, min_chars: int):
        self.of_text = [
            text.split(b"\n") for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        self.offsets = lengths_to_offsets(
            np.array([len(lines) for lines in self.of_text])
        )
        keys = [line.strip().lower() for lines in self.of_text for line in lines]
        is_long = [
            len(key) >= 4 * min_chars or len(key.decode()) >= min_chars for key in keys
        ]
        hash_halves = np.frombuffer(
            b"".join(map(xxh3_128_digest, compress(keys, is_long))), "<i8"
        )
        self.hashes = hash_halves[::2].copy()
        self.fingerprints = hash_halves[1::2].copy()
        self.numbers = np.flatnonzero(is_long)
        self.texts = np.searchsorted(self.offsets, self.numbers, side="right") - 1

    def without(self, drop_mask: np.ndarray) -> list[tuple[bytes, int, int]]:
        """Drop the hashed lines flagged in ``drop_mask`` and return ``(text, n_lines, n_dropped)`` for each text."""
        keep_mask = np.ones(self.offsets[-1], bool)
        keep_mask[self.numbers[drop_mask]] = False
        results = []
        for lines, start in zip(self.of_text, self.offsets):
            retained_lines = list(
                compress(lines, keep_mask[start : start + len(lines)].tolist())
            )
            results.append(
                (
                    b"\n".join(retained_lines),
                    len(lines),
                    len(lines) - len(retained_lines),
                )
            )
        return results


@dataclass(frozen=True)
class _Shard:
    slots: PerfectHash
    fingerprints: np.ndarray
    counts: np.ndarray
    last_ids: np.ndarray

    @staticmethod
    def build(lines: pa.Table) -> pa.Table:
        """Build a shard's index from its line counts and serialize it as one row of the shard table."""
        keys = [
            lines[name].to_numpy().view(np.uint64) for name in ("hash", "fingerprint")
        ]
        perfect_hash = PerfectHash.build(*keys)
        lines = lines.take(np.argsort(perfect_hash.slots(*keys)))
        row = {
            "shard": lines["shard"][0].as_py(),
            "words": perfect_hash.words.tobytes(),
            "level_words": list(perfect_hash.level_words),
            "fingerprints": lines["fingerprint"].to_numpy().astype("<i8").tobytes(),
            "counts": np.minimum(lines["n_documents"].to_numpy(), 2**32 - 1)
            .astype("<u4")
            .tobytes(),
            "last_ids": lines["last_id"].to_numpy().astype("<i8").tobytes(),
        }
        return pa.Table.from_pylist([row])

    @classmethod
    def load(cls, row: Mapping) -> _Shard:
        return cls(
            PerfectHash(np.frombuffer(row["words"], "<u8"), tuple(row["level_words"])),
            np.frombuffer(row["fingerprints"], "<i8"),
            np.frombuffer(row["counts"], "<u4"),
            np.frombuffer(row["last_ids"], "<i8"),
        )

    def unwanted(
        self,
        hashes: np.ndarray,
        fingerprints: np.ndarray,
        doc_ids: np.ndarray,
        min_documents: int,
    ) -> np.ndarray:
        """Return a mask of the lines that are frequent and also occur in a document with a larger id."""
        slot = self.slots.slots(hashes.view(np.uint64), fingerprints.view(np.uint64))
        is_indexed = (slot >= 0) & (self.fingerprints[slot] == fingerprints)
        return (
            is_indexed
            & (self.counts[slot] >= min_documents)
            & (self.last_ids[slot] != doc_ids)
        )


def _hash_lines(batch: pa.RecordBatch, min_chars: int) -> list:
    lines = _HashedLines(batch["text"], min_chars)
    return [batch["doc_id"].take(lines.texts), lines.hashes, lines.fingerprints]


def _probe_by_broadcast(
    shards: DataFrame, n_shards: int, min_chars: int, min_documents: int
) -> Column:
    """Broadcast all shards and return a struct column with each document's filtered text and line counts."""
    index = shards.sparkSession.sparkContext.broadcast(
        {row["shard"]: _Shard.load(row) for row in shards.collect()}
    )

    def drop_lines(texts: pa.Array, doc_ids: pa.Array) -> list:
        lines = _HashedLines(texts, min_chars)
        line_doc_ids = doc_ids.take(lines.texts)
        shard_ids = lines.hashes % n_shards
        probes = np.stack(
            [lines.hashes, lines.fingerprints, line_doc_ids.fill_null(0).to_numpy()]
        )
        drop_mask = np.zeros(len(shard_ids), bool)
        for shard_id, shard in index.value.items():
            drop_mask[shard_ids == shard_id] = shard.unwanted(
                *probes[:, shard_ids == shard_id], min_documents
            )
        return lines.without(
            drop_mask & line_doc_ids.is_valid().to_numpy(zero_copy_only=False)
        )

    return make_text_udf(drop_lines, _RESULT_TYPE, _SLICE_BYTES)(
        "text", F.col("doc_id").cast("long")
    )


def _probe_by_shuffle(
    probes: DataFrame,
    shards: DataFrame,
    min_documents: int,
    probes_per_task: int,
    keep: Materializer,
) -> DataFrame:
    """Shuffle the probes to their shards and return the fingerprints of the lines to drop for each ``doc_id``.

    Probes are salted and each shard is replicated in proportion to its load, so very frequent lines do not cause skew.
    """
    salt_counts = broadcast_if_small(
        keep(
            probes.groupBy("shard").agg(
                F.ceil(F.count("*") / probes_per_task).alias("n_lanes")
            )
        )
    )
    salted = probes.join(salt_counts, "shard").withColumn(
        "lane", F.pmod(F.xxhash64("doc_id", "hash"), "n_lanes")
    )
    replicas = shards.join(salt_counts, "shard").withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.col("n_lanes") - 1))
    )

    def probe_shard(shard_probes: pa.Table, shard: pa.Table) -> pa.Table:
        drop_mask = np.zeros(len(shard_probes), bool)
        for row in shard.to_pylist():
            columns = [
                shard_probes[name].to_numpy()
                for name in ("hash", "fingerprint", "doc_id")
            ]
            drop_mask = _Shard.load(row).unwanted(*columns, min_documents)
        return shard_probes.select(["doc_id", "fingerprint"]).filter(drop_mask)

    cogrouped = (
        salted.drop("n_lanes")
        .groupBy("shard", "lane")
        .cogroup(replicas.drop("n_lanes").groupBy("shard", "lane"))
    )
    hits = cogrouped.applyInArrow(probe_shard, "doc_id long, fingerprint long")
    return hits.groupBy("doc_id").agg(F.collect_set("fingerprint").alias("unwanted"))


def _drop_listed_lines(texts: pa.Array, listed: pa.Array, min_chars: int) -> list:
    lines = _HashedLines(texts, min_chars)
    drop_sets = [set(fingerprints or ()) for fingerprints in listed.to_pylist()]
    pairs = zip(lines.texts.tolist(), lines.fingerprints.tolist())
    return lines.without(
        np.array(
            [fingerprint in drop_sets[text_idx] for text_idx, fingerprint in pairs],
            bool,
        )
    )


def drop_frequent_lines(
    docs: DataFrame,
    min_chars: int = MIN_CHARS,
    min_documents: int = MIN_DOCUMENTS,
    with_counts: bool = True,
    lines_per_shard: int = LINES_PER_SHARD,
) -> DataFrame:
    """Remove frequent lines from ``text``. ``with_counts`` adds ``n_lines`` (the original count) and ``n_dropped``.

    Lines are compared by a normalized key: surrounding ASCII whitespace is stripped and A-Z is lowercased. If a key has
    at least ``min_chars`` code points and occurs in at least ``min_documents`` documents, its lines are removed from
    all of them except the one with the largest id. An empty text counts as one empty line. Rows with a null id do not
    count toward document frequency and are left unchanged.

    The index is broadcast if its measured size is small enough. Otherwise the probes are shuffled to its shards.
    """

    def get_output_columns(result: Column) -> dict[str, Column]:
        return {
            name: result[name]
            for name in (["text", "n_lines", "n_dropped"] if with_counts else ["text"])
        }

    texts = docs.filter("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text")
    )
    hashed = map_slices(
        texts,
        partial(_hash_lines, min_chars=min_chars),
        "doc_id long, hash long, fingerprint long",
    )
    with working_tables(docs.sparkSession) as keep:
        doc_lines = keep(hashed.distinct())
        line_counts = doc_lines.groupBy("hash", "fingerprint").agg(
            F.count("*").alias("n_documents"), F.max("doc_id").alias("last_id")
        )
        frequent_lines = keep(
            line_counts.filter(F.col("n_documents") >= max(2, min_documents))
        )
        n_lines = frequent_lines.count()
        n_shards = max(1, math.ceil(n_lines / lines_per_shard))
        shard_id = F.pmod("hash", F.lit(n_shards))
        shards = (
            frequent_lines.withColumn("shard", shard_id)
            .groupBy("shard")
            .applyInArrow(_Shard.build, _SHARDS_SCHEMA)
        )
        if is_broadcastable(n_lines * _BYTES_PER_LINE):
            return docs.withColumns(
                get_output_columns(
                    _probe_by_broadcast(shards, n_shards, min_chars, min_documents)
                )
            )
        lines_to_drop = stored(
            _probe_by_shuffle(
                doc_lines.withColumn("shard", shard_id),
                shards,
                min_documents,
                lines_per_shard,
                keep,
            )
        )
    drop_udf = make_text_udf(
        partial(_drop_listed_lines, min_chars=min_chars), _RESULT_TYPE
    )
    return with_lookup_columns(
        docs,
        F.col("doc_id"),
        lines_to_drop,
        lambda match: get_output_columns(drop_udf("text", match["unwanted"])),
    )
