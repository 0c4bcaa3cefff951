"""Near-duplicate detection with SimHash (Charikar 2002) and an inverted index on (position, byte).

Fingerprints that differ in at most ``d`` bits match in at least ``8 - d`` of their eight bytes. The index holds a
posting list of fingerprints for each (position, byte). Pairs that share at least ``8 - d`` posting lists become
candidates and are verified by Hamming distance.

A single posting list holds 1/256 of the corpus, which is too large to enumerate pairs from. The index is therefore
sharded by *anchors*: a few sets of byte positions, chosen so that every candidate pair matches on an entire anchor. A
shard is the intersection of an anchor's posting lists, and a task counts matches at the other positions within it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from citydesk.llm.batches import ranges, slice_by_weight, make_text_udf
from citydesk.llm.buckets import (
    class_id,
    classes_within_buckets,
    get_class_representatives,
    holders,
)
from citydesk.llm.tables import (
    with_lookup_columns,
    deduplicate_documents,
    stored,
    without,
    working_tables,
)

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
PART_SIZE = 4096

_SEED = 42
_BYTE_POSITIONS = range(8)
_CANDIDATES_PER_BATCH = 1_000_000


def _fingerprint(text: bytes, n: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*[words[start:] for start in range(min(n, len(words)))])
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), ">u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.min_scalar_type(len(hashes)))
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), signed=True
    )


def simhash(text: str | Column = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash: the bits set in over half of the XXH64 (seed 42) shingle hashes, counting duplicates.

    Text is split on ASCII whitespace with A-Z lowercased, and each shingle's words are joined by a space. A text with
    fewer than ``shingle_words`` words forms a single shingle; a text with no words has fingerprint zero.
    """

    def compute_fingerprints(texts: pa.Array) -> list[int]:
        return [
            _fingerprint(text, shingle_words)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]

    return make_text_udf(compute_fingerprints, "long")(text)


def choose_anchors(min_matches: int, n_fingerprints: int) -> list[tuple[int, ...]]:
    """Greedily choose sets of byte positions so that any ``min_matches`` positions contain at least one set.

    Anchors are wide enough to limit a shard's posting lists to a few entries. The width does not affect the results.
    """
    width = min(
        min_matches - 1,
        max(2, math.ceil(math.log(max(n_fingerprints, 1) / 4, 256)) - 1),
    )
    uncovered = list(map(set, combinations(_BYTE_POSITIONS, min_matches)))
    anchors = []
    while uncovered:
        anchors.append(
            max(
                combinations(_BYTE_POSITIONS, width),
                key=lambda a: sum(map(set(a).issubset, uncovered)),
            )
        )
        uncovered = [
            positions
            for positions in uncovered
            if not positions.issuperset(anchors[-1])
        ]
    return anchors


def _shard_key(anchor: tuple[int, ...]) -> Column:
    """Pack the fingerprint's anchor bytes into a shard key whose lowest byte is a bitmask of the anchor positions."""
    key = F.lit(sum(1 << position for position in anchor)).cast("long")
    for slot, position in enumerate(anchor, start=1):
        key = key.bitwiseOR(
            F.shiftleft(F.shiftright("node", 8 * position).bitwiseAND(0xFF), 8 * slot)
        )
    return key


def _find_near_pairs(
    rows: pa.Table, offsets: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    fingerprints = np.ascontiguousarray(rows["node"].to_numpy(), "<i8")
    anchor_mask = rows["bucket"].to_numpy().astype(np.uint8)
    shard = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))

    # Create a posting for each byte outside the anchor. The stable sort keeps each posting list in row order.
    row, position = np.nonzero(
        np.unpackbits(~anchor_mask[:, None], axis=1, bitorder="little")
    )
    posting_keys = (shard[row] * 8 + position) * 256 + fingerprints.view(np.uint8)[
        row * 8 + position
    ]
    order = np.argsort(posting_keys, kind="stable")
    next_posting = np.empty_like(order)
    next_posting[order] = np.arange(1, len(order) + 1)
    n_candidates = (
        np.searchsorted(posting_keys[order], posting_keys, side="right") - next_posting
    )

    posting_offsets = np.searchsorted(row, np.arange(len(shard) + 1))
    for probe_rows in slice_by_weight(
        np.add.reduceat(n_candidates, posting_offsets[:-1]), _CANDIDATES_PER_BATCH
    ):
        postings = slice(
            posting_offsets[probe_rows.start], posting_offsets[probe_rows.stop]
        )
        posting, candidate = ranges(next_posting[postings], n_candidates[postings])
        pairs, n_matches = np.unique(
            row[postings][posting] * len(shard) + row[order[candidate]],
            return_counts=True,
        )
        left, right = np.divmod(pairs, len(shard))
        has_min_matches = (
            n_matches + np.bitwise_count(anchor_mask[left]) >= 8 - max_distance
        )
        left = fingerprints[left[has_min_matches]]
        right = fingerprints[right[has_min_matches]]
        within_distance = (
            np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
        )
        yield left[within_distance], right[within_distance]


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    part_size: int = PART_SIZE,
) -> DataFrame:
    """Add ``component_id``, the smallest ``doc_id`` in each row's connected component.

    ``fingerprints`` must be a materialized table of ``doc_id`` and ``fingerprint``. Fingerprints within Hamming
    distance ``max_distance`` are grouped transitively. Identical fingerprints are deduplicated before the search.
    Shards with more than ``part_size`` distinct fingerprints are split across tasks.
    """
    if not 0 <= max_distance < 8:
        raise ValueError(
            "Fingerprints must share a byte to be found, so max_distance must be from 0 to 7."
        )
    with working_tables(fingerprints.sparkSession) as keep:
        distinct = keep(
            holders(fingerprints.filter("doc_id IS NOT NULL"), F.col("fingerprint"))
        )
        shard_keys = F.array(
            *map(_shard_key, choose_anchors(8 - max_distance, distinct.count()))
        )
        members = distinct.select(
            F.explode(shard_keys).alias("bucket"), "node", F.lit(1).alias("weight")
        )
        classes = classes_within_buckets(
            members,
            partial(_find_near_pairs, max_distance=max_distance),
            part_size,
            keep,
        )
        groups = stored(get_class_representatives(distinct, classes, keep).drop("root"))
    return with_lookup_columns(
        fingerprints,
        F.col("fingerprint"),
        groups,
        lambda group: {"component_id": class_id(group)},
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return only ``doc_id``, ``fingerprint`` and ``component_id`` for each row; see :func:`group_fingerprints`.

    Texts without words have fingerprint zero, which is matched like any other. Rows with a null id are not grouped.
    """
    fingerprints = stored(
        docs.select("doc_id", simhash("text", shingle_words).alias("fingerprint"))
    )
    return group_fingerprints(fingerprints, max_distance)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the document with the smallest id in each near-duplicate group.

    Rows with that document's id and text are deduplicated to a single row. Rows with a null id are always kept.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance).filter(
        "doc_id IS NOT NULL"
    )
    id_stats = groups.groupBy("doc_id").agg(
        F.min("component_id").alias("first_id"), F.count("*").alias("n_rows")
    )
    duplicate_ids = stored(id_stats.filter("first_id < doc_id OR n_rows > 1"))
    representatives = without(docs, duplicate_ids.filter("first_id < doc_id"))
    return deduplicate_documents(
        representatives, duplicate_ids.filter("first_id = doc_id").select("doc_id")
    )
