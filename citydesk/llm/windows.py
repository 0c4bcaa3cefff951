"""Find word windows (n-grams) that occur in more than one document.

A window's band is the minimum hash of its half-length shingles, so identical windows share a band and adjacent windows
usually do. Adjacent windows in the same band are shuffled as one *segment*, and each band's segments are compared in a
single task. Bands too large for one task fall back to a per-window aggregation and join, with the same result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citydesk.llm.batches import map_groups, run_starts
from citydesk.llm.tables import Materializer, skew_aware_join
from citydesk.llm.words import Words

WINDOWS_PER_BAND = 200_000
SEGMENTS = "digest long, doc_id long, last_id long, band long, hashes array<long>, starts array<int>, ends array<int>"

_STRETCHES = "digest long, first_id long, start long, end long, cluster long"


def banded_windows(words: Words, n: int) -> tuple[np.ndarray, ...]:
    """Return the text index, first word index, hash and band of every ``n``-word window."""
    text_idx, first_word, hashes = words.ngrams(n)
    shingle_size = (n + 1) // 2
    starts = np.arange(max(len(words.hashes) - shingle_size + 1, 0))
    min_hashes = words.hash_of(starts, starts + shingle_size)
    width = 1
    while step := min(width, n - shingle_size + 1 - width):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width = width + step
    return (
        text_idx,
        first_word,
        hashes.view(np.int64),
        min_hashes[first_word].view(np.int64),
    )


def colliding_segments(batch: pa.RecordBatch, n: int) -> list:
    """Return the ``SEGMENTS`` columns for the segments of each ``text`` whose band is listed in ``bands``."""
    words = Words(batch["text"])
    windows = banded_windows(words, n)
    is_colliding = np.isin(windows[-1], batch["bands"].flatten().to_numpy())
    text_idx, first_word, hashes, band = (column[is_colliding] for column in windows)
    segment_starts = run_starts(text_idx, band, first_word - np.arange(len(first_word)))
    extents = [
        bound.astype(np.int32)
        for bound in words.extents(text_idx, first_word, first_word + n)
    ]
    list_columns = [
        pa.ListArray.from_arrays(np.append(segment_starts, len(first_word)), values)
        for values in (hashes, *extents)
    ]
    return [
        *[
            batch[name].take(text_idx[segment_starts])
            for name in ("digest", "doc_id", "last_id")
        ],
        band[segment_starts],
        *list_columns,
    ]


def _compare_segments(segments: pa.Table) -> list:
    hashes, starts, ends = (
        pc.list_flatten(segments[name]).to_numpy()
        for name in ("hashes", "starts", "ends")
    )
    digest, doc_id, last_id = (
        segments[name].to_numpy() for name in ("digest", "doc_id", "last_id")
    )
    segment_idx = np.repeat(
        np.arange(len(segments)), pc.list_value_length(segments["hashes"]).to_numpy()
    )

    order = np.argsort(hashes)
    group_starts = run_starts(hashes[order])
    group_sizes, (min_doc_id, max_doc_id) = np.diff(
        group_starts, append=len(order)
    ), np.empty((2, len(order)), np.int64)
    min_doc_id[order] = np.repeat(
        np.minimum.reduceat(doc_id[segment_idx[order]], group_starts), group_sizes
    )
    max_doc_id[order] = np.repeat(
        np.maximum.reduceat(last_id[segment_idx[order]], group_starts), group_sizes
    )

    repeated = np.flatnonzero(min_doc_id < max_doc_id)
    group_starts = run_starts(
        segment_idx[repeated], min_doc_id[repeated], repeated - np.arange(len(repeated))
    )
    first_window = repeated[group_starts]
    last_window = np.maximum.reduceat(repeated, group_starts)
    cluster = np.minimum.reduceat(hashes[repeated], group_starts)
    return [
        digest[segment_idx[first_window]],
        min_doc_id[first_window],
        starts[first_window],
        ends[last_window],
        cluster,
    ]


def _join_windows(segments: DataFrame, keep: Materializer) -> DataFrame:
    window = F.inline(F.arrays_zip("hashes", "starts", "ends")).alias(
        "cluster", "start", "end"
    )
    windows = segments.select("digest", "doc_id", "last_id", window)
    doc_id_ranges = windows.groupBy("cluster").agg(
        F.min("doc_id").alias("first_id"), F.max("last_id").alias("last_id")
    )
    repeated = keep(doc_id_ranges.filter("first_id < last_id").drop("last_id"))
    return skew_aware_join(windows.drop("doc_id", "last_id"), repeated, "cluster")


def find_repeated_spans(segments: DataFrame, keep: Materializer) -> DataFrame:
    """Find spans of windows that occur in more than one document, given a materialized ``SEGMENTS`` table.

    Each span has its text's ``digest``, ``start`` and ``end`` offsets in code points, the lowest id of the documents
    containing its windows as ``first_id``, and its minimum window hash as ``cluster``.
    """
    band_sizes = segments.groupBy("band").agg(
        F.sum(F.size("starts")).alias("n_windows")
    )
    skewed_bands = keep(
        band_sizes.filter(F.col("n_windows") > WINDOWS_PER_BAND).select("band")
    )
    if skewed_bands.isEmpty():
        return map_groups(segments, "band", _compare_segments, _STRETCHES)
    unskewed_spans = map_groups(
        skew_aware_join(segments, skewed_bands, "band", "left_anti"),
        "band",
        _compare_segments,
        _STRETCHES,
    )
    return unskewed_spans.unionByName(
        _join_windows(
            keep(skew_aware_join(segments, skewed_bands, "band", "left_semi")), keep
        )
    )
