"""Find the LSH bands that occur with more than one variant, at scale.

A *tagged* band stores its variant in its lowest bits. Nearly every band occurs only once, so with one row per band the
row overhead would exceed the data itself. Bands are instead shuffled in arrays, one per shard.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from citydesk.llm.batches import map_groups, run_starts

VARIANT_BITS = 8
BANDS_PER_SHARD = 2_000_000

# Enough shards to distribute evenly across tasks when the input is small.
_MIN_SHARDS = 4096


def _min_max_variants(
    band_lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return all bands tagged with their minimum variant, and the multi-variant bands tagged with their maximum."""
    tagged = np.sort(pc.list_flatten(band_lists).to_numpy())
    band_starts = run_starts(tagged >> VARIANT_BITS)
    min_tagged = tagged[band_starts]
    max_tagged = np.maximum.reduceat(tagged, band_starts)
    return min_tagged, max_tagged[min_tagged < max_tagged]


def _reduce_band_variants(bundles: pa.Table) -> list:
    return [_min_max_variants(bundles["tagged"])[1] >> VARIANT_BITS]


def find_multi_variant_bands(band_lists: DataFrame, n_bands: int) -> DataFrame:
    """Return each ``band`` with multiple variants in the ``tagged`` arrays, which contain about ``n_bands`` in total.

    Each batch emits at most two variants per band, so a frequent band does not skew its shard.
    """
    n_shards = max(_MIN_SHARDS, math.ceil(n_bands / BANDS_PER_SHARD))

    def pack_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tagged = np.concatenate(_min_max_variants(batch["tagged"]))
            shard_ids = (tagged >> VARIANT_BITS) % n_shards
            order = np.argsort(
                shard_ids.astype(np.min_scalar_type(n_shards)), kind="stable"
            )
            shard_starts = run_starts(shard_ids[order])
            bands_by_shard = pa.ListArray.from_arrays(
                np.append(shard_starts, len(order)), tagged[order]
            )
            yield pa.record_batch(
                [shard_ids[order[shard_starts]], bands_by_shard], ["shard", "tagged"]
            )

    return map_groups(
        band_lists.mapInArrow(pack_by_shard, "shard long, tagged array<long>"),
        "shard",
        _reduce_band_variants,
        "band long",
    )
