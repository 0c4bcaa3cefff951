"""Deterministic, hash-based random values.

``rand(seed)`` depends on partitioning and row order, so its output can change on task retry. Hashing the row key gives
the same value regardless of either. ``salt`` keeps different uses of the same seed independent.
"""

from __future__ import annotations

import zlib

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42


def random_bits(salt: str, seed: int, *keys: str) -> Column:
    """Return a uniform 64-bit hash of the salt, the seed and the key columns."""
    return F.xxhash64(F.lit(zlib.crc32(salt.encode())), F.lit(seed), *keys)


def random_unit(salt: str, seed: int, *keys: str) -> Column:
    """Return a deterministic uniform value in [0, 1)."""
    return F.shiftrightunsigned(random_bits(salt, seed, *keys), 11) * 2.0**-53


def random_fold(key: str, n_folds: int, seed: int = SEED) -> Column:
    """Assign a fold from 0 to ``n_folds - 1`` by hashing ``key``. Fold sizes are approximately equal."""
    return F.pmod(random_bits("fold", seed, key), F.lit(n_folds)).cast("int")
