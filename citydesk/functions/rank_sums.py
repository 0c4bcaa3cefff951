"""Exact Mann-Whitney U p-values for samples too small for the normal approximation."""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper bound on (smaller sample size * combined sample size), because the cost is quadratic in that product.
MAX_EXACT_TEST_SIZE = 20_000

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def is_exact_test_feasible(n_control: str, n_other: str) -> Column:
    """Return whether both samples are non-empty and the test size is within ``MAX_EXACT_TEST_SIZE``."""
    test_size = F.least(n_control, n_other).cast("double") * (
        F.col(n_control) + F.col(n_other)
    )
    return test_size.between(1, MAX_EXACT_TEST_SIZE)


def exact_tail(
    tie_sizes: Sequence[int], n_control: int, u_statistic: float
) -> float | None:
    """Return the exact two-sided p-value: the fraction of group assignments with a U at least as extreme as observed.

    ``tie_sizes`` holds the frequency of each distinct value in the pooled sample, in ascending order of value. Uses
    dynamic programming, where ``counts[k, s]`` is the number of subsets of size ``k`` with doubled rank sum ``s``.
    """
    n = sum(tie_sizes)
    n_smaller = min(n_control, n - n_control)
    if not 0 < n_smaller * n <= MAX_EXACT_TEST_SIZE:
        return None
    counts = np.zeros((n_smaller + 1, 2 * n_smaller * n + 1))
    counts[0, 0] = 1
    for doubled_rank in np.repeat(2 * np.cumsum(tie_sizes) - tie_sizes + 1, tie_sizes):
        counts[1:, doubled_rank:] += counts[:-1, :-doubled_rank].copy()
    deviations = np.abs(np.arange(counts.shape[1]) - n_smaller * (n + 1))
    is_as_extreme = deviations >= abs(2 * u_statistic - n_smaller * (n - n_smaller))
    return min(
        1.0, float(counts[n_smaller, is_as_extreme].sum() / counts[n_smaller].sum())
    )


def exact_p_value(tie_sizes: Column, n_control: Column, u_statistic: Column) -> Column:
    """Apply :func:`exact_tail` as an Arrow UDF, one test per row. Tests above ``MAX_EXACT_TEST_SIZE`` return null."""

    @F.arrow_udf("double")
    def compute_p_values(
        ties: pa.Array, sizes: pa.Array, statistics: pa.Array
    ) -> pa.Array:
        return pa.array(
            map(
                exact_tail, ties.to_pylist(), sizes.to_pylist(), statistics.to_pylist()
            ),
            pa.float64(),
        )

    return compute_p_values(tie_sizes, n_control, u_statistic)
