"""Run-length encoded integer columns, with L1 distances computed without decoding."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from citydesk.llm.batches import lengths_to_offsets


class RunLengthArray(NamedTuple):
    """An encoded array in which run ``i`` repeats ``values[i]`` from the previous end to ``ends[i]`` (exclusive)."""

    ends: np.ndarray
    values: np.ndarray


def encode(
    indices: np.ndarray, values: np.ndarray, fill_value: int, length: int
) -> RunLengthArray:
    """Encode a column with ``values`` at ascending ``indices`` and ``fill_value`` elsewhere, using at least one run."""
    ends = np.append(np.column_stack([indices, indices + 1]).ravel(), length)
    values = np.append(
        np.column_stack([np.full(len(values), fill_value), values]).ravel(), fill_value
    )
    is_run = (np.diff(ends, prepend=0) > 0) | (length == 0)
    ends, values = ends[is_run], values[is_run]
    is_run_end = np.append(values[1:] != values[:-1], True)
    return RunLengthArray(ends[is_run_end], values[is_run_end])


def distances(column: RunLengthArray, others: Sequence[RunLengthArray]) -> np.ndarray:
    """Return the L1 distance between ``column`` and each of ``others``, which must have the same length.

    The difference is constant between adjacent run boundaries of either column, so it is multiplied by the segment
    length. All pairs are vectorized by comparing the concatenation of ``others`` with tiled copies of ``column``.
    """
    offsets = np.arange(len(others)) * column.ends[-1]
    left_ends = (offsets[:, None] + column.ends).ravel()
    right_ends = np.concatenate(
        [other.ends + offset for other, offset in zip(others, offsets)]
    )
    boundaries = np.sort(np.concatenate([left_ends, right_ends]))
    left_values = np.tile(column.values, len(others))[
        np.searchsorted(left_ends, boundaries)
    ]
    right_values = np.concatenate([other.values for other in others])[
        np.searchsorted(right_ends, boundaries)
    ]
    diff_sums = np.abs(left_values - right_values) * np.diff(boundaries, prepend=0)
    return np.add.reduceat(
        diff_sums,
        lengths_to_offsets([len(column.ends) + len(other.ends) for other in others])[
            :-1
        ],
    )
