"""Distributed deficit round-robin scheduling (Shreedhar and Varghese 1995) over any number of queues.

The queues are the leaves of a binary tree. In each round, the root receives one cycle's token capacity. A node adds its
first child's share of that capacity to the child's deficit, allocates it the integer part of the deficit, and allocates
the remaining capacity to the second child. The fractional part carries over to the next round. Every cycle is therefore
exactly full, and a queue whose quantum is below one token is skipped until its deficit reaches one.

A deficit is always the remainder of ``tokens through the node * child's size / node's size``. Given the node sizes on
the path to its queue, a task can therefore reconstruct the deficits at any cycle and assign its tokens the same
positions as a sequential pass.

Within a cycle, a queue deviates from its share by less than one token from its own deficit, plus its fraction of one
token per ancestor. The tree halves the tokens at every level, so these fractions decay geometrically and sum to about
one token.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citydesk.llm.batches import lengths_to_offsets, ranges, run_starts
from citydesk.llm.tables import Materializer, skew_aware_join
from citydesk.operators.ranking import running_totals

# A phase starts at output offset ``base`` and serves ``n_tokens`` from a queue, starting at queue offset ``n_earlier``.
ALLOCATION_SCHEMA = "queue string, base long, n_earlier long, n_tokens long"

_CODE_BITS = 52


def allocate_tokens(
    lengths: Mapping[str, int], weights: Mapping[str, float]
) -> Iterator[tuple[str, int, int, int]]:
    """Yield ``ALLOCATION_SCHEMA`` rows for queues served by weight. A phase ends when any queue is exhausted."""
    remaining, base = dict(lengths), 0
    while remaining:
        duration = min(n / weights[queue] for queue, n in remaining.items())
        served = {
            queue: min(n, round(duration * weights[queue]))
            for queue, n in remaining.items()
        }
        yield from (
            (queue, base, lengths[queue] - remaining[queue], n)
            for queue, n in served.items()
            if n
        )
        remaining = {
            queue: n - served[queue]
            for queue, n in remaining.items()
            if n > served[queue]
        }
        base += sum(served.values())


def build_schedule(allocations: DataFrame, keep: Materializer) -> DataFrame:
    """Return each ``queue`` with the ``phases`` that :func:`place` requires. ``allocations`` must be materialized.

    Within a phase, queues occupy consecutive intervals in descending size order. A queue's tree path is the binary
    expansion of its interval's midpoint, with enough bits to distinguish it from its neighbours (Gilbert and Moore
    1959).
    """
    totals = running_totals(
        allocations,
        [F.desc("n_tokens"), "queue"],
        ["n_tokens"],
        ["base"],
        allocations.count(),
    )
    code_sql = (
        f"floor((n_tokens_so_far - n_tokens / 2) / n_tokens_total * {2**_CODE_BITS})"
    )
    depths = F.expr(
        "explode(sequence(0, int(ceil(log2(n_tokens_total / n_tokens))) + 1))"
    )
    prefix = F.expr(f"shiftright({code_sql}, {_CODE_BITS} - depth) AS prefix")
    steps = keep(
        totals.withColumn("depth", depths).withColumn(
            "node", F.struct("base", "depth", prefix)
        )
    )
    node_sizes = keep(steps.groupBy("node").agg(F.sum("n_tokens").alias("size")))
    step = F.struct("depth", "size", (F.col("node.prefix") % 2).alias("is_second"))
    paths = skew_aware_join(steps, node_sizes, "node").groupBy(
        "queue", "base", "n_earlier"
    )
    phases = paths.agg(F.sort_array(F.collect_list(step)).alias("path")).groupBy(
        "queue"
    )
    return phases.agg(
        F.sort_array(F.collect_list(F.struct("base", "n_earlier", "path"))).alias(
            "phases"
        )
    )


def _mul_add_div(
    n: np.ndarray, factor: np.ndarray, addend: np.ndarray, divisor: np.ndarray
) -> np.ndarray:
    """Compute ``(n * factor + addend) // divisor`` exactly. Overflow in the product cancels out in the remainder."""
    estimate = (n * (factor / divisor)).astype(np.int64)
    return estimate + (n * factor + addend - estimate * divisor) // divisor


@dataclass(frozen=True)
class _TreePaths:
    """Root-to-leaf paths, with one column per queue and one row per depth. Short paths are padded with their leaf."""

    sizes: np.ndarray
    is_second: np.ndarray

    @classmethod
    def read(cls, paths: pa.Array) -> _TreePaths:
        lengths = paths.value_lengths().to_numpy()
        steps = paths.flatten()
        indices = lengths_to_offsets(lengths)[:-1] + np.minimum(
            np.arange(lengths.max())[:, None], lengths - 1
        )
        return cls(
            *(steps.field(name).to_numpy()[indices] for name in ("size", "is_second"))
        )

    def _level(self, depth: int, queue: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the node size, parent size and initial deficit (half a token, in units of ``1 / parent_size``)."""
        parent_size = self.sizes[depth - 1][queue]
        return (
            self.sizes[depth][queue],
            parent_size,
            (parent_size - self.is_second[depth][queue]) >> 1,
        )

    def time_of(self, queue: np.ndarray, token_idx: np.ndarray) -> np.ndarray:
        """Return the number of tokens that pass through the root before the given token of a queue is scheduled."""
        n = token_idx + 1
        for depth in range(len(self.sizes) - 1, 0, -1):
            size, parent_size, deficit = self._level(depth, queue)
            n = _mul_add_div(n, parent_size, size - 1 - deficit, size)
        return n - 1

    def serve(
        self, queue: np.ndarray, span: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map a round's token span at the root to the span served from the queue and its output position."""
        position = span[0]
        for depth in range(1, len(self.sizes)):
            size, parent_size, deficit = self._level(depth, queue)
            capacity = span[1] - span[0]
            span = _mul_add_div(span, size, deficit, parent_size)
            position = position + self.is_second[depth][queue] * (
                capacity - (span[1] - span[0])
            )
        return span, position


def place(
    phases: pa.Array, offsets: np.ndarray, n_tokens: np.ndarray, cycle_tokens: int
) -> tuple[np.ndarray, ...]:
    """Split queue ranges into per-round chunks. Return each one's range index, length and output offset, in order."""
    range_idx, phases = (
        np.repeat(np.arange(len(offsets)), phases.value_lengths().to_numpy()),
        phases.flatten(),
    )
    base, n_earlier = (phases.field(name).to_numpy() for name in ("base", "n_earlier"))
    paths = _TreePaths.read(phases.field("path"))
    start, end = np.clip(
        np.stack([offsets, offsets + n_tokens])[:, range_idx] - n_earlier,
        0,
        paths.sizes[-1],
    )

    queue = np.flatnonzero(start < end)
    low, high = (
        base[queue] + paths.time_of(queue, np.stack([start, end - 1])[:, queue])
    ) // cycle_tokens
    n_cycles = high - low + 1
    length = (end - start)[queue]
    parent_idx, step = ranges(np.zeros_like(queue), np.minimum(n_cycles, length))
    queue = queue[parent_idx]
    cycle = low[parent_idx] + step
    # A range with fewer tokens than cycles is idle in most cycles, so compute each token's cycle directly.
    sparse = np.flatnonzero((length < n_cycles)[parent_idx])
    slow_queue = queue[sparse]
    cycle[sparse] = (
        base[slow_queue] + paths.time_of(slow_queue, start[slow_queue] + step[sparse])
    ) // cycle_tokens
    queue, cycle = np.stack([queue, cycle])[:, run_starts(queue, cycle)]

    root_span = np.clip(
        np.stack([cycle, cycle + 1]) * cycle_tokens - base[queue],
        0,
        paths.sizes[0][queue],
    )
    served, position = paths.serve(queue, root_span)
    low, high = np.clip(served, start[queue], end[queue])
    chunks = range_idx[queue], high - low, base[queue] + position + low - served[0]
    return tuple(column[low < high] for column in chunks)
