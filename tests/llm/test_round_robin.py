"""Compare the closed-form schedule with a sequential deficit round-robin on synthetic queues."""

from collections import Counter
from random import Random

import numpy as np
import pytest

from citydesk.llm import round_robin
from citydesk.llm.tables import stored
from citydesk.operators.reshape import create_literal_table

MIXTURES = {
    **{f"{n} equal": [20_000] * n for n in (20, 128, 129)},
    "one large and 127 tiny": [2_000_000, *[30] * 127],
    "a third in one of 20": [700_000, *range(70_000, 79_500, 500)],
    "a long tail": [1 + 400_000 // rank**2 + 90_000 // rank for rank in range(1, 3000)],
}


def compute_phases(spark, allocations):
    table = round_robin.build_schedule(
        create_literal_table(spark, allocations, round_robin.ALLOCATION_SCHEMA), stored
    ).toArrow()
    return table.take(np.argsort(table["queue"].cast("int64").to_numpy()))[
        "phases"
    ].combine_chunks()


def make_single_phase(lengths):
    return [(str(queue), 0, 0, n) for queue, n in enumerate(lengths)]


def reference_round_robin(lengths, capacities):
    """Return the source queue of each scheduled token, given the capacity of each round."""
    queues = sorted(lengths, key=lambda queue: (-lengths[queue], queue))
    total = sum(lengths.values())
    deficits = {}
    ends = np.cumsum([lengths[queue] for queue in queues])
    midpoints = {
        queue: (end - lengths[queue] / 2) / total for queue, end in zip(queues, ends)
    }

    def visit(members, low, high, capacity):
        if len(members) <= 1:
            return members * capacity
        middle = (low + high) / 2
        left = [queue for queue in members if midpoints[queue] < middle]
        left_size, size = (sum(map(lengths.get, group)) for group in (left, members))
        served, deficits[middle] = divmod(
            deficits.get(middle, size // 2) + capacity * left_size, size
        )
        return visit(left, low, middle, served) + visit(
            members[len(left) :], middle, high, capacity - served
        )

    return [queue for capacity in capacities for queue in visit(queues, 0, 1, capacity)]


@pytest.mark.parametrize("n_queues", [1, 4, 40])
def test_positions_match_sequential_deficit_round_robin(spark, n_queues):
    rng = Random(n_queues)
    lengths = {
        str(queue): rng.randint(1, rng.choice([3, 60, 900]))
        for queue in range(n_queues)
    }
    allocations = list(
        round_robin.allocate_tokens(
            lengths, {queue: rng.randint(1, 50) for queue in lengths}
        )
    )
    phases = compute_phases(spark, allocations)
    sizes = np.array(list(lengths.values()))
    for cycle_tokens in (1, 2, 7, 20, 5000):
        output = []
        while phase := {
            queue: n for queue, base, _, n in allocations if base == len(output)
        }:
            capacities = Counter(
                (len(output) + offset) // cycle_tokens
                for offset in range(sum(phase.values()))
            )
            output += reference_round_robin(phase, capacities.values())
        assert Counter(output) == lengths
        placements = zip(
            *round_robin.place(phases, sizes // 3, sizes - sizes // 3, cycle_tokens)
        )
        actual = [
            (queue, position + offset)
            for queue, length, position in placements
            for offset in range(length)
        ]
        expected = [
            np.flatnonzero(np.array(output, int) == queue)[n // 3 :]
            for queue, n in enumerate(sizes)
        ]
        assert actual == [
            (queue, position)
            for queue, positions in enumerate(expected)
            for position in positions
        ]


@pytest.mark.parametrize("name", MIXTURES)
def test_cycles_are_full_and_within_two_tokens_of_target_shares(spark, name):
    lengths = np.array(MIXTURES[name])
    queue, length, position = round_robin.place(
        compute_phases(spark, make_single_phase(MIXTURES[name])),
        0 * lengths,
        lengths,
        1024,
    )
    served = np.zeros((position.max() // 1024 + 1, len(lengths)))
    np.add.at(served, (position // 1024, queue), length)
    assert (
        set(served[:-1].sum(axis=1)) == {1024} and (served.sum(axis=0) == lengths).all()
    )
    assert np.abs(served[:-1] - 1024 * lengths / lengths.sum()).max() <= 2


def test_trillion_token_schedule_ends_exactly_and_spreads_small_queue_evenly(spark):
    lengths = [17 * 10**12 + 3, 9 * 10**12 + 1, 5]
    phases = compute_phases(spark, make_single_phase(lengths))
    tail_lengths = np.array([3000, 3000, 5])
    queue, length, position = round_robin.place(
        phases, lengths - tail_lengths, tail_lengths, 1024
    )
    token_positions = sorted(
        start + offset for start, n in zip(position, length) for offset in range(n)
    )
    assert token_positions[-3000:] == list(range(sum(lengths) - 3000, sum(lengths)))
    assert position[queue == 2] / sum(lengths) == pytest.approx(
        [0.1, 0.3, 0.5, 0.7, 0.9]
    )
