"""Weighted finite-state transducers over the max-times semiring that emit one output symbol per input symbol."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Sequence
from dataclasses import dataclass

State = Symbol = Hashable
# (target state, output symbol, weight)
Arc = tuple[State, Symbol, float]


@dataclass(frozen=True)
class Transducer:
    """A transducer where ``arcs[state][symbol]`` lists the transitions on an input symbol. The start state is 0."""

    arcs: list[dict[Symbol, list[Arc]]]
    finals: frozenset[int]

    @classmethod
    def from_rule(
        cls,
        alphabet: Iterable[Symbol],
        start: State,
        rule: Callable[[State, Symbol], Iterable[Arc]],
        is_final: Callable[[State], bool] = lambda state: True,
    ) -> Transducer:
        """Build a transducer by applying the transition function ``rule`` to every state reachable from ``start``."""
        states, state_ids, arcs = [start], {start: 0}, []
        for state in states:
            arcs.append({symbol: [] for symbol in alphabet})
            for symbol, transitions in arcs[-1].items():
                for target, output, weight in rule(state, symbol):
                    if target not in state_ids:
                        state_ids[target] = len(states)
                        states.append(target)
                    transitions.append((state_ids[target], output, weight))
        return cls(
            arcs, frozenset(state_ids[state] for state in states if is_final(state))
        )

    def compose(self, other: Transducer) -> Transducer:
        """Return the composition that feeds this transducer's output into ``other``, multiplying their weights."""

        def compose_arcs(states: tuple[int, int], symbol: Symbol) -> Iterable[Arc]:
            for target, intermediate, weight in self.arcs[states[0]][symbol]:
                for other_target, output, other_weight in other.arcs[states[1]][
                    intermediate
                ]:
                    yield (target, other_target), output, weight * other_weight

        return Transducer.from_rule(
            self.arcs[0],
            (0, 0),
            compose_arcs,
            lambda states: states[0] in self.finals and states[1] in other.finals,
        )

    def best_weight(self, lattice: Iterable[Sequence[tuple[Symbol, float]]]) -> float:
        """Return the weight of the best accepting path, or 0. Each step of ``lattice`` lists weighted input symbols."""
        state_weights = {0: 1.0}
        for candidates in lattice:
            next_weights: dict[int, float] = {}
            for state, path_weight in state_weights.items():
                for symbol, confidence in candidates:
                    for target, _, weight in self.arcs[state][symbol]:
                        next_weights[target] = max(
                            next_weights.get(target, 0.0),
                            path_weight * confidence * weight,
                        )
            state_weights = next_weights
        return max(
            (weight for state, weight in state_weights.items() if state in self.finals),
            default=0.0,
        )
