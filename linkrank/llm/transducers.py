"""Deterministic weighted finite-state transducers whose weights multiply along a path."""

from collections.abc import Callable, Hashable
from dataclasses import dataclass
from itertools import accumulate

import numpy as np

Arc = tuple[Hashable, int, float]
"""A transition, as (next state, output symbol, weight)."""


@dataclass(frozen=True)
class Transducer:
    """A transducer stored as three tables indexed by state and input symbol. State 0 is initial."""

    successors: np.ndarray
    outputs: np.ndarray
    weights: np.ndarray

    @classmethod
    def from_rule(
        cls,
        start_state: Hashable,
        transition: Callable[[Hashable, int], Arc],
        num_symbols: int,
    ) -> "Transducer":
        """Build the tables by evaluating ``transition(state, symbol)`` for all reachable states."""
        state_ids = {start_state: 0}
        states = [start_state]
        arcs = []
        for state in states:
            for symbol in range(num_symbols):
                successor, output, weight = transition(state, symbol)
                if successor not in state_ids:
                    state_ids[successor] = len(states)
                    states.append(successor)
                arcs.append((state_ids[successor], output, weight))
        return cls(
            *(np.reshape(column, (len(states), num_symbols)) for column in zip(*arcs))
        )

    def arc(self, state: int, symbol: int) -> Arc:
        """Return the transition from ``state`` on input ``symbol``."""
        index = state, symbol
        return (
            self.successors.item(index),
            self.outputs.item(index),
            self.weights.item(index),
        )

    def compose(self, other: "Transducer") -> "Transducer":
        """Return the composition that feeds this transducer's output into ``other``."""

        def transition(state: tuple[int, int], symbol: int) -> Arc:
            self_state, intermediate_symbol, self_weight = self.arc(state[0], symbol)
            other_state, output, other_weight = other.arc(state[1], intermediate_symbol)
            return (self_state, other_state), output, self_weight * other_weight

        return Transducer.from_rule((0, 0), transition, self.successors.shape[1])

    def run(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run the transducer on ``symbols`` and return the output and weight of each arc taken."""
        table = self.successors.tolist()
        path = accumulate(
            symbols.tolist(), lambda state, symbol: table[state][symbol], initial=0
        )
        states = np.fromiter(path, np.int64, len(symbols))
        return self.outputs[states, symbols], self.weights[states, symbols]
