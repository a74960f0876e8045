"""A deterministic automaton with failure arcs. Traversal is vectorised across chunks of a symbol stream."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd

ROOT_STATE = 0

_CHUNK_LENGTH = 128
_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


def _hash_transitions(states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Hash each (state, symbol) pair to a unique 64-bit key.

    Multiplying by an odd constant is bijective and spreads the keys across hash buckets.
    """
    return (
        states.astype(np.uint64) << np.uint64(32) | symbols.astype(np.uint64)
    ) * _HASH_MULTIPLIER


@dataclass
class FailureAutomaton:
    """An automaton in which arc i goes from `sources[i]` to `targets[i]` on symbol `labels[i]`.

    A state with no arc for a symbol falls back to its state in `failures`; the root must have an arc for
    every symbol. The current state may depend only on the last `memory` symbols. Weights are optional.
    """

    sources: np.ndarray
    labels: np.ndarray
    targets: np.ndarray
    failures: np.ndarray
    memory: int
    arc_weights: np.ndarray | None = None
    failure_weights: np.ndarray | None = None

    @cached_property
    def _arcs(self) -> pd.Index:
        return pd.Index(_hash_transitions(self.sources, self.labels))

    def step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by its symbol. Return the next states and the total weight of each path taken."""
        arc_ids = self._arcs.get_indexer(_hash_transitions(states, symbols))
        weights = np.zeros(len(arc_ids))
        unmatched = np.flatnonzero(arc_ids < 0)
        states = states[unmatched]
        while len(unmatched):
            if self.failure_weights is not None:
                weights[unmatched] += self.failure_weights[states]
            states = self.failures[states]
            arc_ids[unmatched] = fallback_ids = self._arcs.get_indexer(
                _hash_transitions(states, symbols[unmatched])
            )
            unmatched = unmatched[fallback_ids < 0]
            states = states[fallback_ids < 0]
        if self.arc_weights is not None:
            weights += self.arc_weights[arc_ids]
        return self.targets[arc_ids], weights

    def traverse(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Consume the symbols from left to right, starting at the root. Return the state and weight after each.

        The stream is split into chunks that advance in lockstep. Each chunk first replays the preceding `memory`
        symbols, which reproduces the final state of the previous chunk exactly.
        """
        n_chunks = len(symbols) // _CHUNK_LENGTH + 1
        padded = np.pad(
            symbols, (0, n_chunks * _CHUNK_LENGTH + self.memory - len(symbols))
        )
        visited_states = np.empty(len(padded), self.targets.dtype)
        weights = np.empty(len(padded))
        states = np.full(n_chunks, ROOT_STATE)
        for offset in range(_CHUNK_LENGTH + self.memory):
            positions = slice(offset, offset + n_chunks * _CHUNK_LENGTH, _CHUNK_LENGTH)
            states, weights[positions] = self.step(states, padded[positions])
            visited_states[positions] = states
        return visited_states[: len(symbols)], weights[: len(symbols)]
