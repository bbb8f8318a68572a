"""An Aho-Corasick automaton (1975), vectorized over a batch of words."""

from collections.abc import Mapping

import numpy as np

from trackframe.kernels.arrays import expand_ranges
from trackframe.llm.kernels.tables import MISSING, IntTable

# Longer words are scanned in overlapping chunks, so the number of iterations does not grow with word length.
CHUNK_BYTES = 256

_ROOT = 0


class LongestMatcher:
    """Finds the longest pattern that starts at each byte.

    ``patterns`` maps patterns to ids and must include every single byte. Aho-Corasick reports matches that end at the
    current position, so the patterns are stored reversed and the input is scanned backwards.
    """

    def __init__(self, patterns: Mapping[bytes, int]) -> None:
        edges, accepting_states = {}, {}
        for pattern, pattern_id in patterns.items():
            state = _ROOT
            for byte in reversed(pattern):
                state = edges.setdefault(state << 8 | byte, len(edges) + 1)
            accepting_states[state] = pattern_id
        keys = np.fromiter(edges, np.int64)
        self._overlap = max(map(len, patterns)) - 1
        self._edges = IntTable().add(keys, np.arange(len(keys)) + 1)
        self._failure = np.full(len(keys) + 1, _ROOT)
        self._longest = np.full(len(keys) + 1, MISSING)
        self._longest[list(accepting_states)] = list(accepting_states.values())

        parents = np.append(MISSING, keys >> 8)
        last_bytes = np.append(0, keys & 0xFF)
        level = np.flatnonzero(parents == _ROOT)
        while len(level := np.flatnonzero(np.isin(parents, level))):
            self._failure[level] = self._step(
                self._failure[parents[level]], last_bytes[level]
            )
            non_accepting = level[self._longest[level] == MISSING]
            self._longest[non_accepting] = self._longest[self._failure[non_accepting]]

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the id of the longest match starting at each byte, within the word boundaries in ``offsets``."""
        word_idx, chunk_idx = expand_ranges(
            np.zeros(len(offsets) - 1, np.int64), -(-np.diff(offsets) // CHUNK_BYTES)
        )
        starts = offsets[word_idx] + chunk_idx * CHUNK_BYTES
        pos = (
            np.minimum(starts + CHUNK_BYTES + self._overlap, offsets[word_idx + 1]) - 1
        )
        matches = np.empty(len(data), np.int64)
        states = np.full(len(pos), _ROOT)
        # Where two chunks overlap, the one with more context writes last and overwrites the other's matches.
        while len(pos):
            states = self._step(states, data[pos])
            matches[pos] = self._longest[states]
            active = np.flatnonzero(pos > starts)
            starts = starts[active]
            pos = pos[active] - 1
            states = states[active]
        return matches

    def _step(self, states: np.ndarray, input_bytes: np.ndarray) -> np.ndarray:
        next_states = self._edges.get(states << 8 | input_bytes)
        failed = np.flatnonzero(next_states == MISSING)
        states = states[failed]
        while len(failed):
            states = self._failure[states]
            next_states[failed] = targets = self._edges.get(
                states << 8 | input_bytes[failed]
            )
            failed = failed[targets == MISSING]
            states = states[targets == MISSING]
        return next_states
