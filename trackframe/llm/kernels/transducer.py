"""Byte-pair merges compiled into a deterministic transducer whose transitions emit token counts."""

from functools import cached_property

import numpy as np
import pyarrow as pa

from trackframe.kernels.arrays import expand_ranges
from trackframe.llm.kernels.merges import MergeRules
from trackframe.llm.kernels.tables import MISSING, IntTable
from trackframe.llm.kernels.texts import flatten_values, sizes_to_offsets, packed

CHUNK_BYTES = 32

# The transition cache is cleared when it exceeds this size; transitions are then recompiled on demand.
MAX_TRANSITIONS = 600_000

START_STATE = 0
END_OF_WORD = 256


class CountingTransducer:
    """Count tokens per word without materializing them. In ``rules`` and ``tokens``, ids below 256 are raw bytes.

    A state represents the pending bytes whose tokenization still depends on later input. A transition consumes a byte
    or the end-of-word symbol and emits the number of tokens it finalizes. There are too many states to enumerate, so
    transitions are compiled on first use, as in a regex engine's lazy DFA.
    """

    def __init__(self, rules: MergeRules, tokens: list[bytes]) -> None:
        self._rules, self._tokens = rules, tokens
        self._token_sizes = np.array([len(token) for token in tokens])
        self._forget()

    def count(self, words: pa.Array) -> np.ndarray:
        """Return the token count of each word. Words must be non-empty.

        Words are split into chunks that are processed in lockstep. A chunk's state map takes each possible entry state
        to a token count and the next chunk's entry state. Each word's maps are composed with a stride-doubling prefix
        scan (Hillis and Steele, 1986).
        """
        if len(self._transitions) > MAX_TRANSITIONS:
            self._forget()
        data, offsets = flatten_values(words)
        symbols = np.insert(data.astype(np.int16), offsets[1:], END_OF_WORD)
        offsets = offsets + np.arange(len(offsets))
        word_indices, chunk_indices = expand_ranges(
            np.zeros(len(words), np.int64), -(-np.diff(offsets) // CHUNK_BYTES)
        )
        starts = offsets[word_indices] + chunk_indices * CHUNK_BYTES
        counts, successors = self._state_maps(
            symbols, starts, np.minimum(starts + CHUNK_BYTES, offsets[word_indices + 1])
        )
        while len(active := np.flatnonzero(successors != MISSING)):
            counts[active] += counts[successors[active]]
            successors[active] = successors[successors[active]]
        return counts[np.flatnonzero(chunk_indices == 0)]

    def _state_maps(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count and successor index for each (chunk, entry state) pair.

        The first entries cover every chunk in ``START_STATE``. More are appended until no new pair is reachable.
        """
        entry_index = IntTable()
        counts = []
        exit_keys = []
        chunks = np.arange(len(starts))
        states = np.full(len(starts), START_STATE)
        continuation_chunks = np.flatnonzero(symbols[starts - 1] != END_OF_WORD)
        entry_index.add(continuation_chunks << 32 | START_STATE, continuation_chunks)
        while True:
            states, chunk_counts = self._run(
                symbols, starts[chunks], ends[chunks], states
            )
            counts.append(chunk_counts)
            exit_keys.append((chunks + 1) << 32 | states)
            entry_keys = np.unique(
                exit_keys[-1][symbols[ends[chunks] - 1] != END_OF_WORD]
            )
            entry_keys = entry_keys[entry_index.get(entry_keys) == MISSING]
            if not len(entry_keys):
                return np.concatenate(counts), entry_index.get(
                    np.concatenate(exit_keys)
                )
            entry_index.add(
                entry_keys, sum(map(len, counts)) + np.arange(len(entry_keys))
            )
            chunks = entry_keys >> 32
            states = entry_keys & 0xFFFFFFFF

    def _run(
        self,
        symbols: np.ndarray,
        positions: np.ndarray,
        ends: np.ndarray,
        states: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run all chunks in lockstep, one transition per step. Return the final states and token counts."""
        states = states.copy()
        counts = np.zeros(len(positions), np.int64)
        active = np.arange(len(positions))
        while len(active):
            keys = states[active] << 9 | symbols[positions]
            transitions = self._transitions.get(keys)
            if len(cache_misses := np.flatnonzero(transitions == MISSING)):
                new_keys, inverse = np.unique(keys[cache_misses], return_inverse=True)
                self._transitions.add(
                    new_keys, compiled := self._compile(new_keys >> 9, new_keys & 511)
                )
                transitions[cache_misses] = compiled[inverse]
            states[active] = transitions >> 32
            counts[active] += transitions & 0xFFFFFFFF
            has_next = positions + 1 < ends[active]
            active = active[has_next]
            positions = positions[has_next] + 1
        return states, counts

    def _compile(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Compile transitions, packing the target state into the high 32 bits and the token count into the low 32.

        For any continuation, the tokenization starts with the tokens of either all pending bytes or a prefix that ends
        where a longer token could start. Token boundaries shared by all these candidates are therefore final.
        """
        data, offsets = flatten_values(
            pa.array(
                [self._held[state] for state in states.tolist()], pa.large_binary()
            )
        )
        is_byte = symbols != END_OF_WORD
        data = np.insert(data, offsets[1:][is_byte], symbols[is_byte])
        offsets = offsets + sizes_to_offsets(is_byte)
        starts, ends = offsets[:-1], offsets[1:]

        prefix_rows, prefix_ends = expand_ranges(starts, (ends - starts) * is_byte)
        extendable = self._can_grow(data, prefix_ends, ends[prefix_rows])
        prefix_rows = np.append(prefix_rows[extendable], np.arange(len(ends)))
        prefix_ends = np.append(prefix_ends[extendable], ends)
        sizes = prefix_ends - starts[prefix_rows]
        positions = expand_ranges(starts[prefix_rows], sizes)[1]
        tokens = self._rules.apply(data[positions], sizes_to_offsets(sizes))[0]
        boundary_counts = np.bincount(
            positions[np.cumsum(self._token_sizes[tokens]) - 1], minlength=len(data)
        )

        byte_rows = np.repeat(np.arange(len(ends)), ends - starts)
        final_boundaries = np.flatnonzero(
            boundary_counts == np.bincount(prefix_rows)[byte_rows]
        )
        suffix_starts = starts.copy()
        np.maximum.at(suffix_starts, byte_rows[final_boundaries], final_boundaries + 1)
        suffixes = packed(
            data[np.arange(len(data)) >= suffix_starts[byte_rows]],
            sizes_to_offsets(ends - suffix_starts),
        )
        targets = np.array(
            [self._state(suffix) for suffix in suffixes.to_numpy(zero_copy_only=False)]
        )
        return targets << 32 | np.bincount(
            byte_rows[final_boundaries], minlength=len(ends)
        )

    def _can_grow(
        self, data: np.ndarray, positions: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return whether each byte range is a proper prefix of some token."""
        result, active, nodes = (
            np.zeros(len(positions), bool),
            np.arange(len(positions)),
            np.zeros(len(positions), np.int64),
        )
        while len(active):
            nodes, positions = (
                self._prefix_trie.get(nodes << 8 | data[positions]),
                positions + 1,
            )
            matched, at_end = nodes != MISSING, positions == ends[active]
            result[active[matched & at_end]] = True
            active, nodes, positions = (
                column[matched & ~at_end] for column in (active, nodes, positions)
            )
        return result

    @cached_property
    def _prefix_trie(self) -> IntTable:
        edges: dict[int, int] = {}
        for token in self._tokens:
            node = 0
            for byte in token[:-1]:
                node = edges.setdefault(node << 8 | byte, len(edges) + 1)
        return IntTable().add(
            np.fromiter(edges, np.int64), np.fromiter(edges.values(), np.int64)
        )

    def _state(self, pending_bytes: bytes) -> int:
        if (state := self._states.setdefault(pending_bytes, len(self._held))) == len(
            self._held
        ):
            self._held.append(pending_bytes)
        return state

    def _forget(self) -> None:
        self._transitions, self._states, self._held = (
            IntTable(),
            {b"": START_STATE},
            [b""],
        )
