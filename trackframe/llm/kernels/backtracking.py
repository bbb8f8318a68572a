"""Byte-level BPE by backtracking instead of merging.

A word's encoding is its only segmentation in which all adjacent tokens are compatible. Internally, tokens are
identified by rank: first the 256 bytes, then the result of each merge in merge order.
"""

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trackframe.llm.kernels.automaton import LongestMatcher
from trackframe.llm.kernels.tables import MISSING, IntTable
from trackframe.llm.kernels.texts import (
    flatten_values,
    sizes_to_offsets,
    packed,
    encode_texts,
)
from trackframe.llm.kernels.words import WordSplitter

N_BYTES = 256

# The cache is cleared once it exceeds this many pairs. Evicted pairs are recomputed on demand.
MAX_PAIRS = 500_000

# Words are encoded in lockstep, one token per iteration. Longer words would stall the batch, so use the scalar path.
LONGEST_SIDE_BY_SIDE = 1024


class PairCompatibilityCache:
    """Caches whether two tokens are compatible, i.e. whether BPE encodes their concatenated bytes as that same pair.

    A vocabulary has billions of pairs and few of them occur in a corpus, so entries are computed lazily.
    """

    def __init__(self, lefts: np.ndarray, rights: np.ndarray) -> None:
        self._lefts, self._rights = (
            np.append(np.arange(N_BYTES), children) for children in (lefts, rights)
        )
        self._products = IntTable().add(
            lefts << 32 | rights, N_BYTES + np.arange(len(lefts))
        )
        self._known = IntTable()

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        if len(self._known) > MAX_PAIRS:
            self._known = IntTable()
        keys = left << 32 | right
        results = self._known.get(keys)
        if len(misses := np.flatnonzero(results == MISSING)):
            new_keys, inverse = np.unique(keys[misses], return_inverse=True)
            is_compatible = self._stay_apart(
                new_keys >> 32,
                new_keys & 0xFFFFFFFF,
                np.full(len(new_keys), len(self._lefts)),
            )
            self._known.add(new_keys, is_compatible)
            results[misses] = is_compatible[inverse]
        return results == 1

    def reachable(self) -> np.ndarray:
        """Return a mask of the tokens that BPE produces from their own bytes. No input can produce the others."""
        is_reachable = self._stay_apart(
            self._lefts, self._rights, np.arange(len(self._lefts))
        )
        while (
            has_unreachable_child := is_reachable
            & ~(is_reachable[self._lefts] & is_reachable[self._rights])
        ).any():
            is_reachable &= ~has_unreachable_child
        return is_reachable

    def _stay_apart(
        self, left: np.ndarray, right: np.ndarray, until: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the pairs in which no merge with a rank less than ``until`` crosses the token boundary.

        Merges next to the boundary are undone in descending rank order. For equal ranks, BPE merges on the left first.
        """
        is_compatible = np.ones(len(left), bool)
        active = np.arange(len(left))
        while len(active):
            merge_rank = self._products.get(left << 32 | right)
            is_compatible[active] = (merge_rank == MISSING) | (merge_rank >= until)
            should_split = is_compatible[active] & (np.maximum(left, right) >= N_BYTES)
            active = active[should_split]
            left = left[should_split]
            right = right[should_split]
            split_left = left > right
            until = np.maximum(left, right + 1)
            left = np.where(split_left, self._rights[left], left)
            right = np.where(split_left, right, self._lefts[right])
        return is_compatible


class BacktrackingEncoder:
    """A BPE encoder. ``vocabulary`` and ``specials`` map tokens to ids, and ``merges`` are in rank order.

    The encoder greedily takes the longest token that is compatible with the previous one. If there is none, it
    backtracks and tries the next shorter alternative to the previous token. Only one valid segmentation ends at any
    position, so no position is visited twice and encoding takes linear time.
    """

    def __init__(
        self,
        vocabulary: dict[bytes, int],
        merges: list[tuple[bytes, bytes]],
        specials: dict[bytes, int],
    ) -> None:
        ranks = {bytes([byte]): byte for byte in range(N_BYTES)}
        for left, right in merges:
            if left not in ranks or right not in ranks or left + right in ranks:
                raise ValueError(
                    f"{left + right!r} is not made by exactly one merge of two older tokens"
                )
            ranks[left + right] = len(ranks)
        self._pairs = PairCompatibilityCache(
            *(
                np.array([ranks[pair[side]] for pair in merges], np.int64)
                for side in (0, 1)
            )
        )
        reachable_tokens = {
            token: rank
            for (token, rank), is_reachable in zip(
                ranks.items(), self._pairs.reachable()
            )
            if is_reachable
        }
        self._matches = LongestMatcher(reachable_tokens)
        self._sizes = np.array([len(token) for token in ranks])
        prefixes, offsets = flatten_values(
            pa.array([token[:-1] for token in ranks], pa.large_binary())[N_BYTES:]
        )
        self._shorter = np.append(
            np.full(N_BYTES, MISSING), self._matches(prefixes, offsets)[offsets[:-1]]
        )

        self._ids = np.array([vocabulary[token] for token in ranks], "<u4")
        self._split = WordSplitter(specials)
        self._specials = pa.array(list(specials), pa.large_binary())
        self._special_ids = packed(
            np.array(list(specials.values()), "<u4"), np.arange(len(specials) + 1)
        )

    def __call__(self, texts: pa.Array) -> list[pa.Array]:
        """Encode each text as packed token ids."""
        return [encode_texts(texts, self._split, self._spell)]

    def _spell(self, words: pa.Array) -> pa.Array:
        data, offsets = flatten_values(words)
        longest_matches = self._matches(data, offsets)
        # Split words further at boundaries that no token spans, which breaks up scripts written without spaces.
        positions = np.arange(len(data))
        bounds = np.append(
            0,
            np.flatnonzero(
                np.maximum.accumulate(positions + self._sizes[longest_matches])
                == positions + 1
            )
            + 1,
        )
        starts = bounds[:-1]
        ends = bounds[1:]
        is_short = np.diff(bounds) <= LONGEST_SIDE_BY_SIDE
        token_by_end = self._walk_side_by_side(
            np.append(longest_matches, 0), starts[is_short], ends[is_short]
        )
        for start, end in zip(starts[~is_short], ends[~is_short]):
            tokens = self._walk_alone(longest_matches[start:end].tolist())
            token_by_end[start + np.cumsum(self._sizes[tokens])] = tokens
        is_token_end = token_by_end[1:] != MISSING
        special_ids = self._special_ids.take(pc.index_in(words, self._specials))
        return pc.coalesce(
            special_ids,
            packed(
                self._ids[token_by_end[1:][is_token_end]],
                sizes_to_offsets(is_token_end)[offsets],
            ),
        )

    def _walk_side_by_side(
        self, longest_matches: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Encode a batch of words in lockstep and return the token that ends at each position, or ``MISSING``."""
        token_by_end = np.full(len(longest_matches), MISSING)
        pos = starts
        candidates = longest_matches[starts]
        while len(pos):
            accepted = pos == starts
            mid_word = np.flatnonzero(pos != starts)
            accepted[mid_word] = self._pairs.compatible(
                token_by_end[pos[mid_word]], candidates[mid_word]
            )
            pos = pos + self._sizes[candidates] * accepted
            token_by_end[pos[accepted]] = candidates[accepted]
            candidates = np.where(
                accepted, longest_matches[pos], self._shorter[candidates]
            )
            while len(exhausted := np.flatnonzero(candidates == MISSING)):
                previous, token_by_end[pos[exhausted]] = (
                    token_by_end[pos[exhausted]],
                    MISSING,
                )
                pos[exhausted] -= self._sizes[previous]
                candidates[exhausted] = self._shorter[previous]
            active = np.flatnonzero(pos < ends)
            starts = starts[active]
            ends = ends[active]
            pos = pos[active]
            candidates = candidates[active]
        return token_by_end

    def _walk_alone(self, longest_matches: list[int]) -> list[int]:
        """Encode a single word that is too long for the vectorized path, such as a gene sequence."""
        is_compatible = lru_cache(MAX_PAIRS)(
            lambda *pair: self._pairs.compatible(*np.array(pair)[:, None])[0]
        )
        tokens, pos, candidate = [], 0, longest_matches[0]
        while True:
            if candidate == MISSING:
                previous = tokens.pop()
                pos = pos - self._sizes.item(previous)
                candidate = self._shorter.item(previous)
            elif tokens and not is_compatible(tokens[-1], candidate):
                candidate = self._shorter.item(candidate)
            else:
                tokens.append(candidate)
                if (pos := pos + self._sizes.item(candidate)) == len(longest_matches):
                    return tokens
                candidate = longest_matches[pos]
