"""Byte-level BPE tokenizer that encodes batches of texts or counts their tokens."""

from collections.abc import Callable
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trackframe.kernels.arrays import expand_ranges, pack_lists
from trackframe.llm.kernels.merges import MergeRules
from trackframe.llm.kernels.texts import (
    blocks,
    split_at_word_boundaries,
    flatten_values,
    sizes_to_offsets,
    packed,
    encode_texts,
)
from trackframe.llm.kernels.transducer import CountingTransducer
from trackframe.llm.kernels.words import WordSplitter


class BytePairTokenizer:
    """Byte-level BPE tokenizer. ``vocabulary`` and ``specials`` map tokens to ids; ``merges`` is ordered by rank."""

    def __init__(
        self,
        vocabulary: dict[bytes, int],
        merges: list[tuple[bytes, bytes]],
        specials: dict[bytes, int],
    ) -> None:
        self._tokens = list(
            dict.fromkeys(
                [*(bytes([byte]) for byte in range(256)), *map(b"".join, merges)]
            )
        )
        symbols = {token: index for index, token in enumerate(self._tokens)}
        ranks = {pair: rank for rank, pair in enumerate(merges)}
        self._rules = MergeRules(
            (
                (symbols[left], symbols[right], rank, symbols[left + right])
                for (left, right), rank in ranks.items()
            ),
            (pair for token in self._tokens for pair in pairwise(token)),
        )
        self._ids = np.array([vocabulary[token] for token in self._tokens], "<u4")
        self._split = WordSplitter(specials)
        self._specials = pa.array(specials, pa.large_binary())
        self._special_ids = packed(
            np.array(list(specials.values()), "<u4"), np.arange(len(specials) + 1)
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text."""
        return encode_texts(texts, self._split, self._spell)

    def count(self, texts: pa.Array) -> list[pa.Array]:
        """Count the tokens in each text, using one transducer to split words and another to count tokens per word."""
        chunks, chunk_offsets = split_at_word_boundaries(texts)
        chunk_counts = []
        for block in blocks(chunks):
            words, word_offsets = self._split(block)
            encoded = words.dictionary_encode()
            is_special = pc.is_in(encoded.dictionary, self._specials)
            counts = np.where(is_special, 1, self._transducer.count(encoded.dictionary))
            chunk_counts.append(
                np.diff(
                    sizes_to_offsets(counts[encoded.indices.to_numpy()])[word_offsets]
                )
            )
        return [
            pa.array(
                np.diff(sizes_to_offsets(np.concatenate(chunk_counts))[chunk_offsets])
            )
        ]

    @cached_property
    def _transducer(self) -> CountingTransducer:
        return CountingTransducer(self._rules, self._tokens)

    def _spell(self, words: pa.Array) -> pa.Array:
        symbols, offsets = self._rules.apply(*flatten_values(words))
        special_ids = self._special_ids.take(pc.index_in(words, self._specials))
        return pc.coalesce(special_ids, packed(self._ids[symbols], offsets))


def make_window_kernel(
    tokenizer: BytePairTokenizer, window_size: int, eos_id: int
) -> Callable[[pa.Array], list[pa.Array]]:
    """Build a kernel that tokenizes each text, appends ``eos_id``, and returns its packed windows and token count."""

    def split_into_windows(texts: pa.Array) -> list[pa.Array]:
        ids, offsets = flatten_values(tokenizer.encode(texts), np.dtype("<u4"))
        ids = np.insert(ids, offsets[1:], eos_id)
        offsets = offsets + np.arange(len(offsets))
        n_windows = -(-np.diff(offsets) // window_size)
        text_idx, window_idx = expand_ranges(np.zeros_like(n_windows), n_windows)
        windows = packed(
            ids, np.append(offsets[text_idx] + window_idx * window_size, len(ids))
        )
        return [pack_lists(n_windows, windows), pa.array(np.diff(offsets))]

    return split_into_windows
