"""Character n-gram counts, frequency ranks and out-of-place distances for language identification.

A word is a run of letters, lower-cased and padded with a space on each side. Its n-grams are all substrings of one to
three characters except a lone space. Each is encoded as one integer with 18 bits per character, enough for any letter.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa

from trackframe.llm.kernels.tables import IntTable
from trackframe.llm.kernels.texts import (
    blocks,
    decode_code_points,
    split_at_word_boundaries,
    flatten_values,
)

_LETTER_BITS = 18
_GRAM_BITS = 3 * _LETTER_BITS
_GRAM_MASK = 2**_GRAM_BITS - 1

# The remaining high bits of a key hold the group id: the index of the n-gram's text or language.
MAX_OWNERS = 2 ** (63 - _GRAM_BITS)

_BLOCK_BYTES = 2**18


def encode_ngram(ngram: str) -> int:
    return sum(
        ord(char) << _LETTER_BITS * pos for pos, char in enumerate(reversed(ngram))
    )


def decode_ngram(code: int) -> str:
    return "".join(
        chr(code >> _LETTER_BITS * pos & 2**_LETTER_BITS - 1) for pos in (2, 1, 0)
    ).lstrip("\0")


def count_by_label(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate each batch of ``text`` and ``label`` into a ``count`` per ``label`` and ``gram``."""
    for batch in batches:
        labels = batch["label"].dictionary_encode()
        if len(labels.dictionary) > MAX_OWNERS:
            raise ValueError(f"there are more than {MAX_OWNERS} languages")
        keys, counts = _count_ngrams(
            batch["text"], labels.indices.to_numpy().astype(np.int64)
        )
        yield pa.record_batch(
            {
                "label": labels.dictionary.take(keys >> _GRAM_BITS),
                "gram": keys & _GRAM_MASK,
                "count": counts,
            }
        )


class ProfileMatcher:
    """Returns the label and score of the nearest profile for each text, or null and 0 if the text has no letters."""

    def __init__(
        self,
        profiles: Mapping[str, Sequence[str]],
        profile_size: int,
        document_size: int,
    ) -> None:
        self._labels = pa.array(profiles, pa.string())
        self._penalty = profile_size
        self._document_size = document_size
        encoded = [
            np.array([encode_ngram(ngram) for ngram in profile], np.int64)
            for profile in profiles.values()
        ]
        vocabulary = np.unique(np.concatenate(encoded))
        self._column_of = IntTable().add(vocabulary, np.arange(len(vocabulary)))
        # The default rank always incurs the maximum penalty. The last column is for out-of-vocabulary n-grams.
        self._ranks = np.full(
            (len(encoded), len(vocabulary) + 1), profile_size + document_size, np.int32
        )
        for ranks, ngrams in zip(self._ranks, encoded):
            ranks[self._column_of.get(ngrams)] = np.arange(len(ngrams))

    def __call__(self, texts: pa.Array) -> list[pa.Array]:
        scores = np.concatenate(
            [self._scores(block) for block in blocks(texts, _BLOCK_BYTES, MAX_OWNERS)],
            axis=1,
        )
        nearest = pa.array(scores.argmax(axis=0), mask=np.isnan(scores[0]))
        return [self._labels.take(nearest), pa.array(np.nan_to_num(scores.max(axis=0)))]

    def _scores(self, texts: pa.Array) -> np.ndarray:
        """Score each language and text as 1 - (out-of-place distance / maximum possible distance)."""
        keys, counts = _count_ngrams(texts, np.arange(len(texts)))
        text_idx = keys >> _GRAM_BITS
        by_frequency = np.argsort((text_idx << 40) - counts, kind="stable")
        rank = (
            np.arange(len(keys))
            - np.searchsorted(text_idx, np.arange(len(texts)))[text_idx]
        )
        top = rank < self._document_size
        text_idx, rank, columns = (
            text_idx[top],
            rank[top],
            self._column_of.get(keys[by_frequency[top]] & _GRAM_MASK),
        )
        out_of_place = (
            np.minimum(np.abs(ranks[columns] - rank), self._penalty)
            for ranks in self._ranks
        )
        distances = np.array(
            [
                np.bincount(text_idx, rank_diffs, len(texts))
                for rank_diffs in out_of_place
            ]
        )
        sizes = np.bincount(text_idx, minlength=len(texts))
        return 1 - distances / np.where(sizes, sizes * self._penalty, np.nan)


def _count_ngrams(
    texts: pa.Array, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct (group id, n-gram) keys and their counts."""
    chunks, chunk_offsets = split_at_word_boundaries(texts, _BLOCK_BYTES)
    group_ids = np.repeat(group_ids, np.diff(chunk_offsets))
    keys, counts = np.zeros((2, 0), np.int64)
    for block in blocks(chunks, _BLOCK_BYTES):
        block_keys, block_counts = np.unique(
            _keys(block, group_ids[: len(block)]), return_counts=True
        )
        group_ids = group_ids[len(block) :]
        if len(keys):
            keys, inverse = np.unique(np.append(keys, block_keys), return_inverse=True)
            counts = np.bincount(inverse, np.append(counts, block_counts)).astype(
                np.int64
            )
        else:
            keys, counts = block_keys, block_counts
    return keys, counts


def _keys(texts: pa.Array, group_ids: np.ndarray) -> np.ndarray:
    """Return a packed (group id, n-gram) key per occurrence. N-grams never cross a space, so never span two texts."""
    data, offsets = flatten_values(texts)
    code_points, byte_offsets = decode_code_points(data)
    starts = np.searchsorted(byte_offsets, offsets)
    char_map = np.bincount(code_points)
    present = np.flatnonzero(char_map)
    char_map[present] = [
        ord(char.lower()[0] if char.isalpha() else " ") for char in map(chr, present)
    ]
    chars = np.insert(char_map[code_points], starts, ord(" "))
    group_bits = np.repeat(group_ids << _GRAM_BITS, np.diff(starts) + 1)
    is_letter = chars != ord(" ")
    bigrams = chars[:-1] << _LETTER_BITS | chars[1:]
    letter_idx = np.flatnonzero(is_letter)
    return np.concatenate(
        [
            group_bits[letter_idx] | chars[letter_idx],
            (group_bits | bigrams)[is_letter[:-1] | is_letter[1:]],
            group_bits[letter_idx]
            | bigrams[letter_idx - 1] << _LETTER_BITS
            | chars[letter_idx + 1],
        ]
    )
