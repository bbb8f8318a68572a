"""Batch encoding and decoding with an array-backed SentencePiece BPE vocabulary."""

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trackframe.llm.kernels.merges import MergeRules
from trackframe.llm.kernels.tables import MISSING, IntTable
from trackframe.llm.kernels.texts import (
    decode_code_points,
    flatten_values,
    sizes_to_offsets,
    packed,
    encode_texts,
)

_UNDECODABLE_BYTE = re.compile("[\udc80-\udcff]")


class PieceEncoder:
    """Encodes normalised texts, wrapped in the ``before`` and ``after`` ids. Pieces in ``vocab`` use plain spaces."""

    def __init__(
        self,
        vocab: dict[str, int],
        scores: list[float],
        byte_ids: list[int],
        before: list[int],
        after: list[int],
    ) -> None:
        ranks = np.unique(np.negative(scores), return_inverse=True)[1].tolist()
        self._rules = MergeRules(
            (
                (
                    vocab[piece[:split]],
                    vocab[piece[split:]],
                    ranks[merged_id],
                    merged_id,
                )
                for piece, merged_id in vocab.items()
                for split in range(1, len(piece))
                if piece[:split] in vocab and piece[split:] in vocab
            ),
            (
                (vocab[first], vocab[second])
                for piece in vocab
                for first, second in pairwise(piece)
            ),
        )
        characters = np.array(
            [
                (ord(piece), piece_id)
                for piece, piece_id in vocab.items()
                if len(piece) == 1
            ]
        )
        self._character_ids = IntTable().add(*characters.T)
        self._byte_ids = np.array(byte_ids)
        self._markers = [np.array(ids, "<u4").tobytes() for ids in (before, after)]

    def __call__(self, texts: pa.Array) -> list[pa.Array]:
        prefix, suffix, separator = (
            pa.scalar(ids, pa.large_binary()) for ids in (*self._markers, b"")
        )
        return [
            pc.binary_join_element_wise(
                prefix, encode_texts(texts, self._split, self._spell), suffix, separator
            )
        ]

    @staticmethod
    def _split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into words, keeping each run of spaces attached to the word that follows it."""
        data, offsets = flatten_values(texts)
        is_space = data == ord(" ")
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[1:-1] = is_space[1:] & ~is_space[:-1]
        is_word_start[offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        return packed(data, word_offsets), np.searchsorted(word_offsets, offsets)

    def _spell(self, words: pa.Array) -> pa.Array:
        """BPE-encode words from single-character pieces, with byte fallback for out-of-vocabulary characters."""
        data, offsets = flatten_values(words)
        code_points, starts = decode_code_points(data)
        ids = self._character_ids.get(code_points)
        in_vocab = ids != MISSING
        symbols = self._byte_ids[data]
        keep_mask = np.repeat(~in_vocab, np.diff(starts, append=len(data)))
        symbols[starts[in_vocab]], keep_mask[starts[in_vocab]] = ids[in_vocab], True
        return packed(
            *self._rules.apply(symbols[keep_mask], sizes_to_offsets(keep_mask)[offsets])
        )


class PieceDecoder:
    """Decodes packed token ids. ``surfaces`` holds each id's surface form as bytes, which is empty for control ids."""

    def __init__(
        self,
        surfaces: list[bytes],
        normal_mask: list[bool],
        unknown_id: int,
        dummy_prefix: bool,
    ) -> None:
        prefix = b" " if dummy_prefix else b""
        unprefixed = [
            text.removeprefix(prefix) if normal else text
            for text, normal in zip(surfaces, normal_mask)
        ]
        self._surfaces = pa.array(
            [*surfaces, *unprefixed, "\ufffd".encode()], pa.large_binary()
        )
        self._silent = np.array([not text for text in surfaces])
        self._continues = np.array(
            [len(text) == 1 and text[0] & 0xC0 == 0x80 for text in surfaces]
        )
        self._unknown_id = unknown_id

    def __call__(self, sequences: pa.Array) -> list[pa.Array]:
        vocab_size = len(self._silent)
        ids, offsets = flatten_values(sequences, np.dtype("<u4"))
        ids = np.where(ids < vocab_size, ids, self._unknown_id).astype(np.int64)
        is_control = self._silent[ids]
        # A control id ends a run of byte pieces, so a multi-byte character cannot span it.
        invalid_continuations = (
            np.flatnonzero(is_control[:-1] & self._continues[ids[1:]]) + 1
        )
        text_positions = np.append(np.flatnonzero(~is_control), len(ids))
        first_positions = text_positions[np.searchsorted(text_positions, offsets[:-1])]
        ids[first_positions[first_positions < offsets[1:]]] += vocab_size
        ids[invalid_continuations] = 2 * vocab_size
        data, starts = flatten_values(self._surfaces.take(ids))
        return [_decode_utf8(packed(data, starts[offsets]))]


def _decode_utf8(values: pa.Array) -> pa.Array:
    """Decode values as UTF-8, replacing each invalid byte with U+FFFD."""
    try:
        return pc.cast(values, pa.large_string())
    except pa.ArrowInvalid:
        texts = (value.decode(errors="surrogateescape") for value in values.to_pylist())
        return pa.array(
            [_UNDECODABLE_BYTE.sub("\ufffd", text) for text in texts], pa.large_string()
        )
