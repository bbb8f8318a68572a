"""Decode token ids to bytes and text."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trackframe.llm.kernels.texts import flatten_values, sizes_to_offsets, packed


class OffsetTable:
    """Token bytes in one contiguous buffer, with offsets indexed by token id. Unknown ids map to empty bytes."""

    def __init__(self, tokens: Mapping[int, bytes]) -> None:
        token_bytes = [tokens.get(token_id, b"") for token_id in range(max(tokens) + 2)]
        self.sizes = np.array([len(token) for token in token_bytes])
        self.spaced = np.array([token.startswith(b" ") for token in token_bytes])
        self._content, self._offsets = np.frombuffer(
            b"".join(token_bytes), np.uint8
        ), sizes_to_offsets(self.sizes)

    def join(self, sequences: pa.Array) -> pa.Array:
        """Concatenate the token bytes of each packed id sequence."""
        ids, sequence_offsets = flatten_values(sequences, np.dtype("<u4"))
        data, starts = flatten_values(
            packed(self._content, self._offsets).take(
                np.minimum(ids, len(self.sizes) - 1)
            )
        )
        return packed(data, starts[sequence_offsets])

    def decode(self, sequences: pa.Array) -> list[pa.Array]:
        """Decode each packed id sequence to text, replacing invalid UTF-8 sequences with U+FFFD."""
        joined = self.join(sequences)
        try:
            return [pc.cast(joined, pa.large_string())]
        except pa.ArrowInvalid:
            return [
                pa.array(
                    [value.decode(errors="replace") for value in joined.to_pylist()],
                    pa.large_string(),
                )
            ]
