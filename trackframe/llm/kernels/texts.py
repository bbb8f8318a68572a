"""Utilities for processing Arrow strings as flat buffers with offsets, in blocks of bounded size."""

import re
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa

# Kernels need tens of bytes of working memory per input byte in a block.
BLOCK_BYTES = 2 * 2**20

# Safe split point: no word, token or letter n-gram spans a visible ASCII character followed by a space.
_WORD_END = re.compile(rb"[!-~] ")


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def flatten_values(
    values: pa.Array, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat data buffer of a string or binary array and its row offsets, in units of ``dtype``."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    content = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return content, (offsets - offsets[0]) // content.itemsize


def packed(content: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a binary array from a flat buffer and offsets. Inverse of :func:`flatten_values`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * content.itemsize),
        pa.py_buffer(content),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def decode_code_points(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode UTF-8 bytes into code points and their starting byte offsets."""
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    return code_points, np.flatnonzero(data & 0xC0 != 0x80)


def blocks(
    values: pa.Array, max_bytes: int = BLOCK_BYTES, max_rows: int = 2**16
) -> Iterator[pa.Array]:
    """Yield slices limited by ``max_bytes`` and ``max_rows``. A row larger than ``max_bytes`` gets its own block."""
    offsets, start = flatten_values(values)[1], 0
    while start < len(values):
        end_by_size = (
            np.searchsorted(offsets, offsets[start] + max_bytes, side="right") - 1
        )
        end = min(max(end_by_size, start + 1), start + max_rows)
        yield values[start:end]
        start = end


def make_blockwise_udf(
    kernel: Callable[[pa.Array], Sequence[pa.Array]], schema: pa.StructType
) -> Callable:
    """Create an Arrow UDF that applies ``kernel`` to each block of a batch and yields results without buffering."""

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for block in blocks(batch):
                yield pa.StructArray.from_arrays(kernel(block), schema.names).cast(
                    schema
                )

    return compute


def as_id_lists(sequences: pa.Array) -> pa.Array:
    """Convert packed token ids to lists of integers."""
    ids, offsets = flatten_values(sequences, np.dtype("<i4"))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)


def split_at_word_boundaries(
    texts: pa.Array, max_bytes: int = BLOCK_BYTES
) -> tuple[pa.Array, np.ndarray]:
    """Split long texts before a space into parts of about ``max_bytes``. Return the parts and per-text part offsets."""
    data, offsets = flatten_values(texts)
    split_points = []
    for row in np.flatnonzero(np.diff(offsets) > max_bytes):
        position = offsets[row]
        while match := _WORD_END.search(data, position + max_bytes, offsets[row + 1]):
            split_points.append(position := match.start() + 1)
    bounds = np.sort(np.concatenate([offsets, np.array(split_points, np.int64)]))
    return packed(data, bounds), np.arange(len(offsets)) + np.searchsorted(
        split_points, offsets
    )


def encode_texts(
    texts: pa.Array,
    split_words: Callable[[pa.Array], tuple[pa.Array, np.ndarray]],
    encode_words: Callable[[pa.Array], pa.Array],
) -> pa.Array:
    """Encode each text by concatenating its encoded words. Each distinct word is encoded once per block.

    ``split_words`` returns the words and per-text word offsets; ``encode_words`` returns one binary value per word.
    """
    parts, part_offsets = split_at_word_boundaries(texts)
    encoded = []
    for block in blocks(parts):
        words, word_offsets = split_words(block)
        distinct = words.dictionary_encode()
        encoded.append(
            concat_binary_groups(
                encode_words(distinct.dictionary).take(distinct.indices), word_offsets
            )
        )
    return concat_binary_groups(pa.concat_arrays(encoded), part_offsets)


def concat_binary_groups(values: pa.Array, group_offsets: np.ndarray) -> pa.Array:
    """Concatenate the binary values between consecutive ``group_offsets`` without copying the data."""
    data, offsets = flatten_values(values)
    return packed(data, offsets[group_offsets])
