"""Vectorized tokenization and hashing of text batches, without a Python object per word."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playstar.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    sizes_to_offsets,
    indices_within_groups,
    slices_by_size,
)

BATCH_BYTES = 1 << 20

# Lookup tables for bytes.translate that map word bytes to 1 and separators to 0.
NOT_SPACE = bytes(chr(byte) not in string.whitespace for byte in range(256))
LETTER_OR_DIGIT = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class WordSpans:
    """Word spans in a shared buffer. Text ``i`` contains words ``offsets[i]:offsets[i + 1]``."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.lengths)


def split_words(texts: pa.Array, word_bytes: bytes = NOT_SPACE) -> WordSpans:
    """Tokenize each text into maximal runs of ``word_bytes``. Null texts produce no words."""
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.string()).fill_null(""), "", "\n"
    )
    data, bounds = to_byte_buffer(terminated)
    is_word_byte = np.frombuffer(data.translate(word_bytes), bool)
    edges = np.flatnonzero(np.diff(is_word_byte, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    return WordSpans(data, starts, ends - starts, np.searchsorted(starts, bounds))


def to_byte_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated string or binary values and their offsets. Nulls count as empty."""
    values = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return data[bounds[0] : bounds[-1]].to_pybytes(), bounds - bounds[0]


def to_string_list(texts: pa.Array | pa.ChunkedArray) -> list[str]:
    """Convert to a list like ``to_pylist``, without creating an Arrow scalar per value."""
    return texts.to_numpy(zero_copy_only=False).tolist()


def uint64_windows(data: bytes) -> np.ndarray:
    """Return the 8 bytes at each offset from 0 through ``len(data)`` as a zero-padded uint64."""
    return np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))


def hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each span's content, independent of its position."""
    chunk_counts = np.maximum((lengths + 7) >> 3, 1)
    chunk_offsets = indices_within_groups(chunk_counts) << 3
    remaining_bytes = np.repeat(lengths, chunk_counts) - chunk_offsets
    values = uint64_windows(data)[np.repeat(starts, chunk_counts) + chunk_offsets]
    values &= _BYTE_PREFIX_MASKS[np.minimum(remaining_bytes, 8)]
    values ^= remaining_bytes.astype(np.uint64) * GOLDEN_GAMMA
    return np.add.reduceat(mix64(values), sizes_to_offsets(chunk_counts)[:-1])


def hash_windows(data: bytes, starts: np.ndarray, length: int) -> np.ndarray:
    """Return a 64-bit hash of the ``length`` bytes at each start offset."""
    n_lanes = (length + 7) // 8
    windows = np.ndarray(
        len(data) + 1, f"V{8 * n_lanes}", data + bytes(8 * n_lanes), strides=(1,)
    )
    lanes = windows[starts].view("<u8").reshape(-1, n_lanes)
    lanes[:, -1] &= _BYTE_PREFIX_MASKS[length - 8 * (n_lanes - 1)]
    hashes = np.zeros(len(starts), np.uint64)
    for lane in lanes.T:
        hashes ^= lane
        hashes *= GOLDEN_GAMMA
        hashes ^= hashes >> 32
        hashes *= GOLDEN_GAMMA
    return mix64(hashes)


def chunk_slices(values: pa.Array, size: int = BATCH_BYTES) -> Iterator[slice]:
    """Yield slices of about ``size`` bytes or list items to bound a task's memory usage."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return slices_by_size(length_fn(values).fill_null(0).to_numpy(), size)


def chunk_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split each batch into chunks by applying :func:`chunk_slices` to ``column``."""
    return (
        batch[chunk] for batch in batches for chunk in chunk_slices(batch[column], size)
    )
