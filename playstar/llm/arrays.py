"""NumPy and Arrow helpers for vectorized processing within a Spark task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a bijection in which every input bit affects every output bit."""
    mixed = values.astype(np.uint64)
    mixed += GOLDEN_GAMMA
    mixed ^= mixed >> 30
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def indices_within_groups(sizes: np.ndarray) -> np.ndarray:
    """Return each element's index within its group: sizes [2, 3] give [0, 1, 0, 1, 2]."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and each row that differs from the previous row in any column."""
    starts = np.zeros(len(columns[0]), bool)
    starts[:1] = True
    for column in columns:
        starts[1:] |= column[1:] != column[:-1]
    return starts


def group_by(labels: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the stable sort order of ``labels``, the distinct labels and the group offsets."""
    fits_radix_sort = labels.min(initial=0) == 0 and labels.max(initial=0) < 2**16
    order = np.argsort(
        labels.astype(np.uint16) if fits_radix_sort else labels, kind="stable"
    )
    group_starts = np.flatnonzero(is_run_start(labels[order]))
    return order, labels[order[group_starts]], np.append(group_starts, len(order))


def pack_leading_columns(*tables: Sequence[np.ndarray]) -> tuple[list[np.ndarray], int]:
    """Pack as many leading unsigned columns as fit into a 64-bit key comparable across tables.

    Returns each table's sort keys and the number of columns packed.
    """
    keys = [np.zeros(len(table[0]), np.uint64) for table in tables]
    key_range = 1
    num_packed = 0
    for columns in zip(*tables):
        min_value = min(
            (int(column.min()) for column in columns if len(column)), default=0
        )
        value_range = (
            max(int(column.max(initial=min_value)) for column in columns)
            - min_value
            + 1
        )
        if num_packed and key_range * value_range >= 2**64:
            break
        for key, column in zip(keys, columns):
            key *= np.uint64(value_range if num_packed else 0)
            key += column
            key -= np.uint64(min_value)
        key_range = key_range * value_range
        num_packed = num_packed + 1
    return keys, num_packed


def lexsort_rows(columns: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the lexicographic sort order of unsigned columns and a run-start mask in that order.

    Sorts by the leading columns first, then re-sorts only the ties that later columns break.
    """
    (key,), num_packed = pack_leading_columns(columns)
    order = _argsort(key)
    is_new = is_run_start(key[order])
    while columns := columns[num_packed:]:
        (key,), num_packed = pack_leading_columns(columns)
        values, run_ids = key[order], np.cumsum(is_new)
        needs_sort = np.zeros(len(order) + 1, bool)
        needs_sort[run_ids[is_run_start(values) & ~is_new]] = True
        tied = np.flatnonzero(needs_sort[run_ids])
        (tie_key,), num_tie_columns = pack_leading_columns(
            [run_ids[tied].view(np.uint64), values[tied]]
        )
        tie_order = tied[
            (
                _argsort(tie_key)
                if num_tie_columns == 2
                else np.lexsort((values[tied], tie_key))
            )
        ]
        order[tied], values[tied] = order[tie_order], values[tie_order]
        is_new |= is_run_start(values)
    return order, is_new


def find_duplicate_candidates(hashes: np.ndarray) -> np.ndarray:
    """Return the indices of all duplicate well-mixed 64-bit hashes, with a few false positives."""
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed = hashes.view(np.uint64) & ~index_mask
    packed |= np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    is_tied = np.zeros(len(hashes) + 1, bool)
    is_tied[1:-1] = packed[1:] ^ packed[:-1] <= index_mask
    return (packed[is_tied[1:] | is_tied[:-1]] & index_mask).view(np.int64)


def dense_ranks(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Return the zero-based dense rank of each row."""
    order, is_new = lexsort_rows(columns)
    ranks = np.empty(len(order), np.uint32)
    ranks[order] = np.cumsum(is_new, dtype=np.uint32) - 1
    return ranks


def encode_sort_keys(*tables: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Encode each row as a single integer that preserves the sort order across all tables."""
    keys, num_packed = pack_leading_columns(*tables)
    if num_packed == len(tables[0]):
        return keys
    ranks = dense_ranks([np.concatenate(columns) for columns in zip(*tables)])
    return np.split(ranks, np.cumsum([len(key) for key in keys])[:-1])


def lookup_indices(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``table``, or -1 if it is missing."""
    return (
        pc.index_in(pa.array(values), value_set=pa.array(table))
        .fill_null(-1)
        .to_numpy()
    )


def slices_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Batch rows into slices totalling roughly ``target_size``. Oversized rows are never split."""
    starts = np.flatnonzero(is_run_start(sizes_to_offsets(sizes)[:-1] // target_size))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``values`` at ``offsets`` into raw byte blobs, each transferred as one Spark field."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    data = np.ascontiguousarray(values).view(np.uint8)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary_array(
    blobs: pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of :func:`to_binary_array` into its values and offsets."""
    combined = blobs.combine_chunks()
    itemsize = np.dtype(dtype).itemsize
    offsets = sizes_to_offsets(pc.binary_length(combined).to_numpy() // itemsize)
    return np.frombuffer(combined.buffers()[2], dtype, offsets[-1]), offsets


def _argsort(keys: np.ndarray) -> np.ndarray:
    """Argsort ``keys``, using a much faster plain sort when key and row index fit in 64 bits."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 64:
        return np.argsort(keys)
    packed = keys << np.uint64(index_bits) | np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    return (packed & np.uint64((1 << index_bits) - 1)).view(np.int64)
