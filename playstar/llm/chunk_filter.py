"""Prune string pairs that cannot meet an edit similarity threshold, without aligning them.

The longer string is split into three-character chunks. Each edit changes at most one chunk, and
every unchanged chunk appears in the shorter string at a similar offset from the centre (Qin et al.,
SIGMOD 2011). A string is indexed once for all its pairs, so each pair costs one lookup per chunk.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from playstar.llm.arrays import group_by

_CHUNK_WIDTH = 3
_NUM_ZONES = 32
_SIZE_CLASSES_PER_DOUBLING = 2
_SLOTS_PER_CHARACTER = 6
_SLOTS_PER_BATCH = 1 << 19
_LOOKUPS_PER_BATCH = 1 << 16
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_ZONE_PREFIX_MASKS = np.array(
    [(1 << zone) - 1 for zone in range(_NUM_ZONES + 1)], np.uint32
)


def passes_chunk_filter(
    texts: Sequence[str],
    lengths: np.ndarray,
    longer: np.ndarray,
    shorter: np.ndarray,
    threshold_pct: int,
) -> np.ndarray:
    """Return a mask of the pairs that share enough chunks to reach ``threshold_pct`` similarity."""
    size_classes = (
        _SIZE_CLASSES_PER_DOUBLING * np.log2(np.maximum(lengths, _NUM_ZONES))
    ).astype(np.int64)
    order, _, offsets = group_by(size_classes[longer])
    is_candidate = np.empty(len(longer), bool)
    for start, end in pairwise(offsets.tolist()):
        pair_ids = order[start:end]
        is_candidate[pair_ids] = _has_enough_chunks(
            texts, lengths, longer[pair_ids], shorter[pair_ids], threshold_pct
        )
    return is_candidate


def _has_enough_chunks(
    texts: Sequence[str],
    lengths: np.ndarray,
    longer: np.ndarray,
    shorter: np.ndarray,
    threshold_pct: int,
) -> np.ndarray:
    """Filter one size class. Strings are centred in a common width, with one mask bit per zone."""
    is_probe = np.zeros(len(texts), bool)
    is_probe[longer] = True
    probe_ids = np.flatnonzero(is_probe)
    longer = (np.cumsum(is_probe) - 1)[longer]
    probe_lengths = lengths[probe_ids]
    zone_width = int(probe_lengths.max()) // _NUM_ZONES + 1
    padded_width = zone_width * _NUM_ZONES
    hash_bits = (_SLOTS_PER_CHARACTER * padded_width).bit_length()

    code_points = _code_points(
        [texts[i].ljust(padded_width) for i in probe_ids.tolist()]
    )
    chunk_hashes = _hash_chunks(code_points, _CHUNK_WIDTH, hash_bits)
    max_edits = probe_lengths * (100 - threshold_pct) // 100
    reachable_masks = _reachable_zone_masks(probe_lengths, max_edits, zone_width)
    min_matches = (probe_lengths // _CHUNK_WIDTH - max_edits)[longer]

    order, indexed_ids, offsets = group_by(shorter)
    match_counts = np.empty(len(order), np.int64)
    texts_per_batch = max(1, _SLOTS_PER_BATCH >> hash_bits)
    pairs_per_batch = max(1, _LOOKUPS_PER_BATCH * _CHUNK_WIDTH // padded_width)
    for batch_start in range(0, len(indexed_ids), texts_per_batch):
        text_ids, bounds = (
            indexed_ids[batch_start:][:texts_per_batch],
            offsets[batch_start:][: texts_per_batch + 1],
        )
        index = _index([texts[i] for i in text_ids.tolist()], zone_width, hash_bits)
        slot_offsets = np.repeat(np.arange(len(text_ids)) << hash_bits, np.diff(bounds))
        for start in range(0, len(slot_offsets), pairs_per_batch):
            pair_ids = order[bounds[0] : bounds[-1]][start : start + pairs_per_batch]
            masks = index.take(
                chunk_hashes[longer[pair_ids]]
                + slot_offsets[start : start + pairs_per_batch, None]
            )
            masks &= reachable_masks[longer[pair_ids]]
            match_counts[pair_ids] = np.minimum(masks, 1, out=masks).sum(
                axis=1, dtype=np.uint32
            )
    return match_counts >= min_matches


def _reachable_zone_masks(
    lengths: np.ndarray, max_edits: np.ndarray, zone_width: int
) -> np.ndarray:
    """Return a bitmask of the zones each chunk can reach within ``max_edits``.

    Each edit shifts a chunk by at most half a character relative to the centre.
    """
    _, first_indices, inverse = np.unique(
        lengths, return_index=True, return_inverse=True
    )
    lengths = lengths[first_indices, None]
    max_shift = (max_edits[first_indices, None] + 1) // 2
    starts = np.arange(zone_width * _NUM_ZONES // _CHUNK_WIDTH) * _CHUNK_WIDTH
    positions = starts + (zone_width * _NUM_ZONES - lengths) // 2
    masks = _ZONE_PREFIX_MASKS.take(
        (positions + max_shift) // zone_width + 1, mode="clip"
    )
    masks ^= _ZONE_PREFIX_MASKS.take((positions - max_shift) // zone_width, mode="clip")
    return (masks * (starts + _CHUNK_WIDTH <= lengths))[inverse]


def _index(texts: list[str], zone_width: int, hash_bits: int) -> np.ndarray:
    """Map each string and trigram hash to a bitmask of the zones where such a trigram starts."""
    padded_width = zone_width * _NUM_ZONES
    centred = [
        text.rjust((padded_width + len(text)) // 2).ljust(
            padded_width + _CHUNK_WIDTH - 1
        )
        for text in texts
    ]
    slots = _hash_chunks(_code_points(centred), 1, hash_bits).T
    slots = np.ascontiguousarray(slots) + (np.arange(len(texts)) << hash_bits)
    index = np.zeros(len(texts) << hash_bits, np.uint32)
    for zone, zone_slots in enumerate(slots.reshape(_NUM_ZONES, -1)):
        index[zone_slots] |= np.uint32(1 << zone)
    return index


def _code_points(texts: list[str]) -> np.ndarray:
    return np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).reshape(
        len(texts), -1
    )


def _hash_chunks(code_points: np.ndarray, stride: int, hash_bits: int) -> np.ndarray:
    """Hash the chunks that start every ``stride`` positions in each row."""
    num_positions = code_points.shape[1] - _CHUNK_WIDTH + 1
    hashes = code_points[:, :num_positions:stride] * _HASH_MULTIPLIER
    for offset in range(1, _CHUNK_WIDTH):
        hashes += code_points[:, offset : offset + num_positions : stride]
        hashes *= _HASH_MULTIPLIER
    return hashes >> np.uint32(32 - hash_bits)
