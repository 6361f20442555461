"""Generate character-level blocking keys for matching lines by edit similarity.

Short lines are keyed by their deletion neighbourhood, which finds every near-duplicate pair. Longer
lines are keyed by segments selected by winnowing (Schleimer et al., SIGMOD 2003), which finds every
near-duplicate pair with a common substring of the length given in :data:`SEGMENT_PARAMS`.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations, pairwise

import numpy as np

from playstar.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    sizes_to_offsets,
    find_duplicate_candidates,
    lexsort_rows,
    is_run_start,
)
from playstar.llm.text import uint64_windows, hash_windows

# Minimum length of the longer line -> (segment width, substring length that guarantees a match).
SEGMENT_PARAMS = {
    30: (10, 10),
    50: (12, 14),
    100: (16, 22),
    200: (20, 32),
    400: (24, 48),
}
# Length ranges for the longer line of a pair. Each band can be processed independently.
LENGTH_BANDS = list(pairwise([0, *SEGMENT_PARAMS, 2**31]))

_SHORT_LINE_THRESHOLD = min(SEGMENT_PARAMS)
_MAX_DELETIONS = 3
_KEYS_PER_BATCH = 250_000
_POSITION_MASK = np.uint64(0xFFFFFFFF)


def segment_keys(
    lines: list[str], percent: int, band: tuple[int, int]
) -> Iterator[dict[str, np.ndarray]]:
    """Yield batches of blocking keys for one of the :data:`LENGTH_BANDS`.

    Each ``key`` comes with its line's index (``row``) and length (``chars``). ``low`` and ``high``
    are the key's first and last positions, measured in half characters from the middle of the line.
    A single edit shifts these positions by at most one.
    """
    lengths = np.array([len(line) for line in lines], np.int64)
    starts = sizes_to_offsets(lengths)[:-1]
    # Encode each character as one byte. Collisions only produce extra candidates.
    if (joined := "".join(lines)).isascii():
        data = np.frombuffer(joined.encode(), np.uint8)
    else:
        code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        data = (code_points - code_points // 251 * 251).astype(np.uint8)
    if band[0] in SEGMENT_PARAMS:
        batches = _iter_segment_hashes(data, starts, lengths, *SEGMENT_PARAMS[band[0]])
    else:
        batches = _iter_deletion_keys(data, starts, lengths, percent)
    for rows, keys, positions in batches:
        dup_idx = find_duplicate_candidates(
            keys + rows.astype(np.uint64) * GOLDEN_GAMMA
        )
        order, is_first = lexsort_rows(
            [rows[dup_idx].astype(np.uint64), keys[dup_idx] >> 40, keys[dup_idx]]
        )
        dup_idx = dup_idx[order]
        run_starts = np.flatnonzero(is_first)
        low = positions.copy()
        high = positions.copy()
        keep_mask = np.ones(len(keys), bool)
        low[dup_idx[run_starts]] = np.minimum.reduceat(positions[dup_idx], run_starts)
        high[dup_idx[run_starts]] = np.maximum.reduceat(positions[dup_idx], run_starts)
        keep_mask[dup_idx] = is_first
        yield {
            "key": keys[keep_mask].view(np.int64),
            "row": rows[keep_mask],
            "chars": lengths[rows[keep_mask]],
            "low": low[keep_mask],
            "high": high[keep_mask],
        }


def _iter_deletion_keys(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, percent: int
) -> Iterator[tuple[np.ndarray, ...]]:
    for length in np.unique(lengths[lengths < _SHORT_LINE_THRESHOLD]).tolist():
        same_length_rows = np.flatnonzero(lengths == length)
        for key_type, patterns in _deletion_patterns(length, percent):
            step = max(1, _KEYS_PER_BATCH // len(patterns))
            for rows in np.split(
                same_length_rows, range(step, len(same_length_rows), step)
            ):
                char_hashes = mix64(data[starts[rows] + np.arange(length)[:, None]])
                keys = np.full((len(patterns), len(rows)), key_type, np.uint64)
                for positions in patterns.T:
                    keys *= GOLDEN_GAMMA
                    keys += char_hashes[positions]
                yield np.tile(rows, len(patterns)), mix64(keys.ravel()), np.zeros(
                    keys.size, np.int64
                )


@cache
def _deletion_patterns(size: int, percent: int) -> list[tuple[int, np.ndarray]]:
    """Return the character positions each key retains for a line of length ``size``, by key type.

    Lines k edits apart become equal after k deletions from the longer one and at most k from the
    other. If that would produce too many keys, each half of the line is keyed separately, since one
    half must contain at most half the edits.
    """
    specs = set()
    for longer_size in range(size, _SHORT_LINE_THRESHOLD):
        max_edits = longer_size * (100 - percent) // 100
        if longer_size - max_edits > size:
            continue
        if max_edits <= _MAX_DELETIONS:
            specs.add((0, 0, size, longer_size - max_edits))
        else:
            half_size = max_edits * 100 // (100 - percent) // 2
            n_retained, span = half_size - max_edits // 2, min(half_size, size)
            specs |= {
                (2 * max_edits, 0, span, n_retained),
                (2 * max_edits + 1, size - span, size, n_retained),
            }
    return [
        (key_type, np.array(list(combinations(range(start, end), n_retained)), np.intp))
        for key_type, start, end, n_retained in sorted(specs)
        if n_retained <= end - start
    ]


def _iter_segment_hashes(
    data: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    width: int,
    match_length: int,
) -> Iterator[tuple[np.ndarray, ...]]:
    if len(data) < match_length:
        return
    text = data.tobytes()
    window = match_length - width + 1
    window_min = uint64_windows(text) * GOLDEN_GAMMA
    span = 1
    window_min.view("<u4")[::2] = np.arange(len(window_min), dtype=np.uint32)
    while step := min(span, window - span):
        window_min = np.minimum(window_min[:-step], window_min[step:])
        span = span + step
    is_new_min = is_run_start(window_min)
    is_new_min[starts[lengths >= match_length]] = True
    run_starts = np.flatnonzero(is_new_min)
    ends = starts + lengths
    rows = np.repeat(
        np.arange(len(lengths)), np.diff(np.searchsorted(run_starts, ends), prepend=0)
    )
    in_bounds = np.flatnonzero(run_starts[: len(rows)] + match_length <= ends[rows])
    rows = rows[in_bounds]
    positions = (window_min[run_starts[in_bounds]] & _POSITION_MASK).view(np.int64)
    yield rows, hash_windows(text, positions, width), 2 * positions - (starts + ends)[
        rows
    ]
