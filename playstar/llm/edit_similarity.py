"""Exact edit distance threshold checks, optimized for similar strings."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from playstar.llm.arrays import sizes_to_offsets, indices_within_groups, slices_by_size
from playstar.llm.chunk_filter import passes_chunk_filter

# Short-range lookahead, and the matching words needed to resync at short and long range.
_NEARBY_WORDS = 12
_NEARBY_RUN = 2
_DISTANT_RUN = 5

# Indexing a string's chunks costs about as much as dynamic programming (DP) on this many pairs.
_FEWEST_PER_INDEX = 6
# Pairs with a common prefix of this length are rarely rejected by their prefix distance.
_EQUAL_END = 16

_FEWEST_IN_BULK = 12
_LETTER_CLASSES = 63
_BLOCKS_AT_ONCE = 4096
_BLOCKS_IN_CACHE = 256
_BITS = np.uint64(1) << np.arange(64, dtype=np.uint64)
_CHARS_AT_ONCE = 1 << 21
_LIKE_WIDTHS = 16
# Minimum length at which greedy word alignment is faster than DP.
_SHORTEST_BY_WORDS = 600
# Number of columns the single-pair DP processes before pruning rows outside the band.
_STRIDE = 256


def are_similar(left: list[str], right: list[str], percent: int) -> list[bool]:
    """Evaluate :func:`is_similar` for a batch of pairs, vectorizing most of the comparisons."""
    rows = np.arange(len(left))
    return similar_pairs([*left, *right], rows, rows + len(left), percent).tolist()


def similar_pairs(
    texts: Sequence[str], a: np.ndarray, b: np.ndarray, percent: int
) -> np.ndarray:
    """Evaluate :func:`is_similar` for the pairs of ``texts`` at indices ``a`` and ``b``.

    Most pairs are rejected early by the chunk filter or by their prefix or suffix distance.
    """
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    longer = np.where(lengths[a] >= lengths[b], a, b)
    shorter = a + b - longer
    max_lengths = lengths[longer]
    length_diff = lengths[longer] - lengths[shorter]
    max_edits = max_lengths * (100 - percent) // 100
    is_match = length_diff <= max_edits
    pending = np.flatnonzero(
        is_match & (np.bincount(shorter)[shorter] >= _FEWEST_PER_INDEX)
    )
    is_match[pending] = passes_chunk_filter(
        texts, lengths, longer[pending], shorter[pending], percent
    )
    # Unrelated texts need more than two edits per three characters.
    heights = np.minimum(max_lengths, 3 * max_edits // 2 + 8)
    for direction, affix in ((1, slice(_EQUAL_END)), (-1, slice(-_EQUAL_END, None))):
        affix_hashes = np.array([hash(text[affix]) for text in texts], np.int64)
        pending = np.flatnonzero(
            is_match & (affix_hashes[longer] != affix_hashes[shorter])
        )
        pair_args = (
            longer[pending],
            heights[pending],
            shorter[pending],
            (heights - length_diff)[pending],
        )
        is_match[pending] = (
            _distance_bounds(texts, *pair_args, max_edits[pending], direction)[0]
            <= max_edits[pending]
        )

    pending = np.flatnonzero(is_match)
    for batch in slices_by_size(max_lengths[pending], _CHARS_AT_ONCE):
        pair_ids = pending[batch]
        pairs = [
            (texts[x], texts[y])
            for x, y in zip(longer[pair_ids].tolist(), shorter[pair_ids].tolist())
        ]
        is_match[pair_ids] = _are_within_distance(pairs, max_edits[pair_ids])
    return is_match


def is_similar(a: str, b: str, percent: int) -> bool:
    """Return whether ``1 - Levenshtein distance / max length`` is at least ``percent / 100``."""
    return _is_within_distance(a, b, max(len(a), len(b)) * (100 - percent) // 100)


def _is_within_distance(a: str, b: str, max_edits: int) -> bool:
    if abs(len(a) - len(b)) > max_edits:
        return False
    longer, shorter = (a, b) if len(a) >= len(b) else (b, a)
    return _is_within_distance_greedy(a, b, max_edits) or _is_within_distance_banded(
        longer, shorter, max_edits
    )


def _is_within_distance_banded(longer: str, shorter: str, max_edits: int) -> bool:
    """Check whether the edit distance is at most ``max_edits`` using banded DP.

    The band holds the cells that can still reach the final cell within ``max_edits``. It surrounds
    that cell's diagonal and narrows with each edit, so unrelated strings are rejected early
    (Ukkonen, Information and Control 64, 1985).
    """
    if len(longer) <= _STRIDE:
        return edit_distance(longer, shorter) <= max_edits
    length_diff = len(longer) - len(shorter)
    top, bottom, top_cost, rising, falling = (
        0,
        len(longer),
        0,
        (1 << len(longer)) - 1,
        0,
    )

    def get_cost(row: int) -> int:
        prefix_mask = (1 << row - top) - 1
        return (
            top_cost
            + (rising & prefix_mask).bit_count()
            - (falling & prefix_mask).bit_count()
        )

    def is_in_band(row: int) -> bool:
        return get_cost(row) + abs(row - diagonal) <= max_edits

    rows = range(len(longer) + 1)
    for column in range(0, len(shorter), _STRIDE):
        diagonal, across = column + length_diff, shorter[column : column + _STRIDE]
        if not is_in_band(diagonal):
            return False
        first = bisect_left(rows, True, top, diagonal, key=is_in_band)
        last = (
            bisect_left(
                rows, True, diagonal, bottom + 1, key=lambda r: not is_in_band(r)
            )
            - 1
        )
        down = longer[first : last + len(across)]
        band_mask = (1 << last - first) - 1
        top_cost = get_cost(first) + len(across)
        rising = (rising >> first - top | ~band_mask) & (1 << len(down)) - 1
        rising, falling = _stride(
            down, across, rising, falling >> first - top & band_mask
        )
        top, bottom = first, first + len(down)
    return get_cost(len(longer)) <= max_edits


def _stride(down: str, across: str, rising: int, falling: int) -> tuple[int, int]:
    """Advance the vertical deltas over a DP tile with rows ``down`` and columns ``across``.

    ``rising`` and ``falling`` are bit vectors marking the +1 and -1 deltas.
    """
    code_points = np.frombuffer(down.encode("utf-32-le"), np.uint32)
    match_masks = {
        char: int.from_bytes(
            np.packbits(code_points == ord(char), bitorder="little"), "little"
        )
        for char in set(across)
    }
    return _last_column(match_masks, across, (1 << len(down)) - 1, rising, falling)


def _last_column(
    match_masks: dict[str, int], across: str, every: int, rising: int, falling: int
) -> tuple[int, int]:
    for char in across:
        match_mask = match_masks.get(char, 0)
        diag_zero = (((match_mask & rising) + rising) ^ rising) | match_mask | falling
        h_pos = (falling | (diag_zero | rising) ^ every) << 1 | 1
        h_neg = (diag_zero & rising) << 1
        rising = (h_neg | (diag_zero | h_pos) ^ every) & every
        falling = diag_zero & h_pos & every
    return rising, falling


def edit_distance(a: str, b: str) -> int:
    """Compute the Levenshtein distance with Myers' bit-parallel algorithm (JACM 46, 1999)."""
    match_masks: dict[str, int] = {}
    for i, char in enumerate(a):
        match_masks[char] = match_masks.get(char, 0) | 1 << i
    full_mask = (1 << len(a)) - 1
    rising, falling = _last_column(match_masks, b, full_mask, full_mask, 0)
    return len(b) + rising.bit_count() - falling.bit_count()


def _are_within_distance(
    pairs: list[tuple[str, str]], max_edits: np.ndarray
) -> np.ndarray:
    """Check whether each ``(longer, shorter)`` pair is within its ``max_edits`` threshold."""
    stripped = [text for pair in pairs for text in _strip_common_affixes(*pair)]
    heights, widths = np.fromiter(map(len, stripped), np.int64).reshape(-1, 2).T
    is_match = heights <= max_edits
    for i in np.flatnonzero(~is_match & (heights >= _SHORTEST_BY_WORDS)).tolist():
        is_match[i] = _is_within_distance_greedy(
            stripped[2 * i], stripped[2 * i + 1], int(max_edits[i])
        )
    pending = np.flatnonzero(~is_match)
    lower, upper = _distance_bounds(
        stripped,
        2 * pending,
        heights[pending],
        2 * pending + 1,
        widths[pending],
        max_edits[pending],
        1,
    )
    is_match[pending] = upper <= max_edits[pending]
    for i in pending[
        (lower <= max_edits[pending]) & (upper > max_edits[pending])
    ].tolist():
        is_match[i] = _is_within_distance_banded(
            stripped[2 * i], stripped[2 * i + 1], int(max_edits[i])
        )
    return is_match


def _strip_common_affixes(longer: str, shorter: str) -> tuple[str, str]:
    lengths = range(1, len(shorter) + 1)
    max_len = len(shorter) if longer[:1] == shorter[:1] else 0
    prefix_len = bisect_left(
        lengths, True, hi=max_len, key=lambda n: not longer.startswith(shorter[:n])
    )
    max_len = len(shorter) - prefix_len if longer[-1:] == shorter[-1:] else 0
    suffix_len = bisect_left(
        lengths, True, hi=max_len, key=lambda n: not longer.endswith(shorter[-n:])
    )
    return (
        longer[prefix_len : len(longer) - suffix_len],
        shorter[prefix_len : len(shorter) - suffix_len],
    )


def _distance_bounds(
    texts: Sequence[str],
    a: np.ndarray,
    heights: np.ndarray,
    b: np.ndarray,
    widths: np.ndarray,
    max_edits: np.ndarray,
    direction: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on :func:`edit_distance` for pairs of prefixes or suffixes.

    Their lengths are ``heights`` for the texts at ``a`` and ``widths`` for those at ``b``, with
    ``widths <= heights``. Characters in the same class compare equal. Frequent characters are in
    distinct classes, so only rare ones widen the bounds. Each text is encoded once for all its pairs.

    A lower bound above ``max_edits`` only guarantees that the distance also exceeds ``max_edits``.
    """
    lower, upper = heights - widths, heights.copy()
    pending = np.flatnonzero((widths > 0) & (lower <= max_edits))
    if len(pending) < _FEWEST_IN_BULK:
        return lower, upper
    pending = pending[
        np.argsort(a[pending] - widths[pending] // _LIKE_WIDTHS * len(texts))
    ]
    pending = pending[
        widths[pending] < widths[pending[_FEWEST_IN_BULK - 1]] + _LIKE_WIDTHS
    ]
    heights, widths, block_counts = (
        heights[pending],
        widths[pending],
        (heights[pending] + 63) // 64,
    )

    def encode_texts(
        text_ids: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        max_lengths = np.zeros(len(texts), np.int64)
        np.maximum.at(max_lengths, text_ids, lengths)
        ids_and_lengths = zip(
            np.flatnonzero(max_lengths).tolist(), max_lengths[max_lengths > 0].tolist()
        )
        joined = "".join(
            [texts[i][::direction][:n].ljust(n) for i, n in ids_and_lengths]
        )
        return (
            np.frombuffer(joined.encode("utf-32-le"), np.uint32),
            sizes_to_offsets(max_lengths)[text_ids],
        )

    (row_chars, row_offsets), (col_chars, col_offsets) = encode_texts(
        a[pending], 64 * block_counts
    ), encode_texts(b[pending], widths)
    sample = np.concatenate([row_chars[::16], col_chars[::16]])
    frequencies = np.bincount(
        sample, minlength=max(row_chars.max(), col_chars.max()) + 1
    )
    ranks = np.argsort(np.argsort(-frequencies))
    class_codes = (ranks % _LETTER_CLASSES + 64 * (ranks >= _LETTER_CLASSES)).astype(
        np.uint8
    )
    row_chars = class_codes.take(row_chars)
    col_chars = class_codes.take(col_chars)
    rare_counts = 0
    for chars, offsets, lengths in (
        (row_chars, row_offsets, heights),
        (col_chars, col_offsets, widths),
    ):
        rare_indices = np.flatnonzero(chars >= 64)
        rare_counts += np.searchsorted(
            rare_indices, offsets + lengths
        ) - np.searchsorted(rare_indices, offsets)
        chars[rare_indices] -= 64

    # Build one match mask per class for each 64-character block. The spare last entry stays zero.
    match_masks = np.zeros(len(row_chars), np.uint64)
    chunk_size = 64 * _BLOCKS_IN_CACHE
    block_offsets = np.arange(chunk_size) // 64 * 64
    bits = np.tile(_BITS, _BLOCKS_IN_CACHE)
    for start in range(0, len(row_chars), chunk_size):
        chunk = row_chars[start : start + chunk_size]
        np.add.at(
            match_masks[start:], block_offsets[: len(chunk)] + chunk, bits[: len(chunk)]
        )
    padding = int(block_counts.max()) + 64
    col_chars = np.pad(col_chars, padding)
    col_offsets = col_offsets + padding
    max_edits = max_edits[pending]
    for batch in slices_by_size(
        np.minimum(block_counts, max_edits // 64 + 2), _BLOCKS_AT_ONCE
    ):
        pair_args = (
            row_offsets[batch],
            heights[batch],
            col_offsets[batch],
            widths[batch],
        )
        lower[pending[batch]] = _bit_parallel_distances(
            match_masks, col_chars, *pair_args, max_edits[batch]
        )
    upper[pending] = lower[pending] + rare_counts
    return lower, upper


def _bit_parallel_distances(
    match_masks: np.ndarray,
    col_chars: np.ndarray,
    tables: np.ndarray,
    heights: np.ndarray,
    col_offsets: np.ndarray,
    widths: np.ndarray,
    max_edits: np.ndarray,
) -> np.ndarray:
    """Compute each pair's edit distance. Distances above ``max_edits`` may be overestimated.

    Each DP column is split into 64-bit blocks. A block runs one step behind the block above it and
    consumes its carries. Until it starts, it reads a sentinel character that leaves it unchanged.

    A block advances 64 steps at a time, and only while it is inside the band (see
    :func:`_is_within_distance_banded`). Its costs increase by one per row before it enters the
    band, and by one per column after it leaves.
    """
    block_counts = (heights + 63) // 64
    pair_ids = np.repeat(np.arange(len(block_counts)), block_counts)
    block_idx = indices_within_groups(block_counts)
    tables = tables[pair_ids] + 64 * block_idx
    col_offsets = col_offsets[pair_ids] - block_idx
    end_steps = widths[pair_ids] + block_idx
    length_diff = heights - widths
    band_margin = (max_edits - length_diff) // 2
    first_blocks = np.zeros_like(block_counts)
    last_diagonals = length_diff + band_margin
    last_active_steps = np.minimum(
        65 * block_idx + 64 + band_margin[pair_ids], end_steps - 1
    )

    windows = sliding_window_view(col_chars, 64)
    slopes = np.zeros((2, len(pair_ids)), np.uint64)
    carries = np.zeros((2, len(pair_ids) + 1), np.uint64)
    slopes[0] = ~slopes[0]
    # Difference between a +1 delta and each block's pending carry-in.
    carry_deficits = np.zeros_like(block_idx)
    top_blocks = np.flatnonzero(block_idx == 0)
    for step in range(0, int(end_steps.max()), 64):
        is_waiting = 65 * block_idx - last_diagonals[pair_ids] >= step + 64
        slopes[0, is_waiting], slopes[1, is_waiting], carry_deficits[is_waiting] = (
            ~np.uint64(0),
            0,
            0,
        )
        active = np.flatnonzero(
            ~is_waiting
            & (step <= last_active_steps)
            & (block_idx >= first_blocks[pair_ids])
        )
        if not len(active):
            break
        columns = windows[col_offsets[active] + step]
        if step < block_counts.max():
            columns[np.arange(step, step + 64) < block_idx[active, None]] = (
                _LETTER_CLASSES
            )
        matches = np.empty((64, len(active)), np.uint64)
        for start in range(0, len(active), _BLOCKS_IN_CACHE):
            batch = slice(start, start + _BLOCKS_IN_CACHE)
            matches[:, batch] = match_masks.take(
                columns[batch] + tables[active[batch], None]
            ).T
        carries[0, top_blocks], carries[1, top_blocks] = 1, 0
        is_below = (block_idx[active] > 0) & (np.diff(active, prepend=-2) == 1)
        state = slopes.take(active, axis=1), carries.take(active, axis=1)
        slopes[:, active], carry_out = _advanced(
            matches, *state, is_below, end_steps[active] - step
        )
        carries[0], carries[1] = 1, 0
        carries[:, active + 1] = carry_out
        pos_carry, neg_carry = carries.take(active, axis=1).view(np.int64)
        carry_deficits[active] = (1 - pos_carry + neg_carry) * (
            is_below & (end_steps[active] > step + 64)
        )

        active = active[
            (block_idx[active] <= step + 64) & (step + 64 < widths[pair_ids[active]])
        ]
        active_pairs = pair_ids[active]
        column = step + 64 - block_idx[active]
        diagonal_offset = column + length_diff[active_pairs] - 64 * block_idx[active]
        nearest_row = diagonal_offset.clip(0, 64)
        delta_sums = sizes_to_offsets(_sum_vertical_deltas(slopes, 64) + carry_deficits)
        costs = (
            column
            + delta_sums[active]
            - delta_sums[top_blocks[active_pairs]]
            + carry_deficits[active]
        )
        costs += _sum_vertical_deltas(slopes.take(active, axis=1), nearest_row)
        out_of_band = (
            costs + np.abs(diagonal_offset - nearest_row) > max_edits[active_pairs]
        )
        above_band = out_of_band & (diagonal_offset >= 0)
        below_band = out_of_band & (diagonal_offset < 0)
        new_first_blocks = np.where(
            diagonal_offset > 64, block_idx[active] + 1, block_counts[active_pairs]
        )
        np.maximum.at(
            first_blocks, active_pairs[above_band], new_first_blocks[above_band]
        )
        np.minimum.at(
            last_diagonals,
            active_pairs[below_band],
            (length_diff[active_pairs] - diagonal_offset)[below_band],
        )

    block_deltas = (
        _sum_vertical_deltas(slopes, np.minimum(heights[pair_ids] - 64 * block_idx, 64))
        + carry_deficits
    )
    return np.where(
        first_blocks < block_counts,
        widths + np.add.reduceat(block_deltas, top_blocks),
        max_edits + 1,
    )


def _sum_vertical_deltas(slopes: np.ndarray, rows: np.ndarray | int) -> np.ndarray:
    """Sum the vertical deltas over the first ``rows`` rows of each block."""
    n_positive, n_negative = np.bitwise_count(slopes << np.uint64(64 - rows)).astype(
        np.int64
    )
    return n_positive - n_negative


def _advanced(
    matches: np.ndarray,
    slopes: np.ndarray,
    carries: np.ndarray,
    is_below: np.ndarray,
    steps: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each block's vertical deltas after its ``steps``, along with the final carries.

    ``steps`` is capped at ``len(matches)``. A block marked ``is_below`` takes its carry-in from the
    preceding block. All other blocks get a carry-in of +1.
    """
    steps = np.minimum(steps, len(matches)).astype(np.uint8)
    finish_order = np.argsort(steps, kind="stable")
    finished_counts = np.cumsum(np.bincount(steps)).tolist()
    is_top = (~is_below).astype(np.uint64)
    is_below = is_below.astype(np.uint64)
    final_slopes = np.empty_like(slopes)
    h_deltas = np.empty_like(slopes)
    diag_zero = np.empty_like(is_top)
    (rising, falling), (h_pos, h_neg), (pos_carry, neg_carry) = (
        slopes,
        h_deltas,
        carries,
    )
    for match_mask, (start, end) in zip(matches, pairwise(finished_counts)):
        match_mask |= neg_carry
        np.bitwise_and(match_mask, rising, out=diag_zero)
        diag_zero += rising
        diag_zero ^= rising
        diag_zero |= match_mask
        diag_zero |= falling
        np.invert(np.bitwise_or(diag_zero, rising, out=h_pos), out=h_pos)
        h_pos |= falling
        np.bitwise_and(diag_zero, rising, out=h_neg)
        carry_out = h_deltas >> np.uint64(63)
        h_deltas += h_deltas
        h_deltas |= carries
        np.bitwise_or(carry_out[0, :-1], is_top[1:], out=pos_carry[1:])
        np.bitwise_and(carry_out[1, :-1], is_below[1:], out=neg_carry[1:])
        pos_carry[0], neg_carry[0] = 1, 0
        np.invert(np.bitwise_or(diag_zero, h_pos, out=rising), out=rising)
        rising |= h_neg
        np.bitwise_and(diag_zero, h_pos, out=falling)
        if start < end:
            final_slopes[:, finish_order[start:end]] = slopes.take(
                finish_order[start:end], axis=1
            )
    return final_slopes, carry_out


def _is_within_distance_greedy(a: str, b: str, max_edits: int) -> bool:
    """Check whether greedily replacing each mismatched span of words costs at most ``max_edits``.

    Runs in linear time. False is inconclusive, since DP may still find a cheaper alignment.
    """
    left, right = a.split(" "), b.split(" ")
    i = j = cost = 0
    while i < len(left) and j < len(right):
        if left[i] == right[j]:
            i, j = i + 1, j + 1
            continue
        remaining = len(left) - i, len(right) - j
        max_lookahead = (max_edits - cost) * len(left) // (len(a) + 1) + _NEARBY_WORDS
        di, dj = (
            _find_resync_offsets(left, i, right, j, _NEARBY_RUN, _NEARBY_WORDS)
            or _find_resync_offsets(
                left, i, right, j, _DISTANT_RUN, min(max(remaining), max_lookahead)
            )
            or remaining
        )
        cost += max(
            _length_with_spaces(left[i : i + di]),
            _length_with_spaces(right[j : j + dj]),
        )
        if cost > max_edits:
            return False
        i, j = i + di, j + dj
    return (
        cost + _length_with_spaces(left[i:]) + _length_with_spaces(right[j:])
        <= max_edits
    )


def _find_resync_offsets(
    left: list[str], i: int, right: list[str], j: int, run: int, max_lookahead: int
) -> tuple[int, int] | None:
    """Return the offsets from ``i`` and ``j`` to the first shared n-gram of ``run`` words.

    Return None if there is none within ``max_lookahead`` words.
    """
    left_offsets, right_offsets = {}, {}
    for offset in range(max_lookahead):
        ngrams = tuple(left[i + offset : i + offset + run]), tuple(
            right[j + offset : j + offset + run]
        )
        left_offsets.setdefault(ngrams[0], offset)
        right_offsets.setdefault(ngrams[1], offset)
        for ngram in ngrams:
            if ngram in left_offsets and ngram in right_offsets:
                return left_offsets[ngram], right_offsets[ngram]
    return None


def _length_with_spaces(words: list[str]) -> int:
    return sum(map(len, words)) + len(words)
