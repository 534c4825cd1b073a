"""Banded bit-parallel prefilter that rejects similar text pairs exceeding an edit distance limit.

An alignment with at most k edits stays within k + 1 diagonals of the edit distance matrix. This
band is stored as bit vectors of positive (``vp``) and negative (``vn``) vertical deltas, and a few
word operations compute the next column (Hyyrö, "A bit-vector algorithm for computing
Levenshtein and Damerau edit distances", 2003). All pairs advance in lockstep, and each is dropped
once it exceeds its limit.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from reeltrail.llm.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

WORD_BITS = 64
# Minimum total words across all bands needed to amortise the fixed overhead of a step.
MIN_WORDS = 128

# Characters are hashed to an alphabet of this size. Collisions can only lower the distance.
_SYMBOLS = 64
_STEPS_PER_SWEEP = 32
_ONE = np.uint64(1)
_TOP = np.uint64(WORD_BITS - 1)


def may_be_within_distance(
    texts: Sequence[np.ndarray], left: np.ndarray, right: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return a mask of pairs that may be within their limit: few false positives, no false negatives.

    ``texts`` are arrays of symbols. The lengths of a pair must not differ by more than its limit.
    """
    num_words = int(limits.max()) // WORD_BITS + 1
    band_width = num_words * WORD_BITS
    lengths = np.array(list(map(len, texts)))
    # Zero-padding both texts at each end does not change their distance.
    padding = np.zeros(2 * band_width + _STEPS_PER_SWEEP, np.uint8)
    encoded = ((text % (_SYMBOLS - 1) + 1).astype(np.uint8) for text in texts)
    buffer = np.concatenate(
        [padding, *(part for text in encoded for part in (text, padding))]
    )
    starts = np.cumsum(lengths + len(padding)) - lengths
    windows = sliding_window_view(buffer, _STEPS_PER_SWEEP)

    # For each left text and symbol, a bitmask of the band positions that hold that symbol.
    left_ids, table_ids = np.unique(left, return_inverse=True)
    table_offsets = np.arange(len(left_ids)) * _SYMBOLS
    match_masks = np.zeros((num_words, len(left_ids) * _SYMBOLS), np.uint64)
    match_masks[:, table_offsets] = ~np.uint64(0)

    length_diff = lengths[left] - lengths[right]
    origin = (band_width - 1 - length_diff) // 2
    vn, target_mask = _low_bits_mask(origin, num_words), _low_bits_mask(
        origin + length_diff, num_words
    )
    vp, top_score = ~vn, origin.astype(np.uint64)
    scan_starts = starts[right] - band_width + origin
    scan_ends = starts[right] + lengths[right]
    is_candidate = np.ones(len(left), bool)
    pairs = np.arange(len(left))
    step = 0
    while len(pairs) * num_words >= MIN_WORDS:
        lookups = np.add(
            windows[scan_starts[pairs] + step].T,
            table_offsets[table_ids[pairs]],
            order="C",
        )
        updates = (
            windows[np.minimum(starts[left_ids] + step, len(windows) - 1)].T
            + table_offsets
        )
        for lookup_idx, update_idx in zip(lookups, updates):
            diag_zero, vp, vn = _next_column(
                match_masks.take(lookup_idx, axis=1), vp, vn
            )
            top_score -= diag_zero[0] & _ONE
            match_masks = _shift_bits(match_masks)
            match_masks[-1, update_idx] |= _ONE << _TOP
        top_score = top_score + _STEPS_PER_SWEEP
        step = step + _STEPS_PER_SWEEP

        # Distances never decrease along a diagonal, so the target diagonal gives a lower bound.
        min_edits = (
            top_score + _popcount(vp & target_mask) - _popcount(vn & target_mask)
        )
        is_candidate[pairs] = min_edits <= limits[pairs]
        active = np.flatnonzero(
            is_candidate[pairs] & (scan_starts[pairs] + step < scan_ends[pairs])
        )
        pairs = pairs[active]
        top_score = top_score[active]
        vp, vn, target_mask = (
            bits.take(active, axis=1) for bits in (vp, vn, target_mask)
        )
    return is_candidate


def _next_column(
    match_mask: np.ndarray, vp: np.ndarray, vn: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the mask of zero diagonal deltas and the next column's ``vp`` and ``vn`` vectors."""
    diag_zero = _sum(match_mask & vp, vp)
    diag_zero ^= vp
    diag_zero |= match_mask
    diag_zero |= vn
    next_vp = diag_zero | vp
    next_vp ^= vn
    next_vn = _shift_bits(diag_zero)
    overlap = next_vn & next_vp
    next_vp ^= overlap
    next_vp |= diag_zero & vp
    next_vn ^= overlap
    return diag_zero, next_vp, next_vn


def _sum(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add multi-word integers stored one word per row, least significant word first."""
    total = left + right
    high_words = total[1:]
    carries = total[:-1] < right[:-1]
    while np.count_nonzero(carries):
        high_words += carries
        high_words, carries = high_words[1:], carries[:-1] & (high_words[:-1] == 0)
    return total


def _shift_bits(bits: np.ndarray) -> np.ndarray:
    shifted = bits >> _ONE
    if len(bits) > 1:
        shifted[:-1] |= bits[1:] << _TOP
    return shifted


def _low_bits_mask(num_bits: np.ndarray, num_words: int) -> np.ndarray:
    bits_per_word = np.clip(
        num_bits - WORD_BITS * np.arange(num_words)[:, None], 0, WORD_BITS
    )
    return (_ONE << bits_per_word.astype(np.uint64)) - _ONE


def _popcount(bits: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bits).sum(axis=0, dtype=np.uint64)
