"""Suffix array (SA-IS) and permuted longest-common-prefix (PLCP) array construction for one shard.

SA-IS follows Nong, Zhang and Chan, "Two efficient algorithms for linear time suffix array
construction" (2011), and PLCP follows Kärkkäinen, Manzini and Puglisi, "Permuted
longest-common-prefix array" (2009).
"""

from __future__ import annotations

import numpy as np

from reeltrail.llm.tasks import sliding_uint64, register_pickle_by_value

register_pickle_by_value(__name__)

_EMPTY_SLOT = -1
_LOOK_AHEAD = 512


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return suffix offsets in lexicographic order, for a text of small non-negative integers."""
    if not len(text):
        return np.empty(0, np.int64)
    symbols = np.zeros(len(text) + 1, np.promote_types(text.dtype, np.int16))
    symbols[:-1] = text
    symbols[:-1] += 1
    return _sais(symbols)[1:]


def build_plcp_array(text: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return, per byte offset, the LCP length of its suffix and the previous one in ``suffix_array``.

    If the same byte precedes both suffixes, the value is reducible: it is one less than at the
    previous offset. Only the irreducible pairs are compared, eight bytes at a time.
    """
    size, words = len(text), sliding_uint64(text)
    previous_suffix = np.full(size, size)
    previous_suffix[suffix_array[1:]] = suffix_array[:-1]
    previous_byte = np.concatenate([[-1], text[:-1], [-2]], dtype=np.int16)
    starts = np.flatnonzero(previous_byte[:size] != previous_byte[previous_suffix])
    match_ends = np.zeros(size, np.int64)
    left, right = starts, previous_suffix[starts]
    while len(starts):
        diff_bits = words[left] ^ words[right]
        matched_bytes = np.bitwise_count(~diff_bits & (diff_bits - 1)) // 8
        matched_bytes = np.minimum(matched_bytes, size - np.maximum(left, right))
        match_ends[starts] = left + matched_bytes
        active = np.flatnonzero(matched_bytes == 8)
        starts = starts[active]
        left = left[active] + 8
        right = right[active] + 8
    return np.maximum.accumulate(match_ends) - np.arange(size)


def _sais(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of a text of two or more symbols that ends in a unique 0 sentinel."""
    is_s_type = _classify_suffixes(text)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms)
    initial_order = _induced_sort(
        text, is_s_type, lms_positions[np.argsort(text[lms_positions], kind="stable")]
    )
    lms_ranks = _rank_lms_substrings(
        text, lms_positions, initial_order[is_lms[initial_order]]
    )
    if lms_ranks.max() + 1 < len(lms_ranks):
        lms_order = _sais(lms_ranks)
    else:
        lms_order = np.empty_like(lms_positions)
        lms_order[lms_ranks] = np.arange(len(lms_ranks))
    return _induced_sort(text, is_s_type, lms_positions[lms_order])


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes (smaller than the next). A run of one symbol takes the type of its end."""
    run_ends = np.flatnonzero(text[:-1] != text[1:])
    run_is_s_type = np.append(text[run_ends] < text[run_ends + 1], True)
    return np.repeat(run_is_s_type, np.diff(run_ends, prepend=-1, append=len(text) - 1))


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Return the dense rank of each leftmost S-type (LMS) substring, in text order."""
    lms_indices = np.empty(len(text), np.int32)
    lms_indices[lms_positions] = np.arange(len(lms_positions))
    lms_indices = lms_indices[sorted_lms]
    lengths = np.diff(lms_positions, append=lms_positions[-1])[lms_indices]
    is_duplicate = np.append(False, lengths[1:] == lengths[:-1])
    pending, offset = np.flatnonzero(is_duplicate), 0
    while len(pending):
        is_equal = (
            text[sorted_lms[pending] + offset] == text[sorted_lms[pending - 1] + offset]
        )
        is_duplicate[pending] = is_equal
        pending = pending[is_equal & (lengths[pending] > offset)]
        offset += 1
    ranks = np.empty(len(lms_positions), np.int32)
    ranks[lms_indices] = np.cumsum(~is_duplicate) - 1
    return ranks


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Induce the order of all suffixes from the order of the LMS suffixes in ``sorted_lms``."""
    bucket_sizes = np.bincount(text)
    bucket_ends = np.cumsum(bucket_sizes)
    lms_ends = np.cumsum(np.bincount(text[sorted_lms], minlength=len(bucket_sizes)))
    lms_slots = (bucket_ends - lms_ends)[text[sorted_lms]] + np.arange(len(sorted_lms))
    l_type_counts = np.bincount(text[~is_s_type], minlength=len(bucket_sizes))
    sub_bucket_sizes = np.column_stack(
        [l_type_counts, bucket_sizes - l_type_counts]
    ).ravel()
    is_s_slot = np.repeat(np.tile([False, True], len(bucket_sizes)), sub_bucket_sizes)

    # Suffix 0 has no predecessor, so it is a safe placeholder in slots the first pass leaves empty.
    suffix_array = np.where(is_s_slot, 0, _EMPTY_SLOT)
    suffix_array[lms_slots] = sorted_lms
    target_buckets = np.full_like(text, _EMPTY_SLOT)
    target_buckets[1:] = np.where(is_s_type[:-1], _EMPTY_SLOT, text[:-1])
    _induce_pass(suffix_array, bucket_ends - bucket_sizes, target_buckets)

    suffix_array[1:][is_s_slot[1:]] = _EMPTY_SLOT
    target_buckets[1:] = np.where(is_s_type[:-1], text[:-1], _EMPTY_SLOT)
    _induce_pass(suffix_array[::-1], len(text) - bucket_ends, target_buckets)
    return suffix_array


def _induce_pass(
    suffix_array: np.ndarray, bucket_heads: np.ndarray, target_buckets: np.ndarray
) -> None:
    """Scan ``suffix_array``, inserting each suffix's predecessor at the head of its target bucket.

    All entries before the next empty slot are final, so they are processed as one vectorized batch.
    """
    cursor, scan_size = 0, _LOOK_AHEAD
    while cursor < len(suffix_array):
        batch = suffix_array[cursor : cursor + scan_size]
        first_empty = batch.argmin()
        if batch[first_empty] == _EMPTY_SLOT:
            batch = batch[:first_empty]
        cursor = cursor + len(batch)
        scan_size = 2 * len(batch) + _LOOK_AHEAD
        buckets = target_buckets[batch]
        to_induce = (buckets != _EMPTY_SLOT).nonzero()[0]
        to_induce = to_induce[buckets[to_induce].argsort(kind="stable")]
        buckets = buckets[to_induce].astype(np.int64)
        slots = (
            bucket_heads[buckets]
            + np.arange(len(buckets))
            - buckets.searchsorted(buckets)
        )
        suffix_array[slots] = batch[to_induce] - 1
        np.add.at(bucket_heads, buckets, 1)
