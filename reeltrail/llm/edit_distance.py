"""Vectorised Levenshtein distance threshold checks for batches of text pairs."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np

from reeltrail.llm.edit_bands import MIN_WORDS, WORD_BITS, may_be_within_distance
from reeltrail.llm.tasks import sliding_uint64, split_by_cost, register_pickle_by_value

register_pickle_by_value(__name__)

_NGRAM_SIZE = 3
_CELL_BATCH_SIZE = 2**18
_BAND_WORD_BATCH_SIZE = 2**15
_HIGH_FANOUT_THRESHOLD = 8
_UNREACHED = -(2**40)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def within_edits(one: str, other: str, limit: int) -> bool:
    """Return whether the Levenshtein distance between two strings is at most ``limit``."""
    return bool(TextBuffer([one, other]).within(*np.array([[0], [1], [limit]]))[0])


class TextBuffer:
    """Texts concatenated into one array. Pairs are given as ``left`` and ``right`` text indices."""

    def __init__(self, texts: Sequence[str]) -> None:
        self.lengths = np.array(list(map(len, texts)), np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        codes = code_points("".join(texts))
        # Rank-encoded characters usually fit in one byte, so eight can be compared at once.
        ranks = np.cumsum(np.bincount(codes, minlength=1) > 0)
        self.symbols = ranks.astype(np.min_scalar_type(ranks[-1]))[codes]
        self._words = sliding_uint64(self.symbols.view(np.uint8))[
            :: self.symbols.itemsize
        ]

    def within(
        self, left: np.ndarray, right: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Return whether each pair's edit distance is at most its limit.

        Alignment is quadratic in the number of edits, so very close pairs are matched first with a
        fraction of the limit. The rest are aligned only if they pass two cheaper lower-bound checks.
        """
        length_diff = np.abs(self.lengths[left] - self.lengths[right])
        is_close = self._align(
            np.flatnonzero(length_diff <= limits // 8), left, right, limits // 8
        )
        is_candidate = (length_diff <= limits) & ~is_close
        for batch in _batch_high_fanout_pairs(
            np.flatnonzero(is_candidate), left, limits
        ):
            is_candidate[batch] = self._may_be_within(
                left[batch], right[batch], limits[batch]
            )
        if is_candidate.any():
            for batch in split_by_cost(
                np.flatnonzero(is_candidate), self._grams.shape[1], _CELL_BATCH_SIZE
            ):
                is_candidate[batch] = (
                    self.fewest_edits(left[batch], right[batch]) <= limits[batch]
                )
        return is_close | self._align(np.flatnonzero(is_candidate), left, right, limits)

    def fewest_edits(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a lower bound: an edit removes at most `_NGRAM_SIZE` n-grams and adds as many."""
        return np.abs(self._grams[left] - self._grams[right]).sum(axis=1) / (
            2 * _NGRAM_SIZE
        )

    @cached_property
    def _grams(self) -> np.ndarray:
        """Hashed n-gram counts for each text. Counter overflow only weakens the lower bound."""
        hash_bits = max(int(self.lengths.mean()).bit_length(), 8)
        hashes = np.zeros(max(len(self.symbols) - _NGRAM_SIZE + 1, 0), np.uint32)
        for offset in range(_NGRAM_SIZE):
            hashes = (hashes + self.symbols[offset : offset + len(hashes)]) * np.uint32(
                0x9E3779B1
            )
        text_hashes = (
            hashes[start : start + max(n - _NGRAM_SIZE + 1, 0)]
            for start, n in zip(self.starts, self.lengths)
        )
        counts = (
            np.bincount(h >> (32 - hash_bits), minlength=2**hash_bits)
            for h in text_hashes
        )
        return np.array([row.astype(np.int8) for row in counts])

    def _may_be_within(
        self, left: np.ndarray, right: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        text_ids, inverse = np.unique([left, right], return_inverse=True)
        texts = [
            self.symbols[start : start + n]
            for start, n in zip(self.starts[text_ids], self.lengths[text_ids])
        ]
        return may_be_within_distance(texts, *inverse.reshape(2, -1), limits)

    def _align(
        self, pairs: np.ndarray, left: np.ndarray, right: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Align the pairs indexed by ``pairs`` and return a mask of those within their limit."""
        matched = np.zeros(len(left), bool)
        for batch in split_by_cost(pairs, 2 * limits[pairs] + 1, _CELL_BATCH_SIZE):
            matched[batch] = self._reach_end(left[batch], right[batch], limits[batch])
        return matched

    def _reach_end(
        self, left: np.ndarray, right: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Check each pair by tracking the furthest left-text offset per diagonal and edit count."""
        matched = np.zeros(len(left), bool)
        pairs = np.arange(len(left))
        furthest = np.zeros((len(left), 1), np.int64)
        diagonals = np.zeros(1, np.int64)
        edits = 0
        while len(pairs):
            left_ids = left[pairs]
            right_ids = right[pairs]
            edits_remaining = limits[pairs] - edits
            left_len = self.lengths[left_ids, None]
            right_len = self.lengths[right_ids, None]
            target_gap = np.abs(right_len - left_len - diagonals)
            ends = np.minimum(left_len, right_len - diagonals)
            furthest = np.minimum(furthest, ends)
            feasible = (furthest >= np.maximum(-diagonals, 0)) & (
                target_gap <= edits_remaining[:, None]
            )
            rows, columns = np.nonzero(feasible)
            offsets = furthest[feasible]
            left_pos = self.starts[left_ids][rows] + offsets
            right_pos = self.starts[right_ids][rows] + offsets
            furthest[feasible] = offsets + self._common(
                left_pos, right_pos + diagonals[columns], ends[feasible] - offsets
            )
            furthest[~feasible] = _UNREACHED
            matched[pairs] = ((furthest == left_len) & (target_gap == 0)).any(axis=1)

            active = ~matched[pairs] & (edits_remaining > 0)
            band = slice(columns.min(), columns.max() + 1)
            pairs, edits = pairs[active], edits + 1
            diagonals = np.arange(diagonals[band][0] - 1, diagonals[band][-1] + 2)
            padded = np.full((len(pairs), len(diagonals) + 2), _UNREACHED)
            padded[:, 2:-2] = furthest[active, band]
            furthest = np.maximum(
                np.maximum(padded[:, 1:-1], padded[:, 2:]) + 1, padded[:, :-2]
            )
        return matched

    def _common(
        self, left_pos: np.ndarray, right_pos: np.ndarray, max_lengths: np.ndarray
    ) -> np.ndarray:
        """Return common prefix lengths, capped at ``max_lengths``, scanning in growing strides."""
        per_word = 8 // self.symbols.itemsize
        last_index = len(self._words) - 1
        lengths, active, offsets = (
            np.zeros_like(max_lengths),
            np.arange(len(max_lengths)),
            np.zeros(1, np.int64),
        )
        while len(active):
            indices = (
                (pos[active] + lengths[active])[:, None] + offsets
                for pos in (left_pos, right_pos)
            )
            left_words, right_words = (
                self._words[np.minimum(idx, last_index)] for idx in indices
            )
            num_equal = np.bitwise_count(
                ~(left_words ^ right_words) & ((left_words ^ right_words) - 1)
            ) // (64 // per_word)
            stride = per_word * len(offsets)
            match_len = np.where(num_equal < per_word, offsets + num_equal, stride).min(
                axis=1
            )
            lengths[active] += match_len
            active = active[
                (match_len == stride) & (lengths[active] < max_lengths[active])
            ]
            offsets = np.arange(0, 4 * stride, per_word)
        return np.minimum(lengths, max_lengths)


def _batch_high_fanout_pairs(
    pairs: np.ndarray, left: np.ndarray, limits: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the ``pairs`` whose left text appears in many pairs, batched by similar band width."""
    pairs = pairs[np.bincount(left[pairs])[left[pairs]] >= _HIGH_FANOUT_THRESHOLD]
    while len(pairs):
        num_words = limits[pairs] // WORD_BITS + 1
        is_wide = 2 * num_words > num_words.max()
        for batch in split_by_cost(
            pairs[is_wide], num_words.max(), _BAND_WORD_BATCH_SIZE
        ):
            if len(batch) * num_words.max() >= 2 * MIN_WORDS:
                yield batch
        pairs = pairs[~is_wide]
