"""NumPy kernels that run inside Spark tasks. The calling operator bounds their input size."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Computes the similarity of two movies from their shared and individual fan counts.
# Must be symmetric.
SimilarityFn = Callable


def overlap(shared, fans, other_fans):
    """Return the shared fan count. All three metrics accept NumPy arrays or Spark columns."""
    return shared


def jaccard(shared, fans, other_fans):
    return shared / (fans + other_fans - shared)


def shrunk_cosine(shared, fans, other_fans, prior: int = 5):
    """Compute cosine similarity, adding ``prior`` to each fan count to penalize obscure movies."""
    return shared / ((fans + prior) * (other_fans + prior)) ** 0.5


def rank_shared_fans(
    batches: Iterable[pa.RecordBatch],
    width: int,
    cut: tuple[SimilarityFn, int, int],
    rows_at_once: int,
) -> Iterator[pa.RecordBatch]:
    """Yield each tile's top-k candidate movie pairs with their shared fan counts.

    Rows must be sorted by ``tile`` and ``user_id``. Each has a ``movie_id``, its fan count
    ``fans``, its index ``slot`` within its block (less than ``width``), and ``left`` and ``right``
    block membership flags. Regardless of row count, each tile is accumulated into a single
    co-occurrence matrix in chunks of about ``rows_at_once`` rows.

    Args:
        cut: The similarity function, minimum shared fan count and ``k``. A pair is pruned unless
            it is in the top ``k`` by similarity for at least one of its movies in this tile.
    """
    for _, tile_batches in groupby(
        _split_by_tile(batches), key=lambda batch: batch["tile"][0].as_py()
    ):
        cooccurrence = _CooccurrenceCounts(width)
        for table in _rebatch_by_user(tile_batches, rows_at_once):
            cooccurrence.add(table)
        yield cooccurrence.best_pairs(*cut)


class _CooccurrenceCounts:
    """Accumulator of shared fan counts between the movies of a left and a right block."""

    def __init__(self, width: int) -> None:
        self.counts = np.zeros((width, width), np.int64)
        self.names = np.empty((2, width), object)
        self.fans = np.zeros((2, width), np.int64)
        self.same_block = False

    def add(self, table: pa.Table) -> None:
        user_idx = pc.index_in(table["user_id"], pc.unique(table["user_id"])).to_numpy()
        slot, is_left, is_right = (
            table[name].to_numpy() for name in ("slot", "left", "right")
        )
        self.same_block = bool(is_left[0] & is_right[0])
        for side, row_idx in enumerate(
            (np.flatnonzero(is_left), np.flatnonzero(is_right))
        ):
            unique_slots, first_idx = np.unique(slot[row_idx], return_index=True)
            self.names[side, unique_slots] = (
                table["movie_id"].take(row_idx[first_idx]).to_pylist()
            )
            self.fans[side, unique_slots] = table["fans"].to_numpy()[row_idx[first_idx]]

        width = len(self.counts)
        users_by_movie, movie_offsets = _group_by_key(
            slot[is_left], user_idx[is_left], width
        )
        movies_by_user, user_offsets = _group_by_key(
            user_idx[is_right], slot[is_right], user_idx.max() + 1
        )
        for movie_slot in np.flatnonzero(np.diff(movie_offsets)):
            fan_idx = users_by_movie[
                movie_offsets[movie_slot] : movie_offsets[movie_slot + 1]
            ]
            cooccurring_slots = movies_by_user[
                _concat_ranges(user_offsets[fan_idx], user_offsets[fan_idx + 1])
            ]
            self.counts[movie_slot] += np.bincount(cooccurring_slots, minlength=width)

    def best_pairs(
        self, similarity_fn: SimilarityFn, min_count: int, k: int
    ) -> pa.RecordBatch:
        counts, (left_fans, right_fans) = self.counts, np.maximum(self.fans, 1)
        if self.same_block:
            np.fill_diagonal(counts, 0)
        mask = counts >= max(min_count, 1)
        scores = np.where(
            mask, similarity_fn(counts, left_fans[:, None], right_fans), -np.inf
        )
        mask &= _top_k_mask(scores, k) | _top_k_mask(scores.T, k).T
        rows, columns = np.nonzero(np.triu(mask) if self.same_block else mask)
        return pa.record_batch(
            {
                "movie_id": pa.array(self.names[0, rows], pa.string()),
                "fans": left_fans[rows],
                "other_id": pa.array(self.names[1, columns], pa.string()),
                "other_fans": right_fans[columns],
                "shared_fans": counts[rows, columns],
            }
        )


def _split_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, starts = np.unique(batch["tile"].to_numpy(), return_index=True)
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def _rebatch_by_user(
    batches: Iterable[pa.RecordBatch], target_rows: int
) -> Iterator[pa.Table]:
    """Rebatch user-sorted rows into tables of about ``target_rows`` rows, never splitting a user."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= target_rows:
            table = pa.Table.from_batches(buffer)
            last_user_start = pc.index(table["user_id"], table["user_id"][-1]).as_py()
            if last_user_start:
                yield table.slice(0, last_user_start)
                buffer = table.slice(last_user_start).to_batches()
    yield pa.Table.from_batches(buffer)


def minhash_bands(
    hash_sets: pa.ListArray, num_bands: int, hashes_per_band: int
) -> pa.ListArray:
    """Compute one 64-bit MinHash LSH key per band for each non-empty set of 64-bit hashes."""
    hashes = hash_sets.flatten().to_numpy().view(np.uint64)
    sizes = pc.list_value_length(hash_sets).to_numpy()
    starts = np.cumsum(sizes) - sizes
    multipliers = np.random.default_rng(0).integers(
        1 << 64, size=(num_bands, hashes_per_band), dtype=np.uint64
    ) | np.uint64(1)

    keys = np.zeros((num_bands, len(hash_sets)), dtype=np.uint64)
    for band_keys, band_multipliers in zip(keys, multipliers):
        for multiplier in band_multipliers:
            band_keys += np.minimum.reduceat(hashes * multiplier, starts)
            band_keys *= multiplier
    offsets = np.arange(len(hash_sets) + 1, dtype=np.int32) * num_bands
    return pa.ListArray.from_arrays(offsets, keys.T.ravel().view(np.int64))


class MarkovChain:
    """A Markov chain built from ``origin`` to ``target`` transitions with probability ``chance``."""

    def __init__(self, transitions: pa.Table) -> None:
        endpoints = pa.chunked_array(
            [*transitions["origin"].chunks, *transitions["target"].chunks], pa.string()
        )
        states, indices = _dictionary_encode(endpoints)
        self.place = {state: index for index, state in enumerate(states.to_pylist())}
        self.origin, self.target = np.split(indices, 2)
        self.chance = transitions["chance"].to_numpy()

    def chance_to_reach(
        self, goal: str, start: str, blocked: str, max_steps: int
    ) -> float:
        """Return the probability of reaching terminal ``goal`` from ``start``, avoiding ``blocked``."""
        if goal not in self.place:
            return 0.0
        transition_probs = np.where(
            self.target == self.place[blocked], 0.0, self.chance
        )
        state_probs = np.zeros(len(self.place))
        state_probs[self.place[start]] = 1.0
        goal_prob = 0.0
        for _ in range(max_steps):
            state_probs = np.bincount(
                self.target,
                state_probs[self.origin] * transition_probs,
                len(state_probs),
            )
            goal_prob += state_probs[self.place[goal]]
        return float(goal_prob)


def _dictionary_encode(values: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct values in code point order and each input value's index into them."""
    dictionary = pc.unique(values).sort()
    return dictionary, pc.index_in(values, dictionary).to_numpy()


def _top_k_mask(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the ``k`` highest scores in each row, breaking ties by lowest index."""
    mask = np.zeros(scores.shape, dtype=bool)
    np.put_along_axis(
        mask, np.argsort(-scores, axis=1, kind="stable")[:, :k], True, axis=1
    )
    return mask


def _group_by_key(
    keys: np.ndarray, values: np.ndarray, num_keys: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``values`` sorted by key and the CSR-style offsets that delimit each key's group."""
    offsets = np.concatenate([[0], np.cumsum(np.bincount(keys, minlength=num_keys))])
    return values[np.argsort(keys, kind="stable")], offsets


def _concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, end)`` into one array."""
    lengths = ends - starts
    return np.repeat(ends - np.cumsum(lengths), lengths) + np.arange(lengths.sum())
