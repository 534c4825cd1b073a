"""Document fingerprints from a randomised embedding of edit distance into Hamming distance.

The CGK embedding is a random walk over a text: each step emits the current character, and a random
bit decides whether to advance. The bit depends on the step and the character, and all texts use the
same bits. After an edit two walks diverge but soon resynchronise, so texts a few edits apart produce
nearly the same output (Chakraborty, Goldenberg and Koucky, "Streaming algorithms for embedding and
computing edit distance in the low distance regime", 2016).

Walks offset by k characters take about k squared steps to resynchronise, which would miss near
duplicates of long texts. Walks therefore restart at content-defined chunk boundaries, and all chunks
are processed in parallel. A chunk's signature is the walk's output at sampled steps. A fingerprint
is a MinHash of these signatures, sampled uniformly from the whole text with hash functions common
to all texts, so the similarity of two fingerprints depends on the edit rate, not on text length or
edit position. LSH banding generates near-duplicate candidates, and exact edit distance verifies them.
"""

from __future__ import annotations

import math
import random
from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    explode,
    floor,
    lit,
    log1p,
    sequence,
    size,
    struct,
    substring,
    transform,
    xxhash64,
)

from reeltrail.functions.columns import digest
from reeltrail.llm.bloom import bloom_prefilter
from reeltrail.llm.buckets import build_bucket_edges
from reeltrail.llm.components import assign_component_ids, connected_components
from reeltrail.llm.edit_distance import TextBuffer, code_points
from reeltrail.llm.frames import column, text_or_empty
from reeltrail.llm.tasks import map_arrow_slices, register_pickle_by_value, sliding_min
from reeltrail.storage import materialize

register_pickle_by_value(__name__)

WALKS, SAMPLES = 2, 64
FINGERPRINT_BYTES = WALKS * SAMPLES

# A chunk ends where the next starts, but overlaps it if needed to reach the minimum length.
_SHORTEST_CHUNK, _LONGEST_CHUNK = 10, 14
_PADDING = np.zeros(2, np.uint8)
_RANDOM_BITS_PERIOD = 128
_STEPS_PER_SWEEP = 8
_CHUNK_BATCH_SIZE = 2**14

# Width of a band's length buckets, as a multiple of the maximum near-duplicate length difference.
_LENGTH_BUCKET_WIDTH = 8


def compute_fingerprints(texts: Sequence[bytes]) -> np.ndarray:
    """Return the fingerprint of each UTF-8 text as a row of `FINGERPRINT_BYTES` bytes."""
    symbols = [_encode_symbols(text) for text in texts]
    text_offsets = np.cumsum([0, *map(len, symbols)])
    buffer = np.concatenate([*symbols, np.zeros(_LONGEST_CHUNK + 2, np.uint8)])
    starts, ends = _find_chunk_bounds(buffer, text_offsets)
    first_chunks = starts.searchsorted(text_offsets)
    text_ids = np.arange(len(texts)).repeat(np.diff(first_chunks))
    non_empty = np.flatnonzero(np.diff(first_chunks))
    fingerprints = np.zeros((len(texts), WALKS, SAMPLES), np.uint8)
    for walk in range(WALKS * bool(len(starts))):
        step_seeds, weights, multipliers = _generate_walk_params(walk)
        batches = (
            slice(i, i + _CHUNK_BATCH_SIZE)
            for i in range(0, len(starts), _CHUNK_BATCH_SIZE)
        )
        outputs = [
            _compute_walk_signatures(
                buffer, starts[batch], ends[batch], step_seeds, weights
            )
            for batch in batches
        ]
        signatures = _hash_with_occurrence(np.concatenate(outputs), text_ids)
        for sample, multiplier in enumerate(multipliers):
            min_hashes = np.minimum.reduceat(
                signatures * multiplier, first_chunks[non_empty]
            )
            fingerprints[non_empty, walk, sample] = _mix_hashes(min_hashes) >> 24
    return fingerprints.reshape(len(texts), FINGERPRINT_BYTES)


def _encode_symbols(text: bytes) -> np.ndarray:
    """Encode each code point as a byte from 1 to 255, and append two zeros as a text separator."""
    codes = code_points(text.decode(errors="replace"))
    return np.append(np.maximum((codes ^ codes >> 8).astype(np.uint8), 1), _PADDING)


def _find_chunk_bounds(
    buffer: np.ndarray, text_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of the content-defined chunks that cover each text.

    A chunk starts at each trigram with the minimum hash in a window of `_LONGEST_CHUNK` positions.
    """
    hashes = np.zeros(len(buffer) - 2, np.uint16)
    for symbols in (buffer[:-2], buffer[1:-1], buffer[2:]):
        hashes = (hashes + symbols) * np.uint16(0x9E37)
    hashes *= buffer[:-2] > 0
    window_mins = np.pad(sliding_min(hashes, _LONGEST_CHUNK), _LONGEST_CHUNK - 1)
    is_start = hashes == ~sliding_min(~window_mins, _LONGEST_CHUNK)
    is_start[text_offsets[:-1]] = True
    starts = np.flatnonzero(is_start)
    starts = starts[buffer[starts] > 0]
    ends = starts + np.maximum(
        np.diff(starts, append=text_offsets[-1]), _SHORTEST_CHUNK
    )
    return starts, np.minimum(
        ends, text_offsets[text_offsets.searchsorted(starts, "right")] - len(_PADDING)
    )


def _generate_walk_params(walk: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a walk's per-step seeds and weights, and its per-sample MinHash multipliers.

    Unsampled steps have weight 0. A step's seed is one byte, and its random bit for a symbol is
    the top bit of their product.
    """
    rng = random.Random(walk)
    step_seeds = np.frombuffer(rng.randbytes(_RANDOM_BITS_PERIOD), np.uint8)
    random_ints = np.frombuffer(
        rng.randbytes(4 * (_RANDOM_BITS_PERIOD + SAMPLES)), np.uint32
    )
    weights = random_ints[:_RANDOM_BITS_PERIOD]
    multipliers = random_ints[_RANDOM_BITS_PERIOD:]
    return step_seeds, weights * (weights & 1), multipliers | 1


def _compute_walk_signatures(
    buffer: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    step_seeds: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Return each chunk's signature, the weighted sum of the symbols its walk emits."""
    signatures = np.zeros(len(starts), np.uint32)
    chunk_ids = np.arange(len(starts))
    positions, first_step = starts.copy(), 0
    while len(chunk_ids):
        sums = np.zeros(len(chunk_ids), np.uint32)
        for step in range(first_step, first_step + _STEPS_PER_SWEEP):
            emitted = buffer.take(positions, mode="clip") * (positions < ends).view(
                np.uint8
            )
            if weights[step]:
                sums += emitted * weights[step]
            positions += emitted * step_seeds[step] > 127
        signatures[chunk_ids] += sums
        active = np.flatnonzero(positions < ends)
        first_step = (first_step + _STEPS_PER_SWEEP) % _RANDOM_BITS_PERIOD
        chunk_ids = chunk_ids[active]
        positions = positions[active]
        ends = ends[active]
    return signatures


def _hash_with_occurrence(signatures: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """Hash each signature with its occurrence number in its text, so repeats count separately."""
    keys = np.sort(text_ids << 32 | signatures)
    positions = np.arange(len(keys), dtype=np.uint32)
    run_starts = positions.copy()
    run_starts[1:] *= keys[1:] != keys[:-1]
    occurrences = 1 + positions - np.maximum.accumulate(run_starts)
    return _mix_hashes(_mix_hashes(keys.astype(np.uint32)) + occurrences)


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ hashes >> 16) * np.uint32(0x85EBCA6B)
    hashes = (hashes ^ hashes >> 13) * np.uint32(0xC2B2AE35)
    return hashes ^ hashes >> 16


def fingerprint(
    df: DataFrame, text_cols: Mapping[str, str], keep: Sequence[str]
) -> DataFrame:
    """Return the ``keep`` columns plus a fingerprint column for each entry in ``text_cols``.

    ``text_cols`` maps output column names to source text columns. Identical texts have identical
    fingerprints and are processed once per batch. Texts are never truncated. Null is treated as the
    empty text, whose fingerprint is all zeros. Duplicate rows are preserved, other columns are
    ignored, and empty input returns no rows.
    """
    field_names = [f"text_{number}" for number in range(len(text_cols))]

    def fingerprint_batch(batch: pa.RecordBatch) -> dict[str, list[bytes]]:
        columns = [batch["texts"].field(name).to_pylist() for name in field_names]
        unique_texts = list(
            dict.fromkeys(text for values in columns for text in values)
        )
        fingerprints = dict(
            zip(unique_texts, map(bytes, compute_fingerprints(unique_texts)))
        )
        return {
            name: [fingerprints[text] for text in values]
            for name, values in zip(text_cols, columns)
        }

    binary_cols = (
        text_or_empty(source).cast("binary") for source in text_cols.values()
    )
    texts_struct = struct(
        *(col.alias(name) for col, name in zip(binary_cols, field_names))
    )
    input_df = df.select(*map(column, keep), texts_struct.alias("texts"))
    added_schema = ", ".join(f"`{name}` binary" for name in text_cols)
    return map_arrow_slices(input_df, "texts", fingerprint_batch, added_schema, keep)


def likeness(left: Column, right: Column) -> Column:
    """Return the fraction of matching fingerprint samples: 1 for equal texts, near 0 if unrelated."""
    positions = sequence(lit(1), lit(FINGERPRINT_BYTES))
    matches = F.filter(
        positions, lambda pos: substring(left, pos, 1) == substring(right, pos, 1)
    )
    return size(matches) / FINGERPRINT_BYTES


def band_keys(
    fingerprint_col: Column,
    length: Column,
    bands: int,
    band_samples: int,
    max_edit_share: float,
) -> Column:
    """Return one LSH key per band, hashing a few random samples from one walk and a length bucket.

    Length bucket boundaries are staggered across bands, so near duplicates share a length bucket in
    almost every band, while texts that only have a common prefix rarely share a key.
    """
    rng = random.Random(2)
    band_positions = [
        [
            band % WALKS * SAMPLES + i + 1
            for i in rng.sample(range(SAMPLES), band_samples)
        ]
        for band in range(bands)
    ]
    scaled_length = log1p(length) / (
        _LENGTH_BUCKET_WIDTH * -math.log1p(-max_edit_share)
    )

    def hash_band(positions: Column, band_index: Column) -> Column:
        samples = transform(positions, lambda pos: substring(fingerprint_col, pos, 1))
        return xxhash64(band_index, floor(scaled_length + band_index / bands), samples)

    return transform(array(*map(lit, band_positions)), hash_band)


def find_near_duplicate_groups(
    docs: DataFrame,
    text: str = "text",
    doc_id: str = "doc_id",
    max_edit_share: float = 0.02,
    bands: int = 48,
    band_samples: int = 4,
    min_similarity: float = 0.4,
) -> DataFrame:
    """Group near-duplicate documents by character-level edit distance.

    Fingerprints are split into LSH ``bands``. Texts of similar length that share a band form a
    candidate group if their fingerprint similarity is at least ``min_similarity``; a 2% rate of
    scattered edits gives about 0.6. Within a group, two texts match if their edit distance is at
    most ``max_edit_share`` of the longer text's length, so there are no false positives. False
    negatives are possible, but their probability does not grow with length. More ``bands`` improve
    recall, and more ``band_samples`` keep buckets small.

    Identical texts, including null and empty ones, always share a group. Duplicate rows are
    preserved, and a row with a null id gets the group of rows with the same text. Other columns are
    ignored, and empty input returns no rows.

    Returns:
        One row per input row, with ``doc_id`` and ``component_id``, the smallest id in its group.
    """
    if not 0 < max_edit_share < 1:
        raise ValueError("max_edit_share must be above 0 and below 1")
    input_df = docs.select(
        column(doc_id).cast("long").alias("doc_id"), text_or_empty(text).alias("text")
    )
    hashed_df = input_df.withColumns(
        {"digest": digest(F.col("text")), "length": F.length("text")}
    )
    fingerprints = materialize(
        fingerprint(hashed_df, {"print": "text"}, ["doc_id", "digest", "length"])
    )
    representatives = materialize(
        fingerprints.groupBy("digest", "length", "print").agg(
            F.min("doc_id").alias("node")
        )
    )
    # A text too short to allow one edit can only match a text that is one character longer.
    nodes = (
        representatives.dropna()
        .filter((F.col("length") + 1) * max_edit_share >= 1)
        .drop("digest")
    )
    keys = band_keys(
        F.col("print"), F.col("length"), bands, band_samples, max_edit_share
    )
    members = _find_candidate_buckets(nodes, keys)
    fingerprint_comparator = partial(
        _make_fingerprint_comparator, min_similarity, max_edit_share
    )
    components = connected_components(
        build_bucket_edges(
            members, fingerprint_comparator, chunk_size=1024, direct_chunks=4
        )
    )

    roots = components.select(F.col("parent").alias("node"), "parent").distinct()
    candidates = materialize(
        components.unionByName(roots).withColumnRenamed("parent", "bucket")
    )
    prefiltered_df = input_df.filter(
        bloom_prefilter(F.col("doc_id"), candidates.select("node"))
    )
    candidate_texts = (
        materialize(prefiltered_df)
        .toDF("node", "text")
        .join(candidates.hint("merge"), "node")
    )
    distance_comparator = partial(_make_edit_distance_comparator, max_edit_share)
    edges = build_bucket_edges(
        candidate_texts, distance_comparator, chunk_size=1024, direct_chunks=4
    )
    return assign_component_ids(
        fingerprints.select("doc_id", "digest"), "digest", representatives, edges
    ).drop("digest")


def _find_candidate_buckets(nodes: DataFrame, keys: Column) -> DataFrame:
    """Explode ``keys`` into one row per node and ``bucket``, keeping buckets that may be shared.

    Most buckets are singletons, so filtering them first avoids shuffling a fingerprint per band.
    """
    members = nodes.withColumn("bucket", explode(keys))
    shared_buckets = materialize(
        members.groupBy("bucket").count().filter(F.col("count") > 1).drop("count")
    )
    return materialize(members.filter(bloom_prefilter(F.col("bucket"), shared_buckets)))


def _max_edit_distances(
    max_edit_share: float, left_lengths: np.ndarray, right_lengths: np.ndarray
) -> np.ndarray:
    """Return each pair's edit distance limit, or -1 if the length difference already exceeds it."""
    limits = (max_edit_share * np.maximum(left_lengths, right_lengths)).astype(np.int64)
    return np.where(np.abs(left_lengths - right_lengths) <= limits, limits, -1)


def _make_fingerprint_comparator(
    min_similarity: float, max_edit_share: float, members: pa.Table
):
    fingerprints = np.frombuffer(b"".join(members["print"].to_pylist()), np.uint8)
    fingerprints, lengths = (
        fingerprints.reshape(-1, FINGERPRINT_BYTES),
        members["length"].to_numpy(),
    )

    def is_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        mask = _max_edit_distances(max_edit_share, lengths[left], lengths[right]) > 0
        mask[mask] = (fingerprints[left[mask]] == fingerprints[right[mask]]).mean(
            axis=1
        ) >= min_similarity
        return mask

    return is_similar


def _make_edit_distance_comparator(max_edit_share: float, members: pa.Table):
    texts = TextBuffer(members["text"].to_pylist())

    def is_within_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        limits = _max_edit_distances(
            max_edit_share, texts.lengths[left], texts.lengths[right]
        )
        return texts.within(left, right, limits)

    return is_within_distance
