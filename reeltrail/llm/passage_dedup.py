"""Remove passages that already occur in an earlier document, using sharded suffix arrays.

A suffix array only finds duplicates within its own text, so the corpus is sharded by content. Each
window of the minimum length has an *anchor* (its minimizer): the smallest hash of its half-length
substrings. Identical windows have the same anchor, and each anchor maps to one partition key
(``home``), so they are co-located in one shard. Adjacent windows with the same partition key are
shuffled together as a *segment*, whose ``owner`` is the id of its document.

1. Hash-partition the documents into blocks. This is the only shuffle of full texts.
2. Count anchors across the corpus. Windows whose anchor occurs in only one text cannot be
   duplicates. A rare anchor is keyed by one of the text regions it occurs in, so a copied passage
   stays in one segment. A frequent anchor is its own partition key.
3. Shuffle the segments by partition key, combining identical ones map-side. Windows of a hot anchor
   that would skew a shard are partitioned by their own hash instead.
4. Use each shard's suffix array and LCP array to find the earliest owner of every window.
5. Shuffle the duplicate spans back to their blocks and remove them.

Hashes only determine where bytes are compared, so collisions cost time but never change the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from reeltrail.functions.columns import hash_bucket
from reeltrail.llm.frames import column, text_or_empty
from reeltrail.llm.suffix_array import build_plcp_array, build_suffix_array
from reeltrail.llm.tasks import (
    sliding_uint64,
    unflatten_bytes,
    flatten_texts,
    concat_ranges,
    register_pickle_by_value,
    sliding_min,
)
from reeltrail.session import get_shuffle_partitions

register_pickle_by_value(__name__)

_ANCHOR_COUNTS_SCHEMA = (
    "bucket long, block int, keys binary, counts binary, several binary, regions binary"
)
_SHARED_ANCHORS_SCHEMA = (
    "block int, anchors array<long>, homes array<long>, crowded array<boolean>"
)
# If `source` is null, every window in the span is a duplicate. Otherwise the span is a
# back-reference, and its windows inherit the duplicate flags at the `source` offset.
_SPANS_SCHEMA = "block int, start long, length int, source long"
_SEGMENTS_SCHEMA = f"{_SPANS_SCHEMA}, home long, owner long, content binary"
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"

_MAX_OWNER_ID = np.iinfo(np.int64).max
# Fibonacci hashing constant: the odd number nearest 2**64 / golden ratio, which mixes bits well.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_KEY_BITS = 32
_HASH_BATCH_SIZE = 2**15
_MAX_SEGMENT_WINDOWS = 256
_BLOCKS_PER_TASK = 4
# Together, these limit the data routed to one region's partition key to about one shard.
_REGION_BYTES = 2**14
_RARE_COUNT_THRESHOLD = 64


def remove_duplicate_passages(
    docs: DataFrame,
    text: str = "text",
    doc_id: str = "doc_id",
    min_bytes: int = 50,
    block_bytes: int = 2**22,
    shard_bytes: int = 2**20,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` that occurs in a document with a smaller id.

    Matches are computed on the original input and never cross document boundaries. Texts are
    processed in full as UTF-8 bytes, so a removal may split a character. Null text is treated as
    empty. Duplicates within a document, or among rows with the same id, are retained: duplicate
    rows are all returned with the same result. Null ids sort last. Other columns are ignored, and
    empty input returns no rows.

    Args:
        block_bytes: Approximate amount of text a task holds in memory at a time.
        shard_bytes: Approximate amount of text per suffix array. Neither size affects the result.

    Returns:
        One row per input row: ``doc_id``, ``n_bytes``, the maximal ``removed`` ranges as ``start``
        and exclusive ``end``, and the ``kept`` bytes.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    rows = docs.select(
        column(doc_id).cast("long").alias("doc_id"),
        text_or_empty(text).cast("binary").alias("text"),
    )
    (total_bytes,) = rows.agg(F.sum(octet_length("text") + min_bytes)).first()
    num_blocks = max(
        (total_bytes or 0) // block_bytes + 1,
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    num_partitions = max(
        get_shuffle_partitions(docs.sparkSession), num_blocks // _BLOCKS_PER_TASK
    )
    tasks = _DedupTasks(min_bytes, buckets=num_blocks, shard_bytes=shard_bytes)

    partitioned = rows.withColumn("block", hash_bucket(num_blocks, "doc_id", "text"))
    partitioned = partitioned.repartition(num_partitions, "block")

    def group_by_block():
        # Fresh column ids avoid ambiguity between the three uses, which still share one shuffle.
        return partitioned.toDF(*partitioned.columns).groupBy("block")

    anchor_counts = group_by_block().applyInArrow(
        lambda block: tasks.tally(block), _ANCHOR_COUNTS_SCHEMA
    )
    buckets = anchor_counts.repartition(num_partitions, "bucket").groupBy("bucket")
    shared_anchors = buckets.applyInArrow(
        lambda bucket: tasks.find_shared(bucket), _SHARED_ANCHORS_SCHEMA
    )
    segments = (
        group_by_block()
        .cogroup(shared_anchors.groupBy("block"))
        .applyInArrow(
            lambda block, anchors: tasks.cut_pieces(block, anchors), _SEGMENTS_SCHEMA
        )
    )
    shards = segments.repartition(num_partitions, "home").sortWithinPartitions("home")
    duplicate_spans = shards.mapInArrow(tasks.search_shards, _SPANS_SCHEMA)
    cogrouped = group_by_block().cogroup(duplicate_spans.groupBy("block"))
    return cogrouped.applyInArrow(
        lambda block, spans: tasks.cut_out(block, spans), _RESULT_SCHEMA
    )


class _Block:
    """A block's concatenated texts, sorted so that offsets are stable across passes and retries."""

    def __init__(self, rows: pa.Table) -> None:
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = rows["block"][0]
        self.ids = rows["doc_id"]
        self.data, self.bounds = flatten_texts(rows["text"].combine_chunks())

    def pieces(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, length and anchor hash of each run of windows with the same anchor."""
        starts = [np.empty(0, np.int64)]
        anchors = [np.empty(0, np.uint64)]
        anchor_width = max(width // 2, 1)
        is_boundary = np.zeros(len(self.data) + 1, bool)
        is_boundary[self.bounds] = True
        for offset in range(0, len(self.data) - width + 1, _HASH_BATCH_SIZE):
            batch = self.data[offset : offset + _HASH_BATCH_SIZE + width - 1]
            minimizers = sliding_min(
                _rolling_hashes(batch, anchor_width), width - anchor_width + 1
            )
            is_run_start = (
                np.append(True, minimizers[1:] != minimizers[:-1])
                | is_boundary[offset : offset + len(minimizers)]
            )
            run_starts = np.flatnonzero(is_run_start)
            starts.append(offset + run_starts)
            anchors.append(minimizers[run_starts])
        starts = np.concatenate(starts)
        anchors = _mix_hashes(np.concatenate(anchors))
        text_ends = np.repeat(
            self.bounds[1:], np.diff(starts.searchsorted(self.bounds))
        )
        window_counts = np.minimum(
            np.diff(starts, append=len(self.data)), text_ends - width + 1 - starts
        )

        # Only periodic text produces long runs of one anchor. Split those into fixed-size segments.
        segment_counts = -(-window_counts.clip(0) // _MAX_SEGMENT_WINDOWS)
        run_offsets = (
            concat_ranges(np.zeros_like(segment_counts), segment_counts)
            * _MAX_SEGMENT_WINDOWS
        )
        window_counts = np.minimum(
            window_counts.repeat(segment_counts) - run_offsets, _MAX_SEGMENT_WINDOWS
        )
        return (
            starts.repeat(segment_counts) + run_offsets,
            window_counts + width - 1,
            anchors.repeat(segment_counts),
        )

    def runs(self, spans: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Merge duplicate windows into maximal ranges per text and return their starts and ends."""
        is_duplicate = np.zeros(len(self.data), bool)
        columns = spans.sort_by("source", null_placement="at_start").to_pydict()
        for start, length, source in zip(
            columns["start"], columns["length"], columns["source"]
        ):
            count = length - width + 1
            is_duplicate[start : start + count] = (
                source is None or is_duplicate[source : source + count]
            )
        edges = np.union1d(np.flatnonzero(np.diff(is_duplicate)) + 1, self.bounds)
        starts, window_counts = (
            values[is_duplicate[edges[:-1]]] for values in (edges[:-1], np.diff(edges))
        )
        # Shift each text by its index so that ranges in adjacent texts are not merged.
        shifted_starts = starts + self.bounds.searchsorted(starts, "right") - 1
        starts, ends = _merge_intervals(shifted_starts, window_counts + width - 1)
        text_idx = (self.bounds + np.arange(len(self.bounds))).searchsorted(
            starts, "right"
        ) - 1
        return starts - text_idx, ends - text_idx

    def table(
        self, starts: np.ndarray, lengths: np.ndarray, homes: np.ndarray
    ) -> pa.Table:
        """Build a `_SEGMENTS_SCHEMA` table from the given spans and partition keys."""
        data = self.data.tobytes()
        owners = self.ids.fill_null(_MAX_OWNER_ID).to_numpy()
        contents = [
            data[start:end]
            for start, end in zip(starts.tolist(), (starts + lengths).tolist())
        ]
        columns = {
            "block": pa.repeat(self.number, len(starts)),
            "start": starts,
            "length": lengths.astype(np.int32),
            "source": pa.nulls(len(starts), pa.int64()),
            "home": homes.astype(np.int64),
            "owner": owners[self.bounds.searchsorted(starts, "right") - 1],
            "content": pa.array(contents, pa.binary()),
        }
        return pa.table(columns)


@dataclass(frozen=True)
class _DedupTasks:
    """Executor-side dedup steps. An anchor's high bits are its bucket, its low bits its key."""

    width: int
    buckets: int
    shard_bytes: int

    def tally(self, rows: pa.Table) -> pa.Table:
        """Return each anchor's count, multi-text flag and first region, packed by bucket."""
        block = _Block(rows)
        starts, _, anchors = self._pieces(block)
        order = np.argsort(anchors)
        group_starts = np.flatnonzero(np.diff(anchors[order], prepend=-1))
        anchors, counts = anchors[order[group_starts]], np.diff(
            group_starts, append=len(order)
        )
        text_idx = block.bounds.searchsorted(starts, "right")[order]
        is_multi_text = np.minimum.reduceat(
            text_idx, group_starts
        ) < np.maximum.reduceat(text_idx, group_starts)
        regions = np.minimum.reduceat(starts[order], group_starts) // _REGION_BYTES
        buckets, bucket_starts = np.unique(anchors >> _KEY_BITS, return_index=True)

        def pack_by_bucket(values: np.ndarray) -> pa.Array:
            bounds = np.append(bucket_starts, len(anchors)) * values.itemsize
            return unflatten_bytes(values, bounds).cast(pa.binary())

        columns = {
            "bucket": buckets,
            "block": pa.repeat(block.number, len(buckets)),
            "keys": pack_by_bucket(anchors.astype(np.uint32)),
            "counts": pack_by_bucket(counts.astype(np.uint32)),
            "several": pack_by_bucket(is_multi_text.astype(np.uint8)),
            "regions": pack_by_bucket(regions.astype(np.uint8)),
        }
        return pa.table(columns)

    def find_shared(self, anchor_counts: pa.Table) -> pa.Table:
        """Return each block's anchors in this bucket that occur in more than one text."""
        (keys, _), (counts, _), (is_multi_text, _), (regions, bounds) = (
            flatten_texts(packed.combine_chunks())
            for packed in anchor_counts.columns[2:]
        )
        keys, key_idx = np.unique(keys.view(np.uint32), return_inverse=True)
        totals = np.bincount(key_idx, counts.view(np.uint32))
        shared_idx = np.flatnonzero(
            np.bincount(key_idx, 1 + is_multi_text)[key_idx] > 1
        )
        block_ids = (
            anchor_counts["block"].to_numpy().astype(np.uint64).repeat(np.diff(bounds))
        )
        region_hashes, key_idx = np.zeros(len(keys), np.uint64), key_idx[shared_idx]
        np.maximum.at(
            region_hashes,
            key_idx,
            _mix_hashes(block_ids[shared_idx] << 8 | regions[shared_idx]),
        )

        anchors = keys.astype(np.int64) + (
            anchor_counts["bucket"][0].as_py() << _KEY_BITS
        )
        routing = {
            "anchors": anchors,
            "homes": np.where(
                totals <= _RARE_COUNT_THRESHOLD, region_hashes.view(np.int64), anchors
            ),
            "crowded": (totals > _RARE_COUNT_THRESHOLD)
            & (totals * self.width > self.shard_bytes),
        }
        offsets = shared_idx.searchsorted(bounds).astype(np.int32)
        list_columns = {
            name: pa.ListArray.from_arrays(offsets, routing[name][key_idx])
            for name in routing
        }
        return pa.table({"block": anchor_counts["block"], **list_columns})

    def cut_pieces(self, rows: pa.Table, shared_anchors: pa.Table) -> pa.Table:
        """Extract a block's segments with shared anchors, deduplicating them by content.

        Only the first occurrence keeps its content. Copies in later documents are marked as full
        duplicates, and copies with the same owner become back-references to the first.
        """
        block = _Block(rows)
        shared_hashes, partition_keys, is_hot = (
            pc.list_flatten(col).to_numpy() for col in shared_anchors.columns[1:]
        )
        starts, lengths, anchors = self._pieces(block)
        anchor_idx = (
            pc.index_in(anchors, pa.array(shared_hashes)).fill_null(-1).to_numpy()
        )
        starts, ends, anchor_idx = (
            values[anchor_idx >= 0] for values in (starts, starts + lengths, anchor_idx)
        )

        segment_keys = partition_keys[anchor_idx]
        text_idx = block.bounds.searchsorted(starts, "right")
        is_contiguous = (starts[1:] == ends[:-1] - self.width + 1) & (
            text_idx[1:] == text_idx[:-1]
        )
        is_boundary = np.ones(len(starts) + 1, bool)
        is_boundary[1:-1] = (
            ~is_contiguous
            | (segment_keys[1:] != segment_keys[:-1])
            | (segment_keys == shared_hashes[anchor_idx])[1:]
        )
        starts, ends, segment_keys = (
            starts[is_boundary[:-1]],
            ends[is_boundary[1:]],
            segment_keys[is_boundary[:-1]],
        )
        segments, duplicates = _split_by_earliest_owner(
            block.table(starts, ends - starts, segment_keys)
        )
        segments, back_refs = _deduplicate_segments(segments)
        has_hot_key = pc.is_in(segments["home"], pa.array(partition_keys[is_hot]))
        hot_windows = self._single_windows(block, segments.filter(has_hot_key))

        overlap = self.width - 1
        starts, ends = _merge_intervals(
            duplicates["start"].to_numpy(), duplicates["length"].to_numpy() - overlap
        )
        duplicate_spans = block.table(
            starts, ends - starts + overlap, homes=starts
        ).drop_columns("content")
        tables = [
            segments.filter(pc.invert(has_hot_key)),
            hot_windows,
            duplicate_spans,
            back_refs,
        ]
        return pa.concat_tables(tables, promote_options="default")

    def search_shards(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield duplicate spans one shard at a time. Input segments must be sorted by ``home``."""
        buffered = None
        for batch in batches:
            rows = pa.table(batch)
            yield from _to_span_batches(rows.filter(rows["content"].is_null()))
            rows = rows.filter(rows["content"].is_valid())
            buffered, duplicates = _split_by_earliest_owner(
                rows if buffered is None else pa.concat_tables([buffered, rows])
            )
            yield from _to_span_batches(duplicates)
            while 0 < (end := self._shard_end(buffered)) < len(buffered):
                yield from _to_span_batches(self._search(buffered[:end]))
                buffered = buffered[end:]
        if buffered:
            yield from _to_span_batches(self._search(buffered))

    def cut_out(self, rows: pa.Table, duplicate_spans: pa.Table) -> pa.Table:
        """Remove ``duplicate_spans`` from a block's documents."""
        block = _Block(rows)
        bounds, (starts, ends) = block.bounds, block.runs(duplicate_spans, self.width)
        range_offsets = starts.searchsorted(bounds)
        text_starts = bounds[:-1].repeat(np.diff(range_offsets))
        removed_ranges = pa.StructArray.from_arrays(
            [starts - text_starts, ends - text_starts], ["start", "end"]
        )

        run_lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=bounds[-1]
        )
        keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        cumulative_removed = np.append(0, np.cumsum(ends - starts))[range_offsets]
        columns = {
            "doc_id": block.ids,
            "n_bytes": np.diff(bounds),
            "removed": pa.ListArray.from_arrays(
                range_offsets.astype(np.int32), removed_ranges
            ),
            "kept": unflatten_bytes(
                block.data[keep_mask], bounds - cumulative_removed
            ).cast(pa.binary()),
        }
        return pa.table(columns)

    def _pieces(self, block: _Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        starts, lengths, hashes = block.pieces(self.width)
        return starts, lengths, (hashes % (self.buckets << _KEY_BITS)).astype(np.int64)

    def _single_windows(self, block: _Block, segments: pa.Table) -> pa.Table:
        """Explode segments into one row per window, using the window's hash as partition key."""
        window_counts = segments["length"].to_numpy() - self.width + 1
        data, bounds = flatten_texts(segments["content"].combine_chunks())
        hashes = _rolling_hashes(data, self.width)[
            concat_ranges(bounds[:-1], window_counts)
        ]
        starts = concat_ranges(segments["start"].to_numpy(), window_counts)
        return block.table(starts, np.full(len(starts), self.width), hashes)

    def _shard_end(self, segments: pa.Table) -> int:
        """Return how many segments (at most all) fill a shard without splitting a partition key."""
        partition_keys = segments["home"].to_numpy()
        last_idx = np.cumsum(segments["length"].to_numpy()).searchsorted(
            self.shard_bytes
        )
        return int(
            partition_keys.searchsorted(partition_keys[last_idx], "right")
            if last_idx < len(segments)
            else last_idx
        )

    def _search(self, segments: pa.Table) -> pa.Table:
        """Return the spans in a shard whose windows also occur in an earlier document."""
        # A terminator after each segment breaks up long runs of one symbol, which induced sorting
        # processes one position at a time.
        terminated = pc.binary_join_element_wise(segments["content"], b"", b"\xff")
        data, bounds = flatten_texts(terminated.combine_chunks())
        suffix_array = build_suffix_array(data)
        group_ids = np.cumsum(
            (build_plcp_array(data, suffix_array) < self.width)[suffix_array]
        )

        window_counts = segments["length"].to_numpy() - self.width + 1
        segment_by_pos = np.full(len(data), -1, np.int32)
        segment_by_pos[concat_ranges(bounds[:-1], window_counts)] = np.arange(
            len(segments)
        ).repeat(window_counts)
        window_ranks = np.flatnonzero(segment_by_pos[suffix_array] >= 0)
        positions = suffix_array[window_ranks]
        group_ids = group_ids[window_ranks]
        owners = segments["owner"].to_numpy()[segment_by_pos[positions]]
        min_owners = np.full(group_ids[-1] + 1, _MAX_OWNER_ID)
        np.minimum.at(min_owners, group_ids, owners)

        starts, ends = _merge_intervals(positions[owners > min_owners[group_ids]], 1)
        segment_idx = segment_by_pos[starts]
        columns = {
            "block": segments["block"].take(segment_idx),
            "start": segments["start"].to_numpy()[segment_idx]
            + starts
            - bounds[segment_idx],
            "length": (ends - starts + self.width - 1).astype(np.int32),
            "source": pa.nulls(len(segment_idx), pa.int64()),
        }
        return pa.table(columns)


def _split_by_earliest_owner(segments: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Split segments into those with the smallest owner id for their content, and the rest."""
    content_ids = (
        segments["content"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    owners = segments["owner"].to_numpy()
    min_owners = np.full(len(segments), _MAX_OWNER_ID)
    np.minimum.at(min_owners, content_ids, owners)
    is_duplicate = owners > min_owners[content_ids]
    return segments.filter(~is_duplicate), segments.filter(is_duplicate)


def _deduplicate_segments(segments: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Return the first segment for each distinct content, and the rest as back-references to it."""
    content_ids = (
        segments["content"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    first_idx = np.unique(content_ids, return_index=True)[1][content_ids]
    is_first = first_idx == np.arange(len(segments))
    starts = segments["start"]
    span_columns = {name: segments[name] for name in ("block", "start", "length")}
    back_refs = pa.table(
        {**span_columns, "source": starts.take(first_idx), "home": starts}
    )
    return segments.filter(is_first), back_refs.filter(~is_first)


def _to_span_batches(segments: pa.Table) -> list[pa.RecordBatch]:
    return segments.select(["block", "start", "length", "source"]).to_batches()


def _merge_intervals(
    starts: np.ndarray, lengths: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals and return their starts and ends."""
    starts, ends = np.sort(starts), np.sort(starts + lengths)
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    return np.append(starts[:1], starts[gaps + 1]), np.append(ends[gaps], ends[-1:])


def _rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Return the hash of every full ``width``-byte window in ``data``."""
    num_windows = max(len(data) - width + 1, 0)
    words = _mix_hashes(sliding_uint64(data) << np.uint64(8 * max(8 - width, 0)))
    hashes = np.zeros(num_windows, np.uint64)
    for offset in (*range(0, width - 8, 8), max(width - 8, 0)):
        hashes += words[offset : offset + num_windows]
        hashes *= _HASH_MULTIPLIER
    return hashes


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    values = values * _HASH_MULTIPLIER
    return values ^ (values >> np.uint64(32))
