"""Pack documents into training sequences using best-two-fit bin packing.

Each sequence is first filled greedily with the longest pieces that fit. Its shortest piece is then
swapped for the best-fitting pair of unpacked pieces, if that leaves less unused space (Friesen
and Langston, "Analysis of a compound bin packing algorithm", 1991).
"""

from __future__ import annotations

import math
from bisect import bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from reeltrail.functions.columns import hash_bucket
from reeltrail.llm.frames import column, text_or_empty, unique_column_name
from reeltrail.llm.tasks import unflatten_bytes, register_pickle_by_value, slice_batches
from reeltrail.llm.tokens import Encoder
from reeltrail.storage import materialize

register_pickle_by_value(__name__)


def cut_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 2048,
    end_id: int = 0,
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it only if it exceeds ``capacity``.

    The first piece of a long document holds the remainder, and all later pieces are full. A null or
    empty text yields only the end token. Duplicate rows count as separate documents. Other columns
    are ignored, and empty input returns no rows.

    Args:
        tokenizer_file: Path to a ``tokenizers`` JSON file. It is read only on the driver.

    Returns:
        One row per piece: ``doc_id``, the zero-based ``piece`` index, ``start`` within the
        document, ``length``, and ``ids`` as little-endian unsigned 32-bit integers.
    """
    # Workers reuse broadcast values across tasks, so this dict also caches the encoder per worker.
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text("utf-8")}
    )

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            if "encoder" not in tokenizer_bc.value:
                tokenizer_bc.value["encoder"] = Encoder(
                    tokenizer_bc.value["definition"]
                )
            token_ids = list(
                map(tokenizer_bc.value["encoder"].encode, batch["text"].to_pylist())
            )
            yield _pieces(batch["doc_id"], token_ids, end_id, capacity)

    rows = docs.select(
        column(doc_id).alias("doc_id"), text_or_empty(text).cast("binary").alias("text")
    )
    piece_fields = StructType.fromDDL("piece int, start long, length long, ids binary")
    return rows.mapInArrow(
        tokenize_and_split, StructType([rows.schema["doc_id"], *piece_fields])
    )


def _pieces(
    doc_ids: pa.Array, doc_tokens: list[np.ndarray], end_id: int, capacity: int
) -> pa.RecordBatch:
    doc_lengths = np.array(list(map(len, doc_tokens))) + 1
    token_ids = np.insert(
        np.concatenate(doc_tokens).astype("<u4"), np.cumsum(doc_lengths - 1), end_id
    )
    piece_counts = -(-doc_lengths // capacity)
    doc_idx = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_idx = (
        np.arange(len(doc_idx)) - (np.cumsum(piece_counts) - piece_counts)[doc_idx]
    )
    end = doc_lengths[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
    length = np.minimum(end, capacity)
    token_bytes = unflatten_bytes(
        token_ids.view(np.uint8), 4 * np.cumsum(np.append(0, length))
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": end - length,
            "length": length,
            "ids": token_bytes.cast(pa.binary()),
        }
    )


def pack_sequences(
    pieces: DataFrame, capacity: int = 2048, shard_pieces: int = 16_384
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, overwriting any existing values.

    Pieces are randomly partitioned into shards of about ``shard_pieces`` rows, so each shard has
    the corpus's length distribution even when many pieces are identical. Shards are packed
    independently, which wastes at most about one sequence per shard. Pieces of equal length are
    placed in ``doc_id`` and ``piece`` order. All other columns are passed through, so drop those
    you do not need.

    Raises:
        ValueError: On an executor, if a ``length`` is null, below 1 or above ``capacity``.
    """
    pieces = pieces.drop("sequence_id", "offset")
    shard_col = unique_column_name(pieces, "shard")
    numbered = materialize(pieces.withColumn(shard_col, monotonically_increasing_id()))
    num_shards = max(1, math.ceil(numbered.count() / shard_pieces))

    def pack_shard(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        rows = rows.drop_columns(shard_col).sort_by(
            [("doc_id", "ascending"), ("piece", "ascending")]
        )
        lengths = rows["length"].to_pylist()
        sequence_ids, offsets = np.zeros((2, len(rows)), np.int64)
        for bin_idx, row_indices in enumerate(best_two_fit(lengths, capacity)):
            offset = 0
            for row_idx in row_indices:
                sequence_ids[row_idx], offsets[row_idx] = (
                    bin_idx * num_shards + key[0].as_py(),
                    offset,
                )
                offset += lengths[row_idx]
        return rows.append_column("sequence_id", [sequence_ids]).append_column(
            "offset", [offsets]
        )

    schema = StructType(
        [*pieces.schema, *StructType.fromDDL("sequence_id long, offset long")]
    )
    sharded = numbered.withColumn(shard_col, hash_bucket(num_shards, shard_col))
    return (
        sharded.repartitionById(num_shards, shard_col)
        .groupBy(shard_col)
        .applyInArrow(pack_shard, schema)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and piece ``lengths``."""
    parts = sort_array(collect_list(struct("offset", "length", "ids"))).alias("parts")
    concatenated_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    grouped = packed.groupBy("sequence_id").agg(parts)
    return grouped.select(
        "sequence_id",
        concatenated_ids.alias("ids"),
        col("parts.length").alias("lengths"),
    )


def best_two_fit(lengths: Sequence[int], capacity: int) -> Iterator[list[int]]:
    """Yield the indices into ``lengths`` that make up each bin."""
    if not all(length and 0 < length <= capacity for length in lengths):
        raise ValueError(f"every piece must have from 1 to {capacity} tokens")
    unpacked = _LengthIndex(lengths)
    while unpacked.lengths:
        bin_items, free_space = [], capacity
        while length := unpacked.longest_within(free_space):
            bin_items.append(unpacked.take(length))
            free_space -= length
        shortest = lengths[bin_items[-1]]
        if (
            free_space
            and len(bin_items) > 1
            and (pair := unpacked.best_pair(shortest, shortest + free_space))
        ):
            unpacked.put(shortest, bin_items.pop())
            bin_items += map(unpacked.take, pair)
        yield bin_items


class _LengthIndex:
    """Index of unpacked pieces by length, with the distinct ``lengths`` in ascending order."""

    def __init__(self, lengths: Sequence[int]):
        self.pieces: dict[int, list[int]] = defaultdict(list)
        for piece_idx in reversed(range(len(lengths))):
            self.pieces[lengths[piece_idx]].append(piece_idx)
        self.lengths = sorted(self.pieces)

    def longest_within(self, max_length: int) -> int | None:
        idx = bisect_right(self.lengths, max_length)
        return self.lengths[idx - 1] if idx else None

    def take(self, length: int) -> int:
        piece_idx = self.pieces[length].pop()
        if not self.pieces[length]:
            del self.lengths[bisect_right(self.lengths, length) - 1]
        return piece_idx

    def put(self, length: int, piece_idx: int) -> None:
        if not self.pieces[length]:
            insort(self.lengths, length)
        self.pieces[length].append(piece_idx)

    def best_pair(self, lower_bound: int, upper_bound: int) -> tuple[int, int] | None:
        """Return the two lengths with the largest sum in ``(lower_bound, upper_bound]``, if any."""
        best = None
        # Try the most balanced pair first to save short pieces for later gaps.
        for idx in reversed(range(bisect_right(self.lengths, upper_bound // 2))):
            shorter = self.lengths[idx]
            longer = self.longest_within(upper_bound - shorter)
            if shorter + longer > lower_bound and (
                longer != shorter or len(self.pieces[shorter]) > 1
            ):
                best = (longer, shorter)
                lower_bound = shorter + longer
                if lower_bound == upper_bound:
                    break
        return best
