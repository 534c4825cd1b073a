"""Build exact similarity edges between members of hash buckets of any size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    signum,
    struct,
    when,
    xxhash64,
)

from reeltrail.joins import lookup_join
from reeltrail.llm.components import EDGE_SCHEMA, UnionFind, connected_components
from reeltrail.llm.tasks import split_by_cost, concat_ranges, register_pickle_by_value
from reeltrail.session import get_shuffle_partitions
from reeltrail.storage import materialize

register_pickle_by_value(__name__)

# Takes a table of members and returns a vectorised similarity predicate over two row index arrays.
ComparatorFactory = Callable[[pa.Table], Callable[[np.ndarray, np.ndarray], np.ndarray]]

_PAIR_BATCH_SIZE = 2**16


def build_bucket_edges(
    members: DataFrame,
    comparator_factory: ComparatorFactory,
    chunk_size: int,
    direct_chunks: int = 16,
) -> DataFrame:
    """Return edges that connect all similar pairs in each ``bucket``, directly or transitively.

    ``members`` has long ``bucket`` and ``node`` columns, plus any the comparator reads. Buckets
    larger than ``chunk_size`` are hash-partitioned into chunks, and each pair of chunks is compared
    in its own tile, so no task holds an entire large bucket and no pair is missed. Tasks emit only
    spanning forests.

    Tiling replicates each member once per chunk, so buckets with more than ``direct_chunks`` chunks
    are first partitioned twice, independently. The two partitionings overlap at random and connect
    a cluster of similar members at linear cost. Only members outside the largest component are then
    compared with all the others. This takes more passes but yields the same components, and it pays
    off at smaller bucket sizes when comparisons are expensive.
    """
    bucket_sizes = members.groupBy("bucket").count().filter(col("count") > chunk_size)
    chunk_counts = materialize(
        bucket_sizes.select("bucket", ceil(col("count") / chunk_size).alias("chunks"))
    )
    sized_df = lookup_join(members, chunk_counts, ["bucket"], "left")
    num_chunks = coalesce("chunks", lit(1))
    other_chunk = col("other")
    own_chunk = pmod(xxhash64("node"), num_chunks)
    is_oversized = num_chunks > direct_chunks
    random_tile = xxhash64(
        "bucket", other_chunk, pmod(xxhash64("bucket", other_chunk, "node"), num_chunks)
    )
    tiled_df = sized_df.withColumn(
        "other", _explode_range(when(is_oversized, 2).otherwise(num_chunks))
    ).withColumns(
        {
            "tile": when(is_oversized, random_tile).otherwise(
                _tile_id(own_chunk, other_chunk)
            ),
            "side": when(is_oversized, 0).otherwise(_tile_side(own_chunk, other_chunk)),
        }
    )
    max_chunks = chunk_counts.agg(F.max("chunks")).first()[0] or 1
    edges = _build_tile_edges(
        tiled_df, members.columns, comparator_factory, full=max_chunks > 1
    )
    if max_chunks <= direct_chunks:
        return edges

    components = connected_components(edges)
    oversized_df = sized_df.filter(is_oversized).join(components, "node", "left")
    oversized_df = materialize(
        oversized_df.withColumn("parent", coalesce("parent", "node"))
    )
    pending_df = _build_pending_tiles(oversized_df, chunk_size)
    return components.unionByName(
        _build_tile_edges(pending_df, members.columns, comparator_factory, full=True)
    )


def _build_pending_tiles(oversized_df: DataFrame, chunk_size: int) -> DataFrame:
    """Build a tile for each chunk pair, unless both are in the bucket's core (largest component).

    Each ``node`` is replaced by its component's root, so already connected members are skipped.
    """
    component_sizes = oversized_df.groupBy("bucket", "parent").count()
    cores = materialize(
        component_sizes.groupBy("bucket")
        .agg(
            F.max(struct("count", "parent")).alias("core"), F.sum("count").alias("size")
        )
        .select(
            "bucket",
            col("core.parent").alias("core"),
            ceil(col("core.count") / chunk_size).alias("core_chunks"),
            ceil((col("size") - col("core.count")) / chunk_size).alias("open_chunks"),
        )
        .filter(col("open_chunks") > 0)
    )
    in_core = col("parent") == col("core")
    node_hash = xxhash64("node")
    open_chunks = col("open_chunks")
    core_chunks = col("core_chunks")
    other_chunk = col("other")
    own_chunk = when(in_core, open_chunks + pmod(node_hash, core_chunks)).otherwise(
        pmod(node_hash, open_chunks)
    )
    return (
        lookup_join(oversized_df, cores, ["bucket"])
        .withColumn(
            "other",
            _explode_range(
                when(in_core, open_chunks).otherwise(open_chunks + core_chunks)
            ),
        )
        .withColumns(
            {
                "tile": _tile_id(own_chunk, other_chunk),
                "side": _tile_side(own_chunk, other_chunk),
            }
        )
        .withColumn("node", col("parent"))
    )


def _tile_id(own_chunk: Column, other_chunk: Column) -> Column:
    return xxhash64(
        "bucket", least(own_chunk, other_chunk), greatest(own_chunk, other_chunk)
    )


def _tile_side(own_chunk: Column, other_chunk: Column) -> Column:
    return signum(own_chunk - other_chunk).cast("int")


def _explode_range(count: Column) -> Column:
    return explode(sequence(lit(0), count - 1))


def _build_tile_edges(
    tiled_df: DataFrame,
    columns: list[str],
    comparator_factory: ComparatorFactory,
    full: bool,
) -> DataFrame:
    """Connect similar members of each ``tile``, comparing ``side`` 0 with itself and -1 with 1.

    Set ``full`` when tiles are filled to the chunk size. Such tiles are compute-heavy but small in
    bytes, so the partition count is fixed to stop Spark from coalescing partitions by size.
    """

    def compute_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_tile(batches):
            yield _compare_within_tiles(table, comparator_factory)

    df = tiled_df.select(
        "tile", "side", *(name for name in columns if name != "bucket")
    )
    num_partitions = get_shuffle_partitions(df.sparkSession)
    partitioned_df = (
        df.repartition(num_partitions, "tile") if full else df.repartition("tile")
    )
    return partitioned_df.sortWithinPartitions("tile", "side").mapInArrow(
        compute_edges, EDGE_SCHEMA
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches sorted by tile so that no tile is split across batches."""
    buffered = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if buffered is None else pa.concat_tables([buffered, table])
        tile_ids = table["tile"].to_numpy()
        last_tile_start = int(np.searchsorted(tile_ids, tile_ids[-1]))
        buffered = table.slice(last_tile_start)
        if last_tile_start:
            yield table.slice(0, last_tile_start)
    if buffered is not None:
        yield buffered


def _compare_within_tiles(
    table: pa.Table, comparator_factory: ComparatorFactory
) -> pa.RecordBatch:
    """Compare each row with the later rows on its paired side, vectorised across all tiles.

    Rows are processed in rounds of 1, 4, 16, ... per side. The first few rows connect most of a
    cluster, so its other pairs are skipped, and the remaining pairs are compared in large batches.
    """
    tile_ids = table["tile"].to_numpy()
    sides = table["side"].to_numpy()
    is_similar = comparator_factory(table)
    base_keys = 3 * np.searchsorted(tile_ids, tile_ids)
    side_keys = base_keys + sides
    paired_keys = base_keys - sides
    ranks = np.arange(len(side_keys)) - np.searchsorted(side_keys, side_keys)
    starts = np.searchsorted(side_keys, paired_keys) + ranks + (sides >= 0)
    counts = np.searchsorted(side_keys, paired_keys, side="right") - starts
    union_find = UnionFind(table["node"].to_numpy())
    pending = np.flatnonzero(counts > 0)
    rank_limit = 1
    while len(pending):
        current = pending[ranks[pending] < rank_limit]
        pending = pending[ranks[pending] >= rank_limit]
        for batch in split_by_cost(current, counts[current], _PAIR_BATCH_SIZE):
            left = batch.repeat(counts[batch])
            right = concat_ranges(starts[batch], counts[batch])
            disconnected = union_find.apart(left, right)
            left = left[disconnected]
            right = right[disconnected]
            matched = is_similar(left, right)
            union_find.join(left[matched], right[matched])
        rank_limit = 4 * rank_limit + 1
    return union_find.links()
