"""Movie similarity by shared fans: exact co-occurrence counts, nearest neighbours and clusters.

The co-occurrence matrix is the Gram matrix of the user-by-movie matrix. A self-join on the user
would emit every pair of movies that a user likes, and a shared account would skew a single task.
Instead, movies are hashed into blocks, and each pair of blocks forms a tile. A task streams a
tile's fans, in user order, into one matrix of bounded size. Its counts are then final, so it emits
only top-k candidates: about ``k`` pairs per movie and block, regardless of input size.
"""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    row_number,
    sequence,
    shiftright,
    struct,
    when,
)

from reeltrail.functions.columns import hash_bucket
from reeltrail.functions.kernels import SimilarityFn, jaccard, rank_shared_fans
from reeltrail.joins import lookup_join
from reeltrail.operators.ranking import top_k
from reeltrail.session import get_shuffle_partitions
from reeltrail.storage import materialize

MOVIES_PER_BLOCK = 2048
FANS_PER_TILE = 2_000_000
_MIN_BLOCKS = 4
_PAIR_SCHEMA = "movie_id string, fans bigint, other_id string, other_fans bigint"


def find_nearest_movies(
    fans: DataFrame,
    similarity_fn: SimilarityFn,
    k: int,
    at_least: int = 1,
    fans_per_tile: int = FANS_PER_TILE,
    movies_per_block: int = MOVIES_PER_BLOCK,
) -> DataFrame:
    """Return each movie's ``k`` most similar movies among those sharing ``at_least`` fans.

    ``fans`` has one row per user and movie. It is scanned twice, so pass a materialized table. The
    result has ``movie_id``, ``rank``, ``other_id``, ``shared_fans`` and ``likeness`` (the
    similarity score). Ties are broken by the smaller id.
    """
    pairs = find_top_k_candidate_pairs(
        fans, similarity_fn, k, at_least, fans_per_tile, movies_per_block
    )
    score = similarity_fn(col("shared_fans"), col("fans"), col("other_fans")).alias(
        "likeness"
    )
    reversed_pair = struct(
        col("other_id").alias("movie_id"), col("movie_id").alias("other_id")
    )
    symmetric_pairs = inline(array(struct("movie_id", "other_id"), reversed_pair))
    scored = pairs.select(symmetric_pairs, "shared_fans", score)
    return top_k(scored, ["movie_id"], [desc("likeness"), "other_id"], k)


def find_top_k_candidate_pairs(
    fans: DataFrame,
    similarity_fn: SimilarityFn,
    k: int,
    at_least: int,
    fans_per_tile: int,
    movies_per_block: int,
) -> DataFrame:
    """Return the distinct pairs that rank in the top ``k`` for either movie within their tile.

    The block count is large enough to keep a block to about ``movies_per_block`` movies, which
    bounds a task's matrix, and the average tile to about ``fans_per_tile`` rows before replication.
    """
    fan_counts = materialize(fans.groupBy("movie_id").agg(count("*").alias("fans")))
    num_movies, total_fans = fan_counts.agg(
        count("*"), coalesce(F.sum("fans"), lit(0))
    ).first()
    blocks_for_fans = min(
        num_movies, math.ceil(math.sqrt(2 * total_fans / fans_per_tile))
    )
    num_blocks = max(
        _MIN_BLOCKS, math.ceil(num_movies / movies_per_block), blocks_for_fans
    )
    # Assign slots in id order so that a tile breaks ties the same way as the final ranking.
    slot = row_number().over(Window.partitionBy("block").orderBy("movie_id")) - 1
    movie_slots = materialize(
        fan_counts.withColumn("block", hash_bucket(num_blocks, "movie_id")).withColumn(
            "slot", slot
        )
    )
    (max_slot,) = movie_slots.agg(F.max("slot")).first()
    rank_tiles = partial(
        rank_shared_fans,
        width=(max_slot or 0) + 1,
        cut=(similarity_fn, at_least, k),
        rows_at_once=fans_per_tile // 2,
    )
    tiles = _replicate_to_tiles(
        lookup_join(fans.select("user_id", "movie_id"), movie_slots, ["movie_id"]),
        num_blocks,
    )
    return tiles.mapInArrow(rank_tiles, f"{_PAIR_SCHEMA}, shared_fans bigint")


def find_similar_movies(fans: DataFrame, k: int = 10, at_least: int = 2) -> DataFrame:
    """Return each movie's top ``k`` by Jaccard similarity among those sharing ``at_least`` fans."""
    return find_nearest_movies(fans, jaccard, k, at_least).select(
        "movie_id",
        "rank",
        col("other_id").alias("similar_movie_id"),
        "shared_fans",
        col("likeness").alias("similarity"),
    )


def cluster_movies(fans: DataFrame) -> DataFrame:
    """Label each connected component of the nearest-neighbour graph with its smallest movie id."""
    edges = find_similar_movies(fans, k=1).select(
        "movie_id", col("similar_movie_id").alias("parent")
    )
    movies = fans.select("movie_id").distinct().join(edges, "movie_id", "left")
    roots = resolve_roots(movies.withColumn("parent", coalesce("parent", "movie_id")))
    clusters = roots.groupBy("root").agg(
        F.min("movie_id").alias("cluster_id"), count("*").alias("cluster_size")
    )
    return roots.join(clusters, "root").select("movie_id", "cluster_id", "cluster_size")


def resolve_roots(edges: DataFrame) -> DataFrame:
    """Return the ``root`` of each ``movie_id`` by following its ``parent`` pointers.

    Similarity is symmetric and ties are broken by id, so every chain ends in a movie without a
    neighbour or in a two-node cycle, whose smaller id is the root. Pointer jumping runs until
    convergence, which takes a logarithmic number of iterations for any chain.
    """
    edges = materialize(edges)
    is_mutual = col("onward") == col("movie_id")
    parent = when(is_mutual, least("movie_id", "parent")).otherwise(col("parent"))
    edges = _with_grandparent(edges).select("movie_id", parent.alias("parent"))
    while True:
        ancestors = materialize(_with_grandparent(edges))
        edges = ancestors.select("movie_id", col("onward").alias("parent"))
        if ancestors.filter(col("onward") != col("parent")).isEmpty():
            return edges.withColumnRenamed("parent", "root")


def _replicate_to_tiles(fans: DataFrame, num_blocks: int) -> DataFrame:
    """Replicate each fan row to the tiles that include its movie's block, sorted by tile and user.

    Above ``_MIN_BLOCKS`` blocks, a row is paired only with blocks in which the user has a movie.
    This caps replication at the user's movie count, and a popular movie's tiles receive only the
    fans it shares with the other block.
    """
    block, partner = col("block"), col("partner")
    if num_blocks > _MIN_BLOCKS:
        partner_blocks = collect_set(block).over(Window.partitionBy("user_id"))
    else:
        partner_blocks = sequence(lit(0), lit(num_blocks - 1))
    low = least(block, partner)
    high = greatest(block, partner)
    tile_id = shiftright(high.cast("bigint") * (high + 1), 1) + low
    num_partitions = min(
        num_blocks * (num_blocks + 1) // 2,
        2 * get_shuffle_partitions(fans.sparkSession),
    )
    return (
        fans.withColumn("partners", partner_blocks)
        .withColumn("partner", explode("partners"))
        .select(
            tile_id.alias("tile"),
            *(name for name in fans.columns if name != "block"),
            (block <= partner).alias("left"),
            (block >= partner).alias("right"),
        )
        .repartitionById(num_partitions, (col("tile") % num_partitions).cast("int"))
        .sortWithinPartitions("tile", "user_id")
    )


def _with_grandparent(edges: DataFrame) -> DataFrame:
    """Add each movie's grandparent as the ``onward`` column."""
    return edges.join(
        edges.select("movie_id", "parent").toDF("parent", "onward"), "parent"
    )
