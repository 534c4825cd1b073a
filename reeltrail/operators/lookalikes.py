"""Detect users who like nearly the same movies, such as duplicate accounts.

MinHash LSH banding (Leskovec, Rajaraman and Ullman, "Mining of Massive Datasets", chapter 3)
generates candidate pairs, which are then verified exactly. Identical movie sets are deduplicated
before both steps, so a large number of duplicates cannot skew a bucket.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    first,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from reeltrail.functions.columns import digest
from reeltrail.functions.kernels import minhash_bands
from reeltrail.joins import lookup_join
from reeltrail.session import get_shuffle_partitions
from reeltrail.storage import materialize

_CHUNK_SIZE = 256


def find_similar_users(
    fans: DataFrame,
    similarity: float = 0.6,
    min_movies: int = 10,
    recall: float = 0.99,
    hashes_per_band: int = 5,
) -> DataFrame:
    """Return pairs of users whose movie sets have at least the given Jaccard ``similarity``.

    There are no false positives. A pair exactly at the threshold is found with probability
    ``recall``, and a more similar pair with higher probability, independently of the other users.
    Users with fewer than ``min_movies`` movies are excluded. ``fans`` has one row per user and
    movie, so the catalogue size bounds the size of a set.

    Args:
        hashes_per_band: Each additional hash makes random collisions several times rarer, but
            requires more bands for the same recall. Five is suitable for up to about a million
            users; add one for each tenfold increase beyond that.
    """
    users = materialize(
        fans.groupBy("user_id")
        .agg(sort_array(collect_list("movie_id")).alias("movies"))
        .filter(size("movies") >= min_movies)
        .withColumn("set_id", digest(to_json("movies")))
    )
    movie_sets = materialize(
        users.groupBy("set_id").agg(
            F.min("user_id").alias("id"),
            first("movies").alias("movies"),
            F.count("*").alias("owners"),
        )
    )
    num_bands = compute_num_bands(similarity, recall, hashes_per_band)
    candidates = _find_candidate_pairs(
        movie_sets, similarity, num_bands, hashes_per_band
    )
    self_pairs = movie_sets.filter(col("owners") > 1).select(
        "id", col("id").alias("other")
    )
    set_lookup = movie_sets.select("id", "set_id", "movies", _num_chunks(col("owners")))
    overlap = col("shared_movies")
    matches = (
        candidates.unionByName(self_pairs)
        .join(set_lookup.toDF("id", "set_id", "movies", "chunks"), "id")
        .join(set_lookup.toDF("other", "other_set", "theirs", "other_chunks"), "other")
        .withColumn(
            "shared_movies", size(array_intersect("movies", "theirs")).cast("bigint")
        )
        .withColumn("similarity", overlap / (size("movies") + size("theirs") - overlap))
        .filter(col("similarity") >= similarity)
        .drop("movies", "theirs")
    )
    return _expand_to_user_pairs(matches, users, movie_sets)


def compute_num_bands(similarity: float, recall: float, hashes_per_band: int) -> int:
    """Return the number of LSH bands needed to reach ``recall`` for pairs at ``similarity``."""
    if similarity >= 1:
        return 1
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**hashes_per_band))


def _find_candidate_pairs(
    movie_sets: DataFrame, similarity: float, num_bands: int, hashes_per_band: int
) -> DataFrame:
    """Return distinct pairs of sets that share an LSH bucket and whose sizes allow a match."""

    @arrow_udf("array<bigint>")
    def band_keys(movie_hashes: pa.Array) -> pa.Array:
        return minhash_bands(movie_hashes, num_bands, hashes_per_band)

    bucket_keys = band_keys(transform("movies", lambda movie: xxhash64(movie)))
    signatures = movie_sets.repartition(
        get_shuffle_partitions(movie_sets.sparkSession)
    ).select(
        struct("id", size("movies").alias("size")).alias("member"),
        bucket_keys.alias("keys"),
    )
    pairs = _pair_within_buckets(
        materialize(signatures).select("member", explode("keys").alias("bucket"))
    )
    set_sizes = col("one.size"), col("other.size")
    candidates = pairs.filter(least(*set_sizes) / greatest(*set_sizes) >= similarity)
    return candidates.select(
        col("one.id").alias("id"), col("other.id").alias("other")
    ).distinct()


def _pair_within_buckets(members: DataFrame) -> DataFrame:
    """Generate all pairs within each bucket, first splitting skewed buckets into chunks by hash."""
    skewed_counts = members.groupBy("bucket").count().filter(col("count") > _CHUNK_SIZE)
    skewed_buckets = materialize(
        skewed_counts.select("bucket", _num_chunks(col("count")))
    )
    num_chunks = coalesce("chunks", lit(1))
    chunk = pmod(xxhash64("member.id"), num_chunks)
    partner = col("partner")
    replicated = (
        lookup_join(members, skewed_buckets, ["bucket"], "left")
        .withColumn("partner", _explode_range(num_chunks))
        .withColumns({"low": least(chunk, partner), "high": greatest(chunk, partner)})
    )
    tile_keys = ("bucket", "low", "high")
    return (
        replicated.repartition(get_shuffle_partitions(members.sparkSession), *tile_keys)
        .groupBy(*tile_keys)
        .agg(
            collect_list(when(chunk <= partner, col("member"))).alias("ones"),
            collect_list(when(chunk >= partner, col("member"))).alias("others"),
        )
        .select("*", explode("ones").alias("first"))
        .select("low", "high", "first", explode("others").alias("second"))
        .filter((col("low") < col("high")) | (col("first.id") < col("second.id")))
        .select(
            least("first", "second").alias("one"),
            greatest("first", "second").alias("other"),
        )
    )


def _expand_to_user_pairs(
    matches: DataFrame, users: DataFrame, movie_sets: DataFrame
) -> DataFrame:
    """Expand matched sets into user pairs, one pair of user chunks at a time to limit skew."""
    skewed_sets = movie_sets.filter(col("owners") > _CHUNK_SIZE).select(
        "set_id", _num_chunks(col("owners"))
    )
    chunk = pmod(xxhash64("user_id"), coalesce("chunks", lit(1))).alias("chunk")
    user_chunks = (
        lookup_join(users.select("set_id", "user_id"), skewed_sets, ["set_id"], "left")
        .groupBy("set_id", chunk)
        .agg(collect_list("user_id").alias("users"))
    )
    tile_keys = ("set_id", "chunk", "other_set", "other_chunk")
    left_user = col("user_id")
    right_user = col("other_user")
    return (
        matches.withColumn("chunk", _explode_range(col("chunks")))
        .join(user_chunks, ["set_id", "chunk"])
        .withColumn("other_chunk", _explode_range(col("other_chunks")))
        .join(
            user_chunks.toDF("other_set", "other_chunk", "others"),
            ["other_set", "other_chunk"],
        )
        .repartition(get_shuffle_partitions(matches.sparkSession), *tile_keys)
        .withColumn("user_id", explode("users"))
        .withColumn("other_user", explode("others"))
        .filter((col("set_id") != col("other_set")) | (left_user < right_user))
        .select(
            least(left_user, right_user).alias("user_a"),
            greatest(left_user, right_user).alias("user_b"),
            "shared_movies",
            "similarity",
        )
    )


def _num_chunks(member_count: Column) -> Column:
    return ceil(member_count / _CHUNK_SIZE).alias("chunks")


def _explode_range(count: Column) -> Column:
    return explode(sequence(lit(0), count - 1))
