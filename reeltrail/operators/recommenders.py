"""Recommend unseen movies from the nearest neighbours of the movies a user likes.

Both recommenders take ``pairs``: the materialized output of `compute_pair_points`, with at most
one row per user and catalogue movie. A user is a fan of a movie if the pair has positive points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    inline,
    isnull,
    lit,
    sequence,
    struct,
    when,
)

from reeltrail.functions import kernels
from reeltrail.joins import lookup_join, semi_join
from reeltrail.operators.cofans import find_nearest_movies
from reeltrail.operators.ranking import with_global_row_number, top_k
from reeltrail.operators.scoring import PAIR_KEYS
from reeltrail.session import get_shuffle_partitions
from reeltrail.storage import materialize

_WEIGHT_SCALE = 2**24


def recommend_by_cooccurrence(
    pairs: DataFrame, k: int = 10, num_neighbours: int = 20
) -> DataFrame:
    """Recommend movies by fan co-occurrence.

    A movie's neighbours are the ``num_neighbours`` movies that share the most fans with it. A
    candidate's ``strength`` sums these counts over the user's liked movies that have it as a
    neighbour.
    """
    return _top_k_unseen(
        pairs,
        find_nearest_movies(_filter_fans(pairs), kernels.overlap, num_neighbours),
        k,
    )


def recommend_item_based(
    pairs: DataFrame, k: int = 10, num_neighbours: int = 20
) -> DataFrame:
    """Recommend ``k`` movies to every fan using item-based collaborative filtering.

    Based on Deshpande and Karypis, "Item-based top-N recommendation algorithms" (2004). The model
    keeps each movie's top ``num_neighbours`` by shrunk cosine similarity, which avoids the
    popularity bias of raw counts. Short lists are padded with popular movies, which get a negative
    affinity.
    """
    neighbours = find_nearest_movies(
        _filter_fans(pairs), kernels.shrunk_cosine, num_neighbours
    )
    # Quantize weights to binary fractions so sums are exact and their order cannot affect ranks.
    quantized_similarity = ceil(col("likeness") * _WEIGHT_SCALE) / _WEIGHT_SCALE
    model = neighbours.withColumn("likeness", quantized_similarity)
    recommendations = materialize(_top_k_unseen(pairs, model, k).drop("rank"))
    ranked = top_k(
        recommendations.unionByName(_get_popular_fallbacks(pairs, recommendations, k)),
        ["user_id"],
        [desc("strength"), "movie_id"],
        k,
    )
    return ranked.select(
        "user_id", "rank", "movie_id", col("strength").alias("affinity")
    )


def backtest(recommendations: DataFrame, holdout_fans: DataFrame) -> DataFrame:
    """Compute the hit rate per ``rank``. A hit means the user later became a fan of the movie.

    ``movies`` counts the distinct movies recommended, so it is low if all users get the same ones.
    """
    outcomes = recommendations.join(
        holdout_fans.select(*PAIR_KEYS, "points"), list(PAIR_KEYS), "left"
    )
    rank_metrics = outcomes.groupBy("rank").agg(
        count("*").alias("recommendations"),
        count_distinct("movie_id").alias("movies"),
        count("points").alias("hits"),
    )
    return rank_metrics.withColumn("hit_rate", col("hits") / col("recommendations"))


def _filter_fans(pairs: DataFrame) -> DataFrame:
    return pairs.filter(col("points") > 0)


def _top_k_unseen(pairs: DataFrame, neighbours: DataFrame, k: int) -> DataFrame:
    """Return each user's top ``k`` unseen movies by summed similarity to their liked movies.

    Pairs are repartitioned by user before neighbours are exploded, so the exploded rows need no
    shuffle if the model is broadcast. Each pair also emits a null-strength row for its own movie
    to mark it as seen.
    """
    neighbour_list = collect_list(struct("other_id", col("likeness").alias("strength")))
    model = materialize(
        neighbours.groupBy("movie_id").agg(neighbour_list.alias("neighbours"))
    )
    pairs_by_user = pairs.repartition(
        get_shuffle_partitions(pairs.sparkSession), "user_id"
    )
    seen_marker = array(
        struct(col("movie_id").alias("other_id"), lit(None).alias("strength"))
    )
    contributions = when(col("points") > 0, concat(seen_marker, "neighbours"))
    candidates = (
        lookup_join(pairs_by_user, model, ["movie_id"], "left")
        .select("user_id", inline(coalesce(contributions, seen_marker)))
        .groupBy("user_id", col("other_id").alias("movie_id"))
        .agg(
            F.sum("strength").alias("strength"),
            count_if(isnull("strength")).alias("seen"),
        )
        .filter(col("seen") == 0)
    )
    ranked = top_k(candidates, ["user_id"], [desc("strength"), "movie_id"], k)
    return ranked.select("user_id", "rank", "movie_id", "strength")


def _get_popular_fallbacks(
    pairs: DataFrame, recommendations: DataFrame, k: int
) -> DataFrame:
    """Return popular unseen movies for each fan with fewer than ``k`` recommendations.

    For a user who has seen ``n`` movies, the ``n + k`` most popular include ``k`` unseen ones.
    """
    excluded_pairs = pairs.unionByName(
        recommendations.select(*PAIR_KEYS), allowMissingColumns=True
    )
    user_stats = excluded_pairs.groupBy("user_id").agg(
        (F.max("points") > 0).alias("is_fan"),
        count_if(isnull("points")).alias("found"),
        (count("points") + k).alias("depth"),
    )
    fallback_users = materialize(user_stats.filter(col("is_fan") & (col("found") < k)))
    fan_counts = pairs.groupBy("movie_id").agg(
        count_if(col("points") > 0).alias("fans")
    )
    popular_movies = materialize(
        with_global_row_number(fan_counts, [desc("fans"), "movie_id"])
    )
    positions = explode(sequence(lit(1), col("depth"))).alias("position")
    candidates = lookup_join(
        fallback_users.select("user_id", positions), popular_movies, ["position"]
    )
    return candidates.join(
        semi_join(excluded_pairs, fallback_users.select("user_id")),
        list(PAIR_KEYS),
        "left_anti",
    ).select(*PAIR_KEYS, (-col("position")).cast("double").alias("strength"))
