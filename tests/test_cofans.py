"""Test tiled co-occurrence counts and root resolution against brute-force results."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, when

from reeltrail.functions import kernels
from reeltrail.operators.cofans import (
    resolve_roots,
    find_nearest_movies,
    find_top_k_candidate_pairs,
)
from reeltrail.session import temporary_settings
from tests.builders import df_from_tuples
from tests.comparison import assert_rows_equal

TILING_CONFIGS = {
    "few blocks": {},
    "more blocks for many fans": {"fans_per_tile": 150},
    "many blocks": {"movies_per_block": 5},
    "many blocks and fans": {"movies_per_block": 5, "fans_per_tile": 150},
}


@pytest.mark.parametrize("tiling", TILING_CONFIGS)
@pytest.mark.parametrize(
    "likeness", [kernels.overlap, kernels.jaccard, kernels.shrunk_cosine]
)
def test_nearest_movies_match_brute_force(spark, likeness, tiling):
    rng = random.Random(3)
    # The last three IDs sort differently by code point than by UTF-16 code unit.
    movies = [f"M{i}" for i in range(60)] + ["", "é", "\uffee", "🍿"]
    rows = {(rng.randrange(150), rng.choice(movies)) for _ in range(700)}
    rows |= {(-1, movie) for movie in movies} | {(user, "M0") for user in range(150)}
    fans_by_movie = defaultdict(set)
    for user, movie in rows:
        fans_by_movie[movie].add(user)

    expected = []
    for movie, fans in fans_by_movie.items():
        ranked = sorted(
            (
                -likeness(len(fans & other_fans), len(fans), len(other_fans)),
                other_movie,
                len(fans & other_fans),
            )
            for other_movie, other_fans in fans_by_movie.items()
            if other_movie != movie and len(fans & other_fans) >= 2
        )
        expected += [
            (movie, rank, *row[1:]) for rank, row in enumerate(ranked[:3], start=1)
        ]

    fans_df = df_from_tuples(spark, "user_id bigint, movie_id string", rows)
    # Use small Arrow batches so that tiles and a single user's rows span batch boundaries.
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}
    ):
        actual_df = find_nearest_movies(
            fans_df, likeness, k=3, at_least=2, **TILING_CONFIGS[tiling]
        )
        assert_rows_equal(
            actual_df.select("movie_id", "rank", "other_id", "shared_fans"), expected
        )


def test_candidate_pairs_stay_bounded_when_a_user_likes_every_movie(spark):
    num_movies, k = 600, 2
    user_id = when(col("id") < num_movies, -1).otherwise(col("id") % 1009)
    fans_df = spark.range(10 * num_movies).select(
        user_id.alias("user_id"),
        (col("id") % num_movies).cast("string").alias("movie_id"),
    )
    # 6000 fan rows at 200 per tile give 8 blocks. Without pruning there would be 179,700 pairs.
    pairs_df = find_top_k_candidate_pairs(
        fans_df, kernels.jaccard, k, 1, fans_per_tile=200, movies_per_block=2048
    )
    assert pairs_df.count() <= num_movies * k * 8


def test_resolves_roots_through_long_parent_chain(spark):
    chain = [(f"m{i:03d}", f"m{i + 1:03d}") for i in range(100)]
    edges = [*chain, ("m100", "m099"), ("alone", "alone")]
    roots_df = resolve_roots(
        df_from_tuples(spark, "movie_id string, parent string", edges)
    )
    assert_rows_equal(
        roots_df,
        [(movie, "alone" if movie == "alone" else "m099") for movie, _ in edges],
    )
