"""Similarity, segmentation and recommendation queries based on preference scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reeltrail.operators import (
    cofans,
    lookalikes,
    propagation,
    recommenders,
    scoring,
    segments,
)
from reeltrail.sources.tables import interaction_log
from reeltrail.storage import materialize

HOLDOUT_START_DATE = "2025-04-08"


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each movie's ten most similar movies by fan overlap."""
    return cofans.find_similar_movies(
        materialize(scoring.fans(interaction_log(spark, data_dir)))
    )


def movie_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster movies by linking each to its nearest neighbour."""
    return cofans.cluster_movies(
        materialize(scoring.fans(interaction_log(spark, data_dir)))
    )


def movie_graph_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank movies by centrality in the bipartite graph of users and the movies they like."""
    return propagation.movie_graph_rank(scoring.fans(interaction_log(spark, data_dir)))


def adjusted_movie_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute movie ratings adjusted for rater bias and small sample sizes."""
    return propagation.adjusted_movie_ratings(interaction_log(spark, data_dir))


def approx_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of users with highly similar sets of liked movies."""
    return lookalikes.find_similar_users(scoring.fans(interaction_log(spark, data_dir)))


def user_taste_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into eight segments by the categories they interact with."""
    return segments.cluster_users_by_taste(interaction_log(spark, data_dir))


def neighbour_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unseen movies per user by co-occurrence with the movies they like."""
    pair_points_df = materialize(
        scoring.compute_pair_points(interaction_log(spark, data_dir))
    )
    return recommenders.recommend_by_cooccurrence(pair_points_df)


def learned_recommendations(
    spark: SparkSession, data_dir: str, holdout_start: str = HOLDOUT_START_DATE
) -> DataFrame:
    """Train on runs before ``holdout_start`` and recommend ten unseen movies per fan."""
    train_df = interaction_log(spark, data_dir).filter(col("run_label") < holdout_start)
    return recommenders.recommend_item_based(
        materialize(scoring.compute_pair_points(train_df))
    )


def recommendation_backtest(
    spark: SparkSession, data_dir: str, holdout_start: str = HOLDOUT_START_DATE
) -> DataFrame:
    """Build co-occurrence recommendations as of ``holdout_start`` and count holdout hits."""
    log_df = interaction_log(spark, data_dir)
    is_training = col("run_label") < holdout_start
    pair_points_df = materialize(
        scoring.compute_pair_points(log_df.filter(is_training))
    )
    recommendations_df = recommenders.recommend_by_cooccurrence(pair_points_df)
    return recommenders.backtest(
        recommendations_df, scoring.fans(log_df.filter(~is_training))
    )


def rating_prediction(
    spark: SparkSession, data_dir: str, holdout_start: str = HOLDOUT_START_DATE
) -> DataFrame:
    """Train on runs before ``holdout_start`` and predict the ratings in the holdout runs."""
    log_df = interaction_log(spark, data_dir)
    is_training = col("run_label") < holdout_start
    actual_ratings_df = propagation.aggregate_pair_ratings(
        log_df.filter(~is_training)
    ).select(*scoring.PAIR_KEYS, (col("stars") / col("ratings")).alias("actual_rating"))
    return propagation.predict_ratings(log_df.filter(is_training), actual_ratings_df)
