"""Preference scores, their rankings, and the jobs that serve them."""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from reeltrail.operators import opinions, scoring
from reeltrail.sources.database import Database, generate_unique_name
from reeltrail.sources.tables import interaction_log, read_table
from reeltrail.storage import materialize, create_empty_df, create_scratch_folder

SCORING_RUN_TIME = datetime(2025, 4, 20, 16, tzinfo=timezone.utc)
LAST_LOGGED_RUN_TIME = datetime(2025, 4, 13, 16, tzinfo=timezone.utc)
LAST_LOGGED_DATE = "2025-04-14"

_log = logging.getLogger(__name__)


def event_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the click, like, rating and review signals for each interaction."""
    return scoring.compute_event_scores(interaction_log(spark, data_dir))


def score_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the four signals per user and movie."""
    return scoring.compute_score_components(interaction_log(spark, data_dir))


def preference_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all interactions into one score per user-movie pair, sorted by user and movie."""
    return scoring.compute_preference_scores(interaction_log(spark, data_dir)).orderBy(
        *scoring.PAIR_KEYS
    )


def score_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 scores, matching the preview logged by the scoring job."""
    return scoring.preview_scores(
        scoring.compute_preference_scores(interaction_log(spark, data_dir))
    )


def decayed_scores(
    spark: SparkSession, data_dir: str, as_of: datetime = LAST_LOGGED_RUN_TIME
) -> DataFrame:
    """Compute time-decayed user-movie scores at ``as_of``, using a one-week half-life."""
    return scoring.compute_decayed_scores(interaction_log(spark, data_dir), as_of)


def top_movies_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's ten highest-scoring movies."""
    return scoring.top_movies_per_user(interaction_log(spark, data_dir))


def category_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten movies by points in each category."""
    return scoring.category_leaderboard(interaction_log(spark, data_dir))


def user_category_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's category affinity and flag their top category."""
    return scoring.compute_category_affinity(interaction_log(spark, data_dir))


def superseded_opinions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each movie's score comes from superseded likes and ratings."""
    return opinions.superseded_opinions(interaction_log(spark, data_dir))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and the upper percentiles of each movie's scores."""
    return scoring.estimate_score_quantiles(
        scoring.compute_preference_scores(interaction_log(spark, data_dir))
    )
