"""Streaming queries that update each live table from all available source data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reeltrail.sources.tables import stream_table
from reeltrail.storage import create_scratch_folder
from reeltrail.streaming import activity, interactions
from reeltrail.streaming.live_table import LiveTable


def stream_running_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the null profile and the three activity reports."""
    return _run_available_now(spark, data_dir, "activity_log", activity.RunningReports)


def stream_campaign_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each campaign's clicks and plays in hourly tumbling windows."""
    return _run_available_now(spark, data_dir, "activity_log", activity.CampaignWindows)


def stream_trending_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the ten most played movies in each 24-hour sliding window."""
    return _run_available_now(spark, data_dir, "activity_log", activity.TrendingMovies)


def stream_ad_play_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each ad click to a play of the same movie within the next 30 minutes."""
    return _run_available_now(spark, data_dir, "activity_log", activity.AdPlayMatches)


def stream_running_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the preference scores."""
    return _run_available_now(
        spark, data_dir, "interaction_log", interactions.RunningScores
    )


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each user's sessions and their point totals."""
    return _run_available_now(
        spark, data_dir, "interaction_log", interactions.UserSessions
    )


def stream_latest_opinions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest like and rating for each user-movie pair."""
    return _run_available_now(
        spark, data_dir, "interaction_log", interactions.LatestOpinions
    )


def stream_retry_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate retried interaction messages."""
    return _run_available_now(
        spark, data_dir, "interaction_topic", interactions.RetryDeduplicator
    )


def _run_available_now(
    spark: SparkSession, data_dir: str, source: str, table_cls: type[LiveTable]
) -> DataFrame:
    table = table_cls(spark, create_scratch_folder(spark, "live"))
    return table.catch_up(stream_table(spark, data_dir, source))
