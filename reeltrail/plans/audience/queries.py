"""Queries for audience, campaign and playback analytics."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from reeltrail.operators import attribution, audience, campaigns, playback
from reeltrail.sources.tables import activity_log

MODEL_CUTOFF = datetime(2025, 4, 7, tzinfo=timezone.utc)


def visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each visitor's activity, splitting on inactivity gaps over 30 minutes."""
    return audience.visitor_sessions(activity_log(spark, data_dir))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page-to-page transitions and exits."""
    return audience.page_transitions(activity_log(spark, data_dir))


def rolling_active_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact counts of new, daily, 7-day and 28-day active visitors per date."""
    return audience.rolling_active_visitors(activity_log(spark, data_dir))


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute week-by-week retention for each weekly visitor cohort."""
    return audience.weekly_retention(activity_log(spark, data_dir))


def campaign_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up metrics by campaign, source, medium and creative, with subtotals."""
    return campaigns.campaign_rollup(activity_log(spark, data_dir))


def approx_campaign_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each campaign's distinct visitors per day and over the trailing week."""
    return campaigns.estimate_campaign_reach(activity_log(spark, data_dir))


def campaign_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each campaign's funnel from ad click to play start and completion within a day."""
    return campaigns.campaign_funnel(activity_log(spark, data_dir))


def creative_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each creative converts to plays better than the rest of its campaign."""
    return campaigns.creative_comparison(activity_log(spark, data_dir))


def last_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each play to the visitor's last ad click within a 7-day lookback window."""
    return campaigns.last_touch_attribution(activity_log(spark, data_dir))


def source_removal_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each traffic source's removal effect: the completed plays lost without it."""
    return attribution.source_removal_effect(activity_log(spark, data_dir))


def movie_play_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's completion rate and median viewing time."""
    return playback.movie_play_completion(activity_log(spark, data_dir))


def play_completion_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = MODEL_CUTOFF
) -> DataFrame:
    """Train on plays before ``cutoff`` and predict the completion probability of later plays."""
    return playback.predict_completion_probability(
        activity_log(spark, data_dir), cutoff
    )


def peak_concurrent_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent plays per hour, which sets the required streaming capacity."""
    return playback.compute_peak_concurrency(
        playback.compute_play_intervals(activity_log(spark, data_dir))
    )
