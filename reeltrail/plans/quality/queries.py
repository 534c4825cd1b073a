"""Data quality checks on the landed logs."""

from __future__ import annotations

from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reeltrail.operators import campaigns, quality
from reeltrail.schemas import ACTIVITY
from reeltrail.sources.tables import activity_log, interaction_log, read_and_union_kinds

LOG_END_TIME = datetime(2025, 4, 14, tzinfo=timezone.utc)


def null_ratio_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null ratio of each activity column per run date."""
    return quality.null_ratio_by_day(activity_log(spark, data_dir), ACTIVITY)


def interaction_rule_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each interaction schema rule per run."""
    return quality.count_rule_violations(
        interaction_log(spark, data_dir), quality.build_interaction_rules()
    )


def relanded_rows_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's activity rows that are new, re-ingested or duplicated within the run."""
    return quality.relanded_rows(activity_log(spark, data_dir), ACTIVITY)


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile ingestion latency per event kind and run date."""
    return read_and_union_kinds(spark, data_dir, "log", quality.arrival_delays)


def hourly_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag spikes and drops in hourly activity volume relative to the preceding week."""
    return quality.detect_volume_anomalies(activity_log(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the users and movies that each account for at least 0.5% of all interactions."""
    return quality.find_heavy_hitters(
        interaction_log(spark, data_dir), ["user_id", "movie_id"]
    )


def missed_runs(
    spark: SparkSession, data_dir: str, as_of: datetime = LOG_END_TIME
) -> DataFrame:
    """List the gaps up to ``as_of`` in which scheduled runs landed no data, per event kind."""
    return read_and_union_kinds(
        spark, data_dir, "log", partial(quality.missed_runs, as_of=as_of)
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find case and whitespace variants that split groups in the activity reports."""
    columns = ["event_type", "page", "movie_category", *campaigns.UTM_COLUMNS]
    return quality.spelling_variants(activity_log(spark, data_dir), columns)


def movie_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's most frequent category in the interactions and the level of agreement."""
    return quality.movie_categories(interaction_log(spark, data_dir))
