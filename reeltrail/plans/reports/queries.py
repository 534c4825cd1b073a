"""Queries for the individual activity reports and the job that saves them."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from reeltrail.jobs.activity import ReportStore, build_reports_from_files
from reeltrail.operators import reports
from reeltrail.sources.tables import activity_log, read_table
from reeltrail.storage import create_scratch_folder

REPORT_RUN_TIME = datetime(2025, 4, 21, 16, 5, tzinfo=timezone.utc)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in each activity column, including unparseable timestamps."""
    return reports.null_profile(activity_log(spark, data_dir))


def category_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count activity per movie category and event type."""
    return reports.category_activity(activity_log(spark, data_dir))


def hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count activity per UTC hour of the day and event type."""
    return reports.hourly_activity(activity_log(spark, data_dir))


def campaign_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count activity per campaign, source and medium."""
    return reports.campaign_performance(activity_log(spark, data_dir))


def top_activity_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent event type in each movie category."""
    return reports.rank_activity_per_category(activity_log(spark, data_dir))


def report_snapshot_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the category report as of every past run date and return all snapshots."""
    store = ReportStore(spark, create_scratch_folder(spark, "reports"))
    return store.backfill(activity_log(spark, data_dir), reports.CATEGORY_REPORT)
