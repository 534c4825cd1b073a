"""Validate, read and compact the landed CSV files, and build typed views of the logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltrail.jobs import loading, upkeep
from reeltrail.operators import event_log
from reeltrail.schemas import ACTIVITY, INTERACTION, EventKind
from reeltrail.sources.tables import read_and_union_kinds, read_table
from reeltrail.storage import create_scratch_folder, repartition_for_parsing


def event_time_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the timestamp strings in both logs and derive the UTC hour and UTC+9 wire format."""
    return read_and_union_kinds(spark, data_dir, "log", event_log.parsed_times)


def combined_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the activity and interaction logs into one typed event table."""
    return event_log.union_event_logs(
        read_table(spark, data_dir, "activity_log"),
        read_table(spark, data_dir, "interaction_log"),
    )
