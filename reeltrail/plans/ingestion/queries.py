"""Queries that land, publish and inspect the activity and interaction topics."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import octet_length

from reeltrail.jobs import redrive, upkeep
from reeltrail.jobs.consumers import OffsetLanding
from reeltrail.operators import messages
from reeltrail.schemas import ACTIVITY, INTERACTION, EVENT_KINDS, EventKind
from reeltrail.sources.tables import (
    read_and_union_kinds,
    read_table,
    stream_table,
    table_path,
)
from reeltrail.storage import create_scratch_folder


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid messages from both topics and list them with their rejection reason."""
    topics = {
        kind: read_table(spark, data_dir, f"{kind.name}_topic") for kind in EVENT_KINDS
    }
    quarantined_df = upkeep.quarantine(
        topics, create_scratch_folder(spark, "quarantine")
    )
    payload_bytes = octet_length("payload").alias("payload_bytes")
    return quarantined_df.select(
        "topic", "partition_id", "msg_offset", "reason", payload_bytes
    )


def message_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each topic's JSON keys to detect schema drift before it breaks ingestion."""
    return read_and_union_kinds(
        spark, data_dir, "topic", messages.key_profile, parses=True
    )


def _resolve_run_time(run_time: datetime | None) -> datetime:
    return run_time or datetime.now(timezone.utc)
