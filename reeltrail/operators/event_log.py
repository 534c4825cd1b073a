"""Typed views of the ingested event logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from reeltrail.functions.times import event_time, hour_of_day, format_iso_timestamp
from reeltrail.schemas import ACTIVITY, INTERACTION, LOCAL_UTC_OFFSET, EventKind


def parsed_times(events: DataFrame, kind: EventKind) -> DataFrame:
    """Return each event's raw timestamp with its parsed value, UTC hour and UTC+9 ISO string."""
    parsed = events.select(
        lit(kind.name).alias("kind"),
        col("timestamp").alias("raw_text"),
        event_time().alias("event_time"),
    )
    timestamp = col("event_time")
    return parsed.withColumns(
        {
            "utc_hour": hour_of_day(timestamp),
            "local_text": format_iso_timestamp(timestamp, LOCAL_UTC_OFFSET),
        }
    )


def union_event_logs(activity: DataFrame, interactions: DataFrame) -> DataFrame:
    """Union the activity and interaction logs by column name, filling missing columns with null."""

    def normalize_log(events: DataFrame, kind: EventKind) -> DataFrame:
        return events.withColumns(
            {
                "kind": lit(kind.name),
                "user_id": col("user_id").cast("string"),
                "timestamp": event_time(),
            }
        )

    combined = normalize_log(activity, ACTIVITY).unionByName(
        normalize_log(interactions, INTERACTION), allowMissingColumns=True
    )
    columns = dict.fromkeys(
        ["kind", *ACTIVITY.columns, *INTERACTION.columns, "run_label"]
    )
    return combined.select(*columns).withColumnRenamed("timestamp", "event_time")
