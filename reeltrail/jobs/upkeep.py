"""Maintenance jobs for raw data: compaction, quarantine and replay."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from reeltrail.operators.csv_files import typed_events
from reeltrail.operators.messages import decode, encode, rejected
from reeltrail.schemas import EventKind
from reeltrail.sources.landed_files import LandedFiles
from reeltrail.sources.topics import Topic
from reeltrail.storage import child, repartition_for_parsing


def compact(files: LandedFiles, kind: EventKind, output_path: str) -> DataFrame:
    """Rebuild the event kind's Parquet table from all landed files, partitioned by event date."""
    events_df = typed_events(files.events_by_name(kind), kind)
    table_path = child(output_path, f"{kind.name}_events")
    # Rebalancing writes one file per small partition and splits skewed ones across many tasks.
    writer = events_df.hint("rebalance", "event_date").write.partitionBy("event_date")
    writer.option("partitionOverwriteMode", "static").mode("overwrite").parquet(
        table_path
    )
    return (
        files.spark.read.schema(events_df.schema)
        .parquet(table_path)
        .select(*events_df.columns)
    )


def quarantine(
    messages_by_kind: Mapping[EventKind, DataFrame], output_path: str
) -> DataFrame:
    """Overwrite the quarantine table with the rejected messages, preserving their raw bytes."""
    rejected_df, *other_dfs = (
        rejected(decode(repartition_for_parsing(messages_df), kind)).withColumn(
            "topic", lit(kind.name)
        )
        for kind, messages_df in messages_by_kind.items()
    )
    for other_df in other_dfs:
        rejected_df = rejected_df.unionByName(other_df)
    table_path = child(output_path, "quarantined_messages")
    rejected_df.hint("rebalance").write.mode("overwrite").parquet(table_path)
    return rejected_df.sparkSession.read.schema(rejected_df.schema).parquet(table_path)


def publish(events_df: DataFrame, kind: EventKind, topic: Topic) -> None:
    """Send each event to ``topic`` as one keyless JSON message, for a replay or a backfill."""
    topic.write(encode(repartition_for_parsing(events_df), kind))


def replay(
    events_df: DataFrame, kind: EventKind, topic: Topic, checkpoint_path: str
) -> None:
    """Stream stored events to ``topic`` as in `publish`, resuming from the checkpoint, then stop.

    Delivery to a folder is exactly-once across restarts. Delivery to Kafka is at-least-once: the
    last batch before an interruption may be sent twice.
    """
    topic.write_stream(encode(events_df, kind), checkpoint_path).awaitTermination()
