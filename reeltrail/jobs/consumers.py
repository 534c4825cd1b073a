"""Batch consumers that track their own offset for each topic partition and resume from it."""

from __future__ import annotations

from abc import ABC, abstractmethod
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit
from pyspark.sql.types import StructField, StructType

from reeltrail.functions.times import format_run_label
from reeltrail.operators.messages import accepted, rejected, decode_for_landing
from reeltrail.operators.offsets import Positions, committed_positions
from reeltrail.schemas import BIGINT, MESSAGE_SCHEMA, QUARANTINE_SCHEMA, TEXT, EventKind
from reeltrail.sources.archive import stream_archive
from reeltrail.sources.batches import BATCH_COLUMN, BatchTable
from reeltrail.sources.csv_folders import read_csv, write_csv
from reeltrail.sources.topics import Topic
from reeltrail.storage import (
    cached,
    child,
    partition_path,
    create_scratch_folder,
    create_small_df,
    repartition_for_parsing,
)
from reeltrail.streaming.runner import start_stream

_RUN_SUMMARY_SCHEMA = "partition_id bigint, resumed_from bigint, taken bigint, rejected bigint, new_position bigint"


class BatchConsumer(ABC):
    """Consumes a topic in numbered runs, each resuming from the last committed offsets.

    ``root`` contains ``events``, ``quarantine`` and ``positions``, each with one folder per run. A
    run commits its offsets last, and its ID is the last committed run ID plus one. If it fails
    before committing, the next run reuses the ID and overwrites the partial output. Committed rows
    are therefore never lost, duplicated or overwritten, regardless of failures and retries.
    """

    def __init__(self, spark: SparkSession, root: str, kind: EventKind) -> None:
        self.spark = spark
        self.kind = kind
        self.events_path = child(root, "events")
        self.accounts = BatchTable(spark, child(root, "positions"), _RUN_SUMMARY_SCHEMA)
        self.quarantine = BatchTable(
            spark, child(root, "quarantine"), QUARANTINE_SCHEMA
        )

    @abstractmethod
    def store(self, events_df: DataFrame, folder: str) -> None:
        """Overwrite ``folder`` with a run's decoded events, which carry offsets and a run label."""

    def positions(self) -> Positions:
        """Return the next offset to read for each partition."""
        return dict(
            self.accounts.newest().select("partition_id", "new_position").collect()
        )

    def adopt(self, commits_df: DataFrame, group_id: str) -> None:
        """Initialize offsets from a consumer group's latest commits, unless some already exist."""
        if not self.accounts.numbers():
            is_group_commit = (col("group_id") == group_id) & (
                col("topic") == self.kind.name
            )
            latest_df = committed_positions(commits_df.filter(is_group_commit))
            start_offsets = dict(
                latest_df.select("partition_id", "committed_offset").collect()
            )
            self._commit(0, start_offsets, start_offsets, {})

    def run(self, topic: Topic, run_time: datetime, limit: int | None = None) -> range:
        """Consume the backlog, or at most ``limit`` messages per partition, in a single run.

        Returns:
            A range containing the run ID, or an empty range if there was nothing to consume.
        """
        first_run_id = self._next_run()
        start_offsets = self.positions()
        end_offsets = (
            None if limit is None else topic.advance(self.spark, start_offsets, limit)
        )
        self._take(
            repartition_for_parsing(topic.read(self.spark, start_offsets, end_offsets)),
            run_time,
            start_offsets,
            end_offsets or {},
        )
        return range(first_run_id, self._next_run())

    def catch_up(self, archive_path: str, run_time: datetime, limit: int) -> range:
        """Stream an archived topic's backlog in runs of at most ``limit`` messages per partition.

        Returns:
            The range of run IDs.
        """
        first_run_id = self._next_run()
        offsets = dict(self.positions())
        query = start_stream(
            stream_archive(self.spark, archive_path, offsets, limit),
            lambda batch_df, _: offsets.update(
                self._take(batch_df, run_time, offsets, {})
            ),
            create_scratch_folder(self.spark, "catch-up"),
            every="0 seconds",
        )
        try:
            query.processAllAvailable()
        finally:
            query.stop()
        return range(first_run_id, self._next_run())

    def quarantined(self) -> DataFrame:
        """Return the quarantined messages of all committed runs, with their ``reason``."""
        return self._committed(self.quarantine.read())

    def _take(
        self,
        messages_df: DataFrame,
        run_time: datetime,
        start_offsets: Positions,
        end_offsets: Positions,
    ) -> Positions:
        """Write a run's messages, then commit the next offsets, advancing to any ``end_offsets``."""
        run_id = self._next_run()
        with cached(decode_for_landing(messages_df, self.kind)) as decoded_df:
            by_partition = decoded_df.groupBy("partition_id")
            stats = by_partition.agg(
                F.max("msg_offset"), count("*"), count("reason")
            ).collect()
            end_offsets = {row[0]: row[1] + 1 for row in stats} | end_offsets
            if end_offsets:
                events_df = accepted(decoded_df).withColumn(
                    "run_label", lit(format_run_label(run_time))
                )
                self.store(events_df, self._events_of(run_id))
                rejected_df = rejected(decoded_df).hint("rebalance")
                rejected_df.write.mode("overwrite").parquet(
                    self.quarantine.folder(run_id)
                )
                self._commit(
                    run_id,
                    start_offsets,
                    start_offsets | end_offsets,
                    {row[0]: row[2:] for row in stats},
                )
        return end_offsets

    def _commit(
        self,
        run_id: int,
        start_offsets: Positions,
        end_offsets: Positions,
        counts: dict,
    ) -> None:
        rows = [
            (
                partition,
                start_offsets.get(partition),
                *counts.get(partition, (0, 0)),
                end_offsets[partition],
            )
            for partition in end_offsets
        ]
        self.accounts.write(
            create_small_df(self.spark, rows, _RUN_SUMMARY_SCHEMA), run_id
        )

    def _next_run(self) -> int:
        return max(self.accounts.numbers(), default=0) + 1

    def _events_of(self, run_id: int) -> str:
        return partition_path(self.events_path, BATCH_COLUMN, str(run_id))

    def _committed(self, df: DataFrame) -> DataFrame:
        return df.filter(col(BATCH_COLUMN).cast("long") < self._next_run()).drop(
            BATCH_COLUMN
        )


class OffsetLanding(BatchConsumer):
    """Lands valid messages as CSV, for example to drain another consumer group's backlog."""

    _folders = (StructField("run_label", TEXT), StructField("partition_id", BIGINT))

    def store(self, events_df: DataFrame, folder: str) -> None:
        write_csv(events_df, folder, self.kind, [field.name for field in self._folders])

    def events(self) -> DataFrame:
        """Return all committed events, with the event kind's columns."""
        return self._committed(self._landed()).select(*self.kind.columns)

    def account(self, run_ids: range) -> DataFrame:
        """Summarize the given runs, with one row per run and partition that had messages.

        ``landed`` counts the records in the run's files, and ``remaining`` counts the messages
        consumed by later runs in ``run_ids``.
        """
        join_keys = ["run", "partition_id"]
        run_col = col(BATCH_COLUMN).cast("int").alias("run")
        landed_df = self._landed([self._events_of(run_id) for run_id in run_ids])
        landed_counts_df = landed_df.groupBy(run_col, "partition_id").agg(
            count("*").alias("landed")
        )
        summary_df = (
            self.accounts.read().withColumn("run", run_col).filter(col("taken") > 0)
        )
        backlog = F.sum("taken").over(
            Window.partitionBy("partition_id").orderBy(desc("run"))
        )
        return (
            summary_df.filter(
                (col("run") >= run_ids.start) & (col("run") < run_ids.stop)
            )
            .join(landed_counts_df, join_keys, "left")
            .fillna({"landed": 0})
            .withColumn("remaining", backlog - col("taken"))
            .select(
                *join_keys,
                "resumed_from",
                "landed",
                "rejected",
                "new_position",
                "remaining",
            )
        )

    def _landed(self, paths: list[str] | None = None) -> DataFrame:
        partition_fields = (StructField(BATCH_COLUMN, BIGINT), *self._folders)
        return read_csv(
            self.spark, self.events_path, self.kind, partition_fields, paths
        )


class EventStore(BatchConsumer):
    """Stores valid messages as Parquet, with their original values, partition and offset."""

    @property
    def schema(self) -> StructType:
        return StructType([*MESSAGE_SCHEMA[:2], *self.kind.log_schema])

    def store(self, events_df: DataFrame, folder: str) -> None:
        events_df.select(*self.schema.names).write.mode("overwrite").parquet(folder)

    def events(self) -> DataFrame:
        """Return all committed events, with ``partition_id``, ``msg_offset`` and ``run_label``."""
        return self._committed(
            BatchTable(self.spark, self.events_path, self.schema).read()
        )
