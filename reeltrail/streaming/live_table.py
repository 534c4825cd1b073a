"""Base class for tables that are updated incrementally from a stream."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reeltrail.operators.messages import extract_valid_events
from reeltrail.schemas import EventKind
from reeltrail.sources.batches import BatchTable
from reeltrail.storage import child
from reeltrail.streaming.runner import start_stream


class LiveTable(ABC):
    """A Parquet table updated by a streaming query, stored with its checkpoint under ``root``.

    All state is kept in Spark's state store, so batches never read previously published output.
    Subclasses define the streaming transformation in `changes`. Each batch writes its output to a
    separate partition. By default, reads return the latest rows for each value of ``keys``.
    """

    kind: EventKind
    columns: str
    keys: tuple[str, ...]
    output_mode = "update"
    large_state = True

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.checkpoint_path = child(root, "checkpoint")
        self.table = BatchTable(spark, child(root, "table"), self.columns)

    @abstractmethod
    def changes(self, stream_df: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to `publish`."""

    def publish(self, changes_df: DataFrame, batch_id: int) -> None:
        self.table.write(changes_df, batch_id)

    def read(self) -> DataFrame:
        """Return the latest published snapshot of the table."""
        return self.table.latest(self.keys)

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query. Without ``trigger_interval``, process all available data and stop."""
        return start_stream(
            self.changes(stream_df),
            self._handle,
            self.checkpoint_path,
            self.output_mode,
            trigger_interval,
            self.large_state,
        )

    def follow(
        self, messages_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query on topic messages, skipping invalid ones (the landing job keeps them)."""
        return self.start(
            extract_valid_events(messages_df, self.kind), trigger_interval
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data and return the updated table."""
        self.start(stream_df).awaitTermination()
        return self.read()

    def _handle(self, changes_df: DataFrame, batch_id: int) -> None:
        if self.table.has(batch_id):
            # The batch was published just before an interruption. Replay it to commit its state.
            changes_df.write.format("noop").mode("overwrite").save()
        else:
            self.publish(changes_df, batch_id)
