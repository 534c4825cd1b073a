"""Helper for starting streaming queries with a ``foreachBatch`` sink."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from reeltrail.session import temporary_settings

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
# RocksDB keeps state off-heap, and changelog checkpointing uploads only each batch's changes.
_LARGE_STATE_SETTINGS = {
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start_stream(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    checkpoint_path: str,
    output_mode: str = "append",
    every: str | None = None,
    large_state: bool = False,
) -> StreamingQuery:
    """Call ``batch_handler`` with each micro-batch and its ID. Failed batches replay on restart.

    Args:
        every: The trigger interval, such as ``"1 minute"``. If omitted, the query processes all
            available data and stops.
        large_state: Use the RocksDB state store, unless the session already configures a provider.
    """
    spark = stream_df.sparkSession
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_path)
        .trigger(**trigger)
        .foreachBatch(batch_handler)
    )
    use_rocksdb = (
        large_state and spark.conf.get(_STATE_STORE_PROVIDER_KEY, None) is None
    )
    with temporary_settings(spark, _LARGE_STATE_SETTINGS if use_rocksdb else {}):
        return writer.start()
