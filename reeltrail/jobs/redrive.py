"""Redrive messages quarantined only for missing keys, filling the missing fields with null."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, isnull, lit, when

from reeltrail.functions.times import format_run_label
from reeltrail.operators.messages import accepted, rejected, decode_for_landing
from reeltrail.sources.batches import BATCH_COLUMN
from reeltrail.sources.csv_folders import write_csv
from reeltrail.sources.staging import commit_staged_folder
from reeltrail.storage import (
    child,
    draft_folder,
    list_names,
    make_folder,
    materialize_with_metrics,
    partition_path,
)
from reeltrail.streaming.landing import Landing


def redrive(landing: Landing, run_time: datetime) -> int:
    """Move quarantined messages that pass lenient validation into a separate landing run.

    Only the quarantine is read, and existing landed files are not modified. Messages from batch
    ``n`` are committed atomically as batch ``-1 - n``, and only then removed from the quarantine.
    A retry after a failure detects the committed batches and does only the remaining work.

    Returns:
        The number of messages removed from the quarantine.
    """
    quarantined_df = landing.quarantine.read().withColumn(
        BATCH_COLUMN, col(BATCH_COLUMN).cast("long")
    )
    candidate_batches_df = (
        quarantined_df.filter(col("reason") == "missing_key")
        .select(BATCH_COLUMN)
        .distinct()
    )
    batch_ids = {batch_id for (batch_id,) in candidate_batches_df.collect()}
    if not batch_ids:
        return 0
    lenient_kind = replace(landing.kind, sparse=True)
    decoded_df, (recovered_count,) = materialize_with_metrics(
        decode_for_landing(
            quarantined_df.filter(col(BATCH_COLUMN).isin(batch_ids)).drop("reason"),
            lenient_kind,
        ),
        count_if(isnull("reason")),
    )
    pending_batch_ids = batch_ids - {-1 - batch_id for batch_id in landing.batches()}
    _write_recovered_events(
        landing,
        accepted(decoded_df).filter(col(BATCH_COLUMN).isin(pending_batch_ids)),
        format_run_label(run_time),
    )
    _rewrite_quarantine_batches(landing, rejected(decoded_df, BATCH_COLUMN), batch_ids)
    return recovered_count


def get_message_outcomes(landing: Landing) -> DataFrame:
    """Return each message's ``state``: ``landed``, ``recovered`` or ``quarantined``.

    Landed and recovered messages include their event columns.
    """
    quarantined_df = landing.quarantined().select(
        lit("quarantined").alias("state"), "partition_id", "msg_offset"
    )
    state = when(col(BATCH_COLUMN) < 0, "recovered").otherwise("landed").alias("state")
    events_df = landing.log_by_batch().select(state, *landing.kind.columns)
    return quarantined_df.unionByName(events_df, allowMissingColumns=True)


def _write_recovered_events(
    landing: Landing, events_df: DataFrame, run_label: str
) -> None:
    spark = landing.spark
    events_path = landing.events_path
    partition_columns = {
        BATCH_COLUMN: -1 - col(BATCH_COLUMN),
        "run_label": lit(run_label),
    }
    with draft_folder(spark, events_path) as staging_path:
        write_csv(
            events_df.withColumns(partition_columns),
            staging_path,
            landing.kind,
            list(partition_columns),
        )
        for name in list_names(spark, staging_path):
            if name.startswith(BATCH_COLUMN):
                commit_staged_folder(
                    spark, child(staging_path, name), child(events_path, name)
                )


def _rewrite_quarantine_batches(
    landing: Landing, messages_df: DataFrame, batch_ids: set[int]
) -> None:
    """Overwrite the quarantine partitions for ``batch_ids`` with ``messages_df``."""
    spark = landing.spark
    quarantine = landing.quarantine
    with draft_folder(spark, quarantine.root) as staging_path:
        messages_df.hint("rebalance", BATCH_COLUMN).write.partitionBy(
            BATCH_COLUMN
        ).parquet(staging_path)
        for batch_id in sorted(batch_ids):
            staged_partition = partition_path(staging_path, BATCH_COLUMN, str(batch_id))
            make_folder(spark, staged_partition)
            commit_staged_folder(spark, staged_partition, quarantine.folder(batch_id))
