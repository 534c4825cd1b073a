"""Readers for the input tables in a data folder, each stored as ``<name>.parquet``.

Explicit schemas avoid a schema inference job and allow empty tables to be read like any other.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reeltrail.schemas import (
    ACTIVITY,
    COMMIT_SCHEMA,
    FILE_SCHEMA,
    INTERACTION,
    EVENT_KINDS,
    MESSAGE_SCHEMA,
    EventKind,
)
from reeltrail.storage import child, repartition_for_parsing

SCHEMAS = {
    "activity_log": ACTIVITY.log_schema,
    "interaction_log": INTERACTION.log_schema,
    "activity_files": FILE_SCHEMA,
    "interaction_files": FILE_SCHEMA,
    "activity_topic": MESSAGE_SCHEMA,
    "interaction_topic": MESSAGE_SCHEMA,
    "offset_commits": COMMIT_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return child(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def activity_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "activity_log")


def interaction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "interaction_log")


def read_and_union_kinds(
    spark: SparkSession,
    data_dir: str,
    source_type: str,
    transform: Callable[[DataFrame, EventKind], DataFrame],
    parses: bool = False,
) -> DataFrame:
    """Transform each event kind's ``log``, ``files`` or ``topic`` table and union the results.

    Args:
        parses: Whether ``transform`` parses files or messages, and so benefits from
            `repartition_for_parsing`.
    """
    dfs_by_kind = {
        kind: read_table(spark, data_dir, f"{kind.name}_{source_type}")
        for kind in EVENT_KINDS
    }
    activity_df, interaction_df = (
        transform(repartition_for_parsing(df) if parses else df, kind)
        for kind, df in dfs_by_kind.items()
    )
    return activity_df.unionByName(interaction_df)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = 64 * 2**30
) -> DataFrame:
    """Read a table as a stream, with about ``batch_bytes`` of files per micro-batch."""
    # The file stream source requires a folder or a glob, but the table may be a single file.
    pattern = child(data_dir, f"{{{name}.parquet}}")
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    return reader.parquet(pattern)
