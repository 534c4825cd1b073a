"""Staged writes that replace a table folder only once the new version is complete.

The new version is written to a hidden sibling staging folder and then renamed. The previous
version is first moved to ``_outgoing``, where readers can still find it if the swap is interrupted,
and is then archived under ``_replaced`` for rollback. Only one writer per table is supported at a
time. Renames are atomic on HDFS and mounted file systems; object stores copy the data instead.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reeltrail.storage import (
    child,
    draft_folder,
    exists,
    list_names,
    move,
    create_empty_df,
)

_OUTGOING, _REPLACED = "_outgoing", "_replaced"


@contextmanager
def staged(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a staging path that replaces ``folder`` if the block succeeds."""
    with draft_folder(spark, folder.rpartition("/")[0]) as staging_path:
        yield staging_path
        commit_staged_folder(spark, staging_path, folder)


def commit_staged_folder(spark: SparkSession, staging_path: str, folder: str) -> None:
    """Replace ``folder`` with a fully written ``staging_path``, completing any interrupted swap."""
    root, _, name = folder.rpartition("/")
    outgoing_path = child(root, _OUTGOING, name)

    def archive_outgoing() -> None:
        if exists(spark, outgoing_path):
            move(spark, outgoing_path, child(root, _REPLACED, uuid.uuid4().hex, name))

    if exists(spark, folder):
        archive_outgoing()
        move(spark, folder, outgoing_path)
    move(spark, staging_path, folder)
    archive_outgoing()


def get_committed_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest committed version of ``folder``."""
    root, _, name = folder.rpartition("/")
    outgoing_path = child(root, _OUTGOING, name)
    return (
        outgoing_path
        if not exists(spark, folder) and exists(spark, outgoing_path)
        else folder
    )


def read_committed_partitions(
    spark: SparkSession, root: str, schema: StructType
) -> DataFrame:
    """Read the latest committed version of each partition under ``root`` into one DataFrame."""
    if not exists(spark, root):
        return create_empty_df(spark, schema)
    df = spark.read.schema(schema).parquet(root)
    outgoing_path = child(root, _OUTGOING)
    for name in list_names(spark, outgoing_path):
        if not exists(spark, child(root, name)):
            reader = spark.read.schema(schema).option("basePath", outgoing_path)
            df = df.unionByName(reader.parquet(child(outgoing_path, name)))
    return df.select(*schema.names)
