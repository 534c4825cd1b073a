"""Erase users from landed CSV files so that later reports and scores exclude them."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, count, lit, when

from reeltrail.joins import lookup_join, semi_join
from reeltrail.operators.messages import decode
from reeltrail.schemas import ACTIVITY, QUARANTINE_SCHEMA
from reeltrail.sources.batches import BATCH_COLUMN, BatchTable
from reeltrail.sources.csv_scan import by_name, deal, deal_splits, scan_cells
from reeltrail.sources.csv_streams import CsvStream
from reeltrail.sources.landed_files import file_name
from reeltrail.sources.listing import list_files
from reeltrail.sources.task_files import TaskFiles
from reeltrail.storage import materialize, materialize_with_metrics, create_empty_df

_USER_ID_COLUMN = "user_id"


def erase_users(spark: SparkSession, folder: str, user_ids_df: DataFrame) -> DataFrame:
    """Delete the records of each ``user_id`` from the files under ``folder``, in place.

    Files of any name and size are scanned, including partially written ones. Only files with
    matching records are rewritten, each atomically and under its original name, so the next run
    completes an interrupted one. Downstream pipelines detect the changed files and correct their
    stored totals on their next run.

    Returns:
        The ``file_name`` and ``erased_records`` count of each rewritten file.
    """
    file_columns = ["path", "size_bytes"]
    splits_df = deal_splits(list_files(spark, folder, unfinished=True))
    file_users_df = scan_cells(
        splits_df, by_name([_USER_ID_COLUMN]), 1, file_columns
    ).toDF(_USER_ID_COLUMN, *file_columns)
    target_ids_df = user_ids_df.select(
        col(_USER_ID_COLUMN).cast("string").cast("binary").alias(_USER_ID_COLUMN)
    ).dropna()
    # Materialize first so that a retried task does not depend on files it has already rewritten.
    affected_files_df = materialize(
        semi_join(file_users_df, target_ids_df)
        .groupBy(*file_columns)
        .agg(
            collect_set(_USER_ID_COLUMN).alias("users"),
            count("*").alias("erased_records"),
        )
    )
    task_files = TaskFiles.of(spark)

    def rewrite_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, user_ids in zip(
                batch["path"].to_pylist(), batch["users"].to_pylist()
            ):
                with task_files.open(path) as stream:
                    csv_stream = CsvStream(stream)
                    task_files.replace(
                        path,
                        csv_stream.without(
                            csv_stream.header.index(_USER_ID_COLUMN), user_ids
                        ),
                    )
            yield batch.select(["path"])

    deal(affected_files_df).mapInArrow(rewrite_files, "path string").write.format(
        "noop"
    ).mode("overwrite").save()
    return affected_files_df.select(
        file_name(col("path")).alias("file_name"), "erased_records"
    )


def erase_users_from_quarantine(
    spark: SparkSession, folder: str, user_ids_df: DataFrame
) -> int:
    """Delete the users' messages from the quarantine in ``folder`` so a redrive cannot land them.

    Messages that are not JSON objects have no user ID and are retained. Only affected batches are
    rewritten. Returns the number of messages erased.
    """
    quarantine = BatchTable(spark, folder, QUARANTINE_SCHEMA)
    is_erased = col("gone").isNotNull()
    # Decoding with the lenient activity schema yields a string user ID for either event kind.
    quarantined_df = quarantine.read().withColumnRenamed("reason", "held")
    decoded_df = decode(quarantined_df, replace(ACTIVITY, sparse=True)).withColumn(
        "reason", col("held")
    )
    target_ids_df = user_ids_df.select(
        col(_USER_ID_COLUMN).cast("string"), lit(True).alias("gone")
    ).distinct()
    joined_df = lookup_join(decoded_df, target_ids_df, [_USER_ID_COLUMN], "left")
    flagged_df, (erased_count, affected_batches, nonempty_batches) = (
        materialize_with_metrics(
            joined_df.select(*QUARANTINE_SCHEMA.names, BATCH_COLUMN, "gone"),
            count("gone"),
            collect_set(when(is_erased, col(BATCH_COLUMN))),
            collect_set(when(~is_erased, col(BATCH_COLUMN))),
        )
    )
    if erased_count:
        writer = (
            flagged_df.filter(~is_erased & col(BATCH_COLUMN).isin(*affected_batches))
            .drop("gone")
            .write
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            folder, "overwrite", BATCH_COLUMN
        )
        for empty_batch_id in set(affected_batches) - set(nonempty_batches):
            create_empty_df(spark, QUARANTINE_SCHEMA).write.parquet(
                quarantine.folder(empty_batch_id), "overwrite"
            )
    return erased_count
