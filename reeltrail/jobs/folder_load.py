"""Incrementally load CSV files from externally populated folders, each file exactly once."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, substr
from pyspark.sql.types import StructField, StructType

from reeltrail.functions.times import event_time
from reeltrail.schemas import TEXT, TIME, EventKind
from reeltrail.sources import csv_scan
from reeltrail.sources.batches import BATCH_COLUMN, BatchTable
from reeltrail.sources.listing import list_files
from reeltrail.storage import child, exists, materialize_with_metrics, resolve_uri

FILE_KEY_COLUMNS = ("folder", "file_name")
_LEDGER_SCHEMA = (
    "folder string, file_name string, size_bytes bigint, modified_at timestamp, status string, "
    "header array<string>"
)


class IncrementalFolderLoader:
    """Maintains a typed Parquet ``records`` table and a ``ledger`` of files under ``target``.

    Each run loads all files not yet in the ledger, of any name and size, as one batch. It writes
    their records first and their ledger rows last. If it fails in between, the next run reuses the
    batch ID and overwrites those records, so no file is lost or loaded twice. Files must be
    complete when they appear, because later modifications are not loaded.
    """

    def __init__(self, spark: SparkSession, target: str, kind: EventKind) -> None:
        self.spark, self.kind = spark, kind
        source_fields = [StructField(name, TEXT) for name in FILE_KEY_COLUMNS]
        time_field = StructField("event_time", TIME)
        event_fields = [
            time_field if field.name == "timestamp" else field for field in kind.schema
        ]
        self._records = BatchTable(
            spark, child(target, "records"), StructType(source_fields + event_fields)
        )
        self._ledger = BatchTable(spark, child(target, "ledger"), _LEDGER_SCHEMA)

    def run(self, folders: Mapping[str, str]) -> int:
        """Load new files from ``folders``, a name-to-path mapping, and return the file count."""
        listings = [
            self._list(*entry)
            for entry in folders.items()
            if exists(self.spark, entry[1])
        ]
        if not listings:
            return 0
        unprocessed_df = reduce(DataFrame.union, listings).join(
            self.ledger(), list(FILE_KEY_COLUMNS), "left_anti"
        )
        new_files_df, (file_count, total_cost) = materialize_with_metrics(
            unprocessed_df, count("*"), F.sum(csv_scan.scan_cost())
        )
        if file_count:
            batch_id = self._last_batch() + 1
            events_df = csv_scan.scan_events(
                csv_scan.deal_splits(new_files_df, total_cost),
                self.kind,
                keep=FILE_KEY_COLUMNS,
            )
            self._records.write(
                events_df.withColumn("event_time", event_time()), batch_id
            )
            probed_df = csv_scan.probe(csv_scan.deal(new_files_df, total_cost)).hint(
                "rebalance"
            )
            self._ledger.write(
                probed_df.withColumn("status", csv_scan.load_status(self.kind)),
                batch_id,
            )
        return file_count

    def ledger(self) -> DataFrame:
        """Return each file's size, modification time, ``header`` and `csv_scan.load_status`."""
        return self._ledger.read().drop(BATCH_COLUMN)

    def records(self) -> DataFrame:
        """Return the records of all files in the ledger, with the parsed ``event_time``."""
        records_df = self._records.read()
        return records_df.filter(
            col(BATCH_COLUMN).cast("long") <= self._last_batch()
        ).drop(BATCH_COLUMN)

    def contents(self) -> DataFrame:
        """Return all records with their ``status``, plus a null-padded row per file with none."""
        skipped_df = (
            self.ledger()
            .filter(col("status") != "loaded")
            .select(*FILE_KEY_COLUMNS, "status")
        )
        loaded_df = self.records().withColumn("status", lit("loaded"))
        return skipped_df.unionByName(loaded_df, allowMissingColumns=True)

    def _last_batch(self) -> int:
        return max(self._ledger.numbers(), default=-1)

    def _list(self, name: str, folder: str) -> DataFrame:
        """List a folder's files, keyed by relative path so that the folder can be moved."""
        prefix = child(resolve_uri(self.spark, folder), "")
        relative_path = substr("path", lit(len(prefix) + 1))
        return list_files(self.spark, folder).withColumns(
            dict(zip(FILE_KEY_COLUMNS, (lit(name), relative_path)))
        )
