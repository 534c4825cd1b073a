"""Streaming source for archived topics, with micro-batches bounded by offsets rather than files.

Spark's file source reads whole files, so it can neither start mid-partition nor split a large
file across micro-batches. This source supports both. It tracks one offset per topic partition,
and each task reads the rows of one Parquet row group that fall within the batch's offset ranges.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator
from functools import cached_property

import pyarrow as pa
import pyarrow.dataset as ds
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reeltrail.operators.offsets import Positions, batch_ends
from reeltrail.schemas import MESSAGE_SCHEMA
from reeltrail.sources.task_files import TaskFiles
from reeltrail.sources.topics import FileTopic
from reeltrail.storage import resolve_uri

# Pickle these classes by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Per-partition offsets in JSON form, with partition IDs as string keys.
Offsets = dict[str, int]

_EARLIEST_OFFSET = -(2**63)


def stream_archive(
    spark: SparkSession, path: str, start: Positions, limit: int
) -> DataFrame:
    """Stream archived messages from ``start``, at most ``limit`` per partition per micro-batch.

    Offsets are not contiguous, so a job first scans the partition and offset columns to find each
    batch's end offsets. Each trigger then advances by one batch. To resume, call this again with
    the offsets reached and use a new checkpoint.
    """
    ends = batch_ends(FileTopic(path).read(spark, start), limit)
    spark.dataSource.register(ArchiveSource)
    reader = spark.readStream.format(ArchiveSource.name()).options(
        archive=resolve_uri(spark, path),
        start=json.dumps(start),
        ends=json.dumps(ends),
        store_secrets=json.dumps(TaskFiles.of(spark).s3_options),
    )
    return reader.load()


class ArchiveSource(DataSource):
    """Python data source used by `stream_archive`."""

    @classmethod
    def name(cls) -> str:
        return "topic_archive"

    def schema(self) -> StructType:
        return MESSAGE_SCHEMA

    def streamReader(self, schema: StructType) -> ArchiveReader:
        task_files = TaskFiles(json.loads(self.options["store_secrets"]))
        start = json.loads(self.options["start"])
        ends = json.loads(self.options["ends"])
        return ArchiveReader(
            task_files, self.options["archive"], dict(sorted(start.items())), ends
        )


class ArchiveReader(DataSourceStreamReader):
    """Stream reader that advances from ``start`` through the batch end offsets in ``ends``.

    Each entry in ``ends`` lists only the partitions that advance in that batch.
    """

    def __init__(
        self, task_files: TaskFiles, path: str, start: Offsets, ends: list[Offsets]
    ) -> None:
        self.access = task_files
        self.path = path
        self.start = start
        self.ends = ends
        self.reached = start

    def initialOffset(self) -> Offsets:
        return self.start

    def latestOffset(self) -> Offsets:
        pending_ends = (
            end for end in self.ends if _get_offset_ranges(self.reached, end)
        )
        return dict(sorted((self.reached | next(pending_ends, {})).items()))

    def partitions(self, start: Offsets, end: Offsets) -> list[InputPartition]:
        if _get_offset_ranges(end, start):
            raise ValueError(
                "the checkpoint is ahead of the start positions; use a new one"
            )
        self.reached, predicate = end, _offset_range_filter(
            _get_offset_ranges(start, end)
        )
        fragments = [
            fragment
            for file in self._files
            for fragment in file.split_by_row_group(predicate)
        ]
        splits = [(fragment.path, fragment.row_groups[0].id) for fragment in fragments]
        return [InputPartition((*split, predicate)) for split in splits] or [
            InputPartition(None)
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        if partition.value is None:
            return
        path, row_group, predicate = partition.value
        filesystem = self.access.locate(self.path)[0]
        schema = to_arrow_schema(MESSAGE_SCHEMA)
        fragment = ds.ParquetFileFormat().make_fragment(
            path, filesystem, row_groups=[row_group]
        )
        for batch in fragment.to_batches(
            columns=schema.names, filter=predicate, use_threads=False
        ):
            yield batch.cast(schema)

    @cached_property
    def _files(self) -> list[ds.ParquetFileFragment]:
        filesystem, path = self.access.locate(self.path)
        return list(
            ds.dataset(path, filesystem=filesystem, format="parquet").get_fragments()
        )


def _get_offset_ranges(start: Offsets, end: Offsets) -> list[tuple[int, int, int]]:
    """Return ``(partition, start offset, end offset)`` for each non-empty offset range."""
    ranges = (
        (
            int(partition_id),
            start.get(partition_id, _EARLIEST_OFFSET),
            end[partition_id],
        )
        for partition_id in end
    )
    return [
        (partition_id, lower, upper)
        for partition_id, lower, upper in ranges
        if lower < upper
    ]


def _offset_range_filter(ranges: list[tuple[int, int, int]]) -> ds.Expression:
    if len(ranges) != 1:
        return (
            _offset_range_filter(ranges[::2]) | _offset_range_filter(ranges[1::2])
            if ranges
            else ds.scalar(False)
        )
    ((partition_id, lower, upper),), offset = ranges, ds.field("msg_offset")
    return (
        (ds.field("partition_id") == partition_id)
        & (offset >= lower)
        & (offset < upper)
    )
