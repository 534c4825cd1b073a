"""A plain Parquet table partitioned by batch, with each batch committed atomically."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, rank
from pyspark.sql.types import StructType

from reeltrail.sources.staging import (
    get_committed_path,
    read_committed_partitions,
    staged,
)
from reeltrail.storage import exists, list_names, create_empty_df, partition_path

BATCH_COLUMN = "batch"


class BatchTable:
    """A table with the given ``columns``, stored in ``batch=...`` partitions under ``root``.

    Batch IDs are integers or strings. Retries treat a batch as committed if its partition exists.
    """

    def __init__(
        self, spark: SparkSession, root: str, columns: StructType | str
    ) -> None:
        self.spark, self.root = spark, root
        self.schema = (
            StructType.fromDDL(columns) if isinstance(columns, str) else columns
        )

    def folder(self, batch_id: int | str) -> str:
        return partition_path(self.root, BATCH_COLUMN, str(batch_id))

    def has(self, batch_id: int | str) -> bool:
        return exists(self.spark, get_committed_path(self.spark, self.folder(batch_id)))

    def write(self, df: DataFrame, batch_id: int | str) -> None:
        """Write ``df`` to the batch's partition, overwriting any existing rows."""
        with staged(self.spark, self.folder(batch_id)) as staging_path:
            df.select(*self.schema.names).write.parquet(staging_path)

    def read(self) -> DataFrame:
        """Read all committed batches, including ``batch`` as a string column."""
        schema = StructType(list(self.schema.fields)).add(BATCH_COLUMN, "string")
        return read_committed_partitions(self.spark, self.root, schema)

    def numbers(self) -> list[int]:
        """Return the batch IDs in ascending order. Requires numeric IDs."""
        return list_batch_ids(self.spark, self.root)

    def newest(self) -> DataFrame:
        """Read the batch with the highest ID."""
        batch_ids = self.numbers()
        if not batch_ids:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(self.folder(batch_ids[-1]))

    def latest(self, keys: Sequence[str]) -> DataFrame:
        """Return each key's rows from the latest batch containing it. Null keys compare equal."""
        if len(self.numbers()) < 2:
            return self.newest()
        batch_rank = rank().over(
            Window.partitionBy(*keys).orderBy(col(BATCH_COLUMN).cast("long").desc())
        )
        return (
            self.read()
            .withColumn(BATCH_COLUMN, batch_rank)
            .filter(col(BATCH_COLUMN) == 1)
            .drop(BATCH_COLUMN)
        )


def list_batch_ids(spark: SparkSession, root: str) -> list[int]:
    """Return the IDs of the ``batch=...`` partitions under ``root``, in ascending order."""
    name_parts = (name.partition("=") for name in list_names(spark, root))
    return sorted(
        int(batch_id) for column, _, batch_id in name_parts if column == BATCH_COLUMN
    )
