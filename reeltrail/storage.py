"""Utilities for Hadoop file system paths and intermediate tables in shared storage."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reeltrail.session import is_local

# Characters that Spark percent-encodes in partition folder names.
_UNSAFE_PARTITION_CHARS = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_TASKS_PER_SPLIT = 8


def child(folder: str, *names: str) -> str:
    return "/".join([folder.rstrip("/"), *names])


def partition_path(root: str, column: str, value: str) -> str:
    """Return the partition path that ``partitionBy(column)`` writes to for ``value``."""
    escaped_value = _UNSAFE_PARTITION_CHARS.sub(
        lambda match: f"%{ord(match.group()):02X}", value
    )
    return child(root, f"{column}={escaped_value or _HIVE_DEFAULT_PARTITION}")


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def resolve_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of an existing path, resolving mount points."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.resolvePath(hadoop_path).toString()


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to ``target``, which must not already exist."""
    fs, hadoop_path = _get_fs_and_path(spark, target)
    if fs.exists(hadoop_path):
        raise FileExistsError(target)
    fs.mkdirs(hadoop_path.getParent())
    if not fs.rename(_get_fs_and_path(spark, source)[1], hadoop_path):
        raise OSError(f"could not move {source} to {target}")


@contextmanager
def draft_folder(spark: SparkSession, root: str) -> Iterator[str]:
    """Yield a new hidden staging path under ``root`` and delete anything left there on exit."""
    staging_path = child(root, f"_draft-{uuid.uuid4().hex}")
    try:
        yield staging_path
    finally:
        fs, hadoop_path = _get_fs_and_path(spark, staging_path)
        fs.delete(hadoop_path, True)


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, configured by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="reeltrail-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a scratch folder in shared storage that is deleted when the application exits."""
    folder = child(shared_folder(spark), f"{prefix}-{uuid.uuid4().hex}")
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage and read it back.

    The result has no lineage, survives executor loss, and gives the planner accurate size
    statistics.
    """
    return _write_table(df, create_scratch_folder(df.sparkSession, "table"))


def materialize_with_metrics(df: DataFrame, *metrics: Column) -> tuple[DataFrame, list]:
    """Materialize ``df`` and return it with the aggregate ``metrics`` computed over the result."""
    # An `Observation` would save a job, but in Spark 4.1 it makes the session unserializable,
    # which breaks any subsequent Spark ML model that has a training summary.
    materialized_df = materialize(df)
    return materialized_df, list(materialized_df.agg(*metrics).first())


class IterationCheckpointer:
    """Checkpoints an iterative computation to shared storage, retaining only the latest result."""

    def __init__(self) -> None:
        self._folder: str | None = None

    def write(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` before deleting the previous checkpoint, which it may depend on."""
        folder = create_scratch_folder(df.sparkSession, "pass")
        materialized_df = _write_table(df, folder)
        if self._folder:
            fs, hadoop_path = _get_fs_and_path(df.sparkSession, self._folder)
            fs.delete(hadoop_path, True)
        self._folder = folder
        return materialized_df


def _write_table(df: DataFrame, folder: str) -> DataFrame:
    path = child(folder, "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of the block."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def repartition_for_parsing(df: DataFrame) -> DataFrame:
    """Repartition a scan before expensive parsing, unless it has more splits than cores.

    For small inputs, Spark creates splits smaller than a Parquet row group, so a few tasks may
    receive all the rows. Large inputs are not shuffled.
    """
    num_splits = df.rdd.getNumPartitions()
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(min(num_cores, _TASKS_PER_SPLIT * num_splits))
        if 0 < num_splits <= num_cores
        else df
    )


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema_ddl: str
) -> DataFrame:
    """Create a single-partition DataFrame from driver rows, using Arrow to avoid Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(schema))
    return spark.createDataFrame(arrow_table, schema).coalesce(1)


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)
