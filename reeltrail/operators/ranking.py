"""Top-k rankings and exact medians that avoid shuffling a large group into a single task."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from reeltrail.functions.times import whole
from reeltrail.storage import materialize, create_small_df


def top_k(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``rank``.

    Spark plans this filter as a window group limit on both sides of the shuffle, so no task sends
    more than ``k`` rows per group.
    """
    rank = row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= k)


def head(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the first ``n`` rows in order, with a 1-based ``position``, avoiding a full sort."""
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.select(
        row_number().over(Window.orderBy(*order_by)).alias("position"), "*"
    )


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add ``position``, a 1-based global row number ordered by ``order_by``.

    Each range partition is numbered in its own task. Only the partition sizes, one row per
    partition, are shuffled to a single task and broadcast.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    offset = F.sum("count").over(Window.orderBy("_range")) - col("count")
    offsets = (
        partitioned.groupBy("_range").count().select("_range", offset.alias("_before"))
    )
    local_row_number = row_number().over(
        Window.partitionBy("_range").orderBy(*order_by)
    )
    position = (col("_before") + local_row_number).alias("position")
    return partitioned.join(broadcast(offsets), "_range").select(position, *df.columns)


def zip_with_index(df: DataFrame) -> tuple[DataFrame, int]:
    """Return ``df`` with a 0-based ``number`` index, and its row count, without shuffling rows.

    The rows are materialized first, so indices are stable across retries. Only per-partition
    statistics are collected to the driver and broadcast.
    """
    partition_id = spark_partition_id()
    row_id = monotonically_increasing_id()
    materialized = materialize(
        df.withColumns({"_task": partition_id, "_place": row_id})
    )
    partition_stats = sorted(
        materialized.groupBy("_task").agg(F.min("_place"), count("*")).collect()
    )
    start_indices = list(accumulate((size for *_, size in partition_stats), initial=0))
    offsets = [
        (pid, start - min_id)
        for (pid, min_id, _), start in zip(partition_stats, start_indices)
    ]
    offsets_df = broadcast(
        create_small_df(df.sparkSession, offsets, "_task int, _shift bigint")
    )
    row_index = (col("_place") + col("_shift")).alias("number")
    return (
        materialized.join(offsets_df, "_task").select(row_index, *df.columns),
        start_indices[-1],
    )


def compute_median_duration(
    df: DataFrame, key: str, duration_col: str, step: timedelta
) -> DataFrame:
    """Compute the exact ``median`` of a microsecond duration column per key, ignoring nulls.

    Spark's built-in percentile holds all values for a key in one task. Instead, a histogram with
    bin width ``step`` locates the one or two bins containing the median, and only those are sorted.
    """
    value_counts = (
        df.filter(col(duration_col).isNotNull())
        .groupBy(key, duration_col)
        .agg(count("*").alias("n"))
        .withColumn("bar", whole(col(duration_col), step))
    )
    key_window = Window.partitionBy(key)
    median_bins = (
        value_counts.groupBy(key, "bar")
        .agg(F.sum("n").alias("n"))
        .withColumn("total", F.sum("n").over(key_window))
        .withColumn("below", F.sum("n").over(key_window.orderBy("bar")) - col("n"))
        .filter(_contains_median())
        .drop("n")
    )
    offset_in_bin = F.sum("n").over(
        Window.partitionBy(key, "bar").orderBy(duration_col)
    ) - col("n")
    return (
        value_counts.join(median_bins, [key, "bar"])
        .withColumn("below", col("below") + offset_in_bin)
        .filter(_contains_median())
        .groupBy(key)
        .agg(avg(duration_col).alias("median"))
    )


def _contains_median() -> Column:
    """Check whether ``n`` sorted values at offset ``below`` include a middle value of ``total``."""
    offset, total = col("below"), col("total")
    return (2 * offset <= total) & (2 * (offset + col("n")) >= total)
