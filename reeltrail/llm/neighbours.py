"""Pair each document with the next document in id order."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    inline,
    lead,
    lit,
    octet_length,
    struct,
)

from reeltrail.llm.frames import column, text_or_empty
from reeltrail.llm.tasks import register_pickle_by_value
from reeltrail.storage import materialize_with_metrics, create_small_df

register_pickle_by_value(__name__)

_RUNS_SCHEMA = "doc_id long, text string, follower string, leads boolean"
_MAX_POSITION = 2**63 - 1


def with_next_text(
    docs: DataFrame,
    text: str = "text",
    doc_id: str = "doc_id",
    block_bytes: int = 2**25,
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``next_text`` in id order, wrapping from last to first.

    Adjacent rows with consecutive ids are paired within their partition, and only the first and
    last row of each such run are shuffled. In the worst case, every row is shuffled once.

    Null text is treated as empty, and texts are never truncated. Null ids sort last. Rows with the
    same id are ordered by text, and all are returned. Other columns are ignored, and empty input
    returns no rows.
    """
    rows = docs.select(
        column(doc_id).cast("long").alias("doc_id"), text_or_empty(text).alias("text")
    )
    num_rows, num_distinct_ids = rows.agg(count("*"), count_distinct("doc_id")).first()
    if num_rows != num_distinct_ids:
        return _pair_in_blocks(rows, block_bytes)
    runs = rows.mapInArrow(_pair_within_partition, _RUNS_SCHEMA)
    is_paired = col("follower").isNotNull()
    boundary_rows = runs.filter(col("leads") | ~is_paired).select(
        "doc_id", "text", is_paired.alias("paired")
    )
    boundary_pairs = (
        _pair_in_blocks(boundary_rows, block_bytes)
        .filter(~col("paired"))
        .drop("paired")
    )
    return boundary_pairs.union(runs.filter(is_paired).drop("leads"))


def _pair_within_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Add the next row's text where the ids are consecutive, and flag the first row of each run."""
    continues_run = False
    for batch, next_batch in pairwise(chain(batches, [None])):
        rows = pa.concat_batches(
            [batch, (batch if next_batch is None else next_batch).slice(0, 1)]
        )
        ids = rows["doc_id"].to_numpy()
        is_consecutive = (np.diff(ids) == 1) & (ids[1:] > ids[:-1])
        is_consecutive[-1] &= next_batch is not None
        next_texts = rows["text"].take(
            pa.array(np.arange(1, len(rows)), mask=~is_consecutive)
        )
        is_run_start = pa.array(~np.append(continues_run, is_consecutive[:-1]))
        continues_run = is_consecutive[-1]
        yield batch.append_column("follower", next_texts).append_column(
            "leads", is_run_start
        )


def _pair_in_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Pair rows within id-range blocks, copying each block's first row to the previous block."""
    rows, (total_bytes,) = materialize_with_metrics(
        docs, F.sum(octet_length("text") + 16)
    )
    num_blocks = (total_bytes or 0) // block_bytes + 2
    rows = rows.withColumn("place", coalesce("doc_id", lit(_MAX_POSITION)))
    quantiles = rows.approxQuantile(
        "place", [n / num_blocks for n in range(1, num_blocks)], 0.1 / num_blocks
    )
    splits = [float("-inf"), *sorted({0.0, *quantiles}), float("inf")]
    rows = Bucketizer(splits=splits, inputCol="place", outputCol="block").transform(
        rows
    )

    # This collects only one row per block, which is roughly one per task.
    block_starts = sorted(rows.groupBy("block").agg(F.min("place")).collect())
    prev_blocks = [
        (first_id, block_starts[n - 1][0])
        for n, (_, first_id) in enumerate(block_starts)
    ]
    prev_blocks = broadcast(
        create_small_df(docs.sparkSession, prev_blocks, "place long, host double")
    )
    block_assignments = array(
        struct(col("block"), lit(False).alias("guest")),
        struct(col("host").alias("block"), lit(True).alias("guest")),
    )
    replicated = rows.join(prev_blocks, "place", "left").select(
        *docs.columns, inline(block_assignments)
    )
    block_window = Window.partitionBy("block").orderBy(
        "guest", asc_nulls_last("doc_id"), "text"
    )
    return (
        replicated.filter(col("block").isNotNull())
        .repartition(num_blocks, "block")
        .withColumn("next_text", lead("text").over(block_window))
        .filter(~col("guest"))
        .select(*docs.columns, "next_text")
    )
