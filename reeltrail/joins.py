"""Skew-resistant joins that measure the smaller side to decide whether to broadcast it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    sequence,
)
from pyspark.sql.types import NumericType

from reeltrail.functions.columns import all_of, hash_bucket

NUM_SALTS = 32
_BYTES_PER_FIELD = 16


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` fits ``spark.sql.autoBroadcastJoinThreshold``.

    This runs a Spark job. Pass a cached or materialized DataFrame, since it is evaluated here and
    again in the join.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    if threshold <= 0:
        return False
    field_sizes = (
        coalesce(octet_length(col(field.name).cast("string")), lit(0))
        for field in df.schema
        if not isinstance(field.dataType, NumericType)
    )
    (size_bytes,) = df.agg(
        F.sum(sum(field_sizes, lit(_BYTES_PER_FIELD * len(df.columns))))
    ).first()
    return (size_bytes or 0) <= threshold


def lookup_join(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    small: bool | None = None,
) -> DataFrame:
    """Join a large fact table to a much smaller lookup table, handling skewed join keys.

    The lookup table is broadcast if it fits. Otherwise the join is salted: each key's fact rows
    are spread over `NUM_SALTS` buckets, and the lookup rows are replicated to every bucket.

    Args:
        how: ``inner`` or ``left``.
        small: Precomputed `fits_broadcast` result, for callers that join the same table repeatedly.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a lookup is an inner or a left join, not {how!r}")
    if fits_broadcast(lookup_df) if small is None else small:
        return facts_df.join(broadcast(lookup_df), list(on), how)
    salted_df = facts_df.withColumn("_salt", hash_bucket(NUM_SALTS, *facts_df.columns))
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), lit(NUM_SALTS - 1)))
    )
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def semi_join(
    df: DataFrame, filter_df: DataFrame, small: bool | None = None
) -> DataFrame:
    """Left semi join ``df`` to ``filter_df`` on all ``filter_df`` columns, with null-safe equality.

    Args:
        small: Precomputed `fits_broadcast` result, for callers that join the same table repeatedly.
    """
    keys_df = filter_df.distinct()
    if fits_broadcast(filter_df) if small is None else small:
        keys_df = broadcast(keys_df)
    join_condition = all_of(
        col(name).eqNullSafe(col(f"_key_{name}")) for name in keys_df.columns
    )
    return df.join(
        keys_df.toDF(*(f"_key_{name}" for name in keys_df.columns)),
        join_condition,
        "left_semi",
    )
