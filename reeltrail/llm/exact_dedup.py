"""Skew-safe exact deduplication using only built-in DataFrame functions.

Duplicates are aggregated in three stages: within each input partition, within a salt shared by a
few partitions, and across salts. Every stage groups by the digest *and* the full content, so the
digest only speeds up comparisons and a hash collision cannot merge different texts. Even a text
that makes up a third of the corpus is shuffled only once per partition, with its best row and its
count. Results are joined back to the rows with a salted join that excludes the text unless digests
collide.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    length,
    lit,
    monotonically_increasing_id,
    replace,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from reeltrail.functions.columns import digest
from reeltrail.llm.decisions import select_rows_by_key, with_row_key
from reeltrail.llm.frames import WHITESPACE, column, salted_join, text_or_empty
from reeltrail.storage import materialize


def without_white_space(text: Column) -> Column:
    """Remove spaces, tabs, line feeds, vertical tabs, form feeds and carriage returns."""
    for character in WHITESPACE:
        text = replace(text, lit(character))
    return text


def find_duplicate_groups(
    docs: DataFrame,
    text: str = "text",
    doc_id: str = "doc_id",
    normalise: Callable[[Column], Column] = without_white_space,
    digest_of: Callable[[Column], Column] = digest,
    partitions_per_salt: int = 16,
) -> DataFrame:
    """Group documents with identical normalised text and select one per group to keep.

    The row with the most code points in its original text is kept, with ties broken by smallest
    id, nulls first. Null text is treated as empty, and all blank texts form one group. Texts are
    compared in full regardless of length. Fully duplicated rows are each counted and returned, but
    only one row per group is marked ``kept``. Other columns are ignored, and empty input returns
    no rows.

    Args:
        partitions_per_salt: Number of input partitions that share a salt. A task receives a given
            text at most this many times in the second stage, and once per salt in the third.

    Returns:
        One row per input row, with ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
        ``digest``.
    """
    hashed_df = _with_content_digest(docs, text, doc_id, normalise, digest_of)
    groups_df = _aggregate_by_content(hashed_df, partitions_per_salt)
    join_keys = ["digest"]
    lookup_df = materialize(groups_df.drop("content"))
    # On a digest collision, add the content to the join key to keep different texts separate.
    if not lookup_df.groupBy("digest").count().filter(col("count") > 1).isEmpty():
        join_keys = ["digest", "content"]
        lookup_df = groups_df
    members_df = materialize(
        hashed_df.select(
            *join_keys, "member", monotonically_increasing_id().alias("row")
        )
    )

    # To avoid skew, only rows tied with the best on length and id share a window partition.
    is_best = col("member") == col("best")
    tiebreak_window = Window.partitionBy(
        *join_keys, when(~is_best, col("row"))
    ).orderBy("row")
    return salted_join(members_df, lookup_df, join_keys, salt_by="row").select(
        col("member.doc_id").alias("doc_id"),
        col("best.doc_id").alias("keep_id"),
        col("size").alias("group_size"),
        (is_best & (row_number().over(tiebreak_window) == 1)).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(
    docs: DataFrame,
    text: str = "text",
    doc_id: str = "doc_id",
    normalise: Callable[[Column], Column] = without_white_space,
    partitions_per_salt: int = 16,
) -> DataFrame:
    """Return the rows kept by `find_duplicate_groups`, with all their columns.

    Ids may be null or non-unique.
    """
    keyed_df, key_col = with_row_key(docs, doc_id, text)
    groups_df = _aggregate_by_content(
        _with_content_digest(keyed_df, text, key_col, normalise, xxhash64),
        partitions_per_salt,
    )
    return select_rows_by_key(
        keyed_df, key_col, keyed_df.select(key_col), groups_df.select("best.doc_id")
    )


def _with_content_digest(
    docs: DataFrame,
    text: str,
    doc_id: str,
    normalise: Callable[[Column], Column],
    digest_of: Callable[[Column], Column],
) -> DataFrame:
    """Return each row's normalised ``content``, its ``digest`` and a ``member`` sort key."""
    sort_key = struct(
        (-length(text_or_empty(text))).alias("rank"), column(doc_id).alias("doc_id")
    )
    normalised_df = docs.select(
        normalise(text_or_empty(text)).alias("content"), sort_key.alias("member")
    )
    return normalised_df.withColumn("digest", digest_of(col("content")))


def _aggregate_by_content(df: DataFrame, partitions_per_salt: int) -> DataFrame:
    """Return the ``best`` member and the group ``size`` for each distinct content."""
    # The first groupBy covers two stages: a partial aggregate per partition, then a final per salt.
    return (
        df.withColumn("salt", floor(spark_partition_id() / partitions_per_salt))
        .groupBy("digest", "salt", "content")
        .agg(F.min("member").alias("best"), count("*").alias("size"))
        .groupBy("digest", "content")
        .agg(F.min("best").alias("best"), F.sum("size").alias("size"))
    )
