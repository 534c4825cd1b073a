"""DataFrame helpers shared by the corpus operators. None of them runs Python on executors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract,
    shiftrightunsigned,
    translate,
    xxhash64,
)

from reeltrail.functions.columns import hash_bucket
from reeltrail.joins import NUM_SALTS
from reeltrail.session import get_shuffle_partitions

WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def column(name: str) -> Column:
    """Reference a column by its literal name, quoted so that dots are not read as nested fields."""
    return col("`" + name.replace("`", "``") + "`")


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(column(name).cast("string"), lit(""))


def ascii_lower(text: Column) -> Column:
    return translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, or an empty string if there is none.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``.
    """
    return ascii_lower(regexp_extract(coalesce(url, lit("")), r"://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """Extract the path from the host up to ``?`` or ``#``, or an empty string if there is none."""
    return regexp_extract(coalesce(url, lit("")), r"://[^/?#]*([^?#]*)", 1)


def hash_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic, uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / lit(float(2**53))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with any column of ``df``."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Return a deterministic sample of at most ``max_rows`` rows, chosen by hashing ``key``."""
    sample_hash = hash_uniform(column(key))
    # Filter first so that each partition does not send its own ``max_rows`` rows to the limit.
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return df.filter(sample_hash < fraction).orderBy(sample_hash).limit(max_rows)


def salted_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``fact_df`` to ``lookup_df``, salting the join key to handle skew.

    Fact rows with the same key are distributed across tasks by hashing ``salt_by``. Each lookup
    row is replicated only to the salts that occur for its key, so a large lookup table of mostly
    rare keys barely grows. ``fact_df`` is read twice and should be materialized first.
    """
    num_salts = max(NUM_SALTS, get_shuffle_partitions(fact_df.sparkSession))
    salted_df = fact_df.withColumn("_salt", hash_bucket(num_salts, salt_by))
    replicated_df = salted_df.select(*on, "_salt").distinct().join(lookup_df, list(on))
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")
