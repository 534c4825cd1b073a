"""Apply per-row keep, drop and replicate decisions to documents, using only the DataFrame API."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    lit,
    row_number,
    struct,
    xxhash64,
)

from reeltrail.llm.bloom import bloom_prefilter
from reeltrail.llm.frames import column, text_or_empty, unique_column_name
from reeltrail.storage import materialize


def with_row_key(
    docs: DataFrame, doc_id: str, text: str, *extra_cols: str | None
) -> tuple[DataFrame, str]:
    """Add a row key that tolerates null or duplicate ids; return the DataFrame and the key's name.

    The key sorts by ``id`` first. Rows share a key only if their id, text and ``extra_cols`` all
    match, so any decision based on those columns applies to each of them.
    """
    key = unique_column_name(docs, "key")
    fields = [column(doc_id).alias("id"), xxhash64(text_or_empty(text)).alias("text")]
    fields += [
        column(name).alias(f"evidence_{n}") for n, name in enumerate(extra_cols) if name
    ]
    return docs.withColumn(key, struct(*fields)), key


def replicate_rows(keyed_df: DataFrame, key: str, copy_counts: DataFrame) -> DataFrame:
    """Repeat each row of a `with_row_key` DataFrame by its copy count, and drop the key column.

    ``copy_counts`` has the key and number of copies for every row. Rows with the same key pool
    their counts.
    """
    return _apply_copy_counts(
        keyed_df, key, copy_counts.toDF("key", "copies").withColumn("rows", lit(1))
    )


def select_rows_by_key(
    keyed_df: DataFrame, key: str, all_keys: DataFrame, selected_keys: DataFrame
) -> DataFrame:
    """Return one row of a `with_row_key` DataFrame for each entry in ``selected_keys``.

    ``all_keys`` must contain the key of every row.
    """
    copy_counts = all_keys.select("*", lit(0), lit(1)).union(
        selected_keys.select("*", lit(1), lit(0))
    )
    return _apply_copy_counts(keyed_df, key, copy_counts.toDF("key", "copies", "rows"))


def _apply_copy_counts(
    keyed_df: DataFrame, key: str, copy_counts: DataFrame
) -> DataFrame:
    """Distribute each key's total ``copies`` evenly across its total ``rows``.

    Rows with the most common copy count avoid a shuffle. A `bloom_prefilter` on the other keys
    selects the rows that may need a different count, and only those are joined with their totals.
    """
    total_col, rows_col, index_col = (
        unique_column_name(keyed_df, name) for name in ("total", "rows", "place")
    )
    key_totals = materialize(
        copy_counts.groupBy("key").sum("copies", "rows").toDF(key, total_col, rows_col)
    )
    histogram = key_totals.groupBy(col(total_col) / col(rows_col)).count().collect()
    default_copies = int(max(histogram, key=lambda row: row[1], default=[1])[0])

    def repeat_rows(df: DataFrame, times: Column) -> DataFrame:
        exploded_df = df.withColumn(
            index_col, explode(array_repeat(lit(0), times.cast("int")))
        )
        return exploded_df.drop(key, total_col, rows_col, index_col)

    if all(copies == default_copies for copies, _ in histogram):
        return repeat_rows(keyed_df, lit(default_copies))
    overrides = key_totals.filter(col(total_col) != default_copies * col(rows_col))
    is_candidate = bloom_prefilter(col(key), overrides.select(key))
    candidates_df = (
        keyed_df.filter(is_candidate)
        .withColumn(index_col, row_number().over(Window.partitionBy(key).orderBy(key)))
        .join(overrides.hint("merge"), key, "left")
    )
    row_copies = floor(
        (col(total_col) + col(rows_col) - col(index_col)) / col(rows_col)
    )
    replicated_df = repeat_rows(
        candidates_df, coalesce(row_copies, lit(default_copies))
    )
    return (
        repeat_rows(keyed_df.filter(~is_candidate), lit(default_copies)).union(
            replicated_df
        )
        if default_copies
        else replicated_df
    )
