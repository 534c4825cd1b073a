from __future__ import annotations

from collections import Counter

from pyspark.sql.functions import col, length, spark_partition_id, when

from reeltrail.llm import exact_dedup
from reeltrail.llm.exact_dedup import find_duplicate_groups, drop_exact_duplicates
from reeltrail.llm.queries import exact_duplicates
from reeltrail.session import temporary_settings
from reeltrail.storage import materialize
from tests.comparison import assert_rows_equal, assert_tables_equal
from tests.llm.corpora import (
    documents,
    get_final_plan,
    make_edge_case_documents,
    run_reference_sql,
)

TEXTS = [
    "a b",
    "ab",
    "a\t\x0b\x0c\r\nb",
    "A b",
    "a\xa0b",
    "c d",
    "c\nd",
    None,
    " ",
    "🍿🍿 ",
    "🍿  🍿",
]
KEEP_IDS = [2, 2, 2, 3, 4, 5, 5, 8, 8, 10, 10]
EXPECTED_ROWS = [
    (n, keep_id, KEEP_IDS.count(keep_id), n == keep_id)
    for n, keep_id in enumerate(KEEP_IDS)
]


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    groups_df = find_duplicate_groups(
        documents(spark, TEXTS).repartition(5), partitions_per_salt=2
    )
    assert_rows_equal(groups_df.drop("digest"), EXPECTED_ROWS)


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    docs = documents(spark, TEXTS).repartition(5)
    groups_df = find_duplicate_groups(
        docs, digest_of=lambda text: length(text) * 0, partitions_per_salt=2
    )
    assert_rows_equal(groups_df.drop("digest"), EXPECTED_ROWS)


def test_hot_key_is_partially_aggregated_and_stays_distributed(spark, monkeypatch):
    text = when(col("id") % 3 == 0, "crowd").otherwise(col("id").cast("string"))
    docs = spark.range(3000, numPartitions=6).select(
        col("id").alias("doc_id"), text.alias("text")
    )
    plans = []
    monkeypatch.setattr(
        exact_dedup,
        "materialize",
        lambda df: plans.append(get_final_plan(df)) or materialize(df),
    )
    groups_df = find_duplicate_groups(docs, partitions_per_salt=2)
    plan = "".join([*plans, get_final_plan(groups_df)])
    assert "partial_min" in plan and "collect_list" not in plan and "Python" not in plan
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        hot_key_df = groups_df.withColumn("task", spark_partition_id()).filter(
            "group_size > 1"
        )
        assert max(Counter(row.task for row in hot_key_df.collect()).values()) < 500
    assert_rows_equal(
        groups_df.groupBy("group_size", "kept").count(),
        [(1, True, 2000), (1000, True, 1), (1000, False, 999)],
    )


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    groups_df = find_duplicate_groups(docs).drop("digest")
    blank_rows = [(2, 4, 3, False), (3, 4, 3, False), (4, 4, 3, True)]
    unique_rows = [(doc_id, doc_id, 1, True) for doc_id in (5, 6, None)]
    assert_rows_equal(
        groups_df, [(1, 1, 2, True), (1, 1, 2, False), *blank_rows, *unique_rows]
    )
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id"), [(1,), (4,), (5,), (6,), (None,)]
    )
    assert find_duplicate_groups(docs.limit(0)).isEmpty()


def test_matches_reference_sql_on_sample_tables(spark, sample_dir):
    assert_tables_equal(
        exact_duplicates(spark, sample_dir),
        run_reference_sql(sample_dir, exact_duplicates),
    )
