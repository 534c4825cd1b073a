"""Test that per-row decisions apply to the correct rows, regardless of IDs and column names."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import concat, expr, lit, spark_partition_id

from reeltrail.llm import bloom, decisions, exact_dedup, language, mixing, simhash
from reeltrail.session import temporary_settings
from tests.builders import df_from_tuples
from tests.comparison import assert_rows_equal
from tests.llm.corpora import prose

SHORT, LONG = prose(1, 60), prose(2, 90)


def labelled(spark, rows):
    return df_from_tuples(spark, "doc_id long, text string, source string", rows)


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, prose(n), "en") for n in range(10, 30)]
    return language.train_language_model(
        df_from_tuples(spark, "doc_id long, text string, lang string", rows)
    )


@pytest.mark.parametrize("shared", [None, 7])
def test_language_filter_keeps_other_texts_with_same_id(spark, model, shared):
    docs = labelled(
        spark, [(shared, SHORT, "a"), (shared, "0 " * 900, "a"), (shared, SHORT, "b")]
    )
    filtered_df = language.filter_by_language(docs, model, host="source")
    assert_rows_equal(filtered_df, [(shared, SHORT, "a"), (shared, SHORT, "b")])


@pytest.mark.parametrize("shared", [None, 7])
def test_exact_dedup_keeps_other_texts_with_same_id(spark, shared):
    docs = labelled(
        spark, [(shared, SHORT, "a"), (shared, LONG, "a"), (9, LONG + " ", "a")]
    )
    assert_rows_equal(
        exact_dedup.drop_exact_duplicates(docs),
        [(shared, SHORT, "a"), (9, LONG + " ", "a")],
    )


@pytest.mark.parametrize("shared", [None, 7])
def test_dissimilar_texts_with_same_id_are_not_near_duplicates(spark, shared):
    texts = [prose(n) for n in range(5)]
    rows = [(shared, text, "a") for text in texts]
    docs = labelled(spark, [*rows, rows[1], (3, texts[0].upper(), "a")])
    assert_rows_equal(
        simhash.drop_near_duplicates(docs), [*rows[1:], (3, texts[0].upper(), "a")]
    )


def test_null_id_document_connects_near_duplicates_transitively(spark):
    words = prose(3, 400).split()
    texts = [" ".join(words[:size]) for size in range(200, 400)]
    hashes = [simhash.simhash(text.encode()) % 2**64 for text in texts]
    distant_idx = next(
        n
        for n, hash_value in enumerate(hashes)
        if (hash_value ^ hashes[0]).bit_count() > 4
    )
    assert (hashes[distant_idx] ^ hashes[distant_idx - 1]).bit_count() <= 4
    docs = labelled(
        spark,
        [
            (1, texts[0], "a"),
            (None, texts[distant_idx - 1], "a"),
            (2, texts[distant_idx], "a"),
        ],
    )
    assert_rows_equal(simhash.drop_near_duplicates(docs).select("doc_id"), [(1,)])


def test_resample_applies_source_weights_to_rows_with_same_id(spark):
    docs = labelled(
        spark, [(None, SHORT, "wanted"), (None, SHORT, "other"), (None, LONG, "other")]
    )
    resampled_df = mixing.resample(docs, weights=[0, 1], volume=1)
    assert_rows_equal(resampled_df, [(None, SHORT, "wanted")] * 2)


def test_null_id_rows_are_distributed_across_partitions(spark):
    docs = spark.range(3000).select(
        lit(None).cast("long").alias("doc_id"),
        concat(lit("text "), "id").alias("text"),
        lit("a").alias("source"),
    )
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        for df in (
            exact_dedup.drop_exact_duplicates(docs),
            mixing.compute_copy_counts(docs, [1], volume=1.5),
        ):
            partition_sizes = df.groupBy(spark_partition_id()).count().collect()
            assert (
                sum(size for _, size in partition_sizes) == 3000
                and len(partition_sizes) > 1
            )


@pytest.mark.parametrize("saturated", [False, True])
def test_only_rows_matching_bloom_prefilter_are_shuffled(spark, monkeypatch, saturated):
    if saturated:
        monkeypatch.setattr(bloom, "_MAX_PREFILTER_BITS", 64)
    docs = spark.range(3000, numPartitions=2).selectExpr(
        "id", "CAST(id AS STRING) AS text"
    )
    keyed_df, row_key = decisions.with_row_key(docs, "id", "text")
    copy_count = expr("CASE id % 30 WHEN 0 THEN 0 WHEN 1 THEN 2 ELSE 1 END")
    replicated_df = decisions.replicate_rows(
        keyed_df, row_key, keyed_df.select(row_key, copy_count)
    )
    rows = replicated_df.select("id", spark_partition_id()).collect()
    expected = [n for n in range(3000) for _ in range({0: 0, 1: 2}.get(n % 30, 1))]
    assert sorted(id_ for id_, _ in rows) == expected
    assert (sum(partition_id < 2 for _, partition_id in rows) > 2700) != saturated


def test_supports_custom_column_names(spark, model):
    rows = [("a", SHORT, "x"), ("b", SHORT, "x"), ("c", LONG, "x"), ("d", "", "x")]
    docs = df_from_tuples(spark, "`page.id` string, body string, site string", rows)
    column_names = {"text": "body", "doc_id": "page.id"}
    assert_rows_equal(
        language.filter_by_language(docs, model, host="site", **column_names), rows[:3]
    )
    assert_rows_equal(
        exact_dedup.drop_exact_duplicates(docs, **column_names), [rows[0], *rows[2:]]
    )
    assert_rows_equal(
        simhash.drop_near_duplicates(docs, **column_names), [rows[0], *rows[2:]]
    )
    assert_rows_equal(
        mixing.resample(docs, [1], volume=2, source="site", **column_names),
        rows[:3] * 2,
    )
