from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from reeltrail.llm import language
from reeltrail.llm.queries import SCHEMAS, read_table
from reeltrail.storage import materialize
from tests.builders import df_from_tuples
from tests.llm.corpora import make_edge_case_documents, prose


def ids(df) -> Counter:
    return Counter(row.doc_id for row in df.select("doc_id").collect())


def write_docs(docs, tmp_path) -> str:
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    return str(tmp_path)


def test_each_stage_outputs_expected_documents(spark, tmp_path):
    texts = [prose(n, 1500) for n in range(12)]
    texts += [
        "совсем другой язык",
        "1 2 3",
        texts[0].replace(" ", "  "),
        texts[1].upper(),
        texts[2] + " end",
    ]
    rows = [
        (n, text, "en" if n < 12 else None, "ab"[n % 2], None)
        for n, text in enumerate(texts)
    ]
    data_dir = write_docs(df_from_tuples(spark, SCHEMAS["documents"], rows), tmp_path)
    docs = read_table(spark, data_dir, "documents")
    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, data_dir))
        ids_by_stage.append(ids(docs))
    assert set(ids_by_stage[0]) == {*range(12), 14, 15, 16}
    assert set(ids_by_stage[1]) == {*range(1, 12), 14, 15, 16}
    assert set(ids_by_stage[2]) == {*range(1, 12), 14}
    # Source "a" is capped at twice its size, so the remaining budget equals the original size of "b".
    assert ids_by_stage[3] == {n: 2 - n % 2 for n in ids_by_stage[2]}
    assert ids(docs.filter("piece = 0")) == ids_by_stage[3]


def test_every_stage_handles_edge_case_rows(spark, tmp_path):
    docs = make_edge_case_documents(spark)
    data_dir = write_docs(docs, tmp_path)
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir))
        assert docs.columns == columns
    assert set(ids(corpus_pipeline.pack_sequences(spark, docs, data_dir))) == {
        1,
        5,
        6,
        None,
    }


def test_skips_language_filter_for_unlabeled_corpus_unless_model_is_given(
    spark, tmp_path, caplog
):
    rows = [(0, prose(0), None, "a", None), (1, "1 2 3", None, "a", None)]
    docs = df_from_tuples(spark, SCHEMAS["documents"], rows)
    data_dir = write_docs(docs, tmp_path)
    assert ids(corpus_pipeline.keep_known_languages(spark, docs, data_dir)) == {
        0: 1,
        1: 1,
    }
    assert "no document has a language label" in caplog.text
    model = language.train_language_model(docs.fillna({"lang": "en"}))
    assert ids(corpus_pipeline.keep_known_languages(spark, docs, data_dir, model)) == {
        0: 1
    }


def test_handles_empty_corpus(spark, tmp_path):
    packed_df = corpus_pipeline.run(
        spark, write_docs(df_from_tuples(spark, SCHEMAS["documents"], []), tmp_path)
    )
    assert packed_df.isEmpty() and "sequence_id" in packed_df.columns


def test_end_to_end_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    packed_df = corpus_pipeline.run(spark, data_dir)
    copy_counts = ids(packed_df.filter("piece = 0"))
    assert set(copy_counts.values()) == {1, 2}
    num_tokens, num_sequences = packed_df.selectExpr(
        "sum(length)", "count(DISTINCT sequence_id)"
    ).first()
    assert num_tokens / (2048 * num_sequences) == pytest.approx(1, abs=0.02)
