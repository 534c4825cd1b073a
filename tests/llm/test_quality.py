from __future__ import annotations

import numpy as np
import pytest

from reeltrail.llm import quality
from reeltrail.llm.queries import GOOD, grades, quality_grades, read_table
from tests.builders import df_from_tuples
from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    collect_by_id,
    documents,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
)


def ratings(spark, rows):
    return with_conflicting_columns(
        df_from_tuples(spark, "doc_id long, grade int", rows)
    )


def test_fit_recovers_known_weights_and_thresholds():
    rng = np.random.default_rng(0)
    features = rng.random((20_000, 4)) < 0.3
    weights = np.array([2.0, -1.5, 1.0, 0.0])
    thresholds = np.array([-1.0, 0.5, 2.0])
    labels = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    model = quality.fit(
        np.nonzero(features)[1], features.sum(axis=1), 10.0 * labels, penalty=0.01
    )
    assert model.grades.tolist() == [0, 10, 20, 30]
    assert model.thresholds == pytest.approx(thresholds, abs=0.1)
    assert model.weights[:4] == pytest.approx(weights, abs=0.1)


def reference_tail_probabilities(scores, thresholds):
    """Return P(grade >= g) for each score and grade g, with a trailing column of zeros."""
    return 1 / (
        1 + np.exp(np.array([-np.inf, *thresholds, np.inf]) - np.array(scores)[:, None])
    )


def test_fit_matches_reference_maximum_likelihood_estimate():
    rng = np.random.default_rng(1)
    features = rng.random((400, 2)) < 0.4
    labels = np.searchsorted([-1, 1], features @ [2, -2] + rng.logistic(size=400))

    def log_likelihood(params):
        probs = -np.diff(
            reference_tail_probabilities(features @ params[:2], sorted(params[2:]))
        )
        return np.log(probs[range(400), labels] + 1e-300).sum()

    best_params = np.array([0, 0, -1.0, 1.0])
    directions = np.vstack([np.zeros(4), np.eye(4), -np.eye(4)])
    for step in 0.5 ** np.arange(1, 13).repeat(20):
        best_params = max(best_params + step * directions, key=log_likelihood)
    model = quality.fit(
        np.nonzero(features)[1], features.sum(axis=1), labels, penalty=1e-9
    )
    assert [*model.weights[:2], *model.thresholds] == pytest.approx(
        best_params, abs=0.01
    )


def test_query_scores_match_model_predictions(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    docs = read_table(spark, data_dir, "documents")
    model = quality.train(docs, grades(read_table(spark, data_dir, "labels")))
    ids, texts = zip(*docs.select("doc_id", "text").collect())
    features = (quality.text_features(text.encode()) for text in texts)
    scores = [model.weights[buckets].sum(dtype=float) for buckets in features]
    tail_probs = reference_tail_probabilities(scores, model.thresholds)
    predictions = collect_by_id(quality_grades(spark, data_dir))
    assert [predictions[n].expected_grade for n in ids] == pytest.approx(
        -np.diff(tail_probs) @ model.grades
    )
    assert [predictions[n].selected for n in ids] == list(tail_probs[:, -2] >= 0.5)


def test_selection_threshold_is_inclusive(spark):
    uniform_model = quality.OrdinalModel(
        np.array([0.0, 1.0]), np.zeros(1), np.zeros(2**20, np.float32)
    )
    assert_rows_equal(
        quality.score(documents(spark, ["a"]), uniform_model, min_grade=1),
        [(0, 0.5, 0.5, True)],
    )


def test_expected_grade_and_tail_probability_track_ratings(spark):
    keyword_by_grade = {1: "awful", 3: "middling", 5: "superb"}
    labels = [(n, [1, 3, 5][n % 3]) for n in range(150)]
    docs = documents(
        spark, [f"{prose(n)} {keyword_by_grade[grade]}" for n, grade in labels]
    )
    model = quality.train(docs, ratings(spark, labels), max_examples=120)
    test_docs = documents(
        spark,
        [
            f"{prose(999, 5000)} {keyword.upper()}!"
            for keyword in keyword_by_grade.values()
        ],
    )
    rows = quality.score(test_docs, model, min_grade=2).orderBy("doc_id").collect()
    assert [row.expected_grade for row in rows] == pytest.approx([1, 3, 5], abs=0.4)
    assert (
        rows[0].tail_probability
        < 0.2
        < 0.8
        < rows[1].tail_probability
        < rows[2].tail_probability
    )
    assert [row.selected for row in rows] == [False, True, True]


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    single_grade_model = quality.train(
        docs, ratings(spark, [(1, 2), (1, 4), (2, 2), (3, None), (None, 0), (99, 0)])
    )
    scored_df = quality.score(docs, single_grade_model, min_grade=2)
    ids = [1, 1, 2, 3, 4, 5, 6, None]
    assert_rows_equal(
        scored_df, [(doc_id, 2.0, 1.0, doc_id not in (2, 3, 4)) for doc_id in ids]
    )
    untrained_df = quality.score(
        docs, quality.train(docs, ratings(spark, [])), min_grade=2
    )
    assert_rows_equal(untrained_df, [(doc_id, None, None, False) for doc_id in ids])
    assert quality.score(docs.limit(0), single_grade_model, min_grade=2).isEmpty()


def test_held_out_accuracy(spark, data_root):
    docs, labels = (
        read_table(spark, str(data_root / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    model = quality.train(docs, grades(labels).filter("doc_id % 2 = 0"))
    predictions = collect_by_id(
        quality.score(docs.filter("doc_id % 2 = 1"), model, min_grade=GOOD)
    )
    held_out = grades(labels).filter("doc_id % 2 = 1").collect()
    for grade in range(3):
        is_correct = [
            predictions[row.doc_id].selected == (grade == GOOD)
            for row in held_out
            if row.grade == grade
        ]
        assert np.mean(is_correct) >= 0.95
