"""Test hard negative mining against brute-force scoring of all pairs."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from reeltrail.llm.hard_negatives import ANY_SCORE, SortedLists, mine
from tests.builders import df_from_tuples
from tests.comparison import assert_rows_equal
from tests.llm.corpora import with_conflicting_columns

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force_hard_negatives(rows, every, max_positives=5, max_negatives=5):
    quantised = {
        id_: ([math.floor(256 * x) for x in vector], label)
        for id_, vector, label in rows
    }
    for anchor_id, (anchor, label) in quantised.items():
        scores = {
            id_: sum(a * b for a, b in zip(anchor, quantised[id_][0]))
            for id_ in quantised
        }
        ranked_ids = sorted(
            quantised.keys() - {anchor_id}, key=lambda id_: (-scores[id_], id_)
        )
        positive_ids = [
            id_
            for id_ in ranked_ids
            if quantised[id_][1] == label and anchor_id % every == 0
        ]
        for positive_id in positive_ids[:max_positives]:
            positive_score = scores[positive_id]
            candidate_ids = [
                id_
                for id_ in ranked_ids
                if 80 * positive_score <= 100 * scores[id_] <= 100 * positive_score
            ]
            negative_ids = [id_ for id_ in candidate_ids if quantised[id_][1] != label]
            for rank, negative_id in enumerate(negative_ids[:max_negatives], 1):
                yield anchor_id, positive_id, rank, negative_id, positive_score, scores[
                    negative_id
                ]


@pytest.mark.parametrize(("shard_rows", "block_anchors"), [(10_000, 1000), (40, 12)])
def test_matches_brute_force_with_ties_and_label_skew_for_any_partitioning(
    spark, shard_rows, block_anchors
):
    rng = random.Random(1)
    rows = [
        (
            id_,
            [rng.randint(-3, 3) / 7 for _ in range(4)],
            rng.choice([0, 0, 0, 1, 2, id_ + 9]),
        )
        for id_ in range(-20, 280)
    ]
    rows += [(id_, rows[0][1], id_ % 2) for id_ in range(300, 400)]
    sizes = {"shard_rows": shard_rows, "block_anchors": block_anchors}
    result_df = mine(
        df_from_tuples(spark, EMBEDDING_SCHEMA, rows), col("vec_id") % 10 == 0, **sizes
    )
    expected = list(brute_force_hard_negatives(rows, every=10))
    assert len(expected) > 500
    assert_rows_equal(result_df, expected)


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (0, [0.0, 0.0], 1),
        (1, [1.0, 1.0], 1),
        (2, [1.0], 1),
        (3, [0.9, 0.05, *[0.5] * 3000], 2),
        (4, [], 2),
        (5, [-1.0, -1.0], 1),
        (6, [0.5, 0.4], 3),
    ]
    invalid_rows = [
        (7, None, 2),
        (8, [1.0, None], 2),
        (9, [math.nan, 1.0], 2),
        (10, [-math.inf, 1.0], 2),
        (11, [0.9, 0.0], None),
        (None, [0.9, 0.0], 2),
    ]
    df = with_conflicting_columns(
        df_from_tuples(
            spark,
            EMBEDDING_SCHEMA,
            [*valid_rows, *invalid_rows, valid_rows[1], (6, [9.0], 4)],
        )
    )
    df = df.withColumns(
        dict.fromkeys(["id", "vector", "block", "is_anchor"], lit("extra"))
    )
    assert_rows_equal(
        mine(df, lit(True), shard_rows=3),
        brute_force_hard_negatives(valid_rows, every=1),
    )
    assert mine(df, lit(None)).isEmpty()
    assert mine(df.limit(0), lit(True)).isEmpty()


def test_search_terminates_early_with_exact_top_k():
    rng = np.random.default_rng(1)
    vectors = rng.integers(-1000, 1000, (20_000, 3))
    anchor = np.array([5, -3, 0])
    exact_scores = vectors @ anchor
    score_ranges = [ANY_SCORE, (7000, 7500), (exact_scores.max(), 10**6), (1, 0)]
    top_k, scores, num_scored = SortedLists(vectors).search(
        anchor, score_ranges, 5, np.ones(20_000, bool)
    )
    assert num_scored < 4000
    for (low, high), indices in zip(score_ranges, top_k):
        ranked = np.argsort(-exact_scores, kind="stable")
        assert (
            indices.tolist()
            == [i for i in ranked if low <= exact_scores[i] <= high][:5]
        )
        assert (scores[indices] == exact_scores[indices]).all()


def test_search_continues_when_threshold_equals_kth_score():
    sorted_lists = SortedLists(np.ones((500, 2), np.int64))
    (top_k,), _, _ = sorted_lists.search(
        np.array([1, 1]), [ANY_SCORE], 3, np.ones(500, bool)
    )
    assert top_k.tolist() == [0, 1, 2]


def test_scores_are_exact_beyond_double_precision_and_raise_on_overflow():
    sorted_lists = SortedLists(np.array([[2**30, 0], [2**30, 1]]))
    allowed = np.ones(2, bool)
    (top_k,), scores, _ = sorted_lists.search(
        np.array([2**30, 1]), [ANY_SCORE], 1, allowed
    )
    assert scores[top_k].tolist() == [2**60 + 1]
    with pytest.raises(OverflowError):
        sorted_lists.search(np.array([2**33, 1]), [ANY_SCORE], 1, allowed)
