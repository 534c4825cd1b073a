"""Evaluate model output against held-out data and simple baselines."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import timezone

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import count

from reeltrail.operators import playback, propagation, recommenders, segments
from reeltrail.plans.audience.queries import play_completion_model
from reeltrail.plans.recommendations import queries
from reeltrail.schemas import MOVIE_CATEGORIES
from tests.builders import activity, at, make_interactions_df, time_at, df_from_tuples
from tests.comparison import (
    assert_rows_equal,
    assert_tables_equal,
    to_row_tuples,
    run_sql,
)

POINTS_SQL = """
SELECT user_id, movie_id, CAST(sum(${points}) AS BIGINT) FROM interaction_log
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND run_label %s '2025-04-08' GROUP BY ALL
"""
RATINGS_SQL = """
SELECT * FROM interaction_log
WHERE event_type = 'rating_submit' AND rating BETWEEN 0 AND 5
    AND user_id IS NOT NULL AND movie_id IS NOT NULL AND run_label %s '2025-04-08'
"""
PLAYS_SQL = """
WITH visits AS (SELECT * FROM (${visits}) WHERE movie_id IS NOT NULL)
SELECT DISTINCT user_id, movie_id, event_time AS play_time, EXISTS (
    SELECT 1 FROM visits ends
    WHERE ends.event_type = 'play_complete'
        AND ends.user_id = plays.user_id AND ends.movie_id = plays.movie_id
        AND ends.event_time > plays.event_time
        AND ends.event_time <= plays.event_time + INTERVAL 4 HOUR) AS completed
FROM visits plays
WHERE event_type = 'play_start' AND event_time >= TIMESTAMP '2025-04-07'
"""


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_recommendations_are_unseen_complete_and_beat_popularity_baseline(
    spark, data_dir
):
    training_rows = to_row_tuples(run_sql(data_dir, POINTS_SQL % "<"))
    seen, fan_counts = defaultdict(set), Counter()
    for user, movie, points in training_rows:
        seen[user].add(movie)
        fan_counts[movie] += points > 0
    popular_movies = sorted(fan_counts, key=lambda movie: (-fan_counts[movie], movie))
    baseline_recs = {
        user: [movie for movie in popular_movies if movie not in seen[user]][:10]
        for user in {user for user, _, points in training_rows if points > 0}
    }

    recs_by_user = defaultdict(list)
    recommendations = to_row_tuples(queries.learned_recommendations(spark, data_dir))
    for user, rank, movie, affinity in sorted(recommendations):
        assert rank == len(recs_by_user[user]) + 1 and math.isfinite(affinity)
        assert not recs_by_user[user] or affinity <= recs_by_user[user][-1][1]
        assert movie in fan_counts and movie not in seen[user]
        recs_by_user[user].append((movie, affinity))
    model_recs = {user: set(dict(recs)) for user, recs in recs_by_user.items()}
    expected_sizes = {
        user: len(movies) for user, movies in baseline_recs.items() if movies
    }
    assert {user: len(movies) for user, movies in model_recs.items()} == expected_sizes

    holdout_positives = [
        row[:2]
        for row in to_row_tuples(run_sql(data_dir, POINTS_SQL % ">="))
        if row[2] > 0
    ]
    if len(model_recs) >= 500:
        hits = [
            sum(m in recs.get(u, ()) for u, m in holdout_positives)
            for recs in (model_recs, baseline_recs)
        ]
        assert hits[0] >= 1.5 * hits[1]


def test_recommendations_fall_back_to_popular_movies_without_neighbours(spark):
    rows = [
        (1, "alone", 1),
        (1, "hit", -3),
        (2, "hit", 1),
        (3, "hit", 1),
        (3, "b", 1),
        (4, "c", 0),
    ]
    points_df = df_from_tuples(
        spark, "user_id long, movie_id string, points long", rows
    )
    actual_df = recommenders.recommend_item_based(points_df, k=2).drop("affinity")
    assert_rows_equal(
        actual_df,
        [
            (1, 1, "b"),
            (1, 2, "c"),
            (2, 1, "b"),
            (2, 2, "alone"),
            (3, 1, "alone"),
            (3, 2, "c"),
        ],
    )


def test_predicted_ratings_cover_holdout_pairs_and_beat_mean_baseline(spark, data_dir):
    predictions = queries.rating_prediction(spark, data_dir).toArrow()
    holdout_sql = f"""
        SELECT user_id, movie_id, avg(rating) AS actual_rating FROM ({RATINGS_SQL % ">="}) GROUP BY ALL
    """
    assert_tables_equal(
        predictions.drop_columns("predicted_rating"), run_sql(data_dir, holdout_sql)
    )
    actual, predicted = (
        predictions[name].to_numpy() for name in ("actual_rating", "predicted_rating")
    )
    assert ((predicted >= 0) & (predicted <= 5)).all()

    ((mean,),) = to_row_tuples(
        run_sql(data_dir, f"SELECT avg(rating) FROM ({RATINGS_SQL % '<'})")
    )
    if len(actual) >= 500:
        assert np.linalg.norm(predicted - actual) <= 0.9 * np.linalg.norm(mean - actual)


def test_predicts_scale_midpoint_without_training_ratings(spark):
    target_pairs_df = df_from_tuples(spark, "user_id long, movie_id string", [(1, "M")])
    assert_rows_equal(
        propagation.predict_ratings(make_interactions_df(spark, []), target_pairs_df),
        [(1, "M", 2.5)],
    )


def test_completion_probabilities_cover_holdout_plays_and_meet_auc_threshold(
    spark, data_dir
):
    predictions = play_completion_model(spark, data_dir).toArrow()
    assert_tables_equal(
        predictions.drop_columns("probability"), run_sql(data_dir, PLAYS_SQL)
    )
    probabilities = predictions["probability"].to_numpy()
    completed = predictions["completed"].to_numpy()
    assert ((probabilities >= 0) & (probabilities <= 1)).all()
    if len(probabilities) >= 400:
        concordance = np.sign(
            probabilities[completed][:, None] - probabilities[~completed][None, :]
        )
        assert (concordance.mean() + 1) / 2 >= 0.62


def test_completion_model_works_in_session_with_observed_metrics(spark, odd_dir):
    spark.range(1).observe(Observation(), count("*")).collect()
    probabilities = to_row_tuples(
        play_completion_model(spark, odd_dir).select("probability")
    )
    assert len(set(probabilities)) > 1


@pytest.mark.parametrize("earlier_completions", [0, 3])
def test_completion_probabilities_ignore_events_after_cutoff(
    spark, earlier_completions
):
    def make_event(event_type, user, **time_offset):
        tags = {"movie_id": "m", "utm_source": f"source {user // 3}"}
        return {
            "user_id": str(user),
            "event_type": event_type,
            "timestamp": at(**time_offset),
            **tags,
        }

    base_events = [make_event("play_start", user, days=-1) for user in range(6)]
    base_events += [
        make_event("play_complete", user, hours=-23)
        for user in range(earlier_completions)
    ]
    base_events += [
        make_event("play_start", 5, minutes=-1),
        make_event("play_start", 0, hours=1),
    ]
    future_events = [
        make_event("play_complete", 5, minutes=1),
        make_event("play_complete", 0, hours=2),
    ]
    cutoff = time_at().replace(tzinfo=timezone.utc)
    assert_tables_equal(
        *(
            playback.predict_completion_probability(activity(spark, rows), cutoff).drop(
                "completed"
            )
            for rows in (base_events, base_events + future_events)
        )
    )


def test_segments_are_consistent_and_beat_favourite_category_baseline(spark, data_dir):
    counts_sql = ", ".join(
        f"count(*) FILTER (movie_category = '{name}')" for name in MOVIE_CATEGORIES
    )
    sql = f"SELECT user_id, {counts_sql} FROM interaction_log WHERE user_id IS NOT NULL GROUP BY ALL"
    user_counts = sorted(
        row for row in to_row_tuples(run_sql(data_dir, sql)) if any(row[1:])
    )
    actual = sorted(to_row_tuples(queries.user_taste_segments(spark, data_dir)))
    assert [row[:2] for row in actual] == [
        (user, sum(row)) for user, *row in user_counts
    ]

    profiles = np.array([np.divide(row, sum(row)) for _, *row in user_counts])
    segment_ids = np.array([row[2] for row in actual])

    def compute_squared_distances(labels):
        centroids = {
            label: profiles[labels == label].mean(axis=0) for label in set(labels)
        }
        return ((profiles - [centroids[label] for label in labels]) ** 2).sum(axis=1)

    assert set(segment_ids) == set(range(8))
    assert len(set(zip(map(tuple, profiles), segment_ids))) == len(
        set(map(tuple, profiles))
    )
    assert [row[3] for row in actual] == pytest.approx(
        compute_squared_distances(segment_ids), abs=1e-12
    )
    assert (
        compute_squared_distances(segment_ids).sum()
        <= compute_squared_distances(profiles.argmax(axis=1)).sum()
    )


def test_identical_profiles_form_single_segment(spark):
    events = [{"user_id": user, "movie_category": "Drama"} for user in (1, 2, 2)]
    actual_df = segments.cluster_users_by_taste(make_interactions_df(spark, events))
    assert_rows_equal(actual_df, [(1, 1, 0, 0.0), (2, 2, 0, 0.0)])
