from __future__ import annotations

from datetime import timezone

from reeltrail.functions.signals import SignalWeights
from reeltrail.operators import scoring
from reeltrail.plans.scoring.queries import preference_scores
from tests.builders import at, make_interactions_df, time_at, df_from_tuples
from tests.comparison import assert_rows_equal, to_row_tuples

CLICK_EVENT = {"event_type": "movie_click"}


def like(value):
    return {"event_type": "like_click", "liked": value}


def rating(value):
    return {"event_type": "rating_submit", "rating": value}


def review(value):
    return {"event_type": "review_submit", "review": value}


CASES = {
    "all four signals": ([CLICK_EVENT, like(1), rating(4), review(1)], 9),
    "a dislike": ([like(0)], -3),
    "likes add up": ([like(1), like(1), like(0)], 3),
    "copies count": ([rating(5), rating(5)], 10),
    "unknown likes": ([like(None), like(2)], 0),
    "values of other types": (
        [{**CLICK_EVENT, "rating": 5, "review": 1, "liked": 1}],
        1,
    ),
    "unknown types": ([{"event_type": "MOVIE_CLICK"}, {}], 0),
    "no range check": ([rating(2**31 - 1), rating(2**31 - 1)], 2**32 - 2),
    "only an empty rating": ([rating(None)], None),
    "only an empty review": ([review(None)], None),
    "an empty rating and a click": ([rating(None), CLICK_EVENT], 1),
    "both empty forms": ([rating(None), review(None)], 0),
}


def test_preference_score_totals(spark):
    rows = [
        {**event, "movie_id": name}
        for name, (events, _) in CASES.items()
        for event in events
    ]
    scores = scoring.compute_preference_scores(make_interactions_df(spark, rows))
    assert_rows_equal(
        scores, [(None, name, total) for name, (_, total) in CASES.items()]
    )


def test_score_components_use_custom_weights(spark):
    events = make_interactions_df(
        spark, [CLICK_EVENT, like(1), like(0), rating(4), review(1)]
    )
    components = scoring.compute_score_components(
        events, SignalWeights(2, 10, -1, 3, 7)
    )
    assert_rows_equal(components.select(*scoring.COMPONENT_COLUMNS), [(12, 7, 2, 9)])


def test_scores_are_sorted_by_user_and_movie_with_nulls_first(spark, odd_dir):
    pairs = [row[:2] for row in to_row_tuples(preference_scores(spark, odd_dir))]
    assert pairs == sorted(
        pairs, key=lambda pair: [(value is not None, value) for value in pair]
    )


def test_decayed_scores_halve_every_full_week(spark):
    offsets = [
        {"microseconds": 1},
        {},
        {"days": -7, "microseconds": 1},
        {"days": -7},
        {"days": -21},
    ]
    events = [
        {**CLICK_EVENT, "user_id": 1, "movie_id": "M", "timestamp": at(**offset)}
        for offset in offsets
    ]
    as_of = time_at().replace(tzinfo=timezone.utc)
    scores = scoring.compute_decayed_scores(make_interactions_df(spark, events), as_of)
    assert_rows_equal(scores, [(1, "M", 1 + 1 + 0.5 + 0.125, time_at())])


def test_diff_scores_is_null_safe_for_keys_and_scores(spark):
    previous = [(None, None, 1), (1, "same", None), (1, "filled", None)]
    current = [(None, None, 2), (1, "same", None), (1, "filled", 0), (1, "new", None)]
    changes = scoring.diff_scores(
        *(
            df_from_tuples(spark, scoring.SCORE_SCHEMA, rows)
            for rows in (current, previous)
        )
    )
    assert_rows_equal(
        changes,
        [
            (None, None, 2, 1, "updated"),
            (1, "filled", 0, None, "updated"),
            (1, "new", None, None, "inserted"),
        ],
    )
