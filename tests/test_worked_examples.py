"""Test named queries on small inputs against hand-computed results.

The inputs cover each query's boundary conditions: gaps of exactly 30 minutes or 4, 24 and 168 hours,
gaps one microsecond longer, tied timestamps, and null keys. Times are offsets from Tuesday, 1 April 2025.
"""

from __future__ import annotations

import math
from datetime import date, datetime, timezone

import pytest

from reeltrail.plans.catalog import discover_queries
from tests import odd_tables
from tests.builders import at, time_at
from tests.comparison import assert_rows_equal

ONE_MICROSECOND = {"microseconds": 1}
RUN_LABEL = "2025-04-02_01-00-00"


@pytest.fixture
def query(spark, tmp_path):
    """Run a named query on the given tables. All other tables are empty."""

    def run_query(name, *args, **tables):
        odd_tables.write(tmp_path, tables)
        return discover_queries()[name](spark, str(tmp_path), *args)

    return run_query


def event(user, event_type=None, time=None, **fields):
    return {
        "user_id": user,
        "event_type": event_type,
        "timestamp": time,
        "run_label": RUN_LABEL,
        **fields,
    }


def ad(user, time, campaign="c", **fields):
    return event(user, "ad_click", time, utm_campaign=campaign, **fields)


def start(user, time, movie="m"):
    return event(user, "play_start", time, movie_id=movie)


def complete(user, time, movie="m"):
    return event(user, "play_complete", time, movie_id=movie)


def click(user, movie, **fields):
    return event(user, "movie_click", movie_id=movie, **fields)


def rating(user, movie, value, time=None, **fields):
    return event(user, "rating_submit", time, movie_id=movie, rating=value, **fields)


def commit(partition, offset, minutes, group="g", topic="activity"):
    commit_key = {"group_id": group, "topic": topic, "partition_id": partition}
    return {
        **commit_key,
        "next_offset": offset,
        "committed_at": time_at(minutes=minutes),
    }


def test_visitor_sessions(query):
    log = [
        start("a", at()),
        ad("a", at(minutes=30), "z"),
        ad("a", at(minutes=30), "y"),
        start("a", at(minutes=60, **ONE_MICROSECOND), movie=None),
        start(None, at()),
        start("a", "soon"),
    ]
    next_start = time_at(minutes=60, **ONE_MICROSECOND)
    expected = [
        ("a", time_at(), time_at(minutes=30), 3, 1, 1, "y"),
        ("a", next_start, next_start, 1, 1, 0, None),
    ]
    assert_rows_equal(query("visitor_sessions", activity_log=log), expected)


def test_page_transitions(query):
    visits = [
        ("y", at()),
        ("x", at()),
        ("x", at(minutes=30)),
        ("x", at(minutes=60, **ONE_MICROSECOND)),
    ]
    log = [
        event("a", None, time, page=page)
        for page, time in [*visits, (None, at(minutes=45))]
    ]
    expected = [("x", "y", 1, 1 / 3), ("x", None, 2, 2 / 3), ("y", "x", 1, 1.0)]
    assert_rows_equal(query("page_transitions", activity_log=log), expected)


def test_rolling_active_visitors(query):
    days_by_user = {"a": [0, 0], "b": [6], "c": [7], "d": [27], "e": [28], None: [3]}
    log = [
        event(user, None, at(days=day))
        for user in days_by_user
        for day in days_by_user[user]
    ]
    counts = {1: (1, 1), 7: (2, 2), 8: (2, 3), 28: (1, 4), 29: (2, 4)}
    expected = [(date(2025, 4, day), 1, 1, *counts[day]) for day in counts]
    assert_rows_equal(query("rolling_active_visitors", activity_log=log), expected)


def test_weekly_retention(query):
    sunday_night = at(days=6, microseconds=-1)
    monday = at(days=6)
    times_by_user = {
        "a": [at(), at(days=13)],
        "b": [sunday_night, monday],
        "c": [monday],
    }
    log = [
        event(user, None, time)
        for user in times_by_user
        for time in times_by_user[user]
    ]
    first_week = date(2025, 3, 31)
    second_week = date(2025, 4, 7)
    expected = [
        (first_week, 0, 2, 2, 1.0),
        (first_week, 1, 1, 2, 0.5),
        (first_week, 2, 1, 2, 0.5),
    ]
    assert_rows_equal(
        query("weekly_retention", activity_log=log),
        [*expected, (second_week, 0, 1, 1, 1.0)],
    )


def test_campaign_rollup(query):
    log = [
        ad("a", None),
        ad("a", None, utm_source="s"),
        event(None, None, utm_campaign="c"),
    ]
    result = query("campaign_rollup", activity_log=log).filter("depth <= 2")
    expected = [
        (0, None, None, 2, 1),
        (1, "c", None, 2, 1),
        (2, "c", None, 1, 1),
        (2, "c", "s", 1, 1),
    ]
    assert_rows_equal(
        result.select("depth", "utm_campaign", "utm_source", "events", "visitors"),
        expected,
    )


def test_campaign_funnel(query):
    log = [
        *(
            ad(user, at())
            for user in ("at once", "just", "late end", "late", "early end")
        ),
        *(start("at once", at()), complete("at once", at())),
        *(start("just", at(hours=24)), complete("just", at(hours=24))),
        *(
            start("late end", at(hours=23)),
            complete("late end", at(hours=24, **ONE_MICROSECOND)),
        ),
        *(ad("late", at(hours=12)), start("late", at(hours=24, **ONE_MICROSECOND))),
        *(complete("early end", at(hours=1)), start("early end", at(hours=2))),
        *(ad(None, at()), ad("untagged", at(), None), ad("late", at(hours=1), "d")),
    ]
    assert_rows_equal(
        query("campaign_funnel", activity_log=log),
        [("c", 5, 4, 2, 0.4), ("d", 1, 1, 0, 0.0)],
    )


def test_creative_comparison(query):
    log = [ad(user, at(), utm_content="blue") for user in "ab"] + [
        ad("a", at(), utm_content="red")
    ]
    log += [ad(user, at(), utm_content="red") for user in "cd"] + [
        ad("a", at(), "alone")
    ]
    log += [
        start("a", at()),
        start("b", at(hours=24)),
        start("c", at(hours=24, **ONE_MICROSECOND)),
    ]
    # The pooled start rate is 0.5. The variance is 0.5 * 0.5 * (1/2 + 1/2), so a difference of 1 gives z = 2.
    expected = [("c", "blue", 2, 2, 1.0, 0.0, 2.0), ("c", "red", 2, 0, 0.0, 1.0, -2.0)]
    single_creative_row = ("alone", None, 1, 1, 1.0, None, None)
    assert_rows_equal(
        query("creative_comparison", activity_log=log), [*expected, single_creative_row]
    )


def test_last_touch_attribution(query):
    log = [
        *(ad("a", at(), "y"), ad("a", at(), "x", utm_source="s"), ad("a", at(), "x")),
        *(start("a", at()), start("a", at(hours=168)), start("a", at(hours=168))),
        *(
            start("a", at(hours=168, **ONE_MICROSECOND)),
            start("a", at(microseconds=-1)),
            start(None, at()),
        ),
        *(ad("b", at(), "x"), ad("b", at(hours=1), None), start("b", at(hours=2))),
    ]
    expected = [(True, "x", 3, 1), (True, None, 1, 1), (False, None, 2, 1)]
    assert_rows_equal(
        query("last_touch_attribution", activity_log=log),
        [
            (is_attributed, campaign, None, None, *counts)
            for is_attributed, campaign, *counts in expected
        ],
    )


def test_source_removal_effect(query):
    # The paths are start-s-t-won and start-t-lost, so the conversion probability is 0.5 via either source.
    log = [
        ad("a", at(), utm_source="t"),
        ad("a", at(), utm_source="s"),
        complete("a", at(hours=1)),
    ]
    log += [ad("a", at(hours=1), utm_source="too late"), ad("b", at(), utm_source="t")]
    expected = [("s", 1, 0.5, 0.25, 0.5), ("t", 2, 0.5, 0.0, 1.0)]
    assert_rows_equal(query("source_removal_effect", activity_log=log), expected)


def test_movie_play_completion(query):
    log = [start(user, at()) for user in "aabcd"]
    log += [
        complete("a", at(hours=4)),
        complete("b", at(hours=4, **ONE_MICROSECOND)),
        complete("c", at()),
    ]
    log += [complete("d", at(seconds=1)), complete("d", at(seconds=9))]
    assert_rows_equal(
        query("movie_play_completion", activity_log=log), [("m", 4, 2, 0.5, 7200.5)]
    )


def test_peak_concurrent_plays(query):
    log = [
        start("a", at(minutes=10)),
        complete("a", at(minutes=10)),
        complete("a", at(minutes=20)),
    ]
    log += [
        start("b", at(minutes=20)),
        start("b", at(minutes=20)),
        complete("b", at(hours=2)),
    ]
    log += [start("c", at(hours=1, minutes=30)), start("c", at(hours=2))]
    expected = [
        (time_at(), 2, 1, time_at(minutes=10)),
        (time_at(hours=1), 2, 2, time_at(minutes=90)),
    ]
    unfinished_play_rows = [
        (time_at(hours=hour), 1, 1, time_at(hours=hour)) for hour in range(2, 6)
    ]
    assert_rows_equal(
        query("peak_concurrent_plays", activity_log=log),
        expected + unfinished_play_rows,
    )


def test_missed_runs_include_ongoing_outage(query):
    # Labels are in UTC+9. The activity job runs hourly at minute 5, and the interaction job at 16:00 UTC.
    labels = [
        "2025-04-01_09-05-07",
        "2025-04-01_10-05-00",
        "2025-04-01_13-06-00",
        "spoilt",
    ]
    result = query(
        "missed_runs",
        datetime(2025, 4, 1, 7, 5, tzinfo=timezone.utc),
        activity_log=[{"run_label": label} for label in labels],
        interaction_log=[{"run_label": "2025-04-01_01-00-00"}],
    )
    resolved_outage = (
        time_at(hours=2, minutes=5),
        time_at(hours=3, minutes=5),
        2,
        False,
    )
    ongoing_outage = (time_at(hours=5, minutes=5), time_at(hours=6, minutes=5), 2, True)
    assert_rows_equal(
        result, [("activity", *resolved_outage), ("activity", *ongoing_outage)]
    )


def test_spelling_variants(query):
    log = [
        event("a", page=page)
        for page in ["main", "main", "Main", " main", "x", "X", None]
    ]
    expected = [
        ("page", "Main", 1, "main"),
        ("page", " main", 1, "main"),
        ("page", "x", 1, "X"),
    ]
    assert_rows_equal(query("spelling_variants", activity_log=log), expected)


def test_movie_categories(query):
    category_pairs = [
        ("m", "Drama"),
        ("m", "Drama"),
        ("m", "Action"),
        ("m", None),
        ("n", "b"),
        ("n", "a"),
    ]
    log = [
        click(1, movie, movie_category=category)
        for movie, category in [*category_pairs, (None, "a")]
    ]
    expected = [("m", "Drama", 2, 3, 2 / 3), ("n", "a", 2, 2, 0.5)]
    assert_rows_equal(query("movie_categories", interaction_log=log), expected)


def test_hourly_volume_alerts(query):
    # Hours 0 to 3 each have three events on each of four days, giving a baseline of 3.
    last_day_counts = {0: 10, 1: 9, 2: 1, 4: 1}
    log = [
        event("a", None, at(days=day, hours=hour))
        for day in range(4)
        for hour in range(4)
    ] * 3
    log += [
        event("a", None, at(days=7, hours=hour))
        for hour in last_day_counts
        for _ in range(last_day_counts[hour])
    ]
    alerts = query("hourly_volume_alerts", activity_log=log)
    expected = [
        (10, 3, "spike"),
        (9, 3, "ok"),
        (1, 3, "ok"),
        (0, 3, "drop"),
        (1, 0, "no_baseline"),
    ]
    expected += [(0, 0, "no_baseline")] * 19
    assert_rows_equal(
        alerts.filter("hour_start >= '2025-04-08T00:00:00Z'"),
        [(time_at(days=7, hours=hour), *row) for hour, row in enumerate(expected)],
    )


def test_relanded_rows_audit(query):
    rows = [(None, "1"), (None, "1"), (None, "2"), (None, "2"), ("a", "2")]
    log = [event(user, run_label=label) for user, label in rows]
    assert_rows_equal(
        query("relanded_rows_audit", activity_log=log),
        [("1", 2, 1, 0, 1), ("2", 3, 1, 2, 0)],
    )


def test_late_arrival_profile(query):
    # The ingestion run is at 16:00 UTC.
    offsets = [{"hours": 16 - delay_hours} for delay_hours in (0, 1, 24, 168)]
    times = [
        *(at(**offset) for offset in offsets),
        *(at(**offset, microseconds=-1) for offset in offsets[1:]),
    ]
    log = [
        event("a", None, time)
        for time in [*times, at(hours=16, **ONE_MICROSECOND), "soon"]
    ]
    buckets = [
        ("hour", 2, 3600),
        ("day", 2, 86_400),
        ("week", 2, 604_800),
        ("older", 1, 604_800),
    ]
    assert_rows_equal(
        query("late_arrival_profile", activity_log=log),
        [
            ("activity", "2025-04-02", *row)
            for row in [*buckets, ("ahead", 1, -1), ("unknown", 1, None)]
        ],
    )


def test_null_ratio_by_day(query):
    log = [event("", "null", at()), event(None, "x", "soon")]
    result = query("null_ratio_by_day", activity_log=log).filter("null_count < 2")
    expected = [
        ("user_id", 2, 1, 0.5),
        ("timestamp", 2, 1, 0.5),
        ("event_type", 2, 0, 0.0),
    ]
    assert_rows_equal(result.drop("run_date"), expected)


def test_interaction_rule_check(query):
    log = [
        rating(1, "m", 5, at(), page="movie_detail"),
        rating(1, None, 6, at(), page="main"),
        event(1, "like_click", at(), movie_id="m", page="movie_detail"),
        event(1, None, "soon", movie_id="m", review=1),
    ]
    violated_rules = "missing_id bad_time unknown_type bad_rating bad_liked stray_value wrong_page".split()
    expected = [
        (RUN_LABEL, "bad_review", 0, 4),
        *((RUN_LABEL, rule, 1, 4) for rule in violated_rules),
    ]
    assert_rows_equal(query("interaction_rule_check", interaction_log=log), expected)


def test_superseded_opinions(query):
    likes = [
        event(2, "like_click", at(hours=n), movie_id="m", liked=1 - n) for n in range(2)
    ]
    log = [
        rating(1, "m", 2, at(hours=1)),
        rating(1, "m", 5, at()),
        *likes,
        click(1, "m"),
    ]
    assert_rows_equal(
        query("superseded_opinions", interaction_log=log), [("m", 4, 2, 7, -1)]
    )


def test_recommendation_backtest(query):
    # The two movies co-occur for users 1 and 2, so users 3 and 4 are each recommended their unseen movie.
    training_pairs = [(1, "a"), (1, "b"), (2, "a"), (2, "b"), (3, "a"), (4, "b")]
    log = [click(*pair, run_label="1") for pair in training_pairs] + [
        click(3, "b", run_label="2")
    ]
    assert_rows_equal(
        query("recommendation_backtest", "2", interaction_log=log), [(1, 2, 2, 1, 0.5)]
    )


def test_movie_graph_rank(query):
    # One user and two movies. The user's PageRank u follows u' = 0.05 + 0.85 * (1 - u), starting at 1/3.
    fixed_point = 0.9 / 1.85
    user_rank = fixed_point + (1 / 3 - fixed_point) * math.pow(-0.85, 19)
    log = [click(1, "a"), rating(1, "b", 3), rating(1, "c", 0), click(None, "a")]
    expected = [
        ("a", 1, 0.05 + 0.85 * user_rank / 4),
        ("b", 1, 0.05 + 0.85 * user_rank * 3 / 4),
    ]
    assert_rows_equal(query("movie_graph_rank", interaction_log=log), expected)


def test_adjusted_movie_ratings(query):
    # The global mean is 3, and each movie's absolute bias b follows b' = (2 - (2 - b) / 11) / 11 towards 1/6.
    log = [
        rating(1, "a", 5),
        rating(2, "b", 1),
        rating(3, "b", 6),
        rating(None, "a", 0),
    ]
    expected = [("a", 1, 5.0, 3 + 1 / 6), ("b", 1, 1.0, 3 - 1 / 6)]
    assert_rows_equal(query("adjusted_movie_ratings", interaction_log=log), expected)
