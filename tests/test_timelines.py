"""Compare the time-bucketed, order-dependent operators with brute-force reference results."""

from __future__ import annotations

import random
import statistics
from datetime import timedelta

import pytest

from reeltrail.operators.ranking import compute_median_duration
from reeltrail.operators.timelines import asof_join, with_next_event, with_session_start
from tests.builders import time_at, df_from_tuples
from tests.comparison import assert_rows_equal

SCHEMA = "key string, event_time timestamp, tag int"


def make_timeline_rows(seed: int, num_rows: int) -> list[tuple]:
    """Generate rows with frequent ties and timestamps on, near and far from time bucket boundaries."""
    rng = random.Random(seed)
    return [
        (
            rng.choice("aaab" + "cdefgh"[tag % 6]),
            time_at(
                minutes=5 * rng.randrange(60), microseconds=rng.choice([-1, 0, 0, 1])
            ),
            tag,
        )
        for tag in range(num_rows)
    ]


def test_with_next_event(spark):
    rows = sorted(make_timeline_rows(1, 300))
    result = with_next_event(
        df_from_tuples(spark, SCHEMA, rows), ["key"], ties=["tag"], carry=["tag"]
    )
    expected = [
        (row[2], next_row[2] if next_row and next_row[0] == row[0] else None)
        for row, next_row in zip(rows, [*rows[1:], None])
    ]
    assert_rows_equal(result.select("tag", "next.tag"), expected)


@pytest.mark.parametrize("forward", [False, True])
@pytest.mark.parametrize("strict", [False, True])
def test_asof_join(spark, forward, strict):
    left = make_timeline_rows(2, 300)
    right = make_timeline_rows(3, 120)
    tolerance = timedelta(minutes=25)

    def find_nearest_tag(key, time):
        distances = [
            (right_time - time if forward else time - right_time, tag)
            for right_key, right_time, tag in right
            if right_key == key and not (strict and right_time == time)
        ]
        matches = [
            candidate
            for candidate in distances
            if timedelta() <= candidate[0] <= tolerance
        ]
        return min(matches, default=(None, None))[1]

    input_dfs = df_from_tuples(spark, SCHEMA, left), df_from_tuples(
        spark, SCHEMA, right
    )
    joined = asof_join(*input_dfs, ["key"], tolerance, forward, strict)
    assert_rows_equal(
        joined.select("tag", "match.tag"),
        [(tag, find_nearest_tag(k, t)) for k, t, tag in left],
    )


def test_overlapping_intervals_and_intervals_within_gap_share_a_session(spark):
    start_by_interval = {
        (0, 100): 0,
        (10, 20): 0,
        (130, 131): 0,
        (162, 162): 162,
        (192, 200): 162,
    }
    rows = [
        ("a", time_at(minutes=first), time_at(minutes=last))
        for first, last in start_by_interval
    ]
    df = df_from_tuples(
        spark, "key string, first_time timestamp, last_time timestamp", rows
    )
    sessions = with_session_start(df, "key", timedelta(minutes=30))
    expected_starts = (time_at(minutes=start) for start in start_by_interval.values())
    assert_rows_equal(
        sessions, [(*row, start) for row, start in zip(rows, expected_starts)]
    )


def test_median_is_exact_for_odd_and_even_counts(spark):
    rng = random.Random(4)
    groups = {
        size: [rng.randrange(12) * 400_000 for _ in range(size)]
        for size in range(1, 40)
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    medians = compute_median_duration(
        df_from_tuples(spark, "key int, v bigint", rows), "key", "v", timedelta(0, 1)
    )
    assert_rows_equal(
        medians, [(key, float(statistics.median(v))) for key, v in groups.items()]
    )
