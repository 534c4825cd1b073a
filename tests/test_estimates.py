"""Test approximate results against exact results."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import expr, lit

from reeltrail.operators import campaigns, lookalikes, quality
from reeltrail.plans.audience.queries import approx_campaign_reach
from reeltrail.plans.quality.queries import approx_heavy_hitters
from reeltrail.plans.recommendations.queries import approx_similar_users
from reeltrail.plans.scoring.queries import approx_score_quantiles
from reeltrail.session import temporary_settings
from tests.builders import df_from_tuples
from tests.comparison import assert_rows_equal, to_row_tuples, run_sql


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_exact_query(data_dir, sql):
    return to_row_tuples(run_sql(data_dir, sql))


def find_matching_pairs(movies_by_user: dict[int, set]) -> dict[tuple, tuple]:
    eligible_users = sorted(
        user for user, movies in movies_by_user.items() if len(movies) >= 10
    )
    matches = {}
    for a, b in combinations(eligible_users, 2):
        overlap = len(movies_by_user[a] & movies_by_user[b])
        union_size = len(movies_by_user[a] | movies_by_user[b])
        if 5 * overlap >= 3 * union_size:
            matches[a, b] = (overlap, overlap / union_size)
    return matches


def assert_high_recall(actual: list[tuple], expected: dict[tuple, tuple]) -> None:
    assert len({row[:2] for row in actual}) == len(actual) >= int(0.9 * len(expected))
    assert all(expected[row[:2]] == row[2:] for row in actual)


def test_reach_is_within_five_percent(spark, data_dir):
    expected = run_exact_query(
        data_dir,
        """
        WITH days AS (SELECT *, CAST(event_time AS DATE) AS day FROM (${visits}))
        SELECT dates.utm_campaign, dates.day, count(*) FILTER (days.day = dates.day),
            count(DISTINCT user_id) FILTER (days.day = dates.day), count(DISTINCT user_id)
        FROM (SELECT DISTINCT utm_campaign, day FROM days) dates
        JOIN days ON dates.utm_campaign IS NOT DISTINCT FROM days.utm_campaign
            AND days.day BETWEEN dates.day - 6 AND dates.day
        GROUP BY ALL
        """,
    )
    actual = {
        row[:3]: row[3:]
        for row in to_row_tuples(approx_campaign_reach(spark, data_dir))
    }
    assert set(actual) == {row[:3] for row in expected}
    for row in expected:
        assert actual[row[:3]] == pytest.approx(row[3:], rel=0.05, abs=2)


def test_reach_is_accurate_beyond_sketch_exact_range(spark):
    visits_df = spark.range(200_000).select(
        expr("CAST(id DIV 4 AS STRING) AS user_id"),
        expr("IF(id < 120000, '2025-04-01', '2025-04-07') AS timestamp"),
        lit("spring").alias("utm_campaign"),
    )
    reach = sorted(to_row_tuples(campaigns.estimate_campaign_reach(visits_df)))
    assert reach[0][3:] == pytest.approx((30_000, 30_000), rel=0.05)
    assert reach[1][3:] == pytest.approx((20_000, 50_000), rel=0.05)


def test_heavy_hitters_are_complete_and_within_tolerance(spark, data_dir):
    actual = {
        row[:2]: row[2:] for row in to_row_tuples(approx_heavy_hitters(spark, data_dir))
    }
    for column in ("user_id", "movie_id"):
        sql = f"SELECT CAST({column} AS VARCHAR), count(*) FROM interaction_log GROUP BY ALL"
        counts = {
            value: count
            for value, count in run_exact_query(data_dir, sql)
            if value is not None
        }
        total = sum(counts.values())
        for value, count in counts.items():
            if (column, value) in actual:
                assert count >= 0.004 * total
                assert actual.pop((column, value)) == (
                    pytest.approx(count, abs=total / 1000),
                    total,
                )
            else:
                assert count < 0.005 * total
    assert not actual


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    user_id = expr(
        "CASE WHEN id < 1500 THEN -1 WHEN id < 2690 THEN -2 ELSE id END AS user_id"
    )
    events_df = spark.range(300_000, numPartitions=5).select(user_id)
    ((_, heavy_hitter, count, total),) = to_row_tuples(
        quality.find_heavy_hitters(events_df, ["user_id"])
    )
    assert (heavy_hitter, count, total) == ("-1", pytest.approx(1500, abs=300), 300_000)


def test_similar_users_recall_at_threshold_with_exact_and_near_duplicates(spark):
    rng = random.Random(5)
    movies_by_user = defaultdict(set)
    for pair_index in range(100):
        movies = rng.sample(range(5000), 20)
        movies_by_user[2 * pair_index], movies_by_user[2 * pair_index + 1] = set(
            movies[:16]
        ), set(movies[4:])
    movies_by_user.update({1000 + i: set(movies_by_user[0]) for i in range(20)})
    movies_by_user.update({2000 + i: {*range(-30, 0), 9000 + i} for i in range(400)})
    movies_by_user[3000], movies_by_user[3001] = set(range(9)), set(range(9))

    rows = [
        (user, f"M{movie}")
        for user, movies in movies_by_user.items()
        for movie in movies
    ]
    actual = to_row_tuples(
        lookalikes.find_similar_users(
            df_from_tuples(spark, "user_id long, movie_id string", rows)
        )
    )
    expected = find_matching_pairs(movies_by_user)
    assert_high_recall(actual, expected)
    assert_high_recall(
        [row for row in actual if row[1] < 1000],
        {p: v for p, v in expected.items() if p[1] < 1000},
    )


def test_identical_sets_are_found_at_full_similarity(spark):
    rows = [
        (user, f"M{movie}") for user in (1, 2, 3) for movie in range(10 + user // 3)
    ]
    fans_df = df_from_tuples(spark, "user_id long, movie_id string", rows)
    assert_rows_equal(
        lookalikes.find_similar_users(fans_df, similarity=1.0), [(1, 2, 10, 1.0)]
    )


def test_many_identical_users_do_not_cause_partition_skew(spark):
    fans_df = spark.range(5000 * 10).selectExpr(
        "id div 10 AS user_id", "string(id % 10) AS movie_id"
    )
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        pairs_df = lookalikes.find_similar_users(fans_df).selectExpr(
            "spark_partition_id() AS task"
        )
        partition_sizes = [
            count for _, count in pairs_df.groupBy("task").count().collect()
        ]
    assert sum(partition_sizes) == 5000 * 4999 // 2
    assert max(partition_sizes) < sum(partition_sizes) / 8
