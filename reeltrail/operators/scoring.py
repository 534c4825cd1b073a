"""Preference scores: how much each user likes each movie, based on all their interactions.

Scores are additive: a later like or rating does not overwrite an earlier one, and value ranges are
not validated. User-movie pairs are partially aggregated before the shuffle, so highly active
accounts and popular movies cause no skew.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    desc,
    get,
    lag,
    lead,
    lit,
    percentile_approx,
    row_number,
    struct,
    when,
)

from reeltrail.functions import times
from reeltrail.functions.columns import all_of, filled, alias_columns
from reeltrail.functions.signals import (
    DEFAULT_WEIGHTS,
    SignalWeights,
    points,
    build_signal_columns,
    valid_rating,
)
from reeltrail.operators.ranking import head, top_k
from reeltrail.operators.timelines import EVENT_TIME_COLUMN, filter_timestamped_events

PAIR_KEYS = ("user_id", "movie_id")
# The pair keys and the columns needed to score an interaction.
INPUT_COLUMNS = (*PAIR_KEYS, "event_type", "rating", "review", "liked")
COMPONENT_COLUMNS = ("rating_sum", "review_sum", "click_sum", "like_sum")
SCORE_SCHEMA = "user_id bigint, movie_id string, total_score bigint"


def compute_event_scores(
    events: DataFrame, weights: SignalWeights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Compute the four signal scores for each interaction."""
    signals = build_signal_columns(weights)
    scores = {
        f"{name}_score": signals[name] for name in ("click", "like", "rating", "review")
    }
    return events.select(*PAIR_KEYS, "event_type", *alias_columns(scores))


def build_component_aggregates(
    weights: SignalWeights = DEFAULT_WEIGHTS,
) -> list[Column]:
    """Build the aggregates for `COMPONENT_COLUMNS`. Partial results can be merged by summing."""
    return [
        F.sum(signal).alias(f"{name}_sum")
        for name, signal in build_signal_columns(weights).items()
    ]


def total_score() -> Column:
    """Sum `COMPONENT_COLUMNS`, giving null if a pair has only null ratings or only null reviews."""
    first, *others = map(col, COMPONENT_COLUMNS)
    return sum(others, first).alias("total_score")


def compute_score_components(
    events: DataFrame, weights: SignalWeights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Compute the four component sums per user and movie, including pairs with null IDs."""
    return events.groupBy(*PAIR_KEYS).agg(*build_component_aggregates(weights))


def compute_preference_scores(
    events: DataFrame, weights: SignalWeights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Compute ``total_score`` per user and movie, unsorted. Supports batch and streaming input."""
    return compute_score_components(events, weights).select(*PAIR_KEYS, total_score())


def preview_scores(scores: DataFrame, num_rows: int = 20) -> DataFrame:
    """Return the first ``num_rows`` scores, ordered by user and movie."""
    return head(scores, PAIR_KEYS, num_rows)


def compute_pair_points(events: DataFrame) -> DataFrame:
    """Sum ``points`` per user and movie, excluding null IDs. The sum is never null."""
    return (
        events.filter(filled(*PAIR_KEYS))
        .groupBy(*PAIR_KEYS)
        .agg(F.sum(points()).alias("points"))
    )


def fans(events: DataFrame) -> DataFrame:
    """Return the user-movie pairs with positive ``points``."""
    return compute_pair_points(events).filter(col("points") > 0)


def diff_scores(scores: DataFrame, previous_scores: DataFrame) -> DataFrame:
    """Return new and changed scores with their ``previous_score`` and upsert ``action``."""
    previous = previous_scores.select(
        *(col(name).alias(f"old_{name}") for name in PAIR_KEYS),
        col("total_score").alias("previous_score"),
        lit(True).alias("known"),
    )
    join_condition = all_of(
        col(name).eqNullSafe(col(f"old_{name}")) for name in PAIR_KEYS
    )
    action = when(col("known").isNull(), "inserted").when(
        ~col("total_score").eqNullSafe(col("previous_score")), "updated"
    )
    joined = scores.join(previous, join_condition, "left")
    changes = joined.select(
        *PAIR_KEYS, "total_score", "previous_score", action.alias("action")
    )
    return changes.filter(filled("action"))


def build_score_history(
    log: DataFrame, weights: SignalWeights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Build an SCD Type 2 history of each pair's score, versioned by run date.

    ``valid_to`` is exclusive, and null for the current score. Each pair is aggregated to one row
    per date before sorting, so its window partition is bounded by the number of dates.
    """
    valid_from = times.run_date(col("run_label")).alias("valid_from")
    date_window = Window.partitionBy(*PAIR_KEYS).orderBy("valid_from")
    scores = (
        log.groupBy(*PAIR_KEYS, valid_from)
        .agg(*build_component_aggregates(weights))
        .withColumns(
            {name: F.sum(name).over(date_window) for name in COMPONENT_COLUMNS}
        )
        .select(*PAIR_KEYS, "valid_from", total_score())
    )
    # Wrap the score in a struct to distinguish a null score from a missing previous row.
    score_struct = struct("total_score")
    has_changed = ~score_struct.eqNullSafe(lag(score_struct).over(date_window))
    versions = scores.withColumn("changed", has_changed).filter("changed")
    valid_to = lead("valid_from").over(date_window).alias("valid_to")
    return versions.select(*PAIR_KEYS, "valid_from", valid_to, "total_score")


def compute_run_totals(log: DataFrame) -> DataFrame:
    """Compute the event count and total points per run and movie."""
    return log.groupBy("run_label", "movie_id").agg(
        count("*").alias("events"), F.sum(points()).alias("points")
    )


def compute_decayed_scores(
    events: DataFrame, as_of: datetime, half_life: timedelta = times.WEEK
) -> DataFrame:
    """Compute scores at ``as_of``, halving an event's points for each full ``half_life`` of age."""
    as_of_time = times.instant(as_of)
    elapsed_half_lives = times.whole(
        times.elapsed_micros(col(EVENT_TIME_COLUMN), as_of_time), half_life
    )
    return (
        filter_timestamped_events(events, *PAIR_KEYS)
        .filter(col(EVENT_TIME_COLUMN) <= as_of_time)
        .groupBy(*PAIR_KEYS)
        .agg(
            F.sum(points() * F.pow(lit(0.5), elapsed_half_lives)).alias(
                "decayed_score"
            ),
            F.max(EVENT_TIME_COLUMN).alias("last_event"),
        )
    )


def top_movies_per_user(events: DataFrame, k: int = 10) -> DataFrame:
    """Return each user's top ``k`` movies among those with a positive score."""
    ranked = top_k(fans(events), ["user_id"], [desc("points"), "movie_id"], k)
    return ranked.select(
        "user_id", "rank", "movie_id", col("points").alias("total_score")
    )


def category_leaderboard(events: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` movies by points per category, using the category on each event."""
    movie_stats = (
        events.filter(filled("movie_category", "movie_id"))
        .groupBy("movie_category", "movie_id")
        .agg(
            F.sum(points()).alias("points"),
            count_distinct("user_id").alias("users"),
            avg(valid_rating()).alias("mean_rating"),
        )
    )
    ranked = top_k(movie_stats, ["movie_category"], [desc("points"), "movie_id"], k)
    return ranked.select(
        "movie_category", "rank", "movie_id", "points", "users", "mean_rating"
    )


def compute_category_affinity(events: DataFrame) -> DataFrame:
    """Aggregate points, events and movies per user and category; flag the favourite by points."""
    category_stats = (
        events.filter(filled("user_id", "movie_category"))
        .groupBy("user_id", "movie_category")
        .agg(
            F.sum(points()).alias("points"),
            count("*").alias("events"),
            count_distinct("movie_id").alias("movies"),
        )
    )
    rank_window = Window.partitionBy("user_id").orderBy(
        desc("points"), "movie_category"
    )
    user_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return category_stats.withColumns(
        {
            "event_share": col("events") / F.sum("events").over(user_window),
            "favourite": row_number().over(rank_window) == 1,
        }
    )


def estimate_score_quantiles(scores: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate each movie's p50, p90 and p99 score, with a rank error of 1 / ``accuracy``."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = percentile_approx("total_score", list(quantiles.values()), accuracy)
    movie_stats = (
        scores.filter(filled(*PAIR_KEYS, "total_score"))
        .groupBy("movie_id")
        .agg(count("*").alias("users"), estimates.alias("estimates"))
    )
    quantile_cols = {
        name: get("estimates", index) for index, name in enumerate(quantiles)
    }
    return movie_stats.select("movie_id", "users", *alias_columns(quantile_cols))
