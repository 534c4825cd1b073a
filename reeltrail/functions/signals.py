"""Column expressions for interaction preference signals and activity event counts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

MIN_RATING, MAX_RATING = 0, 5


@dataclass(frozen=True)
class SignalWeights:
    """Points per click, like and dislike, and multipliers for rating and review values."""

    click: int = 1
    like: int = 3
    dislike: int = -3
    rating: int = 1
    review: int = 1


DEFAULT_WEIGHTS = SignalWeights()


def is_event_type(*event_types: str) -> Column:
    """Check whether the event has one of these types (case- and whitespace-sensitive)."""
    return col("event_type").isin(*event_types)


def build_signal_columns(weights: SignalWeights = DEFAULT_WEIGHTS) -> dict[str, Column]:
    """Return the four interaction signal columns, keyed by name.

    A signal is 0 for other event types. It is null when a rating or review is missing its value,
    so that a user-movie pair with no other events gets a null score rather than 0.
    """
    signal_specs = {
        "rating": ("rating_submit", col("rating") * weights.rating),
        "review": ("review_submit", col("review") * weights.review),
        "click": ("movie_click", lit(weights.click)),
        "like": ("like_click", like_points(weights)),
    }
    return {
        name: when(is_event_type(event_type), value).otherwise(0)
        for name, (event_type, value) in signal_specs.items()
    }


def like_points(weights: SignalWeights = DEFAULT_WEIGHTS) -> Column:
    """Return the like weight if ``liked`` is 1, the dislike weight if it is 0, and otherwise 0."""
    liked = col("liked")
    return when(liked == 1, weights.like).when(liked == 0, weights.dislike).otherwise(0)


def points(weights: SignalWeights = DEFAULT_WEIGHTS) -> Column:
    """Return an interaction's total points, treating a missing value as 0."""
    first, *rest = build_signal_columns(weights).values()
    return coalesce(sum(rest, first), lit(0))


def valid_rating() -> Column:
    """Return the rating of a ``rating_submit`` event if it is in range, otherwise null."""
    rating = col("rating")
    return when(
        is_event_type("rating_submit") & rating.between(MIN_RATING, MAX_RATING), rating
    )


def valid_like() -> Column:
    """Return 1 for a like, 0 for a dislike, and null otherwise."""
    return when(is_event_type("like_click") & col("liked").isin(0, 1), col("liked"))


def activity_counts() -> dict[str, Column]:
    """Return count aggregates for events with a non-null type, ad clicks and play events."""
    return {
        "events": count("event_type"),
        "ad_clicks": count_if(is_event_type("ad_click")),
        "play_starts": count_if(is_event_type("play_start")),
        "play_completes": count_if(is_event_type("play_complete")),
    }
