"""Likes and ratings as opinions, of which a user's latest replaces their earlier ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    pmod,
    shiftleft,
    shiftright,
    timestamp_micros,
    unix_micros,
)

from reeltrail.functions.columns import filled, sum_columns
from reeltrail.functions.signals import (
    MAX_RATING,
    like_points,
    points,
    valid_like,
    valid_rating,
)
from reeltrail.operators.scoring import PAIR_KEYS
from reeltrail.operators.timelines import EVENT_TIME_COLUMN, filter_timestamped_events

_TIMESTAMP_COLUMNS = {"liked": "liked_at", "rating": "rated_at"}
_VALUE_BITS = MAX_RATING.bit_length()


def latest_opinions(events: DataFrame, *measures: Column) -> DataFrame:
    """Each user's latest like and rating of each movie. Works on a table or a stream.

    Event time decides and not arrival. Of two opinions at one instant, the greater value wins.

    Args:
        measures: Further aggregates over all of a pair's likes and ratings.
    """
    valid = events.withColumns({"liked": valid_like(), "rating": valid_rating()})
    # Time and value are packed into one number, which keeps the aggregation a hash aggregation.
    time = shiftleft(unix_micros(EVENT_TIME_COLUMN), _VALUE_BITS)
    latest = (
        filter_timestamped_events(
            valid.filter(filled("liked") | filled("rating")), *PAIR_KEYS
        )
        .groupBy(*PAIR_KEYS)
        .agg(
            *(F.max(time + col(value)).alias(value) for value in _TIMESTAMP_COLUMNS),
            *measures,
        )
    )
    unpacked = {}
    for value, time_of_value in _TIMESTAMP_COLUMNS.items():
        unpacked[value] = pmod(value, 2**_VALUE_BITS).cast("int")
        unpacked[time_of_value] = timestamp_micros(shiftright(value, _VALUE_BITS))
    return latest.withColumns(unpacked)


def superseded_opinions(events: DataFrame) -> DataFrame:
    """Per movie, the likes and ratings that a later one replaces, and what they add to its score.

    Preference scores add up every opinion. ``points`` is what they earn that way, and
    ``latest_points`` what they would earn if only each user's latest like and rating counted.
    """
    pairs = latest_opinions(
        events, count("*").alias("opinions"), F.sum(points()).alias("points")
    )
    return pairs.groupBy("movie_id").agg(
        *sum_columns(["opinions"]),
        (F.sum("opinions") - count("liked") - count("rating")).alias("superseded"),
        *sum_columns(["points"]),
        F.sum(like_points() + coalesce("rating", lit(0))).alias("latest_points"),
    )
