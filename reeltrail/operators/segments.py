"""User segmentation: k-means on each user's distribution of interactions over movie categories."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    var_pop,
    when,
)

from reeltrail.functions.columns import filled
from reeltrail.schemas import MOVIE_CATEGORIES
from reeltrail.storage import materialize


class _SegmentStats(NamedTuple):
    number: int
    users: int
    mean: np.ndarray
    variance: np.ndarray

    @property
    def cost(self) -> float:
        return self.users * float(self.variance.sum())


def cluster_users_by_taste(
    events: DataFrame,
    num_segments: int = 8,
    categories: Sequence[str] = MOVIE_CATEGORIES,
    max_iterations: int = 20,
    tolerance: float = 0.01,
) -> DataFrame:
    """Assign each user a ``segment`` and compute their squared distance to its centroid.

    Lloyd's algorithm starts with one segment per dominant category and splits the highest-cost
    segments to reach ``num_segments``. The cost never increases, and the result is deterministic
    and fits at least as well as grouping by favourite category. It stops once the relative cost
    improvement is within ``tolerance``. Each iteration is one aggregation that returns a row per
    segment.
    """
    if num_segments < len(categories):
        raise ValueError("there must be at least one segment per category")
    category = col("movie_category")
    feature_cols = [f"share_{index}" for index in range(len(categories))]
    profiles = materialize(
        events.filter(filled("user_id") & category.isin(*categories))
        .groupBy("user_id")
        .agg(
            count("*").alias("events"),
            *(
                (count_if(category == name) / count("*")).alias(feature)
                for name, feature in zip(categories, feature_cols)
            ),
        )
    )

    assignment = _argmin([-col(feature) for feature in feature_cols])
    segment_stats = _collect_segment_stats(profiles, assignment, feature_cols)
    for _ in range(max_iterations if segment_stats else 0):
        previous_cost = sum(segment.cost for segment in segment_stats)
        centroids = _compute_centroids(segment_stats, num_segments)
        assignment = _argmin(
            [_squared_distance(feature_cols, centroid) for centroid in centroids]
        )
        segment_stats = _collect_segment_stats(profiles, assignment, feature_cols)
        if (
            sum(segment.cost for segment in segment_stats)
            >= (1 - tolerance) * previous_cost
        ):
            break

    distances = [
        when(
            col("segment") == segment.number,
            _squared_distance(feature_cols, segment.mean),
        )
        for segment in segment_stats
    ]
    return profiles.withColumn("segment", assignment).select(
        "user_id",
        "events",
        "segment",
        coalesce(*distances, lit(0.0)).alias("squared_distance"),
    )


def _collect_segment_stats(
    profiles: DataFrame, assignment: Column, feature_cols: Sequence[str]
) -> list[_SegmentStats]:
    stats_df = profiles.groupBy(assignment.alias("segment")).agg(
        count("*"),
        F.array(*map(avg, feature_cols)),
        F.array(*map(var_pop, feature_cols)),
    )
    return [
        _SegmentStats(segment_id, user_count, np.array(mean), np.array(variance))
        for segment_id, user_count, mean, variance in sorted(stats_df.collect())
    ]


def _compute_centroids(
    segment_stats: Sequence[_SegmentStats], num_segments: int
) -> list[np.ndarray]:
    """Return the segment means, plus new centroids that split the highest-cost segments.

    Each new centroid is offset from its segment's mean along the axis of highest variance.
    """
    centroids = [segment.mean for segment in segment_stats]
    for segment in sorted(segment_stats, key=lambda segment: -segment.cost)[
        : num_segments - len(segment_stats)
    ]:
        axis = segment.variance.argmax()
        centroid = segment.mean.copy()
        centroid[axis] += np.sqrt(segment.variance[axis])
        centroids.append(centroid)
    return centroids


def _squared_distance(feature_cols: Sequence[str], centroid: np.ndarray) -> Column:
    diffs = (
        f"({feature} - {float(value)!r}D)"
        for feature, value in zip(feature_cols, centroid)
    )
    return expr(" + ".join(f"{diff} * {diff}" for diff in diffs))


def _argmin(values: Sequence[Column]) -> Column:
    """Return the 0-based index of the minimum value, taking the first on ties."""
    array = F.array(*values)
    return (array_position(array, array_min(array)) - 1).cast("int")
