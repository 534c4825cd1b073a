"""Playback analytics: ad attribution, play completion and viewing duration."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from reeltrail.functions import times
from reeltrail.functions.columns import filled, sum_columns
from reeltrail.functions.signals import is_event_type
from reeltrail.operators.ranking import compute_median_duration
from reeltrail.operators.timelines import (
    EVENT_TIME_COLUMN,
    asof_join,
    filter_timestamped_events,
    with_next_event,
)
from reeltrail.storage import child, materialize, create_scratch_folder

VIEWING_KEYS = ("user_id", "movie_id")
MAX_PLAY_DURATION = timedelta(hours=4)
AD_ATTRIBUTION_WINDOW = timedelta(minutes=30)

# Features that are available when a play starts.
_CONTEXT_COLUMNS = ("movie_category", "utm_source", "utm_medium", "utm_campaign")


def filter_viewing_events(events: DataFrame, *event_types: str) -> DataFrame:
    """Return events of the given types that have a user, a movie and a parseable timestamp."""
    return filter_timestamped_events(
        events.filter(is_event_type(*event_types)), *VIEWING_KEYS
    )


def compute_play_durations(
    events: DataFrame, max_duration: timedelta = MAX_PLAY_DURATION
) -> DataFrame:
    """Return one row per distinct play, with its ``duration`` in microseconds if it was completed.

    A completion is matched to the latest earlier play of the same user and movie, unless that
    play started more than ``max_duration`` before it.
    """
    play_events = filter_viewing_events(events, "play_start", "play_complete").select(
        *VIEWING_KEYS, EVENT_TIME_COLUMN, is_event_type("play_start").alias("is_start")
    )
    # On equal timestamps a completion sorts first, so it is matched to the previous play.
    with_next = with_next_event(
        play_events.distinct(), VIEWING_KEYS, ties=["is_start"], carry=["is_start"]
    )
    duration = times.elapsed_micros(
        col(EVENT_TIME_COLUMN), col("next")[EVENT_TIME_COLUMN]
    )
    is_completed = ~col("next.is_start") & (duration <= times.to_micros(max_duration))
    return with_next.filter("is_start").select(
        *VIEWING_KEYS, EVENT_TIME_COLUMN, when(is_completed, duration).alias("duration")
    )


def compute_play_intervals(
    events: DataFrame, max_duration: timedelta = MAX_PLAY_DURATION
) -> DataFrame:
    """Return each distinct play's ``start`` and exclusive ``end`` in epoch microseconds.

    A play ends at the user's next strictly later start or completion of the same movie, or after
    ``max_duration``, whichever comes first.
    """
    deduplicated = (
        filter_viewing_events(events, "play_start", "play_complete")
        .groupBy(*VIEWING_KEYS, EVENT_TIME_COLUMN)
        .agg(bool_or(is_event_type("play_start")).alias("is_start"))
    )
    start = unix_micros(EVENT_TIME_COLUMN)
    end = least(
        unix_micros(col("next")[EVENT_TIME_COLUMN]),
        start + times.to_micros(max_duration),
    )
    plays = with_next_event(deduplicated, VIEWING_KEYS, ties=[], carry=[]).filter(
        "is_start"
    )
    return plays.select(start.alias("start"), end.alias("end"))


def compute_peak_concurrency(intervals: DataFrame) -> DataFrame:
    """Return each UTC hour's active play count, peak concurrency and earliest time of that peak.

    Intervals are split at hour boundaries, so no running sum crosses an hour. Within an hour, the
    running sum is computed per second and then offset by the total of the preceding seconds, so
    even the busiest hour is distributed across tasks.
    """
    hour = col("hour")
    change_time = col("at")
    delta = col("change")
    start = col("start")
    end = col("end")
    micros_per_hour = times.to_micros(times.HOUR)
    hours = sequence(times.whole(start, times.HOUR), times.whole(end - 1, times.HOUR))
    endpoints = array(
        struct(
            greatest(start, hour * micros_per_hour).alias("at"), lit(1).alias("change")
        ),
        struct(end.alias("at"), lit(-1).alias("change")),
    )
    deltas = (
        intervals.withColumn("hour", explode(hours))
        .select("hour", inline(endpoints))
        .filter(change_time < (hour + 1) * micros_per_hour)
        .groupBy("at")
        .agg(F.sum(delta).alias("change"), count_if(delta > 0).alias("plays"))
        .withColumn("second", times.whole(change_time, times.SECOND))
    )
    running_sum = F.sum(delta).over(Window.partitionBy("second").orderBy(change_time))
    per_second = (
        deltas.withColumn(
            "peak",
            struct(running_sum.alias("level"), (-change_time).alias("earliness")),
        )
        .groupBy("second")
        .agg(F.max("peak").alias("peak"), *sum_columns(["change", "plays"]))
        .withColumn(
            "hour",
            times.whole(col("second") * times.to_micros(times.SECOND), times.HOUR),
        )
    )
    offset = F.sum(delta).over(Window.partitionBy("hour").orderBy("second")) - delta
    peak = struct((offset + col("peak.level")).alias("level"), "peak.earliness")
    return (
        per_second.withColumn("peak", peak)
        .groupBy("hour")
        .agg(F.max("peak").alias("peak"), *sum_columns(["plays"]))
        .select(
            times.period_start(hour, times.HOUR).alias("hour_start"),
            "plays",
            col("peak.level").alias("peak_plays"),
            timestamp_micros(-col("peak.earliness")).alias("peak_at"),
        )
    )


def movie_play_completion(events: DataFrame) -> DataFrame:
    """Return each movie's play count, completion rate and exact median viewing time."""
    plays = materialize(compute_play_durations(events).select("movie_id", "duration"))
    play_counts = plays.groupBy("movie_id").agg(
        count("*").alias("plays"), count("duration").alias("completed")
    )
    medians = compute_median_duration(plays, "movie_id", "duration", step=times.SECOND)
    return play_counts.join(medians, "movie_id", "left").select(
        "movie_id",
        "plays",
        "completed",
        (col("completed") / col("plays")).alias("completion_rate"),
        (col("median") / times.to_micros(times.SECOND)).alias("median_seconds"),
    )


def predict_completion_probability(
    events: DataFrame, cutoff: datetime, l2_penalty: float = 4.0
) -> DataFrame:
    """Train on plays before ``cutoff`` and predict the completion probability of the rest.

    The model is a logistic regression on the movie and the marketing tags of the play's own
    events. It is trained only on plays whose outcome was final before the cutoff.

    Args:
        l2_penalty: Regularization strength, which shrinks coefficients of rare values towards 0.
    """
    grouped_starts = filter_viewing_events(events, "play_start").groupBy(
        *VIEWING_KEYS, EVENT_TIME_COLUMN
    )
    plays = grouped_starts.agg(*(F.min(name).alias(name) for name in _CONTEXT_COLUMNS))
    completions = filter_viewing_events(events, "play_complete").select(
        *VIEWING_KEYS, EVENT_TIME_COLUMN
    )
    outcomes = asof_join(
        plays, completions, VIEWING_KEYS, MAX_PLAY_DURATION, forward=True, strict=True
    )
    plays = materialize(
        outcomes.withColumn("completed", filled("match"))
        .drop("match")
        .fillna("", _CONTEXT_COLUMNS)
    )

    train_plays = plays.filter(
        col(EVENT_TIME_COLUMN) < times.instant(cutoff - MAX_PLAY_DURATION)
    )
    test_plays = plays.filter(col(EVENT_TIME_COLUMN) >= times.instant(cutoff))
    scored = _with_probability(train_plays, test_plays, l2_penalty)
    return scored.select(
        *VIEWING_KEYS,
        col(EVENT_TIME_COLUMN).alias("play_time"),
        "completed",
        "probability",
    )


def _with_probability(
    train_plays: DataFrame, test_plays: DataFrame, l2_penalty: float
) -> DataFrame:
    num_plays, num_completed = train_plays.agg(
        count("*"), count_if("completed")
    ).first()
    if num_completed in (0, num_plays):
        return test_plays.withColumn(
            "probability", lit((num_completed + 1) / (num_plays + 2))
        )

    feature_cols = ["movie_id", *_CONTEXT_COLUMNS]
    hasher = FeatureHasher(
        inputCols=feature_cols, outputCol="features", numFeatures=2**16
    )
    # Collapse identical plays into one weighted example so duplicates add no cost per iteration.
    examples = train_plays.groupBy(
        *feature_cols, col("completed").cast("double").alias("label")
    ).count()
    model = LogisticRegression(
        weightCol="count",
        regParam=l2_penalty / num_plays,
        standardization=False,
        maxIter=30,
        tol=1e-4,
        probabilityCol="classes",
    ).fit(hasher.transform(examples))
    # Save and reload to drop the training summary, which would serialize the session into tasks.
    model_path = child(
        create_scratch_folder(test_plays.sparkSession, "model"), "completion"
    )
    model.save(model_path)
    scored = LogisticRegressionModel.load(model_path).transform(
        hasher.transform(test_plays)
    )
    return scored.withColumn("probability", vector_to_array("classes")[1])
