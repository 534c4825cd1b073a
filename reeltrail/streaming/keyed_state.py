"""Sessionization and ad attribution using keyed state in Spark's state store.

Spark's session windows and stream joins require a watermark, which would drop late events. These
operators manage their own state instead. State is keyed by event-time period as well as by user,
so per-key state does not grow with a user's history, and a batch loads only the periods it
updates. Rows are pre-aggregated before the shuffle to avoid skew from high-volume accounts.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from datetime import timedelta
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    col,
    collect_set,
    concat,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    size,
    struct,
    timestamp_micros,
    transform,
    unix_micros,
    when,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from reeltrail.functions import times
from reeltrail.operators.playback import VIEWING_KEYS
from reeltrail.operators.timelines import EVENT_TIME_COLUMN

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Each state key costs one Python call, so consecutive user IDs are bucketed under one key.
USERS_PER_KEY = 256

_SPAN_COLUMN_NAMES = ["user_id", "first", "last", "events", "points"]
_SPAN_SCHEMA = ", ".join(f"{name} long" for name in _SPAN_COLUMN_NAMES)


def sessionize_stream(
    events_df: DataFrame, gap: timedelta, period: timedelta
) -> DataFrame:
    """Emit all sessions for each ``user_id`` and ``period`` affected by a batch, in update mode.

    Sessions are more than ``gap`` apart, so a key stores at most ``period / gap`` sessions per
    user, regardless of event volume. Sessions are split at period boundaries.

    Args:
        events_df: A stream with non-null ``user_id``, ``event_time`` and ``points`` columns.

    Returns:
        ``user_id``, ``period``, ``first_time``, ``last_time``, ``events`` and ``points``.
    """
    event_time = col(EVENT_TIME_COLUMN)
    bucketed_df = events_df.select(
        (col("user_id") - pmod("user_id", lit(USERS_PER_KEY))).alias("users"),
        times.period(event_time, period).alias("period"),
        "user_id",
        times.period(event_time, gap).alias("slot"),
        unix_micros(event_time).alias("at"),
        col("points").cast("long"),
    )
    sessions_df = (
        bucketed_df.mapInArrow(
            _aggregate_slots, f"users long, period long, {_SPAN_SCHEMA}"
        )
        .groupBy("users", "period")
        .applyInPandasWithState(
            partial(_update_sessions, times.to_micros(gap)),
            _SPAN_SCHEMA,
            "sessions binary",
            "update",
            GroupStateTimeout.NoTimeout,
        )
    )
    first_time, last_time = (timestamp_micros(name) for name in ("first", "last"))
    time_columns = {
        "period": times.period(first_time, period),
        "first_time": first_time,
        "last_time": last_time,
    }
    return sessions_df.withColumns(time_columns).select(
        "user_id", *time_columns, "events", "points"
    )


def collect_clicks_and_plays(
    events_df: DataFrame, attribution_window: timedelta, period: timedelta
) -> DataFrame:
    """Collect ``clicks`` and ``plays`` for each visitor, movie and ``period`` that has a click.

    Each key stores its period's distinct clicks and plays, plus the earliest play from a later
    period. A shorter period reduces per-key state but replicates each play to more preceding
    periods. Pass each batch of this streaming aggregation to `match_first_plays`.

    Args:
        events_df: A stream of ``user_id``, ``movie_id``, ``event_time``, ``is_click`` (false for
            plays) and ``utm_campaign``. Only ``utm_campaign`` may be null.
        attribution_window: Maximum time from a click to a matching play.
    """
    event_time = col(EVENT_TIME_COLUMN)
    is_click = col("is_click")
    event_period = times.period(event_time, period)
    earliest_period = when(is_click, event_period).otherwise(
        times.period(times.shift_timestamp(event_time, -attribution_window), period)
    )
    is_later_period = event_period > col("period")
    collected_df = (
        events_df.withColumn("period", explode(sequence(earliest_period, event_period)))
        .groupBy(*VIEWING_KEYS, "period")
        .agg(
            collect_set(
                when(is_click, struct(EVENT_TIME_COLUMN, "utm_campaign"))
            ).alias("clicks"),
            collect_set(when(~is_click & ~is_later_period, event_time)).alias("plays"),
            F.min(when(is_later_period, event_time)).alias("later"),
        )
    )
    plays = array_compact(array_append("plays", col("later")))
    return (
        collected_df.where(size("clicks") > 0).withColumn("plays", plays).drop("later")
    )


def match_first_plays(
    collected_df: DataFrame, attribution_window: timedelta
) -> DataFrame:
    """Match each click from `collect_clicks_and_plays` to its first play within the window."""
    keys = [*VIEWING_KEYS, "period"]
    event_time = col(EVENT_TIME_COLUMN)
    clicks = transform(
        "clicks",
        lambda click: struct(
            click[EVENT_TIME_COLUMN].alias(EVENT_TIME_COLUMN), click.alias("click")
        ),
    )
    plays = transform(
        "plays",
        lambda play_time: struct(
            play_time.alias(EVENT_TIME_COLUMN), lit(None).alias("click")
        ),
    )
    descending_window = Window.partitionBy(*keys).orderBy(event_time.desc())
    timeline_df = collected_df.select(*keys, inline(concat(clicks, plays))).withColumn(
        "next", F.min(when(col("click").isNull(), event_time)).over(descending_window)
    )
    is_within_window = times.elapsed_micros(event_time, col("next")) <= times.to_micros(
        attribution_window
    )
    return timeline_df.where(col("click").isNotNull()).select(
        *keys,
        "click.utm_campaign",
        event_time.alias("click_time"),
        when(is_within_window, col("next")).alias("play_time"),
    )


def _aggregate_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate each batch into one span per user and time slot.

    A slot is as long as the session gap, so it cannot contain a break between sessions.
    """
    keys = ["users", "period", "user_id"]
    aggregations = [("at", "min"), ("at", "max"), ("at", "count"), ("points", "sum")]
    rename_map = dict(zip(map("_".join, aggregations), _SPAN_COLUMN_NAMES[1:]))
    for batch in batches:
        slots = (
            pa.table(batch)
            .group_by([*keys, "slot"], use_threads=False)
            .aggregate(aggregations)
        )
        yield from slots.select([*keys, *rename_map]).rename_columns(
            rename_map
        ).to_batches()


def _update_sessions(
    gap_micros: int, key: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    (state_bytes,) = state.get if state.exists else (b"",)
    sessions = np.frombuffer(state_bytes, "<i8").reshape(-1, len(_SPAN_COLUMN_NAMES))
    updated_user_ids = set()
    for pdf in pdf_iter:
        spans = pdf.to_numpy()[:, len(key) :]
        sessions = _merge_spans(np.concatenate([sessions, spans]), gap_micros)
        updated_user_ids.update(spans[:, 0].tolist())
    state.update((sessions.astype("<i8").tobytes(),))
    yield pd.DataFrame(
        sessions[np.isin(sessions[:, 0], list(updated_user_ids))],
        columns=_SPAN_COLUMN_NAMES,
    )


def _merge_spans(spans: np.ndarray, gap_micros: int) -> np.ndarray:
    """Merge each user's spans that are at most ``gap_micros`` apart."""
    user_ids, start_times, end_times, event_counts, points = spans[
        np.lexsort((spans[:, 1], spans[:, 0]))
    ].T
    # Offset the timelines to be more than one gap apart, so different users' spans never merge.
    offsets = (user_ids - user_ids[0]) * (
        end_times.max() - start_times.min() + gap_micros + 1
    )
    idle_micros = (start_times + offsets)[1:] - np.maximum.accumulate(
        end_times + offsets
    )[:-1]
    start_indices = np.flatnonzero(np.append(True, idle_micros > gap_micros))
    session_ends = np.maximum.reduceat(end_times, start_indices)
    totals = np.add.reduceat([event_counts, points], start_indices, 1)
    return np.column_stack(
        [user_ids[start_indices], start_times[start_indices], session_ends, *totals]
    )
