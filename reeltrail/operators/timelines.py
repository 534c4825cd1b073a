"""Order-dependent operators on each key's events: next event, as-of join and sessionization.

A window partitioned by visitor would put the entire history of a hot key, such as a bot or shared
account, into one task. To avoid this skew, these operators split each timeline into short time
slices, process the slices in parallel, and link them through one or two boundary rows each. A task
therefore holds at most one slice of a key's distinct events, or a number of rows bounded by the
time range.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    last,
    lead,
    row_number,
    struct,
    unix_micros,
    when,
)

from reeltrail.functions.columns import filled, pushdown_barrier
from reeltrail.functions.times import (
    elapsed_micros,
    event_time,
    to_micros,
    period,
    whole,
)

EVENT_TIME_COLUMN = "event_time"
# Spreads a burst of a few minutes over dozens of slices, with only three million to link per year.
SLICE_DURATION = timedelta(seconds=10)

PRECEDING_ROWS_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)


def filter_timestamped_events(events: DataFrame, *required_cols: str) -> DataFrame:
    """Add ``event_time`` and keep events where it and all ``required_cols`` are non-null."""
    parsed = events.filter(filled(*required_cols)).withColumn(
        EVENT_TIME_COLUMN, pushdown_barrier(event_time())
    )
    return parsed.filter(filled(EVENT_TIME_COLUMN))


def with_next_event(
    df: DataFrame, keys: Sequence[str], ties: Sequence[str], carry: Sequence[str]
) -> DataFrame:
    """Add ``next``: the ``event_time`` and ``carry`` columns of the key's next row, or null.

    Rows are ordered by ``event_time``, with ``ties`` as tiebreakers. Deduplicate the input first,
    since rows with the same timestamp fall into the same slice.
    """
    event_struct = struct(EVENT_TIME_COLUMN, *carry)
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(EVENT_TIME_COLUMN, *ties)
    sliced = (
        df.withColumn("_slice", period(col(EVENT_TIME_COLUMN), SLICE_DURATION))
        .repartition(*keys, "_slice")
        .withColumns(
            {
                "next": lead(event_struct).over(slice_window),
                "_place": row_number().over(slice_window),
            }
        )
    )
    # Each slice's first and last rows go to one partition per key; the rest stay split by slice.
    is_interior = (col("_place") > 1) & col("next").isNotNull()
    boundary_window = Window.partitionBy(*keys, when(is_interior, col("_slice")))
    next_across_slices = lead(event_struct).over(
        boundary_window.orderBy("_slice", "_place")
    )
    return sliced.withColumn("next", coalesce("next", next_across_slices)).drop(
        "_slice", "_place"
    )


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    tolerance: timedelta,
    forward: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Add ``match`` to each left row: the right row with the same key and nearest ``event_time``.

    The match is a struct of the right row's non-key columns, or null if there is none. Ties on
    timestamp resolve to the smallest row by those columns, nulls first. Join keys and timestamps
    must not be null. Deduplicate the left side first, since duplicates fall into the same slice.

    Args:
        tolerance: Maximum time difference to the match, inclusive.
        forward: Match later rows instead of earlier ones.
        strict: Exclude right rows with exactly the same timestamp.
    """
    value_cols = [
        name for name in right.columns if name not in (*keys, EVENT_TIME_COLUMN)
    ]
    candidate = (
        F.min(struct(EVENT_TIME_COLUMN, *value_cols))
        if value_cols
        else struct(EVENT_TIME_COLUMN)
    )
    candidates = right.groupBy(*keys, EVENT_TIME_COLUMN).agg(
        candidate.alias("_candidate")
    )
    sort_time = unix_micros(EVENT_TIME_COLUMN) * (-1 if forward else 1)
    timeline = (
        left.unionByName(candidates, allowMissingColumns=True)
        .withColumns(
            {
                "_slice": whole(sort_time, SLICE_DURATION),
                "_left": col("_candidate").isNull(),
            }
        )
        .repartition(*keys, "_slice")
    )

    slice_window = Window.partitionBy(*keys, "_slice")
    ordered_slice_window = slice_window.orderBy(
        sort_time, desc("_left") if strict else asc("_left")
    )
    forward_filled = timeline.withColumns(
        {
            "_candidate": last("_candidate", True).over(
                ordered_slice_window.rowsBetween(*_CUMULATIVE_FRAME)
            ),
            "_closes": lead("_left").over(ordered_slice_window).isNull(),
        }
    ).filter(col("_left") | col("_closes"))

    # Look up the last candidate of preceding slices on each slice's last row, then fill the slice.
    boundary_window = Window.partitionBy(
        *keys, when(~col("_closes"), col("_slice"))
    ).orderBy("_slice")
    previous_candidate = last("_candidate", True).over(
        boundary_window.rowsBetween(*PRECEDING_ROWS_FRAME)
    )
    matched = (
        forward_filled.withColumn("_earlier", when(col("_closes"), previous_candidate))
        .withColumn(
            "match", coalesce("_candidate", F.max("_earlier").over(slice_window))
        )
        .filter("_left")
    )
    in_tolerance = F.abs(
        elapsed_micros(col(EVENT_TIME_COLUMN), col("match")[EVENT_TIME_COLUMN])
    ) <= to_micros(tolerance)
    return matched.select(
        *left.columns, when(in_tolerance, col("match")).alias("match")
    )


def aggregate_session_slots(
    events: DataFrame, key: str, gap: timedelta, aggregates: Sequence[Column]
) -> DataFrame:
    """Aggregate events per key and ``gap``-long time slot, with ``first_time`` and ``last_time``.

    Inactivity within a slot cannot exceed the gap, so a slot is never split between sessions.
    """
    return (
        events.groupBy(key, period(col(EVENT_TIME_COLUMN), gap).alias("_slot"))
        .agg(
            F.min(EVENT_TIME_COLUMN).alias("first_time"),
            F.max(EVENT_TIME_COLUMN).alias("last_time"),
            *aggregates,
        )
        .drop("_slot")
    )


def with_session_start(intervals: DataFrame, key: str, gap: timedelta) -> DataFrame:
    """Add ``session_start``, assigning intervals at most ``gap`` apart to the same session.

    Intervals run from ``first_time`` to ``last_time`` and may overlap.
    """
    key_window = Window.partitionBy(key).orderBy("first_time", "last_time")
    latest_end = F.max("last_time").over(key_window.rowsBetween(*PRECEDING_ROWS_FRAME))
    idle_micros = elapsed_micros(latest_end, col("first_time"))
    new_session_start = when(
        idle_micros.isNull() | (idle_micros > to_micros(gap)), col("first_time")
    )
    marked = intervals.withColumn("session_start", new_session_start)
    return marked.withColumn("session_start", F.max("session_start").over(key_window))
