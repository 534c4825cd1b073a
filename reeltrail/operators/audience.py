"""Audience metrics: sessions, page transitions, active visitors and retention.

All metrics use event time and include only events with a user id and a parseable timestamp.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    explode,
    inline,
    lag,
    lead,
    least,
    lit,
    posexplode_outer,
    sequence,
    struct,
    when,
)

from reeltrail.functions import times
from reeltrail.functions.columns import filled, alias_columns, sum_columns
from reeltrail.functions.signals import is_event_type
from reeltrail.operators.timelines import (
    EVENT_TIME_COLUMN,
    aggregate_session_slots,
    filter_timestamped_events,
    with_next_event,
    with_session_start,
)

SESSION_GAP = timedelta(minutes=30)

# Trailing window length in days for each metric, including the activity date.
_ACTIVE_WINDOW_DAYS = {
    "daily_visitors": 1,
    "weekly_visitors": 7,
    "monthly_visitors": 28,
}
# The Unix epoch was a Thursday, three days after Monday.
_EPOCH_WEEKDAY = 3


def visitor_sessions(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Sessionize each visitor's events, splitting on inactivity longer than ``gap``.

    ``entry_campaign`` is the campaign of the earliest event that has one. Events are pre-aggregated
    by time slot before a visitor's slots are combined, and each slot stores only distinct movie
    ids, so its size is bounded by the catalogue.
    """
    campaign_touch = when(
        filled("utm_campaign"), struct(EVENT_TIME_COLUMN, "utm_campaign")
    )
    aggregations = {
        "events": count("*"),
        "plays": count_if(is_event_type("play_start")),
        "movies": collect_set("movie_id"),
        "entry": F.min(campaign_touch),
    }
    slots = aggregate_session_slots(
        filter_timestamped_events(events, "user_id"),
        "user_id",
        gap,
        alias_columns(aggregations),
    )
    # Exploding the movies duplicates each slot, so use only its first row to avoid double counting.
    exploded_slots = with_session_start(slots, "user_id", gap).select(
        "*", posexplode_outer("movies").alias("place", "movie_id")
    )
    is_first_row = coalesce("place", lit(0)) == 0
    return exploded_slots.groupBy("user_id", "session_start").agg(
        F.max("last_time").alias("session_end"),
        F.sum(when(is_first_row, col("events"))).alias("events"),
        F.sum(when(is_first_row, col("plays"))).alias("plays"),
        count_distinct("movie_id").alias("movies"),
        F.min("entry")["utm_campaign"].alias("entry_campaign"),
    )


def page_transitions(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Count page-to-page transitions. A null ``to_page`` is an exit: no next view within ``gap``."""
    views = (
        filter_timestamped_events(events, "user_id", "page")
        .groupBy("user_id", EVENT_TIME_COLUMN, "page")
        .count()
    )
    is_same_session = times.elapsed_micros(
        col(EVENT_TIME_COLUMN), col("next")[EVENT_TIME_COLUMN]
    ) <= times.to_micros(gap)
    next_page = when(is_same_session, col("next.page"))
    page_pairs = (
        with_next_event(views, ["user_id"], ties=["page"], carry=["page"])
        .groupBy(col("page").alias("from_page"), next_page.alias("onward"))
        .agg(count("*").alias("views"), F.sum(col("count") - 1).alias("copies"))
    )
    # Among duplicate views, all but the last count as self-transitions.
    transition_structs = array(
        struct(col("onward").alias("to_page"), col("views").alias("moves")),
        struct(col("from_page").alias("to_page"), col("copies").alias("moves")),
    )
    transitions = (
        page_pairs.select("from_page", inline(transition_structs))
        .filter(col("moves") > 0)
        .groupBy("from_page", "to_page")
        .agg(*sum_columns(["moves"]))
    )
    outgoing_total = F.sum("moves").over(Window.partitionBy("from_page"))
    return transitions.withColumn("share", col("moves") / outgoing_total)


def rolling_active_visitors(events: DataFrame) -> DataFrame:
    """Compute exact new, daily, 7-day and 28-day visitor counts for each UTC date with a visit.

    Each visit opens an activity interval that ends by the visitor's next visit, so a visitor counts
    once per date without a distinct count. Intervals are aggregated before being exploded by date.
    """
    max_window_days = max(_ACTIVE_WINDOW_DAYS.values())
    day = col("day")
    user_window = Window.partitionBy("user_id").orderBy("day")
    visits = _get_active_periods(
        events, times.period(col(EVENT_TIME_COLUMN), times.DAY).alias("day")
    )
    intervals = (
        visits.withColumns(
            {
                "is_new": lag(day).over(user_window).isNull(),
                "lasts": least(lead(day).over(user_window) - day, lit(max_window_days)),
            }
        )
        .groupBy("day", "is_new", "lasts")
        .count()
    )
    days_since_visit = col("age")
    conditions = {"new_visitors": col("is_new") & (days_since_visit == 0)}
    conditions.update(
        {name: days_since_visit < days for name, days in _ACTIVE_WINDOW_DAYS.items()}
    )
    counts = {
        name: F.sum(when(condition, col("count")).otherwise(0))
        for name, condition in conditions.items()
    }
    return (
        intervals.withColumn("age", explode(sequence(lit(0), col("lasts") - 1)))
        .groupBy(
            date_from_unix_date((day + days_since_visit).cast("int")).alias(
                "activity_date"
            )
        )
        .agg(*alias_columns(counts))
        .filter(col("daily_visitors") > 0)
    )


def weekly_retention(events: DataFrame) -> DataFrame:
    """Compute the share of each cohort active in each later week. Weeks start on Monday, UTC."""
    monday_aligned_time = times.shift_timestamp(
        col(EVENT_TIME_COLUMN), timedelta(days=_EPOCH_WEEKDAY)
    )
    week = times.period(monday_aligned_time, times.WEEK).cast("int")
    active_weeks = _get_active_periods(events, week.alias("week"))
    cohort = col("cohort")
    cohort_activity = (
        active_weeks.withColumn(
            "cohort", F.min("week").over(Window.partitionBy("user_id"))
        )
        .groupBy(
            date_from_unix_date(cohort * 7 - _EPOCH_WEEKDAY).alias("cohort_week"),
            (col("week") - cohort).alias("weeks_since"),
        )
        .agg(count("*").alias("active_visitors"))
    )
    cohort_size = F.max("active_visitors").over(Window.partitionBy("cohort_week"))
    return cohort_activity.withColumn("cohort_size", cohort_size).withColumn(
        "retention", col("active_visitors") / col("cohort_size")
    )


def _get_active_periods(events: DataFrame, period: Column) -> DataFrame:
    """Deduplicate to one row per visitor and period, bounding per-visitor window partitions."""
    return (
        filter_timestamped_events(events, "user_id")
        .select("user_id", period)
        .distinct()
    )
