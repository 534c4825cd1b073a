"""Marketing campaign metrics: rollups, reach, funnels and last-touch attribution."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count_distinct,
    count_if,
    date_add,
    explode,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from reeltrail.functions import times
from reeltrail.functions.columns import (
    filled,
    null_as_false,
    alias_columns,
    sum_columns,
)
from reeltrail.functions.signals import activity_counts, is_event_type
from reeltrail.operators.timelines import (
    EVENT_TIME_COLUMN,
    asof_join,
    filter_timestamped_events,
)
from reeltrail.storage import materialize

UTM_COLUMNS = ("utm_campaign", "utm_source", "utm_medium", "utm_content")

# 2 ** 14 registers give a standard error of 0.8%.
_HLL_PRECISION = 14


def campaign_rollup(events: DataFrame) -> DataFrame:
    """Roll up activity counts and exact visitors by UTM tag, from ``depth`` 0 (grand total) to 4.

    ``depth`` distinguishes a subtotal from a group whose tag is null. The grand total row is
    returned even for empty input.
    """
    counts = activity_counts()
    visitor_activity = events.groupBy(*UTM_COLUMNS, "user_id").agg(
        F.count("*").alias("rows"), *alias_columns(counts)
    )
    zero_row = events.sparkSession.sql("SELECT 0 AS rows").withColumns(
        dict.fromkeys(counts, lit(0))
    )
    depth = len(UTM_COLUMNS) - bit_count(grouping_id())
    return (
        visitor_activity.unionByName(zero_row, allowMissingColumns=True)
        .rollup(*UTM_COLUMNS)
        .agg(
            depth.alias("depth"),
            *sum_columns(["rows", *counts]),
            count_distinct("user_id").alias("visitors"),
        )
        .filter((col("rows") > 0) | (col("depth") == 0))
        .select("depth", *UTM_COLUMNS, *counts, "visitors")
    )


def estimate_campaign_reach(events: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate distinct visitors per campaign for each UTC date and its trailing ``window_days``.

    Only one HyperLogLog sketch per campaign and date is shuffled; the trailing window is their union.
    """
    date = col("activity_date")
    day_offset = col("age")
    daily_sketches = (
        filter_timestamped_events(events, "user_id")
        .groupBy(
            "utm_campaign",
            times.calendar_date(col(EVENT_TIME_COLUMN)).alias("activity_date"),
        )
        .agg(
            F.count("*").alias("events"),
            hll_sketch_agg(xxhash64("user_id"), _HLL_PRECISION).alias("sketch"),
        )
        .withColumn("daily_reach", hll_sketch_estimate("sketch"))
    )
    return (
        daily_sketches.withColumn(
            "age", explode(sequence(lit(0), lit(window_days - 1)))
        )
        .groupBy("utm_campaign", date_add(date, day_offset).alias("activity_date"))
        .agg(
            F.max(when(day_offset == 0, col("events"))).alias("events"),
            F.max(when(day_offset == 0, col("daily_reach"))).alias("daily_reach"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("weekly_reach"),
        )
        .filter(filled("events"))
    )


def campaign_funnel(
    events: DataFrame, conversion_window: timedelta = times.DAY
) -> DataFrame:
    """Count visitors per campaign who clicked its ad, then started a play, then completed one.

    Both later steps must occur within ``conversion_window`` of the visitor's first click on the
    campaign. The funnel events are materialized so that the log is read and parsed only once.
    """
    is_click = is_event_type("ad_click")
    campaign = when(is_click, col("utm_campaign")).alias("utm_campaign")
    funnel_events = materialize(
        filter_timestamped_events(
            events.filter(is_event_type("ad_click", "play_start", "play_complete")),
            "user_id",
        )
        .groupBy(
            "user_id", "event_type", campaign, when(~is_click, col(EVENT_TIME_COLUMN))
        )
        .agg(F.min(EVENT_TIME_COLUMN).alias(EVENT_TIME_COLUMN))
        .select("user_id", "event_type", "utm_campaign", EVENT_TIME_COLUMN)
    )
    first_clicks = funnel_events.filter(filled("utm_campaign")).drop("event_type")
    starts, completions = (
        funnel_events.filter(is_event_type(event_type)).select(
            "user_id", EVENT_TIME_COLUMN
        )
        for event_type in ("play_start", "play_complete")
    )
    match_time = col("match")[EVENT_TIME_COLUMN]
    clicks_with_starts = asof_join(
        first_clicks, starts, ["user_id"], conversion_window, forward=True
    ).select(
        "user_id",
        "utm_campaign",
        times.shift_timestamp(col(EVENT_TIME_COLUMN), conversion_window).alias(
            "deadline"
        ),
        match_time.isNotNull().alias("started"),
        coalesce(match_time, col(EVENT_TIME_COLUMN)).alias(EVENT_TIME_COLUMN),
    )
    return (
        asof_join(
            clicks_with_starts,
            completions,
            ["user_id"],
            conversion_window,
            forward=True,
        )
        .groupBy("utm_campaign")
        .agg(
            F.count("*").alias("clicked"),
            count_if("started").alias("started"),
            count_if(
                col("started") & null_as_false(match_time <= col("deadline"))
            ).alias("completed"),
        )
        .withColumn("completion_rate", col("completed") / col("clicked"))
    )


def creative_comparison(
    events: DataFrame, conversion_window: timedelta = times.DAY
) -> DataFrame:
    """Compare each creative's play start rate with that of the campaign's other creatives.

    A visitor is assigned to the creative of their first click on the campaign (ties go to the
    smallest ``utm_content``), and counts as ``started`` if they start a play within
    ``conversion_window`` of that click. ``z_score`` is the pooled two-proportion z-test statistic;
    an absolute value above 2 is unlikely to be due to chance. It is null when there is nothing to
    compare.
    """
    first_click = F.min(struct(EVENT_TIME_COLUMN, "utm_content")).alias("first")
    first_clicks = (
        _group_campaign_clicks(events)
        .agg(first_click)
        .select("user_id", "utm_campaign", "first.*")
    )
    creatives = (
        asof_join(
            first_clicks,
            _get_event_times(events, "play_start"),
            ["user_id"],
            conversion_window,
            forward=True,
        )
        .groupBy("utm_campaign", "utm_content")
        .agg(F.count("*").alias("visitors"), F.count("match").alias("started"))
    )
    visitors = col("visitors")
    started = col("started")
    total_visitors, total_started = (
        F.sum(count).over(Window.partitionBy("utm_campaign"))
        for count in (visitors, started)
    )
    other_visitors = total_visitors - visitors
    pooled_rate = total_started / total_visitors
    variance = (
        pooled_rate
        * (1 - pooled_rate)
        * (1 / visitors + try_divide(lit(1), other_visitors))
    )
    return creatives.withColumns(
        {
            "start_rate": started / visitors,
            "others_rate": try_divide(total_started - started, other_visitors),
        }
    ).withColumn(
        "z_score", try_divide(col("start_rate") - col("others_rate"), sqrt(variance))
    )


def last_touch_attribution(
    events: DataFrame, lookback_window: timedelta = times.WEEK
) -> DataFrame:
    """Attribute each play to the campaign, source and medium of the visitor's last ad click.

    Plays with no click in the ``lookback_window`` are grouped into one row with ``attributed`` false.
    """
    utm_cols = UTM_COLUMNS[:3]
    plays = (
        _get_event_times(events, "play_start")
        .groupBy("user_id", EVENT_TIME_COLUMN)
        .count()
    )
    clicks = filter_timestamped_events(
        events.filter(is_event_type("ad_click")), "user_id"
    ).select("user_id", EVENT_TIME_COLUMN, *utm_cols)
    plays_with_clicks = asof_join(plays, clicks, ["user_id"], lookback_window).select(
        "user_id",
        "count",
        filled("match").alias("attributed"),
        *(f"match.{name}" for name in utm_cols),
    )
    return plays_with_clicks.groupBy("attributed", *utm_cols).agg(
        F.sum("count").alias("plays"), count_distinct("user_id").alias("visitors")
    )


def _group_campaign_clicks(events: DataFrame) -> GroupedData:
    """Group ad clicks by visitor and campaign."""
    keys = ("user_id", "utm_campaign")
    return filter_timestamped_events(
        events.filter(is_event_type("ad_click")), *keys
    ).groupBy(*keys)


def _get_event_times(events: DataFrame, event_type: str) -> DataFrame:
    return filter_timestamped_events(
        events.filter(is_event_type(event_type)), "user_id"
    ).select("user_id", EVENT_TIME_COLUMN)
