"""Data quality checks on ingested events: gaps, rule violations, duplicates, latency and volume."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    first,
    get,
    inline,
    lead,
    lit,
    lower,
    map_from_entries,
    min_by,
    pmod,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    trim,
    try_element_at,
    when,
)

from reeltrail.functions import times
from reeltrail.functions.columns import (
    any_of,
    digest,
    filled,
    first_match,
    null_as_false,
    alias_columns,
)
from reeltrail.functions.signals import is_event_type, valid_like, valid_rating
from reeltrail.operators.reports import is_missing
from reeltrail.operators.timelines import EVENT_TIME_COLUMN, filter_timestamped_events
from reeltrail.schemas import EventKind

# The event type that is expected to populate each optional interaction column.
EVENT_TYPE_BY_COLUMN = {
    "rating": "rating_submit",
    "review": "review_submit",
    "liked": "like_click",
}

_BASELINE_DAYS = 7
_SKETCH_MERGE_GROUPS = 256


def null_ratio_by_day(log: DataFrame, kind: EventKind) -> DataFrame:
    """Return the count and ratio of missing values per run date and column."""
    null_counts = {name: count_if(is_missing(name)) for name in kind.columns}
    daily_counts = log.groupBy(times.run_date(col("run_label")).alias("run_date")).agg(
        F.count("*").alias("row_count"), *alias_columns(null_counts)
    )
    unpivoted = daily_counts.unpivot(
        ["run_date", "row_count"], kind.columns, "column_name", "null_count"
    )
    ratio = (col("null_count") / col("row_count")).alias("null_ratio")
    return unpivoted.select("run_date", "column_name", "row_count", "null_count", ratio)


def build_interaction_rules() -> dict[str, Column]:
    """Return the violation condition of each interaction validation rule, keyed by rule name."""
    detail_types = EVENT_TYPE_BY_COLUMN.values()
    expected_page = when(is_event_type("movie_click"), "main").when(
        is_event_type(*detail_types), "movie_detail"
    )
    return {
        "missing_id": ~filled("user_id", "movie_id"),
        "bad_time": is_missing("timestamp"),
        "unknown_type": expected_page.isNull(),
        "bad_rating": is_event_type("rating_submit") & valid_rating().isNull(),
        "bad_review": is_event_type("review_submit")
        & ~null_as_false(col("review").isin(0, 1)),
        "bad_liked": is_event_type("like_click") & valid_like().isNull(),
        "stray_value": any_of(
            filled(name) & ~null_as_false(is_event_type(event_type))
            for name, event_type in EVENT_TYPE_BY_COLUMN.items()
        ),
        "wrong_page": expected_page.isNotNull()
        & ~col("page").eqNullSafe(expected_page),
    }


def count_rule_violations(log: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Count the rows that violate each rule per run. A row may violate multiple rules."""
    run_counts = log.groupBy("run_label").agg(
        F.count("*").alias("row_count"),
        *(count_if(is_violated).alias(name) for name, is_violated in rules.items()),
    )
    unpivoted = run_counts.unpivot(
        ["run_label", "row_count"], list(rules), "rule", "violations"
    )
    return unpivoted.select("run_label", "rule", "violations", "row_count")


def relanded_rows(log: DataFrame, kind: EventKind) -> DataFrame:
    """Count each run's new events, duplicates of earlier runs, and duplicates within the run.

    Rows are duplicates if all event columns are equal. Only a hash of those columns is shuffled,
    and only once per run, so each event's window partition has at most one row per run.
    """
    event_hash = digest(to_json(struct(*kind.columns))).alias("event")
    event_counts = log.groupBy(event_hash, "run_label").agg(
        F.count("*").alias("copies")
    )
    first_run = F.min("run_label").over(Window.partitionBy("event"))
    is_new, count = col("is_new"), col("copies")
    return (
        event_counts.withColumn("is_new", col("run_label") == first_run)
        .groupBy("run_label")
        .agg(
            F.sum(count).alias("landed_rows"),
            count_if(is_new).alias("new_events"),
            F.sum(when(is_new, 0).otherwise(count)).alias("relanded_rows"),
            F.sum(when(is_new, count - 1).otherwise(0)).alias("repeated_rows"),
        )
    )


def arrival_delays(log: DataFrame, kind: EventKind) -> DataFrame:
    """Count events per run date, bucketed by the delay from event time to ingestion."""
    run_label = col("run_label")
    delay = col("delay")
    delay_micros = times.elapsed_micros(
        times.event_time(), times.parse_run_label(run_label)
    )
    bucket = first_match(
        {
            "unknown": delay.isNull(),
            "ahead": delay < 0,
            "hour": delay <= times.to_micros(times.HOUR),
            "day": delay <= times.to_micros(times.DAY),
            "week": delay <= times.to_micros(times.WEEK),
        },
        otherwise="older",
    )
    return (
        log.select(
            times.run_date(run_label).alias("run_date"), delay_micros.alias("delay")
        )
        .groupBy(lit(kind.name).alias("kind"), "run_date", bucket.alias("bucket"))
        .agg(
            F.count("*").alias("events"),
            times.whole(F.max(delay), times.SECOND).alias("max_delay_seconds"),
        )
    )


def missed_runs(log: DataFrame, kind: EventKind, as_of: datetime) -> DataFrame:
    """Find ranges of scheduled runs that ingested no data, from the first ingestion to ``as_of``.

    A gap is ``ongoing`` if no later run has data. A run scheduled at ``as_of`` is not yet due.
    """
    aligned_run_time = times.shift_timestamp(
        times.parse_run_label(col("run_label")), -kind.run_at
    )
    first_pending_run = (
        times.period(
            times.shift_timestamp(
                times.instant(as_of), -kind.run_at - timedelta.resolution
            ),
            kind.run_every,
        )
        + 1
    )
    run = col("run")
    next_run = coalesce("landed_next", first_pending_run)
    runs = (
        log.select("run_label")
        .distinct()
        .select(
            lit(kind.name).alias("kind"),
            times.period(aligned_run_time, kind.run_every).alias("run"),
        )
        .filter(run < first_pending_run)
    )
    # The window holds one row per run, regardless of event volume.
    gaps = runs.withColumn(
        "landed_next", lead(run).over(Window.partitionBy("kind").orderBy(run))
    )

    def get_scheduled_time(run_index: Column) -> Column:
        return times.shift_timestamp(
            times.period_start(run_index, kind.run_every), kind.run_at
        )

    return gaps.filter(next_run - run > 1).select(
        "kind",
        get_scheduled_time(run + 1).alias("first_missed"),
        get_scheduled_time(next_run - 1).alias("last_missed"),
        (next_run - run - 1).alias("missed_runs"),
        col("landed_next").isNull().alias("ongoing"),
    )


def spelling_variants(events: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Find values that differ from a more frequent value only in case or surrounding spaces.

    Each column is checked separately. Reports compare strings exactly, so each variant splits
    what should be a single group.
    """
    counts = (
        events.unpivot([], list(columns), "column_name", "value")
        .filter(filled("value"))
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("events"))
    )
    variant_window = Window.partitionBy("column_name", lower(trim("value")))
    canonical_value = first("value").over(
        variant_window.orderBy(desc("events"), "value")
    )
    return counts.withColumn("usual_value", canonical_value).filter(
        col("value") != col("usual_value")
    )


def movie_categories(events: DataFrame) -> DataFrame:
    """Return each movie's most frequent category and the share of its events with that category.

    Clients send the category with every event, and there is no catalogue to look it up in.
    """
    count = col("count")
    return (
        events.filter(filled("movie_id", "movie_category"))
        .groupBy("movie_id", "movie_category")
        .count()
        .groupBy("movie_id")
        .agg(
            min_by("movie_category", struct(-count, "movie_category")).alias(
                "movie_category"
            ),
            F.count("*").alias("categories"),
            F.sum(count).alias("events"),
            (F.max(count) / F.sum(count)).alias("agreement"),
        )
    )


def detect_volume_anomalies(events: DataFrame, factor: int = 3) -> DataFrame:
    """Compare each hour's volume with the median for that hour over the previous seven days.

    Every UTC date with an event is zero-filled to 24 hours, so an outage shows as a ``drop``. An
    hour is a ``spike`` above ``baseline * factor`` and a ``drop`` below ``baseline / factor``.
    """
    event_time = col(EVENT_TIME_COLUMN)
    hourly_counts = (
        filter_timestamped_events(events)
        .groupBy(
            times.period(event_time, times.DAY).alias("day"),
            times.hour_of_day(event_time).alias("hour"),
        )
        .count()
    )
    dense_counts = (
        hourly_counts.groupBy("day")
        .agg(map_from_entries(collect_list(struct("hour", "count"))).alias("counts"))
        .withColumn("hour", explode(sequence(lit(0), lit(23))))
        .withColumn("events", coalesce(try_element_at("counts", "hour"), lit(0)))
    )
    # Dates without events have no rows. Their zeros would sort last, so a missing median is 0.
    baseline_window = (
        Window.partitionBy("hour").orderBy("day").rangeBetween(-_BASELINE_DAYS, -1)
    )
    counts_desc = sort_array(collect_list("events").over(baseline_window), asc=False)
    count = col("events")
    baseline = col("baseline")
    alert = first_match(
        {
            "no_baseline": baseline == 0,
            "spike": count > factor * baseline,
            "drop": factor * count < baseline,
        },
        otherwise="ok",
    )
    median = coalesce(get(counts_desc, _BASELINE_DAYS // 2), lit(0))
    return dense_counts.withColumn("baseline", median).select(
        times.period_start(col("day") * 24 + col("hour"), times.HOUR).alias(
            "hour_start"
        ),
        "events",
        "baseline",
        alert.alias("alert"),
    )


def find_heavy_hitters(
    events: DataFrame,
    columns: Sequence[str],
    min_share: float = 0.005,
    max_error: float = 0.001,
) -> DataFrame:
    """Find values that make up at least ``min_share`` of a column's non-null rows, in one scan.

    Counts are off by less than ``max_error`` of the total, and no value with a share below
    ``min_share - max_error`` is reported. Only fixed-size sketches are shuffled, and they are
    merged in two levels.
    """
    threshold = min_share - max_error / 2
    # The sketch overestimates a share by at most 3.5 / max_items_tracked.
    max_items_tracked = lit(math.ceil(3.5 / (max_error / 2)))
    values = events.select(*(col(name).cast("string") for name in columns)).unpivot(
        [], list(columns), "dimension", "value"
    )
    partial_sketches = (
        values.filter(filled("value"))
        .withColumn("merger", pmod(spark_partition_id(), _SKETCH_MERGE_GROUPS))
        .groupBy("dimension", "merger")
        .agg(
            call_function(
                "approx_top_k_accumulate", col("value"), max_items_tracked
            ).alias("sketch"),
            F.count("*").alias("total"),
        )
    )
    merged_sketches = partial_sketches.groupBy("dimension").agg(
        call_function("approx_top_k_combine", col("sketch"), max_items_tracked).alias(
            "sketch"
        ),
        F.sum("total").alias("total"),
    )
    top_items = call_function(
        "approx_top_k_estimate", col("sketch"), lit(math.ceil(2 / threshold))
    )
    estimates = merged_sketches.select(
        "dimension", inline(top_items).alias("id_value", "estimated_events"), "total"
    )
    return estimates.filter(col("estimated_events") >= threshold * col("total"))
