"""Activity reports: a null profile and event counts by category, hour and campaign.

The three count reports only count events with a non-null type, so a group can show 0. Null keys
form their own groups, duplicates are counted, and strings are compared exactly.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    getbit,
    grouping,
    lead,
    lit,
)
from pyspark.sql.types import StructType

from reeltrail.functions.columns import filled, first_match, alias_columns, sum_columns
from reeltrail.functions.times import event_time, hour_of_day, run_date
from reeltrail.schemas import ACTIVITY
from reeltrail.storage import materialize


@dataclass(frozen=True)
class Report:
    """A report that counts events by ``keys`` into the ``measure`` column, saved as ``table``."""

    name: str
    table: str
    keys: tuple[str, ...]
    measure: str
    largest_first: bool

    @property
    def columns(self) -> str:
        key_fields = (
            f"{key} {'int' if key == 'hour' else 'string'}" for key in self.keys
        )
        return f"{', '.join(key_fields)}, {self.measure} bigint"

    def count(self, events: DataFrame) -> DataFrame:
        return events.groupBy(*self.keys).agg(F.count("event_type").alias(self.measure))

    def ordered(self, counts: DataFrame) -> DataFrame:
        return counts.orderBy(
            *([desc(self.measure)] if self.largest_first else []), *self.keys
        )


CATEGORY_REPORT = Report(
    name="category",
    table="category_activity",
    keys=("movie_category", "event_type"),
    measure="event_count",
    largest_first=True,
)
HOURLY_REPORT = Report(
    name="hourly",
    table="hourly_activity",
    keys=("hour", "event_type"),
    measure="event_count",
    largest_first=False,
)
CAMPAIGN_REPORT = Report(
    name="campaign",
    table="campaign_performance",
    keys=("utm_campaign", "utm_source", "utm_medium"),
    measure="campaign_click_count",
    largest_first=True,
)
REPORTS = (CATEGORY_REPORT, HOURLY_REPORT, CAMPAIGN_REPORT)
NULL_PROFILE_NAME = "nulls"

_GROUPING_KEYS = list(dict.fromkeys(key for report in REPORTS for key in report.keys))

# Schema of all four reports stacked in one table. Columns that a report does not use are null.
STACKED_SCHEMA = (
    "report string, column_name string, movie_category string, hour int, event_type string, "
    "utm_campaign string, utm_source string, utm_medium string, n bigint"
)
# Output schema of `compute_report_counts`.
COUNTS_SCHEMA = (
    "missing int, movie_category string, event_type string, hour int, utm_campaign string, "
    "utm_source string, utm_medium string, report string, rows bigint, n bigint"
)


def is_missing(name: str) -> Column:
    """Check whether a column is null or, for ``timestamp``, unparseable."""
    return (event_time() if name == "timestamp" else col(name)).isNull()


def null_profile(
    events: DataFrame, columns: Sequence[str] = tuple(ACTIVITY.columns)
) -> DataFrame:
    """Return a single row with each column's missing value count, under the same column name."""
    return events.agg(*(count_if(is_missing(name)).alias(name) for name in columns))


def category_activity(events: DataFrame) -> DataFrame:
    """Count events per movie category and event type, sorted by descending count."""
    return CATEGORY_REPORT.ordered(CATEGORY_REPORT.count(events))


def hourly_activity(
    events: DataFrame, utc_offset: timedelta = timedelta()
) -> DataFrame:
    """Count events per type and hour of day at ``utc_offset``, aggregated across all dates."""
    return HOURLY_REPORT.ordered(HOURLY_REPORT.count(_with_hour(events, utc_offset)))


def campaign_performance(events: DataFrame) -> DataFrame:
    """Count events of any type per campaign, source and medium, sorted by descending count."""
    return CAMPAIGN_REPORT.ordered(CAMPAIGN_REPORT.count(events))


def compute_report_counts(
    events: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the counts for all four reports in one scan and aggregation, batch or streaming.

    The null profile is stored as a count per null bitmask, with one bit for each column.
    ``extra_keys`` are added to every grouping set.
    """
    parsed = events.withColumn("timestamp", event_time())
    null_bits = (
        col(name).isNull().cast("int") * 2**bit
        for bit, name in enumerate(ACTIVITY.columns)
    )
    prepared = parsed.withColumns(
        {
            "missing": sum(null_bits),
            "hour": hour_of_day(col("timestamp")),
            "has_type": col("event_type").isNotNull(),
        }
    )
    grouping_sets = [
        [*extra_keys, "missing"],
        *([*extra_keys, *report.keys] for report in REPORTS),
    ]
    report_name = first_match(
        {report.name: grouping(report.keys[0]) == 0 for report in REPORTS},
        otherwise=NULL_PROFILE_NAME,
    )
    return prepared.groupingSets(
        grouping_sets, *extra_keys, "missing", *_GROUPING_KEYS
    ).agg(
        report_name.alias("report"),
        F.count("*").alias("rows"),
        count_if("has_type").alias("n"),
    )


def merge_counts(counts: DataFrame) -> DataFrame:
    """Merge partial results of `compute_report_counts` into totals over all their events."""
    return counts.groupBy("missing", *_GROUPING_KEYS, "report").agg(
        *sum_columns(["rows", "n"])
    )


def null_profile_from_counts(counts: DataFrame) -> DataFrame:
    """Derive the null profile from the output of `compute_report_counts`."""
    null_counts = {
        name: coalesce(F.sum(getbit("missing", lit(bit)) * col("rows")), lit(0))
        for bit, name in enumerate(ACTIVITY.columns)
    }
    return counts.agg(*alias_columns(null_counts))


def report_from_counts(counts: DataFrame, report: Report) -> DataFrame:
    """Extract one unsorted report from the output of `compute_report_counts`."""
    report_df = counts.filter(col("report") == report.name)
    return report_df.select(*report.keys, col("n").alias(report.measure))


def stack_reports(profile: DataFrame, reports: Mapping[Report, DataFrame]) -> DataFrame:
    """Union the null profile and the reports into one table, with every count in ``n``."""
    stacked = profile.unpivot([], profile.columns, "column_name", "n")
    stacked = stacked.withColumn("report", lit(NULL_PROFILE_NAME))
    for report, report_df in reports.items():
        labelled_df = report_df.withColumnRenamed(report.measure, "n").withColumn(
            "report", lit(report.name)
        )
        stacked = stacked.unionByName(labelled_df, allowMissingColumns=True)
    return stacked.select(*StructType.fromDDL(STACKED_SCHEMA).names)


def stack_counts(counts: DataFrame) -> DataFrame:
    """Build the `stack_reports` table from the output of `compute_report_counts`."""
    reports = {report: report_from_counts(counts, report) for report in REPORTS}
    return stack_reports(null_profile_from_counts(counts), reports)


def rank_activity_per_category(events: DataFrame) -> DataFrame:
    """Return each category's most frequent event types and their share, ignoring null types."""
    category_window = Window.partitionBy("movie_category")
    count = col("event_count")
    return (
        CATEGORY_REPORT.count(events.filter(filled("event_type")))
        .withColumn("share", count / F.sum(count).over(category_window))
        .withColumn("top", F.max(count).over(category_window))
        .filter(count == col("top"))
        .drop("top")
    )


def build_report_snapshots(log: DataFrame, report: Report) -> DataFrame:
    """Build a cumulative snapshot of the report for each run date in ``log``, in a single scan.

    A ``snapshot_date`` covers everything ingested on or before it, regardless of event time.
    """
    ingestion_date = run_date(col("run_label")).alias("since")
    grouped = _with_hour(log).groupBy(ingestion_date, *report.keys)
    daily_counts = materialize(grouped.agg(F.count("event_type").alias("added")))
    run_dates = (
        daily_counts.select("since").distinct().agg(collect_list("since")).scalar()
    )

    # Forward-fill each group's running total until the next date on which the group has rows.
    date_window = Window.partitionBy(*report.keys).orderBy("since")
    running_totals = daily_counts.withColumns(
        {
            report.measure: F.sum("added").over(date_window),
            "until": lead("since").over(date_window),
            "dates": run_dates,
        }
    )
    valid_from = col("since")
    valid_to = col("until")
    snapshot_dates = F.filter(
        "dates",
        lambda day: (day >= valid_from) & (valid_to.isNull() | (day < valid_to)),
    )
    return running_totals.select(
        explode(snapshot_dates).alias("snapshot_date"), *report.keys, report.measure
    )


def _with_hour(events: DataFrame, utc_offset: timedelta = timedelta()) -> DataFrame:
    return events.withColumn("hour", hour_of_day(event_time(), utc_offset))
