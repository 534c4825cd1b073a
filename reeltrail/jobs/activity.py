"""Hourly activity job that builds dated report snapshots from messages or landed files."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reeltrail.functions.times import format_run_date
from reeltrail.jobs.shared import show_in_log, usable_events
from reeltrail.jobs.totals import FolderReports
from reeltrail.operators import reports
from reeltrail.operators.reports import REPORTS, Report
from reeltrail.schemas import ACTIVITY
from reeltrail.session import run_concurrently
from reeltrail.sources.landed_files import LandedFiles
from reeltrail.sources.snapshots import Snapshots
from reeltrail.storage import child, materialize
from reeltrail.streaming.landing import Landing


class ReportStore:
    """Stores snapshots of the three reports and the null profile in subfolders of ``output``."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        profile_schema = ", ".join(f"{name} bigint" for name in ACTIVITY.columns)
        self.profile = Snapshots(spark, child(output, "null_profile"), profile_schema)
        self.reports = {
            report: Snapshots(spark, child(output, report.table), report.columns)
            for report in REPORTS
        }

    def publish(self, counts_df: DataFrame, date: str) -> None:
        """Overwrite the snapshots for ``date`` from materialized `compute_report_counts` output."""
        results = {self.profile: reports.null_profile_from_counts(counts_df)}
        for report, snapshots in self.reports.items():
            results[snapshots] = report.ordered(
                reports.report_from_counts(counts_df, report)
            )
        writes = [
            partial(snapshots.write, df, date) for snapshots, df in results.items()
        ]
        run_concurrently(counts_df.sparkSession, writes)
        show_in_log(self.profile.read(date))

    def backfill(self, log_df: DataFrame, report: Report) -> DataFrame:
        """Rebuild a report for every run date in ``log_df`` and return all of its snapshots."""
        self.reports[report].write_dates(reports.build_report_snapshots(log_df, report))
        return self.reports[report].read_all()

    def read(self, date: str) -> DataFrame:
        """Return the snapshots for ``date``, combined into one DataFrame."""
        report_dfs = {
            report: snapshots.read(date) for report, snapshots in self.reports.items()
        }
        return reports.stack_reports(self.profile.read(date), report_dfs)


def build_reports_from_files(
    files: LandedFiles, output: str, run_time: datetime
) -> DataFrame:
    """Build reports from all landed activity files and return the snapshots for the run date.

    A later run on the same UTC+9 date overwrites that date's snapshots.
    """
    date = format_run_date(run_time)
    store = ReportStore(files.spark, output)
    events_df = usable_events(files, ACTIVITY, output, date)
    store.publish(materialize(reports.compute_report_counts(events_df)), date)
    return store.read(date)


def land_and_report(
    messages_df: DataFrame, landing: Landing, output: str, run_time: datetime
) -> DataFrame:
    """Ingest new messages from a stream, then build reports over all landed data.

    Only new and changed files are read. The totals stored under the landing root are updated
    incrementally, so erased visitors and deleted runs are excluded. Reports are built even when
    there is no new data, so the next run completes one that failed after ingestion.
    """
    landing.ingest(messages_df, run_time)
    totals = FolderReports(landing.spark, child(landing.root, "totals", "reports"))
    totals.refresh(landing.events_path)
    date = format_run_date(run_time)
    store = ReportStore(landing.spark, output)
    store.publish(materialize(totals.counts()), date)
    return store.read(date)
