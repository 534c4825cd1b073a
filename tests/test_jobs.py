"""Test the scheduled jobs, through the CLI where a command exists."""

from __future__ import annotations

import os
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from reeltrail import cli
from reeltrail.jobs.activity import ReportStore
from reeltrail.jobs.consumers import EventStore, OffsetLanding
from reeltrail.jobs.erasure import erase_users
from reeltrail.operators.reports import HOURLY_REPORT
from reeltrail.schemas import ACTIVITY, COMMIT_SCHEMA, INTERACTION
from reeltrail.streaming.interactions import RunningScores
from tests.builders import (
    RUN_DATE,
    RUN_TIME,
    START_TIME,
    activity,
    at,
    make_activity_message,
    make_interactions_df,
    messages,
    table,
)
from tests.comparison import assert_rows_equal, to_row_tuples

CLICK_EVENT = {"user_id": 1, "movie_id": "M", "event_type": "movie_click"}
HEADER = ",".join(INTERACTION.columns)


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Run a CLI command in the test SparkSession, with ``--name=folder`` for each named folder."""
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)

    def run_command(*args, **folders):
        path_args = [
            f"--{name.replace('_', '-')}={tmp_path / path}"
            for name, path in folders.items()
        ]
        return cli.main([*args, *path_args])

    return run_command


def test_activity_pipeline_writes_daily_snapshots_from_published_events(
    spark, tmp_path, run, capsys
):
    def publish_and_run(run_time, *categories):
        events = [
            {"movie_category": name, "event_type": "ad_click"} for name in categories
        ]
        activity(spark, events).write.mode("overwrite").parquet(
            str(tmp_path / "events")
        )
        run("publish", "activity", events="events", topic_folder="topic")
        folders = {"topic_folder": "topic", "landing": "landing", "output": "out"}
        assert run("activity", f"--run-time={run_time}", **folders) == 0

    publish_and_run("2025-05-19T14:05:00", "drama")
    publish_and_run("2025-05-19T15:05:00", "drama")
    publish_and_run("2025-05-20T01:05:00+09:00", "action", "sci-fi", "sci-fi", "sci-fi")

    report_dir = tmp_path / "out" / "category_activity"
    assert to_row_tuples(pq.read_table(report_dir / "snapshot_date=2025-05-19")) == [
        ("drama", "ad_click", 1)
    ]
    assert to_row_tuples(pq.read_table(report_dir / "snapshot_date=2025-05-20")) == [
        ("sci-fi", "ad_click", 3),
        ("drama", "ad_click", 2),
        ("action", "ad_click", 1),
    ]
    assert "utm_content" in capsys.readouterr().err


def test_take_over_resumes_from_consumer_group_offsets(spark, tmp_path, run):
    commit = {
        "group_id": "old",
        "topic": "interaction",
        "partition_id": 0,
        "next_offset": 2,
    }
    commits_df = table(spark, COMMIT_SCHEMA, [{**commit, "committed_at": START_TIME}])
    commits_df.write.parquet(str(tmp_path / "commits"))
    messages(spark, [{"user_id": n} for n in range(4)]).write.parquet(
        str(tmp_path / "topic")
    )
    folders = {"commits": "commits", "topic_folder": "topic", "output": "out"}
    landing = OffsetLanding(spark, str(tmp_path / "out"), INTERACTION)
    assert run("take-over", "interaction", "--group=old", "--limit=1", **folders) == 0
    assert_rows_equal(landing.events().select("user_id"), [(2,)])
    assert run("catch-up", "interaction", "--group=old", "--limit=1", **folders) == 0
    assert_rows_equal(landing.events().select("user_id"), [(2,), (3,)])


def test_replay_delivers_each_event_exactly_once(spark, tmp_path, run):
    make_interactions_df(spark, [CLICK_EVENT, CLICK_EVENT]).write.parquet(
        str(tmp_path / "events")
    )
    for _ in range(2):
        run(
            "replay",
            "interaction",
            events="events",
            topic_folder="topic",
            checkpoint="progress",
        )
        run("consume", "interaction", topic_folder="topic", output="out")
    assert EventStore(spark, str(tmp_path / "out"), INTERACTION).events().count() == 2


def test_report_rerun_reflects_redrive_and_erasure(spark, tmp_path, run):
    click = {"event_type": "ad_click", "movie_category": "drama"}
    payloads = [
        make_activity_message(**click, user_id="gone"),
        {**click, "movie_category": "action"},
    ]
    messages(spark, payloads).write.parquet(str(tmp_path / "topic"))
    table(spark, "user_id string", [{"user_id": "gone"}]).write.parquet(
        str(tmp_path / "users")
    )

    def run_category_report():
        folders = {"topic_folder": "topic", "landing": "landing", "output": "out"}
        run("activity", f"--run-time={RUN_TIME}", **folders)
        reports_df = ReportStore(spark, str(tmp_path / "out")).read(RUN_DATE)
        return reports_df.filter("report = 'category'").select("movie_category", "n")

    assert_rows_equal(run_category_report(), [("drama", 1)])
    run("redrive", landing="landing")
    run("erase", files="landing/events", users="users")
    assert_rows_equal(run_category_report(), [("action", 1)])


def test_report_and_compact_commands_read_landed_files(spark, tmp_path, run):
    events_df = activity(
        spark, [{"utm_campaign": 'a,\r\n"b"', "event_type": "ad_click"}]
    )
    events_df.write.parquet(str(tmp_path / "events"))
    run("publish", "activity", events="events", topic_folder="topic")
    run("land", "activity", topic_folder="topic", landing="landing")
    run(
        "report-files",
        f"--run-time={RUN_TIME.isoformat()}",
        files="landing/events",
        output="out",
    )
    run("compact", "activity", files="landing/events", output="table")

    reports_df = ReportStore(spark, str(tmp_path / "out")).read(RUN_DATE)
    assert_rows_equal(
        reports_df.filter("report = 'campaign'").select("utm_campaign", "n"),
        [('a,\r\n"b"', 1)],
    )
    assert reports_df.filter("report = 'nulls'").count() == len(ACTIVITY.columns)
    assert spark.read.parquet(str(tmp_path / "table" / "activity_events")).count() == 1


def test_named_query_result_can_be_saved(odd_dir, tmp_path, run):
    assert run("query", "null_profile", f"--data={odd_dir}", save="result") == 0
    assert pq.read_table(tmp_path / "result").column_names == ACTIVITY.columns


def test_scoring_pipeline_reports_no_new_data_for_run_date(
    spark, tmp_path, run, caplog
):
    messages(spark, [CLICK_EVENT]).write.parquet(str(tmp_path / "topic"))
    folders = {"topic_folder": "topic", "landing": "landing", "output": "out"}
    today_arg, tomorrow_arg = (
        f"--run-time={RUN_TIME + timedelta(days=n)}" for n in range(2)
    )
    assert run("scoring", today_arg, "--strict", **folders) == 0
    assert run("scoring", tomorrow_arg, "--strict", **folders) == cli.EXIT_NO_NEW_DATA
    assert "landed anything" not in caplog.text
    assert run("scoring", tomorrow_arg, **folders) == 0
    assert "no run of 2025-05-21 has landed anything" in caplog.text
