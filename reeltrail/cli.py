"""Command-line interface. Run with ``python -m reeltrail <command>`` or via ``spark-submit``."""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from reeltrail.jobs import activity, erasure, loading, redrive, scoring, upkeep
from reeltrail.jobs.consumers import EventStore, OffsetLanding
from reeltrail.jobs.folder_load import IncrementalFolderLoader
from reeltrail.operators.csv_files import NothingLanded
from reeltrail.operators.reports import REPORTS
from reeltrail.plans.catalog import discover_queries
from reeltrail.schemas import (
    ACTIVITY,
    COMMIT_SCHEMA,
    INTERACTION,
    EVENT_KINDS,
    EventKind,
)
from reeltrail.session import build_session, build_object_store_settings
from reeltrail.sources.database import Database
from reeltrail.sources.landed_files import CsvFolder
from reeltrail.sources.topics import FileTopic, KafkaTopic, Topic
from reeltrail.streaming.activity import (
    AdPlayMatches,
    CampaignWindows,
    RunningReports,
    TrendingMovies,
)
from reeltrail.streaming.interactions import (
    LatestOpinions,
    RetryDeduplicator,
    RunningScores,
    UserSessions,
)
from reeltrail.streaming.landing import Landing

# Tells the scheduler to retry later (EX_TEMPFAIL in sysexits.h).
EXIT_NO_NEW_DATA = 75

_EVENT_KINDS_BY_NAME = {kind.name: kind for kind in EVENT_KINDS}
_STREAMING_TABLES = {
    "reports": RunningReports,
    "campaign-windows": CampaignWindows,
    "trending-movies": TrendingMovies,
    "ad-play-matches": AdPlayMatches,
    "scores": RunningScores,
    "user-sessions": UserSessions,
    "latest-opinions": LatestOpinions,
    "retry-filter": RetryDeduplicator,
}


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    spark_conf = dict(options.conf)
    if options.s3_endpoint:
        spark_conf.update(build_object_store_settings(options.s3_endpoint))
    spark = build_session(f"reeltrail {options.command}", options.master, spark_conf)
    try:
        options.run(spark, options)
    except NothingLanded as exc:
        print(f"nothing was published: {exc}", file=sys.stderr)
        return EXIT_NO_NEW_DATA
    return 0


def _run_activity(spark: SparkSession, options: argparse.Namespace) -> None:
    landing = Landing(spark, options.landing, ACTIVITY, options.fail_on_bad)
    messages = _topic(options, ACTIVITY).stream(spark)
    activity.land_and_report(messages, landing, options.output, options.run_time)


def _run_scoring(spark: SparkSession, options: argparse.Namespace) -> None:
    landing = Landing(spark, options.landing, INTERACTION, options.fail_on_bad)
    messages = _topic(options, INTERACTION).stream(spark)
    publisher = _build_publisher(spark, options)
    scoring.land_and_score(
        messages, landing, publisher, options.run_time, strict=options.strict
    )


def _run_ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    kind = _EVENT_KINDS_BY_NAME[options.kind]
    landing = Landing(spark, options.landing, kind, options.fail_on_bad)
    landing.ingest(_topic(options, kind).stream(spark), options.run_time)


def _run_redrive(spark: SparkSession, options: argparse.Namespace) -> None:
    recovered_count = redrive.redrive(
        Landing(spark, options.landing, ACTIVITY), options.run_time
    )
    print(f"{recovered_count} messages left the quarantine")


def _run_take_over(spark: SparkSession, options: argparse.Namespace) -> None:
    landing = _build_offset_landing(spark, options)
    runs = landing.run(_topic(options, landing.kind), options.run_time, options.limit)
    landing.account(runs).drop("remaining").show()


def _run_catch_up(spark: SparkSession, options: argparse.Namespace) -> None:
    landing = _build_offset_landing(spark, options)
    runs = landing.catch_up(options.topic_folder, options.run_time, options.limit)
    landing.account(runs).orderBy("run", "partition_id").show()


def _run_consume(spark: SparkSession, options: argparse.Namespace) -> None:
    store = EventStore(spark, options.output, _EVENT_KINDS_BY_NAME[options.kind])
    store.run(_topic(options, store.kind), options.run_time, options.limit)


def _run_follow(spark: SparkSession, options: argparse.Namespace) -> None:
    if options.table == "scores":
        table = RunningScores(
            spark, options.output, Database.configured(spark, options.jdbc_url)
        )
    else:
        table = _STREAMING_TABLES[options.table](spark, options.output)
    table.follow(
        _topic(options, table.kind).stream(spark), options.every
    ).awaitTermination()


def _run_backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    event_log = Landing(spark, options.landing, ACTIVITY).log()
    store = activity.ReportStore(spark, options.output)
    for report in REPORTS:
        store.backfill(event_log, report)


def _run_report_files(spark: SparkSession, options: argparse.Namespace) -> None:
    activity.build_reports_from_files(
        CsvFolder(spark, options.files), options.output, options.run_time
    )


def _run_score_files(spark: SparkSession, options: argparse.Namespace) -> None:
    csv_folder = CsvFolder(spark, options.files)
    scoring.score_files(csv_folder, _build_publisher(spark, options), options.run_time)


def _score(spark: SparkSession, options: argparse.Namespace) -> None:
    publisher = _build_publisher(spark, options)
    scoring.score_landing(options.landing, publisher, options.run_time, strict=True)


def _run_rescore(spark: SparkSession, options: argparse.Namespace) -> None:
    scoring.rescore_folder(
        options.files, _build_publisher(spark, options), options.run_time
    )


def _run_incremental_load(spark: SparkSession, options: argparse.Namespace) -> None:
    new_file_count = IncrementalFolderLoader(
        spark, options.output, _EVENT_KINDS_BY_NAME[options.kind]
    ).run(dict(options.folder))
    print(f"{new_file_count} files were new")


def _run_history(spark: SparkSession, options: argparse.Namespace) -> None:
    scoring.save_history(
        Landing(spark, options.landing, INTERACTION).log(), options.output
    )


def _run_load(spark: SparkSession, options: argparse.Namespace) -> None:
    schema_df = loading.load_with_inferred_schema(
        CsvFolder(spark, options.files), options.output
    )
    schema_df.orderBy("position").show(1000, truncate=False)


def _run_erase(spark: SparkSession, options: argparse.Namespace) -> None:
    users = spark.read.parquet(options.users)
    if options.quarantine:
        print(
            f"{erasure.erase_users_from_quarantine(spark, options.quarantine, users)} messages were erased"
        )
    rewritten_files = erasure.erase_users(spark, options.files, users)
    rewritten_files.selectExpr(
        "count(*) AS files", "sum(erased_records) AS erased_records"
    ).show()


def _run_compact(spark: SparkSession, options: argparse.Namespace) -> None:
    upkeep.compact(
        CsvFolder(spark, options.files),
        _EVENT_KINDS_BY_NAME[options.kind],
        options.output,
    )


def _run_publish(spark: SparkSession, options: argparse.Namespace) -> None:
    kind = _EVENT_KINDS_BY_NAME[options.kind]
    events = spark.read.schema(kind.schema).parquet(options.events)
    upkeep.publish(events, kind, _topic(options, kind))


def _run_replay(spark: SparkSession, options: argparse.Namespace) -> None:
    kind = _EVENT_KINDS_BY_NAME[options.kind]
    reader = spark.readStream.schema(kind.schema).option(
        "maxFilesPerTrigger", options.batch_files
    )
    upkeep.replay(
        reader.parquet(options.events), kind, _topic(options, kind), options.checkpoint
    )


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    result = discover_queries()[options.name](spark, options.data)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(truncate=60)


def _topic(options: argparse.Namespace, kind: EventKind) -> Topic:
    if options.topic_folder:
        return FileTopic(options.topic_folder)
    return KafkaTopic(
        options.kafka, options.topic or kind.name, dict(options.kafka_option)
    )


def _build_offset_landing(
    spark: SparkSession, options: argparse.Namespace
) -> OffsetLanding:
    landing = OffsetLanding(spark, options.output, _EVENT_KINDS_BY_NAME[options.kind])
    landing.adopt(
        spark.read.schema(COMMIT_SCHEMA).parquet(options.commits), options.group
    )
    return landing


def _build_publisher(
    spark: SparkSession, options: argparse.Namespace
) -> scoring.ScorePublisher:
    database = Database.configured(spark, options.jdbc_url)
    return scoring.ScorePublisher(
        spark, options.output, database, options.table, options.keep_table
    )


def _parse_run_time(text: str) -> datetime:
    run_time = datetime.fromisoformat(text)
    return run_time if run_time.tzinfo else run_time.replace(tzinfo=timezone.utc)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


_KEY_VALUE_ARG_KWARGS = {
    "type": _parse_key_value,
    "action": "append",
    "default": [],
    "metavar": "KEY=VALUE",
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reeltrail")
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, text: str, *option_groups: Callable
    ) -> None:
        subparser = subparsers.add_parser(name, help=text, description=text)
        subparser.set_defaults(run=handler)
        for add_options in (*option_groups, _add_session_options):
            add_options(subparser)

    topic_opts = (_add_topic_options, _add_run_time_option)
    ingest_opts = (*topic_opts, _add_landing_option, _add_fail_on_bad_option)
    file_opts = (_add_files_option, _add_output_option)
    serving_opts = (_add_database_option, _add_table_options)
    publisher_opts = (_add_output_option, *serving_opts)
    landing_opts = (_add_landing_option, _add_run_time_option)
    consumer_group_opts = (_add_kind_option, _add_consumer_group_options)
    bounded_read_opts = (*topic_opts, _add_limit_option)
    producer_opts = (_add_kind_option, _add_events_option, _add_topic_options)
    add_command(
        "activity",
        _run_activity,
        "land new activity, then report",
        *ingest_opts,
        _add_output_option,
    )
    add_command(
        "scoring",
        _run_scoring,
        "land, then score",
        *ingest_opts,
        *publisher_opts,
        _add_strict_option,
    )
    add_command(
        "land", _run_ingest, "only land a topic as CSV", _add_kind_option, *ingest_opts
    )
    add_command(
        "score",
        _score,
        "only score what a landing holds",
        *landing_opts,
        *publisher_opts,
    )
    add_command(
        "redrive",
        _run_redrive,
        "land quarantined activity that only lacks keys",
        *landing_opts,
    )
    add_command(
        "take-over",
        _run_take_over,
        "land a group's backlog",
        *consumer_group_opts,
        *bounded_read_opts,
    )
    add_command(
        "catch-up",
        _run_catch_up,
        "land an archived backlog in steps",
        *consumer_group_opts,
        _add_archive_options,
    )
    add_command(
        "consume",
        _run_consume,
        "store events as sent",
        _add_kind_option,
        _add_output_option,
        *bounded_read_opts,
    )
    add_command(
        "follow",
        _run_follow,
        "keep a table current",
        _add_streaming_options,
        _add_topic_options,
    )
    add_command(
        "backfill",
        _run_backfill,
        "rebuild all past reports",
        _add_landing_option,
        _add_output_option,
    )
    add_command(
        "report-files",
        _run_report_files,
        "report on landed files",
        *file_opts,
        _add_run_time_option,
    )
    add_command(
        "score-files",
        _run_score_files,
        "score landed files",
        *file_opts,
        _add_run_time_option,
        *serving_opts,
    )
    add_command(
        "rescore",
        _run_rescore,
        "score a folder's changes",
        *file_opts,
        _add_run_time_option,
        *serving_opts,
    )
    add_command(
        "history",
        _run_history,
        "rebuild the score history",
        _add_landing_option,
        _add_output_option,
    )
    add_command(
        "load", _run_load, "load CSV files of any layout as a typed table", *file_opts
    )
    add_command(
        "load-new",
        _run_incremental_load,
        "load each new CSV file once",
        _add_kind_option,
        _add_folder_options,
    )
    add_command(
        "erase",
        _run_erase,
        "erase users from landed files",
        _add_files_option,
        _add_erasure_options,
    )
    add_command(
        "compact",
        _run_compact,
        "compact landed files into Parquet",
        _add_kind_option,
        *file_opts,
    )
    add_command("publish", _run_publish, "send all events of a table", *producer_opts)
    add_command(
        "replay",
        _run_replay,
        "send the events not yet sent",
        *producer_opts,
        _add_replay_options,
    )
    add_command(
        "query",
        _run_query,
        "run a named query on a folder of tables",
        _add_query_options,
    )
    return parser


def _add_session_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    parser.add_argument("--conf", help="a Spark setting", **_KEY_VALUE_ARG_KWARGS)
    parser.add_argument(
        "--s3-endpoint", help="the S3-compatible store behind s3a:// paths"
    )


def _add_topic_options(parser: argparse.ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--kafka", metavar="SERVERS", help="Kafka bootstrap servers"
    )
    source_group.add_argument(
        "--topic-folder", help="a folder of messages as Parquet, in place of Kafka"
    )
    parser.add_argument(
        "--topic", help="the Kafka topic; by default the name of the event kind"
    )
    parser.add_argument(
        "--kafka-option",
        help="an option of Spark's Kafka connector",
        **_KEY_VALUE_ARG_KWARGS,
    )


def _add_consumer_group_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--commits", required=True, help="a Parquet table of committed offsets"
    )
    parser.add_argument(
        "--group", required=True, help="the consumer group to go on from"
    )
    _add_output_option(parser)


def _add_limit_option(parser: argparse.ArgumentParser, required: bool = False) -> None:
    help_text = "the most messages that a run takes of a partition"
    parser.add_argument("--limit", type=int, required=required, help=help_text)


def _add_archive_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--topic-folder", required=True, help="the messages as Parquet")
    _add_limit_option(parser, required=True)
    _add_run_time_option(parser)


def _add_folder_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--folder", required=True, help="a name and its folder", **_KEY_VALUE_ARG_KWARGS
    )
    _add_output_option(parser)


def _add_replay_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--checkpoint", required=True, help="where the replay keeps its progress"
    )
    parser.add_argument(
        "--batch-files", type=int, default=1000, help="the most files in a batch"
    )


def _add_streaming_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("table", choices=_STREAMING_TABLES)
    parser.add_argument(
        "--every", help='such as "1 minute"; by default stop after the backlog'
    )
    _add_output_option(parser)
    _add_database_option(parser)


def _add_query_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "name", choices=sorted(discover_queries()), metavar="NAME", help="%(choices)s"
    )
    parser.add_argument("--data", required=True, help="the folder of the input tables")
    parser.add_argument(
        "--save", help="a new folder for the result; by default it is shown"
    )


def _add_run_time_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--run-time",
        type=_parse_run_time,
        default=datetime.now(timezone.utc),
        help="the logical time of the run as ISO-8601, in UTC if it has no offset; by default now",
    )


def _add_landing_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--landing", required=True, help="home of files, quarantine and checkpoint"
    )


def _add_fail_on_bad_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--fail-on-bad", action="store_true", help="stop at a bad message"
    )


def _add_database_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--jdbc-url", help="where scores go; by default spark.reeltrail.jdbc.url"
    )


def _add_table_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--table", default=scoring.SERVING_TABLE, help="the serving table"
    )
    parser.add_argument(
        "--keep-table",
        action="store_true",
        help="replace only its rows, keeping indexes and views",
    )


def _add_strict_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--strict",
        action="store_true",
        help="publish nothing unless the run date landed events",
    )


def _add_erasure_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--users", required=True, help="a Parquet table with a column user_id"
    )
    parser.add_argument(
        "--quarantine", help="a landing's quarantine, to erase them from as well"
    )


def _add_kind_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("kind", choices=_EVENT_KINDS_BY_NAME)


def _add_files_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--files", required=True, help="a folder of landed CSV files")


def _add_output_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output", required=True, help="the folder in which results are kept"
    )


def _add_events_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--events", required=True, help="a Parquet table of events")
