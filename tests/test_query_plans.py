"""Physical plan properties that must hold regardless of data size."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, spark_partition_id, timestamp_millis

from reeltrail.operators import messages, reports, scoring
from reeltrail.operators.ranking import with_global_row_number
from reeltrail.operators.timelines import EVENT_TIME_COLUMN, with_next_event
from reeltrail.plans.catalog import discover_queries
from reeltrail.schemas import ACTIVITY, INTERACTION
from reeltrail.session import temporary_settings
from reeltrail.sources.tables import activity_log, interaction_log, read_table
from reeltrail.storage import repartition_for_parsing

QUERIES = discover_queries()


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_scanned_columns(df) -> list[list[str]]:
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    return [list(leaves.apply(i).schema().fieldNames()) for i in range(leaves.size())]


def test_scoring_reads_six_columns_and_shuffles_once(spark, odd_dir):
    scores = scoring.compute_preference_scores(interaction_log(spark, odd_dir))
    assert get_scanned_columns(scores) == [
        [*scoring.PAIR_KEYS, "event_type", "rating", "review", "liked"]
    ]
    assert get_executed_plan(scores).count("Exchange") == 1
    assert "partial_sum" in get_executed_plan(scores)


def test_all_four_reports_share_one_scan_and_one_shuffle(spark, odd_dir):
    counts = reports.compute_report_counts(activity_log(spark, odd_dir))
    assert len(get_scanned_columns(counts)) == 1
    assert get_executed_plan(counts).count("Exchange") == 1


def test_single_row_group_with_multiple_splits_is_repartitioned_across_all_cores(
    spark, odd_dir
):
    with temporary_settings(spark, {"spark.sql.files.openCostInBytes": "1"}):
        log = activity_log(spark, odd_dir)
        assert log.rdd.getNumPartitions() > 1
        non_empty_partitions = (
            repartition_for_parsing(log).select(spark_partition_id()).distinct().count()
        )
    assert non_empty_partitions == spark.sparkContext.defaultParallelism


def test_input_with_more_splits_than_cores_is_not_shuffled(spark):
    assert "Exchange" not in get_executed_plan(
        repartition_for_parsing(spark.range(100, numPartitions=50))
    )


def test_score_preview_avoids_global_sort(spark, odd_dir):
    plan = get_executed_plan(QUERIES["score_preview"](spark, odd_dir))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


@pytest.mark.parametrize("name", ["top_movies_per_user", "category_leaderboard"])
def test_top_n_limit_is_applied_before_shuffle(spark, odd_dir, name):
    assert re.search(
        r"WindowGroupLimit .*Partial", get_executed_plan(QUERIES[name](spark, odd_dir))
    )


@pytest.mark.parametrize(
    "kind", [ACTIVITY, INTERACTION], ids=["activity", "interaction"]
)
def test_filter_on_rejection_reason_does_not_reparse_json(spark, odd_dir, kind):
    decoded = messages.decode(read_table(spark, odd_dir, f"{kind.name}_topic"), kind)
    plan = get_executed_plan(messages.accepted(decoded))
    assert (
        len(re.findall(r"(?:from_json|JsonToStructsEvaluator)\((?!ArrayType)", plan))
        == 1
    )
    assert not re.search("Python|InArrow", plan)


@pytest.mark.parametrize(
    "name",
    [
        "visitor_sessions",
        "page_transitions",
        "campaign_funnel",
        "last_touch_attribution",
        "rolling_active_visitors",
        "weekly_retention",
        "hourly_volume_alerts",
        "relanded_rows_audit",
        "approx_heavy_hitters",
    ],
)
def test_plan_has_no_python_udf_cross_join_or_single_partition(spark, odd_dir, name):
    plan = get_executed_plan(QUERIES[name](spark, odd_dir))
    assert not re.search(
        r"EvalPython|InArrow|Cartesian|NestedLoop|SinglePartition", plan
    )


def test_campaign_funnel_scans_activity_log_once(spark, odd_dir):
    # A single scan materializes the funnel steps; the downstream plan reads only that table.
    files = QUERIES["campaign_funnel"](spark, odd_dir).inputFiles()
    assert files and not any("activity_log" in path for path in files)


def test_skewed_visitor_events_are_distributed_across_tasks(spark):
    skewed_df = spark.range(60_000).select(
        lit("bot").alias("user_id"),
        timestamp_millis(col("id") * 10).alias(EVENT_TIME_COLUMN),
    )
    settings = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.enabled": "false",
    }
    with temporary_settings(spark, settings):
        result = with_next_event(skewed_df, ["user_id"], ties=[], carry=[])
        partition_counts = (
            result.groupBy(spark_partition_id()).agg(F.count("next")).collect()
        )
    assert sum(count for _, count in partition_counts) == 59_999
    assert max(count for _, count in partition_counts) < 60_000 / 5


def test_global_row_number_is_consecutive_across_range_partitions(spark):
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        numbered_df = with_global_row_number(spark.range(1000), [desc("id")])
        assert numbered_df.select(spark_partition_id()).distinct().count() > 1
        assert numbered_df.filter(col("position") == 1000 - col("id")).count() == 1000
