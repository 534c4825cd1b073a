from __future__ import annotations

import pytest

from reeltrail.operators import reports
from reeltrail.schemas import LOCAL_UTC_OFFSET
from tests.builders import activity
from tests.comparison import assert_rows_equal, assert_tables_equal, to_row_tuples

_VARYING_COLUMNS = ("timestamp", "event_type", "movie_category", "utm_source")
_ROWS = [
    ("2025-05-19T23:59:59.999999", "ad_click", "drama", "naver"),
    ("2025-05-20T23:00:00", "ad_click", "drama", "naver"),
    ("2025-05-20T00:00:00", "play_start", None, "naver"),
    ("garbage", "play_start", "action", None),
    ("2025-05-20T00:30:00", None, "action", "youtube"),
]
_CONSTANT_FIELDS = {
    "user_id": "v",
    "movie_id": "m",
    "page": "",
    "utm_medium": "cpc",
    "utm_campaign": "sale",
    "utm_content": "null",
}


@pytest.fixture
def events(spark):
    return activity(
        spark,
        [{**_CONSTANT_FIELDS, **dict(zip(_VARYING_COLUMNS, row))} for row in _ROWS],
    )


def test_null_profile_counts_unparseable_timestamps_but_not_empty_strings(events):
    profile = reports.null_profile(events).first().asDict()
    assert profile == {
        **dict.fromkeys(_CONSTANT_FIELDS, 0),
        **dict.fromkeys(_VARYING_COLUMNS, 1),
    }


def test_category_report_sorts_by_count_desc_and_counts_null_event_type_as_zero(events):
    assert to_row_tuples(reports.category_activity(events)) == [
        ("drama", "ad_click", 2),
        (None, "play_start", 1),
        ("action", "play_start", 1),
        ("action", None, 0),
    ]


def test_hourly_report_aggregates_across_dates_and_sorts_null_hour_first(events):
    assert to_row_tuples(reports.hourly_activity(events)) == [
        (None, "play_start", 1),
        (0, None, 0),
        (0, "play_start", 1),
        (23, "ad_click", 2),
    ]


def test_hourly_report_applies_utc_offset(events):
    hours = reports.hourly_activity(events, LOCAL_UTC_OFFSET).select("hour").distinct()
    assert_rows_equal(hours, [(None,), (8,), (9,)])


def test_campaign_report_counts_events_of_every_type(events):
    assert to_row_tuples(reports.campaign_performance(events)) == [
        ("sale", "naver", "cpc", 3),
        ("sale", None, "cpc", 1),
        ("sale", "youtube", "cpc", 0),
    ]


def test_single_pass_counts_match_separate_reports(events):
    separate_reports = {
        reports.CATEGORY_REPORT: reports.category_activity(events),
        reports.HOURLY_REPORT: reports.hourly_activity(events),
        reports.CAMPAIGN_REPORT: reports.campaign_performance(events),
    }
    assert_tables_equal(
        reports.stack_counts(reports.compute_report_counts(events.repartition(3))),
        reports.stack_reports(reports.null_profile(events), separate_reports),
    )


def test_top_activity_per_category_includes_ties(spark):
    tied_df = activity(
        spark, [{"event_type": name} for name in ("a", "a", "b", "b", "c", None)]
    )
    assert_rows_equal(
        reports.rank_activity_per_category(tied_df),
        [(None, "a", 2, 0.4), (None, "b", 2, 0.4)],
    )
