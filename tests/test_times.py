from __future__ import annotations

import re
from datetime import date, datetime, timedelta, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from reeltrail.functions import times
from reeltrail.schemas import ACTIVITY, INTERACTION, LOCAL_UTC_OFFSET
from tests.builders import RUN_TIME, df_from_tuples
from tests.comparison import assert_rows_equal

VALID_TIMESTAMPS = {
    "2025-05-19": datetime(2025, 5, 19),
    "2024-02-29T23:59:59": datetime(2024, 2, 29, 23, 59, 59),
    "  2025-05-19 10:00:00.5  ": datetime(2025, 5, 19, 10, 0, 0, 500000),
    "2025-05-19T10:00:00.123456": datetime(2025, 5, 19, 10, 0, 0, 123456),
    "2025-05-19T10:00:00.12345Z": datetime(2025, 5, 19, 10, 0, 0, 123450),
    "2025-05-19T10:00:00.999999999999Z": datetime(2025, 5, 19, 10, 0, 0, 999999),
    "2025-05-20T08:10:05.123456+09:00": datetime(2025, 5, 19, 23, 10, 5, 123456),
    "2025-05-19T23:45:00-00:30": datetime(2025, 5, 20, 0, 15),
    "1969-12-31T23:59:59.5": datetime(1969, 12, 31, 23, 59, 59, 500000),
    # This wall-clock time does not exist in the session time zone (DST gap).
    "2025-03-09T02:30:00": datetime(2025, 3, 9, 2, 30),
}
INVALID_TIMESTAMPS = [
    None,
    "",
    "2025",
    "1741770000123",
    "2025-5-19",
    "2025-02-30",
    "0000-01-01",
    "2025-05-19Z",
    "2025-05-19T10:00",
    "2025-05-19T24:00:00",
    "2025-05-19T10:00:60",
    "2025-05-19T10:00:00.",
    "2025-05-19T10:00:00.+09:00",
    "2025-05-19T10:00:00.12 UTC",
    "2025-05-19T10:00:00+0900",
    "2025-05-19T10:00:00+09:60",
    "2025-05-19t10:00:00",
    "2025-05-19T10:00:00\n",
    "\t2025-05-19T10:00:00",
    "２０２５-05-19",
    "epoch",
]


def test_parse_timestamp_accepts_only_supported_iso_formats(spark):
    cases = [*VALID_TIMESTAMPS.items(), *((text, None) for text in INVALID_TIMESTAMPS)]
    df = df_from_tuples(spark, "text string", [(text,) for text, _ in cases])
    assert_rows_equal(df.select("text", times.parse_timestamp(col("text"))), cases)


def parse_reference_timestamp(text: str) -> datetime | None:
    pattern = r" *\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)?)? *"
    if not re.fullmatch(pattern, text, re.ASCII):
        return None
    try:
        parsed = datetime.fromisoformat(text.strip())
    except ValueError:
        return None
    return parsed.replace(tzinfo=None) - (parsed.utcoffset() or timedelta())


def test_parse_timestamp_matches_python_on_mutated_inputs(spark):
    # Synthetic inputs: each one is a valid timestamp with a substring overwritten.
    replacements = [
        *"019TZ+-:. \té",
        " N",
        " UTC",
        "+09",
        "Z ",
        "  ",
        "-1-",
        "    -2025-1-1 1:1:1",
    ]
    replacements += [":1.", "+23:59", "-24:00"]
    mutated_texts = {
        valid_text[:index] + replacement + valid_text[index + len(replacement) :]
        for valid_text in (
            "2025-02-28T23:10:05.123456",
            "2025-02-28T23:10:05.123456+09:00",
        )
        for index in range(len(valid_text) + 1)
        for replacement in replacements
    }
    df = df_from_tuples(spark, "text string", [(text,) for text in mutated_texts])
    parsed = df.select("text", times.parse_timestamp(col("text")))
    assert_rows_equal(
        parsed, [(text, parse_reference_timestamp(text)) for text in mutated_texts]
    )


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(st.datetimes(datetime(1000, 1, 2), datetime(9999, 12, 30)), min_size=30)
)
def test_iso_formatting_matches_python_and_round_trips(spark, instants):
    time_col = col("time")
    local_iso = times.format_iso_timestamp(time_col, LOCAL_UTC_OFFSET)
    result = df_from_tuples(
        spark, "time timestamp", [(value,) for value in instants]
    ).select(
        times.format_iso_timestamp(time_col),
        local_iso,
        times.parse_timestamp(local_iso),
        times.hour_of_day(time_col),
        times.calendar_date(time_col),
    )
    assert_rows_equal(
        result,
        [
            (
                value.isoformat(timespec="microseconds"),
                (value + LOCAL_UTC_OFFSET).isoformat(timespec="microseconds")
                + "+09:00",
                value,
                value.hour,
                value.date(),
            )
            for value in instants
        ],
    )


def test_run_labels_and_dates_use_local_time(spark):
    assert times.format_run_label(RUN_TIME) == "2025-05-20_01-00-00"
    assert (
        times.format_run_date(RUN_TIME.astimezone(timezone(timedelta(hours=-5))))
        == "2025-05-20"
    )
    time_col = times.instant(RUN_TIME)
    label = times.run_label(time_col)
    result = spark.range(1).select(
        label,
        times.calendar_date(time_col, LOCAL_UTC_OFFSET),
        times.parse_run_label(label) == time_col,
    )
    assert_rows_equal(result, [("2025-05-20_01-00-00", date(2025, 5, 20), True)])


def test_format_run_label_rejects_naive_datetime():
    with pytest.raises(ValueError, match="time zone"):
        times.format_run_label(datetime(2025, 5, 19))


@pytest.mark.parametrize(
    ("kind", "run", "following"),
    [
        (ACTIVITY, datetime(2025, 4, 21, 16, 5), datetime(2025, 4, 21, 17, 5)),
        (INTERACTION, datetime(2025, 4, 21, 16), datetime(2025, 4, 22, 16)),
    ],
)
def test_message_arriving_at_run_time_is_assigned_to_next_run(
    spark, kind, run, following
):
    arrivals = df_from_tuples(
        spark, "time timestamp", [(run - timedelta(microseconds=1),), (run,)]
    )
    run_times = arrivals.select(
        times.next_run_time(col("time"), kind.run_every, kind.run_at)
    )
    assert_rows_equal(run_times, [(run,), (following,)])
