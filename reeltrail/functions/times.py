"""Timestamp helpers for event times and run times.

All calculations use microseconds since the epoch, so results do not depend on the session or
system time zone.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    call_function,
    coalesce,
    col,
    concat,
    date_from_unix_date,
    expr,
    left,
    lit,
    lpad,
    octet_length,
    pmod,
    replace,
    substring,
    timestamp_add,
    timestamp_micros,
    translate,
    unix_micros,
    when,
)

from reeltrail.schemas import LOCAL_UTC_OFFSET

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

# Spark's cast also accepts "2025", "2025-3-4" and zone names, so validate the format first.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_OFFSET_PATTERN = r"[+-](?:[01]\d|2[0-3]):[0-5]\d"
_ISO_TIME_PATTERN = rf"^ *+{_DATE_PATTERN}(?:[T ]\d\d:\d\d:\d\d(?:\.\d++)?+(?:Z|{_OFFSET_PATTERN})?+)?+ *+\z"
_RUN_LABEL_PATTERN = rf"^{_DATE_PATTERN}_\d\d-\d\d-\d\d\z"
_DATE_LENGTH = len("yyyy-MM-dd")
_WIRE_TIME_FORMAT = "yyyy-MM-ddTHH:mm:ss.SSSSSS"


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def instant(dt: datetime) -> Column:
    """Return a timestamp literal for a timezone-aware datetime."""
    return timestamp_micros(lit(to_micros(_require_timezone(dt) - _EPOCH)))


def format_run_label(run_time: datetime) -> str:
    """Format ``run_time`` as a run label: its UTC+9 time, with second precision."""
    return (
        _require_timezone(run_time)
        .astimezone(timezone(LOCAL_UTC_OFFSET))
        .strftime("%Y-%m-%d_%H-%M-%S")
    )


def format_run_date(run_time: datetime) -> str:
    """Return the UTC+9 date of ``run_time``, which is the run's snapshot date."""
    return format_run_label(run_time)[:_DATE_LENGTH]


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 string into a timestamp, or null if it is invalid.

    Accepts a valid date, alone or followed by ``HH:mm:ss``, an optional fraction (truncated to
    microseconds) and an optional ``Z``, ``+HH:MM`` or ``-HH:MM``. The offset defaults to UTC.
    """
    return coalesce(_parse_wire_format(text), _parse_general_format(text))


@cache
def event_time() -> Column:
    """Parse the ``timestamp`` column with `parse_timestamp`. Cached, as the expression is large."""
    return parse_timestamp(col("timestamp"))


def parse_run_label(label: Column) -> Column:
    """Parse a run label into a timestamp, or null if it is invalid."""
    time_part = replace(substring(label, _DATE_LENGTH + 2, 8), lit("-"), lit(":"))
    as_utc = concat(run_date(label), lit("T"), time_part, lit("Z")).try_cast(
        "timestamp"
    )
    return when(
        label.rlike(_RUN_LABEL_PATTERN), shift_timestamp(as_utc, -LOCAL_UTC_OFFSET)
    )


def run_date(label: Column) -> Column:
    """Extract the date prefix from a run label, or from a file name derived from one."""
    return substring(label, 1, _DATE_LENGTH)


def run_label(timestamp: Column) -> Column:
    """Format ``timestamp`` in UTC+9 as ``yyyy-MM-dd_HH-mm-ss``."""
    return translate(_format_local_time(timestamp, LOCAL_UTC_OFFSET), " :", "_-")


def format_iso_timestamp(timestamp: Column, offset: timedelta | None = None) -> Column:
    """Format as ISO-8601 with microseconds, at ``offset`` or by default in UTC without a suffix."""
    local_time = replace(
        _format_local_time(timestamp, offset or timedelta()), lit(" "), lit("T")
    )
    fraction = lpad(
        pmod(unix_micros(timestamp), to_micros(SECOND)).cast("string"), 6, "0"
    )
    suffix = "" if offset is None else _format_offset(offset)
    return concat(local_time, lit("."), fraction, lit(suffix))


def iso_writer_options(offset: timedelta | None = None) -> dict[str, str]:
    """Return JSON and CSV writer options that format timestamps like `format_iso_timestamp`."""
    return {
        "timestampFormat": _WIRE_TIME_FORMAT.replace("T", "'T'")
        + ("" if offset is None else "xxx"),
        "timeZone": _format_offset(offset or timedelta()),
    }


def whole(microseconds: Column, unit: timedelta) -> Column:
    """Floor-divide ``microseconds`` by ``unit``, rounding toward negative infinity."""
    unit_micros = lit(to_micros(unit))
    return call_function(
        "div", microseconds - pmod(microseconds, unit_micros), unit_micros
    )


def period(timestamp: Column, width: timedelta) -> Column:
    """Return the index of the epoch-aligned period of length ``width`` containing ``timestamp``."""
    return whole(unix_micros(timestamp), width)


def period_start(period_index: Column, width: timedelta) -> Column:
    return timestamp_micros(period_index * to_micros(width))


def elapsed_micros(start: Column, end: Column) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def shift_timestamp(timestamp: Column, duration: timedelta) -> Column:
    return timestamp_micros(unix_micros(timestamp) + to_micros(duration))


def hour_of_day(timestamp: Column, offset: timedelta = timedelta()) -> Column:
    """Return the hour (0 to 23) at the given UTC offset."""
    return pmod(period(shift_timestamp(timestamp, offset), HOUR), 24).cast("int")


def calendar_date(timestamp: Column, offset: timedelta = timedelta()) -> Column:
    """Return the date at the given UTC offset."""
    return date_from_unix_date(
        period(shift_timestamp(timestamp, offset), DAY).cast("int")
    )


def next_run_time(timestamp: Column, interval: timedelta, offset: timedelta) -> Column:
    """Return the first scheduled run time strictly after ``timestamp``.

    Runs start at ``offset`` into each ``interval``.
    """
    return shift_timestamp(
        period_start(
            period(shift_timestamp(timestamp, -offset), interval) + 1, interval
        ),
        offset,
    )


def _parse_wire_format(text: Column) -> Column:
    """Parse the two formats that nearly all clients send, without a regex or time zone lookup.

    After the year, the cast rejects fields longer than two digits, so checking the first dash and
    the decimal point fixes every field's position. Requiring a digit just before the appended
    ``Z`` rules out any other time zone.
    """

    def slice_bytes(start: int, length: int = 1) -> Column:
        return substring(text.cast("binary"), start + 1, length).cast("string")

    format_length = len(_WIRE_TIME_FORMAT)
    num_bytes = octet_length(text)
    suffix = _format_offset(LOCAL_UTC_OFFSET)
    is_local = (num_bytes == format_length + len(suffix)) & text.endswith(suffix)
    offset_micros = when(num_bytes == format_length, 0).when(
        is_local, to_micros(LOCAL_UTC_OFFSET)
    )
    matches_format = (
        (text >= "1")
        & (slice_bytes(_WIRE_TIME_FORMAT.index("-")) == "-")
        & (slice_bytes(_WIRE_TIME_FORMAT.index(".")) == ".")
        & slice_bytes(format_length - 1).between("0", "9")
    )
    as_utc = concat(slice_bytes(0, format_length), lit("Z")).try_cast("timestamp")
    return when(matches_format, timestamp_micros(unix_micros(as_utc) - offset_micros))


def _parse_general_format(text: Column) -> Column:
    """Parse the local time as UTC, then subtract the offset, as Spark caps offsets at 18 hours."""
    trimmed = btrim(text, lit(" Z"))
    num_bytes = octet_length(trimmed)
    sign = substring(trimmed, -6, 1)
    is_date = num_bytes == _DATE_LENGTH
    has_offset = sign.isin("+", "-")
    local_time = (
        when(is_date, concat(trimmed, lit("T00:00:00")))
        .when(has_offset, left(trimmed, num_bytes - 6))
        .otherwise(trimmed)
    )
    hours, minutes = (
        substring(trimmed, start, 2).try_cast("bigint") for start in (-5, -2)
    )
    offset_micros = (
        (hours * 60 + minutes) * when(sign == "-", -1).otherwise(1) * to_micros(MINUTE)
    )
    local_micros = unix_micros(concat(local_time, lit("Z")).try_cast("timestamp"))
    timestamp = timestamp_micros(
        local_micros - when(has_offset & ~is_date, offset_micros).otherwise(0)
    )
    return when(text.rlike(_ISO_TIME_PATTERN), timestamp)


def _require_timezone(dt: datetime) -> datetime:
    if dt.utcoffset() is None:
        raise ValueError(f"{dt} needs a time zone")
    return dt


def _format_offset(offset: timedelta) -> str:
    hours, minutes = divmod(abs(offset) // MINUTE, 60)
    return f"{'-' if offset < timedelta() else '+'}{hours:02d}:{minutes:02d}"


def _format_local_time(timestamp: Column, offset: timedelta) -> Column:
    seconds = period(shift_timestamp(timestamp, offset), SECOND)
    return timestamp_add("SECOND", seconds, expr("TIMESTAMP_NTZ '1970-01-01'")).cast(
        "string"
    )
