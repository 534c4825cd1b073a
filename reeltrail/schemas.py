"""Schemas for activity and interaction events and their tables.

``timestamp`` is a string in messages and landed files. It is parsed only when used, so a single
malformed timestamp never fails a batch.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql.types import (
    BinaryType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
TIME = TimestampType()

# The service labels its runs and snapshots in UTC+9.
LOCAL_UTC_OFFSET = timedelta(hours=9)


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True)
class EventKind:
    """Schema, wire format and ingestion schedule for one kind of event.

    Attributes:
        name: Event kind name, also used as the topic name.
        schema: Event schema, in the column order of the landed CSV files.
        sparse: Whether messages omit unused keys. If False, every key is required.
        wire_offset: UTC offset of published timestamps; None writes UTC with no offset suffix.
        run_every: Interval between scheduled ingestion runs.
        run_at: Offset of the run's start within each UTC-aligned interval.
    """

    name: str
    schema: StructType
    sparse: bool
    wire_offset: timedelta | None
    run_every: timedelta
    run_at: timedelta

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def integer_fields(self) -> list[StructField]:
        return [field for field in self.schema if field.dataType in (INT, BIGINT)]

    @property
    def log_schema(self) -> StructType:
        """The log table schema: the event columns plus the ingestion run's ``run_label``."""
        return StructType([*self.schema.fields, StructField("run_label", TEXT)])


# Ad and playback events from anonymous visitors, ingested at minute 5 of every hour.
ACTIVITY = EventKind(
    name="activity",
    schema=_schema(
        user_id=TEXT,
        movie_id=TEXT,
        timestamp=TEXT,
        event_type=TEXT,
        page=TEXT,
        movie_category=TEXT,
        utm_source=TEXT,
        utm_medium=TEXT,
        utm_campaign=TEXT,
        utm_content=TEXT,
    ),
    sparse=False,
    wire_offset=None,
    run_every=timedelta(hours=1),
    run_at=timedelta(minutes=5),
)

# Clicks, likes, ratings and reviews from signed-in users, ingested daily at 01:00 UTC+9.
INTERACTION = EventKind(
    name="interaction",
    schema=_schema(
        user_id=BIGINT,
        movie_id=TEXT,
        timestamp=TEXT,
        event_type=TEXT,
        movie_category=TEXT,
        page=TEXT,
        rating=INT,
        review=INT,
        liked=INT,
    ),
    sparse=True,
    wire_offset=LOCAL_UTC_OFFSET,
    run_every=timedelta(days=1),
    run_at=timedelta(hours=16),
)

EVENT_KINDS = (ACTIVITY, INTERACTION)

# The categories that clients set on interaction events.
MOVIE_CATEGORIES = ("Action", "Drama", "Comedy", "Sci-Fi", "Horror", "Romance")

MESSAGE_SCHEMA = _schema(
    partition_id=BIGINT, msg_offset=BIGINT, broker_time=TIME, payload=BinaryType()
)
QUARANTINE_SCHEMA = StructType([*MESSAGE_SCHEMA, StructField("reason", TEXT)])
FILE_SCHEMA = _schema(file_name=TEXT, modified_at=TIME, body=TEXT)
COMMIT_SCHEMA = _schema(
    group_id=TEXT,
    topic=TEXT,
    partition_id=BIGINT,
    next_offset=BIGINT,
    committed_at=TIME,
)
