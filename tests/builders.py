"""Builders for small test DataFrames. Omitted columns default to null."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reeltrail.schemas import ACTIVITY, FILE_SCHEMA, INTERACTION, MESSAGE_SCHEMA

START_TIME = datetime(2025, 4, 1)
RUN_TIME = datetime(2025, 5, 19, 16, tzinfo=timezone.utc)
RUN_DATE = "2025-05-20"


def make_arrow_table(schema: StructType, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def table(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Mapping]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def df_from_tuples(
    spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]
) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    return table(spark, schema, (dict(zip(schema.names, row)) for row in rows))


def activity(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return table(spark, ACTIVITY.log_schema, rows)


def make_interactions_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return table(spark, INTERACTION.log_schema, rows)


def messages(
    spark: SparkSession, payloads: Iterable, first_offset: int = 0
) -> DataFrame:
    """Build a DataFrame of partition 0 messages from bytes, string or dict payloads."""
    rows = (
        {
            "partition_id": 0,
            "msg_offset": offset,
            "broker_time": START_TIME,
            "payload": payload(value),
        }
        for offset, value in enumerate(payloads, start=first_offset)
    )
    return table(spark, MESSAGE_SCHEMA, rows)


def files(spark: SparkSession, bodies: Mapping[str, str]) -> DataFrame:
    return table(
        spark,
        FILE_SCHEMA,
        ({"file_name": name, "body": bodies[name]} for name in bodies),
    )


def payload(value: bytes | str | dict | None) -> bytes | None:
    text = json.dumps(value) if isinstance(value, dict) else value
    return text.encode() if isinstance(text, str) else text


def make_activity_message(**values) -> dict:
    """Build an activity message with all ten keys, defaulting to None."""
    return {**dict.fromkeys(ACTIVITY.columns), **values}


def time_at(**offset) -> datetime:
    return START_TIME + timedelta(**offset)


def at(**offset) -> str:
    """Return the event time from `time_at` as an ISO 8601 string."""
    return time_at(**offset).isoformat()
