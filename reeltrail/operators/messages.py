"""Serialize events to JSON messages, and deserialize and validate incoming messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_position,
    arrays_zip,
    coalesce,
    col,
    count,
    element_at,
    explode_outer,
    from_json,
    json_object_keys,
    lit,
    map_keys,
    map_values,
    octet_length,
    reverse,
    size,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import MapType, StructField, StructType

from reeltrail.functions import json_text
from reeltrail.functions.columns import any_of, filled, first_match, pushdown_barrier
from reeltrail.functions.json_limits import (
    may_reach_limits,
    top_level_keys,
    within_limits,
)
from reeltrail.functions.times import event_time, iso_writer_options
from reeltrail.schemas import QUARANTINE_SCHEMA, TEXT, EventKind


def encode(events: DataFrame, kind: EventKind) -> DataFrame:
    """Serialize each event to a UTF-8 JSON ``payload``, using the kind's timestamp wire format.

    Unparseable timestamps become null. Sparse kinds omit null fields.
    """
    options = {
        "ignoreNullFields": str(kind.sparse).lower(),
        **iso_writer_options(kind.wire_offset),
    }
    json_string = to_json(struct(*kind.columns), options)
    return events.withColumn("timestamp", event_time()).select(
        json_string.cast("binary").alias("payload")
    )


def inspect_payloads(messages: DataFrame, kind: EventKind) -> DataFrame:
    """Return each payload produced by `encode` as a string, with its ``key_count`` and values.

    Payloads are parsed once and not validated. Use `decode` for messages from other producers.
    """
    payloads = messages.select(col("payload").cast("string"))
    values = col("values")
    return payloads.withColumn(
        "values", from_json("payload", MapType(TEXT, TEXT))
    ).select(
        "payload",
        size(values).alias("key_count"),
        *(
            values[field.name].cast(field.dataType).alias(field.name)
            for field in kind.schema
        ),
    )


def decode(messages: DataFrame, kind: EventKind) -> DataFrame:
    """Parse each message into the kind's columns, adding a rejection ``reason`` if it is invalid.

    Unknown keys are dropped, and a non-string value in a string column is kept as JSON text. The
    reason is the first of ``no_payload``, ``bad_encoding``, ``not_object``, ``missing_key`` (for
    non-sparse kinds) and ``bad_integer`` that applies, or null for a valid message.
    There is no limit on nesting depth or on the size of keys and values.
    """
    integer_types = {field.name: field.dataType for field in kind.integer_fields}
    is_marked, text = col("_marked"), col("_text")
    payloads = _with_payload_text(messages).withColumn(
        "_text", within_limits("_text", tuple(kind.columns))
    )
    parsed = _with_parsed_json(
        payloads.withColumn(
            "_marked", json_text.needs_number_marking(text, list(integer_types))
        ),
        when(is_marked, json_text.mark_numbers(text)).otherwise(text),
        StructType([StructField(name, TEXT) for name in kind.columns]),
    )
    event = col("_object")

    def extract_field(name: str) -> Column:
        if name not in integer_types:
            return when(is_marked, json_text.unmark_numbers(event[name])).otherwise(
                event[name]
            )
        exact_integer = json_text.parse_marked_integer(event[name], integer_types[name])
        return when(is_marked, exact_integer).otherwise(
            event[name].try_cast(integer_types[name])
        )

    field_values = {name: extract_field(name) for name in kind.columns}
    rejection_rules = {
        "no_payload": coalesce(octet_length("payload"), lit(0)) == 0,
        "bad_encoding": col("_text").isNull(),
        "not_object": event.isNull(),
    }
    if not kind.sparse:
        rejection_rules["missing_key"] = _has_missing_key(col("_text"), kind.columns)
    rejection_rules["bad_integer"] = any_of(
        event[name].isNotNull() & col(name).isNull() for name in integer_types
    )
    decoded = parsed.withColumns(field_values).withColumn(
        "reason", pushdown_barrier(first_match(rejection_rules))
    )
    return decoded.select(*messages.columns, *kind.columns, "reason")


def decode_for_landing(messages: DataFrame, kind: EventKind) -> DataFrame:
    """Decode messages, keeping only invalid payloads to halve the data cached during ingestion."""
    return decode(messages, kind).withColumn(
        "payload", when(filled("reason"), col("payload"))
    )


def accepted(decoded: DataFrame) -> DataFrame:
    return decoded.filter(col("reason").isNull())


def extract_valid_events(messages: DataFrame, kind: EventKind) -> DataFrame:
    """Return valid events as they would be read back after landing, with empty strings as null."""
    events = accepted(decode(messages, kind)).select(*kind.columns)
    return events.replace("", None)


def rejected(decoded: DataFrame, *extra_columns: str) -> DataFrame:
    """Return invalid messages with their source position, rejection reason and raw payload."""
    invalid = decoded.filter(filled("reason"))
    return invalid.select(*QUARANTINE_SCHEMA.names, *extra_columns)


def key_profile(messages: DataFrame, kind: EventKind) -> DataFrame:
    """Count the JSON objects in which each top-level key is non-null, null or absent.

    Covers every object that `decode` can parse, including those beyond Spark's parser limits.
    """
    json_objects = _with_json_keys(
        _with_payload_text(messages.select("payload"))
    ).filter(filled("_keys"))
    # Messages have few distinct key layouts, so explode keys per layout rather than per message.
    # Reverse the arrays so that the first match for a duplicate key is its last value.
    layout_counts = json_objects.groupBy(
        lit(kind.name).alias("topic"),
        reverse("_keys.key").alias("keys"),
        reverse("_keys.is_null").alias("nulls"),
    ).agg(count("*").alias("n"))

    key, message_count = col("json_key"), col("n")
    is_null = element_at("nulls", array_position("keys", key).cast("int"))
    key_counts = (
        layout_counts.withColumn("json_key", explode_outer(array_distinct("keys")))
        .groupBy("json_key")
        .agg(
            F.sum(when(~is_null, message_count).otherwise(0)).alias("with_value"),
            F.sum(when(is_null, message_count).otherwise(0)).alias("with_null"),
        )
        .filter(key.isNotNull())
    )
    total = layout_counts.agg(F.sum("n")).scalar()
    return key_counts.select(
        lit(kind.name).alias("topic"),
        "json_key",
        key.isin(kind.columns).alias("expected"),
        "with_value",
        "with_null",
        (total - col("with_value") - col("with_null")).alias("absent"),
    )


def _with_payload_text(messages: DataFrame) -> DataFrame:
    return messages.withColumn("_text", json_text.decode_utf8(col("payload")))


def _with_parsed_json(
    messages: DataFrame, text: Column, schema: StructType | MapType
) -> DataFrame:
    """Parse ``text`` into an ``_object`` column, which is null if it is not a JSON object."""
    wrapped = messages.withColumn(
        "_object", pushdown_barrier(json_text.parse_wrapped_json(text, schema))
    )
    return wrapped.withColumn("_object", json_text.unwrap_json_object(col("_object")))


def _with_json_keys(payloads: DataFrame) -> DataFrame:
    """Add each payload's `top_level_keys` as ``_keys``, using Spark's parser where it is safe."""
    text, is_large = col("_text"), col("_large")
    flagged = payloads.withColumn("_large", may_reach_limits(text))
    parsed = _with_parsed_json(flagged, when(~is_large, text), MapType(TEXT, TEXT))
    null_flags = transform(map_values("_object"), lambda value: value.isNull())
    native_keys = arrays_zip(
        map_keys("_object").alias("key"), null_flags.alias("is_null")
    )
    return parsed.withColumn(
        "_keys",
        pushdown_barrier(when(is_large, top_level_keys(text)).otherwise(native_keys)),
    )


def _has_missing_key(text: Column, required_keys: Sequence[str]) -> Column:
    """Check whether the JSON object lacks any of ``required_keys``.

    Missing keys and explicit nulls both parse to null, so keys are listed only if a field is null.
    """
    missing_keys = array_except(lit(list(required_keys)), json_object_keys(text))
    return ~filled(*required_keys) & (size(missing_keys) > 0)
