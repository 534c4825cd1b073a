"""Fallback parser for the rare JSON documents that exceed Spark's parser limits.

Spark's parser fails at about 1,000 nesting levels and on keys of 50,000 characters, although both
are valid JSON. Documents that could hit either limit are validated here by a fold over their
tokens, using column expressions, and converted to a flat object Spark can parse or a list of keys.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    arrays_zip,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    from_json,
    get,
    left,
    lit,
    octet_length,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
    substr,
    to_json,
    transform,
    when,
)

_MAX_SAFE_DEPTH = 900
_MAX_SAFE_BYTES = 45_000

_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_SCALAR_PATTERN = rf"{_STRING_PATTERN}|-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+|true|false|null"
# Each match is one parser step: an optional comma, an optional key, then a scalar or bracket token.
# Invalid input yields an empty token.
_TOKEN_PATTERN = (
    rf"(?s)\G{_WHITESPACE_PATTERN}(?=.)(,?+){_WHITESPACE_PATTERN}(?:({_STRING_PATTERN}){_WHITESPACE_PATTERN}:{_WHITESPACE_PATTERN})?+"
    rf"(?:({_SCALAR_PATTERN}|[\[\]{{}}])|.*+)"
)
_TOKEN_FIELDS = ("comma", "key", "token")


def may_reach_limits(text: Column) -> Column:
    """Check whether ``text`` has enough bytes or brackets to risk hitting Spark's parser limits."""
    num_bytes = octet_length(text)
    may_be_too_deep = (num_bytes > 2 * _MAX_SAFE_DEPTH) & (
        regexp_count(text, lit(r"[\[{]")) > _MAX_SAFE_DEPTH
    )
    return (num_bytes > _MAX_SAFE_BYTES) | may_be_too_deep


@cache
def within_limits(column: str, keys: tuple[str, ...]) -> Column:
    """Return the JSON in ``column`` unchanged if it is safe to parse, else apply `flatten_json`."""
    text = col(column)
    return when(may_reach_limits(text), flatten_json(text, keys)).otherwise(text)


def flatten_json(text: Column, keys: tuple[str, ...]) -> Column:
    """Project the object in ``text`` to ``keys``, serializing nested values as JSON strings.

    Returns an empty string if ``text`` is non-null but not exactly one valid JSON object.
    """

    def serialize_object(steps: Column) -> Column:
        def serialize_member(span: Column) -> Column:
            first = element_at(steps, span[0])
            rest = F.slice(steps, span[0] + 1, span[1])
            value = concat(
                first["token"], array_join(transform(rest, _serialize_token), "")
            )
            quoted = concat(
                lit('"'), regexp_replace(value, r'["\\]', r"\\$0"), lit('"')
            )
            return concat_ws(
                ":", first["key"], when(span[1] > 0, quoted).otherwise(value)
            )

        members = array_join(
            transform(_find_member_spans(steps, keys), serialize_member), ","
        )
        return coalesce(concat(lit("{"), members, lit("}")), lit(""))

    return when(text.isNotNull(), _bind_once(_tokenize(text), serialize_object))


def top_level_keys(text: Column) -> Column:
    """Return a ``(key, is_null)`` struct per top-level member, in order, including duplicate keys.

    Returns null unless ``text`` is exactly one valid JSON object.
    """

    def extract_keys(steps: Column) -> Column:
        def build_entry(span: Column) -> Column:
            first = element_at(steps, span[0])
            key = get(_read(first["key"]), 0)
            is_null = first["token"] == "null"
            return struct(key.alias("key"), is_null.alias("is_null"))

        return transform(_find_member_spans(steps), build_entry)

    return _bind_once(_tokenize(text), extract_keys)


def _tokenize(text: Column) -> Column:
    capture_groups = (
        regexp_extract_all(text, lit(_TOKEN_PATTERN), i + 1).alias(_TOKEN_FIELDS[i])
        for i in range(3)
    )
    return arrays_zip(*capture_groups)


def _find_member_spans(steps: Column, keys: tuple[str, ...] | None = None) -> Column:
    """Return ``[start position, number of following steps]`` for each top-level member.

    If ``keys`` is given, only those members are included. Returns null unless the steps form
    exactly one object. In the accumulator, ``open`` is the stack of unclosed brackets (innermost
    first, null after a syntax error) and ``opening`` is whether the previous step opened a bracket.
    """

    def build_state(
        stack: Column,
        just_opened: Column,
        position: Column,
        span_start: Column,
        spans: Column,
    ) -> Column:
        fields = {
            "open": stack,
            "opening": just_opened,
            "done": position,
            "first": span_start,
            "spans": spans,
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    def update_state(acc: Column, step: Column) -> Column:
        token = step["token"]
        has_comma = step["comma"] != ""
        has_key = step["key"] != ""
        stack, position = acc["open"], acc["done"] + 1
        stack_top = left(stack, lit(1))
        is_opening = token.isin("{", "[")
        is_closing = token.isin("}", "]")
        is_valid = (
            when(position == 1, (token == "{") & ~has_comma & ~has_key)
            .when(
                is_closing,
                concat(stack_top, token).isin("{}", "[]") & ~has_comma & ~has_key,
            )
            .when((token != "") & (stack_top != ""), (has_key == (stack_top == "{")))
        ) & (is_closing | (has_comma != acc["opening"]))
        next_stack = when(is_opening, concat(token, stack)).when(
            is_closing, substr(stack, lit(2))
        )

        is_top_level = stack == "{"
        is_selected = (
            has_key if keys is None else get(_read(step["key"]), 0).isin(*keys)
        )
        span_start = when(is_top_level, when(is_selected, position)).otherwise(
            acc["first"]
        )
        is_member_end = when(is_top_level, ~is_opening).otherwise(
            is_closing & (octet_length(stack) == 2)
        )
        appended_spans = array_append(
            acc["spans"], array(span_start, position - span_start)
        )
        spans = when(is_member_end & span_start.isNotNull(), appended_spans).otherwise(
            acc["spans"]
        )
        return build_state(
            when(is_valid, next_stack.otherwise(stack)),
            is_opening,
            position,
            span_start,
            spans,
        )

    empty_spans = array().cast("array<array<int>>")
    initial_state = build_state(
        lit(""), lit(True), lit(0), lit(None).cast("int"), empty_spans
    )
    spans = aggregate(
        steps,
        initial_state,
        update_state,
        lambda acc: when(acc["open"] == "", acc["spans"]),
    )
    return when(size(steps) > 0, spans)


def _serialize_token(step: Column) -> Column:
    colon = when(step["key"] != "", ":").otherwise("")
    return concat(
        step["comma"],
        _normalize_escapes(step["key"]),
        colon,
        _normalize_escapes(step["token"]),
    )


def _normalize_escapes(token: Column) -> Column:
    """Re-serialize a token as Spark's parser would, keeping only the required escapes."""
    normalized = btrim(to_json(_read(token)), lit("[]"))
    return when(token.contains("\\"), normalized).otherwise(token)


def _read(literal: Column) -> Column:
    """Decode a JSON string literal into a single-element array."""
    return from_json(concat(lit("["), literal, lit("]")), "array<string>")


def _bind_once(value: Column, fn: Callable[[Column], Column]) -> Column:
    """Return ``fn(value)``, evaluating ``value`` once however often ``fn`` references it."""
    return get(transform(array(value), fn), 0)
