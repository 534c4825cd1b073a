"""Strict JSON parsing with Spark's built-in parser.

By default, ``from_json`` accepts single quotes and ``NaN``, ignores trailing content after the
first value, and returns partial rows. This module parses the text as the first element of a
two-element array ending in a sentinel, which makes each case detectable without a second parse.

Parsing a number as a string also loses its formatting (``1.10`` becomes ``1.1``) and makes ``4``
indistinguishable from ``"4"``. In the few documents where that matters, every number is first
wrapped in a marker-delimited string.
"""

from __future__ import annotations

import re
import secrets
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    is_valid_utf8,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

# Randomly generated per process so that producers cannot spoof it.
_NUMBER_MARKER = f"m{secrets.token_hex(8)}"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER_PATTERN = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+(?=\s*+[,\]}])"
_NEXT_NUMBER_PATTERN = rf'\G((?:{_STRING_PATTERN}|[^"\d-]++)*+)({_NUMBER_PATTERN})'
# Matches a nested value, or a number that would not round-trip unchanged.
_UNSAFE_VALUE_PATTERN = r'"\s*+:\s*+(?:[\[{]|-0|-?+\d++[.eE]|-?+\d{20})'


def decode_utf8(payload: Column) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    text = payload.cast("string")
    return when(is_valid_utf8(text), text)


def needs_number_marking(text: Column, integer_keys: Sequence[str]) -> Column:
    """Check whether parsing ``text`` could reformat a number or mistake a string for an integer."""
    if not integer_keys:
        return text.rlike(_UNSAFE_VALUE_PATTERN)
    # Keys may also be written with Unicode escapes.
    key_pattern = "|".join(map(re.escape, integer_keys))
    return text.rlike(
        rf'{_UNSAFE_VALUE_PATTERN}|"(?:{key_pattern})"\s*+:\s*+"|\\u00[5-7]'
    )


def mark_numbers(text: Column) -> Column:
    """Wrap each number in ``text`` in a marker-delimited string. Invalid JSON stays invalid."""
    return regexp_replace(
        text, _NEXT_NUMBER_PATTERN, f'$1"{_NUMBER_MARKER}$2{_NUMBER_MARKER}"'
    )


def unmark_numbers(value: Column) -> Column:
    """Strip the number markers from a parsed value, restoring the original number literals."""
    return regexp_replace(
        value,
        f'"{_NUMBER_MARKER}([^"]*){_NUMBER_MARKER}"|{_NUMBER_MARKER}([^"]*){_NUMBER_MARKER}',
        "$1$2",
    )


def parse_marked_integer(value: Column, data_type: DataType) -> Column:
    """Cast a marked JSON integer to ``data_type``; return null on overflow or any other value."""
    return regexp_extract(
        value, rf"\A{_NUMBER_MARKER}(-?\d+){_NUMBER_MARKER}\z", 1
    ).try_cast(data_type)


def parse_wrapped_json(text: Column, schema: StructType | MapType) -> Column:
    """Parse ``text`` with ``schema``. Select the result, then pass it to `unwrap_json_object`."""
    if isinstance(schema, StructType):
        schema = StructType([*schema.fields, StructField(_NUMBER_MARKER, StringType())])
    wrapper_schema = (
        StructType().add("items", ArrayType(schema)).add("corrupt", StringType())
    )
    wrapped_text = concat(
        lit('{"items":['), text, lit(f',{{"{_NUMBER_MARKER}":""}}]}}')
    )
    return from_json(wrapped_text, wrapper_schema, _STRICT_JSON_OPTIONS)


def unwrap_json_object(wrapper: Column) -> Column:
    """Return the parsed object, or null unless the input was exactly one valid JSON object."""
    items = wrapper["items"]
    is_valid = (
        wrapper["corrupt"].isNull()
        & (size(items) == 2)
        & get(items, 1)[_NUMBER_MARKER].isNotNull()
    )
    return when(is_valid, get(items, 0))
