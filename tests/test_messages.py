"""Test message decoding and encoding. The malformed payloads are synthetic."""

from __future__ import annotations

import json
import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, when

from reeltrail.functions.json_limits import flatten_json
from reeltrail.jobs import upkeep
from reeltrail.operators.messages import accepted, decode, encode, key_profile
from reeltrail.schemas import ACTIVITY, INTERACTION
from tests.builders import make_activity_message, make_interactions_df, messages, table
from tests.comparison import assert_rows_equal, to_row_tuples

INVALID_PAYLOAD_REASONS = {
    None: "no_payload",
    b"": "no_payload",
    b'{"page": "\xb0\xa1"}': "bad_encoding",
    b'{"page": "\xed\xa0\x80"}': "bad_encoding",
    b'{"page": "\xc0\xaf"}': "bad_encoding",
    " ": "not_object",
    "null": "not_object",
    '"ok"': "not_object",
    "[{}]": "not_object",
    "[]": "not_object",
    '{"page": "ma': "not_object",
    "{'page': 'main'}": "not_object",
    '{"page": "main",}': "not_object",
    '{"other": NaN}': "not_object",
    '{"rating": 01}': "not_object",
    '{"page": "a\n}': "not_object",
    '{"other": "a\tb"}': "not_object",
    '{"other": "\\q"}': "not_object",
    "{} trailing": "not_object",
    "{}{}": "not_object",
    "{},{}": "not_object",
    "{}]}": "not_object",
    '{}],"more":[{}': "not_object",
    "﻿{}": "not_object",
    '{"user_id":2},{"__end_of_message__":""}]} junk': "not_object",
    '{"page": 1.5, 2.5: 1}': "not_object",
    '{"page": 1.5, "other": 01.5}': "not_object",
    '{"user_id":5,"rating":{"a":1,"a":2}}': "bad_integer",
    '{"r\\u0061ting": "4"}': "bad_integer",
    '{"rating": {"a":1,"a":2}, "rating": -0}': None,
    '{"rating": 4.0}': "bad_integer",
    '{"rating": 1e0}': "bad_integer",
    '{"rating": "4"}': "bad_integer",
    '{"review": ""}': "bad_integer",
    '{"liked": true}': "bad_integer",
    '{"liked": [1]}': "bad_integer",
    '{"rating": 2147483648}': "bad_integer",
    '{"user_id": 9223372036854775808}': "bad_integer",
    '{"rating": 4, "rating": "four"}': "bad_integer",
    '{"rating": "four", "rating": 4}': None,
    '{"user_id": -9223372036854775808, "rating": -2147483648, "liked": null}': None,
    '{"Rating": "four", "device": {"rating": "four"}}': None,
    "\n{}\r\n": None,
}


@pytest.mark.usefixtures("either_parser")
def test_invalid_messages_get_expected_rejection_reasons(spark):
    decoded_df = decode(messages(spark, INVALID_PAYLOAD_REASONS), INTERACTION)
    assert_rows_equal(
        decoded_df.select("msg_offset", "reason"),
        enumerate(INVALID_PAYLOAD_REASONS.values()),
    )


def test_activity_requires_all_keys_but_allows_nulls(spark):
    incomplete = {key: "x" for key in ACTIVITY.columns if key != "page"}
    payloads = [
        make_activity_message(),
        incomplete,
        {**incomplete, "Page": "x"},
        {**incomplete, "a": {"page": "x"}},
    ]
    reasons_df = decode(messages(spark, payloads), ACTIVITY).select(
        "msg_offset", "reason"
    )
    assert_rows_equal(
        reasons_df, enumerate([None, "missing_key", "missing_key", "missing_key"])
    )


def test_string_columns_keep_json_text_and_last_value_of_duplicate_key(spark):
    text = '{"movie_id": 420, "page": {"a": [1, true]}, "event_type": "x", "event_type": ""}'
    decoded_df = decode(messages(spark, [text]), INTERACTION)
    assert_rows_equal(
        decoded_df.select("movie_id", "page", "event_type"),
        [("420", '{"a":[1,true]}', "")],
    )


def test_string_columns_preserve_numeric_literals(spark):
    tokens = [
        "1e400",
        "12345678901234567890.123456789",
        "1.10",
        "-0",
        "9" * 2000,
        '[1.10,{"a":2E0}]',
    ]
    payloads = [
        f'{{"movie_id": "1.10", "page": {token}, "rating": 4}}' for token in tokens
    ]
    decoded_df = decode(messages(spark, payloads), INTERACTION).select(
        "movie_id", "page", "rating"
    )
    assert_rows_equal(decoded_df, [("1.10", token, 4) for token in tokens])


class RawJsonNumber(str):
    """A JSON number stored as its original source text."""


def json_text(value) -> str:
    if isinstance(value, tuple):
        return (
            "{"
            + ",".join(f"{json_text(key)}:{json_text(item)}" for key, item in value)
            + "}"
        )
    if isinstance(value, list):
        return f"[{','.join(map(json_text, value))}]"
    return (
        value
        if isinstance(value, RawJsonNumber)
        else json.dumps(value, ensure_ascii=False)
    )


def decode_reference_message(text: str) -> tuple:
    """Return a message's rejection reason, page and rating using Python's JSON parser."""
    hooks = {
        "parse_int": RawJsonNumber,
        "parse_float": RawJsonNumber,
        "parse_constant": int,
    }
    try:
        pairs = json.loads(text, object_pairs_hook=tuple, **hooks)
    except ValueError:
        pairs = None
    if not isinstance(pairs, tuple):
        return "not_object", None, None
    page = dict(pairs).get("page")
    rating = dict(pairs).get("rating")
    is_integer = isinstance(rating, RawJsonNumber) and rating.lstrip("-").isdigit()
    if rating is not None and not (is_integer and -(2**31) <= int(rating) < 2**31):
        return "bad_integer", None, None
    page = page if page is None or isinstance(page, str) else json_text(page)
    return None, page, rating and int(rating)


@pytest.fixture(params=["built-in parser", "second parse"])
def either_parser(request, monkeypatch):
    if request.param == "second parse":
        target = "reeltrail.operators.messages.within_limits"
        monkeypatch.setattr(
            target, lambda column, keys: flatten_json(col(column), keys)
        )
        monkeypatch.setattr(
            "reeltrail.operators.messages.may_reach_limits", lambda _: lit(True)
        )


def test_decodes_messages_exceeding_parser_limits(spark):
    nested_json = '[{"a":' * 3000 + "1.50" + "}]" * 3000
    cases = {
        f'{{"{"k" * 60_000}": 1, "page": "main", "rating": 4}}': (None, "main", 4),
        f'{{"other": {nested_json}, "rating": 4}}': (None, None, 4),
        f'{{"page": "x", "page" : {nested_json}}}': (None, nested_json, None),
        f'{{"other": "{"x" * 21_000_000}", "page": 1.10}}': (None, "1.10", None),
        f'{{"rating": {nested_json}}}': ("bad_integer", None, None),
        f'{{"other": {nested_json[:-2]}]}}}}': ("not_object", None, None),
        nested_json: ("not_object", None, None),
    }
    decoded_df = decode(messages(spark, cases), INTERACTION).orderBy("msg_offset")
    assert to_row_tuples(decoded_df.select("reason", "page", "rating")) == list(
        cases.values()
    )
    padded_payloads = [
        {"k" * 60_000: 1} | fields
        for fields in (make_activity_message(), {"page": None})
    ]
    reasons_df = decode(messages(spark, padded_payloads), ACTIVITY).select(
        "msg_offset", "reason"
    )
    assert_rows_equal(reasons_df, enumerate([None, "missing_key"]))


def make_fuzzed_json() -> list[str]:
    """Generate random JSON objects, about half of them with a single-character mutation."""
    rng = random.Random(7)
    keys = ['"page"', '"rating"', '"other"', '"r\\u0061ting"']
    scalars = [
        "4",
        "-0",
        "1.10",
        "2e3",
        "2147483648",
        "true",
        "null",
        '"4"',
        '"a\\"b: 1.0,"',
        '"é"',
    ]

    def make_value(depth: int) -> str:
        if depth > 2 or rng.random() < 0.7:
            return rng.choice(scalars)
        return rng.choice(
            [
                make_object(depth + 1),
                f"[{make_value(depth + 1)} , {make_value(depth + 1)}]",
            ]
        )

    def make_object(depth: int) -> str:
        pairs = (
            f"{rng.choice(keys)} :{make_value(depth)}" for _ in range(rng.randrange(4))
        )
        return "{" + ", ".join(pairs) + "}"

    def mutate(text: str) -> str:
        index = rng.randrange(len(text))
        return (
            text[:index]
            + rng.choice([*'"\\,:{}[]0.-e ', ""])
            + text[index + rng.randrange(2) :]
        )

    return [rng.choice([str, mutate])(make_object(0)) for _ in range(5000)]


@pytest.mark.usefixtures("either_parser")
def test_decode_matches_strict_parser_on_fuzzed_messages(spark):
    texts = make_fuzzed_json()
    is_valid = col("reason").isNull()
    decoded_df = decode(messages(spark, texts), INTERACTION).select(
        "msg_offset",
        "reason",
        when(is_valid, col("page")),
        when(is_valid, col("rating")),
    )
    for offset, *actual in decoded_df.collect():
        assert tuple(actual) == decode_reference_message(texts[offset]), texts[offset]


def test_key_profile_distinguishes_missing_keys_from_nulls(spark):
    payloads = [
        '{"page": "a", "page": null}',
        '{"page": "", "x": {"y": 1}}',
        "{}",
        "{}",
        "[1]",
    ]
    assert_rows_equal(
        key_profile(messages(spark, payloads), INTERACTION),
        [("interaction", "page", True, 1, 1, 2), ("interaction", "x", False, 1, 0, 3)],
    )


def test_key_profile_counts_messages_exceeding_parser_limits(spark):
    long_key = "k" * 60_000
    nested_json = '[{"a":' * 3000 + "null" + "}]" * 3000
    payloads = [
        f'{{"{long_key}": null, "page": "main"}}',
        f'{{"page": {nested_json}, "other": {nested_json}, "p\\u0061ge": null}}',
        '{"page": "null"}',
        f'{{"cut": {nested_json[:-2]}]}}}}',
        nested_json,
        None,
    ]
    profile_df = key_profile(messages(spark, payloads), INTERACTION).drop(
        "topic", "expected"
    )
    assert_rows_equal(
        profile_df, [(long_key, 0, 1, 2), ("page", 2, 1, 0), ("other", 1, 0, 2)]
    )


@pytest.mark.usefixtures("either_parser")
def test_key_profile_matches_strict_parser_on_fuzzed_messages(spark):
    texts = make_fuzzed_json()
    objects = [
        json.loads(text)
        for text in texts
        if decode_reference_message(text)[0] != "not_object"
    ]
    key_counts = Counter(key for obj in objects for key in obj)
    null_counts = Counter(
        key for obj in objects for key, value in obj.items() if value is None
    )
    assert_rows_equal(
        key_profile(messages(spark, [*texts, None]), INTERACTION).drop(
            "topic", "expected"
        ),
        [
            (key, n - null_counts[key], null_counts[key], len(objects) - n)
            for key, n in key_counts.items()
        ],
    )


def test_sparse_messages_omit_nulls_and_invalid_timestamps(spark):
    events = [
        {"user_id": 7, "timestamp": "2025-05-19T23:10:05Z", "liked": 0},
        {"timestamp": "x"},
    ]
    payloads = [
        json.loads(raw)
        for (raw,) in to_row_tuples(
            encode(make_interactions_df(spark, events), INTERACTION)
        )
    ]
    assert payloads == [
        {"user_id": 7, "timestamp": "2025-05-20T08:10:05.000000+09:00", "liked": 0},
        {},
    ]


@settings(max_examples=3, deadline=None, database=None)
@given(st.lists(st.none() | st.text(), min_size=30))
def test_encode_decode_round_trips_arbitrary_text(spark, texts):
    events_df = table(spark, ACTIVITY.schema, [{"utm_content": text} for text in texts])
    decoded_df = decode(encode(events_df, ACTIVITY), ACTIVITY)
    assert_rows_equal(
        decoded_df.select("utm_content", "reason"), [(text, None) for text in texts]
    )


def test_quarantine_preserves_raw_bytes_and_is_idempotent(spark, tmp_path):
    topics = {INTERACTION: messages(spark, [b"\xff", b"\xff", b"{}", None])}
    for _ in range(2):
        quarantined_df = upkeep.quarantine(topics, str(tmp_path / "quarantine"))
    assert Counter(to_row_tuples(quarantined_df.select("payload"))) == {
        (b"\xff",): 2,
        (None,): 1,
    }
