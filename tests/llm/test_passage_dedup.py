"""Test suffix arrays against naive sorting and passage deduplication against a sliding-window reference."""

from __future__ import annotations

import hashlib
import math
import random
import re
from os.path import commonprefix

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from reeltrail.llm import queries
from reeltrail.llm.passage_dedup import remove_duplicate_passages
from reeltrail.llm.suffix_array import build_plcp_array, build_suffix_array
from tests.builders import df_from_tuples
from tests.comparison import assert_rows_equal, to_row_tuples
from tests.llm.corpora import (
    documents,
    get_final_plan,
    make_edge_case_documents,
    prose,
    run_reference_sql,
)

REPETITIVE_CHUNKS = st.lists(
    st.sampled_from([b"\0", b"a", b"ab", b"abaab", b"\xff"]), max_size=80
)


@given(REPETITIVE_CHUNKS.map(b"".join) | st.binary())
@example(prose(1, 500, "ab").encode() * 3)
@settings(deadline=None, max_examples=300)
def test_suffix_and_plcp_arrays_match_reference(text):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data)
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    suffixes = [text[start:] for start in suffix_array]
    expected_lcp = [len(commonprefix(pair)) for pair in zip(suffixes, [b"", *suffixes])]
    assert build_plcp_array(data, suffix_array)[suffix_array].tolist() == expected_lcp


def brute_force_dedup(rows, width=50):
    """Yield each row's ID, size in bytes, removed spans and retained bytes."""
    texts = [
        (id_, math.inf if id_ is None else id_, (text or "").encode())
        for id_, text in rows
    ]
    first_seen = {}
    for id_, sort_key, text in sorted(texts, key=lambda row: row[1]):
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - width + 1):
            if first_seen.setdefault(text[start : start + width], sort_key) < sort_key:
                duplicate_mask[start : start + width] = b"\1" * width
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        yield id_, len(text), spans, bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )


def check_against_brute_force(docs, width=50, **dedup_options):
    actual = [
        (id_, size, [(span["start"], span["end"]) for span in spans], retained_bytes)
        for id_, size, spans, retained_bytes in to_row_tuples(
            remove_duplicate_passages(docs, min_bytes=width, **dedup_options)
        )
    ]
    expected = list(
        brute_force_dedup(to_row_tuples(docs.select("doc_id", "text")), width)
    )
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    return {id_: spans for id_, _, spans, _ in actual}


def test_removes_only_full_windows_seen_in_earlier_documents(spark):
    passage, other = prose(1)[:50], prose(2)[:60]
    texts = [
        f"<{passage}>{other}|{other}",
        f"({passage[:49]})",
        f"é{passage}{passage}é{other[5:]}",
        passage[:25],
        passage[25:],
    ]
    assert check_against_brute_force(documents(spark, texts)) == {
        0: [],
        1: [],
        2: [(2, 102), (104, 159)],
        3: [],
        4: [],
    }


@pytest.mark.parametrize("width", [1, 7, 20, 50])
def test_finds_duplicates_across_blocks_and_shards(spark, width):
    rng = random.Random(width)
    parts = [prose(seed, rng.randint(1, 14), "abé") for seed in range(40)]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 8))) for _ in range(120)]
    ids = rng.sample(range(-500, 500), len(texts))
    docs = df_from_tuples(spark, "doc_id long, text string", zip(ids, texts))
    assert any(
        check_against_brute_force(
            docs, width, block_bytes=3000, shard_bytes=2000
        ).values()
    )


def test_handles_frequent_phrases_exact_duplicates_and_periodic_text(spark):
    phrase = prose(0)[:46]
    texts = [f"{prose(n, 3, 'ab')}{phrase}{prose(-n, 3, 'ab')}" for n in range(200)]
    texts += [prose(7)] * 100 + ["a" * 5000, "b" + "a" * 70_000, "xy" * 900, "yx" * 30]
    check_against_brute_force(
        documents(spark, texts), block_bytes=20_000, shard_bytes=4000
    )


def test_scales_to_long_repetitive_documents(spark):
    line = prose(1)[:70]
    texts = [line[5:65], line * 300_000, "ab" * 40, "ab" * 10_000_000]
    result_df = remove_duplicate_passages(documents(spark, texts)).selectExpr(
        "size(removed)", "length(kept)"
    )
    assert_rows_equal(result_df, [(0, 60), (300_000, 3_000_000), (0, 80), (1, 0)])


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    extra_rows = [
        (None, prose(7)),
        (None, prose(6)),
        (1, prose(1) + "!"),
        (9, prose(5, 30_000)[999:]),
    ]
    docs = docs.unionByName(
        df_from_tuples(spark, "doc_id long, text string", extra_rows), True
    )
    assert check_against_brute_force(docs)[1] == []
    assert remove_duplicate_passages(docs.limit(0)).isEmpty()


def test_query_matches_reference_and_scans_input_once(spark, data_root):
    data_dir = data_root / "sf0.001"
    rows = to_row_tuples(
        pq.read_table(data_dir / "documents.parquet", columns=["doc_id", "text"])
    )
    expected = [
        (
            id_,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for id_, size, spans, retained_bytes in brute_force_dedup(rows)
    ]
    assert any(row[2] for row in expected)
    result_df = queries.repeated_passages(spark, str(data_dir))
    plan = get_final_plan(result_df)
    assert (plan.count("FileScan"), plan.count("ReusedExchange")) == (1, 2)
    assert_rows_equal(result_df, expected)
    assert_rows_equal(
        run_reference_sql(str(data_dir), queries.repeated_passages), expected
    )
