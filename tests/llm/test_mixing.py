from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest

from reeltrail.llm.mixing import compute_copy_counts, resample
from reeltrail.llm.queries import MIXTURE_PARAMS, source_mix
from tests.builders import df_from_tuples
from tests.comparison import assert_rows_equal
from tests.llm.corpora import make_edge_case_documents


def corpus(spark, sizes):
    rows = ((source, size) for source in sizes for size in sizes[source])
    doc_rows = ((n, source, "w\t" * size) for n, (source, size) in enumerate(rows))
    return df_from_tuples(spark, "doc_id long, source string, text string", doc_rows)


def group_by_source(df):
    groups = defaultdict(list)
    for row in df.collect():
        groups[row.source].append(row)
    return groups


def test_redistributes_excess_from_capped_sources_by_weight(spark):
    # In code point order the weights are 3, 1, 2, 3, then 1 for null. With a 1500-word budget, "B" is
    # capped first, which pushes the emoji source over its cap. The remaining 1000 words split 1:2:1.
    sizes = {
        "B": [5] * 10,
        "a": [5] * 70,
        "\uffee": [5] * 52,
        "🍿": [5] * 40,
        None: [5] * 28,
    }
    groups = group_by_source(
        compute_copy_counts(corpus(spark, sizes), **MIXTURE_PARAMS)
    )
    targets = {source: rows[0].target for source, rows in groups.items()}
    assert targets == pytest.approx(
        {"B": 100, "a": 250, "\uffee": 500, "🍿": 400, None: 250}
    )
    assert {
        source: sum(row.copies * 5 for row in rows) for source, rows in groups.items()
    } == targets


def test_exponentially_tilted_rates_meet_targets(spark):
    rng = random.Random(0)
    doc_counts = {"large": 900, "small": 150, "unweighted": 5}
    sizes = {
        source: [int(rng.lognormvariate(3, 1)) + 1 for _ in range(n)]
        for source, n in doc_counts.items()
    }
    weights = df_from_tuples(
        spark,
        "source string, weight double",
        [("large", 2.0), ("small", 1.0), ("absent", 9.0)],
    )
    docs = corpus(spark, sizes)
    groups = group_by_source(
        compute_copy_counts(docs, weights, volume=0.9, max_copies=3)
    )
    assert all(row.copies == 0 for row in groups.pop("unweighted"))
    assert sum(rows[0].target for rows in groups.values()) == pytest.approx(
        0.9 * sum(map(sum, sizes.values()))
    )
    for rows in groups.values():
        tilts = [math.log(row.rate) / row.size for row in rows if row.rate < 3]
        assert max(tilts) == pytest.approx(min(tilts)) and tilts[0] != 0
        assert sum(row.rate * row.size for row in rows) == pytest.approx(
            rows[0].target, rel=2e-4
        )
        assert sum(row.copies * row.size for row in rows) == pytest.approx(
            rows[0].target, rel=2e-3
        )
        assert all(
            math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 3
            for row in rows
        )

    repartitioned_df = compute_copy_counts(
        docs.repartition(7), weights, volume=0.9, max_copies=3
    ).filter("copies > 0")
    expected = [
        (row.doc_id, row.copies)
        for rows in groups.values()
        for row in rows
        if row.copies
    ]
    assert_rows_equal(repartitioned_df.select("doc_id", "copies"), expected)


@pytest.mark.usefixtures("without_broadcast")
def test_handles_edge_case_rows_without_broadcast(spark):
    docs = make_edge_case_documents(spark)
    resampled_df = resample(docs, weights=[1], volume=5)
    assert resampled_df.columns == docs.columns
    assert_rows_equal(
        resampled_df.groupBy("doc_id").count(), [(1, 4), (5, 2), (6, 2), (None, 2)]
    )
    assert compute_copy_counts(docs.limit(0), **MIXTURE_PARAMS).isEmpty()


def test_query_meets_targets_on_sample_data(spark, sample_dir):
    groups = group_by_source(source_mix(spark, sample_dir))
    total_words = sum(rows[0].source_size for rows in groups.values())
    assert sum(rows[0].target for rows in groups.values()) == pytest.approx(
        1.5 * total_words
    )
    for rows in groups.values():
        assert sum(row.taken for row in rows) == pytest.approx(rows[0].target, rel=0.01)
        assert all(row.taken in (0, row.size, 2 * row.size) for row in rows)


def test_query_rates_match_bisection_reference(spark, data_root):
    for rows in group_by_source(
        source_mix(spark, str(data_root / "sf0.001")).filter("size > 0")
    ).values():
        low, high = -1.0, 1.0
        for _ in range(80):
            tilt = (low + high) / 2
            rates = [math.exp(min(tilt * row.size, math.log(2))) for row in rows]
            expected_words = sum(rate * row.size for rate, row in zip(rates, rows))
            low, high = (tilt, high) if expected_words < rows[0].target else (low, tilt)
        assert [row.rate for row in rows] == pytest.approx(rates, abs=0.005)
