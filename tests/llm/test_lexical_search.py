"""Test ranked search against a brute-force reference that scores every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from reeltrail.llm import queries
from reeltrail.llm.lexical_search import (
    TERM_PATTERN,
    find_top_k_documents,
    build_index,
    rank_documents,
    search,
)
from tests.builders import df_from_tuples
from tests.comparison import assert_rows_equal, assert_tables_equal, to_row_tuples
from tests.llm.corpora import (
    make_edge_case_documents,
    prose,
    run_reference_sql,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, text string"


def tokenize(text):
    return re.findall(TERM_PATTERN, (text or "").encode().lower().decode())


def brute_force_search(docs, items, k):
    term_counts = [
        (id_, Counter(tokenize(text))) for id_, text in docs if tokenize(text)
    ]
    num_docs = len(term_counts)
    total_terms = sum(counts.total() for _, counts in term_counts)
    doc_freqs = Counter(term for _, counts in term_counts for term in counts)
    idf_ratios = {
        term: (2 * num_docs + 2) / (2 * doc_freq + 1)
        for term, doc_freq in doc_freqs.items()
    }
    weights = {
        term: math.floor(1000 * math.log(ratio)) for term, ratio in idf_ratios.items()
    }
    for item_id in {id_ for id_, _ in items}:
        query_terms = {
            term for id_, text in items if id_ == item_id for term in tokenize(text)
        }
        scored = []
        for id_, tf in term_counts:
            length_norm = 50 + 50 * tf.total() * num_docs // total_terms
            impacts = {
                t: 10**9 * tf[t] // (1000 * tf[t] + 20 * length_norm)
                for t in query_terms & tf.keys()
            }
            if score := sum(weights[term] * impact for term, impact in impacts.items()):
                scored.append((-score, id_ is None, id_))
        for rank, (score, _, id_) in enumerate(sorted(scored)[:k], 1):
            yield item_id, rank, id_, -score


def build_posting_lists(impacts):
    """Return impact-sorted posting lists and their start and end offsets for a term-document matrix."""
    terms, docs = np.nonzero(impacts)
    order = np.lexsort((-docs, -impacts[terms, docs], terms))
    postings = np.rec.fromarrays(
        [docs[order], impacts[terms, docs][order]], names="doc,impact"
    )
    ends = np.cumsum(np.count_nonzero(impacts, axis=1))
    return postings, np.append(0, ends[:-1]), ends


@pytest.mark.parametrize("seed", range(40))
def test_top_k_matches_exhaustive_scoring_including_ties(seed):
    rng = np.random.default_rng(seed)
    impacts = rng.integers(1, 4, (5, 300)) * (rng.random((5, 300)) < rng.random((5, 1)))
    impacts[:, 0] = 1
    weights = rng.integers(1, 4, 5) ** 3
    k = int(rng.choice([1, 3, 10, 400]))
    docs, scores, _ = find_top_k_documents(
        *build_posting_lists(impacts), weights, 300, k
    )
    exact_scores = weights @ impacts
    assert (
        docs.tolist()
        == [
            doc for doc in np.argsort(-exact_scores, kind="stable") if exact_scores[doc]
        ][:k]
    )
    assert (scores == exact_scores[docs]).all()


def test_top_k_search_terminates_early():
    impacts = np.random.default_rng(1).integers(1, 100, (3, 10_000))
    impacts[:, 7000:7005] = 1000
    docs, scores, postings_read = find_top_k_documents(
        *build_posting_lists(impacts), np.array([1, 2, 3]), 10_000, 5
    )
    assert (docs.tolist(), set(scores)) == (list(range(7000, 7005)), {6000})
    assert postings_read < 100


def test_sharded_index_matches_brute_force_across_query_block_sizes(spark):
    rng = random.Random(1)
    texts = [f"The {prose(n, rng.randint(1, 9), 'aB')}_É-é" for n in range(200)] + [
        "ab ba"
    ] * 100
    docs = list(zip(rng.sample(range(-500, 500), 300), texts))
    items = [(n, f"{prose(-n, 4, 'Ab')} the É") for n in range(12)]
    index = build_index(
        df_from_tuples(spark, "doc_id long, text string", docs).repartition(7)
    )
    assert index.lists.select("shard").distinct().count() == 7
    for k, block_terms in ((3, 10), (50, 1000)):
        result_df = search(
            index,
            df_from_tuples(spark, ITEMS_SCHEMA, items),
            k,
            block_terms=block_terms,
        )
        assert_rows_equal(result_df, brute_force_search(docs, items, k))


@pytest.mark.parametrize("broadcast", [True, False])
def test_handles_edge_case_rows(spark, request, broadcast):
    if not broadcast:
        request.getfixturevalue("without_broadcast")
    items = [
        (1, None),
        (2, ""),
        (3, "🍿 ?!"),
        (4, prose(5, 30_000)),
        (None, prose(7, 5)),
    ]
    items += [(5, prose(1, 3)), (5, prose(1, 3)), (5, prose(6, 3)), (6, "unheardof")]
    docs = make_edge_case_documents(spark)
    items_df = with_conflicting_columns(df_from_tuples(spark, ITEMS_SCHEMA, items))
    expected = brute_force_search(
        to_row_tuples(docs.select("doc_id", "text")), items, 4
    )
    assert_rows_equal(rank_documents(docs, items_df, k=4), expected)
    if broadcast:
        assert rank_documents(docs.limit(0), items_df).isEmpty()
        assert rank_documents(docs, items_df.limit(0)).isEmpty()


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_reference_sql(sample_dir, queries.benchmark_search)
    assert_tables_equal(queries.benchmark_search(spark, sample_dir), expected)
