from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from reeltrail.llm import simhash
from reeltrail.llm.components import connected_components
from reeltrail.llm.queries import read_table, simhash_groups
from tests.builders import df_from_tuples
from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    collect_by_id,
    reference_components,
    make_edge_case_documents,
    prose,
)


def reference_simhash(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = (
        [words[n : n + 4] for n in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def find_near_duplicate_pairs(fingerprints: dict[int, int]) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \n",
        "One",
        "ÉA b\xa0c\x1fd",
        "a b c d",
        "a b c d e",
        "x " * 9,
        prose(1, 70_000),
    ],
    ids=range(8),
)
def test_fingerprint_matches_reference(text):
    assert simhash.simhash(text.encode()) % 2**64 == reference_simhash(text)


def test_every_four_bit_difference_is_excluded_by_a_mask():
    masks = np.array(simhash.build_covering_masks(4)).view(np.uint64)
    bit_flips = np.array(
        [sum(bits) for bits in combinations([1 << n for n in range(64)], 4)], np.uint64
    )
    assert len(masks) == 31 and np.bitwise_count(masks).min() >= 30
    assert np.logical_or.reduce([bit_flips & mask == 0 for mask in masks]).all()


@pytest.mark.parametrize("chunk_size", [512, 16])
def test_clusters_match_brute_force_with_skewed_buckets(spark, chunk_size):
    rng = random.Random(0)
    centres = [rng.getrandbits(64) for _ in range(40)]
    fingerprints = {}
    for doc_id in rng.sample(range(-1000, 1000), 500):
        bit_flips = sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
        fingerprints[doc_id] = rng.choice([centres[0], rng.choice(centres)]) ^ bit_flips
    signed_rows = (
        (doc_id, value - (value >> 63 << 64)) for doc_id, value in fingerprints.items()
    )
    fingerprints_df = df_from_tuples(
        spark, "doc_id long, fingerprint long", signed_rows
    )
    clusters_df = simhash.cluster_fingerprints(
        fingerprints_df, chunk_size=chunk_size
    ).drop("fingerprint")
    assert_rows_equal(
        clusters_df,
        reference_components(
            fingerprints, find_near_duplicate_pairs(fingerprints)
        ).items(),
    )


def test_finds_connected_components_across_tasks(spark):
    rng = random.Random(1)
    chain = rng.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, 999) for leaf in range(1000, 1100)),
        (500, 501),
    ]
    components_df = connected_components(
        df_from_tuples(spark, "node long, parent long", edges), links_per_task=60
    )
    expected = reference_components(
        {endpoint for edge in edges for endpoint in edge}, edges
    )
    assert_rows_equal(
        components_df, [(node, root) for node, root in expected.items() if node != root]
    )


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    clusters_df = simhash.cluster_near_duplicates(docs).drop("fingerprint")
    assert_rows_equal(
        clusters_df,
        [(1, 1), (1, 1), (2, 2), (3, 2), (4, 2), (5, 5), (6, 6), (None, None)],
    )
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id"), [(1,), (2,), (5,), (6,), (None,)]
    )
    assert simhash.cluster_near_duplicates(docs.limit(0)).isEmpty()


def test_query_matches_reference_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    docs = collect_by_id(read_table(spark, data_dir, "documents"))
    fingerprints = {doc_id: reference_simhash(row.text) for doc_id, row in docs.items()}
    clusters = reference_components(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )
    assert_rows_equal(
        simhash_groups(spark, data_dir),
        [(n, f"{fingerprints[n]:016x}", clusters[n]) for n in docs],
    )
