from __future__ import annotations

import bisect
import itertools
import random
from functools import partial

import numpy as np
import pytest
from pyspark.sql.functions import col

from reeltrail.llm import edit_embedding
from reeltrail.llm.edit_distance import TextBuffer, within_edits
from reeltrail.llm.edit_embedding import (
    compute_fingerprints,
    fingerprint,
    likeness,
    find_near_duplicate_groups,
)
from reeltrail.llm.neighbours import with_next_text
from reeltrail.llm.queries import edit_near_copies, read_table
from reeltrail.session import temporary_settings
from tests.builders import df_from_tuples
from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    collect_by_id,
    reference_components,
    documents,
    make_edge_case_documents,
    prose,
)


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    rng = random.Random(seed)
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "X", "X" + text[pos]]) + text[pos + 1 :]
    return text


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def fewest_edits(left: str, right: str) -> float:
    return TextBuffer([left, right]).fewest_edits([0], [1])[0]


def brute_force_edges(texts: list[str]) -> list[tuple[int, int]]:
    """Compare all pairs and return those with edit distance at most 2% of the longer text."""
    buffer, edges = TextBuffer(texts), []
    for offset in range(1, len(texts)):
        left = np.arange(len(texts) - offset)
        limits = np.maximum(buffer.lengths[left], buffer.lengths[left + offset]) // 50
        edges += [
            (i, i + offset) for i in left[buffer.within(left, left + offset, limits)]
        ]
    return sorted(edges)


def agreement(pairs) -> float:
    fingerprints = compute_fingerprints(
        [text.encode() for pair in pairs for text in pair]
    )
    return (fingerprints[::2] == fingerprints[1::2]).mean()


def test_vectorised_walk_matches_scalar_reference():
    texts = ["", "a", "né 🍿", "ab" * 90, prose(1, 300)]
    symbols = [edit_embedding._encode_symbols(text.encode()) for text in texts]
    buffer = np.concatenate([*symbols, np.zeros(20, np.uint8)])
    starts, ends = edit_embedding._find_chunk_bounds(
        buffer, np.cumsum([0, *map(len, symbols)])
    )
    assert {i for span in zip(starts, ends) for i in range(*span)} == set(
        np.flatnonzero(buffer)
    )

    step_multipliers, weights, _ = edit_embedding._generate_walk_params(1)
    expected = []
    for pos, end in zip(starts, ends):
        emitted = []
        while pos < end:
            emitted.append(int(buffer[pos]))
            pos += (
                int(step_multipliers[(len(emitted) - 1) % len(step_multipliers)])
                * emitted[-1]
                % 256
                // 128
            )
        expected.append(
            sum(map(int.__mul__, emitted, itertools.cycle(weights.tolist()))) % 2**32
        )
    assert (
        edit_embedding._compute_walk_signatures(
            buffer, starts, ends, step_multipliers, weights
        ).tolist()
        == expected
    )
    unbatched = [compute_fingerprints([text.encode()])[0] for text in texts]
    assert (compute_fingerprints([text.encode() for text in texts]) == unbatched).all()


def test_similarity_decreases_with_edit_distance_at_any_position():
    texts = [prose(n, 400) for n in range(30)]
    similarities = [
        agreement([(text, apply_random_edits(text, n, 0)) for text in texts])
        for n in (0, 1, 8, 200)
    ]
    assert (
        similarities[0] == 1 > similarities[1] > similarities[2] > 0.7 > similarities[3]
    )
    assert agreement([(text, "X" + text) for text in texts]) > 0.9
    mixed_length_texts = [prose(n, int(20 * 1.2**n)) for n in range(30)]
    assert (
        0.45
        < agreement([(text, text[: len(text) // 2]) for text in mixed_length_texts])
        < 0.55
    )
    assert agreement(list(zip(texts, texts[1:]))) < 0.12


def test_bounded_edit_distance():
    rng = random.Random(0)
    for _ in range(2000):
        left, right = (
            "".join(rng.choices("ab🍿", k=rng.randrange(9))) for _ in range(2)
        )
        limit = rng.randrange(7)
        assert within_edits(left, right, limit) == (edit_distance(left, right) <= limit)


def test_edit_limit_is_exact_and_ngram_lower_bound_holds_on_longer_texts():
    for seed in range(60):
        original = prose(seed, 30) if seed % 3 else "ab" * 60
        edited = apply_random_edits(original, seed % 25, seed)
        distance = edit_distance(original, edited)
        assert within_edits(original, edited, distance) and not within_edits(
            original, edited, distance - 1
        )
        assert fewest_edits(original, edited) <= distance
    assert fewest_edits(prose(1, 300), prose(2, 300)) > 50
    assert fewest_edits("", "ab") == 0 < fewest_edits("", "abc")


def test_batch_comparison_with_per_pair_limits_and_large_alphabet():
    rng = random.Random(1)
    alphabet = [*"ab" * 300, *map(chr, range(0x4E00, 0x6000, 8))]
    originals = [
        "".join(rng.choices(alphabet, k=rng.randrange(8, 60))) for _ in range(200)
    ]
    texts = [
        *originals,
        *(apply_random_edits(text, n % 7, n) for n, text in enumerate(originals)),
    ]
    left = np.arange(200)
    limits = np.array([rng.randrange(-1, 8) for _ in originals])
    expected = [edit_distance(texts[n], texts[n + 200]) <= limits[n] for n in left]
    assert TextBuffer(texts).within(left, left + 200, limits).tolist() == expected


def family(
    num_words: int, num_variants: int, alphabet: str = "abcdefghilmnorstu"
) -> list[str]:
    """Generate variants of one synthetic text, each with random edits to up to 5% of its length."""
    text = prose(0, num_words, alphabet)
    return [
        apply_random_edits(text, len(text) * n // (20 * num_variants), n)
        for n in range(num_variants)
    ]


@pytest.mark.parametrize(
    "words", [2, 120, 450], ids=["tiny", "one word", "several words"]
)
@pytest.mark.parametrize(
    "letters",
    ["ab", "".join(map(chr, range(0x4E00, 0x4F00)))],
    ids=["two letters", "many letters"],
)
def test_large_batch_comparison_is_exact_at_edit_limit(words, letters):
    text, *variants = family(words, 5, letters)
    shift = len(text) // 25 + 1
    shifted = [
        text[shift:],
        text[:-shift],
        "#" * shift + text[:-shift],
        text[shift:] + "#" * shift,
    ]
    candidates = [
        *variants,
        *shifted,
        text[: len(text) // 2] + text[len(text) // 2 + shift :],
    ]
    distances = np.array(
        [
            bisect.bisect(
                range(len(text)), False, key=partial(within_edits, text, candidate)
            )
            for candidate in candidates
        ]
    )
    buffer = TextBuffer([text, *candidates])
    indices = np.arange(1, len(candidates) + 1).repeat(90)
    slack = np.resize([-1, 0, 1], len(indices))
    for left, right in itertools.permutations([indices, np.zeros_like(indices)]):
        assert (
            buffer.within(left, right, distances.repeat(90) + slack) == (slack >= 0)
        ).all()


def test_non_matching_variants_are_pruned_before_alignment(monkeypatch):
    texts = family(300, 200)
    rejected_costs = []
    original_align = TextBuffer._reach_end
    left, right = np.triu_indices(len(texts), 1)
    buffer = TextBuffer(texts)
    limits = np.maximum(buffer.lengths[left], buffer.lengths[right]) // 50

    def align_and_record_cost(self, left, right, limits):
        is_match = original_align(self, left, right, limits)
        rejected_costs.append((limits[~is_match] ** 2).sum())
        return is_match

    monkeypatch.setattr(TextBuffer, "_reach_end", align_and_record_cost)
    assert 0.05 < buffer.within(left, right, limits).mean() < 0.5
    assert sum(rejected_costs) < 0.02 * (limits**2).sum()


def test_variant_groups_match_brute_force(spark):
    texts = family(150, 200)
    expected = reference_components(range(len(texts)), brute_force_edges(texts))
    assert 20 < len(set(expected.values())) < 180
    assert_rows_equal(
        find_near_duplicate_groups(documents(spark, texts)), list(expected.items())
    )


def test_verifies_large_edit_distance_on_very_long_text():
    text = prose(0, 20_000)
    edited = "".join(
        "#" if pos % 100 == 0 and pos < 100_000 else char
        for pos, char in enumerate(text)
    )
    num_edits = edited.count("#")
    assert num_edits > 900
    assert within_edits(text, edited, num_edits) and not within_edits(
        text, edited, num_edits - 1
    )


def test_finds_and_verifies_near_duplicates(spark):
    originals = [prose(n, 300) for n in range(60)]
    near_duplicates = [
        apply_random_edits(text, 1 + n % 12, n) for n, text in enumerate(originals)
    ]
    # These share LSH bands with their originals, so only the edit distance check rejects them.
    false_positives = [
        text[:-200] + prose(n + 100, 40) for n, text in enumerate(originals)
    ]
    large_group = [apply_random_edits(originals[0], 2, seed) for seed in range(300)]
    rows_by_id = collect_by_id(
        find_near_duplicate_groups(
            documents(
                spark, [*originals, *near_duplicates, *false_positives, *large_group]
            )
        )
    )
    component_ids = [rows_by_id[n].component_id for n in range(len(rows_by_id))]
    assert component_ids[:60] == list(range(60)) and component_ids[120:180] == list(
        range(120, 180)
    )
    assert (
        sum(component_id == n for n, component_id in enumerate(component_ids[60:120]))
        >= 57
    )
    assert set(component_ids[180:]) == {0}


def make_long_near_duplicates() -> list[tuple[str, str]]:
    """Generate long synthetic texts, each paired with a copy edited in up to 2% of its length."""
    pairs = []
    cases = itertools.product((5000, 15_000, 50_000, 100_000), range(7))
    for seed, (size, variant_idx) in enumerate(cases):
        text = (
            prose(seed, size // 4)[:size]
            if variant_idx < 6
            else (prose(seed, 3) * size)[:size]
        )
        limit = size // 50
        prefix = prose(-1 - seed, size // 50)[: size // 50]
        with_deletions = "".join(char for pos, char in enumerate(text) if pos % 50)
        variants = (
            prefix + text,
            text[: size // 4] + text[size // 4 + limit :],
            prefix[: limit // 2] + text[: -(limit // 2)],
            apply_random_edits(text, limit, seed),
            "".join(char if pos % 50 else "#" for pos, char in enumerate(text)),
            with_deletions,
            with_deletions,
        )
        pairs.append((text, variants[variant_idx]))
    return pairs


def test_long_text_groups_match_brute_force(spark):
    pairs = make_long_near_duplicates()
    over_limit_texts = [text[:-300] + "#" * 300 for text, _ in pairs[:7]]
    texts = [*itertools.chain(*pairs), *over_limit_texts]
    edges = brute_force_edges(texts)
    assert edges == [(2 * n, 2 * n + 1) for n in range(len(pairs))]
    expected = reference_components(range(len(texts)), edges)
    assert_rows_equal(
        find_near_duplicate_groups(documents(spark, texts)), list(expected.items())
    )


def test_recall_on_sample_documents(spark, sample_dir):
    ids, texts = zip(
        *read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    edges = brute_force_edges(list(texts))
    actual = {
        row.doc_id: row.component_id
        for row in edit_near_copies(spark, sample_dir).collect()
    }
    detected = [
        actual[ids[a]] == actual[ids[b]] for a, b in edges if texts[a] != texts[b]
    ]
    assert detected and np.mean(detected) >= 0.9
    expected = reference_components(ids, ((ids[a], ids[b]) for a, b in edges))
    assert all(
        expected[doc_id] == expected[component_id]
        for doc_id, component_id in actual.items()
    )


@pytest.mark.parametrize(
    "ids",
    [
        [*range(50, 90), 2**63 - 1, -(2**63), *range(10), 11, *range(49, 20, -1)],
        [3, 4, 5, None, 4, 4, 6, None],
        [7],
        [],
    ],
)
def test_with_next_text_is_independent_of_input_order(spark, ids):
    rows = [(id_, f"text {pos % 4} of {id_}") for pos, id_ in enumerate(ids)]
    sorted_rows = sorted(rows, key=lambda row: (row[0] is None, *row))
    expected = [
        (*row, next_row[1])
        for row, next_row in zip(sorted_rows, [*sorted_rows[1:], *sorted_rows[:1]])
    ]
    docs = df_from_tuples(spark, "doc_id long, text string", rows)
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        assert_rows_equal(with_next_text(docs, block_bytes=200), expected)


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    fingerprints_df = fingerprint(
        docs, {"mine": "text", "theirs": "a.b"}, keep=["doc_id"]
    )
    rows = fingerprints_df.select(
        "doc_id", "mine", likeness(col("mine"), col("mine")).alias("same")
    ).collect()
    assert len(rows) == 8 and len({bytes(row.mine) for row in rows}) == 6
    assert all(
        row.same == 1 and any(row.mine) == (row.doc_id not in (2, 3)) for row in rows
    )
    expected_groups = [
        (1, 1),
        (1, 1),
        (2, 2),
        (3, 2),
        (4, 4),
        (5, 5),
        (6, 6),
        (None, None),
    ]
    assert_rows_equal(find_near_duplicate_groups(docs), expected_groups)
    assert find_near_duplicate_groups(docs.limit(0)).isEmpty()
