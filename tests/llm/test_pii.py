"""Test PII detection. All names, addresses, numbers and credentials here are fictitious."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import numpy as np
import pytest

from reeltrail.llm import pii
from reeltrail.llm.crf import ConditionalRandomField, Graph
from reeltrail.llm.pii_examples import generate_synthetic_examples
from reeltrail.llm.pii_mentions import SKIP_EDGE, MentionGraph, stem
from reeltrail.llm.pii_patterns import BASE_PII_TYPES, base_spans
from reeltrail.llm.queries import personal_data, read_table
from tests.comparison import assert_rows_equal
from tests.llm.corpora import collect_by_id, documents, make_edge_case_documents, prose

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    spans = []
    for kind, pattern in REFERENCE_PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(digit) for digit in reversed(re.findall("[0-9]", match[0]))]
            luhn = sum(digits[::2]) + sum(
                sum(divmod(2 * digit, 10)) for digit in digits[1::2]
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 12 <= len(digits) <= 19 and luhn % 10 == 0)
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                spans.append((kind, *match.span()))
    return sorted(spans, key=lambda span: (span[1], BASE_PII_TYPES.index(span[0])))


@pytest.fixture(scope="module")
def field():
    return pii.train_pii_model(generate_synthetic_examples([]))


def found(model, text):
    return [
        (kind, text[start:end])
        for kind, start, end, _ in pii.label_texts([text], model)[0]
    ]


def test_base_spans_match_reference_patterns():
    rng = random.Random(0)
    parts = [*"a@.+- (_é🍿0", "12", "255", "256", "0000", "4111", ".1.", "@b.c", "+1 "]
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(20_000)]
    assert list(map(base_spans, texts)) == list(map(plain_spans, texts))
    assert {span.kind for text in texts for span in base_spans(text)} == set(
        BASE_PII_TYPES
    )


def test_scans_long_character_runs_in_linear_time():
    assert (
        base_spans("a" * 500_000 + "@ " + "1" * 500_000 + ".1.1.1 +1" + " " * 500_000)
        == []
    )


def test_message_passing_is_exact_on_a_tree():
    rng = np.random.default_rng(0)
    crf = ConditionalRandomField(rng.normal(size=(4, 3)), rng.normal(size=(2, 3, 3)))
    edges = np.array([(0, 1, 0), (1, 2, 1), (1, 3, 0)])
    expected = np.zeros((4, 3))
    for labels in itertools.product(range(3), repeat=4):
        pairwise_score = sum(
            crf.pairwise[kind, labels[a], labels[b]] for a, b, kind in edges
        )
        expected[range(4), labels] += np.exp(
            crf.unary[range(4), labels].sum() + pairwise_score
        )
    graph = Graph(np.arange(4)[:, None], np.ones((4, 3), bool), edges)
    assert crf.marginals(graph, sweeps=40) == pytest.approx(
        expected / expected[0].sum()
    )


@pytest.mark.parametrize("seed", range(5))
def test_message_passing_approximates_exact_marginals_on_cyclic_graphs(seed):
    rng = np.random.default_rng(seed)
    crf = ConditionalRandomField(
        rng.normal(size=(6, 3)), 0.3 * rng.normal(size=(2, 3, 3)) + 0.5 * np.eye(3)
    )
    edges = np.array(
        [*((n, n + 1, 0) for n in range(5)), (0, 3, 1), (0, 5, 1), (3, 5, 1)]
    )
    expected = np.zeros((6, 3))
    for labels in itertools.product(range(3), repeat=6):
        pairwise_score = sum(
            crf.pairwise[kind, labels[a], labels[b]] for a, b, kind in edges
        )
        expected[range(6), labels] += np.exp(
            crf.unary[range(6), labels].sum() + pairwise_score
        )

    def compute_max_error(edge_subset):
        graph = Graph(np.arange(6)[:, None], np.ones((6, 3), bool), edge_subset)
        return np.abs(crf.marginals(graph) - expected / expected[0].sum()).max()

    assert compute_max_error(edges) < 0.01 < compute_max_error(edges[:5])


def test_skip_edges_propagate_name_labels_to_distant_mentions(field):
    text = f"I wrote to Dr. Okonkwo once. {prose(1, 3000)}.\nOkonkwo never replied. Paris is far."
    assert found(field, text) == [("name", "Okonkwo")] * 2
    assert found(field, text.replace("Dr. Okonkwo", "them")) == []
    pairwise = field.pairwise.copy()
    pairwise[SKIP_EDGE] = 0
    assert found(pii.PiiModel(field.unary, pairwise), text) == [("name", "Okonkwo")]


def test_skip_edges_link_spelling_variants(field):
    # This name is fictitious.
    text = f"I wrote to Dr. Muñoz once. {prose(1, 300)}.\nMunoz never replied. Munich is far."
    assert found(field, text) == [("name", "Muñoz"), ("name", "Munoz")]
    assert {stem(word) for word in ("muñoz", "munoz", "munozs", "munoz84")} == {"munoz"}
    assert [stem(word) for word in ("has", "4711", "ab12", "")] == [
        "has",
        "4711",
        "ab12",
        "",
    ]


def test_detects_name_matching_email_address(field):
    text = "Replies go to ines.varga@mail.example for now. We saw Ines Varga there."
    assert found(field, text) == [
        ("email", "ines.varga@mail.example"),
        ("name", "Ines Varga"),
    ]


def test_detects_repeated_names_regardless_of_case_or_length(field):
    # These names are fictitious.
    text = "I wrote to Dr. Okonkwo once, but okonkwo never replied."
    assert found(field, text) == [("name", "Okonkwo"), ("name", "okonkwo")]
    assert found(field, text.replace("Dr. ", "")) == []
    text = "I wrote to Dr. Li once.\nLi never replied. It is far."
    assert found(field, text) == [("name", "Li")] * 2
    assert SKIP_EDGE in MentionGraph(text, []).graph.edges[:, 2]
    text = "Replies go to ines.varga@mail.example for now. We saw ines varga read her mail there."
    assert found(field, text) == [
        ("email", "ines.varga@mail.example"),
        ("name", "ines varga"),
    ]


def test_detects_phones_and_secrets_and_ignores_non_pii(field):
    assert found(field, "our phone: 555-010-4477 here") == [("phone", "555-010-4477")]
    assert found(field, "set password=9f2c41d07be3 now") == [("secret", "9f2c41d07be3")]
    assert (
        found(field, "In 1999 the North Sea rose by 12 cm. See Table 3, order 48213.")
        == []
    )


def test_detects_uppercase_credentials_and_names_without_context_cues(field):
    secret = "9F2C41D07BE3" * 3
    assert found(field, f'SO!! TOKEN = "{secret}"!! THEN!!') == [("secret", secret)]
    names = found(field, "Yesterday John Smith met María García in Lisbon.")
    assert names == [("name", "John Smith"), ("name", "María García")]


def test_does_not_infer_names_from_role_addresses_or_common_words(spark):
    texts = [
        f"The {prose(n, 30)} and the {prose(-n, 9)}. And so on." for n in range(30)
    ]
    model = pii.train_on_synthetic_examples(documents(spark, texts))
    assert model.common == {"and", "on", "so", "the"}
    for address in ("support@shop.example", "the.and.34@mail.example"):
        text = f"Ask {address} for support. The Support team and the rest agree. And we do."
        assert found(model, text) == [("email", address)]


def test_does_not_infer_names_from_repeated_capitalized_words(field):
    assert (
        found(field, "It is under the Sample License, as the Sample Society, Ltd says.")
        == []
    )
    assert found(field, "so " + "Echo " * 300 + "and " + "Reed, " * 300) == []


def test_held_out_precision_and_recall(field):
    texts, spans = zip(*generate_synthetic_examples([], count=200, seed=1))
    true_positives = num_predicted = num_expected = 0
    for predicted_spans, expected_spans in zip(pii.label_texts(texts, field), spans):
        predicted_offsets = {
            n
            for _, start, end, by_pattern in predicted_spans
            if not by_pattern
            for n in range(start, end)
        }
        expected_offsets = {
            n for span in expected_spans for n in range(span.start, span.end)
        }
        true_positives += len(predicted_offsets & expected_offsets)
        num_predicted += len(predicted_offsets)
        num_expected += len(expected_offsets)
    assert true_positives > 0.9 * num_predicted and true_positives > 0.9 * num_expected


def test_redaction_uses_code_point_offsets_and_merges_overlapping_spans(spark, field):
    docs = documents(spark, ["🍿 a@b.example or +4111 1111 1117 é", None])
    redacted_df = pii.detect_pii_spans(docs, field, redact=True).selectExpr(
        "spans.kind", "spans.start", "redacted"
    )
    assert redacted_df.collect() == [
        (["email", "phone", "card"], [2, 17, 18], "🍿 [EMAIL] or [PHONE] é"),
        ([], [], ""),
    ]


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    for corpus in (docs, docs.limit(0)):
        model = pii.train_on_synthetic_examples(corpus)
        assert_rows_equal(
            pii.detect_pii_spans(docs, model).selectExpr("size(spans)"), [(0,)] * 8
        )
    assert pii.detect_pii_spans(docs.limit(0), model).isEmpty()


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    rows = collect_by_id(personal_data(spark, sample_dir))
    for doc in read_table(spark, sample_dir, "documents").collect():
        row, expected_spans = rows[doc.doc_id], plain_spans(doc.text)
        serialized_spans = [":".join(map(str, span)) for span in expected_spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in expected_spans) for kind in BASE_PII_TYPES
        ]
        assert set(serialized_spans) <= set(row.spans.split(","))
        for secret in re.finditer(r'(?i)(?<=token = ")\w+', doc.text):
            assert f"secret:{secret.start()}:{secret.end()}" in row.spans
        assert not row.spans or re.search("[0-9]", doc.text)
