"""PII detection using regex patterns followed by a skip-chain conditional random field (CRF).

Patterns with checksums detect email addresses, IP addresses, card numbers and international phone
numbers. Their tokens enter the CRF with fixed labels. The CRF adds names, local phone numbers and
credentials, and its skip edges propagate evidence from a clear mention to ambiguous ones elsewhere
in the document (Sutton and McCallum, "Collective segmentation and labeling of distant entities in
information extraction", 2004). Documents are labeled independently, so no shuffle is needed.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from reeltrail.llm.crf import ConditionalRandomField, Graph, fit_crf
from reeltrail.llm.frames import bounded_sample, column, text_or_empty
from reeltrail.llm.pii_examples import Example, generate_synthetic_examples
from reeltrail.llm.pii_mentions import (
    EDGE_TYPES,
    NUM_FEATURES,
    PII_TYPES,
    NON_PII_LABEL,
    MentionGraph,
    get_labels_at,
)
from reeltrail.llm.pii_patterns import Span, base_spans
from reeltrail.llm.tasks import (
    map_arrow_slices,
    register_pickle_by_value,
    slice_batches,
)
from reeltrail.storage import materialize_with_metrics

register_pickle_by_value(__name__)

_SPANS_SCHEMA = (
    "spans array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"
)
_WORD_COUNT_BATCH_SIZE = 2**23
# Translation table that replaces every non-letter ASCII character with a space.
_LETTERS_ONLY_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else 0x20 for byte in range(256)
)


@dataclass(frozen=True)
class PiiModel(ConditionalRandomField):
    """A trained CRF plus ``common``, the case-folded words that are frequent in its corpus."""

    common: frozenset[str] = frozenset()


def find_common_words(
    docs: DataFrame,
    text: str = "text",
    min_frequency: float = 2e-5,
    min_count: int = 20,
) -> frozenset[str]:
    """Return words whose relative frequency is >= ``min_frequency`` and count is >= ``min_count``.

    At most ``1 / min_frequency`` words can qualify, which bounds the collect to the driver.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", _WORD_COUNT_BATCH_SIZE):
            joined = b" ".join(batch["text"].to_pylist()).translate(_LETTERS_ONLY_TABLE)
            casefolded = pa.array([joined.decode(errors="replace").casefold()])
            counts = pc.ascii_split_whitespace(casefolded).flatten().value_counts()
            yield pa.record_batch(counts.flatten(), ["word", "count"])

    text_df = docs.select(text_or_empty(text).cast("binary").alias("text"))
    partial_counts_df = text_df.mapInArrow(
        count_words, "word string, count long"
    ).filter(col("word") != "")
    counts_df = partial_counts_df.groupBy("word").agg(F.sum("count").alias("count"))
    counts_df, (total_words,) = materialize_with_metrics(counts_df, F.sum("count"))
    frequent_df = counts_df.filter(
        col("count") >= max(min_frequency * (total_words or 0), min_count)
    )
    return frozenset(row.word for row in frequent_df.collect())


def train_pii_model(
    examples: Iterable[Example], common_words: frozenset[str] = frozenset()
) -> PiiModel:
    """Train the CRF on one or more ``(text, spans)`` pairs. Pattern matches need no annotation."""
    graphs, labels = [], []
    for text, spans in examples:
        pattern_spans = base_spans(text)
        mentions = MentionGraph(text, pattern_spans, common_words)
        if mentions.graph:
            graphs.append(mentions.graph)
            labels.append(get_labels_at(mentions.starts, [*pattern_spans, *spans]))
    if not graphs:
        raise ValueError("the examples hold no word that could be personal data")
    crf = fit_crf(
        Graph.union(graphs), np.concatenate(labels), NUM_FEATURES, len(EDGE_TYPES)
    )
    return PiiModel(crf.unary, crf.pairwise, common_words)


def train_on_synthetic_examples(
    docs: DataFrame,
    text: str = "text",
    doc_id: str = "doc_id",
    max_sample_docs: int = 200,
    max_doc_chars: int = 4000,
) -> PiiModel:
    """Train the CRF on synthetic PII mentions, using corpus texts as negative examples.

    Samples at most ``max_sample_docs`` texts of at most ``max_doc_chars`` characters each. Word
    counts use the full corpus. If the corpus is empty, only the synthetic mentions are used.
    """
    text_df = docs.select(column(doc_id).alias("id"), text_or_empty(text).alias("text"))
    sample_df = bounded_sample(text_df, "id", max_sample_docs).filter(
        length("text") <= max_doc_chars
    )
    # Strip assignment lines: they may contain real credentials, which must not be labeled non-PII.
    background_texts = sorted(
        re.sub(r"(?m)^.*=.*$", "", row.text) for row in sample_df.collect()
    )
    return train_pii_model(
        generate_synthetic_examples(background_texts), find_common_words(docs, text)
    )


def detect_pii_spans(
    docs: DataFrame,
    model: PiiModel,
    text: str = "text",
    doc_id: str = "doc_id",
    min_probability: float = 0.7,
    redact: bool = False,
) -> DataFrame:
    """Detect PII spans in the full text of each document.

    Null or empty text yields no spans. Pattern matches of different types may overlap and are all
    kept. The CRF only adds tokens outside those matches whose label probability is at least
    ``min_probability``. Duplicate rows are preserved, other columns are ignored, and empty input
    returns no rows.

    Returns:
        One row per input row with ``doc_id`` and ``spans``. Each span has a ``kind``, ``start``,
        exclusive ``end`` and ``by_pattern`` flag. Offsets are in code points, and spans are sorted
        by start, then in `PII_TYPES` order. If ``redact`` is set, a ``redacted`` column holds the
        text with each run of overlapping spans replaced by a placeholder such as ``[EMAIL]``.
    """

    def detect_batch(batch: pa.RecordBatch) -> dict[str, list]:
        texts = [
            raw_text.decode(errors="replace") for raw_text in batch["text"].to_pylist()
        ]
        spans = label_texts(texts, model, min_probability)
        return {
            "spans": spans,
            "redacted": list(map(_redact, texts, spans)) if redact else None,
        }

    text_df = docs.select(
        column(doc_id).alias("doc_id"), text_or_empty(text).cast("binary").alias("text")
    )
    output_schema = f"{_SPANS_SCHEMA}, redacted string" if redact else _SPANS_SCHEMA
    return map_arrow_slices(
        text_df, "text", detect_batch, output_schema, keep=["doc_id"]
    )


def label_texts(
    texts: Sequence[str], model: PiiModel, min_probability: float = 0.7
) -> list[list[tuple[str, int, int, bool]]]:
    """Return the PII spans of each text, in the same format as `detect_pii_spans`."""
    pattern_spans = list(map(base_spans, texts))
    crf_spans: list[list[Span]] = [[] for _ in texts]
    all_mentions = (
        MentionGraph(text, spans, model.common)
        for text, spans in zip(texts, pattern_spans)
    )
    mentions_by_idx = {
        idx: mentions for idx, mentions in enumerate(all_mentions) if mentions.graph
    }
    if mentions_by_idx:
        marginals = model.marginals(
            Graph.union([mentions.graph for mentions in mentions_by_idx.values()])
        )
        labels = np.where(
            marginals.max(axis=1) >= min_probability,
            marginals.argmax(axis=1),
            NON_PII_LABEL,
        )
        end_offsets = np.cumsum(
            [len(mentions.starts) for mentions in mentions_by_idx.values()]
        )
        for (idx, mentions), doc_labels in zip(
            mentions_by_idx.items(), np.split(labels, end_offsets)
        ):
            crf_spans[idx] = mentions.added_spans(doc_labels)
    return [
        sorted(
            [
                *((*span, True) for span in matched),
                *((*span, False) for span in inferred),
            ],
            key=lambda span: (span[1], PII_TYPES.index(span[0])),
        )
        for matched, inferred in zip(pattern_spans, crf_spans)
    ]


def _redact(text: str, spans: Sequence[tuple[str, int, int, bool]]) -> str:
    parts, position = [], 0
    for pii_type, start, end, _ in spans:
        if start >= position:
            parts += [text[position:start], f"[{pii_type.upper()}]"]
        position = max(position, end)
    return "".join(parts) + text[position:]
