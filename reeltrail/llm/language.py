"""Language identification by Bayesian fusion of text, markup, URL and host signals.

    posterior(language) ~ P(text | language) * P(declared | language) * P(suffix | language)
                          * P(language | host)

The text likelihood comes from a naive Bayes model over byte trigrams. The reliability of the
declared language and the domain suffix (TLD) is estimated from the corpus itself. The host prior
sums the votes (text-only language probabilities) of the host's other documents. It is smoothed
towards the prior from the domain's other hosts, which is in turn smoothed towards the corpus prior.
The text therefore dominates for long documents, while short ones rely more on the other signals.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    coalesce,
    col,
    concat,
    create_map,
    element_at,
    exp,
    get,
    greatest,
    lit,
    log,
    lower,
    regexp_extract,
    regexp_replace,
    substring_index,
    transform,
    try_element_at,
    when,
    zip_with,
)

from reeltrail.llm.decisions import replicate_rows, with_row_key
from reeltrail.llm.frames import (
    column,
    salted_join,
    text_or_empty,
    hash_uniform,
    url_host,
)
from reeltrail.llm.tasks import (
    flatten_texts,
    map_arrow_slices,
    segment_sums,
    register_pickle_by_value,
    slice_batches,
)
from reeltrail.storage import materialize

register_pickle_by_value(__name__)

UNDETERMINED = "und"

# Country-code TLDs that have one dominant language, keyed by that language.
TLDS_BY_LANGUAGE = {
    "de": ("at", "de"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr",),
    "it": ("it",),
    "ja": ("jp",),
    "ko": ("kr",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "zh": ("cn", "tw"),
}

_HINT_COLUMNS = ("declared", "suffix")
_NUM_HASH_BUCKETS = 2**16
_UNSEEN_TRIGRAM_MASS = 0.02
# Each letter appears in three overlapping trigrams but should only count once.
_TRIGRAM_WEIGHT = 1 / 3
# Lowercases A-Z and maps non-letter ASCII characters to 0.
_CASE_FOLD_TABLE = np.array(
    [byte if byte > 127 else (byte | 32) * chr(byte).isalpha() for byte in range(256)],
    np.uint32,
)

_DOMAIN_PATTERN = r"([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+)|[^.]*)\z"
_DECLARED_LANGUAGE_PATTERN = (
    r"""(?i)<(?:html\b[^<>]*?[\s:]lang|meta\b[^<>]*?content-language[^<>]*?\scontent)"""
    r"""\s*=\s*["']?\s*([a-z]{2,3})\b"""
)
_NON_TEXT_PATTERN = (
    r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*>|&#?\w+;"
)


@dataclass(frozen=True)
class TrigramModel:
    """Log-likelihoods of hashed trigrams per language. The last language is `UNDETERMINED`."""

    languages: tuple[str, ...]
    log_likelihoods: np.ndarray

    @property
    def is_trained(self) -> bool:
        return len(self.languages) > 1


def train_language_model(
    labelled: DataFrame,
    text: str = "text",
    language: str = "lang",
    doc_id: str = "doc_id",
    docs_per_language: int = 2000,
    max_languages: int = 1024,
) -> TrigramModel:
    """Train a trigram model on a sample of about ``docs_per_language`` full texts per language.

    Rows with no label or no letters are ignored. If no rows remain, the model classifies every text
    as undetermined.

    Raises:
        ValueError: If there are more than ``max_languages`` distinct labels. This limits the size
            of the model, which is broadcast and takes 256 KB per language.
    """
    rows = labelled.select(
        column(language).alias("label"),
        column(doc_id).alias("id"),
        _pad_text(text_or_empty(text)),
    ).filter(col("label") != UNDETERMINED)
    label_counts = dict(
        rows.groupBy("label").count().limit(max_languages + 1).collect()
    )
    if len(label_counts) > max_languages:
        raise ValueError(
            f"the column {language!r} has more than {max_languages} languages"
        )
    sample_fractions = {
        label: docs_per_language / count for label, count in label_counts.items()
    }
    sample = rows.filter(
        hash_uniform("id") < _map_lookup(sample_fractions, col("label"))
    )
    counts = (
        sample.mapInArrow(_count_trigrams, "label string, bucket int, count long")
        .groupBy("label", "bucket")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    languages, language_indices = np.unique(
        counts["label"].to_pylist(), return_inverse=True
    )
    likelihoods = np.zeros((len(languages) + 1, _NUM_HASH_BUCKETS))
    likelihoods[language_indices, counts["bucket"].to_numpy()] = counts[
        "count"
    ].to_numpy()
    likelihoods[-1] = 1
    likelihoods /= likelihoods.sum(axis=1, keepdims=True)
    likelihoods = (
        1 - _UNSEEN_TRIGRAM_MASS
    ) * likelihoods + _UNSEEN_TRIGRAM_MASS / _NUM_HASH_BUCKETS
    weights = (_TRIGRAM_WEIGHT * np.log(likelihoods)).astype(np.float32)
    weights[:, 0] = 0
    return TrigramModel((*languages.tolist(), UNDETERMINED), weights)


def identify_languages(
    docs: DataFrame,
    model: TrigramModel,
    text: str = "text",
    key: str = "doc_id",
    host: str | None = None,
    declared: str | None = None,
    wanted: Collection[str] | None = None,
    min_confidence: float = 0.5,
    smoothing: float = 10.0,
) -> DataFrame:
    """Predict the most probable language of each row from its full text and metadata.

    Null or empty texts and texts without letters are `UNDETERMINED` with confidence 0. A text that
    fits random trigrams better than any language in the model is also `UNDETERMINED`, but keeps its
    computed confidence. A null host or declared language is ignored. Ties between languages are
    broken alphabetically. Duplicate rows are preserved, and each contributes to the priors. Other
    columns are ignored, and empty input returns no rows.

    Args:
        host: Name of the column holding a host name or source name.
        declared: Name of the column holding a language tag, such as ``de`` or ``pt-BR``.
        wanted: Languages to accept. Defaults to all languages in the model.
        smoothing: Weight of a host's or domain's parent prior, as a pseudo-count of documents.

    Returns:
        One row per input row, with the ``key`` column, ``language``, ``confidence``, the
        ``accepted`` flag, and ``text_language``, the prediction from the text alone.
    """
    languages = model.languages
    features = materialize(_extract_features(docs, model, text, key, host, declared))
    vote_sum = _vector_sum("vote", len(languages))
    host_votes = materialize(features.groupBy("host").agg(vote_sum.alias("host_votes")))
    # Safe to collect: one row per pair of hinted languages, so it is bounded by the model size.
    votes_by_hint = (
        features.groupBy(*_HINT_COLUMNS).agg(vote_sum.alias("votes")).collect()
    )

    corpus_votes = sum(
        (np.array(row.votes) for row in votes_by_hint), np.ones(len(languages))
    )
    prior = lit((corpus_votes / corpus_votes.sum()).tolist())
    for level, child_level in (("domain_votes", "host_votes"), ("host_votes", "vote")):
        prior = _dirichlet_smooth(
            col(level), coalesce(child_level, "vote"), prior, smoothing
        )

    def log_posterior(probability: Column, index: Column) -> Column:
        hint_scores = (
            _hint_log_likelihood_ratio(hint, votes_by_hint, len(languages), index)
            for hint in _HINT_COLUMNS
        )
        return sum(hint_scores, log(probability) + get("text_scores", index))

    host_and_domain_votes = _with_domain_votes(host_votes, len(languages))
    scored = salted_join(
        features, host_and_domain_votes, ["host"], salt_by="key", how="left"
    ).withColumn("scores", transform(prior, log_posterior))
    max_score = array_max("scores")
    normalizer = aggregate(
        "scores", lit(0.0), lambda acc, score: acc + exp(score - max_score)
    )
    predictions = scored.select(
        "key",
        _best_language(col("scores"), languages).alias("language"),
        when(col("has_letters"), 1 / normalizer).otherwise(0.0).alias("confidence"),
        _best_language(col("text_scores"), languages).alias("text_language"),
    )
    is_accepted = col("language").isin(
        list(languages[:-1] if wanted is None else wanted)
    ) & (col("confidence") >= min_confidence)
    return predictions.withColumn("accepted", is_accepted).withColumnRenamed("key", key)


def identify_page_languages(
    pages: DataFrame, model: TrigramModel, **options
) -> DataFrame:
    """Run `identify_languages` with all four signals on ``page_id``, ``url`` and ``html`` rows."""
    html = text_or_empty("html")
    rows = pages.select(
        "page_id",
        regexp_replace(html, _NON_TEXT_PATTERN, " ").alias("text"),
        regexp_replace(url_host(col("url")), r"^.*@|\.?(:\d*)?$", "").alias("host"),
        regexp_extract(html, _DECLARED_LANGUAGE_PATTERN, 1).alias("declared"),
    )
    return identify_languages(
        rows, model, key="page_id", host="host", declared="declared", **options
    )


def filter_by_language(
    docs: DataFrame,
    model: TrigramModel,
    text: str = "text",
    doc_id: str = "doc_id",
    host: str | None = None,
    declared: str | None = None,
    **options,
) -> DataFrame:
    """Keep the rows `identify_languages` accepts, with all columns. Ids may be null or duplicated.

    Raises:
        ValueError: If the model is untrained and would therefore reject every row.
    """
    if not model.is_trained:
        raise ValueError(
            "the model knows no language; train it on rows with labels and letters"
        )
    keyed_docs, key = with_row_key(docs, doc_id, text, host, declared)
    predictions = identify_languages(
        keyed_docs, model, text, key, host, declared, **options
    )
    return replicate_rows(
        keyed_docs, key, predictions.select(key, col("accepted").cast("int"))
    )


def _extract_features(
    docs: DataFrame,
    model: TrigramModel,
    text: str,
    key: str,
    host: str | None,
    declared: str | None,
) -> DataFrame:
    """Compute each row's text log-likelihoods, vote vector and hinted language indices."""
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(model.log_likelihoods)

    def score_batch(batch: pa.RecordBatch) -> dict[str, list]:
        buckets, offsets = _hash_trigrams(batch["text"])
        scores = np.stack(
            [
                segment_sums(weights.take(buckets), offsets)
                for weights in broadcast_weights.value
            ],
            1,
        )
        has_letters = scores[:, -1] < 0
        scores -= scores.max(axis=1, keepdims=True)
        votes = (
            np.exp(scores)
            / np.exp(scores).sum(axis=1, keepdims=True)
            * has_letters[:, None]
        )
        return {
            "has_letters": has_letters,
            "text_scores": scores.tolist(),
            "vote": votes.tolist(),
        }

    host_name = lower(text_or_empty(host)) if host else lit("")
    tag = (
        regexp_extract(lower(text_or_empty(declared)), "[a-z]+", 0)
        if declared
        else lit("")
    )
    index_by_language = {
        language: index for index, language in enumerate(model.languages)
    }
    unknown_index = index_by_language[UNDETERMINED]
    index_by_suffix = {
        suffix: index_by_language.get(language, unknown_index)
        for language, suffixes in TLDS_BY_LANGUAGE.items()
        for suffix in suffixes
    }
    rows = docs.select(
        column(key).alias("key"),
        host_name.alias("host"),
        when(
            tag != "", coalesce(_map_lookup(index_by_language, tag), lit(unknown_index))
        ).alias("declared"),
        _map_lookup(
            index_by_suffix, regexp_extract(host_name, r"\.([a-z]+)\z", 1)
        ).alias("suffix"),
        _pad_text(text_or_empty(text)),
    )
    score_schema = "has_letters boolean, text_scores array<float>, vote array<float>"
    return map_arrow_slices(
        rows, "text", score_batch, score_schema, keep=["key", "host", *_HINT_COLUMNS]
    )


def _pad_text(text: Column) -> Column:
    """Pad both ends with a space so that no trigram centered on a letter spans two texts."""
    return concat(lit(" "), text, lit(" ")).alias("text")


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bucket of the trigram centered on each byte (0 for non-letters) and text offsets."""
    data, offsets = flatten_texts(texts)
    folded = np.pad(_CASE_FOLD_TABLE.take(data), 1)
    hashed = (
        (folded[:-2] << 16 | folded[1:-1] << 8 | folded[2:]) * np.uint32(0x9E3779B1)
    ) >> 16
    return (np.maximum(hashed, 1) * (folded[1:-1] > 0)).astype(np.intp), offsets


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts_by_label: dict[str, np.ndarray] = {}
    for batch in slice_batches(batches, "text"):
        labels = np.array(batch["label"].to_pylist())
        for label in set(labels.tolist()):
            buckets, _ = _hash_trigrams(batch["text"].filter(labels == label))
            counts_by_label[label] = counts_by_label.get(label, 0) + np.bincount(
                buckets, minlength=_NUM_HASH_BUCKETS
            )
    for label, counts in counts_by_label.items():
        nonzero_buckets = np.flatnonzero(counts[1:]).astype(np.int32) + 1
        labels = pa.array([label] * len(nonzero_buckets), pa.string())
        yield pa.record_batch(
            {
                "label": labels,
                "bucket": nonzero_buckets,
                "count": counts[nonzero_buckets],
            }
        )


def _map_lookup(mapping: dict, key: Column) -> Column:
    map_col = create_map(*(lit(part) for entry in mapping.items() for part in entry))
    return try_element_at(map_col, key) if mapping else lit(None)


def _vector_sum(col_name: str, size: int) -> Column:
    return array(*(coalesce(F.sum(col(col_name)[i]), lit(0.0)) for i in range(size)))


def _with_domain_votes(host_votes: DataFrame, num_languages: int) -> DataFrame:
    """Return the non-empty hosts, each joined with the total votes of its domain."""
    named_hosts = host_votes.filter(col("host") != "").withColumn(
        "domain", regexp_extract(substring_index("host", ".", -3), _DOMAIN_PATTERN, 1)
    )
    domain_votes = named_hosts.groupBy("domain").agg(
        _vector_sum("host_votes", num_languages).alias("domain_votes")
    )
    return salted_join(named_hosts, domain_votes, ["domain"], salt_by="host").drop(
        "domain"
    )


def _dirichlet_smooth(
    votes: Column, own_votes: Column, parent_prior: Column, smoothing: float
) -> Column:
    """Return the posterior mean of a Dirichlet around ``parent_prior``, excluding ``own_votes``."""
    other_votes = zip_with(
        coalesce(votes, own_votes), own_votes, lambda a, b: greatest(a - b, lit(0.0))
    )
    total = aggregate(other_votes, lit(float(smoothing)), lambda acc, vote: acc + vote)
    return zip_with(
        other_votes,
        parent_prior,
        lambda vote, prior: (vote + smoothing * prior) / total,
    )


def _hint_log_likelihood_ratio(
    hint: str, votes_by_hint: list[Row], num_languages: int, index: Column
) -> Column:
    """Return the log-likelihood ratio of a row's hint for the language at ``index`` vs. any other.

    Each hinted language starts from a prior accuracy of 80%, which is updated from the corpus.
    Hints that are no better than chance are ignored.
    """
    correct = np.full(num_languages, 4.0)
    incorrect = np.ones(num_languages)
    for row in votes_by_hint:
        if (hinted_index := row[hint]) is not None:
            correct[hinted_index] += row.votes[hinted_index]
            incorrect[hinted_index] += sum(row.votes) - row.votes[hinted_index]
    weights = np.log(np.maximum(correct / incorrect * (num_languages - 1), 1))
    return when(col(hint) == index, get(lit(weights.tolist()), index)).otherwise(0.0)


def _best_language(scores: Column, languages: tuple[str, ...]) -> Column:
    position = array_position(scores, array_max(scores)).cast("int")
    best = element_at(lit(list(languages)), position)
    return when(col("has_letters"), best).otherwise(UNDETERMINED)
