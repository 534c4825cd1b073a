"""Text quality classifier using ordinal (cumulative-link) regression on graded ratings.

All grades share one latent score, a weighted sum of a text's hashed features, split by ordered
thresholds: ``P(grade >= k) = sigmoid(score - threshold[k])``. This gives each text an expected
grade and, for filtering, the probability that it reaches a given grade.
"""

from __future__ import annotations

import math
import string
import zlib
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from reeltrail.llm.frames import bounded_sample, column, text_or_empty
from reeltrail.llm.tasks import map_arrow_slices, segment_sums, register_pickle_by_value

register_pickle_by_value(__name__)

_NUM_HASH_BUCKETS = 2**20
_PUNCTUATION = string.punctuation.encode()
_UPPER_CASE = string.ascii_uppercase.encode()
_PUNCTUATION_TO_SPACE = bytes.maketrans(_PUNCTUATION, b" " * len(_PUNCTUATION))
# Feature selection threshold: a feature only gets a weight if the mean grade of the texts
# containing it is more than this many standard errors from the overall mean.
_MIN_EVIDENCE = 3.0


@dataclass(frozen=True)
class OrdinalModel:
    """A fitted model: sorted ``grades``, the ``thresholds`` between them and feature ``weights``."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray


def text_features(text: bytes) -> np.ndarray:
    """Return the distinct hash buckets of a text's words and discretized style metrics.

    Word features are binary, so an informative word has the same weight regardless of text length.
    Metrics are thermometer-encoded (one feature per level reached), so nearby values share weights.
    """
    words = text.lower().translate(_PUNCTUATION_TO_SPACE).split()
    unique_words = set(words)
    num_bytes = max(len(text), 1)
    metrics = {
        b"length": math.log2(len(words) + 1),
        b"repetition": 10 * (1 - len(unique_words) / max(len(words), 1)),
        b"stutter": 10 * sum(map(bytes.__eq__, words, words[1:])) / max(len(words), 1),
        b"punctuation": 30 * (1 - len(text.translate(None, _PUNCTUATION)) / num_bytes),
        b"bare symbols": 10 * (1 - len(words) / max(len(text.split()), 1)),
        b"capitals": 10 * (1 - len(text.translate(None, _UPPER_CASE)) / num_bytes),
    }
    style_features = (
        b"%s %d" % (name, n)
        for name, value in metrics.items()
        for n in range(int(value))
    )
    hashes = np.fromiter(map(zlib.crc32, (*unique_words, *style_features)), np.uint32)
    return np.unique(hashes % _NUM_HASH_BUCKETS).astype(np.int32)


def train(
    docs: DataFrame,
    ratings: DataFrame,
    grade: str = "grade",
    text: str = "text",
    doc_id: str = "doc_id",
    max_examples: int = 10_000,
    penalty: float = 0.05,
) -> OrdinalModel:
    """Train the model on the full text of at most ``max_examples`` rated documents.

    Higher grades are better, and only their order matters. Ratings with a null id or grade are
    dropped, and a document with multiple ratings takes the lowest. With only one distinct grade
    the model always predicts it, and with none it produces null scores.
    """
    grades_df = (
        ratings.select(
            column(doc_id).alias("id"), column(grade).cast("double").alias("grade")
        )
        .dropna()
        .groupBy("id")
        .agg(F.min("grade").alias("grade"))
    )
    text_df = docs.select(
        column(doc_id).alias("id"), text_or_empty(text).cast("binary").alias("text")
    )
    sample_df = text_df.join(
        broadcast(bounded_sample(grades_df, "id", max_examples)), "id"
    )
    examples = (
        map_arrow_slices(
            sample_df,
            "text",
            _extract_features,
            "features array<int>",
            keep=["id", "grade"],
        )
        .dropDuplicates(["id"])
        .toArrow()
        .sort_by("id")
    )
    features = examples["features"].combine_chunks()
    feature_counts = features.value_lengths().to_numpy()
    return fit(
        features.flatten().to_numpy(),
        feature_counts,
        examples["grade"].to_numpy(),
        penalty,
    )


def fit(
    buckets: np.ndarray, feature_counts: np.ndarray, ratings: np.ndarray, penalty: float
) -> OrdinalModel:
    """Fit the model to ``ratings`` by penalized maximum likelihood.

    ``feature_counts`` gives the number of ``buckets`` entries per text. The ridge ``penalty`` is
    weaker for features that are individually more predictive of the grade, so that a few
    informative words are not outweighed by the many uninformative ones in a long text.
    """
    grades, ranks = np.unique(ratings, return_inverse=True)
    weights = np.zeros(_NUM_HASH_BUCKETS, np.float32)
    num_thresholds = len(grades) - 1
    if num_thresholds < 1:
        return OrdinalModel(grades, np.zeros(0), weights)
    row_indices = np.repeat(np.arange(len(feature_counts)), feature_counts)
    scales = _compute_feature_scales(
        buckets, ((ranks - ranks.mean()) / ranks.std())[row_indices]
    )
    is_active = scales[buckets] > 0
    active_buckets, col_indices = np.unique(buckets[is_active], return_inverse=True)
    row_indices, scales = row_indices[is_active], scales[active_buckets]

    def compute_thresholds(params: np.ndarray) -> np.ndarray:
        return np.cumsum([params[0], *np.exp(params[1:num_thresholds])])

    def loss_and_grad(params: np.ndarray) -> tuple[float, np.ndarray]:
        coefs = params[num_thresholds:]
        scores = np.bincount(
            row_indices, (coefs * scales)[col_indices], len(feature_counts)
        )
        bounds = np.array([-np.inf, *compute_thresholds(params), np.inf])
        p_at_least = _sigmoid(scores - bounds[ranks])
        p_above = _sigmoid(scores - bounds[ranks + 1])
        likelihood = p_at_least - p_above + 1e-12
        lower, upper = (p * (1 - p) / likelihood for p in (p_at_least, p_above))
        threshold_grad = np.bincount(ranks, lower)[1:] - np.bincount(ranks, upper)[:-1]
        gap_grad = np.cumsum(threshold_grad[::-1])[::-1] * [
            1,
            *np.exp(params[1:num_thresholds]),
        ]
        coef_grad = scales * np.bincount(
            col_indices, (upper - lower)[row_indices], len(active_buckets)
        )
        loss = penalty / 2 * coefs @ coefs - np.log(likelihood).sum()
        return loss, np.concatenate([gap_grad, coef_grad + penalty * coefs])

    best_params = _minimise_lbfgs(
        loss_and_grad, np.zeros(num_thresholds + len(active_buckets))
    )
    weights[active_buckets] = best_params[num_thresholds:] * scales
    return OrdinalModel(grades, compute_thresholds(best_params), weights)


def score(
    docs: DataFrame,
    model: OrdinalModel,
    min_grade: float,
    min_probability: float = 0.5,
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Score the full text of each document and flag those likely to reach ``min_grade``.

    Null text is scored as an empty string, and blank text is never selected. A model with no
    grades returns null scores and selects nothing. The ``min_probability`` threshold is inclusive.
    Duplicate rows are preserved, other columns are ignored, and empty input returns no rows.

    Returns:
        One row per input row with ``doc_id``, ``expected_grade``, ``tail_probability`` and
        ``selected``.
    """
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(model.weights)
    grades = model.grades
    thresholds = model.thresholds

    def score_batch(rows: pa.RecordBatch) -> dict[str, np.ndarray]:
        if not len(grades):
            nulls = [None] * len(rows)
            return {
                "expected_grade": nulls,
                "tail_probability": nulls,
                "selected": [False] * len(rows),
            }
        features = _extract_features(rows)["features"]
        feature_counts = np.array(list(map(len, features)))
        scores = segment_sums(
            broadcast_weights.value[np.concatenate(features)],
            np.cumsum([0, *feature_counts]),
        )
        tail_probs = _sigmoid(scores[:, None] - [-np.inf, *thresholds, np.inf])
        min_grade_prob = tail_probs[:, np.searchsorted(grades, min_grade)]
        has_words = [bool(raw_text.strip()) for raw_text in rows["text"].to_pylist()]
        return {
            "expected_grade": -np.diff(tail_probs) @ grades,
            "tail_probability": min_grade_prob,
            "selected": (min_grade_prob >= min_probability) & has_words,
        }

    text_df = docs.select(
        column(doc_id).alias("doc_id"), text_or_empty(text).cast("binary").alias("text")
    )
    output_schema = "expected_grade double, tail_probability double, selected boolean"
    return map_arrow_slices(
        text_df, "text", score_batch, output_schema, keep=["doc_id"]
    )


def _extract_features(rows: pa.RecordBatch) -> dict[str, list[np.ndarray]]:
    return {"features": list(map(text_features, rows["text"].to_pylist()))}


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(values / 2))


def _compute_feature_scales(
    buckets: np.ndarray, standardized_grades: np.ndarray
) -> np.ndarray:
    """Return each bucket's absolute mean standardized grade, soft-thresholded for sampling noise."""
    counts = np.maximum(np.bincount(buckets, minlength=_NUM_HASH_BUCKETS), 1)
    mean_grades = np.bincount(buckets, standardized_grades, _NUM_HASH_BUCKETS) / counts
    return np.maximum(np.abs(mean_grades) - _MIN_EVIDENCE / np.sqrt(counts), 0)


def _minimise_lbfgs(
    loss_and_grad: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_iter: int = 200,
    history_size: int = 10,
) -> np.ndarray:
    """Minimize a loss using L-BFGS with backtracking line search, starting from ``params``."""
    loss, gradient = loss_and_grad(params)
    history: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(max_iter):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            direction *= (
                history[-1][0] @ history[-1][1] / (history[-1][1] @ history[-1][1])
            )
        else:
            direction /= max(np.linalg.norm(gradient), 1)
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
        for step_size in 0.5 ** np.arange(30):
            next_loss, next_gradient = loss_and_grad(params + step_size * direction)
            if next_loss <= loss + 1e-4 * step_size * gradient @ direction:
                break
        if not loss - next_loss > 1e-6 * abs(loss):
            break
        step = step_size * direction
        grad_diff = next_gradient - gradient
        if step @ grad_diff > 0:
            history = [*history[1 - history_size :], (step, grad_diff)]
        params = params + step
        loss = next_loss
        gradient = next_gradient
    return params
