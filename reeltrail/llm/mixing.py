"""Mix sources to target weights by entropy balancing, using only DataFrame functions.

Each document gets a sampling rate: its expected number of copies. The rates stay as close to 1 as
possible, in relative entropy, while each source meets its target word count and no rate exceeds
the cap. The solution has the form ``min(cap, exp(tilt * size))`` with one tilt per source, so long
documents are reweighted the most. The tilts minimise a convex dual by Newton's method, with one
grouped aggregation per iteration. Sources are never collected, so there may be any number of them.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_zip,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    exp,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    log,
    pmod,
    regexp_count,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from reeltrail.joins import fits_broadcast, lookup_join
from reeltrail.llm.decisions import replicate_rows, with_row_key
from reeltrail.llm.frames import WORD_PATTERN, column, text_or_empty, hash_uniform
from reeltrail.operators.ranking import with_global_row_number
from reeltrail.storage import IterationCheckpointer, materialize

_DOCS_PER_BUCKET = 128
_TOLERANCE = 1e-4
_MAX_ITERATIONS = 100


def compute_copy_counts(
    docs: DataFrame,
    weights: DataFrame | Sequence[float],
    volume: float = 1.0,
    max_copies: int = 2,
    text: str = "text",
    source: str = "source",
    doc_id: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Compute each document's copy count so that each source meets its target word count.

    A budget of ``volume`` times the corpus word count is split among the sources by weight. Each
    target is capped at ``max_copies`` times its source's size, and the excess is redistributed.

    A null source is treated as a separate source. A null or blank text has size 0 and is never
    sampled. Documents are sampled whole, so a source with a few very long ones may miss its target.
    Ties are broken deterministically by a hash of ``seed``, id and text. Duplicate rows count as
    separate documents. Other columns are ignored, and empty input returns no rows.

    Args:
        weights: A DataFrame of ``source`` and ``weight``, where missing sources have weight 0; or
            a sequence of weights assigned round-robin to sources in code point order, nulls last.

    Returns:
        One row per input row: ``doc_id``, ``source``, ``size`` in words, its source's
        ``source_size`` and ``target``, its ``rate``, and ``copies`` (the rate rounded up or down).
    """
    if volume < 0 or max_copies < 1:
        raise ValueError(
            "the volume must not be negative, and max_copies must be at least 1"
        )
    # Wrap the source in a struct to make the join key null-safe.
    doc_sizes = materialize(
        docs.select(
            column(doc_id).alias("doc_id"),
            struct(column(source).alias("source")).alias("group"),
            regexp_count(text_or_empty(text), lit(WORD_PATTERN))
            .cast("long")
            .alias("size"),
            xxhash64(lit(seed), column(doc_id), text_or_empty(text)).alias("ticket"),
        )
    )
    size_counts = materialize(
        doc_sizes.groupBy("group", "size").agg(count("*").alias("docs"))
    )
    sources = size_counts.groupBy("group").agg(
        F.sum(col("size") * col("docs")).alias("source_size"),
        F.sum("docs").alias("members"),
    )
    targets = _compute_source_targets(
        materialize(_with_source_weights(sources, weights)), volume, max_copies
    )
    tilts = _solve_source_tilts(size_counts, targets, max_copies)
    doc_rates = lookup_join(doc_sizes, tilts, ["group"]).withColumn(
        "rate", _sampling_rate(max_copies)
    )
    return _round_sampling_rates(doc_rates)


def resample(
    docs: DataFrame,
    weights: DataFrame | Sequence[float],
    text: str = "text",
    source: str = "source",
    doc_id: str = "doc_id",
    **options,
) -> DataFrame:
    """Replicate each row of ``docs`` by its copy count from `compute_copy_counts`.

    Copies keep their original id. Ids may be null or non-unique.
    """
    keyed_docs, key_col = with_row_key(docs, doc_id, text, source)
    copy_counts = compute_copy_counts(
        keyed_docs, weights, text=text, source=source, doc_id=key_col, **options
    )
    return replicate_rows(keyed_docs, key_col, copy_counts.select("doc_id", "copies"))


def _with_source_weights(
    sources: DataFrame, weights: DataFrame | Sequence[float]
) -> DataFrame:
    if isinstance(weights, DataFrame):
        source_weights = weights.groupBy(struct("source").alias("group")).agg(
            F.sum(greatest(col("weight").cast("double"), lit(0.0))).alias("weight")
        )
        return sources.join(source_weights, "group", "left").fillna(0.0, "weight")

    ranked = with_global_row_number(sources, [col("group.source").asc_nulls_last()])
    weight_index = ((col("position") - 1) % len(weights)).cast("int")
    weight = get(lit([float(value) for value in weights]), weight_index)
    return ranked.select(*sources.columns, weight.alias("weight"))


def _compute_source_targets(sources: DataFrame, volume: float, cap: int) -> DataFrame:
    """Compute targets by water-filling, redistributing excess words to uncapped sources."""
    max_words = col("source_size") * cap
    weight = col("weight")
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = (weight > 0) & (max_words <= weight * words_per_weight)
        total_words, capped_words, uncapped_weight, num_capped = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, max_words).otherwise(0)),
            F.sum(when(~is_capped, weight)),
            count_if(is_capped),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources.withColumn(
                "target", least(max_words, weight * words_per_weight)
            ).drop("weight")
        words_per_weight = max(
            words_per_weight, (volume * total_words - capped_words) / uncapped_weight
        )
        prev_num_capped = num_capped


def _sampling_rate(cap: int) -> Column:
    exponent = col("tilt") * col("size")
    return (
        when((col("size") == 0) | (col("target") == 0), 0.0)
        .when(col("target") >= col("source_size") * cap, float(cap))
        .when(exponent >= math.log(cap), float(cap))
        .otherwise(exp(exponent))
    )


def _solve_source_tilts(
    size_counts: DataFrame, targets: DataFrame, cap: int
) -> DataFrame:
    """Solve for each source's ``tilt`` and add it to ``targets``.

    The dual's gradient is the expected sampled word count minus the target. Its Hessian is diagonal
    because sources share no documents. Documents with the same source and size have the same rate,
    so the sums run over the pre-aggregated ``size_counts``. A Newton step that leaves the current
    bracket falls back to bisection.
    """
    tilt, low, high, target = (col(name) for name in ("tilt", "low", "high", "target"))
    sampled_words = col("taken")
    curvature = col("curvature")
    words = col("docs") * col("size") * _sampling_rate(cap)
    # Sampled documents have size >= 1, so the initial low and high tilts bracket the root.
    initial_low = least(lit(0.0), log(try_divide(target, col("source_size")))) - 1
    checkpointer = IterationCheckpointer()
    state = checkpointer.write(
        targets.withColumns(
            {"tilt": lit(0.0), "low": initial_low, "high": lit(math.log(cap) + 1)}
        )
    )
    state_cols = state.columns
    can_broadcast = fits_broadcast(state)

    # Apply Newton's method to log(taken / target), which has the same root but is much more linear.
    newton_tilt = tilt + log(try_divide(target, sampled_words)) * try_divide(
        sampled_words, curvature
    )
    converged = F.abs(sampled_words - target) <= _TOLERANCE * target
    for _ in range(_MAX_ITERATIONS):
        source_totals = (
            lookup_join(
                size_counts, state.select(*state_cols), ["group"], small=can_broadcast
            )
            .groupBy(*state_cols)
            .agg(
                F.sum(words).alias("taken"),
                F.sum(when(_sampling_rate(cap) < cap, words * col("size"))).alias(
                    "curvature"
                ),
            )
        )
        bracketed = source_totals.withColumns(
            {
                "low": when(sampled_words < target, tilt).otherwise(low),
                "high": when(sampled_words > target, tilt).otherwise(high),
            }
        )
        next_tilt = when(converged, tilt).when(
            (low < newton_tilt) & (newton_tilt < high), newton_tilt
        )
        state = checkpointer.write(
            bracketed.withColumn("tilt", next_tilt.otherwise((low + high) / 2))
        )
        if state.filter(~converged).isEmpty():
            return state.select(*targets.columns, "tilt")
    raise RuntimeError(f"the rates did not settle in {_MAX_ITERATIONS} iterations")


def _round_sampling_rates(doc_rates: DataFrame) -> DataFrame:
    """Round sampling rates to copy counts so that rounding errors cancel within each source.

    Each source is hashed into buckets of about `_DOCS_PER_BUCKET` documents, which keeps groups
    small even for large sources. Each bucket is processed in descending size order, so shorter
    documents compensate for the rounding error of longer ones.
    """
    num_buckets = ceil(col("members") / _DOCS_PER_BUCKET)
    doc_struct = struct(
        "size",
        hash_uniform("ticket").alias("draw"),
        "doc_id",
        "rate",
        (col("rate") - floor("rate")).alias("chance"),
    )
    bucket = pmod("ticket", num_buckets).alias("lane")
    bucketed = doc_rates.groupBy("group", "source_size", "target", bucket).agg(
        sort_array(collect_list(doc_struct), asc=False).alias("docs")
    )
    docs = col("docs")
    decisions = arrays_zip(docs.alias("doc"), _round_up_flags(docs).alias("up"))
    exploded = bucketed.select("*", inline(decisions))
    return exploded.select(
        "doc.doc_id",
        "group.source",
        "doc.size",
        "source_size",
        "target",
        "doc.rate",
        (floor("doc.rate") + col("up").cast("long")).alias("copies"),
    )


def _round_up_flags(docs: Column) -> Column:
    """Return a boolean array marking the documents in a bucket whose rate is rounded up."""

    def roundable_words(doc: Column) -> Column:
        return when(doc["chance"] > 0, doc["size"]).otherwise(0)

    def make_state(
        needed: Column, expected: Column, remaining: Column, flags: Column
    ) -> Column:
        return struct(
            needed.alias("needed"),
            expected.alias("expected"),
            remaining.alias("left"),
            flags.alias("ups"),
        )

    def update_state(acc: Column, doc: Column) -> Column:
        remaining = acc["left"] - roundable_words(doc)
        excess = greatest(doc["size"] - acc["needed"], lit(0.0))
        shortfall = greatest(acc["needed"] - remaining, lit(0.0))
        sampled = doc["draw"] * acc["expected"] < doc["chance"] * acc["needed"]
        round_up = (doc["chance"] > 0) & when(excess == shortfall, sampled).otherwise(
            excess < shortfall
        )
        return make_state(
            acc["needed"] - when(round_up, doc["size"]).otherwise(0),
            acc["expected"] - doc["chance"] * doc["size"],
            remaining,
            array_append(acc["ups"], round_up),
        )

    expected = aggregate(
        docs, lit(0.0), lambda acc, doc: acc + doc["chance"] * doc["size"]
    )
    remaining = aggregate(
        docs, lit(0).cast("long"), lambda acc, doc: acc + roundable_words(doc)
    )
    initial_state = make_state(
        expected, expected, remaining, array().cast("array<boolean>")
    )
    return aggregate(docs, initial_state, update_state, lambda acc: acc["ups"])
