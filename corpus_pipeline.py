"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the data directory. All but the last
return document rows with the input schema. Every stage handles null, empty and very long texts,
duplicate rows, extra columns and empty input; see the operator docstrings in `reeltrail.llm` for
the behavior in each case.
"""

from __future__ import annotations

import argparse
import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reeltrail.llm import exact_dedup, language, mixing, queries, simhash
from reeltrail.session import build_session
from reeltrail.storage import materialize

_log = logging.getLogger(__name__)


def keep_known_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    model: language.TrigramModel | None = None,
) -> DataFrame:
    """Drop documents that contain no letters or match none of the model's languages.

    By default the model is trained on the ``lang`` labels in ``sf_dir``. Without labels, documents
    cannot be classified, so a warning is logged and the input is returned unfiltered.
    """
    model = model or queries.language_model(spark, sf_dir)
    if not model.is_trained:
        _log.warning(
            "no document has a language label, so none is dropped for its language"
        )
        return docs
    return language.filter_by_language(docs, model, host="source")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest (the first on ties)."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each cluster of near-duplicates (SimHash Hamming distance <= 4)."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the source weights, using each document at most twice and dropping blank ones."""
    return mixing.resample(docs, **queries.MIXTURE_PARAMS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack rows into sequences of at most 2048 tokens, treating duplicate rows independently."""
    return queries.build_packing_plan(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_dedup", drop_near_copies),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession, sf_dir: str, model: language.TrigramModel | None = None
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet.

    Args:
        model: The language model to use for an unlabelled corpus.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        stage_fn = (
            partial(stage, model=model) if stage is keep_known_languages else stage
        )
        docs = materialize(stage_fn(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed sequences."
    )
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the pieces and their places")
    parser.add_argument(
        "--labelled", help="another such folder, to learn the languages from"
    )
    options = parser.parse_args()
    spark = build_session("corpus pipeline")
    model = queries.language_model(spark, options.labelled or options.data)
    if not model.is_trained:
        parser.error(
            "no document has a language label; name a folder that has with --labelled"
        )
    run(spark, options.data, model).write.parquet(options.output)


if __name__ == "__main__":
    main()
