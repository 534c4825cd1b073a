"""Run the corpus operators on the tables in a data directory, using production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
    when,
)

from reeltrail.llm import (
    edit_embedding,
    exact_dedup,
    html_templates,
    language,
    lexical_search,
    mixing,
    packing,
    passage_dedup,
    pii,
    quality,
    simhash,
    url_filter,
)
from reeltrail.llm.pii_patterns import BASE_PII_TYPES
from reeltrail.storage import child, repartition_for_parsing

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "benchmark": "item_id long, text string",
}

MIXTURE_PARAMS = {"weights": (3, 1, 2), "volume": 1.5, "max_copies": 2}

URL_RULES_SQL = """
    VALUES ('allow', 'com', '/'),
           ('block', 'example.com', '/en/'),
           ('allow', 'www.example.com', '/en/'),
           ('block', 'net', '/es/'),
           ('block', 'net', '/fr/')
    AS rules(verdict, host, path)
"""

TOKENIZER_FILE = "byte_bpe_50k.json"

TOXIC, POOR, GOOD = range(3)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(child(data_dir, f"{name}.parquet"))


def language_model(spark: SparkSession, data_dir: str) -> language.TrigramModel:
    """Train a language identification model on the ``lang`` labels of a document sample."""
    return language.train_language_model(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language from its text and other documents with the same source."""
    docs = repartition_for_parsing(read_table(spark, data_dir, "documents"))
    return language.identify_languages(
        docs, language_model(spark, data_dir), host="source"
    )


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each page's language from its text, markup, URL and other pages on its host."""
    pages = repartition_for_parsing(read_table(spark, data_dir, "pages"))
    return language.identify_page_languages(pages, language_model(spark, data_dir))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content, removing its host's template boilerplate."""
    articles_df = html_templates.extract_articles(
        repartition_for_parsing(read_table(spark, data_dir, "pages"))
    )
    return articles_df.withColumn("n_chars", length("text").cast("long"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the pattern-matched spans."""
    docs = read_table(spark, data_dir, "documents")
    spans_df = pii.detect_pii_spans(
        repartition_for_parsing(docs), pii.train_on_synthetic_examples(docs)
    )
    pattern_spans = F.filter("spans", lambda span: span["by_pattern"])

    def count_spans(pii_type: str) -> Column:
        return size(
            F.filter(pattern_spans, lambda span: span["kind"] == pii_type)
        ).cast("long")

    def serialize_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    return spans_df.select(
        "doc_id",
        *(count_spans(pii_type).alias(f"n_{pii_type}") for pii_type in BASE_PII_TYPES),
        sha2(serialize_spans(pattern_spans), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def grades(labels: DataFrame) -> DataFrame:
    """Combine the toxicity and quality labels into an ordinal grade: `TOXIC` < `POOR` < `GOOD`."""
    grade = (
        when(col("toxic") == 1, TOXIC)
        .when(col("quality") == 0, POOR)
        .when((col("quality") == 1) & (col("toxic") == 0), GOOD)
    )
    return labels.select("doc_id", grade.alias("grade"))


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade and whether it is at least 50% likely to be `GOOD`."""
    docs = repartition_for_parsing(read_table(spark, data_dir, "documents"))
    model = quality.train(docs, grades(read_table(spark, data_dir, "labels")))
    return quality.score(docs, model, min_grade=GOOD)


def edit_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents linked by an edit distance of at most 2% of their length."""
    return edit_embedding.find_near_duplicate_groups(
        repartition_for_parsing(read_table(spark, data_dir, "documents"))
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical one among its exact duplicates, ignoring whitespace."""
    groups_df = exact_dedup.find_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups_df.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and its cluster, linked by a Hamming distance of at most 4."""
    groups_df = simhash.cluster_near_duplicates(
        repartition_for_parsing(read_table(spark, data_dir, "documents"))
    )
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document for a 1.5x corpus mixture, with at most two copies."""
    copy_counts_df = mixing.compute_copy_counts(
        read_table(spark, data_dir, "documents"), **MIXTURE_PARAMS
    )
    sampled_words = (col("copies") * col("size")).alias("taken")
    return copy_counts_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "copies",
        "rate",
        "source",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, and the matching rule."""
    return url_filter.apply_url_rules(
        read_table(spark, data_dir, "pages"), spark.sql(URL_RULES_SQL)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents and summarize the result per document."""
    deduped_df = passage_dedup.remove_duplicate_passages(
        read_table(spark, data_dir, "documents")
    )
    return deduped_df.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 matching documents per benchmark item, to find possible contamination."""
    docs = repartition_for_parsing(read_table(spark, data_dir, "documents"))
    return lexical_search.rank_documents(
        docs, read_table(spark, data_dir, "benchmark"), k=50
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in packed sequences of at most 2048 tokens."""
    return build_packing_plan(
        repartition_for_parsing(read_table(spark, data_dir, "documents"))
    )


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs`` into sequences, replacing each chunk's token ids with a checksum.

    Args:
        tokenizer_dir: Directory containing `TOKENIZER_FILE`. Defaults to the ``TOKENIZER_DIR``
            environment variable.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    chunks_df = packing.cut_pieces(docs, tokenizer_file)
    return packing.pack_sequences(
        chunks_df.withColumn("ids_crc32", crc32("ids")).drop("ids")
    )
