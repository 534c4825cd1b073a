"""Small test corpora. All texts, names, addresses and numbers are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reeltrail.llm.queries import SCHEMAS
from reeltrail.plans.catalog import Query, load_expected_sql
from tests.builders import df_from_tuples

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key total rows place salt digest content size copies group fingerprint component_id node "
    "host path rule verdict length offset shard piece language vote spans template a.b"
).split()


def prose(seed: int, num_words: int = 120, alphabet: str = "abcdefghilmnorstu") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame, using each text's index as its ID."""
    return df_from_tuples(spark, "doc_id long, text string", enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_cols = (
        lit("extra").alias(name)
        for name in CONFLICTING_COLUMNS
        if name not in df.columns
    )
    return df.select("*", *extra_cols)


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build documents with nulls, blank and very long texts, a duplicate and conflicting columns."""
    rows = [
        (1, prose(1), "en", "a", 1),
        (1, prose(1), "en", "a", 1),
        (2, None, None, None, None),
        (3, "", "en", "a", 0),
        (4, " \t\n", "en", None, 3),
        (5, prose(5, 30_000), "en", "b", None),
        (6, prose(6) + " 🍿\x00\u2003", None, "b", 1),
        (None, prose(7), "en", None, 1),
    ]
    return with_conflicting_columns(df_from_tuples(spark, SCHEMAS["documents"], rows))


def collect_by_id(df: DataFrame, id_col: str = "doc_id") -> dict:
    return {row[id_col]: row for row in df.collect()}


def reference_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component, merging sets edge by edge."""
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def run_reference_sql(data_dir: str, query: Query) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(
                name
            )
        return connection.sql(load_expected_sql(query)).to_arrow_table()


def get_final_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    )
