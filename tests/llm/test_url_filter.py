from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from reeltrail.llm.queries import URL_RULES_SQL, url_verdicts
from reeltrail.llm.url_filter import FilterCascade, apply_url_rules
from tests.builders import df_from_tuples
from tests.comparison import assert_rows_equal, assert_tables_equal
from tests.llm.corpora import (
    get_final_plan,
    run_reference_sql,
    with_conflicting_columns,
)

LONG_PATH = "/es/" + "x" * 100_000
CASES = [
    (
        "HTTP://A.Example.COM/en/x?q=/fr/#top",
        "a.example.com",
        "/en/x",
        "example.com/en/",
        "block",
    ),
    (
        "http://m.www.example.com/en/",
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://example.com?x=/en/", "example.com", "", None, "allow"),
    ("ftp://net/fr/a://b", "net", "/fr/a://b", "net/fr/", "block"),
    ("http://a.net:80/es/", "a.net:80", "/es/", None, "allow"),
    ("http://É.net/es", "É.net", "/es", None, "allow"),
    (f"http://a\n.net{LONG_PATH}", "a\n.net", LONG_PATH, "net/es/", "block"),
    ("example.com/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def pages(spark, rows):
    return with_conflicting_columns(
        df_from_tuples(spark, "page_id long, url string", rows)
    )


def test_parses_urls_and_applies_rules_without_shuffle(spark):
    indexed_cases = [*enumerate(CASES), (0, CASES[0]), (None, CASES[1])]
    verdicts_df = apply_url_rules(
        pages(spark, [(n, case[0]) for n, case in indexed_cases]),
        spark.sql(URL_RULES_SQL),
    )
    assert_rows_equal(verdicts_df, [(n, *case[1:]) for n, case in indexed_cases])
    assert not any(
        node in get_final_plan(verdicts_df) for node in ("Join", "Exchange", "Python")
    )


def test_handles_rule_ties_and_invalid_rules(spark):
    rules = [
        ("allow", "a.org", "/"),
        ("block", "org", "/xy"),
        ("allow", "B.org", None),
        ("block", "b.org", ""),
        ("block", None, "/"),
        ("block", "c.or", "g/"),
    ]
    rules = df_from_tuples(spark, "verdict string, host string, path string", rules)
    pages_df = pages(spark, enumerate(["x://a.org/xy", "x://b.org", "x://c.org/"]))
    verdicts_df = apply_url_rules(pages_df, rules, default="review").select(
        "rule", "verdict"
    )
    assert_rows_equal(
        verdicts_df, [("a.org/", "allow"), ("b.org", "block"), (None, "review")]
    )
    assert_rows_equal(
        apply_url_rules(pages_df, rules.limit(0)).select("rule", "verdict"),
        [(None, "allow")] * 3,
    )
    assert apply_url_rules(pages_df.limit(0), rules).isEmpty()


def test_filter_cascade_eliminates_false_positives(spark):
    keys_df = spark.range(40_000).select("id", col("id").cast("string").alias("key"))
    is_member = col("id") % 20 == 0
    members_df = keys_df.filter(is_member).select("key")
    non_members_df = keys_df.filter(~is_member).select("key")
    cascade = FilterCascade.build(members_df, non_members_df)
    assert len(cascade.levels) >= 3
    assert keys_df.filter(cascade.contains(col("key")) != is_member).isEmpty()
    assert 8 * sum(len(level.bits) for level in cascade.levels) < 20 * 2000
    plan = (
        keys_df.select(cascade.contains(col("key")))
        ._jdf.queryExecution()
        .optimizedPlan()
    )
    assert (
        plan.expressions()
        .head()
        .child()
        .sql()
        .count(cascade.levels[0].bits.hex().upper())
        == 1
    )
    with pytest.raises(ValueError, match="max_bits"):
        FilterCascade.build(members_df, non_members_df, max_bits=1000)


def test_query_matches_reference_sql(spark, sample_dir):
    assert_tables_equal(
        url_verdicts(spark, sample_dir), run_reference_sql(sample_dir, url_verdicts)
    )
