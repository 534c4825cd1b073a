"""URL allow and block rules, evaluated with Bloom filter cascades using only DataFrame functions.

The first Bloom filter in a cascade holds the listed keys. The second holds the first's false
positives among the corpus keys, the third holds the second's false positives among the listed
keys, and so on until a level has none. Because every corpus key has been tested, lookups are exact
for that corpus. A lookup is a column expression, so the pages are neither joined nor shuffled.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    bool_or,
    coalesce,
    col,
    concat,
    explode,
    length,
    lit,
    size,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
)

from reeltrail.functions.columns import null_as_false
from reeltrail.llm.bloom import BloomFilter
from reeltrail.llm.frames import ascii_lower, column, url_host, url_path
from reeltrail.storage import materialize

MAX_LEVEL_BITS = 2**28
_LATER_LEVEL_ERROR_RATE = 1 / 64


@dataclass(frozen=True)
class FilterCascade:
    """A set membership test that is exact for the key universe it was built from."""

    levels: tuple[BloomFilter, ...]

    @classmethod
    def build(
        cls,
        listed_keys: DataFrame,
        unlisted_keys: DataFrame,
        max_bits: int = MAX_LEVEL_BITS,
    ) -> FilterCascade:
        """Build a cascade that accepts ``listed_keys`` and rejects ``unlisted_keys``.

        Both inputs must have distinct ``key`` values. The first level's false positive rate falls
        as the universe grows, so that it has about as many false positives as listed keys. The
        cascade thus grows with the list, but only logarithmically with the corpus.

        Raises:
            ValueError: If a level needs more than ``max_bits``. Each level is collected and sent
                to every executor, so this is checked before it is built.
        """
        levels: list[BloomFilter] = []
        included, excluded = listed_keys, unlisted_keys
        num_included = listed_keys.count()
        num_unlisted = unlisted_keys.count()
        while num_included:
            error_rate = (
                _LATER_LEVEL_ERROR_RATE
                if levels
                else min(0.5, num_included / (math.sqrt(2) * max(num_unlisted, 1)))
            )
            num_bits = BloomFilter.bits_needed(num_included, error_rate)
            if num_bits > max_bits:
                raise ValueError(
                    f"{num_included} keys need {num_bits} bits, more than max_bits={max_bits}"
                )
            levels.append(
                BloomFilter.of(included, num_included, num_bits, seed=len(levels))
            )
            false_positives = materialize(
                excluded.filter(levels[-1].lets_through(col("key")))
            )
            included, excluded, num_included = (
                false_positives,
                included,
                false_positives.count(),
            )
        return cls(tuple(levels))

    def contains(self, key: Column) -> Column:
        """Test whether ``key`` is listed. Each matching level inverts the previous level's result."""
        found = lit(False)
        for level in reversed(self.levels):
            found = level.lets_through(key) & ~found
        return found


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    url: str = "url",
    page_id: str = "page_id",
    default: str = "allow",
    max_bits: int = MAX_LEVEL_BITS,
) -> DataFrame:
    """Find the best-matching rule and its verdict for each page's URL.

    A rule matches its host and all subdomains if its path is a prefix of the URL's path. The
    longest rule wins, with ties broken by the longer host. A rule listed as both allow and block
    blocks. A URL that matches no rule gets the ``default``, as does a null URL or one without
    ``://``, whose host and path are empty. URLs are never truncated, and duplicate rows are
    preserved. Other columns are ignored, and empty input returns no rows.

    The result is exact only for the current contents of ``pages``, which is read once here and
    again when the result is evaluated.

    Args:
        rules: Has ``host``, ``path`` and ``verdict`` columns. A null path is treated as empty, and
            any verdict other than ``block`` allows. A rule without a host, or with a non-empty path
            that lacks a leading slash, never matches.

    Returns:
        One row per input row: ``page_id``, ``host``, ``path``, ``rule`` (host and path, or null)
        and ``verdict``.
    """
    rules = materialize(_build_rule_keys(rules))
    parsed_urls = pages.select(
        column(page_id).alias("page_id"),
        url_host(column(url)).alias("host"),
        url_path(column(url)).alias("path"),
    )
    candidate_keys = _build_candidate_keys(rules)
    corpus_keys = parsed_urls.select(explode(candidate_keys).alias("key")).distinct()
    unlisted_keys = materialize(corpus_keys.join(rules, "key", "left_anti"))
    rule_cascade = FilterCascade.build(rules.select("key"), unlisted_keys, max_bits)
    block_cascade = FilterCascade.build(
        rules.filter("blocks").select("key"),
        rules.filter("NOT blocks").select("key"),
        max_bits,
    )

    def precedence(key: Column) -> Column:
        host_length = length(substring_index(key, "/", 1))
        return struct(length(key), host_length, key.alias("key"))

    best_rule = array_max(
        transform(F.filter(candidate_keys, rule_cascade.contains), precedence)
    )["key"]
    verdict = when(col("rule").isNull(), default).when(
        block_cascade.contains(col("rule")), "block"
    )
    return parsed_urls.withColumn("rule", best_rule).withColumn(
        "verdict", verdict.otherwise("allow")
    )


def _build_rule_keys(rules: DataFrame) -> DataFrame:
    """Return one row per valid rule: ``key``, host label count, path length and ``blocks`` flag."""
    host = ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    return (
        rules.filter(host.rlike(r"\A[^/]+\z") & ((path == "") | path.startswith("/")))
        .groupBy(
            concat(host, path).alias("key"),
            size(split(host, r"\.")).alias("labels"),
            length(path).alias("length"),
        )
        .agg(bool_or(null_as_false(col("verdict") == "block")).alias("blocks"))
    )


def _build_candidate_keys(rules: DataFrame) -> Column:
    """Build a URL's lookup keys, one per distinct (host label count, path length) in ``rules``."""
    rule_shapes = rules.select("labels", "length").distinct().collect()
    keys = (
        concat(
            substring_index("host", ".", -num_labels), substring("path", 1, path_length)
        )
        for num_labels, path_length in sorted(rule_shapes)
    )
    return array_distinct(array(*keys).cast("array<string>"))
