"""Small helpers for building column lists and conditions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    pmod,
    sha2,
    unhex,
    when,
    xxhash64,
)


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def sum_columns(names: Iterable[str]) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column's name."""
    return [F.sum(name).alias(name) for name in names]


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, lit(False))


def filled(*names: str) -> Column:
    """Check that all of the named columns are non-null."""
    return all_of(col(name).isNotNull() for name in names)


def null_as_false(condition: Column) -> Column:
    """Treat a null ``condition`` as false so that it can be safely negated."""
    return condition.eqNullSafe(True)


def first_match(cases: Mapping[str, Column], otherwise: str | None = None) -> Column:
    """Return the name of the first case whose condition is true."""
    (name, condition), *remaining_cases = cases.items()
    result = when(condition, name)
    for name, condition in remaining_cases:
        result = result.when(condition, name)
    return result.otherwise(otherwise)


def hash_bucket(num_buckets: int, *columns: Column | str) -> Column:
    """Hash the columns to a bucket in ``[0, num_buckets)``, deterministically across retries."""
    return pmod(xxhash64(*columns), lit(num_buckets)).cast("int")


def digest(value: Column) -> Column:
    """Return the SHA-256 of a string or binary column, to replace a wide grouping key."""
    return unhex(sha2(value, 256))


def pushdown_barrier(value: Column) -> Column:
    """Block predicate pushdown so that downstream filters reuse ``value`` without recomputing it.

    Catalyst pushes a filter below a projection by inlining the projected expression. It cannot
    push the filter below a generator, so this halves the cost of an expensive parse.
    """
    return explode(array(value))
