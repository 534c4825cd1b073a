"""Discover named queries and load the DuckDB SQL that defines their expected results."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PLANS_PACKAGE = "reeltrail.plans"


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in the ``queries`` modules, keyed by name."""
    submodules = pkgutil.iter_modules(importlib.import_module(_PLANS_PACKAGE).__path__)
    modules = [
        importlib.import_module(f"{_PLANS_PACKAGE}.{info.name}.queries")
        for info in submodules
        if info.ispkg
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def load_expected_sql(query: Query) -> str | None:
    """Load the reference SQL from a query's package, or return None if it has no fixed result."""
    package = query.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = resources.files(package) / f"{query.__name__}.sql"
    return (
        expand_sql_fragments(sql_file.read_text("utf-8"))
        if sql_file.is_file()
        else None
    )


def expand_sql_fragments(sql: str) -> str:
    """Recursively replace each ``${name}`` in ``sql`` with the text of ``fragments/<name>.sql``."""

    def load_fragment(match: re.Match[str]) -> str:
        fragment_file = (
            resources.files(_PLANS_PACKAGE) / "fragments" / f"{match[1]}.sql"
        )
        return expand_sql_fragments(fragment_file.read_text("utf-8"))

    return re.sub(r"\$\{(\w+)\}", load_fragment, sql)
