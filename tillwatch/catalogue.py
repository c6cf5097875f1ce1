"""Discovery of the library's named queries and the reference SQL available for most of them.

A query is a public function of ``(spark, data_dir)`` in a package's ``queries`` module. Its reference SQL, written for
DuckDB and for clarity rather than scale, is in that package's ``sql`` directory; tests check that the results match.
"""

import inspect
import re
from collections.abc import Callable
from importlib import import_module, resources
from importlib.resources.abc import Traversable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_PACKAGES = (
    "plans",
    "cleansing",
    "rules",
    "reports",
    "patterns",
    "accounts",
    "merchants",
    "ledger",
    "quality",
    "network",
    "sketches",
    "models",
    "streaming",
)

# ``{{name}}`` inlines another statement as a subquery. ``{{name: table = replacement}}`` also substitutes
# ``replacement`` for the input ``table`` in that statement.
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)(?:: (\w+) = (\w+))?\}\}")


def discover_queries() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    modules = [
        import_module(f"tillwatch.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def list_queries_with_sql() -> list[str]:
    """Return the names of queries that have reference SQL."""
    sql_files = _find_sql_files()
    return [name for name in discover_queries() if name in sql_files]


def load_query_sql(name: str) -> str:
    """Load and expand a query's reference SQL, which reads from views named after the input tables."""
    return expand_sql(_find_sql_files()[name].read_text(encoding="utf-8"))


def expand_sql(statement: str) -> str:
    """Recursively expand the include placeholders in ``statement`` into subqueries."""

    def resolve_include(match: re.Match) -> str:
        name, table, replacement = match.groups()
        return f"({load_query_sql(name).replace(table, replacement) if table else load_query_sql(name)})"

    return _INCLUDE_PATTERN.sub(resolve_include, statement)


def _find_sql_files() -> dict[str, Traversable]:
    sql_dirs = [
        resources.files("tillwatch") / package / "sql" for package in QUERY_PACKAGES
    ]
    files = [
        file
        for sql_dir in sql_dirs
        if sql_dir.is_dir()
        for file in sorted(sql_dir.iterdir(), key=str)
    ]
    return {file.name.removesuffix(".sql"): file for file in files}
