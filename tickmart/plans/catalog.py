"""Catalog of named queries and their SQL equivalents."""

import inspect
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from tickmart.plans import (
    bookkeeping,
    classification,
    collection,
    insights,
    learning,
    loading,
    quality,
    serving,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    collection,
    loading,
    quality,
    bookkeeping,
    classification,
    learning,
    serving,
    insights,
    streams,
)

_SQL_DIR = files(__package__) / "sql"
_USES_DIRECTIVE = "-- uses:"


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def has_sql(name: str) -> bool:
    return (_SQL_DIR / f"{name}.sql").is_file()


def get_query_sql(name: str) -> str:
    """Return the query's equivalent as a single DuckDB statement over the input tables."""
    return prepend_cte_dependencies(_read_sql_file(name))


def prepend_cte_dependencies(statement: str) -> str:
    """Resolve a statement's ``-- uses:`` dependencies recursively and prepend them as CTEs."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql):
        for line in sql.splitlines():
            for name in (
                line.removeprefix(_USES_DIRECTIVE).split()
                if line.startswith(_USES_DIRECTIVE)
                else []
            ):
                collect_dependencies(_read_sql_file(name))
                dependencies.setdefault(name, _read_sql_file(name))

    collect_dependencies(statement)
    ctes = ",\n".join(f"{name} AS (\n{sql})" for name, sql in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if dependencies else statement


def _read_sql_file(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
