"""Discover the named queries and load the reference SQL that defines their expected results."""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from threadmill.plans import (
    analytics,
    estimates,
    extracting,
    live,
    loading,
    maintenance,
    monitoring,
    predictions,
    recovery,
    runs,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    extracting,
    loading,
    runs,
    recovery,
    maintenance,
    monitoring,
    analytics,
    live,
    estimates,
    predictions,
)

_SQL_DIR = files("threadmill.plans") / "sql"


def get_public_functions(module: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in a module, in definition order."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def get_named_queries() -> dict[str, Query]:
    return {
        name: query
        for module in QUERY_MODULES
        for name, query in get_public_functions(module).items()
    }


def get_equivalent_sql(name: str) -> str | None:
    """Return equivalent DuckDB SQL over the input tables, or None if the query has no fixed result.

    The SQL favours clarity over scalability, and tests compare each query against it. Any
    definitions it references from ``sql/shared`` are prepended as common table expressions (CTEs).
    """
    sql_file = _SQL_DIR / f"{name}.sql"
    if not sql_file.is_file():
        return None
    statement = sql_file.read_text("utf-8")
    ctes = ",\n".join(
        f"{view} AS (\n{sql})"
        for view, sql in _resolve_shared_definitions(statement).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if ctes else statement


def _resolve_shared_definitions(statement: str) -> dict[str, str]:
    """Recursively resolve the shared definitions a statement references, in dependency order."""
    dependencies = {}
    for view in re.findall(r"(?:FROM|JOIN) (\w+)", statement):
        sql_file = _SQL_DIR / "shared" / f"{view}.sql"
        if sql_file.is_file():
            sql = sql_file.read_text("utf-8")
            dependencies |= _resolve_shared_definitions(sql) | {view: sql}
    return dependencies
