"""Registry for looking up queries and their reference SQL by name."""

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from cartatlas.queries import (
    approximate,
    loads,
    markets,
    models,
    products,
    releases,
    reports,
    results,
    shoppers,
    streams,
    subnets,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    reports,
    loads,
    products,
    markets,
    subnets,
    releases,
    shoppers,
    results,
    approximate,
    models,
    streams,
)

_SQL_FOLDER = resources.files(__package__) / "sql"


def all_queries() -> dict[str, Query]:
    """Return all queries keyed by function name, in module order."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def has_reference_sql(name: str) -> bool:
    """Return whether `get_reference_sql` has a SQL file for this name."""
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def _read_sql_file(name: str) -> str:
    return (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")


def with_shared_ctes(statement: str) -> str:
    """Prepend the CTEs in ``sql/shared_terms.sql``, such as `blocks` and `located`, to a DuckDB statement."""
    return f"{_read_sql_file('shared_terms')}SELECT * FROM (\n{statement})"


def get_reference_sql(name: str) -> str:
    """Return DuckDB SQL that computes the named result by brute force, from views named after the tables."""
    return with_shared_ctes(_read_sql_file(name))
