"""Look up queries and their SQL definitions by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame

_QUERIES_DIR = Path(__file__).parent
_TABLE_NAME_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of every query package, keyed by name."""
    packages = (
        f"{__package__}.{info.name}"
        for info in pkgutil.iter_modules([str(_QUERIES_DIR)])
        if info.ispkg
    )
    return {
        name: function
        for package in packages
        for name, function in vars(importlib.import_module(package)).items()
        if inspect.isfunction(function)
        and function.__module__ == package
        and not name.startswith("_")
    }


@cache
def definitions() -> dict[str, str]:
    """Return the contents of each .sql file, keyed by name. A definition may reference another as a table."""
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(_QUERIES_DIR.glob("*/*.sql"))
    }


def sql_definition(name: str, sql_text: str | None = None) -> str:
    """Build a single DuckDB statement over the input tables, with referenced definitions inlined as CTEs.

    Uses `sql_text` if provided, otherwise the .sql file called `name`.
    """
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str, statement: str) -> None:
        for dependency in _TABLE_NAME_PATTERN.findall(statement):
            if dependency in definitions() and dependency not in ctes:
                add_cte(dependency, definitions()[dependency])
        ctes[cte_name] = statement

    add_cte(name, sql_text or definitions()[name])
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
