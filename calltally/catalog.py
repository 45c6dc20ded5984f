"""Catalog of built-in queries. Each takes a session and a directory of input tables, and returns a DataFrame."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

#: Packages whose ``queries`` module defines built-in queries.
PACKAGES = (
    "reports",
    "ingest",
    "exports",
    "listings",
    "quality",
    "insights",
    "bonus",
    "buyers",
    "staffing",
    "incremental",
    "matching",
    "models",
)


def discover_queries() -> dict[str, Query]:
    modules = [
        importlib.import_module(f"calltally.{package}.queries") for package in PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def read_reference_sql(query: Query) -> str | None:
    """Read a query's unoptimized DuckDB reference SQL from its package's ``sql/<name>.sql``, if present."""
    package = query.__module__.rpartition(".")[0]
    if not package:
        return None
    path = resources.files(package) / "sql" / f"{query.__name__}.sql"
    return path.read_text(encoding="utf-8") if path.is_file() else None
