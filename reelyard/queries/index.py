"""Lookup of jobs and their reference SQL by name."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from reelyard.queries import (
    audience,
    learning,
    loading,
    matching,
    metadata,
    overview,
    rating_log,
    scrape,
    streams,
    text_fields,
    updates,
)

JOB_MODULES = (
    scrape,
    text_fields,
    metadata,
    rating_log,
    matching,
    overview,
    loading,
    updates,
    streams,
    audience,
    learning,
)

_SQL_DIR = files("reelyard.queries") / "sql"
_USES_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs, keyed by function name."""
    return {
        name: member
        for module in JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def list_sql_jobs() -> list[str]:
    """Return the names of the jobs that have a reference SQL implementation."""
    return [name for name in get_jobs() if (_SQL_DIR / f"{name}.sql").is_file()]


def duckdb_sql(name: str) -> str:
    """Build a job's DuckDB query, which expects each source table to be registered as a view of the same name.

    A ``-- uses: a, b`` line declares a SQL file's dependencies, which are included as CTEs.
    """
    cte_bodies: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name not in cte_bodies:
            body = (_SQL_DIR / f"{cte_name}.sql").read_text(encoding="utf-8")
            for line in _USES_PATTERN.findall(body):
                for dependency in line.split(", "):
                    add_cte(dependency)
            cte_bodies[cte_name] = body

    add_cte(name)
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{body})"
        for cte_name, body in cte_bodies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
