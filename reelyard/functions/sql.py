"""Helpers for quoting identifiers, escaping literals and composing SQL expressions."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

Scalar = str | bool | int | float | dt.date


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> list[str]:
    """Quote each column name as a SQL identifier."""
    return [quote_identifier(name) for name in names]


def literal(value: Scalar) -> str:
    """Render a Python value as a SQL literal of the corresponding type."""
    if isinstance(value, str):
        # Spark applies "${...}" variable substitution even inside string literals, so escape the dollar sign.
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "\\u0024{")
            + "'"
        )
    if isinstance(value, float):
        return f"double('{value!r}')"
    if isinstance(value, dt.date):
        return f"DATE'{value.isoformat()}'"
    return str(value)


def literals(values: Iterable[Scalar]) -> str:
    """Render values as comma-separated SQL literals for ``IN (...)`` and ``array(...)``."""
    return ", ".join(map(literal, values))


def sql_call(function_name: str, arguments: Iterable[str]) -> str:
    """Build a call to a variadic SQL function."""
    return f"{function_name}({', '.join(arguments)})"


def bind(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` within ``body``, evaluating it once regardless of how often it is referenced.

    The lambda also prevents codegen from fusing many such expressions into a single method that is too large
    for the JVM to compile, which would run several times slower.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def every(conditions: Iterable[str]) -> str:
    """Combine conditions with AND. Empty input evaluates to true."""
    return (
        "("
        + (" AND ".join(f"({condition})" for condition in conditions) or "true")
        + ")"
    )


def sql_or(conditions: Iterable[str]) -> str:
    """Combine conditions with OR. Empty input evaluates to false."""
    return (
        "("
        + (" OR ".join(f"({condition})" for condition in conditions) or "false")
        + ")"
    )


def aliased_columns(**expressions: str) -> list[Column]:
    """Build aliased columns for ``select`` or ``agg``, e.g. ``df.agg(*aliased_columns(films="count(*)"))``."""
    return [
        F.expr(f"{expression} AS {quote_identifier(name)}")
        for name, expression in expressions.items()
    ]
