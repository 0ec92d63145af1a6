"""Validate and cast string columns: report invalid values, filter out invalid rows, or fail fast."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from reelyard.errors import ValidationError
from reelyard.functions import casts
from reelyard.functions.sql import sql_call, every, literal, quote_identifier
from reelyard.operators.columns import with_columns

Types = Mapping[str, str]
"""The target SQL type of each string column: ``bigint``, ``double`` or ``date``."""


def valid_types_condition(types: Types, not_null: Sequence[str] = ()) -> str:
    """Return a SQL predicate for rows that pass the type and ``not_null`` checks. It never evaluates to null."""
    required_checks = [
        f"NOT {casts.is_blank(quote_identifier(name))}" for name in not_null
    ]
    return every(
        required_checks
        + [
            casts.is_valid(quote_identifier(name), sql_type)
            for name, sql_type in types.items()
        ]
    )


def find_invalid_rows(
    df: DataFrame, types: Types, not_null: Sequence[str] = ()
) -> DataFrame:
    """Return the rows that fail validation, with all input columns and a ``problems`` array of errors.

    Each entry has the ``column_name``, the ``raw_value`` and the ``problem``: ``missing`` for a blank value in
    a ``not_null`` column, or ``malformed`` for a value that cannot be cast to the target type.
    """
    problem_exprs = (
        f"""if({valid_types_condition({name: sql_type}, [name] if name in not_null else [])}, NULL, named_struct(
            'column_name', {literal(name)},
            'raw_value', {quote_identifier(name)},
            'problem', if({casts.is_blank(quote_identifier(name))}, 'missing', 'malformed')))"""
        for name, sql_type in types.items()
    )
    invalid_rows = df.filter(f"NOT {valid_types_condition(types, not_null)}")
    return with_columns(
        invalid_rows, problems=f"array_compact({sql_call('array', problem_exprs)})"
    )


def cast_valid(df: DataFrame, types: Types, not_null: Sequence[str] = ()) -> DataFrame:
    """Drop the rows reported by ``find_invalid_rows`` and cast the rest. Blank values become null."""
    valid_rows = df.filter(valid_types_condition(types, not_null))
    return with_columns(
        valid_rows,
        **{
            name: casts.convert(quote_identifier(name), sql_type)
            for name, sql_type in types.items()
        },
    )


def cast_strict(df: DataFrame, types: Types, not_null: Sequence[str] = ()) -> DataFrame:
    """Cast all rows, or raise ``ValidationError`` naming the failing columns of one invalid row.

    Validation runs eagerly, because an error in the cast itself is never raised if Catalyst prunes the column.
    """
    invalid_row = find_invalid_rows(df, types, not_null).select("problems").first()
    if invalid_row is not None:
        messages = (
            f"column {error.column_name!r} is {error.problem}: {error.raw_value!r}"
            for error in invalid_row.problems
        )
        raise ValidationError("; ".join(messages))
    return cast_valid(df, types, not_null)


def parse_date_strict(df: DataFrame, column: str) -> DataFrame:
    """Parse ``YYYY-MM-DD`` strings as dates, preserving nulls and raising ``ValidationError`` on malformed values."""
    return cast_strict(df, {column: "date"})
