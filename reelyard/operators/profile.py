"""Data quality profiling. Each summary computes the metrics for all of its columns in a single scan."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from reelyard.functions import values
from reelyard.functions.sql import (
    sql_call,
    literal,
    aliased_columns,
    quote_identifier,
    quote_identifiers,
)
from reelyard.functions.text import contains_pattern
from reelyard.operators.filters import filter_not_null


def stack_rows(
    df: DataFrame,
    label_column: str,
    rows: Mapping[str, Mapping[str, str]],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot each input row into one row per entry of ``rows``.

    Each entry's key is stored in ``label_column``, and its value maps output column names to SQL
    expressions. If the expressions are aggregates, they summarise the whole table in one pass.
    """
    structs = (
        sql_call(
            "named_struct",
            (
                f"{literal(name)}, {expr}"
                for name, expr in {label_column: literal(key), **row}.items()
            ),
        )
        for key, row in rows.items()
    )
    return df.selectExpr(
        *quote_identifiers(keep), f"inline({sql_call('array', structs)})"
    )


def row_counts(df: DataFrame, /, **stages: str) -> DataFrame:
    """Return the ``row_count`` of each ``stage``, defined as the rows that satisfy a named SQL condition."""
    return stack_rows(
        df,
        "stage",
        {
            name: {"row_count": f"count_if({condition})"}
            for name, condition in stages.items()
        },
    )


def count_non_null(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return each column's non-null count (``filled_count``) and the table's ``row_count``. NaN counts as null."""
    float_columns = {
        name for name, sql_type in df.dtypes if sql_type in ("float", "double")
    }
    column_exprs = {
        name: (
            f"nanvl({quote_identifier(name)}, NULL)"
            if name in float_columns
            else quote_identifier(name)
        )
        for name in columns or df.columns
    }
    counts = {
        name: {"filled_count": f"count({expr})", "row_count": "count(*)"}
        for name, expr in column_exprs.items()
    }
    return stack_rows(df, "column_name", counts)


def null_profile(df: DataFrame) -> DataFrame:
    """Return the non-null count (``filled_count``) and ``null_count`` of every column."""
    return count_non_null(df).selectExpr(
        "column_name", "filled_count", "row_count - filled_count AS null_count"
    )


def value_counts(
    df: DataFrame, column: str, dropna: bool = True, by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``row_count`` of each distinct value in a column, optionally within groups."""
    rows = filter_not_null(df, column) if dropna else df
    return rows.groupBy(*quote_identifiers([*by, column])).agg(
        *aliased_columns(row_count="count(*)")
    )


def mixed_value_counts(df: DataFrame, column: str) -> DataFrame:
    """Return the ``row_count`` of each value in a mixed-type attribute column, grouped by ``kind`` and ``strings``.

    A list counts as a single value, distinct from a string. The remaining kinds are ``missing`` and ``other``.
    """
    typed_values = df.select(
        *aliased_columns(
            kind=values.kind(values.or_null(quote_identifier(column))),
            strings=values.as_strings(quote_identifier(column)),
        )
    )
    kind_expr = "CASE WHEN kind IS NULL THEN 'missing' WHEN kind IN ('string', 'list') THEN kind ELSE 'other' END"
    return value_counts(
        typed_values.select(*aliased_columns(kind=kind_expr), "strings"),
        "strings",
        dropna=False,
        by=["kind"],
    )


def frequency_total(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's total frequency, with and without nulls, without building a frequency table."""
    return count_non_null(df, columns).selectExpr(
        "column_name",
        "row_count AS total_with_nulls",
        "filled_count AS total_without_nulls",
    )


def constant_columns(df: DataFrame) -> DataFrame:
    """Flag columns with exactly one distinct value, counting null as a value. Uses min and max to avoid grouping."""

    def is_constant_sql(name: str, sql_type: str) -> str:
        is_unorderable = "map<" in sql_type or "variant" in sql_type
        expr = (
            f"to_json({quote_identifier(name)})"
            if is_unorderable
            else quote_identifier(name)
        )
        has_single_value = f"count({expr}) = count(*) AND min({expr}) = max({expr})"
        return f"count(*) > 0 AND (count({expr}) = 0 OR {has_single_value})"

    conditions = {
        name: {"is_constant": is_constant_sql(name, sql_type)}
        for name, sql_type in df.dtypes
    }
    return stack_rows(df, "column_name", conditions)


def count_matches(df: DataFrame, column: str, formats: Mapping[str, str]) -> DataFrame:
    """Count the non-null strings that do and do not contain each named pattern, ignoring case."""
    conditions = {
        name: contains_pattern(quote_identifier(column), pattern)
        for name, pattern in formats.items()
    }
    counts = {
        name: {
            "matched_count": f"count_if({condition})",
            "unmatched_count": f"count_if(NOT {condition})",
        }
        for name, condition in conditions.items()
    }
    return stack_rows(df, "format_name", counts)
