"""Row filters with explicit null handling, since plain SQL comparisons silently drop nulls."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame

from reelyard.functions import values
from reelyard.functions.sql import Scalar, sql_or, literal, literals, quote_identifier
from reelyard.functions.text import contains_pattern


def drop_where(df: DataFrame, condition: str) -> DataFrame:
    """Drop rows where a SQL condition is true. Rows where it evaluates to null are kept."""
    return df.filter(f"({condition}) IS NOT TRUE")


def filter_not_null(df: DataFrame, column: str) -> DataFrame:
    """Return rows where the column is not null."""
    return df.filter(f"{quote_identifier(column)} IS NOT NULL")


def filter_below(df: DataFrame, column: str, threshold: Scalar) -> DataFrame:
    """Return rows where the column is strictly below ``threshold``. Nulls are dropped."""
    return df.filter(f"{quote_identifier(column)} < {literal(threshold)}")


def keep_flag_value(df: DataFrame, column: str, value: Scalar) -> DataFrame:
    """Keep rows whose flag equals ``value``, then drop the flag column. Null and malformed flags are excluded."""
    return df.filter(f"{quote_identifier(column)} = {literal(value)}").drop(column)


def find_out_of_domain(
    df: DataFrame, column: str, allowed: Sequence[Scalar]
) -> DataFrame:
    """Return rows whose value is null or not in ``allowed``."""
    return drop_where(df, f"{quote_identifier(column)} IN ({literals(allowed)})")


def find_mismatches(df: DataFrame, left: str, right: str) -> DataFrame:
    """Return rows where the two columns differ or either is null."""
    return drop_where(df, f"{quote_identifier(left)} = {quote_identifier(right)}")


def find_blank(df: DataFrame, column: str) -> DataFrame:
    """Return rows where the column is null or an empty string."""
    return drop_where(df, f"{quote_identifier(column)} != ''")


def find_non_strings(df: DataFrame, column: str) -> DataFrame:
    """Return rows where a column of record cells holds a non-null, non-string value."""
    return df.filter(
        f"{values.kind(quote_identifier(column))} NOT IN ('string', 'null')"
    )


def find_unmatched(df: DataFrame, column: str, patterns: Sequence[str]) -> DataFrame:
    """Return rows whose text matches none of the patterns (case-insensitive). Nulls are excluded."""
    quoted_column = quote_identifier(column)
    return df.filter(
        f"{quoted_column} IS NOT NULL AND NOT {sql_or(contains_pattern(quoted_column, pattern) for pattern in patterns)}"
    )


def date_conflict(recent: str, after: dt.date, old: str, before: dt.date) -> str:
    """Build the SQL predicate ``recent > after AND old < before`` for the date columns ``recent`` and ``old``."""
    return f"({quote_identifier(recent)} > {literal(after)} AND {quote_identifier(old)} < {literal(before)})"


def find_date_conflicts(
    df: DataFrame, recent: str, after: dt.date, old: str, before: dt.date
) -> DataFrame:
    """Return rows whose two dates are too far apart to refer to the same entity. Null dates are not conflicts."""
    return df.filter(date_conflict(recent, after, old, before))
