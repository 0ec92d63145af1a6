"""Grouped counts and pivots. Partial aggregation means a hot key shuffles only one row per task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelyard.errors import TooManyColumnsError
from reelyard.functions.sql import (
    Scalar,
    literal,
    aliased_columns,
    quote_identifier,
    quote_identifiers,
)

MAX_COLUMNS = 10_000


def distinct_values(
    df: DataFrame, column: str, max_columns: int = MAX_COLUMNS
) -> list[Scalar]:
    """Return the sorted distinct non-null values of a pivot column. Raise if there are more than ``max_columns``."""
    rows = (
        df.select(quote_identifier(column))
        .dropna()
        .distinct()
        .orderBy(quote_identifier(column))
        .limit(max_columns + 1)
        .collect()
    )
    if len(rows) > max_columns:
        raise TooManyColumnsError(
            f"{column!r} has over {max_columns} different values; name the ones to use"
        )
    return [value for (value,) in rows]


def group_count(
    df: DataFrame, keys: Sequence[str], column: str, output_column: str = "count"
) -> DataFrame:
    """Count the non-null values of a column per group. Rows with a null or NaN key are excluded."""
    valid_df = df.dropna(subset=quote_identifiers(keys))
    return valid_df.groupBy(*quote_identifiers(keys)).agg(
        *aliased_columns(**{output_column: f"count({quote_identifier(column)})"})
    )


def pivot_counts(
    df: DataFrame,
    index: str,
    column: str,
    value: str,
    pivot_values: Sequence[Scalar] | None = None,
) -> DataFrame:
    """Pivot to one row per ``index`` and one column per value of ``column``, summing ``value``.

    Cells with no matching rows are null. If ``pivot_values`` is omitted, an extra pass collects the distinct
    values. Conditional aggregation needs one shuffle, whereas ``GroupedData.pivot`` needs two.
    """
    if pivot_values is None:
        pivot_values = distinct_values(df, column)
    if not pivot_values:
        return df.select(quote_identifier(index)).distinct()
    pivot_aggs = [
        F.expr(
            f"sum({quote_identifier(value)}) FILTER (WHERE {quote_identifier(column)} = {literal(label)})"
        )
        for label in pivot_values
    ]
    return (
        df.groupBy(quote_identifier(index))
        .agg(*pivot_aggs)
        .toDF(index, *map(str, pivot_values))
    )
