"""Parse free-text columns into typed columns. If ``into`` is omitted, the source column is replaced."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from reelyard.functions import casts, dates, durations, money, text, values
from reelyard.functions.sql import quote_identifier
from reelyard.operators.columns import with_columns


def flatten_lists(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert attribute values to text: join a list's strings with spaces, keep strings, and set the rest to null."""
    return with_columns(
        df, **{name: values.as_text(quote_identifier(name)) for name in columns}
    )


def extract_pattern(
    df: DataFrame, column: str, pattern: str, into: Sequence[str]
) -> DataFrame:
    """Add one column per capture group of the first regex match. Empty or unmatched groups become null."""
    groups = enumerate(into, start=1)
    return with_columns(
        df,
        **{
            name: text.extract_match_or_null(quote_identifier(column), pattern, group)
            for group, name in groups
        },
    )


def flag_formats(df: DataFrame, column: str, formats: Mapping[str, str]) -> DataFrame:
    """Add one Boolean column per named pattern, indicating whether the text contains a case-insensitive match."""
    return with_columns(
        df,
        **{
            name: text.contains_pattern(quote_identifier(column), pattern)
            for name, pattern in formats.items()
        },
    )


def collapse_ranges(df: DataFrame, column: str, into: str | None = None) -> DataFrame:
    """Replace each range of dollar amounts with its upper bound."""
    return _transform_column(df, money.upper_bound, column, into)


def strip_citations(df: DataFrame, column: str, into: str | None = None) -> DataFrame:
    """Remove citation markers and the whitespace after them."""
    return _transform_column(df, money.without_citations, column, into)


def normalize_money(df: DataFrame, column: str, into: str | None = None) -> DataFrame:
    """Parse the first dollar amount in each string; null if there is none."""
    return _transform_column(df, money.dollars, column, into)


def normalize_dates(df: DataFrame, column: str, into: str | None = None) -> DataFrame:
    """Parse the first date in each string; null if there is none."""
    return _transform_column(df, dates.first_date, column, into)


def normalize_durations(
    df: DataFrame, column: str, into: str | None = None
) -> DataFrame:
    """Parse the first duration in each string into minutes; 0 if there is none."""
    return _transform_column(df, durations.minutes, column, into)


def epoch_to_timestamp(
    df: DataFrame, column: str, into: str | None = None
) -> DataFrame:
    """Convert epoch seconds to timezone-naive UTC timestamps."""
    return _transform_column(df, dates.utc_timestamp, column, into)


def text_to_bool(df: DataFrame, column: str, into: str | None = None) -> DataFrame:
    """Convert the exact string ``True`` to true and anything else, including null, to false."""
    return _transform_column(df, lambda expr: f"{expr} <=> 'True'", column, into)


def coerce_numeric(
    df: DataFrame, columns: Sequence[str], default: float = 0.0
) -> DataFrame:
    """Cast strings to numbers, using ``default`` for null or unparseable values."""
    return with_columns(
        df,
        **{
            name: casts.number_or_default(quote_identifier(name), default)
            for name in columns
        },
    )


def _transform_column(
    df: DataFrame, transform: Callable[[str], str], column: str, into: str | None
) -> DataFrame:
    return with_columns(df, **{into or column: transform(quote_identifier(column))})
