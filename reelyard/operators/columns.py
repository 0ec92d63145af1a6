"""Select, rename and fill columns. Column names are treated literally, including dots and spaces."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelyard.errors import MissingColumnError
from reelyard.functions.sql import Scalar, literal, quote_identifier, quote_identifiers


def with_columns(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns, each given as a SQL expression over the existing ones."""
    return df.withColumns(
        {name: F.expr(expression) for name, expression in expressions.items()}
    )


def with_column_once(df: DataFrame, name: str, expression: str) -> DataFrame:
    """Add a column from an expensive expression, evaluating it exactly once per row.

    Catalyst inlines a projected expression into every filter it pushes down, so a parse would run once per
    predicate. Wrapping it in a generator prevents this, as filters on a generator's output cannot be pushed below it.
    """
    computed = df.selectExpr("*", f"{expression} AS _once")
    return computed.selectExpr(
        *quote_identifiers(df.columns),
        f"explode(array(_once)) AS {quote_identifier(name)}",
    )


def require_columns(
    df: DataFrame, columns: Iterable[str], error_prefix: str = "missing columns"
) -> DataFrame:
    """Return ``df`` unchanged, or raise ``MissingColumnError`` listing the missing columns."""
    present = set(df.columns)
    missing = [name for name in columns if name not in present]
    if missing:
        raise MissingColumnError(f"{error_prefix}: {', '.join(map(repr, missing))}")
    return df


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the columns in the given order."""
    return require_columns(df, columns).selectExpr(*quote_identifiers(columns))


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop the given columns. Unlike ``DataFrame.drop``, raise if a column does not exist."""
    return require_columns(df, columns).drop(*columns)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns simultaneously, so that two columns can swap names."""
    return require_columns(df, mapping).toDF(
        *(mapping.get(name, name) for name in df.columns)
    )


def prefix_columns(
    df: DataFrame, prefix: str, exclude: Sequence[str] = ()
) -> DataFrame:
    """Add a prefix to every column name not listed in ``exclude``."""
    return rename_columns(
        df, {name: prefix + name for name in df.columns if name not in exclude}
    )


def prune_sparse_columns(df: DataFrame, max_null_fraction: float = 0.9) -> DataFrame:
    """Keep the columns whose null fraction is strictly below ``max_null_fraction``. Eagerly scans the table once."""
    row_count, *non_null_counts = df.select(
        F.count("*"), *map(F.count, quote_identifiers(df.columns))
    ).first()
    null_threshold = row_count * Fraction(str(max_null_fraction))
    return df.select(
        *(
            quote_identifier(name)
            for name, count in zip(df.columns, non_null_counts)
            if row_count - count < null_threshold
        )
    )


def fill_zero_from(df: DataFrame, fallbacks: Mapping[str, str]) -> DataFrame:
    """Replace zeros in each column with its fallback column's value, then drop the fallback columns.

    Sources use zero as a sentinel for "unknown". Nulls stay null, and a zero is replaced even if its fallback is null.
    """
    fill_exprs = {
        primary: f"if({quote_identifier(primary)} = 0, {quote_identifier(fallback)}, {quote_identifier(primary)})"
        for primary, fallback in fallbacks.items()
    }
    return drop_columns(with_columns(df, **fill_exprs), list(fallbacks.values()))


def fill_nulls(df: DataFrame, value: Scalar, columns: Sequence[str]) -> DataFrame:
    """Replace nulls in the given columns with a constant."""
    return with_columns(
        df,
        **{
            name: f"coalesce({quote_identifier(name)}, {literal(value)})"
            for name in columns
        },
    )
