"""Deduplicate rows by key. Each task deduplicates before the shuffle, so hot keys do not cause skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from reelyard.functions.sql import (
    sql_call,
    aliased_columns,
    quote_identifier,
    quote_identifiers,
)
from reelyard.operators.ordering import top_per_group


def dedup_keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Return the first row per key in the given order. Null keys form one group."""
    return top_per_group(df, keys, order_by, 1, "_place").drop("_place")


def dedup_with_counts(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return the first row per key, with the group's row count as ``copies``. Supports streaming DataFrames."""
    non_key_struct = sql_call(
        "struct", quote_identifiers(name for name in df.columns if name not in keys)
    )
    aggregated = df.groupBy(*quote_identifiers(keys)).agg(
        *aliased_columns(
            _first=f"min_by({non_key_struct}, {quote_identifier(order_by)})",
            copies="count(*)",
        )
    )
    return aggregated.selectExpr(*quote_identifiers(keys), "_first.*", "copies")
