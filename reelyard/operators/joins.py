"""Equi-joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelyard.functions.sql import every, quote_identifier
from reelyard.operators.columns import rename_columns
from reelyard.operators.filters import filter_not_null


def skew_aware_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join whose plan lets Spark split hot keys across tasks.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a shuffle and
    no downstream operator relies on the join's partitioning. A regular join with a table just aggregated or
    deduplicated on the same keys does not qualify, and sends all rows of a hot key to one task. Null-safe keys
    are partitioned differently from the plain columns, so this join always gets its own shuffles.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Pass the skewed side as ``left``.
    """
    aliases = {key: f"_key_{i}" for i, key in enumerate(keys)}
    condition = every(
        f"{quote_identifier(key)} <=> {alias}" for key, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), F.expr(condition), how).drop(
        *aliases.values()
    )


def join_with_suffixes(
    left: DataFrame,
    right: DataFrame,
    on: str,
    suffixes: tuple[str, str],
    how: str = "inner",
) -> DataFrame:
    """Join two DataFrames, adding each side's suffix to overlapping non-key column names.

    Null keys match each other, and duplicate keys produce one row per matching pair.
    """
    overlapping = (set(left.columns) & set(right.columns)) - {on}
    left, right = (
        rename_columns(side, {name: name + suffix for name in overlapping})
        for side, suffix in zip((left, right), suffixes)
    )
    return skew_aware_join(left, right, [on], how)


def left_enrich(
    left: DataFrame, right: DataFrame, left_on: str, right_on: str
) -> DataFrame:
    """Left join the non-key columns of ``right`` onto ``left``. Null keys never match."""
    lookup_df = rename_columns(filter_not_null(right, right_on), {right_on: left_on})
    return skew_aware_join(left, lookup_df, [left_on], "left")
