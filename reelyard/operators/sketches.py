"""Approximate aggregations using mergeable sketches, whose size does not grow with the row count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from reelyard.functions.sql import literals, aliased_columns, quote_identifier
from reelyard.operators.filters import filter_not_null
from reelyard.operators.profile import stack_rows

# An HLL sketch with 2^13 registers is exact for small sets and has a standard error of about 1% for large ones.
DISTINCT_SKETCH_BITS = 13
QUANTILE_ACCURACY = 10_000
MERGE_GROUPS = 256


def distinct_estimate(value: str) -> str:
    """Return an aggregate SQL expression that estimates the number of distinct non-null integers.

    An unmerged sketch uses an estimator that depends on row order. Merging the sketch with itself makes
    the estimate deterministic for a given set of values.
    """
    sketch = f"hll_sketch_agg({value}, {DISTINCT_SKETCH_BITS})"
    return f"hll_sketch_estimate(hll_union({sketch}, {sketch}))"


def approximate_quantiles(
    df: DataFrame, columns: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Return one quantile ``estimate`` per ``field`` and ``percent``, with a relative rank error of at most 0.01%."""
    fractions = literals(percent / 100 for percent in percents)
    aggregations = {
        name: {
            "value_count": f"count({quote_identifier(name)})",
            "estimates": f"percentile_approx(double({quote_identifier(name)}), array({fractions}), {QUANTILE_ACCURACY})",
        }
        for name in columns
    }
    exploded = stack_rows(df, "field", aggregations).selectExpr(
        "*", f"posexplode(array({literals(percents)})) AS (place, percent)"
    )
    return exploded.selectExpr(
        "field", "percent", "value_count", "estimates[place] AS estimate"
    )


def heavy_hitters(df: DataFrame, column: str, share: float) -> DataFrame:
    """Return values found in at least ``share`` of the non-null rows, with ``estimated_rows`` and ``total_rows``.

    Values below half that share are never reported. A frequent-items sketch tracking ``m`` items has an error
    of at most ``3.5 / m`` of the rows, so tracking ``16 / share`` items keeps it within a quarter of the share.
    Per-partition sketches are merged in two stages, so the input rows are never shuffled.
    """
    max_items_tracked = int(16 / share)
    items = filter_not_null(df, column).selectExpr(
        f"{quote_identifier(column)} AS item",
        f"spark_partition_id() % {MERGE_GROUPS} AS merge_group",
    )
    sketches = items.groupBy("merge_group").agg(
        *aliased_columns(
            sketch=f"approx_top_k_accumulate(item, {max_items_tracked})",
            row_count="count(*)",
        )
    )
    # Group by a constant so empty input yields no rows. A global aggregate would fail combining zero sketches.
    merged = sketches.groupBy(*aliased_columns(everything="true")).agg(
        *aliased_columns(
            sketch=f"approx_top_k_combine(sketch, {max_items_tracked})",
            total_rows="sum(row_count)",
        )
    )
    top_items = merged.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {int(2 / share)}))", "total_rows"
    )
    return top_items.filter(f"count >= {0.75 * share} * total_rows").toDF(
        column, "estimated_rows", "total_rows"
    )
