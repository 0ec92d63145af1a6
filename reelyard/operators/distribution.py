"""Exact quantiles, histograms and density grids."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelyard.functions.casts import is_finite
from reelyard.functions.sql import (
    literal,
    aliased_columns,
    quote_identifier,
    quote_identifiers,
)
from reelyard.operators.ordering import assign_range_partitions, running_aggregates
from reelyard.operators.profile import stack_rows
from reelyard.workspace import checkpoint


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], column: str, probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute interpolated quantiles of each group's non-null values, one column per named probability.

    Unlike Spark's ``percentile``, this does not hold all of a group's distinct values in one task's memory.
    """
    cumulative_counts = _cumulative_value_counts(
        df.filter(f"{quote_identifier(column)} IS NOT NULL"), keys, column
    )
    return cumulative_counts.groupBy(*quote_identifiers(keys)).agg(
        *aliased_columns(
            **{name: _quantile_expr(q) for name, q in probabilities.items()}
        )
    )


def describe_numeric(df: DataFrame, column: str) -> DataFrame:
    """Return one row with the count, mean, sample standard deviation, min, max and exact quartiles of finite values."""
    return _cumulative_value_counts(
        df.filter(is_finite(quote_identifier(column))), [], column
    ).agg(
        *aliased_columns(
            count="nvl(sum(_rows), 0)",
            mean="max(_sum / _all)",
            std="sqrt(try_divide(sum(_rows * pow(_value - _sum / _all, 2)), sum(_rows) - 1))",
            min="min(_value)",
            **{
                f"p{percent}": _quantile_expr(percent / 100) for percent in (25, 50, 75)
            },
            max="max(_value)",
        )
    )


def histogram(df: DataFrame, column: str, bins: int = 10) -> DataFrame:
    """Count finite values in equal-width bins, including empty bins. Only the last bin includes its upper edge.

    A single distinct value is centred in a range of width 1. If there are no finite values, the result is empty.
    """
    finite = df.filter(is_finite(quote_identifier(column))).selectExpr(
        f"double({quote_identifier(column)}) AS value"
    )
    value_counts = checkpoint(
        finite.groupBy("value").agg(*aliased_columns(hit="count(*)"))
    )
    min_value, max_value = value_counts.selectExpr("min(value)", "max(value)").first()
    if min_value is None:
        min_value, max_value, bins = 0.0, 1.0, 0
    elif min_value == max_value:
        min_value = min_value - 0.5
        max_value = max_value + 0.5
    low, high = literal(min_value), literal(max_value)

    binned_counts = value_counts.selectExpr(
        f"{_bin_index('value', low, high, bins)} AS bin", "hit"
    )
    all_bins = df.sparkSession.range(bins, numPartitions=1).selectExpr(
        "int(id) AS bin", "0 AS hit"
    )
    return (
        binned_counts.unionByName(all_bins)
        .groupBy("bin")
        .agg(
            *aliased_columns(
                lower_edge=f"{low} + bin * ({high} - {low}) / {bins}",
                upper_edge=f"{low} + (bin + 1) * ({high} - {low}) / {bins}",
                row_count="sum(hit)",
            )
        )
    )


def pair_density(
    df: DataFrame, plots: Mapping[str, tuple[str, str]], bins: int = 10
) -> DataFrame:
    """Compute a 2D histogram per ``plot``, with a ``pair_count`` for each non-empty (``x_bin``, ``y_bin``) cell.

    ``plots`` maps each name to its x and y SQL expressions; rows missing either value are excluded from that plot.
    Each axis spans its minimum to maximum value. An axis with one distinct value puts all rows in bin 0.
    """
    coordinates = {
        name: {"x": f"double({x})", "y": f"double({y})"}
        for name, (x, y) in plots.items()
    }
    points = checkpoint(stack_rows(df, "plot", coordinates).dropna())
    plot_bounds = points.groupBy("plot").agg(
        *aliased_columns(x0="min(x)", x1="max(x)", y0="min(y)", y1="max(y)")
    )
    cells = points.join(F.broadcast(plot_bounds), "plot").groupBy(
        "plot",
        *aliased_columns(
            x_bin=_bin_index("x", "x0", "x1", bins),
            y_bin=_bin_index("y", "y0", "y1", bins),
        ),
    )
    return cells.agg(*aliased_columns(pair_count="count(*)"))


def _bin_index(value: str, low: str, high: str, bins: int) -> str:
    position = f"coalesce(try_divide({bins} * ({value} - {low}), {high} - {low}), 0)"
    return f"int(floor(least({position}, {bins - 1})))"


def _cumulative_value_counts(
    df: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Return each distinct ``_value`` with its frequency (``_rows``) and preceding row count (``_before``).

    Each row also carries its group's total row count (``_all``) and sum of values (``_sum``).
    """
    value_counts = df.groupBy(
        *quote_identifiers(keys),
        *aliased_columns(_value=f"double({quote_identifier(column)})"),
    ).agg(*aliased_columns(_rows="count(*)"))
    running_sums = {"_before": "_rows", "_sum_before": "_value * _rows"}
    group_totals = {"_all": "_before", "_sum": "_sum_before"}
    return running_aggregates(
        assign_range_partitions(value_counts, keys, ["_value"]),
        keys,
        ["_value"],
        running_sums,
        group_totals,
    )


def _quantile_expr(probability: float) -> str:
    position = f"{literal(float(probability))} * (_all - 1)"
    lower = f"max(_value) FILTER (WHERE nvl(_before, 0) <= floor({position}))"
    upper = f"max(_value) FILTER (WHERE nvl(_before, 0) <= ceil({position}))"
    return f"if({upper} = {lower}, {lower}, {lower} + ({upper} - {lower}) * max({position} % 1))"
