"""Preview, rank and sample rows without sorting a whole table or group in a single task."""

from __future__ import annotations

import random
from bisect import bisect_right
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelyard.functions.sql import (
    sql_call,
    literals,
    aliased_columns,
    quote_identifier,
    quote_identifiers,
)
from reelyard.operators.columns import with_columns
from reelyard.operators.joins import skew_aware_join
from reelyard.workspace import checkpoint

SAMPLE_BUCKETS = 4096


def first_rows(df: DataFrame, n: int, order_by: str) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``."""
    return df.orderBy(quote_identifier(order_by)).limit(n)


def last_rows(df: DataFrame, n: int, order_by: str) -> DataFrame:
    """Return the last ``n`` rows by ``order_by``, in ascending order."""
    return first_rows(
        df.orderBy(F.desc(quote_identifier(order_by))).limit(n), n, order_by
    )


def drop_last_rows(df: DataFrame, n: int, order_by: str) -> DataFrame:
    """Drop the last ``n`` rows by ``order_by``, which must be a unique column."""
    last_keys = last_rows(df.select(quote_identifier(order_by)), n, order_by)
    return skew_aware_join(df, last_keys, [order_by], "left_anti")


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    k: int,
    into: str,
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1.

    Spark also applies the limit before the shuffle, so a hot key shuffles at most ``k`` rows per task.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*quote_identifiers(keys)).orderBy(*order_by)
    )
    return df.withColumn(into, row_number).filter(f"{quote_identifier(into)} <= {k}")


def assign_range_partitions(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Range-partition the rows by ``keys`` and ``order_by``, and store the partition ID in ``range_no``."""
    return checkpoint(
        with_columns(
            df.repartitionByRange(*quote_identifiers(keys), *order_by),
            range_no="spark_partition_id()",
        )
    )


def running_aggregate(
    partitioned_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    value: str,
    before: str,
    total_column: str | None = None,
    aggregate: Callable[[str], Column] = F.sum,
) -> DataFrame:
    """Add a SQL expression's per-group sum or maximum over preceding rows (``before``) and optionally over all rows."""
    return running_aggregates(
        partitioned_df,
        keys,
        order_by,
        {before: value},
        {total_column: before} if total_column else {},
        aggregate,
    )


def running_aggregates(
    partitioned_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    before: Mapping[str, str],
    total_columns: Mapping[str, str] | None = None,
    aggregate: Callable[[str], Column] = F.sum,
) -> DataFrame:
    """Add the sum or maximum of each named SQL expression in ``before`` over the preceding rows of its group.

    ``total_columns`` maps additional output columns to the entries of ``before`` to aggregate over the whole group.

    A plain window would process each group in a single task. Here each ``range_no`` partition is processed
    independently, starting from an offset row that aggregates the preceding partitions. Only one subtotal per
    partition is combined across the group. As with a window, the first row of a group gets null.
    """
    group_window = Window.partitionBy(*quote_identifiers(keys))
    range_window = Window.partitionBy(*quote_identifiers(keys), "range_no")
    preceding_frame, total_columns = (
        Window.unboundedPreceding,
        -1,
    ), total_columns or {}
    rows = with_columns(partitioned_df, **before, _is_row="true")
    subtotals = rows.groupBy(*quote_identifiers(keys), "range_no").agg(
        *(aggregate(name).alias(name) for name in before)
    )
    offset_rows = subtotals.withColumns(
        {
            **{
                name: aggregate(name).over(
                    group_window.orderBy("range_no").rowsBetween(*preceding_frame)
                )
                for name in before
            },
            **{
                total: aggregate(name).over(group_window)
                for total, name in total_columns.items()
            },
        }
    )
    running_window = range_window.orderBy("_is_row", *order_by).rowsBetween(
        *preceding_frame
    )
    aggregated_df = rows.unionByName(offset_rows, allowMissingColumns=True).withColumns(
        {
            **{name: aggregate(name).over(running_window) for name in before},
            **{total: F.first(total).over(running_window) for total in total_columns},
        }
    )
    return aggregated_df.filter("_is_row").drop("_is_row")


def rank_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column], into: str
) -> DataFrame:
    """Assign 1-based row numbers within each group, scaling to groups of any size."""
    counted_df = running_aggregate(
        assign_range_partitions(df, keys, order_by), keys, order_by, "1", "_before"
    )
    return counted_df.selectExpr(
        *quote_identifiers(df.columns),
        f"nvl(_before, 0) + 1 AS {quote_identifier(into)}",
    )


def sample_rows(df: DataFrame, n: int, seed: int) -> DataFrame:
    """Sample exactly ``n`` rows (all, if there are fewer) uniformly without replacement, for spot checks.

    The sample depends on the data and the seed, not on row order or partitioning, and each duplicate counts
    as a separate row. Rows are hashed into a fixed number of buckets, positions are sampled using the bucket
    sizes, and only the selected buckets are shuffled to look up the rows at those positions.
    """
    columns = quote_identifiers(df.columns)
    bucketed_df = with_columns(
        df, _bucket=f"pmod({sql_call('xxhash64', columns)}, {SAMPLE_BUCKETS})"
    )
    bucket_sizes = dict(sorted(bucketed_df.groupBy("_bucket").count().collect()))
    bucket_ids = list(bucket_sizes)
    bucket_starts = [0, *accumulate(bucket_sizes.values())]
    if bucket_starts[-1] <= n or n == 0:
        return df.limit(n)
    offsets_by_bucket: dict[int, list[int]] = {}
    for position in random.Random(seed).sample(range(bucket_starts[-1]), n):
        bucket_index = bisect_right(bucket_starts, position) - 1
        offsets_by_bucket.setdefault(bucket_ids[bucket_index], []).append(
            position - bucket_starts[bucket_index]
        )

    grouped = bucketed_df.filter(f"_bucket IN ({literals(offsets_by_bucket)})").groupBy(
        "_bucket", *columns
    )
    partitioned_df = assign_range_partitions(
        grouped.agg(*aliased_columns(_copies="count(*)")), ["_bucket"], columns
    )
    counted_df = running_aggregate(
        partitioned_df, ["_bucket"], columns, "_copies", "_before"
    )
    offsets_expr = sql_call(
        "map",
        (
            f"{bucket}L, array({literals(offsets)})"
            for bucket, offsets in offsets_by_bucket.items()
        ),
    )
    matches_expr = f"explode(filter({offsets_expr}[_bucket], place -> place - nvl(_before, 0) BETWEEN 0 AND _copies - 1))"
    return counted_df.selectExpr(*columns, f"{matches_expr} AS _hit").drop("_hit")
