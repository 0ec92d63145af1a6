"""Partitioning for high fan-out operations, whose output size adaptive query execution (AQE) cannot predict."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from reelyard.functions.sql import sql_call, aliased_columns, quote_identifiers
from reelyard.operators.joins import skew_aware_join

TILE_ROWS = 500


def repartition_fixed(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` into exactly ``spark.sql.shuffle.partitions`` partitions, which AQE cannot coalesce."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        *quote_identifiers(keys),
    )


def expand_matches(
    matches: DataFrame,
    left: DataFrame,
    left_keys: Sequence[str],
    right: DataFrame,
    right_keys: Sequence[str],
) -> DataFrame:
    """Expand matches between key groups into row-level matches.

    Large groups are split into tiles, and the tile pairs are distributed across tasks before being exploded.
    Rows within a group must differ in at least one column, such as an ID.
    """
    with_left_tiles = skew_aware_join(
        matches, _tiles(left, left_keys, "_left"), left_keys
    )
    tile_pairs = skew_aware_join(
        with_left_tiles, _tiles(right, right_keys, "_right"), right_keys
    )
    repartitioned = repartition_fixed(
        tile_pairs, [*left_keys, *right_keys, "_left_no", "_right_no"]
    )
    match_columns = quote_identifiers(matches.columns)
    return repartitioned.selectExpr(
        *match_columns, "inline(_left)", "_right"
    ).selectExpr("* EXCEPT (_right)", "inline(_right)")


def _tiles(rows: DataFrame, keys: Sequence[str], tile_column: str) -> DataFrame:
    value_struct = sql_call(
        "struct",
        quote_identifiers(column for column in rows.columns if column not in keys),
    )
    large_groups = (
        rows.groupBy(*quote_identifiers(keys))
        .agg(*aliased_columns(_tiles=f"ceil(count(*) / {TILE_ROWS})"))
        .filter("_tiles > 1")
    )
    tile_id = aliased_columns(
        **{f"{tile_column}_no": f"pmod(hash({value_struct}), nvl(_tiles, 1))"}
    )
    tiles = skew_aware_join(rows, large_groups, keys, "left").groupBy(
        *quote_identifiers(keys), *tile_id
    )
    return tiles.agg(*aliased_columns(**{tile_column: f"collect_list({value_struct})"}))
