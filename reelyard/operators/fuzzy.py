"""An exact edit-distance join that uses blocking keys to avoid all-pairs comparison within a block.

If a string is split into ``k + 3`` segments, up to ``k`` edits leave at least three segments unchanged, only
shifted by preceding insertions or deletions. Each right string is therefore keyed by every combination of three
segments, and each left string by every possible placement of them. Only strings that share a key are compared.

Each string generates many keys, but few occur on both sides. The strings are therefore first repartitioned by
block, since keys can only match within a block, and only keys present on both sides are passed to the join.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, groupby, product
from math import ceil

from pyspark.sql import DataFrame

from reelyard.functions.sql import (
    sql_call,
    literals,
    aliased_columns,
    quote_identifier,
    quote_identifiers,
)
from reelyard.operators.columns import with_columns
from reelyard.operators.joins import skew_aware_join
from reelyard.operators.tiles import expand_matches
from reelyard.workspace import materialize_to_parquet

KEPT_SEGMENTS = 3
KEYS_PER_TASK = 150_000


def edit_distance_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_text_col: str,
    right_text_col: str,
    max_distance: int,
) -> DataFrame:
    """Join rows with equal ``on`` columns and texts within ``max_distance`` edits, adding a ``distance`` column.

    Rows with a null join key or text never match. Texts are deduplicated before comparison. Both inputs
    are read several times, so checkpoint them if they are expensive to compute.
    """
    left = left.dropna(subset=quote_identifiers([*on, left_text_col]))
    right = right.dropna(subset=quote_identifiers([*on, right_text_col]))
    texts_df = left.select(
        *quote_identifiers(on),
        *aliased_columns(_text=quote_identifier(left_text_col), _is_left="true"),
    ).unionByName(
        right.select(
            *quote_identifiers(on),
            *aliased_columns(_text=quote_identifier(right_text_col), _is_left="false"),
        )
    )
    blocking_keys_df = materialize_to_parquet(
        _build_blocking_keys(
            materialize_to_parquet(texts_df.distinct()), on, max_distance
        )
    )
    probe_df = (
        blocking_keys_df.filter("_is_left")
        .drop("_is_left")
        .withColumnRenamed("_text", left_text_col)
    )
    index_df = (
        blocking_keys_df.filter("NOT _is_left")
        .drop("_is_left")
        .withColumnRenamed("_text", right_text_col)
    )
    # Force a sort-merge join: repeated texts compress well, so Spark's file-size estimate could wrongly trigger a broadcast.
    candidates_df = skew_aware_join(
        probe_df, index_df.hint("merge"), [*on, "_segments"]
    ).select(
        *quote_identifiers([*on, left_text_col, right_text_col]),
        *aliased_columns(
            distance=f"levenshtein({quote_identifier(left_text_col)}, {quote_identifier(right_text_col)}, {max_distance})"
        ),
    )
    matches_df = materialize_to_parquet(
        candidates_df.filter("distance >= 0").distinct()
    )
    left_keys = [*on, left_text_col]
    right_keys = [*on, right_text_col]
    left = _filter_matched_rows(left, matches_df, left_keys)
    right = _filter_matched_rows(right, matches_df, right_keys)
    return expand_matches(matches_df, left, left_keys, right, right_keys)


def _filter_matched_rows(
    rows: DataFrame, matches_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Keep only rows whose text has a match, so that unmatched rows are not shuffled during tiling."""
    return materialize_to_parquet(
        skew_aware_join(
            rows,
            matches_df.select(*quote_identifiers(join_keys)),
            join_keys,
            "left_semi",
        )
    )


def _build_blocking_keys(
    texts_df: DataFrame, on: Sequence[str], max_distance: int
) -> DataFrame:
    """Return one row per text and placement whose ``_segments`` hash occurs on both sides of the join.

    Texts are blocked by length, and also by the first kept segment if any block would exceed ``KEYS_PER_TASK``.
    """
    block_cols = [*quote_identifiers(on), "_block"]
    block_sizes_df = (
        _blocks(texts_df, max_distance, 0)
        .groupBy(*block_cols)
        .agg(*aliased_columns(_keys="sum(size(_placements))"))
    )
    num_keys, max_block_size = block_sizes_df.selectExpr(
        "nvl(sum(_keys), 0)", "nvl(max(_keys), 0)"
    ).first()
    depth = 0 if max_block_size <= KEYS_PER_TASK else 1
    num_partitions = max(
        int(texts_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        ceil(num_keys / KEYS_PER_TASK),
    )
    partitioned_df = (
        _blocks(texts_df, max_distance, depth)
        .drop("_placements")
        .repartition(num_partitions, *block_cols)
    )

    placements_df = with_columns(
        partitioned_df,
        _at=f"explode({_placement_groups_sql(max_distance, depth)}[_group])",
    )
    keyed_df = with_columns(
        placements_df, _segments=_blocking_key_sql("_at", max_distance, KEPT_SEGMENTS)
    )
    key_window = f"(PARTITION BY {', '.join(block_cols)}, _segments)"
    flagged_df = with_columns(
        keyed_df,
        _on_both_sides=f"min(_is_left) OVER {key_window} != max(_is_left) OVER {key_window}",
    )
    return flagged_df.filter("_on_both_sides").select(
        *quote_identifiers(texts_df.columns), "_segments"
    )


def _blocks(texts_df: DataFrame, max_distance: int, depth: int) -> DataFrame:
    """Return one row per text and ``_group`` of ``_placements``, with the ``_block`` key shared by that group."""
    groups_df = texts_df.selectExpr(
        "*",
        f"posexplode({_placement_groups_sql(max_distance, depth)}) AS (_group, _placements)",
    )
    valid_df = groups_df.filter("length(_text) >= _placements[0][0]")
    return with_columns(
        valid_df, _block=_blocking_key_sql("_placements[0]", max_distance, depth)
    )


def _blocking_key_sql(placement: str, max_distance: int, depth: int) -> str:
    """Build SQL that hashes the text length implied by a placement and its first ``depth`` kept segments."""
    num_segments = max_distance + KEPT_SEGMENTS
    length = f"(length(_text) - {placement}[0])"
    hash_inputs = [length]
    for i in range(depth):
        segment = f"{placement}[{2 * i + 1}]"
        shift = f"{placement}[{2 * i + 2}]"
        start = f"int({segment} * {length} div {num_segments})"
        end = f"int(({segment} + 1) * {length} div {num_segments})"
        hash_inputs += [
            segment,
            f"substr(_text, {start} + {shift} + 1, {end} - {start})",
        ]
    return sql_call("xxhash64", hash_inputs)


def _placement_groups_sql(max_distance: int, depth: int) -> str:
    """Build SQL for the placements on a text's join side, grouped by length delta and first ``depth`` segments."""

    def build_groups_sql(max_shift: int) -> str:
        groups = groupby(
            _placements(max_distance + KEPT_SEGMENTS, max_shift),
            lambda placement: placement[: 2 * depth + 1],
        )
        return sql_call(
            "array",
            (
                sql_call(
                    "array", (f"array({literals(placement)})" for placement in group)
                )
                for _, group in groups
            ),
        )

    return f"if(_is_left, {build_groups_sql(max_distance)}, {build_groups_sql(0)})"


def _placements(count: int, max_shift: int) -> list[tuple[int, ...]]:
    """Return sorted tuples of the text's length delta, followed by the index and shift of each kept segment."""
    placements = set()
    for kept_segments in combinations(range(count), KEPT_SEGMENTS):
        edited_segments = [
            segment for segment in range(count) if segment not in kept_segments
        ]
        for length_deltas in product(
            range(-max_shift, max_shift + 1), repeat=len(edited_segments)
        ):
            if sum(map(abs, length_deltas)) <= max_shift:
                shifts = [
                    sum(
                        delta
                        for index, delta in zip(edited_segments, length_deltas)
                        if index < segment
                    )
                    for segment in kept_segments
                ]
                placements.add(
                    (
                        sum(length_deltas),
                        *(
                            value
                            for pair in zip(kept_segments, shifts)
                            for value in pair
                        ),
                    )
                )
    return sorted(placements)
