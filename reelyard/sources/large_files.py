"""Find record boundaries in files that are too large for one task and whose format is not splittable.

Whether a newline or brace ends a record depends on all preceding quotes. The file is therefore split at
every candidate delimiter and read in parallel. Running totals over the chunks identify the true record
boundaries, and the chunks between boundaries are concatenated. This takes several shuffles, so files
that fit in one task are read whole instead.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelyard.functions.sql import literal, aliased_columns
from reelyard.operators.columns import with_columns
from reelyard.operators.joins import skew_aware_join
from reelyard.operators.ordering import running_aggregate
from reelyard.sources.deliveries import FILE_COLUMNS, ParseResult
from reelyard.workspace import materialize_to_parquet

# A task would run out of memory building a row much larger than this.
MAX_RECORD_BYTES = 256 * 1024**2
PART_BYTES = 8 * 1024**2


def aggregate_preceding_chunks(
    chunks: DataFrame,
    value_sql: str,
    output_col: str,
    aggregate: Callable[[str], Column] = F.sum,
) -> DataFrame:
    """Add the sum or maximum of a SQL expression over a file's preceding chunks (null for the first chunk)."""
    return materialize_to_parquet(
        running_aggregate(
            chunks, FILE_COLUMNS, ["place"], value_sql, output_col, aggregate=aggregate
        )
    )


def assemble_records(
    chunks: DataFrame, ends_record: str, separator: str
) -> ParseResult:
    """Concatenate chunks into one row per ``record``, with a 0-based ``record_no``.

    ``ends_record`` is a SQL predicate that matches a record's last chunk. In a malformed file, a record can span
    gigabytes. Records too large for one row are rejected and returned as chunks.
    """
    keys = [*FILE_COLUMNS, "record_no"]
    numbered_df = with_columns(
        aggregate_preceding_chunks(chunks, f"int({ends_record})", "_ended"),
        record_no="int(nvl(_ended, 0))",
    )
    record_sizes = numbered_df.groupBy(*keys).agg(
        *aliased_columns(size="sum(octet_length(piece) + 1)")
    )
    oversized_keys = materialize_to_parquet(
        record_sizes.filter(f"size > {MAX_RECORD_BYTES}").drop("size")
    )
    records = (
        skew_aware_join(numbered_df, oversized_keys, keys, "left_anti")
        .groupBy(*keys)
        .agg(*aliased_columns(record=_concat_chunks_sql(separator)))
    )
    return ParseResult(
        records, skew_aware_join(numbered_df, oversized_keys, keys, "left_semi")
    )


def concat_into_parts(
    chunks: DataFrame,
    keys: Sequence[str],
    separator: str,
    output_col: str,
    has_trailing_separator: str = "false",
) -> DataFrame:
    """Concatenate each group's chunks into size-bounded rows that reproduce the text when ordered by ``part``.

    ``has_trailing_separator`` is a SQL predicate on the group's ``total_bytes``, true if a separator follows the
    last chunk.
    """
    size_sql = "octet_length(piece) + 1"
    offsets_df = with_columns(
        running_aggregate(chunks, keys, ["place"], size_sql, "offset", "total_bytes"),
        offset="nvl(offset, 0)",
    )
    needs_separator = (
        f"max(offset + {size_sql}) < max(total_bytes) OR any({has_trailing_separator})"
    )
    text_sql = f"{_concat_chunks_sql(separator)} || if({needs_separator}, {literal(separator)}, '')"
    return offsets_df.groupBy(
        *keys, *aliased_columns(part=f"offset div {PART_BYTES}")
    ).agg(*aliased_columns(**{output_col: text_sql}))


def _concat_chunks_sql(separator: str) -> str:
    return f"array_join(sort_array(collect_list(struct(range_no, place, piece))).piece, {literal(separator)})"
