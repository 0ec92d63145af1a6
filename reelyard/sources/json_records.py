"""Parse JSON objects with varying keys into record DataFrames. Keys are data, not schema, so any key is safe."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from reelyard.functions.sql import literal, aliased_columns, quote_identifier
from reelyard.functions.text import count_occurrences
from reelyard.functions.values import ATTRS_TYPE, as_attrs, mark_strings
from reelyard.operators.columns import with_columns, with_column_once
from reelyard.operators.joins import skew_aware_join
from reelyard.sources.deliveries import (
    FILE_COLUMNS,
    PersistFn,
    Location,
    ParseResult,
    read_large_file_chunks,
    lazily,
    read_small_files,
)
from reelyard.sources.large_files import (
    aggregate_preceding_chunks,
    concat_into_parts,
    assemble_records,
)
from reelyard.workspace import materialize_to_parquet

_STRICT_JSON = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
_ESCAPE = r"\\."
_STRING = r'"[^"]*+"?'
_END_SENTINEL = uuid4().hex


def parse_records(df: DataFrame, column: str) -> DataFrame:
    """Replace a JSON text column with ``attrs``. Text that is not a JSON object yields an empty record."""
    wrapped_df = with_columns(
        df, _wrapped=_parse_wrapped_json_sql(quote_identifier(column), ATTRS_TYPE)
    )
    attrs_sql = f"coalesce({as_attrs(_unwrap_json_sql('_wrapped'))}, cast(map() AS {ATTRS_TYPE}))"
    return with_column_once(wrapped_df, "attrs", attrs_sql).drop(column, "_wrapped")


def read_json_records(
    spark: SparkSession, location: Location, hold: PersistFn = lazily
) -> ParseResult:
    """Read a directory or archive of JSON array files as one row per object, with a 1-based ``record_no``.

    A file containing anything else, such as truncated JSON, is rejected in full, with its text in one or more
    rows ordered by ``part``.
    """
    result = _parse_whole_files(read_small_files(spark, location), hold)
    chunks = read_large_file_chunks(spark, location, "}")
    return result if chunks is None else result.union(_parse_chunks(chunks))


def _parse_whole_files(files: DataFrame, hold: PersistFn) -> ParseResult:
    wrapped_df = with_columns(
        files, _wrapped=_parse_wrapped_json_sql("file_text", f"array<{ATTRS_TYPE}>")
    )
    objects_sql = _unwrap_json_sql("_wrapped")
    parsed_df = with_column_once(
        wrapped_df,
        "objects",
        f"if(forall({objects_sql}, item -> item IS NOT NULL), {objects_sql}, NULL)",
    )
    parsed_df = hold(
        parsed_df.selectExpr(
            *FILE_COLUMNS,
            "objects",
            "if(objects IS NULL, file_text, NULL) AS file_text",
        )
    )
    exploded_df = parsed_df.selectExpr(
        *FILE_COLUMNS, "posexplode(objects) AS (place, parsed)"
    )
    return ParseResult(
        rows=exploded_df.selectExpr(
            *FILE_COLUMNS, "place + 1 AS record_no", f"{as_attrs('parsed')} AS attrs"
        ),
        rejected=parsed_df.filter("file_text IS NOT NULL").selectExpr(
            *FILE_COLUMNS, "0L AS part", "file_text"
        ),
    )


def _split_top_level_objects(chunks: DataFrame) -> ParseResult:
    """Reassemble chunks split at every closing brace into segments delimited by top-level closing braces."""
    without_escapes = f"regexp_replace(piece, {literal(_ESCAPE)}, '')"
    quote_counts = aggregate_preceding_chunks(
        with_columns(chunks, quotes=count_occurrences(without_escapes, '"')),
        "quotes",
        "quotes_before",
    )
    outside_strings = f"""regexp_replace(if(quotes_before % 2 = 1, '"', '') || {without_escapes}, {literal(_STRING)}, '')"""
    ends_outside_string = "1 - (nvl(quotes_before, 0) + quotes) % 2"
    brace_counts = with_columns(
        quote_counts,
        opened=count_occurrences(outside_strings, "{"),
        closed=ends_outside_string,
    )
    depth_df = aggregate_preceding_chunks(brace_counts, "opened - closed", "depth")
    return assemble_records(depth_df, "closed = 1 AND nvl(depth, 0) + opened <= 1", "}")


def _parse_chunks(chunks: DataFrame) -> ParseResult:
    """Parse the chunks of large JSON files.

    A file is valid if its last segment closes the array and each earlier segment is a delimiter plus an object.
    """
    segments, oversized_chunks = _split_top_level_objects(chunks)
    trimmed_df = with_columns(segments, text=r"btrim(record, ' \t\r\n')").drop("record")
    objects = with_columns(
        trimmed_df,
        _wrapped=_parse_wrapped_json_sql("substr(text, 2) || '}'", ATTRS_TYPE),
    ).select(
        *FILE_COLUMNS,
        *aliased_columns(
            record_no="record_no + 1",
            attrs=f"if(startswith(text, if(record_no = 0, '[', ',')), {as_attrs(_unwrap_json_sql('_wrapped'))}, NULL)",
            closes_array=r"if(record_no = 0, text RLIKE '^\\[\\s*]$', text = ']')",
        ),
    )
    oversized_records = oversized_chunks.selectExpr(
        *FILE_COLUMNS, "record_no + 1 AS record_no"
    ).distinct()
    objects = materialize_to_parquet(
        objects.unionByName(oversized_records, allowMissingColumns=True)
    )
    files = objects.groupBy(*FILE_COLUMNS).agg(
        *aliased_columns(
            readable="max_by(closes_array, record_no) AND count(attrs) = count(*) - 1"
        )
    )
    malformed_files = materialize_to_parquet(
        files.filter("readable IS NOT TRUE").drop("readable")
    )
    records = objects.filter("attrs IS NOT NULL").drop("closes_array")
    # Chunks don't show whether the file ends in a brace, so infer it from the file size, allowing for a byte-order mark.
    ends_in_brace = "total_bytes - file_bytes NOT IN (1, -2)"
    rejected_chunks = skew_aware_join(
        chunks, malformed_files, FILE_COLUMNS, "left_semi"
    )
    return ParseResult(
        rows=skew_aware_join(records, malformed_files, FILE_COLUMNS, "left_anti"),
        rejected=concat_into_parts(
            rejected_chunks, FILE_COLUMNS, "}", "file_text", ends_in_brace
        ),
    )


def _parse_wrapped_json_sql(text_sql: str, sql_type: str) -> str:
    # from_json ignores trailing content after the first value. To detect it, wrap the text as the first member of a
    # two-member object whose second key is a random sentinel that the input cannot predict.
    suffix = literal(f', "{_END_SENTINEL}": null}}')
    return f"""from_json('{{"": ' || {mark_strings(text_sql)} || {suffix}, 'map<string, {sql_type}>', {_STRICT_JSON})"""


def _unwrap_json_sql(wrapped_sql: str) -> str:
    return f"if(map_keys({wrapped_sql}) = array('', '{_END_SENTINEL}'), {wrapped_sql}[''], NULL)"
