"""Reader for dirty multi-line CSV that keeps fields as strings so that nothing is lost before validation.

Spark's CSV reader cannot split multi-line files, number records, or distinguish too few fields from too many,
and it supports only one null token. All of these matter here, so records and fields are extracted with regexes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelyard.functions.sql import (
    bind,
    sql_call,
    literal,
    literals,
    aliased_columns,
    quote_identifier,
)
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

# Strings that export tools write for a missing value.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "<NA>",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Possessive quantifiers keep matching linear and avoid stack overflows, regardless of field length.
_OPEN_QUOTE = r'"(?:[^"]++|"")*+'
_FIELD = rf'(?:{_OPEN_QUOTE}")?+(?:[^,\r\n]++|\r(?!\n|\z))*+'
_RECORD = rf"(?!\r?(?:\n|\z)){_FIELD}(?:,{_FIELD})*+"
_UNFINISHED_LINE = rf'\A(?:(?:{_OPEN_QUOTE}"|(?!"))[^,]*+,)*+{_OPEN_QUOTE}\z'


def read_csv_text(
    spark: SparkSession,
    location: Location,
    columns: Sequence[str],
    hold: PersistFn = lazily,
) -> ParseResult:
    """Read a folder or archive of CSV files with headers into string columns, with a 1-based ``record_no``.

    Fields are matched by name if the header contains all ``columns``, and otherwise by position. Records with
    too few fields are padded with nulls. Those with too many are numbered and rejected, with their raw text
    in one or more rows indexed by ``part``. An unclosed quote is treated as a literal character.
    """
    result = _parse_fields(
        _split_whole_files(read_small_files(spark, location), columns), columns, hold
    )
    lines_df = read_large_file_chunks(spark, location, "\n")
    if lines_df is None:
        return result
    records_df, oversized_lines_df = _reassemble_multiline_records(lines_df)
    oversized_df = concat_into_parts(
        oversized_lines_df, [*FILE_COLUMNS, "record_no"], "\n", "record"
    )
    result = result.union(
        _parse_fields(_with_file_layouts(records_df, columns), columns, hold)
    )
    return ParseResult(result.rows, result.rejected.unionByName(oversized_df))


def _split_whole_files(files_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    split_df = with_column_once(
        files_df, "records", f"regexp_extract_all(file_text, {literal(_RECORD)}, 0)"
    )
    return _with_layout(split_df, "get(records, 0)", columns).selectExpr(
        *FILE_COLUMNS, "width", "places", "posexplode(records) AS (record_no, record)"
    )


def _reassemble_multiline_records(lines_df: DataFrame) -> ParseResult:
    """Group lines into records ending at unquoted line breaks, without scanning any file sequentially.

    Each line is evaluated for both starting states, outside and inside quotes. If both give the same end state,
    the line resets the quote state; otherwise it preserves or toggles it. A line's state therefore follows from
    the last reset and the number of toggles since. Only an unpaired quote can close a field, so no field stays
    open beyond the last line in its file that contains one.
    """
    transitions_df = with_columns(
        lines_df,
        opens=f"piece RLIKE {literal(_UNFINISHED_LINE)}",
        stays_open=f"""'"' || piece RLIKE {literal(_UNFINISHED_LINE)}""",
    )
    toggle_counts_df = aggregate_preceding_chunks(
        transitions_df, "int(opens AND NOT stays_open)", "flips"
    )
    reset_expr = "if(opens = stays_open, struct(range_no, place, int(opens) - nvl(flips, 0) AS base), NULL)"
    last_reset_df = aggregate_preceding_chunks(
        toggle_counts_df, reset_expr, "settled", F.max
    )
    position = "struct(range_no, place)"
    unpaired_quotes_df = lines_df.filter("""contains(replace(piece, '""'), '"')""")
    last_quote_df = unpaired_quotes_df.groupBy(*FILE_COLUMNS).agg(
        *aliased_columns(last_quote=f"max({position})")
    )
    quote_state_df = with_columns(
        skew_aware_join(last_reset_df, last_quote_df, FILE_COLUMNS, "left"),
        quoted=f"pmod(nvl(settled.base, 0) + nvl(flips, 0), 2) = 1 AND {position} <= last_quote",
    )
    record_continues = f"if(quoted, stays_open, opens) AND {position} < last_quote"
    return assemble_records(
        quote_state_df.filter(r"quoted OR piece NOT IN ('', '\r')"),
        f"NOT ({record_continues})",
        "\n",
    )


def _with_file_layouts(assembled_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    records_df = with_columns(
        assembled_df, record=r"regexp_replace(record, '\r\\z', '')"
    )
    layouts_df = _with_layout(
        records_df.filter("record_no = 0"), "record", columns
    ).select(*FILE_COLUMNS, "width", "places")
    return skew_aware_join(records_df, layouts_df, FILE_COLUMNS, "left")


def _with_layout(
    files_df: DataFrame, header_expr: str, columns: Sequence[str]
) -> DataFrame:
    """Add each file's expected field count (``width``) and the field indices of ``columns`` (``places``)."""
    required_names = f"array({literals(columns)})"
    has_all_columns = f"forall({required_names}, name -> array_contains(names, name))"
    return with_columns(
        with_columns(files_df, names=_split_fields_sql(header_expr)),
        width=f"if({has_all_columns}, cardinality(names), {len(columns)})",
        places=f"""if({has_all_columns},
            transform({required_names}, name -> int(array_position(names, name)) - 1), sequence(0, {len(columns) - 1}))""",
    )


def _parse_fields(
    records_df: DataFrame, columns: Sequence[str], hold: PersistFn
) -> ParseResult:
    split_df = with_column_once(
        records_df.filter("record_no > 0"), "fields", _split_fields_sql("record")
    )
    is_valid = "array_size(fields) <= width"
    row_struct = sql_call(
        "struct",
        (
            f"get(cut, places[{index}]) AS {quote_identifier(name)}"
            for index, name in enumerate(columns)
        ),
    )
    result_cols = aliased_columns(
        cells=f"if({is_valid}, {bind('cut', 'fields', row_struct)}, NULL)",
        record=f"if({is_valid}, NULL, record)",
    )
    parsed_df = hold(split_df.select(*FILE_COLUMNS, "record_no", *result_cols))
    return ParseResult(
        rows=parsed_df.filter("record IS NULL").selectExpr(
            *FILE_COLUMNS, "record_no", "inline(array(cells))"
        ),
        rejected=parsed_df.filter("record IS NOT NULL").selectExpr(
            *FILE_COLUMNS, "record_no", "0L AS part", "record"
        ),
    )


def _split_fields_sql(record_expr: str) -> str:
    raw_fields = (
        f"regexp_extract_all(concat(',', {record_expr}), {literal(f',({_FIELD})')}, 1)"
    )
    unquoted_fields = f"""transform({raw_fields}, f -> if(
        startswith(f, '"') AND endswith(f, '"'), replace(substr(f, 2, length(f) - 2), '""', '"'), f))"""
    return f"transform({unquoted_fields}, f -> if(f IN ({literals(NULL_TOKENS)}), NULL, f))"
