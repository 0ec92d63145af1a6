"""Reader for large, unquoted numeric CSV files, parsed line by line against a declared schema."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reelyard.functions import casts
from reelyard.functions.sql import (
    sql_call,
    every,
    literal,
    aliased_columns,
    quote_identifier,
)
from reelyard.operators.columns import with_columns, with_column_once
from reelyard.operators.validation import Types
from reelyard.sources.deliveries import (
    FILE_COLUMNS,
    PersistFn,
    Location,
    ParseResult,
    read_file_lines,
    lazily,
)


@dataclass(frozen=True)
class CsvLayout:
    """A file's expected header line and the column name and type of each field, in order."""

    header: str
    types: Types


def parse_typed_lines(lines_df: DataFrame, layout: CsvLayout) -> DataFrame:
    """Parse each non-empty ``line`` with only valid or empty fields into a ``typed`` struct. Leave the rest unparsed."""
    line_pattern = (
        r"\A"
        + ",".join(
            f" *+(?:{casts.TYPE_PATTERNS[dtype]})? *+"
            for dtype in layout.types.values()
        )
        + r"\z"
    )
    fields_expr = f"if(line != '' AND line RLIKE {literal(line_pattern)}, split(replace(line, ' '), ','), NULL)"
    struct_args, range_checks = [], []
    for index, (name, dtype) in enumerate(layout.types.items()):
        raw_field = f"get(_fields, {index})"
        struct_args.append(
            f"{literal(name)}, if({raw_field} = '', NULL, {casts.convert(raw_field, dtype)})"
        )
        range_checks.append(
            f"{casts.is_in_range(f'_row.{quote_identifier(name)}', dtype)} OR {raw_field} = ''"
        )

    converted_df = with_columns(
        with_columns(lines_df, _fields=fields_expr),
        _row=sql_call("named_struct", struct_args),
    )
    typed_df = with_column_once(
        converted_df, "typed", f"if({every(range_checks)}, _row, NULL)"
    )
    return with_columns(typed_df, line="if(typed IS NULL, line, NULL)").drop(
        "_fields", "_row"
    )


def split_typed_lines(typed_df: DataFrame, layout: CsvLayout) -> ParseResult:
    """Separate valid rows from malformed lines, counting identical malformed lines per file in ``copies``.

    One header per file is expected; any additional header is treated as malformed.
    """
    malformed_groups = typed_df.filter("line != ''").groupBy(*FILE_COLUMNS, "line")
    counts_df = malformed_groups.agg(
        *aliased_columns(copies=f"count(*) - int(line = {literal(layout.header)})")
    )
    return ParseResult(
        rows=typed_df.filter("typed IS NOT NULL").select(*FILE_COLUMNS, "typed.*"),
        rejected=counts_df.filter("copies > 0"),
    )


def read_csv_typed(
    spark: SparkSession, location: Location, layout: CsvLayout, hold: PersistFn = lazily
) -> ParseResult:
    """Read a folder or archive of numeric CSV files."""
    return split_typed_lines(
        hold(
            parse_typed_lines(read_file_lines(spark, location, layout.header), layout)
        ),
        layout,
    )
