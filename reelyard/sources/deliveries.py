"""Read delivered files from a directory of raw files or from an archive that stores one whole file per row.

A location ending in ``.parquet`` is an archive. In both cases, each file has these metadata columns:

* ``file_id``: unique within the location. For a directory, a hash of the file name.
* ``file_name``: stable across redeliveries. For a directory, the file's relative path.
* ``arrival``: arrival order, with ties broken by name. For a directory, the modification time in milliseconds.
* ``exported_at``: when the file was written.

In a directory, zero-byte files have null ``arrival`` and ``exported_at``, and a leading byte-order mark is skipped.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelyard.filesystem import FileSystem, list_input_files
from reelyard.functions.dates import utc_timestamp
from reelyard.functions.sql import literal, aliased_columns
from reelyard.operators.columns import with_columns
from reelyard.operators.joins import skew_aware_join
from reelyard.sources.parquet import (
    Arrivals,
    Source,
    path_to_glob,
    read_for_parsing,
    read_parquet,
)
from reelyard.workspace import materialize_to_parquet

ARCHIVE_SCHEMA = (
    "file_id bigint, file_name string, exported_at timestamp_ntz, file_text string"
)
FILE_COLUMNS = ("file_id", "file_name", "arrival", "exported_at")
# An overwritten file keeps its file_id but gets a new arrival value.
FILE_VERSION = ("file_id", "arrival")
LARGE_FILE_BYTES = 16 * 1024 * 1024


class ParseResult(NamedTuple):
    """A reader's valid rows and the rejected input to quarantine."""

    rows: DataFrame
    rejected: DataFrame

    def union(self, other: ParseResult) -> ParseResult:
        """Union the valid rows and the rejected rows of two results by column name."""
        return ParseResult(
            self.rows.unionByName(other.rows), self.rejected.unionByName(other.rejected)
        )


@dataclass(frozen=True)
class FileSelection:
    """A location restricted to ``files``, a subset of the rows returned by ``list_files``."""

    location: str
    files: DataFrame


Location = str | FileSelection
PersistFn = Callable[[DataFrame], DataFrame]
"""Hook to persist parsed input before it is split into valid and rejected rows, so it is parsed only once."""


def lazily(parsed: DataFrame) -> DataFrame:
    """Return the input without persisting it, for callers that only need the valid rows."""
    return parsed


def list_files(spark: SparkSession, location: str) -> DataFrame:
    """Return one metadata row per file without reading file contents."""
    if is_archive(location):
        return with_columns(
            read_parquet(spark, location, ARCHIVE_SCHEMA), arrival="file_id"
        ).select(*FILE_COLUMNS)
    return _with_file_metadata(_list_folder(spark, location), location).unionByName(
        list_empty_files(spark, location)
    )


def list_empty_files(spark: SparkSession, location: Location) -> DataFrame:
    """Return the zero-byte files in a directory, which Spark lists but never scans."""
    listing = _list_folder(spark, location)
    all_names = list_input_files(listing).select(
        *aliased_columns(file_name=_relative_path_sql(spark, location, "path"))
    )
    empty_files = all_names.join(
        _with_file_metadata(listing, _path(location)), "file_name", "left_anti"
    )
    metadata_df = with_columns(
        empty_files,
        file_id=_file_id_sql("file_name"),
        arrival="bigint(NULL)",
        exported_at="NULL::timestamp_ntz",
    )
    return _filter_selected_files(metadata_df.select(*FILE_COLUMNS), location)


def read_small_files(spark: SparkSession, location: Location) -> DataFrame:
    """Return one row with ``file_text`` per file that fits in a single task. All archived files count as small."""
    if is_archive(location):
        return _read_archive(spark, location)
    text_df = spark.read.text(
        _path(location), wholetext=True, recursiveFileLookup=True
    ).filter(f"NOT {_is_large_file_sql()}")
    without_bom = r"if(startswith(value, '\ufeff'), substr(value, 2), value)"
    return _with_file_metadata(text_df, location, file_text=without_bom).union(
        with_columns(list_empty_files(spark, location), file_text="''")
    )


def read_large_file_chunks(
    spark: SparkSession, location: Location, separator: str
) -> DataFrame | None:
    """Split large files on ``separator``, or return None if there are no large files.

    ``range_no`` and then ``place`` give the order of chunks within a file.
    """
    if (
        is_archive(location)
        or _with_file_metadata(
            _list_folder(spark, location).filter(_is_large_file_sql()), location
        ).isEmpty()
    ):
        return None
    chunks = spark.read.text(
        _path(location), lineSep=separator, recursiveFileLookup=True
    ).filter(_is_large_file_sql())
    position_columns = {
        "range_no": "_metadata.file_block_start",
        "place": "monotonically_increasing_id()",
    }
    return materialize_to_parquet(
        _with_file_metadata(
            chunks,
            location,
            **position_columns,
            file_bytes="_metadata.file_size",
            piece="value",
        )
    )


def read_file_lines(source: Source, location: Location, header: str) -> DataFrame:
    """Return one row per ``line`` of each file, including the header. Large files are split across tasks."""
    if is_archive(location):
        lines = _read_archive(source, location).selectExpr(
            *FILE_COLUMNS,
            r"posexplode(split(replace(file_text, '\r\n', '\n'), '\n')) AS (place, line)",
        )
        return lines.selectExpr(
            *FILE_COLUMNS, f"if(place = 0, {literal(header)}, line) AS line"
        )
    path = _path(location)
    if isinstance(source, Arrivals) and not FileSystem(source.spark, path).is_folder(
        path
    ):
        path = path_to_glob(path)
    without_cr = r"if(endswith(value, '\r'), left(value, length(value) - 1), value)"
    return _with_file_metadata(
        source.read.text(path, lineSep="\n", recursiveFileLookup=True),
        location,
        line=without_cr,
    )


def is_archive(location: Location) -> bool:
    """Return whether the location is a Parquet table that stores files as rows."""
    return _path(location).rstrip("/").endswith(".parquet")


def _read_archive(source: Source, location: Location) -> DataFrame:
    files = with_columns(
        read_for_parsing(source, _path(location), ARCHIVE_SCHEMA, "file_id"),
        arrival="file_id",
    )
    return _filter_selected_files(
        _skip_older_files(files, location, "file_id >= {}"), location
    )


def _with_file_metadata(df: DataFrame, location: Location, **content: str) -> DataFrame:
    """Select ``FILE_COLUMNS`` and the ``content`` expressions from a directory scan."""
    name_sql = _relative_path_sql(df.sparkSession, location, "_metadata.file_path")
    modified_sql = "_metadata.file_modification_time"
    time_columns = {
        "arrival": f"unix_millis({modified_sql})",
        "exported_at": utc_timestamp(f"unix_seconds({modified_sql})"),
    }
    recent_df = _skip_older_files(
        df, location, modified_sql + " >= timestamp_millis({})"
    )
    return _filter_selected_files(
        recent_df.select(
            *aliased_columns(
                file_id=_file_id_sql(name_sql),
                file_name=name_sql,
                **time_columns,
                **content,
            )
        ),
        location,
    )


def _skip_older_files(
    df: DataFrame, location: Location, predicate_template: str
) -> DataFrame:
    """Prune files that arrived before the earliest selected file, so Spark never opens them."""
    if isinstance(location, str):
        return df
    min_arrival = location.files.agg(F.min("arrival")).first()[0]
    return df.filter(
        "false" if min_arrival is None else predicate_template.format(min_arrival)
    )


def _filter_selected_files(files: DataFrame, location: Location) -> DataFrame:
    if isinstance(location, str):
        return files
    return skew_aware_join(
        files, location.files.select(*FILE_VERSION), FILE_VERSION, "left_semi"
    )


def _relative_path_sql(spark: SparkSession, location: Location, uri_sql: str) -> str:
    depth = FileSystem(spark, _path(location)).folder_depth(_path(location))
    relative_path = (
        f"regexp_replace({uri_sql}, '^[^/]*(?://[^/]*)?(?:/[^/]+){{{depth}}}/', '')"
    )
    return f"url_decode(replace({relative_path}, '+', '%2B'))"


def _file_id_sql(name_sql: str) -> str:
    return f"shiftrightunsigned(xxhash64({name_sql}), 1)"


def _list_folder(spark: SparkSession, location: Location) -> DataFrame:
    return spark.read.load(
        _path(location), format="binaryFile", recursiveFileLookup=True
    )


def _is_large_file_sql() -> str:
    return f"(_metadata.file_size > {LARGE_FILE_BYTES})"


def _path(location: Location) -> str:
    return location if isinstance(location, str) else location.location
