"""Read each source's input files and quarantine unreadable data."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import astuple, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelyard.errors import LoadError
from reelyard.filesystem import FileSystem
from reelyard.operators.columns import with_columns
from reelyard.sinks.quarantine import Quarantine
from reelyard.sources.csv_text import read_csv_text
from reelyard.sources.csv_typed import read_csv_typed
from reelyard.sources.deliveries import (
    FILE_COLUMNS,
    PersistFn,
    Location,
    ParseResult,
    lazily,
)
from reelyard.sources.json_records import read_json_records
from reelyard.sources.tables import METADATA_COLUMNS, RATINGS_LAYOUT
from reelyard.workspace import checkpoint

SOURCE_ORDER = ("arrival", "file_name", "record_no")
MALFORMED_RATINGS = "rating_lines"


@dataclass(frozen=True)
class SourceLocations:
    """The input path of each source: a file, a folder or an archive."""

    infoboxes: str
    metadata: str
    ratings: str

    def require_present(self, spark: SparkSession) -> None:
        """Raise ``LoadError`` if any source location does not exist."""
        for location in astuple(self):
            if FileSystem(spark, location).last_match(location) is None:
                raise LoadError(f"there is no file or folder at {location}")


def infobox_records(
    spark: SparkSession, location: Location, quarantine: Quarantine | None = None
) -> DataFrame:
    """Read scraped infobox records, skipping unreadable files."""
    return _quarantine_rejected(
        partial(read_json_records, spark, location), quarantine, "infobox_files"
    )


def metadata_rows(
    spark: SparkSession, location: Location, quarantine: Quarantine | None = None
) -> DataFrame:
    """Read the catalogue exports as string columns, skipping overlong records."""
    return _quarantine_rejected(
        partial(read_csv_text, spark, location, METADATA_COLUMNS),
        quarantine,
        "metadata_records",
    )


def rating_rows(
    spark: SparkSession, location: Location, quarantine: Quarantine | None = None
) -> DataFrame:
    """Read the rating files as typed rows, skipping malformed lines."""
    return _quarantine_rejected(
        partial(read_csv_typed, spark, location, RATINGS_LAYOUT),
        quarantine,
        MALFORMED_RATINGS,
    )


def with_source_row_id(df: DataFrame) -> DataFrame:
    """Replace the file metadata columns and ``record_no`` with a ``row_id`` struct that sorts in source order."""
    return with_columns(df, row_id=f"struct({', '.join(SOURCE_ORDER)})").drop(
        *FILE_COLUMNS, "record_no"
    )


def _quarantine_rejected(
    read: Callable[[PersistFn], ParseResult], quarantine: Quarantine | None, name: str
) -> DataFrame:
    if quarantine is None:
        return read(lazily).rows
    rows, rejected = read(checkpoint)
    quarantine.put(name, rejected)
    return rows
