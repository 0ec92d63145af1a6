"""Readers, schemas and delivery file layouts for the source tables in a data directory."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reelyard.filesystem import FileSystem
from reelyard.sources.csv_typed import CsvLayout
from reelyard.sources.json_records import parse_records
from reelyard.sources.parquet import Arrivals, read_for_parsing, read_parquet

METADATA_COLUMNS = (
    "adult",
    "belongs_to_collection",
    "budget",
    "genres",
    "id",
    "imdb_id",
    "original_language",
    "original_title",
    "overview",
    "popularity",
    "production_companies",
    "production_countries",
    "release_date",
    "revenue",
    "runtime",
    "spoken_languages",
    "tagline",
    "title",
    "video",
    "vote_average",
    "vote_count",
)
RATINGS_LAYOUT = CsvLayout(
    header="userId,movieId,rating,timestamp",
    types={
        "user_id": "bigint",
        "movie_id": "bigint",
        "rating": "double",
        "epoch_seconds": "bigint",
    },
)

RECORDS_SCHEMA = "row_id bigint, attrs_json string"
METADATA_SCHEMA = ", ".join(
    ["row_id bigint", *(f"{name} string" for name in METADATA_COLUMNS)]
)
RATINGS_SCHEMA = ", ".join(
    f"{name} {sql_type}" for name, sql_type in RATINGS_LAYOUT.types.items()
)
LANGUAGES_SCHEMA = "language_code string, language_name string"


@dataclass(frozen=True)
class Tables:
    """Source tables stored under ``folder`` as ``<name>.parquet``, each a single file or a directory."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def delivered(self, name: str) -> str:
        """Return the path of a source's incremental deliveries: its raw directory if present, else its archive."""
        raw_dir = f"{self.folder.rstrip('/')}/{name}"
        return (
            raw_dir
            if FileSystem(self.spark, raw_dir).exists(raw_dir)
            else self.path(name)
        )

    def raw_records(self) -> DataFrame:
        """Read the scraped pages as JSON text. ``row_id`` gives their source order."""
        return read_parquet(self.spark, self.path("infobox_records"), RECORDS_SCHEMA)

    def records(self, stream_source: Arrivals | None = None) -> DataFrame:
        """Read the scraped pages as parsed records, streaming the table's files if ``stream_source`` is given."""
        pages = read_for_parsing(
            stream_source or self.spark,
            self.path("infobox_records"),
            RECORDS_SCHEMA,
            "row_id",
        )
        return parse_records(pages, "attrs_json")

    def metadata(self) -> DataFrame:
        """Read the catalogue with its metadata fields as unparsed strings."""
        return read_parquet(self.spark, self.path("movie_metadata"), METADATA_SCHEMA)

    def ratings(self, stream_source: Arrivals | None = None) -> DataFrame:
        """Read the ratings log, streaming the table's files if ``stream_source`` is given."""
        return read_parquet(
            stream_source or self.spark, self.path("movie_ratings"), RATINGS_SCHEMA
        )

    def languages(self) -> DataFrame:
        """Read the lookup table of language codes and names."""
        return read_parquet(self.spark, self.path("language_names"), LANGUAGES_SCHEMA)
