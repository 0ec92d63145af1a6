"""Join and reconcile the scraped films with the catalogue to build the movies table.

Columns present in both sources are suffixed with ``_wiki`` (infobox) and ``_kaggle`` (catalogue).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from reelyard.operators.columns import (
    drop_columns,
    fill_nulls,
    fill_zero_from,
    rename_columns,
    select_columns,
)
from reelyard.operators.dedup import dedup_keep_first
from reelyard.operators.filters import date_conflict, drop_where, filter_not_null
from reelyard.operators.joins import join_with_suffixes, left_enrich

# A recent film's page that links to a much older catalogue film is a false match.
BAD_MATCH_RULE = {
    "recent": "release_date_wiki",
    "after": dt.date(2005, 1, 1),
    "old": "release_date_kaggle",
    "before": dt.date(1955, 1, 1),
}

# The catalogue is more reliable: superseded infobox columns are dropped, and fallbacks apply only where it has 0.
SUPERSEDED_COLUMNS = (
    "title_wiki",
    "release_date_wiki",
    "languages",
    "production_companies_wiki",
)
FALLBACK_COLUMNS = {
    "runtime": "running_time",
    "budget_kaggle": "budget_wiki",
    "revenue": "box_office",
}
COLUMN_RENAMES = {
    "id": "kaggle_id",
    "url": "wikipedia_url",
    **{
        f"{name}_kaggle": name
        for name in ("title", "budget", "release_date", "production_companies")
    },
}

# The columns of the movies table, in order.
COLUMNS = (
    "imdb_id",
    "kaggle_id",
    "title",
    "original_title",
    "tagline",
    "belongs_to_collection",
    "wikipedia_url",
    "imdb_link",
    "runtime",
    "budget",
    "revenue",
    "release_date",
    "popularity",
    "vote_average",
    "vote_count",
    "genres",
    "original_language",
    "overview",
    "spoken_languages",
    "country",
    "production_companies",
    "production_countries",
    "distributor",
    "producers",
    "director",
    "starring",
    "cinematography",
    "editors",
    "writers",
    "composers",
    "based_on",
)


def match_sources(
    films: DataFrame, catalogue: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join the catalogue to the films on ``imdb_id``, returning one row per matched pair.

    Films are unique by ID, so the result never has more rows than the catalogue. With ``how="left"``,
    unmatched catalogue rows are kept.
    """
    return join_with_suffixes(catalogue, films, "imdb_id", ("_kaggle", "_wiki"), how)


def filter_valid_matches(pairs: DataFrame) -> DataFrame:
    """Drop pairs whose release dates indicate a false match."""
    return drop_where(pairs, date_conflict(**BAD_MATCH_RULE))


def reconcile(pairs: DataFrame) -> DataFrame:
    """Resolve the overlapping fields of valid matches, preserving source row IDs and other columns."""
    reconciled = fill_zero_from(
        drop_columns(filter_valid_matches(pairs), SUPERSEDED_COLUMNS), FALLBACK_COLUMNS
    )
    return rename_columns(reconciled, COLUMN_RENAMES)


def build_movies(films: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Build the movies table. Duplicate catalogue rows are preserved."""
    return select_columns(reconcile(match_sources(films, catalogue)), COLUMNS)


def distinct_movies(pairs: DataFrame) -> DataFrame:
    """Return one movie per ``kaggle_id``, keeping the first catalogue row, to avoid double-counting ratings."""
    movies_with_id = filter_not_null(reconcile(pairs), "kaggle_id")
    return select_columns(
        dedup_keep_first(movies_with_id, ["kaggle_id"], ["row_id_kaggle"]), COLUMNS
    )


def movies_with_ratings(
    movies: DataFrame, rating_counts: DataFrame, fill: bool = True
) -> DataFrame:
    """Left join rating counts onto movies. Missing counts are 0, or null if ``fill`` is false."""
    enriched = left_enrich(movies, rating_counts, "kaggle_id", "movie_id")
    return (
        fill_nulls(
            enriched, 0, [name for name in rating_counts.columns if name != "movie_id"]
        )
        if fill
        else enriched
    )
