"""Transform scraped encyclopedia infoboxes into one typed row per film."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from reelyard.errors import MissingColumnError
from reelyard.functions import dates, durations, money, values
from reelyard.functions.sql import literals
from reelyard.functions.text import extract_match_or_null
from reelyard.operators.columns import with_columns, prune_sparse_columns
from reelyard.operators.dedup import dedup_keep_first
from reelyard.operators.records import (
    profile_attribute_nulls,
    filter_by_keys,
    nest_attributes,
    merge_synonyms,
    get_synonym_precedence,
    records_to_table,
)
from reelyard.workspace import checkpoint

# A page describes a film if it has a director and an IMDb link but no episode count.
LINKED_PAGE_FILTER = {"any_of": ("Director", "Directed by"), "all_of": ("imdb_link",)}
FILM_PAGE_FILTER = {**LINKED_PAGE_FILTER, "none_of": ("No. of episodes",)}
IMDB_ID_PATTERN = r"tt\d{7}"
MAX_NULL_FRACTION = 0.9

# Attributes that hold an alternate title for the film.
ALTERNATE_TITLES = (
    "Also known as",
    "Arabic",
    "Cantonese",
    "Chinese",
    "French",
    "Hangul",
    "Hebrew",
    "Hepburn",
    "Japanese",
    "Literally",
    "Mandarin",
    "McCune–Reischauer",
    "Original title",
    "Polish",
    "Revised Romanization",
    "Romanized",
    "Russian",
    "Simplified",
    "Traditional",
    "Yiddish",
)

# Canonical attribute names mapped to their synonyms, highest precedence first.
SYNONYMS = {
    "Composer(s)": ("Theme music composer", "Music by"),
    "Country": ("Country of origin",),
    "Director": ("Directed by",),
    "Distributor": ("Distributed by",),
    "Editor(s)": ("Edited by",),
    "Producer(s)": ("Producer", "Produced by"),
    "Production company(s)": ("Productioncompany ", "Productioncompanies "),
    "Release date": ("Released", "Release Date", "Original release"),
    "Running time": ("Length",),
    "Writer(s)": (
        "Written by",
        "Story by",
        "Screenplay by",
        "Screen story by",
        "Adaptation by",
    ),
}

# Output columns mapped to their canonical source attributes.
STRING_FIELDS = {"url": "url", "imdb_link": "imdb_link", "title": "title"}
FREE_TEXT_FIELDS = {
    "box_office": "Box office",
    "budget": "Budget",
    "release_date": "Release date",
    "running_time": "Running time",
}
LIST_FIELDS = {
    "languages": "Language",
    "production_companies": "Production company(s)",
    "country": "Country",
    "distributor": "Distributor",
    "producers": "Producer(s)",
    "director": "Director",
    "starring": "Starring",
    "cinematography": "Cinematography",
    "editors": "Editor(s)",
    "writers": "Writer(s)",
    "composers": "Composer(s)",
    "based_on": "Based on",
}
FIELDS = {**STRING_FIELDS, **FREE_TEXT_FIELDS, **LIST_FIELDS}

IS_FILM = values.has_attributes(**FILM_PAGE_FILTER)
IMDB_ID = extract_match_or_null(
    values.as_string(values.attribute("imdb_link")), IMDB_ID_PATTERN
)
URL = values.as_string(values.attribute("url"))
TITLE = values.as_string(values.attribute("title"))


@dataclass(frozen=True)
class MoneyRules:
    """Optional cleaning rules for monetary amounts.

    Budget ranges always resolve to their upper bound, and ``box_office_ranges`` does the same for box office.
    ``budget_citations`` strips citation markers from budgets before parsing.
    """

    box_office_ranges: bool = False
    budget_citations: bool = False

    def box_office(self, text: str) -> str:
        """Return a SQL expression that parses box office text into dollars."""
        return money.dollars(
            money.upper_bound(text) if self.box_office_ranges else text
        )

    def budget(self, text: str) -> str:
        """Return a SQL expression that parses budget text into dollars."""
        collapsed = money.upper_bound(text)
        return money.dollars(
            money.without_citations(collapsed) if self.budget_citations else collapsed
        )


def filter_film_records(records: DataFrame) -> DataFrame:
    """Keep the records that describe films, excluding series, people and books."""
    return filter_by_keys(records, **FILM_PAGE_FILTER)


def deduplicate_films(films: DataFrame) -> DataFrame:
    """Keep the first row per ``imdb_id``. All rows with a null ID are treated as one film."""
    return dedup_keep_first(films, ["imdb_id"], ["row_id"])


def extract_raw_fields(records: DataFrame) -> DataFrame:
    """Extract each record's IMDb ID and raw field values into columns, resolving synonyms.

    Using columns instead of the map lets a query parse and shuffle only the fields it needs.
    """
    field_exprs = {
        column: values.or_null(
            values.attribute(*get_synonym_precedence(SYNONYMS, name))
        )
        for column, name in FIELDS.items()
    }
    return with_columns(records, imdb_id=IMDB_ID, **field_exprs).drop("attrs")


def extract_film_fields(records: DataFrame) -> DataFrame:
    """Extract the raw fields of the film records, deduplicated by ``imdb_id``."""
    return deduplicate_films(extract_raw_fields(filter_film_records(records)))


def parse_raw_fields(
    raw_films: DataFrame, rules: MoneyRules = MoneyRules()
) -> DataFrame:
    """Parse the raw fields into typed columns."""
    return with_columns(
        raw_films,
        **{name: values.as_string(name) for name in STRING_FIELDS},
        **{name: values.as_strings(name) for name in LIST_FIELDS},
        box_office=rules.box_office(values.as_text("box_office")),
        budget=rules.budget(values.as_text("budget")),
        release_date=dates.first_date(values.as_text("release_date")),
        running_time=durations.minutes(values.as_text_or_empty("running_time")),
    )


def parse_films(records: DataFrame) -> DataFrame:
    """Parse films like ``clean_films`` but skip the sparsity check, for reports that must also run on sparse data."""
    return parse_raw_fields(extract_film_fields(records))


def normalize_film_records(records: DataFrame) -> DataFrame:
    """Filter to film records, add ``imdb_id``, nest alternate titles in one map and merge synonyms."""
    films = with_columns(filter_film_records(records), imdb_id=IMDB_ID)
    return merge_synonyms(
        nest_attributes(films, ALTERNATE_TITLES, "alt_titles"), SYNONYMS
    )


def pivot_dense_attributes(
    films: DataFrame,
    null_profile: DataFrame,
    cell: Callable[[str], str] = values.or_null,
) -> DataFrame:
    """Pivot normalized films to one column per attribute marked ``kept`` by ``profile_attribute_nulls``.

    Collecting the kept names is safe: at the default threshold there are at most ten times as many as an
    average record has attributes. Required attributes sort first so they take precedence in name collisions.
    """
    dense_attributes = [
        row.attribute
        for row in null_profile.filter("kept AND attribute != 'imdb_id'").collect()
    ]
    return records_to_table(
        films,
        sorted(dense_attributes, key=lambda name: (name not in FIELDS.values(), name)),
        cell,
    )


def build_film_table(
    records: DataFrame,
    max_null_fraction: float = MAX_NULL_FRACTION,
    cell: Callable[[str], str] = values.or_null,
) -> DataFrame:
    """Build a table with one row per film and one column per canonical attribute, dropping sparse attributes."""
    films = checkpoint(deduplicate_films(normalize_film_records(records)))
    return pivot_dense_attributes(
        films, profile_attribute_nulls(films, max_null_fraction), cell
    )


def extract_validated_fields(records: DataFrame) -> DataFrame:
    """Extract and checkpoint each distinct film's raw fields. Raise ``MissingColumnError`` listing any that are too sparse."""
    raw_films = checkpoint(extract_film_fields(records))
    dense_columns = prune_sparse_columns(
        raw_films.select(*FIELDS), MAX_NULL_FRACTION
    ).columns
    sparse_attributes = [
        name for column, name in FIELDS.items() if column not in dense_columns
    ]
    if sparse_attributes and not raw_films.isEmpty():
        raise MissingColumnError(
            f"needed attributes are null in nearly all films: {', '.join(map(repr, sparse_attributes))}"
        )
    return raw_films


def clean_films(
    records: DataFrame, rules: MoneyRules = MoneyRules(), alt_titles: bool = False
) -> DataFrame:
    """Return one typed row per film, failing if any field is too sparse. ``alt_titles`` adds a map of alternate titles."""
    if alt_titles:
        raw_titles_expr = f"map_filter(attrs, (name, value) -> name IN ({literals(ALTERNATE_TITLES)}))"
        titles_expr = f"transform_values({raw_titles_expr}, (name, value) -> {values.as_strings('value')})"
        records = with_columns(records, alt_titles=titles_expr)
    return parse_raw_fields(extract_validated_fields(records), rules)
