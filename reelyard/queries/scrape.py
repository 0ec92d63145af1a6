"""Jobs that profile and clean the scraped infobox records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reelyard.filesystem import require_unused_paths
from reelyard.functions import values
from reelyard.functions.sql import aliased_columns
from reelyard.operators.dedup import dedup_with_counts
from reelyard.operators.ordering import drop_last_rows, first_rows
from reelyard.operators.records import (
    match_keys_to_lookup,
    records_to_table,
    profile_schema,
)
from reelyard.plans import attributes, deliveries, infobox
from reelyard.sources.tables import Tables
from reelyard.workspace import new_temp_path


def first_records(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return the first ``n`` scraped records in source order."""
    return first_rows(Tables(spark, data_dir).raw_records(), n, "row_id")


def records_but_last(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return all scraped records except the last ``n`` in source order."""
    return drop_last_rows(Tables(spark, data_dir).raw_records(), n, "row_id")


def widen_raw_records(
    spark: SparkSession, data_dir: str, names: Sequence[str] | None = None
) -> DataFrame:
    """Flatten records to one string column per attribute, or only those in ``names``. Lists are rendered as JSON."""
    return records_to_table(
        Tables(spark, data_dir).records(), names, values.for_display
    )


def attribute_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the scraped schema by counting all records and film records per attribute and value type."""
    return profile_schema(
        Tables(spark, data_dir).records(), film_record_count=infobox.IS_FILM
    )


def approx_attribute_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each attribute's cardinality, to distinguish identifiers from categorical attributes."""
    return attributes.estimate_cardinality(Tables(spark, data_dir).records())


def attribute_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift in later scrapes: added, removed or changed attributes that static rename rules miss."""
    tables = Tables(spark, data_dir)
    return attributes.detect_schema_drift(
        tables.records(),
        deliveries.infobox_records(spark, tables.delivered("infobox_files")),
    )


def suggest_synonym_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest likely synonyms of more common attributes, to keep the rename rules up to date with new scrapes."""
    tables = Tables(spark, data_dir)
    new_records = deliveries.infobox_records(spark, tables.delivered("infobox_files"))
    return attributes.suggest_synonyms(
        tables.records().select("attrs").union(new_records.select("attrs"))
    )


def select_film_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the film records: those with a director, an IMDb link and no episodes."""
    films = infobox.filter_film_records(Tables(spark, data_dir).records())
    return films.select(
        "row_id",
        *aliased_columns(
            url=infobox.URL, title=infobox.TITLE, attribute_count="cardinality(attrs)"
        ),
    )


def films_with_attribute(
    spark: SparkSession, data_dir: str, attribute: str = "Arabic"
) -> DataFrame:
    """Return the URLs of film pages where ``attribute`` has a value, to help interpret rare attributes."""
    films = infobox.filter_film_records(Tables(spark, data_dir).records())
    return films.filter(values.has_value(values.attribute(attribute))).select(
        "row_id", *aliased_columns(url=infobox.URL)
    )


def language_named_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return film attributes named after a language, which likely hold alternate titles."""
    tables = Tables(spark, data_dir)
    return match_keys_to_lookup(
        infobox.filter_film_records(tables.records()),
        tables.languages(),
        "language_name",
    )


def fold_alternate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate each film record's alternate titles into an ``alt_titles`` map and return its entries."""
    return attributes.alternate_titles(Tables(spark, data_dir).records())


def merge_synonym_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film record's attributes under their canonical names, with their text and original name."""
    return attributes.merged_attributes(Tables(spark, data_dir).records())


def overwritten_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values dropped when merging synonyms, such as a screenwriter overwritten by a story credit."""
    return attributes.overwritten_synonyms(Tables(spark, data_dir).records())


def dedup_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate film records by IMDb ID, returning the first record and the record count for each ID."""
    films = infobox.filter_film_records(Tables(spark, data_dir).records())
    pages = films.select(
        "row_id",
        *aliased_columns(imdb_id=infobox.IMDB_ID, url=infobox.URL, title=infobox.TITLE),
    )
    return dedup_with_counts(pages, ["imdb_id"], "row_id").select(
        *pages.columns, "copies"
    )


def prune_sparse_attributes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each canonical attribute's nulls and whether it is retained. Write retained ones to ``dense_films``."""
    path = f"{output_dir or new_temp_path(spark, 'pruned')}/dense_films"
    require_unused_paths(spark, path)
    return attributes.profile_sparsity(Tables(spark, data_dir).records(), path)


def dense_film_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per film, with a string column for each canonical attribute present in over 10% of films."""
    return infobox.build_film_table(
        Tables(spark, data_dir).records(), cell=values.for_display
    )


def clean_infobox_films(
    spark: SparkSession,
    data_dir: str,
    rules: infobox.MoneyRules = infobox.MoneyRules(),
    alt_titles: bool = False,
) -> DataFrame:
    """Return one typed row per film, with canonical attribute names and parsed amounts, dates and durations."""
    return infobox.clean_films(Tables(spark, data_dir).records(), rules, alt_titles)
