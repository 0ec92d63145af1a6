"""Profile all sources in one run and write the results as report tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from reelyard.errors import LoadError
from reelyard.filesystem import FileSystem
from reelyard.functions.sql import literal, literals, aliased_columns
from reelyard.operators.distribution import describe_numeric, histogram
from reelyard.operators.profile import null_profile
from reelyard.operators.records import match_keys_to_lookup, profile_schema
from reelyard.plans import (
    attributes,
    catalogue,
    comparison,
    free_text,
    infobox,
    linkage,
    movies,
)
from reelyard.sources.tables import Tables
from reelyard.workspace import checkpoint, run_concurrently, materialize_to_parquet


def profile_source_nulls(tables: Tables) -> DataFrame:
    """Count the null and non-null values in every column of the catalogue and the ratings log."""
    metadata_profile, ratings_profile = (
        null_profile(table).selectExpr(f"{literal(name)} AS table_name", "*")
        for name, table in (
            ("movie_metadata", tables.metadata()),
            ("movie_ratings", tables.ratings()),
        )
    )
    return metadata_profile.unionByName(ratings_profile)


def write_reports(tables: Tables, output_dir: str) -> DataFrame:
    """Write one Parquet table per ``report`` to a new or empty directory, and return the ``row_count`` of each.

    The sources are parsed and joined once, then the reports run concurrently.
    """
    spark = tables.spark
    if FileSystem(spark, output_dir).last_match(f"{output_dir}/*"):
        raise LoadError(f"{output_dir} is not empty; choose another output folder")
    report_builders = _get_report_builders(tables)

    def write_report(name: str) -> None:
        report_builders[name]().write.parquet(f"{output_dir}/{name}")

    run_concurrently(spark, *(partial(write_report, name) for name in report_builders))
    stored_reports = spark.read.schema(StructType()).parquet(
        *(f"{output_dir}/{name}" for name in report_builders)
    )
    report_rows = stored_reports.select(
        *aliased_columns(
            report="split_part(_metadata.file_path, '/', -2)", is_row="true"
        )
    )
    report_names_expr = f"explode(array({literals(report_builders)}))"
    report_names = spark.range(1, numPartitions=1).select(
        *aliased_columns(report=report_names_expr, is_row="false")
    )
    return (
        report_rows.unionByName(report_names)
        .groupBy("report")
        .agg(*aliased_columns(row_count="count_if(is_row)"))
    )


def _get_report_builders(tables: Tables) -> dict[str, Callable[[], DataFrame]]:
    raw_metadata = tables.metadata()
    ratings = tables.ratings()
    records, cleaned_metadata = run_concurrently(
        tables.spark,
        lambda: checkpoint(tables.records()),
        lambda: materialize_to_parquet(catalogue.clean_metadata(raw_metadata)),
    )
    raw_films = checkpoint(infobox.extract_film_fields(records))
    pairs = materialize_to_parquet(
        movies.match_sources(infobox.parse_raw_fields(raw_films), cleaned_metadata)
    )
    return {
        "stage_row_counts": lambda: linkage.stage_counts(records, raw_metadata),
        "source_agreement": lambda: comparison.measure_source_agreement(pairs),
        "prune_sparse_attributes": lambda: attributes.profile_sparsity(records),
        "attribute_census": lambda: profile_schema(
            records, film_record_count=infobox.IS_FILM
        ),
        "language_named_attributes": lambda: match_keys_to_lookup(
            infobox.filter_film_records(records), tables.languages(), "language_name"
        ),
        "non_string_values": lambda: free_text.find_non_string_values(raw_films),
        "value_shape_census": lambda: free_text.profile_text_patterns(raw_films),
        "money_format_flags": lambda: free_text.flag_money_formats(raw_films),
        "running_time_format_counts": lambda: free_text.count_minutes_formats(
            raw_films
        ),
        "unmatched_formats": lambda: free_text.find_unmatched_texts(raw_films),
        "null_profile": lambda: profile_source_nulls(tables),
        "flag_value_counts": lambda: catalogue.flag_counts(raw_metadata),
        "corrupt_adult_flags": lambda: catalogue.find_corrupt_flags(raw_metadata),
        "validate_metadata": lambda: catalogue.explode_validation_errors(
            catalogue.rejected_rows(raw_metadata)
        ),
        "describe_ratings": lambda: describe_numeric(ratings, "rating"),
        "rating_histogram": lambda: histogram(ratings, "rating"),
        "title_mismatches": lambda: comparison.title_mismatches(pairs),
        "blank_titles": lambda: comparison.blank_titles(pairs),
        "release_date_conflicts": lambda: comparison.date_conflicts(pairs),
        "source_density_grids": lambda: comparison.numeric_density_grids(pairs),
        "release_date_density": lambda: comparison.date_density_grid(pairs),
        "language_value_counts": lambda: comparison.count_language_values(
            raw_films, cleaned_metadata
        ),
        "language_coverage": lambda: comparison.language_coverage(
            raw_films, cleaned_metadata
        ),
        "compare_production_companies": lambda: comparison.production_companies(pairs),
        "constant_columns": lambda: comparison.flag_constant_columns(pairs),
    }
