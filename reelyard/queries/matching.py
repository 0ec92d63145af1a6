"""Jobs that join and compare the two film sources and build the movies table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelyard.filesystem import require_unused_paths
from reelyard.plans import comparison, infobox, link_tables, linkage, movies, ratings
from reelyard.plans.infobox import MoneyRules
from reelyard.queries._inputs import Inputs
from reelyard.workspace import new_temp_path


def match_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join scraped films to catalogue rows on IMDb ID and return their overlapping fields side by side."""
    return comparison.select_comparison_columns(Inputs(spark, data_dir).pairs())


def build_movies(
    spark: SparkSession, data_dir: str, rules: MoneyRules = MoneyRules()
) -> DataFrame:
    """Build the 31-column movies table from valid matches, filling missing catalogue numbers from the infoboxes."""
    return Inputs(spark, data_dir).movies_table(rules)


def movies_with_ratings(
    spark: SparkSession,
    data_dir: str,
    rules: MoneyRules = MoneyRules(),
    fill: bool = True,
) -> DataFrame:
    """Return the movies table with counts per rating value. Missing counts are 0 if ``fill`` is set, else null."""
    inputs = Inputs(spark, data_dir)
    return movies.movies_with_ratings(
        inputs.movies_table(rules), ratings.rating_counts(inputs.ratings()), fill
    )


def movies_to_link_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each film's genres, companies, countries, languages and collection to a lookup and a link table."""
    output_path = output_dir or new_temp_path(spark, "links")
    require_unused_paths(
        spark,
        f"{output_path}/{link_tables.LOOKUP_TABLE}",
        f"{output_path}/{link_tables.LINK_TABLE}",
    )
    return link_tables.write_link_tables(
        Inputs(spark, data_dir).distinct_movies(), output_path
    )


def money_rule_impact(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: MoneyRules = MoneyRules(box_office_ranges=True, budget_citations=True),
) -> DataFrame:
    """Write ``movies`` using the optional money rules, and return the amounts those rules add, drop or change."""
    inputs = Inputs(spark, data_dir)
    path = f"{output_dir or new_temp_path(spark, 'money')}/movies"
    require_unused_paths(spark, path)
    raw_fields = infobox.extract_validated_fields(inputs.records())
    movies.build_movies(
        infobox.parse_raw_fields(raw_fields, rules), inputs.catalogue()
    ).write.parquet(path)
    return comparison.diff_money_rules(raw_fields, inputs.catalogue(), rules)


def compare_production_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the sources' production companies and measure their agreement, to decide which source to keep."""
    return comparison.production_companies(Inputs(spark, data_dir).pairs())


def spot_check_matches(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Return a reproducible random sample of three matches for manual review of title, runtime and revenue."""
    return comparison.sample_spot_checks(Inputs(spark, data_dir).pairs(), seed)


def title_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matches whose titles differ between the sources. A missing title counts as a mismatch."""
    return comparison.title_mismatches(Inputs(spark, data_dir).pairs())


def blank_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matches with a blank catalogue title, which would have no title in the movies table."""
    return comparison.blank_titles(Inputs(spark, data_dir).pairs())


def release_date_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return false matches, where a recent film's page links to a much older catalogue film."""
    return comparison.date_conflicts(Inputs(spark, data_dir).pairs())


def source_density_grids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the sources' runtimes, budgets and revenues using 2D histograms in place of scatter plots."""
    return comparison.numeric_density_grids(Inputs(spark, data_dir).pairs())


def takings_below_billion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue from both sources, excluding the few outliers that would distort a scatter plot's scale."""
    return comparison.revenue_without_outliers(Inputs(spark, data_dir).pairs())


def release_date_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the sources' release dates using a 2D histogram, to help identify false matches."""
    return comparison.date_density_grid(Inputs(spark, data_dir).pairs())


def source_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure source agreement on runtime, budget and revenue, and count the missing values the infoboxes fill."""
    return comparison.measure_source_agreement(Inputs(spark, data_dir).pairs())


def language_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count movies by scraped language value, including strings, lists and missing values."""
    inputs = Inputs(spark, data_dir)
    return comparison.count_language_values(
        infobox.extract_film_fields(inputs.records()), inputs.catalogue()
    )


def language_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the movies that have a language in each source, to decide which source to keep."""
    inputs = Inputs(spark, data_dir)
    return comparison.language_coverage(
        infobox.extract_film_fields(inputs.records()), inputs.catalogue()
    )


def constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag columns of the reconciled films that are constant and therefore carry no information."""
    return comparison.flag_constant_columns(Inputs(spark, data_dir).pairs())


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows remaining after each filter, deduplication and join in the movies pipeline."""
    inputs = Inputs(spark, data_dir)
    return linkage.stage_counts(inputs.records(), inputs.metadata())


def join_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the join keeps, drops or fans out each IMDb ID."""
    inputs = Inputs(spark, data_dir)
    return linkage.audit_join_keys(inputs.records(), inputs.catalogue())


def orphan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rated films missing from the movies table, with their rating counts and the reason for exclusion."""
    inputs = Inputs(spark, data_dir)
    return linkage.orphan_ratings(inputs.films(), inputs.catalogue(), inputs.ratings())


def rematch_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match film pages with a missing or unmatched IMDb link to catalogue rows by year and fuzzy title match."""
    inputs = Inputs(spark, data_dir)
    return linkage.rematch_by_title(inputs.records(), inputs.catalogue())


def film_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster rows from both sources transitively by shared IDs and URLs, to find duplicates and incorrect links."""
    inputs = Inputs(spark, data_dir)
    return linkage.build_identity_clusters(inputs.records(), inputs.catalogue())
