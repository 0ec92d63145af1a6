"""Compare infobox and catalogue data for matched films to choose the preferred source for each field."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reelyard.functions import values
from reelyard.functions.casts import is_close
from reelyard.functions.sql import sql_call, literal, aliased_columns
from reelyard.operators.columns import with_columns, fill_nulls
from reelyard.operators.distribution import exact_quantiles, pair_density
from reelyard.operators.filters import (
    filter_below,
    find_blank,
    find_date_conflicts,
    find_mismatches,
)
from reelyard.operators.profile import (
    constant_columns,
    frequency_total,
    mixed_value_counts,
    stack_rows,
)
from reelyard.plans.infobox import MoneyRules, parse_raw_fields
from reelyard.plans.movies import (
    BAD_MATCH_RULE,
    COLUMNS,
    filter_valid_matches,
    match_sources,
    reconcile,
)
from reelyard.workspace import checkpoint

# Numeric fields present in both sources, as (infobox column, catalogue column).
NUMERIC_COLUMN_PAIRS = {
    "runtime": ("running_time", "runtime"),
    "budget": ("budget_wiki", "budget_kaggle"),
    "revenue": ("box_office", "revenue"),
}
NUMERIC_COLUMNS = tuple(
    name for column_pair in NUMERIC_COLUMN_PAIRS.values() for name in column_pair
)
TITLE_COLUMNS = ("title_wiki", "title_kaggle")
DATE_COLUMNS = ("release_date_wiki", "release_date_kaggle")
REVENUE_OUTLIER_THRESHOLD = 1e9
SPOT_CHECKS = ("title", "runtime", "revenue")

_COMPANY_NAME = """'name': ('[^']*+'|"[^"]*+")"""
_AGREEMENT = """CASE
    WHEN wiki_count = 0 THEN if(kaggle_count = 0, 'neither', 'metadata_only')
    WHEN kaggle_count = 0 THEN 'infobox_only'
    WHEN shared_count = greatest(wiki_count, kaggle_count) THEN 'same'
    ELSE if(shared_count > 0, 'overlap', 'disjoint') END"""


def select_comparison_columns(pairs: DataFrame) -> DataFrame:
    """Select each pair's identifiers and the fields present in both sources."""
    return pairs.selectExpr(
        "row_id_kaggle",
        "row_id_wiki",
        "imdb_id",
        "id",
        *TITLE_COLUMNS,
        *NUMERIC_COLUMNS,
        *DATE_COLUMNS,
    )


def title_mismatches(pairs: DataFrame) -> DataFrame:
    """Return pairs where the titles differ or either title is null."""
    return find_mismatches(pairs, *TITLE_COLUMNS).select(
        "row_id_kaggle", "imdb_id", *TITLE_COLUMNS
    )


def blank_titles(pairs: DataFrame) -> DataFrame:
    """Return pairs whose catalogue title is null or empty."""
    return find_blank(pairs, "title_kaggle").select(
        "row_id_kaggle", "imdb_id", "id", *TITLE_COLUMNS
    )


def date_conflicts(pairs: DataFrame) -> DataFrame:
    """Return pairs with conflicting release dates, which reconciliation drops as bad matches."""
    return find_date_conflicts(pairs, **BAD_MATCH_RULE).select(
        "row_id_kaggle", "imdb_id", *TITLE_COLUMNS, *DATE_COLUMNS
    )


def revenue_without_outliers(pairs: DataFrame) -> DataFrame:
    """Return both revenues where ``box_office`` is below the outlier threshold, filling null ``revenue`` with 0."""
    inliers = filter_below(pairs, "box_office", REVENUE_OUTLIER_THRESHOLD)
    return fill_nulls(inliers, 0.0, ["revenue"]).select(
        "row_id_kaggle", "imdb_id", "box_office", "revenue"
    )


def sample_spot_checks(pairs: DataFrame, seed: int) -> DataFrame:
    """Sample one pair per ``comparison``, uniformly and independently in one pass. Empty input yields no rows."""
    output_columns = (
        "row_id_kaggle",
        "row_id_wiki",
        "imdb_id",
        *TITLE_COLUMNS,
        "running_time",
        "runtime",
        "box_office",
        "revenue",
    )

    def build_sample_exprs(name: str) -> dict[str, str]:
        sort_key = (
            f"struct(xxhash64({seed}L, {literal(name)}, row_id_kaggle), row_id_kaggle)"
        )
        return {
            "pair_count": "count(*)",
            "drawn": f"min_by({sql_call('struct', output_columns)}, {sort_key})",
        }

    samples = stack_rows(
        pairs, "comparison", {name: build_sample_exprs(name) for name in SPOT_CHECKS}
    )
    return samples.filter("pair_count > 0").select(
        "comparison", "pair_count", "drawn.*"
    )


def production_companies(pairs: DataFrame) -> DataFrame:
    """Return both sources' companies for each valid match, with per-source and shared counts and the ``agreement``."""

    def clean_names(names: str) -> str:
        return f"array_except(transform(nvl({names}, array()), name -> trim(name)), array(''))"

    quoted_names = f"regexp_extract_all(companies_kaggle, {literal(_COMPANY_NAME)}, 1)"
    company_columns = aliased_columns(
        companies_wiki="production_companies_wiki",
        companies_kaggle="production_companies_kaggle",
    )
    companies = with_columns(
        filter_valid_matches(pairs).select(
            "row_id_kaggle", "imdb_id", *company_columns
        ),
        wiki=clean_names("companies_wiki"),
        kaggle=clean_names(
            f"transform({quoted_names}, name -> substr(name, 2, length(name) - 2))"
        ),
    )
    with_counts = with_columns(
        companies,
        wiki_count="size(wiki)",
        kaggle_count="size(kaggle)",
        shared_count="size(array_intersect(wiki, kaggle))",
    )
    return with_columns(with_counts, agreement=_AGREEMENT).drop("wiki", "kaggle")


def diff_money_rules(
    raw_fields: DataFrame, catalogue: DataFrame, rules: MoneyRules
) -> DataFrame:
    """Return the budget and revenue values that ``rules`` would add, remove or change in the movies table.

    Infobox amounts are only used as a fallback when the catalogue amount is exactly 0, so no others can differ.
    """
    with_text = with_columns(
        raw_fields,
        budget_text=values.as_text("budget"),
        takings_text=values.as_text("box_office"),
    )
    pairs = filter_valid_matches(match_sources(parse_raw_fields(with_text), catalogue))
    parsers = {
        "budget": ("budget_text", rules.budget),
        "revenue": ("takings_text", rules.box_office),
    }
    field_exprs = {}
    for field, (text_column, parse) in parsers.items():
        infobox_column, catalogue_column = NUMERIC_COLUMN_PAIRS[field]
        field_exprs[field] = {
            "listed": catalogue_column,
            "value_text": text_column,
            "old_value": infobox_column,
            "new_value": parse(text_column),
        }
    amounts = stack_rows(
        pairs, "field", field_exprs, keep=["row_id_kaggle", "id", "title_kaggle"]
    )
    outcome = "CASE WHEN old_value IS NULL THEN 'gained' WHEN new_value IS NULL THEN 'lost' ELSE 'changed' END"
    return amounts.filter(
        f"listed = 0 AND NOT {is_close('old_value', 'new_value')}"
    ).selectExpr(
        "row_id_kaggle",
        "field",
        "id AS kaggle_id",
        "title_kaggle AS title",
        "value_text",
        "old_value",
        "new_value",
        f"{outcome} AS outcome",
    )


def flag_constant_columns(pairs: DataFrame) -> DataFrame:
    """Report whether each column of the movies table, plus the omitted ``video`` flag, is constant."""
    return constant_columns(reconcile(pairs).selectExpr(*COLUMNS, "video"))


def numeric_density_grids(pairs: DataFrame) -> DataFrame:
    """Build a density grid per shared numeric field, treating nulls as 0, plus one for revenue without outliers."""
    plots = {
        field: (f"round(nvl({x}, 0D))", f"round(nvl({y}, 0D))")
        for field, (x, y) in NUMERIC_COLUMN_PAIRS.items()
    }
    box_office, revenue = plots["revenue"]
    plots["revenue_below_billion"] = (
        f"if(box_office < {REVENUE_OUTLIER_THRESHOLD}, {box_office}, NULL)",
        revenue,
    )
    return pair_density(pairs, plots).withColumnRenamed("plot", "comparison")


def date_density_grid(pairs: DataFrame) -> DataFrame:
    """Build a density grid of the two release dates. Bad matches fall far from the diagonal."""
    epoch_days = ("unix_date(release_date_wiki)", "unix_date(release_date_kaggle)")
    return pair_density(pairs, {"days": epoch_days}).drop("plot")


def measure_source_agreement(pairs: DataFrame) -> DataFrame:
    """For each shared numeric field, count catalogue zeros the infoboxes can fill and measure agreement on known values."""
    numeric_values = checkpoint(filter_valid_matches(pairs).select(*NUMERIC_COLUMNS))

    def build_metric_exprs(x: str, y: str) -> dict[str, str]:
        known_filter = f"FILTER (WHERE {x} > 0 AND {y} > 0)"
        both_vary = f"min({x}) {known_filter} < max({x}) {known_filter} AND min({y}) {known_filter} < max({y}) {known_filter}"
        # corr() would fail the job with a divide-by-zero error when either column is constant.
        pearson = f"try_divide(covar_pop({x}, {y}) {known_filter}, stddev_pop({x}) {known_filter} * stddev_pop({y}) {known_filter})"
        return {
            "zero_count": f"count_if({y} = 0)",
            "fillable_count": f"count_if({y} = 0 AND {x} > 0)",
            "both_count": f"count(*) {known_filter}",
            "correlation": f"if({both_vary}, {pearson}, NULL)",
            "mean_abs_diff": f"avg(abs({x} - {y})) {known_filter}",
        }

    summary = stack_rows(
        numeric_values,
        "field",
        {
            field: build_metric_exprs(x, y)
            for field, (x, y) in NUMERIC_COLUMN_PAIRS.items()
        },
    )
    ratios = {
        field: {"ratio": f"if({x} > 0 AND {y} > 0, {x} / {y}, NULL)"}
        for field, (x, y) in NUMERIC_COLUMN_PAIRS.items()
    }
    medians = exact_quantiles(
        stack_rows(numeric_values, "field", ratios),
        ["field"],
        "ratio",
        {"median_ratio": 0.5},
    )
    return summary.join(medians, "field", "left")


def count_language_values(raw_fields: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Count valid matches per scraped language value, treating a list as a single value."""
    counts = mixed_value_counts(_language_pairs(raw_fields, catalogue), "infobox")
    return counts.toDF("kind", "languages", "pair_count")


def language_coverage(raw_fields: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Count the valid matches that have a language in each source."""
    totals = frequency_total(
        _language_pairs(raw_fields, catalogue), ["infobox", "metadata"]
    )
    return totals.withColumnRenamed("column_name", "source")


def _language_pairs(raw_fields: DataFrame, catalogue: DataFrame) -> DataFrame:
    films = parse_raw_fields(with_columns(raw_fields, infobox="languages"))
    return filter_valid_matches(match_sources(films, catalogue)).selectExpr(
        "infobox", "original_language AS metadata"
    )
