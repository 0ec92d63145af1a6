"""Rating-based popularity metrics by film, budget and genre.

``movies`` has one row per ``kaggle_id``, as returned by ``movies.distinct_movies``, and ``films`` is the result
of ``with_popularity``. Ratings are always pre-aggregated per film before the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelyard.functions.dates import utc_day
from reelyard.functions.sql import literal, aliased_columns
from reelyard.operators.columns import with_columns, fill_nulls
from reelyard.operators.distribution import exact_quantiles
from reelyard.operators.filters import filter_not_null
from reelyard.operators.joins import left_enrich
from reelyard.operators.ordering import top_per_group
from reelyard.plans.ratings import IS_COUNTED, IS_HIGH
from reelyard.workspace import checkpoint

# Inclusive upper bound of each budget band, in dollars.
BUDGET_BANDS = {
    "up_to_1m": 1_000_000,
    "up_to_10m": 10_000_000,
    "up_to_100m": 100_000_000,
}
IS_LOW_BUDGET = f"budget > 0 AND budget <= {BUDGET_BANDS['up_to_10m']}"
MOMENTUM_DAYS = (30, 90, 365)

# The catalogue serializes lists as [{'id': 501, 'name': 'Drama'}].
_NAME_ENTRY = "'name': '([^']*)'"

# Aggregates for a group of films, weighting every rating equally.
GROUP_TOTALS = {
    "film_count": "count(*)",
    "rating_count": "sum(rating_count)",
    "high_count": "sum(high_count)",
}
GROUP_MEAN = "try_divide(sum(rating_sum), sum(rating_count))"


def distinct_names_sql(column: str) -> str:
    """Return a SQL expression for the array of distinct names in a catalogue list column."""
    return f"array_distinct(regexp_extract_all({column}, {literal(_NAME_ENTRY)}, 1))"


def with_popularity(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add each film's ``rating_count``, ``high_count`` (four stars or more), ``rating_sum`` and ``mean_rating``."""
    totals = (
        ratings.filter(IS_COUNTED)
        .groupBy("movie_id")
        .agg(
            *aliased_columns(
                rating_count="count(*)",
                high_count=f"count_if({IS_HIGH})",
                rating_sum="sum(rating)",
            )
        )
    )
    enriched = left_enrich(
        movies,
        with_columns(totals, mean_rating="rating_sum / rating_count"),
        "kaggle_id",
        "movie_id",
    )
    return fill_nulls(enriched, 0, ["rating_count", "high_count"])


def low_budget_hits(films: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` low-budget films per release year, ranked by number of high ratings."""
    candidates = films.filter(
        f"release_date IS NOT NULL AND {IS_LOW_BUDGET} AND high_count > 0"
    )
    with_year = with_columns(candidates, release_year="year(release_date)")
    ranked = top_per_group(
        with_year,
        ["release_year"],
        [F.desc("high_count"), "kaggle_id"],
        top_n,
        "year_rank",
    )
    return ranked.select(
        "release_year",
        "year_rank",
        "kaggle_id",
        "title",
        "budget",
        "high_count",
        "mean_rating",
    )


def aggregate_by_budget_band(films: DataFrame) -> DataFrame:
    """Aggregate ratings by budget band, with the median revenue-to-budget ratio of films where both are known."""
    when_clauses = " ".join(
        f"WHEN budget <= {limit} THEN {literal(name)}"
        for name, limit in BUDGET_BANDS.items()
    )
    banded = films.select(
        "rating_count",
        "high_count",
        *aliased_columns(
            budget_band=f"CASE WHEN (budget > 0) IS NOT TRUE THEN 'unknown' {when_clauses} ELSE 'over_100m' END",
            payback="if(budget > 0 AND revenue > 0, revenue / budget, NULL)",
        ),
    )
    banded = checkpoint(banded)
    high_share_expr = "try_divide(sum(high_count), sum(rating_count))"
    totals = banded.groupBy("budget_band").agg(
        *aliased_columns(
            **GROUP_TOTALS, high_share=high_share_expr, known_count="count(payback)"
        )
    )
    medians = exact_quantiles(
        banded, ["budget_band"], "payback", {"median_return": 0.5}
    )
    return totals.join(medians, "budget_band", "left")


def aggregate_by_genre_and_year(films: DataFrame) -> DataFrame:
    """Aggregate ratings by genre and release year. Rows with a null year are genre subtotals across all years."""
    film_genres = with_columns(
        filter_not_null(films, "release_date"),
        genre=f"explode({distinct_names_sql('genres')})",
        release_year="year(release_date)",
    )
    grouped = film_genres.groupingSets(
        [["genre", "release_year"], ["genre"]], "genre", "release_year"
    )
    return grouped.agg(*aliased_columns(**GROUP_TOTALS, mean_rating=GROUP_MEAN))


def early_momentum(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Count high ratings before release, in each ``MOMENTUM_DAYS`` window and since release, per film with a release date."""
    high_ratings = ratings.filter(
        f"user_id IS NOT NULL AND epoch_seconds IS NOT NULL AND {IS_HIGH}"
    )
    daily_counts = high_ratings.groupBy(
        "movie_id", *aliased_columns(day=utc_day("epoch_seconds"))
    ).agg(*aliased_columns(high_count="count(*)"))
    release_dates = filter_not_null(movies, "release_date").select(
        "kaggle_id", "release_date"
    )
    with_age = with_columns(
        left_enrich(release_dates, daily_counts, "kaggle_id", "movie_id"),
        age="day - unix_date(release_date)",
    )
    period_conditions = {
        "high_before_release": "age < 0",
        **{f"high_{days}_days": f"age >= 0 AND age < {days}" for days in MOMENTUM_DAYS},
        "high_since_release": "age >= 0",
    }
    sum_exprs = {
        name: f"sum(if({condition}, high_count, 0))"
        for name, condition in period_conditions.items()
    }
    return with_age.groupBy("kaggle_id", "release_date").agg(
        *aliased_columns(**sum_exprs)
    )
