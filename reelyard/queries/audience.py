"""Jobs that analyse popularity by film, budget, genre, cast and crew."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelyard.plans import credits, popularity, team_history
from reelyard.queries._inputs import Inputs


def film_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per film with its rating count, high-rating count, mean rating, budget and revenue."""
    return (
        Inputs(spark, data_dir)
        .rated_films()
        .select(
            "kaggle_id",
            "title",
            "release_date",
            "budget",
            "revenue",
            "rating_count",
            "high_count",
            "mean_rating",
        )
    )


def low_budget_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most popular low-budget films per year, as candidates for buying streaming rights."""
    return popularity.low_budget_hits(Inputs(spark, data_dir).rated_films())


def budget_band_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings and box-office returns by budget band."""
    return popularity.aggregate_by_budget_band(Inputs(spark, data_dir).rated_films())


def genre_year_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate high ratings by genre, per release year and overall."""
    return popularity.aggregate_by_genre_and_year(Inputs(spark, data_dir).rated_films())


def early_rating_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how quickly each film accumulates high ratings after release, as an early indicator of a hit."""
    inputs = Inputs(spark, data_dir)
    return popularity.early_momentum(inputs.distinct_movies(), inputs.ratings())


def credit_track_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rating statistics for each director, writer, performer and crew member."""
    return credits.aggregate_person_stats(Inputs(spark, data_dir).rated_films())


def team_record_at_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time rating statistics for each team's earlier films, as of the release date."""
    inputs = Inputs(spark, data_dir)
    return team_history.team_history_at_release(
        inputs.distinct_movies(), inputs.ratings()
    )


def credit_network_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each person's PageRank in the shared-credit graph, as a measure of a team's influence."""
    return credits.compute_pagerank(Inputs(spark, data_dir).films())


def approx_similar_films_by_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find film pairs with similar cast and crew, such as sequels. The current search has no false negatives."""
    return credits.find_similar_teams(Inputs(spark, data_dir).films())
