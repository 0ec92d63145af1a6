"""Jobs that profile, audit and aggregate the ratings log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reelyard.filesystem import require_unused_paths
from reelyard.operators.distribution import describe_numeric, histogram
from reelyard.operators.normalize import epoch_to_timestamp
from reelyard.operators.ordering import sample_rows
from reelyard.operators.sketches import heavy_hitters
from reelyard.plans import ratings
from reelyard.sources.tables import Tables
from reelyard.workspace import new_temp_path


def sample_ratings(
    spark: SparkSession, data_dir: str, n: int = 5, seed: int = 42
) -> DataFrame:
    """Return a reproducible random sample of exactly ``n`` rows, for spot checks."""
    return sample_rows(Tables(spark, data_dir).ratings(), n, seed)


def rating_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratings log with epoch seconds converted to UTC timestamps."""
    return epoch_to_timestamp(
        Tables(spark, data_dir).ratings(), "epoch_seconds", "rated_at"
    ).drop("epoch_seconds")


def describe_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of all ratings."""
    summary = describe_numeric(Tables(spark, data_dir).ratings(), "rating")
    return summary.withColumnsRenamed(
        {"count": "rating_count", "min": "min_rating", "max": "max_rating"}
    )


def rating_histogram(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Compute a histogram of all ratings with equal-width bins."""
    return histogram(Tables(spark, data_dir).ratings(), "rating", bins)


def audit_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid and invalid ratings separately, and return counts by error type."""
    path = f"{output_dir or new_temp_path(spark, 'audit')}/audited_ratings"
    require_unused_paths(spark, path)
    return ratings.audit(Tables(spark, data_dir).ratings(), path)


def rating_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings, returning one row per film and rating value."""
    return ratings.rating_value_counts(Tables(spark, data_dir).ratings())


def rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each film's rating counts into one column for each of the ten half-star values."""
    return ratings.rating_counts(Tables(spark, data_dir).ratings())


def observed_rating_counts(
    spark: SparkSession, data_dir: str, values: Sequence[float] | None = None
) -> DataFrame:
    """Pivot each film's rating counts on ``values``, defaulting to all observed values, including off-scale ones."""
    return ratings.rating_counts(Tables(spark, data_dir).ratings(), scale=values)


def approx_film_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users who rated each film, and the number who rated it highly."""
    return ratings.estimate_film_audience(Tables(spark, data_dir).ratings())


def approx_most_rated_films(
    spark: SparkSession, data_dir: str, share: float = 0.002
) -> DataFrame:
    """Return the films that account for a large share of all ratings (heavy hitters), with estimated counts."""
    return heavy_hitters(Tables(spark, data_dir).ratings(), "movie_id", share)


def similar_films_by_audience(
    spark: SparkSession, data_dir: str, k: int = 10, min_shared: int = 3
) -> DataFrame:
    """Return each film's top ``k`` similar films, by Jaccard similarity of the users who liked them."""
    return ratings.similar_films(Tables(spark, data_dir).ratings(), k, min_shared)
