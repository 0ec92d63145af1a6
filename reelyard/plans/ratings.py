"""Validation, auditing and per-film aggregation of the ratings log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from reelyard.functions.sql import literal, literals, aliased_columns
from reelyard.operators.aggregates import group_count, pivot_counts
from reelyard.operators.columns import with_columns, prefix_columns
from reelyard.operators.neighbours import nearest_neighbours
from reelyard.operators.profile import stack_rows
from reelyard.operators.sketches import distinct_estimate

COLUMNS = ("user_id", "movie_id", "rating", "epoch_seconds")
RATING_SCALE = tuple(half_steps / 2 for half_steps in range(1, 11))

IS_ON_SCALE = f"rating IN ({literals(RATING_SCALE)})"
IS_HIGH = f"rating IN ({literals(stars for stars in RATING_SCALE if stars >= 4)})"
IS_COUNTED = f"user_id IS NOT NULL AND movie_id IS NOT NULL AND {IS_ON_SCALE}"

# Failure conditions in priority order. The first match determines a row's validation status.
VALIDATION_RULES = {
    "missing_user": "user_id IS NULL",
    "missing_movie": "movie_id IS NULL",
    "missing_rating": "rating IS NULL OR isnan(rating)",
    "off_scale": f"NOT {IS_ON_SCALE}",
    "missing_time": "epoch_seconds IS NULL",
}
VALIDATION_STATUSES = (*VALIDATION_RULES, "repeated", "valid")


def rating_value_counts(ratings: DataFrame) -> DataFrame:
    """Return the ``rating_count`` per film and rating value, counting non-null users. Also supports streaming input."""
    return group_count(ratings, ["movie_id", "rating"], "user_id", "rating_count")


def rating_counts(
    ratings: DataFrame, scale: Sequence[float] | None = RATING_SCALE
) -> DataFrame:
    """Pivot to one row per rated film and one count column per value, such as ``rating_4.5`` (null if absent).

    With ``scale=None``, every observed value gets a column, including values outside the rating scale.
    """
    votes = with_columns(
        ratings.dropna(subset=["movie_id", "rating"]), vote="int(user_id IS NOT NULL)"
    )
    return prefix_columns(
        pivot_counts(votes, "movie_id", "rating", "vote", scale),
        "rating_",
        exclude=["movie_id"],
    )


def standing_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest valid rating per user and film, breaking timestamp ties by the highest rating."""
    valid_ratings = ratings.filter(f"{IS_COUNTED} AND epoch_seconds IS NOT NULL")
    # Encode timestamp and rating as one exact decimal key. A struct would force sort-based instead of hash aggregation.
    agg_columns = aliased_columns(
        rating="max_by(rating, epoch_seconds * 10BD + int(rating * 2))",
        epoch_seconds="max(epoch_seconds)",
    )
    return valid_ratings.groupBy("user_id", "movie_id").agg(*agg_columns)


def with_validation_status(ratings: DataFrame) -> DataFrame:
    """Return each distinct row with its validation status (``verdict``) and the number of ``copies`` with that status.

    If a row passes validation, one occurrence is marked ``valid`` and any duplicates are marked ``repeated``.
    """
    when_clauses = " ".join(
        f"WHEN {condition} THEN {literal(name)}"
        for name, condition in VALIDATION_RULES.items()
    )
    distinct_ratings = ratings.groupBy(*COLUMNS).agg(
        *aliased_columns(row_count="count(*)", fault=f"CASE {when_clauses} END")
    )
    status_counts_expr = "stack(2, 'valid', bigint(fault IS NULL), nvl(fault, 'repeated'), row_count - int(fault IS NULL))"
    return distinct_ratings.selectExpr(
        *COLUMNS, f"{status_counts_expr} AS (verdict, copies)"
    ).filter("copies > 0")


def audit(ratings: DataFrame, output_dir: str) -> DataFrame:
    """Write the log to a new directory in one pass, partitioned by ``verdict``, and return the ``row_count`` of each.

    Valid rows go to ``verdict=valid``; every other partition quarantines one type of validation failure.
    """
    validated = with_validation_status(ratings)
    validated.write.partitionBy("verdict").parquet(output_dir)
    stored = ratings.sparkSession.read.schema(validated.schema).parquet(output_dir)
    count_exprs = {
        name: {
            "row_count": f"nvl(sum(copies) FILTER (WHERE verdict = {literal(name)}), 0)"
        }
        for name in VALIDATION_STATUSES
    }
    return stack_rows(stored, "verdict", count_exprs)


def estimate_film_audience(ratings: DataFrame) -> DataFrame:
    """Return each film's exact ``row_count`` and approximate distinct counts of ``viewers`` and ``fans``."""
    return (
        ratings.filter("movie_id IS NOT NULL")
        .groupBy("movie_id")
        .agg(
            *aliased_columns(
                row_count="count(*)",
                viewers=distinct_estimate("user_id"),
                fans=distinct_estimate(f"if({IS_HIGH}, user_id, NULL)"),
            )
        )
    )


def similar_films(ratings: DataFrame, k: int, min_shared_fans: int) -> DataFrame:
    """Return each film's ``k`` nearest neighbours by fan overlap, requiring at least ``min_shared_fans`` in common."""
    return nearest_neighbours(
        ratings.filter(IS_HIGH), "movie_id", "user_id", k, min_shared_fans
    ).selectExpr(
        "item AS movie_id",
        "neighbour AS similar_movie_id",
        "place AS similarity_rank",
        "shared AS shared_fans",
        "similarity",
    )


def control_totals(ratings: DataFrame) -> DataFrame:
    """Compute per-film control totals for reconciling a stored copy of the log with its source."""
    return ratings.groupBy("movie_id").agg(
        *aliased_columns(
            stored_rows="count(*)",
            with_user="count(user_id)",
            rating_sum="sum(rating)",
            first_epoch="min(epoch_seconds)",
            last_epoch="max(epoch_seconds)",
        )
    )
