"""Persisted rating aggregates that are updated incrementally, without rescanning the ratings log."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from reelyard.functions.sql import aliased_columns
from reelyard.operators.columns import with_columns
from reelyard.plans.ratings import COLUMNS, rating_value_counts, standing_ratings
from reelyard.sinks.keyed_table import KeyedTable


class CurrentRatings:
    """The latest rating per user and film. Merges are idempotent and independent of arrival order."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = KeyedTable(spark, folder, ["user_id", "movie_id"])

    def start(self, ratings: DataFrame, notes: Mapping[str, str] | None = None) -> None:
        """Initialize the table with the latest ratings from a log, unless it already exists."""
        self.table.create(
            with_columns(standing_ratings(ratings), replaced_rating="double(NULL)"),
            notes,
        )

    def merge(self, ratings: DataFrame, notes: Mapping[str, str] | None = None) -> None:
        """Upsert new or more recent ratings, recording each previous value in ``replaced_rating``."""
        if self.table.version == 0:
            self.start(ratings, notes)
            return
        updates = self.table.with_stored(standing_ratings(ratings)).filter(
            "stored IS NULL OR (epoch_seconds, rating) > (stored.epoch_seconds, stored.rating)"
        )
        self.table.merge(
            with_columns(updates, replaced_rating="stored.rating"), notes=notes
        )

    def read(self) -> DataFrame:
        """Return the current ratings."""
        return self.table.read().select(*COLUMNS)


class FilmScores:
    """Per-film scores counting one rating per user, updated from deltas instead of being recomputed."""

    def __init__(self, spark: SparkSession, folder: str):
        self.standing = CurrentRatings(spark, f"{folder}/standing_ratings")
        self.table = KeyedTable(spark, f"{folder}/film_scores", ["movie_id"])

    def merge(self, ratings: DataFrame) -> None:
        """Merge new ratings, first recovering from any run that was interrupted between the two table commits."""
        self._catch_up()
        self.standing.merge(ratings)
        self._catch_up()

    def read(self) -> DataFrame:
        """Return each film's ``viewer_count``, ``fan_count`` and ``mean_rating``."""
        return self.table.read().selectExpr(
            "movie_id",
            "viewer_count",
            "fan_count",
            "rating_sum / viewer_count AS mean_rating",
        )

    def _catch_up(self) -> None:
        applied_version = self.table.notes.get("standing_version", 0)
        current_version = self.standing.table.version
        if applied_version == current_version:
            return
        # Multiples of 0.5 are exact in floating point, so the sums do not accumulate rounding error.
        delta_exprs = {
            "viewer_count": "count_if(replaced_rating IS NULL)",
            "fan_count": "count_if(rating >= 4) - count_if(replaced_rating >= 4)",
            "rating_sum": "sum(rating - nvl(replaced_rating, 0))",
        }
        updates = (
            self.standing.table.read(since=applied_version)
            .groupBy("movie_id")
            .agg(*aliased_columns(**delta_exprs))
        )
        if applied_version > 0:
            updates = with_columns(
                self.table.with_stored(updates),
                **{name: f"{name} + nvl(stored.{name}, 0)" for name in delta_exprs},
            )
        self.table.merge(updates, notes={"standing_version": current_version})


class RatingCounts:
    """The number of ratings per film and rating value."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = KeyedTable(spark, folder, ["movie_id", "rating"])

    def start(self, ratings: DataFrame) -> None:
        """Initialize the table with the counts from a log, unless it already exists."""
        self.table.create(with_columns(rating_value_counts(ratings), added="0L"))

    def add(self, ratings: DataFrame, notes: Mapping[str, str]) -> DataFrame:
        """Increment the counts with new ratings, and return all counts with each increment in ``added``.

        Not idempotent: replayed rows are counted again, so ``notes`` should reference the ledger of ingested files.
        """
        previous_version = self.table.version
        increments = self.table.with_stored(
            rating_value_counts(ratings).withColumnRenamed("rating_count", "added")
        )
        self.table.merge(
            with_columns(
                increments, rating_count="added + nvl(stored.rating_count, 0)"
            ),
            notes=notes,
        )
        return with_columns(
            self.table.read(until=previous_version), added="0L"
        ).unionByName(self.table.read(since=previous_version))
