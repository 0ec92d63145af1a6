"""Summary tables updated incrementally from a stream.

No watermark is set, because ratings that arrive years late still count and film IDs never expire. State
therefore holds one entry per result row, never one per rating. Each micro-batch upserts only the rows it
changed and writes absolute values rather than deltas, so replays are idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelyard.functions.dates import is_valid_epoch_seconds, utc_month
from reelyard.functions.sql import every, aliased_columns
from reelyard.operators.dedup import dedup_keep_first, dedup_with_counts
from reelyard.operators.joins import skew_aware_join
from reelyard.operators.ordering import top_per_group
from reelyard.plans import infobox
from reelyard.plans.rating_store import FilmScores
from reelyard.plans.ratings import IS_COUNTED, IS_HIGH, rating_value_counts
from reelyard.sinks.keyed_table import KeyedTable
from reelyard.streaming.runner import start_stream


class StreamingAggregateTable:
    """Base class for a table stored in ``folder`` and updated by a subclass-defined streaming aggregation."""

    keys: tuple[str, ...]

    def __init__(self, spark: SparkSession, folder: str):
        self.table = KeyedTable(spark, f"{folder}/table", self.keys)
        self._checkpoint = f"{folder}/checkpoint"

    def summarise(self, stream_df: DataFrame) -> DataFrame:
        """Aggregate the stream to one row per key."""
        raise NotImplementedError

    def follow(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start a query that upserts each micro-batch's aggregates into the table, resuming from the checkpoint."""
        return start_stream(
            self.summarise(stream_df),
            lambda batch_df, _: self.table.merge(batch_df),
            self._checkpoint,
            every,
        )

    def read(self) -> DataFrame:
        """Read the table as of the last completed micro-batch."""
        return self.table.read()


class StreamingRatingCounts(StreamingAggregateTable):
    """Rating counts per film and rating value."""

    keys = ("movie_id", "rating")

    def summarise(self, stream_df: DataFrame) -> DataFrame:
        """Count ratings by film and rating value."""
        return rating_value_counts(stream_df)


class StreamingMonthlyCounts(StreamingAggregateTable):
    """High-rating counts per film and event-time month (UTC), so late ratings update their original month."""

    keys = ("month_start", "movie_id")

    def summarise(self, stream_df: DataFrame) -> DataFrame:
        """Count high ratings by month and film."""
        high_ratings = stream_df.filter(
            every([IS_COUNTED, IS_HIGH, is_valid_epoch_seconds("epoch_seconds")])
        )
        grouped = high_ratings.groupBy(
            *aliased_columns(month_start=utc_month("epoch_seconds")), "movie_id"
        )
        return grouped.agg(*aliased_columns(high_count="count(*)"))

    def charts(self, catalogue: DataFrame, top_n: int = 10) -> DataFrame:
        """Return each month's top catalogue films by high-rating count.

        Ratings received before a film was added to the catalogue still count.
        """
        titles = dedup_keep_first(catalogue, ["id"], ["row_id"]).selectExpr(
            "id AS movie_id", "title"
        )
        joined_df = skew_aware_join(self.read(), titles, ["movie_id"])
        ranked_df = top_per_group(
            joined_df,
            ["month_start"],
            [F.desc("high_count"), "movie_id"],
            top_n,
            "month_rank",
        )
        return ranked_df.select(
            "month_start", "month_rank", "movie_id", "title", "high_count"
        )


class StreamingFilms(StreamingAggregateTable):
    """One typed row per film, from its lowest ``row_id`` regardless of arrival order. ``copies`` counts its records."""

    keys = ("imdb_id",)

    def summarise(self, stream_df: DataFrame) -> DataFrame:
        """Clean and deduplicate a stream of records."""
        columns = ("row_id", "imdb_id", "title", *infobox.FREE_TEXT_FIELDS)
        typed_df = infobox.parse_raw_fields(
            infobox.extract_raw_fields(infobox.filter_film_records(stream_df))
        ).select(*columns)
        return dedup_with_counts(typed_df, self.keys, "row_id").select(
            *columns, "copies"
        )


class StreamingFilmScores:
    """Film scores based on one rating per user and film.

    The set of latest ratings grows with the log, so it is stored in a Parquet table rather than in streaming state.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.scores = FilmScores(spark, folder)
        self._checkpoint = f"{folder}/checkpoint"

    def follow(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start a query that merges each micro-batch of ratings into the scores, resuming from the checkpoint."""
        return start_stream(
            stream_df,
            lambda batch_df, _: self.scores.merge(batch_df),
            self._checkpoint,
            every,
        )

    def read(self) -> DataFrame:
        """Read the scores as of the last completed micro-batch."""
        return self.scores.read()
