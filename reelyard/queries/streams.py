"""Streaming jobs that process all currently available data and then stop.

Rerunning a job with the same ``output_dir`` resumes from its checkpoint and reads only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelyard.queries._inputs import Inputs
from reelyard.sinks.folder import FolderTarget
from reelyard.sources.parquet import Arrivals
from reelyard.sources.tables import Tables
from reelyard.streaming.loads import RATING_FILES, follow_rating_files, read_load_log
from reelyard.streaming.summaries import (
    StreamingFilms,
    StreamingMonthlyCounts,
    StreamingRatingCounts,
    StreamingFilmScores,
)
from reelyard.workspace import new_temp_path


def stream_load_rating_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each incoming rating file into the ``ratings`` table exactly once, and return the load log."""
    output_path = output_dir or new_temp_path(spark, "stream")
    target = FolderTarget(spark, output_path)
    location = Tables(spark, data_dir).delivered("rating_files")
    follow_rating_files(
        Arrivals(spark), location, target, output_path
    ).awaitTermination()
    return read_load_log(target, RATING_FILES).drop("file_name")


def stream_rating_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each film's count per rating value from the ratings stream."""
    view = StreamingRatingCounts(
        spark, _folder(spark, output_dir, "live_rating_counts")
    )
    view.follow(Tables(spark, data_dir).ratings(Arrivals(spark))).awaitTermination()
    return view.read()


def stream_monthly_popularity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the ten most liked catalogue films per month, using event time rather than processing time."""
    inputs = Inputs(spark, data_dir)
    view = StreamingMonthlyCounts(
        spark, _folder(spark, output_dir, "live_monthly_counts")
    )
    view.follow(inputs.ratings(Arrivals(spark))).awaitTermination()
    return view.charts(inputs.catalogue())


def stream_dedup_films(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally deduplicate the stream of scraped records into one typed row per film."""
    view = StreamingFilms(spark, _folder(spark, output_dir, "live_films"))
    view.follow(Tables(spark, data_dir).records(Arrivals(spark))).awaitTermination()
    return view.read()


def stream_latest_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update film scores, counting only the latest rating per user and film."""
    view = StreamingFilmScores(spark, _folder(spark, output_dir, "live_scores"))
    view.follow(Tables(spark, data_dir).ratings(Arrivals(spark))).awaitTermination()
    return view.read()


def _folder(spark: SparkSession, output_dir: str | None, name: str) -> str:
    return f"{output_dir}/{name}" if output_dir else new_temp_path(spark, name)
