"""Machine learning jobs that produce scores, predictions and recommendations from the cleaned data."""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from reelyard.filesystem import FileSystem, require_unused_paths
from reelyard.models import hits, reception, recommend, revenue, tastes
from reelyard.plans.ratings import rating_counts
from reelyard.queries._inputs import Inputs
from reelyard.sources.tables import Tables
from reelyard.workspace import new_temp_path

log = logging.getLogger(__name__)


def predict_low_budget_hits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each low-budget film's hit probability, and save ``hit_model`` and its test-set metrics."""
    output_path = output_dir or new_temp_path(spark, "models")
    require_unused_paths(
        spark, f"{output_path}/hit_model", f"{output_path}/hit_model_quality.json"
    )
    labelled = hits.label_films(Inputs(spark, data_dir).rated_films())
    hits.train(labelled).save(f"{output_path}/hit_model")
    # Reload the saved model so the metrics describe the same artifact that will later score new films.
    predictions = hits.score(PipelineModel.load(f"{output_path}/hit_model"), labelled)
    metrics = hits.evaluate_predictions(predictions)
    FileSystem(spark, output_path).create_json(
        f"{output_path}/hit_model_quality.json", metrics._asdict()
    )
    log.info("hit model saved in %s: %s", output_path, metrics)
    return predictions.select("kaggle_id", "split", "is_hit", "hit_probability")


def predict_missing_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate every film's revenue, for imputing values missing from both sources."""
    return revenue.estimate_revenue(Inputs(spark, data_dir).distinct_movies())


def debiased_film_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute film scores adjusted for user bias, so that films with few ratings compare fairly."""
    return tastes.debiased_scores(Tables(spark, data_dir).ratings())


def predict_user_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out each active user's latest rating and return it with the prediction from their earlier ratings."""
    return tastes.predict_held_out(
        tastes.hold_out_latest(Tables(spark, data_dir).ratings())
    )


def recommend_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unseen films per active user, holding out that user's latest rating from training."""
    return recommend.recommend(
        tastes.hold_out_latest(Tables(spark, data_dir).ratings())
    )


def cluster_films_by_reception(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster films by the shape of their rating distribution, such as mostly high, average or polarized."""
    return reception.cluster_by_reception(
        rating_counts(Tables(spark, data_dir).ratings())
    )
