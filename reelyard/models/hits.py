"""Predict which low-budget films become popular, using features known before release."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame

from reelyard.functions.sql import aliased_columns
from reelyard.models.features import IS_RECENT, CATEGORICAL_COLUMNS, feature_stages
from reelyard.plans.popularity import IS_LOW_BUDGET
from reelyard.workspace import checkpoint

MIN_HIGH_RATINGS = 10
TYPICAL_VALUES = {"budget": 3e6, "runtime": 100}
INPUT_COLUMNS = (*TYPICAL_VALUES, *CATEGORICAL_COLUMNS)


class EvaluationMetrics(NamedTuple):
    """Model metrics on the test set. ``area_under_roc`` is ``None`` unless both classes are present."""

    films: int
    hits: int
    area_under_roc: float | None


def label_films(films: DataFrame) -> DataFrame:
    """Return the model inputs, ``split`` and ``is_hit`` label of each low-budget film with a release date."""
    labels = aliased_columns(
        split=f"if({IS_RECENT}, 'test', 'train')",
        is_hit=f"high_count >= {MIN_HIGH_RATINGS}",
    )
    candidates = films.filter(f"release_date IS NOT NULL AND {IS_LOW_BUDGET}")
    return checkpoint(candidates.select("kaggle_id", *INPUT_COLUMNS, *labels))


def train(labelled: DataFrame) -> PipelineModel:
    """Fit a logistic regression on the training split.

    One positive and one negative example with all-null inputs act as a prior, so a model can be fitted even if
    the training set is empty or has only one class.
    """
    examples = labelled.filter("split = 'train'").select(
        *INPUT_COLUMNS, *aliased_columns(label="double(is_hit)")
    )
    prior = labelled.sparkSession.range(2, numPartitions=1).selectExpr(
        "double(id) AS label"
    )
    transformers = feature_stages(TYPICAL_VALUES)
    classifier = GeneralizedLinearRegression(
        family="binomial", regParam=0.01, tol=1e-3, predictionCol="hit_probability"
    )
    return Pipeline(stages=[*transformers, classifier]).fit(
        examples.unionByName(prior, allowMissingColumns=True)
    )


def score(model: PipelineModel, movies: DataFrame) -> DataFrame:
    """Add a ``hit_probability`` column to a movies table."""
    return model.transform(movies).select(*movies.columns, "hit_probability")


def evaluate_predictions(predictions: DataFrame) -> EvaluationMetrics:
    """Evaluate labelled predictions on the test split."""
    test_df = predictions.filter("split = 'test'").selectExpr(
        "double(is_hit) AS label", "hit_probability"
    )
    n_films, n_hits = test_df.selectExpr("count(*)", "count_if(label = 1)").first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="hit_probability")
    return EvaluationMetrics(
        n_films, n_hits, evaluator.evaluate(test_df) if 0 < n_hits < n_films else None
    )
