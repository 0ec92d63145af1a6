"""Estimate film revenue that is missing from both sources."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from reelyard.functions.casts import is_finite
from reelyard.functions.sql import literal, aliased_columns
from reelyard.models.features import IS_RECENT, CATEGORICAL_COLUMNS, feature_stages
from reelyard.workspace import checkpoint

TYPICAL_VALUES = {
    "budget": 1e7,
    "runtime": 100,
    "popularity": 3,
    "vote_count": 30,
    "vote_average": 6,
}
INPUT_COLUMNS = (*TYPICAL_VALUES, *CATEGORICAL_COLUMNS)


def estimate_revenue(movies: DataFrame) -> DataFrame:
    """Return a ``predicted_revenue`` for every film, using ridge regression on the log of known revenues.

    Recent films are held out as the ``test`` split. Predictions are clipped to the range of the training labels.
    """
    split_expr = f"CASE WHEN (revenue > 0) IS NOT TRUE THEN 'unknown' WHEN {IS_RECENT} THEN 'test' ELSE 'train' END"
    films = checkpoint(
        movies.select(
            "kaggle_id", *aliased_columns(split=split_expr), "revenue", *INPUT_COLUMNS
        )
    )
    # A scraped amount with hundreds of digits overflows to infinity and cannot be used as a label.
    training = films.filter(f"split = 'train' AND {is_finite('revenue')}").select(
        *INPUT_COLUMNS, *aliased_columns(label="ln(revenue)")
    )

    min_label, max_label = training.selectExpr("min(label)", "max(label)").first()
    if min_label is None:
        return films.select(
            "kaggle_id",
            "split",
            "revenue",
            *aliased_columns(predicted_revenue="double(NULL)"),
        )
    stages = [
        *feature_stages(TYPICAL_VALUES),
        LinearRegression(regParam=0.01, solver="normal"),
    ]
    revenue_expr = (
        f"exp(least(greatest(prediction, {literal(min_label)}), {literal(max_label)}))"
    )
    predictions = Pipeline(stages=stages).fit(training).transform(films)
    return predictions.select(
        "kaggle_id",
        "split",
        "revenue",
        *aliased_columns(predicted_revenue=revenue_expr),
    )
