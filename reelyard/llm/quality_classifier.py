"""Score document quality with a regularised quadratic discriminant (Friedman, 1989) over text statistics.

Each class is modelled as a Gaussian over the transformed statistics. High-quality documents cluster tightly while
low-quality ones vary in many directions, which per-class covariances capture and a linear model cannot.
Training is a single aggregation over the labelled rows that collects two rows of moment sums to the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from reelyard.functions.sql import sql_call, literal, literals, aliased_columns
from reelyard.llm import gaussian
from reelyard.llm.text_statistics import STATISTICS, compute_text_counts
from reelyard.operators.columns import with_columns
from reelyard.operators.joins import skew_aware_join
from reelyard.workspace import materialize_to_parquet

MIN_VARIANCE = 1e-4


@dataclass(frozen=True)
class ClassDensity:
    """A Gaussian class density whose covariance is factorised once and reused for every scored row."""

    mean: np.ndarray
    whitening: np.ndarray
    log_det: float

    def log_density(self, vector: str) -> str:
        """Build SQL for the log-density, up to a constant shared by all classes."""
        whitening_expr = sql_call(
            "array", (f"array({literals(row)})" for row in self.whitening.tolist())
        )
        squared_distance = gaussian.squared_distance(
            vector, f"array({literals(self.mean.tolist())})", whitening_expr
        )
        return f"(-({squared_distance} + {literal(float(self.log_det))}) / 2)"


@dataclass(frozen=True)
class Discriminant:
    """A fitted model: the prior log-odds of label 1 and, if both labels were seen, the densities of labels 0 and 1."""

    prior_log_odds: float
    densities: tuple[ClassDensity, ...] = ()

    def probability(self, vector: str) -> str:
        """Build SQL for the probability of label 1."""
        log_odds = literal(self.prior_log_odds)
        if self.densities:
            log_density_0, log_density_1 = (
                density.log_density(vector) for density in self.densities
            )
            log_odds = f"{log_odds} + {log_density_1} - {log_density_0}"
        return f"1 / (1 + exp(-({log_odds})))"


def compute_feature_vectors(docs: DataFrame) -> DataFrame:
    """Return each document's ``doc_id`` and feature ``vector``, which depends only on its text."""
    return compute_text_counts(docs, "doc_id").selectExpr(
        "doc_id", f"{sql_call('array', STATISTICS.values())} AS vector"
    )


def fit_discriminant(
    training_df: DataFrame,
    n_features: int,
    pooling: float = 0.05,
    shrinkage: float = 0.05,
) -> Discriminant:
    """Fit a discriminant on the ``vector`` and ``label`` columns, ignoring labels other than 0 and 1.

    Each class covariance is shrunk towards the pooled covariance by ``pooling``, then towards the diagonal of the
    overall covariance by ``shrinkage``, which keeps it invertible however few examples there are.
    """
    moments_expr = sql_call(
        "array",
        (f"sum({term})" for term in gaussian.moment_terms("vector", n_features)),
    )
    moments_by_label = dict(
        training_df.filter("label IN (0, 1)")
        .groupBy("label")
        .agg(*aliased_columns(moments=moments_expr))
        .collect()
    )
    counts = [
        moments_by_label[label][0] if label in moments_by_label else 0
        for label in (0, 1)
    ]
    prior_log_odds = math.log((counts[1] + 1) / (counts[0] + 1))
    if not all(counts):
        return Discriminant(prior_log_odds)

    moments = np.array([moments_by_label[0], moments_by_label[1]])
    means, covariances = gaussian.mean_and_covariance(moments)
    pooled = np.average(covariances, axis=0, weights=counts)
    shrinkage_target = np.diag(
        np.diag(gaussian.mean_and_covariance(moments.sum(axis=0))[1]) + MIN_VARIANCE
    )
    regularised = (1 - shrinkage) * (
        (1 - pooling) * covariances + pooling * pooled
    ) + shrinkage * shrinkage_target
    return Discriminant(
        prior_log_odds,
        tuple(map(ClassDensity, means, *gaussian.factorise(regularised))),
    )


def score_quality(
    docs: DataFrame, labels: DataFrame, label_column: str = "quality"
) -> DataFrame:
    """Train on ``labels`` and return each document's ``doc_id`` and ``score``, the probability of label 1.

    Labels are deduplicated, and those with a null value, a null id or no matching document are ignored. If the
    training data lacks a class, every document gets the smoothed prior of label 1. Null and empty texts are
    scored normally, with all counts zero.
    """
    features_df = materialize_to_parquet(compute_feature_vectors(docs))
    valid_labels_df = (
        labels.select("doc_id", labels[label_column].cast("int").alias("label"))
        .dropna()
        .distinct()
    )
    model = fit_discriminant(
        skew_aware_join(features_df, valid_labels_df, ["doc_id"]), len(STATISTICS)
    )
    return with_columns(features_df, score=model.probability("vector")).select(
        "doc_id", "score"
    )
