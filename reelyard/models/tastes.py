"""Collaborative filtering models: film and viewer biases, and latent factors for rating prediction."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reelyard.functions.regression import ridge_fit
from reelyard.functions.sql import sql_call, literal, literals, aliased_columns
from reelyard.operators.columns import with_columns
from reelyard.operators.joins import skew_aware_join
from reelyard.operators.propagation import (
    PropagationStep,
    propagate,
    propagate_with_history,
)
from reelyard.plans.ratings import RATING_SCALE, standing_ratings
from reelyard.workspace import materialize_to_parquet

# Pseudo-count of ratings at the global mean, added to each film and viewer to shrink its bias towards zero.
SHRINKAGE = 5
NUM_LATENT_FACTORS = 3
L2_PENALTY = 3
HAS_MIN_RATINGS = "rated >= 5"
RATINGS_PER_TASK = 500_000


def debiased_scores(ratings: DataFrame, iterations: int = 10) -> DataFrame:
    """Compute each film's ``score``: the global mean plus the film's bias, adjusted for viewer bias."""
    unskewed, skewed = _split_current_ratings_by_skew(ratings)
    current_ratings = materialize_to_parquet(
        unskewed.unionByName(skewed).drop("epoch_seconds")
    )
    mean = _global_mean_rating(current_ratings)
    bias_expr = f"sum(rating - {mean} - bias) / (count(*) + {SHRINKAGE})"
    bias_steps = [
        PropagationStep("movie_id", {"bias": bias_expr}),
        PropagationStep("user_id", {"bias": bias_expr}),
    ] * (iterations - 1)
    summary_aggs = {
        "viewer_count": "count(*)",
        "mean_rating": "avg(rating)",
        "score": f"{mean} + {bias_expr}",
    }
    return propagate(
        current_ratings,
        [
            PropagationStep("user_id", {"bias": "0D"}),
            *bias_steps,
            PropagationStep("movie_id", summary_aggs),
        ],
    )


def hold_out_latest(ratings: DataFrame) -> DataFrame:
    """Return the current ratings with each viewer's rating count (``rated``) and a ``held_out`` flag.

    The latest rating of each viewer who satisfies ``HAS_MIN_RATINGS`` is held out.
    """
    unskewed, skewed = _split_current_ratings_by_skew(ratings)
    viewer_window = "PARTITION BY user_id ORDER BY epoch_seconds DESC, movie_id DESC"
    unskewed = with_columns(
        unskewed,
        rated=f"count(*) OVER ({viewer_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)",
        latest=f"first(movie_id) OVER ({viewer_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)",
    )
    latest_expr = "max(struct(epoch_seconds, movie_id)).movie_id"
    skewed = skew_aware_join(
        skewed,
        skewed.groupBy("user_id").agg(
            *aliased_columns(rated="count(*)", latest=latest_expr)
        ),
        ["user_id"],
    )
    split_ratings = with_columns(
        unskewed.unionByName(skewed),
        held_out=f"{HAS_MIN_RATINGS} AND movie_id = latest",
    )
    return materialize_to_parquet(split_ratings.drop("latest"))


def predict_held_out(split_ratings: DataFrame, iterations: int = 5) -> DataFrame:
    """Return a ``predicted_rating`` for each held-out rating, training only on the remaining ratings.

    A rating is modelled as the global mean, plus the film and viewer biases, plus the dot product of their latent
    factors. The model is fitted by alternating least squares (ALS), starting from pseudo-random film factors. The
    ``traits`` array holds the bias followed by the latent factors.
    """
    training = split_ratings.filter("NOT held_out").select(
        "user_id", "movie_id", "rating"
    )
    mean = _global_mean_rating(training)
    factor_indices = range(1, NUM_LATENT_FACTORS + 1)
    initial_factors = (f"hash(movie_id, {n}) / pow(2, 32)" for n in factor_indices)
    initial_params = [
        f"sum(rating - {mean}) / (count(*) + {SHRINKAGE})",
        *initial_factors,
    ]
    ridge_aggs = ridge_fit(
        ["1D", *(f"traits[{n}]" for n in factor_indices)],
        f"(rating - {mean} - traits[0])",
        L2_PENALTY,
        "traits",
    )

    viewer_step = PropagationStep("user_id", ridge_aggs)
    film_step = PropagationStep("movie_id", ridge_aggs)
    init_step = PropagationStep(
        "movie_id", {"traits": sql_call("array", initial_params)}
    )
    film_factors, viewer_factors = propagate_with_history(
        training,
        [init_step, *[viewer_step, film_step] * iterations, viewer_step],
        last=2,
    )
    viewer_factors = viewer_factors.withColumnRenamed("traits", "viewer")

    held_out = skew_aware_join(
        skew_aware_join(
            split_ratings.filter("held_out"), film_factors, ["movie_id"], "left"
        ),
        viewer_factors,
        ["user_id"],
    )
    dot_product = " + ".join(f"traits[{n}] * viewer[{n}]" for n in factor_indices)
    prediction_expr = f"{mean} + viewer[0] + nvl(traits[0] + {dot_product}, 0)"
    clipped_expr = (
        f"least(greatest({prediction_expr}, {RATING_SCALE[0]}D), {RATING_SCALE[-1]}D)"
    )
    return held_out.select(
        "user_id", "movie_id", "rating", *aliased_columns(predicted_rating=clipped_expr)
    )


def _split_current_ratings_by_skew(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the current ratings of unskewed viewers, partitioned by viewer, and those of skewed viewers.

    Few ratings are ever superseded, so the log is shuffled before deduplication, into partitions small enough not
    to spill. Only viewers with more rows than an average partition are deduplicated first and distributed by film.
    """
    row_count = ratings.count()
    num_partitions = max(
        ratings.sparkSession.sparkContext.defaultParallelism,
        row_count // RATINGS_PER_TASK + 1,
    )
    # Fewer than ``num_partitions`` viewers can exceed the average partition size, so this is safe to collect.
    hot_key_counts = dict(
        ratings.groupBy("user_id")
        .count()
        .filter(f"user_id IS NOT NULL AND count > {row_count // num_partitions}")
        .collect()
    )
    is_hot_key = (
        f"user_id IN ({literals(hot_key_counts)})" if hot_key_counts else "false"
    )
    unskewed = ratings.filter(f"NOT {is_hot_key}").repartition(
        num_partitions, "user_id"
    )
    return standing_ratings(unskewed), standing_ratings(ratings.filter(is_hot_key))


def _global_mean_rating(ratings: DataFrame) -> str:
    return literal(ratings.selectExpr("nvl(avg(rating), 0D)").first()[0])
